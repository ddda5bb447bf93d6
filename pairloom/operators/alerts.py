"""Raise an alert when a pair key's backlog reaches a threshold, and clear it once drained."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, lead, lit, when

from pairloom.functions.pairing import complement
from pairloom.operators.lineage import add_pairing_state
from pairloom.operators.matching import JOB_KEY_COLUMNS
from pairloom.operators.scans import before_here, block_window
from pairloom.operators.totals import union_by_name


def track_alerts(
    job_events: DataFrame, initial_state: DataFrame, threshold: int
) -> DataFrame:
    """Return the events that raise or clear an alert, plus the last event for each key.

    Alert transitions have a ``kind`` and the backlogged ``waiting_num``. Each key's last event is
    flagged as ``closing``; its ``seq``, ``balance`` and ``raised`` form the ``initial_state`` for
    later events.
    """
    signal = col("signal")
    previous = col("previous")
    ends_block = col("ends_block")
    intra_block_window = block_window(JOB_KEY_COLUMNS, "seq")
    depth = F.abs("balance")
    candidates = (
        add_pairing_state(job_events, initial_state)
        .withColumn("signal", when(depth.isin(0, threshold), depth > 0))
        .withColumns(
            {
                "previous": last(signal, ignorenulls=True).over(
                    before_here(intra_block_window)
                ),
                "ends_block": lead("seq").over(intra_block_window).isNull(),
            }
        )
        .filter(ends_block | (signal.isNotNull() & ~signal.eqNullSafe(previous)))
        .withColumn("raised", coalesce(signal, previous))
    )
    # Only the first signal and the last event of a block depend on other blocks. They share one
    # window partition per key, while every other row is salted into its own partition.
    salt = when(previous.isNotNull() & ~ends_block, col("seq"))
    cross_block_window = Window.partitionBy(*JOB_KEY_COLUMNS, "decided").orderBy("seq")
    prior_state = last("raised", ignorenulls=True).over(before_here(cross_block_window))
    resolved = union_by_name(
        candidates.withColumn("decided", salt), initial_state
    ).withColumns(
        {
            "previous": coalesce(previous, prior_state, lit(False)),
            "closing": ends_block & lead("seq").over(cross_block_window).isNull(),
        }
    )
    return resolved.filter((signal != previous) | col("closing")).select(
        *JOB_KEY_COLUMNS,
        "seq",
        when(signal & ~previous, "raised")
        .when(~signal & previous, "cleared")
        .alias("kind"),
        when(signal, col("num")).otherwise(complement(col("num"))).alias("waiting_num"),
        "closing",
        "balance",
        coalesce(signal, previous).alias("raised"),
    )
