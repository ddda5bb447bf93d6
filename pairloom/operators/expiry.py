"""Pair matching in which unmatched events expire after a timeout.

Events are processed in ``seq`` order. Each new event expires every waiting event of its key that
arrived more than ``patience`` earlier. It then pairs with the oldest remaining partner, or waits.

Each outcome depends on the previous ones, so a normal key is processed sequentially in one task.
To handle skew, hot keys are paired using running aggregates distributed across the cluster.

Those aggregates require deadlines to be monotonic in ``seq``, so an out-of-order event tentatively
inherits the previous event's deadline. The tentative pairs are then validated against the actual
arrival times. They are exact up to the first event paired with an expired partner, and the next
pass reprocesses the key from there. Out-of-order events that change no pair therefore add no cost.
Only after ``max_passes`` failed validations does the rest of a key fall back to a single task.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    min_by,
    when,
    zeroifnull,
)

from pairloom.functions.arithmetic import MICROSECOND
from pairloom.functions.pairing import is_low, is_midpoint
from pairloom.operators import waiting_line
from pairloom.operators.lineage import add_pairing_state
from pairloom.operators.matching import JOB_KEY_COLUMNS
from pairloom.operators.scans import (
    with_preceding_flag,
    with_preceding_max,
    with_running_sums,
    with_blocks,
)
from pairloom.operators.totals import union_by_name
from pairloom.session import broadcast_if_small, get_shuffle_partitions
from pairloom.sources.folders import materialize

EVENT_COLUMNS = [*JOB_KEY_COLUMNS, "seq", "num", "at"]
OUTCOME = ", ".join(f"{name} BIGINT" for name in EVENT_COLUMNS) + ", partner_seq BIGINT"
# Distributing a key takes several times the work, so it only pays off for large keys.
MIN_HOT_KEY_EVENTS = 2_000_000
MAX_PASSES = 16


def expiring_outcomes(
    taken: DataFrame,
    patience: timedelta,
    hot_key_events: int | None = None,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Add each event's ``partner_seq`` and ``outcome``: 'paired', 'expired' or 'waiting'.

    ``taken`` must contain :data:`EVENT_COLUMNS`, where ``at`` is the arrival time in microseconds.
    A key is hot if it has more than ``hot_key_events`` events. The default threshold is the larger
    of :data:`MIN_HOT_KEY_EVENTS` and twice the average event count per shuffle partition.
    """
    timeout_micros = patience // MICROSECOND
    taken = taken.select(*EVENT_COLUMNS)
    key_counts = taken.groupBy(*JOB_KEY_COLUMNS).count()
    max_count, total = key_counts.agg(
        zeroifnull(F.max("count")), zeroifnull(F.sum("count"))
    ).first()
    if hot_key_events is None:
        hot_key_events = max(
            MIN_HOT_KEY_EVENTS, 2 * total // get_shuffle_partitions(taken.sparkSession)
        )
    if max_count <= hot_key_events:
        return _follow_each_key(taken, timeout_micros)

    hot_keys = broadcast_if_small(
        materialize(key_counts.filter(col("count") > hot_key_events), "hot")
    )
    pending = taken.join(hot_keys, JOB_KEY_COLUMNS, "left_semi")
    resolved_dfs = []
    for _ in range(max_passes):
        validated = materialize(
            _validate_tentative_pairs(
                _assign_tentative_pairs(pending, timeout_micros), timeout_micros
            ),
            "outcomes",
        )
        resolved_dfs.append(validated.filter(col("outcome").isNotNull()))
        pending = validated.filter(col("outcome").isNull()).select(*EVENT_COLUMNS)
        if pending.isEmpty():
            break
    remaining = taken.join(hot_keys, JOB_KEY_COLUMNS, "left_anti").unionByName(pending)
    return union_by_name(_follow_each_key(remaining, timeout_micros), *resolved_dfs)


def _follow_each_key(taken: DataFrame, patience: int) -> DataFrame:
    """Match each key's events sequentially in ``seq`` order, queueing only the unmatched ones."""
    match_partition = partial(waiting_line.follow_keys, patience=patience)
    return (
        taken.repartition(*JOB_KEY_COLUMNS)
        .sortWithinPartitions(*JOB_KEY_COLUMNS, "seq")
        .mapInArrow(match_partition, f"{OUTCOME}, outcome STRING")
    )


def _assign_tentative_pairs(taken: DataFrame, patience: int) -> DataFrame:
    """Pair events by ``clock``, the running maximum arrival time, and flag those that are ``too_late``.

    Once the expired events are excluded, the rest can be paired as if there were no timeout.
    """
    with_clock = with_preceding_max(
        with_blocks(taken, "seq"), JOB_KEY_COLUMNS, ["seq"], {"clock": col("at")}
    )
    with_clock = with_clock.select(
        *EVENT_COLUMNS, greatest("clock", "at").alias("clock")
    )
    deadlines = _counts_at_deadline(materialize(with_clock, "clocks"), patience)
    flagged = materialize(_mark_expired(deadlines), "expired")
    pair_window = Window.partitionBy(*JOB_KEY_COLUMNS, "pair_no")
    completes_pair = col("completes_pair")
    is_paired = col("pair_no") <= col("key_pairs")
    partner_seq = when(completes_pair, F.min("seq").over(pair_window)).when(
        is_paired, F.max("seq").over(pair_window)
    )
    too_late = completes_pair & (
        col("clock") - min_by("at", "seq").over(pair_window) > patience
    )
    unexpired = add_pairing_state(flagged.filter(~col("expired"))).select(
        *EVENT_COLUMNS,
        "block",
        partner_seq.alias("partner_seq"),
        too_late.alias("too_late"),
    )
    expired = flagged.filter("expired").select(*EVENT_COLUMNS, "block")
    return materialize(union_by_name(unexpired, expired), "guessed_pairs")


def _validate_tentative_pairs(tentative_pairs: DataFrame, patience: int) -> DataFrame:
    """Add ``outcome`` where it is final. Rows with a null outcome are the input to the next pass.

    Pairs completed before ``cut``, the key's first ``too_late`` event, are valid. Any other earlier
    event has expired if a later arrival, up to and including the cut, exceeded its timeout.
    Otherwise it is still waiting at the cut.
    """
    cutoffs = (
        tentative_pairs.filter("too_late")
        .groupBy(*JOB_KEY_COLUMNS)
        .agg(F.min("seq").alias("cut"))
    )
    seq, cutoff = col("seq"), col("cut")
    reversed_events = tentative_pairs.join(
        broadcast_if_small(cutoffs), JOB_KEY_COLUMNS, "left"
    ).withColumns({"block": -col("block"), "from_end": bitwise_not(seq)})
    later_arrivals = {"later": when(cutoff.isNull() | (seq <= cutoff), col("at"))}
    partner_seq = when(
        cutoff.isNull() | (greatest(seq, "partner_seq") < cutoff), col("partner_seq")
    )
    outcome = (
        when(partner_seq.isNotNull(), "paired")
        .when(col("later") - col("at") > patience, "expired")
        .when(cutoff.isNull(), "waiting")
    )
    return with_preceding_max(
        reversed_events, JOB_KEY_COLUMNS, ["from_end"], later_arrivals
    ).select(*EVENT_COLUMNS, partner_seq.alias("partner_seq"), outcome.alias("outcome"))


def _counts_at_deadline(taken: DataFrame, patience: int) -> DataFrame:
    """Add the counts of ``lows`` and ``highs`` that have arrived by each event's deadline.

    ``due_lows`` and ``due_highs`` count the deadlines reached by then, including the event's own.
    """
    is_deadline = col("due")
    timeline = taken.withColumn("due", explode(lit([False, True]))).withColumn(
        "moment", col("clock") + when(is_deadline, patience).otherwise(0)
    )
    conditions = {
        "lows": ~is_deadline & is_low(),
        "highs": ~is_deadline & ~is_low(),
        "due_lows": is_deadline & is_low(),
        "due_highs": is_deadline & ~is_low(),
    }
    increments = {
        name: condition.cast("long") for name, condition in conditions.items()
    }
    running_counts = with_running_sums(
        with_blocks(timeline, "moment"),
        JOB_KEY_COLUMNS,
        ["moment", "due", "seq"],
        increments,
    )
    return materialize(
        running_counts.filter(is_deadline).drop("block", "due", "moment"), "deadlines"
    )


def _mark_expired(deadlines: DataFrame) -> DataFrame:
    """Add the ``expired`` flag without processing the events sequentially.

    Let x be the number of expired highs minus expired lows. At its deadline, the nth high is still
    waiting if and only if x is below ``n - lows``, and its expiry increments x to that level.
    Likewise, the nth low decrements x if x is at level ``highs - n + 1``. Each deadline therefore
    tries to move x across one level in one direction, and succeeds unless the previous deadline at
    that level had the same direction.

    A midpoint can only expire if no event follows it by its deadline. It then expires if an odd
    number of midpoints have arrived since the last such gap.
    """
    due_highs = col("due_highs")
    level = (
        when(is_midpoint(), 1)
        .when(is_low(), col("highs") - col("due_lows") + 1)
        .otherwise(due_highs - col("lows"))
    )
    is_upward = when(~is_midpoint(), ~is_low()).when(
        col("highs") == due_highs, due_highs % 2 == 1
    )
    transitions = with_blocks(deadlines, "seq").withColumns(
        {"level": level, "upward": is_upward}
    )
    with_previous = with_preceding_flag(
        transitions, [*JOB_KEY_COLUMNS, "level"], "seq", "upward"
    )
    crosses_level = col("upward") != coalesce("previous", col("level") <= 0)
    has_later_arrival = col("lows") + col("highs") < col("total_lows") + col(
        "total_highs"
    )
    is_expired = coalesce(crosses_level & has_later_arrival, lit(False))
    return with_previous.select(
        *EVENT_COLUMNS, "clock", "block", is_expired.alias("expired")
    )
