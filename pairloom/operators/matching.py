"""Match numbers one-to-one using per-key counts.

Partial aggregation reduces each task's events to one row per pair key before the shuffle, so
data skewed towards a few hot keys is the cheapest case rather than the worst.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    regexp_extract,
    zeroifnull,
)

from pairloom.functions.arithmetic import sum_if
from pairloom.functions.pairing import (
    remaining_balance,
    in_range,
    is_low,
    pair_columns,
    pair_key,
    count_pairs,
    waiting_highs,
    waiting_lows,
)
from pairloom.operators.fanout import expand_counts, repeat_rows
from pairloom.operators.records import encode_json_payload
from pairloom.session import broadcast_if_small
from pairloom.settings import check_pair_sum

PAIR_SCHEMA = "low BIGINT, high BIGINT"
KEY_COLUMNS = ["pair_sum", "pair_key"]
JOB_KEY_COLUMNS = ["job_id", *KEY_COLUMNS]


def with_pair_sum(df: DataFrame, pair_sum: int) -> DataFrame:
    """Add the ``pair_sum`` column required by the pairing expressions."""
    return df.withColumn("pair_sum", lit(check_pair_sum(pair_sum)).cast("long"))


def filter_and_key_events(events: DataFrame) -> DataFrame:
    """Keep the events whose ``num`` lies between 0 and their ``pair_sum``; add ``pair_key``."""
    return events.filter(in_range()).withColumn("pair_key", pair_key())


def take_events(events: DataFrame, pair_sum: int) -> DataFrame:
    """Add pair keys for the given ``pair_sum``, silently dropping out-of-range events."""
    return filter_and_key_events(with_pair_sum(events, pair_sum))


def assign_to_jobs(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Join events to jobs on topic, returning one keyed row per job and in-range event."""
    valid_jobs = jobs.filter(col("pair_sum") >= 0).select("job_id", "topic", "pair_sum")
    return filter_and_key_events(
        events.join(broadcast_if_small(valid_jobs), "topic").drop("topic")
    )


def side_count_aggregates(copies: str | None = None) -> list[Column]:
    """Return the ``lows`` and ``highs`` aggregates. ``copies`` names an optional weight column."""
    weight = col(copies) if copies else lit(1)
    return [
        sum_if(is_low(), weight).alias("lows"),
        sum_if(~is_low(), weight).alias("highs"),
    ]


def count_sides(
    keyed_events: DataFrame,
    group_cols: Sequence[Column | str] = (),
    copies: str | None = None,
) -> DataFrame:
    """Count ``lows`` and ``highs``, grouped by ``group_cols`` and pair key."""
    return keyed_events.groupBy(*group_cols, *KEY_COLUMNS).agg(
        *side_count_aggregates(copies)
    )


def compute_pairs_and_balances(
    counts: DataFrame, initial_state: DataFrame | None = None
) -> DataFrame:
    """Add each key's number of ``arrivals``, number of ``pairs`` and remaining ``balance``.

    ``initial_state`` holds the join key columns and each key's starting ``balance``.
    """
    lows, highs = col("lows"), col("highs")
    counts = counts.withColumn("arrivals", lows + highs)
    if initial_state is None:
        return counts.withColumns(
            {
                "pairs": count_pairs(lows, highs),
                "balance": remaining_balance(lows, highs),
            }
        )
    join_keys = [name for name in initial_state.columns if name != "balance"]
    initial_balance = zeroifnull("balance")
    # At most ``arrivals`` waiting numbers can be matched, so clamp the balance to prevent overflow.
    clamped_balance = greatest(-col("arrivals"), least(initial_balance, "arrivals"))
    return counts.join(initial_state, join_keys, "left").withColumns(
        {
            "pairs": count_pairs(
                lows + waiting_lows(clamped_balance),
                highs + waiting_highs(clamped_balance),
            ),
            "balance": remaining_balance(lit(0), initial_balance + (highs - lows)),
        }
    )


def match_pairs(
    events: DataFrame, pair_sum: int, copies: str | None = None
) -> DataFrame:
    """Return one ``(low, high)`` row per pair. Each event is used once, so 3, 3, 9 gives one pair."""
    pair_counts = compute_pairs_and_balances(
        count_sides(take_events(events, pair_sum), copies=copies)
    )
    return repeat_rows(pair_counts.select(*pair_columns(), "pairs"), "pairs").drop(
        "copy_no"
    )


def pair_counts(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the event count, pair count and final balance for each job and pair key."""
    return compute_pairs_and_balances(
        count_sides(assign_to_jobs(events, jobs), ["job_id"])
    ).select(
        "job_id",
        *pair_columns(),
        col("arrivals").alias("event_count"),
        "pairs",
        "balance",
    )


def pair_messages(
    pair_counts: DataFrame,
    passthrough_cols: Sequence[str] = (),
    total: int | None = None,
) -> DataFrame:
    """Build one message, such as ``{"low":3,"high":9}``, for each pair in ``pair_counts``."""
    encoded = pair_counts.select(
        *passthrough_cols,
        encode_json_payload(*pair_columns()).alias("payload"),
        "pairs",
    )
    return expand_counts(encoded, "pairs", total)


def parse_pair_payload() -> list[Column]:
    """Extract ``low`` and ``high`` from a ``payload`` written by :func:`pair_messages`.

    The format is fixed, so a regex is enough and is several times faster than JSON parsing.
    """
    text = col("payload").cast("string")
    return [
        regexp_extract(text, f'"{name}":([0-9]+)', 1).cast("long").alias(name)
        for name in ("low", "high")
    ]


def count_pair_messages(
    messages: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``pairs`` by ``low`` and ``high``; the inverse of :func:`pair_messages`."""
    payload_counts = messages.groupBy(*group_cols, "payload").agg(
        count("*").alias("pairs")
    )
    return payload_counts.select(*group_cols, *parse_pair_payload(), "pairs")


def explode_pair_keys(df: DataFrame, pair_sum: int) -> DataFrame:
    """Repeat each row for every possible ``pair_key``, for reports that include empty keys."""
    with_key_count = with_pair_sum(df, pair_sum).withColumn(
        "keys", lit(pair_sum // 2 + 1).cast("long")
    )
    return repeat_rows(with_key_count, "keys").withColumnRenamed("copy_no", "pair_key")
