"""Event-level lineage for the matcher: paired events, unmatched events and wait times.

In ``seq`` order, a key's nth low pairs with its nth high, and midpoints pair consecutively. Running
counts therefore give every event its pair number without comparing events with each other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, shiftright, when

from pairloom.functions.arithmetic import calendar_day, micros_between
from pairloom.functions.pairing import (
    remaining_balance,
    complement,
    is_low,
    is_midpoint,
    pair_columns,
    count_pairs,
    waiting_highs,
    waiting_lows,
)
from pairloom.operators.durations import duration_statistics
from pairloom.operators.matching import JOB_KEY_COLUMNS, assign_to_jobs
from pairloom.operators.scans import with_running_sums, with_blocks
from pairloom.sources.folders import materialize


def get_ordered_job_events(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Split events into ``seq`` blocks and assign them to jobs, for :func:`add_pairing_state`."""
    return assign_to_jobs(with_blocks(events, "seq"), jobs)


def side_increments() -> dict[str, Column]:
    """Return an event's increments to the ``lows`` and ``highs`` counts of its key."""
    return {"lows": is_low().cast("long"), "highs": (~is_low()).cast("long")}


def add_pairing_state(
    job_events: DataFrame, initial_state: DataFrame | None = None
) -> DataFrame:
    """Add the state of the event's key after each event.

    The new columns are ``balance``, ``completes_pair``, ``pair_no`` (which of the key's pairs the
    event belongs to, or would belong to) and ``key_pairs`` (the key's total pair count).
    ``initial_state`` holds the starting ``balance`` of each job key.
    """
    if initial_state is not None:
        initial_state = initial_state.select(
            *JOB_KEY_COLUMNS,
            waiting_lows(col("balance")).alias("lows"),
            waiting_highs(col("balance")).alias("highs"),
        )
    lows, highs = col("lows"), col("highs")
    side_rank = when(is_low(), lows).otherwise(highs)
    pair_no = when(is_midpoint(), shiftright(highs + 1, 1)).otherwise(side_rank)
    return with_running_sums(
        job_events, JOB_KEY_COLUMNS, ["seq"], side_increments(), initial_state
    ).select(
        *job_events.columns,
        remaining_balance(lows, highs).alias("balance"),
        (pair_no <= count_pairs(lows, highs)).alias("completes_pair"),
        pair_no.alias("pair_no"),
        count_pairs(col("total_lows"), col("total_highs")).alias("key_pairs"),
    )


def running_balance(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the key's balance after each event, and whether the event completed a pair."""
    pairing_state = add_pairing_state(get_ordered_job_events(events, jobs))
    return pairing_state.select(
        "job_id", "seq", "pair_key", "balance", "completes_pair"
    )


def link_pair_events(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return one row per pair, with the ``seq`` and arrival time of its first and second event."""
    return (
        add_pairing_state(get_ordered_job_events(events, jobs))
        .filter(col("pair_no") <= col("key_pairs"))
        .groupBy(*JOB_KEY_COLUMNS, "pair_no")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("second_seq"),
            min_by("arrived_at", "seq").alias("first_at"),
            max_by("arrived_at", "seq").alias("second_at"),
        )
        .select(
            "job_id",
            "first_seq",
            "second_seq",
            *pair_columns(),
            "first_at",
            "second_at",
        )
    )


def waiting_events(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the unmatched events with their required complement, queue position and age."""
    latest_arrival = events.agg(F.max("arrived_at")).scalar()
    return (
        add_pairing_state(get_ordered_job_events(events, jobs))
        .filter(col("pair_no") > col("key_pairs"))
        .select(
            "job_id",
            "seq",
            "num",
            complement(col("num")).alias("needs"),
            (col("pair_no") - col("key_pairs")).alias("queue_position"),
            micros_between(col("arrived_at"), latest_arrival).alias("age_micros"),
        )
    )


def compute_wait_statistics(pairs: DataFrame) -> DataFrame:
    """Compute the exact mean, median, p95 and maximum wait for pairs from :func:`link_pair_events`.

    The result has one row per job and pair completion date.
    """
    dated_pairs = pairs.withColumn("pair_day", calendar_day(col("second_at")))
    wait_micros = micros_between(col("first_at"), col("second_at"))
    wait_times = materialize(
        dated_pairs.select("job_id", "pair_day", wait_micros.alias("wait")), "waits"
    )
    statistics = duration_statistics(wait_times, ["job_id", "pair_day"], col("wait"))
    return statistics.withColumnRenamed("count", "pairs")
