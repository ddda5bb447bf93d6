"""Track the backlog of unmatched numbers over time and attribute it to keys and producers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    when,
    zeroifnull,
)

from pairloom.functions.arithmetic import calendar_day, div, hour_start, sum_if
from pairloom.functions.pairing import (
    remaining_balance,
    in_range,
    pair_key,
    count_pairs,
)
from pairloom.operators.ingest import count_and_decode_payloads
from pairloom.operators.lineage import (
    get_ordered_job_events,
    side_increments,
    add_pairing_state,
)
from pairloom.operators.matching import (
    JOB_KEY_COLUMNS,
    KEY_COLUMNS,
    assign_to_jobs,
    count_sides,
    compute_pairs_and_balances,
    side_count_aggregates,
    take_events,
    with_pair_sum,
)
from pairloom.operators.scans import (
    before_here,
    aggregate_by_block,
    compute_peak_running_sum,
    up_to_here,
    block_window,
)


def _compute_period_deltas(
    counts: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Add per-period deltas for each key: new ``pairs``, and ``opened`` as 1, 0 or -1.

    The input has one row per key and period, so window size is bounded by the number of periods,
    even for hot keys.
    """
    running_window = up_to_here(Window.partitionBy(*keys).orderBy(period_col))
    totals_after = F.sum("lows").over(running_window), F.sum("highs").over(
        running_window
    )
    totals_before = totals_after[0] - col("lows"), totals_after[1] - col("highs")

    def is_open(side_counts: tuple[Column, Column]) -> Column:
        return (remaining_balance(*side_counts) != 0).cast("long")

    return counts.withColumns(
        {
            "pairs": count_pairs(*totals_after) - count_pairs(*totals_before),
            "opened": is_open(totals_after) - is_open(totals_before),
        }
    )


def hourly_backlog(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return each job's arrivals, completed pairs and backlog for every hour with an event."""
    hour = hour_start(col("arrived_at")).alias("hour_start")
    counts = count_sides(assign_to_jobs(events, jobs), ["job_id", hour])
    hourly_totals = (
        _compute_period_deltas(counts, JOB_KEY_COLUMNS, "hour_start")
        .groupBy("job_id", "hour_start")
        .agg(
            F.sum(col("lows") + col("highs")).alias("arrivals"),
            F.sum("pairs").alias("pairs"),
            F.sum("opened").alias("opened"),
        )
    )
    running_window = up_to_here(Window.partitionBy("job_id").orderBy("hour_start"))
    return hourly_totals.withColumns(
        {
            "waiting": F.sum(col("arrivals") - 2 * col("pairs")).over(running_window),
            "waiting_keys": F.sum("opened").over(running_window),
        }
    ).drop("opened")


def message_ledger(messages: DataFrame, pair_sum: int) -> DataFrame:
    """Reconcile daily raw message counts as dead-lettered, out of range, paired or waiting."""
    day = calendar_day(col("appended_at")).alias("ledger_day")
    num, copies = col("num"), col("copies")
    aggregates = {
        "messages": F.sum(copies),
        "dead_letters": sum_if(num.isNull(), copies),
        "below_range": sum_if(num < 0, copies),
        "above_range": sum_if((num >= 0) & ~in_range(), copies),
        "taken": sum_if(in_range(), copies),
    }
    counts = (
        with_pair_sum(count_and_decode_payloads(messages, day), pair_sum)
        .groupBy(
            "ledger_day", "pair_sum", when(in_range(), pair_key()).alias("pair_key")
        )
        .agg(
            *side_count_aggregates("copies"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
    )
    daily_totals = (
        _compute_period_deltas(counts, ["pair_key"], "ledger_day")
        .groupBy("ledger_day")
        .agg(
            *(F.sum(name).alias(name) for name in aggregates),
            sum_if(col("pair_key").isNotNull(), col("pairs")).alias("pairs"),
        )
    )
    backlog_delta = col("taken") - 2 * col("pairs")
    # An unpartitioned window is safe here: there is only one row per calendar day.
    backlog = F.sum(backlog_delta).over(up_to_here(Window.orderBy("ledger_day")))
    balances = {"waiting_before": backlog - backlog_delta, "waiting_after": backlog}
    return daily_totals.withColumns(balances).drop("taken")


def _starts_backlog_episode() -> Column:
    """Check from an event's pairing state whether its key's backlog was empty on arrival."""
    return ~col("completes_pair") & (F.abs("balance") == 1)


def backlog_spells(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return each interval in which a pair key had a backlog, with event count and peak depth."""
    latest_start = F.max(when(_starts_backlog_episode(), col("seq")))
    fragments = (
        add_pairing_state(get_ordered_job_events(events, jobs))
        .withColumn(
            "start_seq",
            latest_start.over(up_to_here(block_window(JOB_KEY_COLUMNS, "seq"))),
        )
        .groupBy(*JOB_KEY_COLUMNS, "block", "start_seq")
        .agg(
            F.max(when(col("balance") == 0, col("seq"))).alias("end_seq"),
            min_by("num", "seq").alias("waiting_num"),
            count("*").alias("event_count"),
            F.max(F.abs("balance")).alias("peak"),
        )
    )
    # A fragment with a start and an end is a complete episode and gets its own window partition.
    # The rest, at most two per block, share one partition in which start_seq is forward-filled.
    salt = when(col("end_seq").isNotNull(), col("start_seq"))
    fragment_window = Window.partitionBy(*JOB_KEY_COLUMNS, "whole").orderBy(
        "block", "start_seq"
    )
    return (
        fragments.withColumn("whole", salt)
        .withColumn("start_seq", F.max("start_seq").over(up_to_here(fragment_window)))
        .groupBy(*JOB_KEY_COLUMNS, "whole", "start_seq")
        .agg(
            F.max("end_seq").alias("end_seq"),
            min_by("waiting_num", "block").alias("waiting_num"),
            F.sum("event_count").alias("event_count"),
            F.max("peak").alias("peak"),
        )
        .drop("pair_sum", "whole")
    )


def pair_key_skew(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return each job's event skew across pair keys and its peak number of open keys."""
    open_keys_delta = when(_starts_backlog_episode(), 1).when(col("balance") == 0, -1)
    job_events = get_ordered_job_events(events, jobs)
    transitions = add_pairing_state(job_events).filter(open_keys_delta.isNotNull())
    peaks = compute_peak_running_sum(transitions, ["job_id"], "seq", open_keys_delta)
    key_stats = _key_distribution_stats(
        aggregate_by_block(job_events, JOB_KEY_COLUMNS, side_increments())
    )
    return key_stats.join(
        peaks.select("job_id", col("peak").alias("peak_open_keys")), "job_id"
    )


def _key_distribution_stats(blocks: DataFrame) -> DataFrame:
    # Group keys by event count: n events produce at most sqrt(2n) distinct counts.
    size_histogram = (
        blocks.groupBy(*JOB_KEY_COLUMNS)
        .agg(F.sum(col("lows") + col("highs")).alias("size"))
        .groupBy("job_id", "size")
        .agg(count("*").alias("keys"), F.min("pair_key").alias("first_key"))
    )
    size = col("size")
    event_count = col("size") * col("keys")
    job_window = Window.partitionBy("job_id")
    larger_key_events = zeroifnull(
        F.sum(event_count).over(before_here(job_window.orderBy(size.desc())))
    )
    remaining_to_half = greatest(
        div(F.sum(event_count).over(job_window) + 1, 2) - larger_key_events, lit(0)
    )
    return (
        size_histogram.withColumn(
            "needed", least("keys", div(remaining_to_half + size - 1, size))
        )
        .groupBy("job_id")
        .agg(
            F.sum(event_count).alias("event_count"),
            F.sum("keys").alias("key_count"),
            max_by("first_key", size).alias("top_key"),
            (F.max(size) / F.sum(event_count)).alias("top_share"),
            F.sum("needed").alias("keys_for_half"),
        )
    )


def producer_imbalance(messages: DataFrame, pair_sum: int) -> DataFrame:
    """Match numbers within each producer and report per-key balances for producer and topic."""
    accepted_events = take_events(
        count_and_decode_payloads(messages, "producer_id"), pair_sum
    )
    producer_counts = count_sides(accepted_events, ["producer_id"], "copies")
    topic_balances = producer_counts.groupBy(*KEY_COLUMNS).agg(
        remaining_balance(F.sum("lows"), F.sum("highs")).alias("topic_balance")
    )
    return (
        compute_pairs_and_balances(producer_counts)
        .join(topic_balances, KEY_COLUMNS)
        .select(
            "producer_id",
            "pair_key",
            col("arrivals").alias("event_count"),
            col("pairs").alias("own_pairs"),
            col("balance").alias("own_balance"),
            "topic_balance",
        )
    )
