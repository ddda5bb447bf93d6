"""Queries that run the configured pairing jobs as streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from pairloom.functions.arithmetic import calendar_day
from pairloom.jobs.matcher import OPENING_BATCH
from pairloom.operators.matching import count_pair_messages
from pairloom.operators.totals import union_and_sum
from pairloom.plans.shared_sql import (
    JOB_EVENTS_CTE,
    SAVED_BALANCES_CTE,
    PAIRING_STATE_CTE,
    pair_totals_sql,
)
from pairloom.sources.folders import new_work_folder
from pairloom.sources.tables import BALANCE_LOG, NUMBER_EVENTS, PAIRING_JOBS
from pairloom.streaming.many_jobs import PairManyJobs, PairTotals, PublishManyJobs
from pairloom.streaming.ordered import BacklogAlerts, PairingWithExpiry
from pairloom.streaming.windowed import WindowedPairing


def stream_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every job that has an output topic and return message counts per job and pair."""
    jobs = PAIRING_JOBS.read(spark, data_dir)
    pipeline = PublishManyJobs(spark, new_work_folder(spark, "all_jobs"), jobs)
    pipeline.catch_up(NUMBER_EVENTS.stream_in_portions(spark, data_dir))
    return count_pair_messages(pipeline.pairs.read(), ["job_id", "pair_topic"])


STREAM_ALL_JOBS_SQL = f"""
WITH {JOB_EVENTS_CTE}
SELECT job_id, pair_topic, pair_key AS low, pair_sum - pair_key AS high, pairs
FROM ({pair_totals_sql("taken", "job_id", "pair_topic")}) WHERE pairs > 0 AND pair_topic IS NOT NULL"""


def backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all but the last day, then stream that day; return pair counts for each phase."""
    events = NUMBER_EVENTS.read(spark, data_dir)
    jobs = PAIRING_JOBS.read(spark, data_dir)
    day = calendar_day(col("arrived_at"))
    last_day = (
        events.groupBy(day.alias("day")).agg(F.min("seq")).orderBy(desc("day")).first()
    )
    cutover, first_seq = last_day or (None, None)
    pipeline = PairManyJobs(spark, new_work_folder(spark, "backfill"), jobs)
    pipeline.backfill(events.filter(day < cutover))
    # Parquet predicate pushdown can skip historical data by seq, but not by a TIMESTAMP_NTZ column.
    is_live = (day >= cutover) & (col("seq") >= first_seq)
    pipeline.catch_up(NUMBER_EVENTS.stream_in_portions(spark, data_dir).filter(is_live))
    is_backfill = col("batch") == OPENING_BATCH
    pair_counts = count_pair_messages(
        pipeline.pairs.read(), ["job_id", "batch"]
    ).select(
        "job_id",
        col("low").alias("pair_key"),
        when(is_backfill, col("pairs")).alias("backfill_pairs"),
        when(~is_backfill, col("pairs")).alias("live_pairs"),
    )
    return union_and_sum(
        ["job_id", "pair_key"],
        pair_counts,
        pipeline.matcher.balances().drop("pair_sum"),
    )


BACKFILL_THEN_STREAM_SQL = f"""
WITH {JOB_EVENTS_CTE},
history AS (FROM taken WHERE arrived_at < (SELECT max(arrived_at)::DATE FROM number_events))
SELECT job_id, pair_key, coalesce(earlier.pairs, 0) AS backfill_pairs,
    whole.pairs - backfill_pairs AS live_pairs, whole.balance
FROM ({pair_totals_sql("taken", "job_id")}) whole
LEFT JOIN ({pair_totals_sql("history", "job_id")}) earlier USING (job_id, pair_key)"""


def resume_from_saved_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume jobs from saved state; return each key's pair count and opening and closing balance."""
    pipeline = PairManyJobs(
        spark, new_work_folder(spark, "resumed"), PAIRING_JOBS.read(spark, data_dir)
    )
    pipeline.restore(BALANCE_LOG.read(spark, data_dir))
    pipeline.catch_up(NUMBER_EVENTS.stream_in_portions(spark, data_dir))
    keys = ["job_id", "pair_key"]
    read_balances = pipeline.matcher.balances
    pair_counts = count_pair_messages(pipeline.pairs.read(), ["job_id"])
    return union_and_sum(
        keys,
        read_balances(before=0).select(*keys, col("balance").alias("opening_balance")),
        pair_counts.select("job_id", col("low").alias("pair_key"), "pairs"),
        read_balances().select(*keys, col("balance").alias("closing_balance")),
    )


RESUME_FROM_SAVED_BALANCES_SQL = f"""
WITH {JOB_EVENTS_CTE}, {SAVED_BALANCES_CTE},
opening AS MATERIALIZED (
    SELECT job_id, pair_sum, pair_key, balance AS opening_balance
    FROM saved JOIN pairing_jobs USING (job_id, pair_sum) WHERE NOT (bad_key OR bad_midpoint)),
numbers AS (
    SELECT job_id, pair_sum, pair_key, num FROM taken
    UNION ALL
    SELECT job_id, pair_sum, pair_key, if(opening_balance < 0, pair_key, pair_sum - pair_key)
    FROM (SELECT *, unnest(range(abs(opening_balance))) FROM opening))
SELECT job_id, pair_key, coalesce(opening_balance, 0) AS opening_balance, pairs,
    balance AS closing_balance
FROM ({pair_totals_sql("numbers", "job_id")}) LEFT JOIN opening USING (job_id, pair_key)"""


def stream_pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of pair counts and balances per job and key; return its final state."""
    pipeline = PairTotals(
        spark, new_work_folder(spark, "totals"), PAIRING_JOBS.read(spark, data_dir)
    )
    pipeline.catch_up(NUMBER_EVENTS.stream_in_portions(spark, data_dir))
    return pipeline.table.read().drop("pair_sum")


STREAM_PAIR_TOTALS_SQL = f"""
WITH {JOB_EVENTS_CTE}
SELECT job_id, pair_key, pairs, balance, last_seq
FROM ({pair_totals_sql("taken", "job_id")})
JOIN (SELECT job_id, pair_key, max(seq) AS last_seq FROM taken GROUP BY ALL)
    USING (job_id, pair_key)"""


def stream_windowed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair in hourly event-time windows with a ten-minute grace period; return every window."""
    jobs = PAIRING_JOBS.read(spark, data_dir)
    pipeline = WindowedPairing(spark, new_work_folder(spark, "windowed"), jobs)
    return pipeline.catch_up(
        NUMBER_EVENTS.stream_in_portions(spark, data_dir)
    ).windows.read()


STREAM_WINDOWED_PAIRS_SQL = f"""
WITH {JOB_EVENTS_CTE},
timed AS (
    SELECT *, date_trunc('hour', event_time) AS window_start,
        arrived_at > window_start + INTERVAL 70 MINUTE AS is_late
    FROM taken WHERE event_time IS NOT NULL)
SELECT *, on_time - 2 * pairs AS unmatched FROM (
    SELECT job_id, window_start, sum(if(is_late, 0, events))::BIGINT AS on_time,
        sum(if(is_late, events, 0))::BIGINT AS late, sum(if(is_late, 0, pairs))::BIGINT AS pairs
    FROM ({pair_totals_sql("timed", "job_id", "window_start", "is_late")}) GROUP BY ALL)"""


def stream_pairs_with_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair events, expiring unmatched ones after one hour; return each event's outcome."""
    jobs = PAIRING_JOBS.read(spark, data_dir)
    pipeline = PairingWithExpiry(spark, new_work_folder(spark, "expiry"), jobs)
    pipeline.catch_up(NUMBER_EVENTS.stream(spark, data_dir)).sweep()
    return pipeline.outcomes()


def stream_backlog_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a key's backlog reaches ten and clear it at zero; return every change."""
    pipeline = BacklogAlerts(
        spark, new_work_folder(spark, "alerts"), PAIRING_JOBS.read(spark, data_dir)
    )
    changes = pipeline.catch_up(NUMBER_EVENTS.stream(spark, data_dir)).changes.read()
    return changes.select("job_id", "seq", "pair_key", "kind", "waiting_num")


STREAM_BACKLOG_ALERTS_SQL = f"""
WITH {PAIRING_STATE_CTE}
SELECT job_id, seq, pair_key, if(balance = 0, 'cleared', 'raised') AS kind,
    if(balance = 0, pair_sum - num, num) AS waiting_num
FROM traced WHERE abs(balance) IN (0, 10)
QUALIFY balance <> lag(balance, 1, 0) OVER (PARTITION BY job_id, pair_key ORDER BY seq)"""
