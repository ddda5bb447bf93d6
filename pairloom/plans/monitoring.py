"""Queries that monitor the health of the raw topic and its consumers."""

from pyspark.sql import DataFrame, SparkSession

from pairloom.operators import commit_latency, consumers, gaps, sketches
from pairloom.operators.ingest import POSITION_COLUMNS
from pairloom.plans.shared_sql import DELIVERIES_CTE, RECORDS_CTE, PAIR_SUM
from pairloom.settings import DEFAULT_PAIR_SUM
from pairloom.sources.folders import new_work_folder
from pairloom.sources.tables import OFFSET_COMMITS, RAW_MESSAGES
from pairloom.streaming.monitoring import (
    DeadLetterAlerts,
    LateMessages,
    ProducerSessions,
)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the stored topic, as a check before replaying it."""
    return gaps.find_offset_gaps(RAW_MESSAGES.read(spark, data_dir))


OFFSET_GAPS_SQL = """
SELECT partition_id, lag(msg_offset) OVER in_order + 1 AS first_missing,
    msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing,
    lag(appended_at) OVER in_order AS before_at, appended_at AS after_at
FROM (SELECT DISTINCT * FROM raw_messages)
WINDOW in_order AS (PARTITION BY partition_id ORDER BY msg_offset) QUALIFY missing > 0"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each partition each consumer group has yet to read."""
    messages = RAW_MESSAGES.read(spark, data_dir)
    commits = OFFSET_COMMITS.read(spark, data_dir)
    return consumers.consumer_lag(messages, commits)


CONSUMER_LAG_SQL = """
WITH listed AS (
    SELECT partition_id, unnest((SELECT list(DISTINCT group_id) FROM offset_commits)) AS group_id
    FROM raw_messages GROUP BY partition_id),
positions AS (
    SELECT group_id, partition_id, arg_max_null(next_offset, commit_id) AS next_offset
    FROM listed LEFT JOIN offset_commits USING (group_id, partition_id) GROUP BY ALL)
SELECT group_id, p.partition_id, next_offset, count(msg_offset) AS unread,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS unread_bytes,
    min(appended_at) AS oldest_unread_at
FROM positions p LEFT JOIN (SELECT DISTINCT * FROM raw_messages) r
    ON r.partition_id = p.partition_id AND coalesce(msg_offset >= next_offset, true)
GROUP BY ALL"""


def consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """When consumer groups went back in the topic, which is where doubled pairs come from."""
    return consumers.consumer_rewinds(OFFSET_COMMITS.read(spark, data_dir))


CONSUMER_REWINDS_SQL = """
SELECT group_id, partition_id, commit_id, committed_at,
    lag(next_offset) OVER (PARTITION BY group_id, partition_id ORDER BY commit_id) AS from_offset,
    next_offset AS to_offset
FROM (SELECT DISTINCT * FROM offset_commits)
QUALIFY from_offset IS NOT NULL AND coalesce(to_offset < from_offset, true)"""


def time_to_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute append-to-commit latency per consumer group and append date."""
    messages = RAW_MESSAGES.read(spark, data_dir)
    commits = OFFSET_COMMITS.read(spark, data_dir)
    return commit_latency.commit_latencies(messages, commits)


TIME_TO_COMMIT_SQL = """
WITH listed AS (
    SELECT *, unnest((SELECT list(DISTINCT group_id) FROM offset_commits)) AS group_id
    FROM (SELECT DISTINCT partition_id, msg_offset, appended_at FROM raw_messages)),
latencies AS (
    SELECT r.group_id, appended_at, epoch_us(min(committed_at)) - epoch_us(appended_at) AS latency
    FROM listed r LEFT JOIN offset_commits c
        ON c.group_id = r.group_id AND c.partition_id = r.partition_id
        AND next_offset > msg_offset AND committed_at >= appended_at
    GROUP BY r.group_id, r.partition_id, msg_offset, appended_at)
SELECT * EXCLUDE (ranked), ranked[(confirmed + 1) // 2] AS median_micros,
    ranked[(95 * confirmed + 99) // 100] AS p95_micros, ranked[confirmed] AS max_micros
FROM (
    SELECT group_id, appended_at::DATE AS append_day, count(*) AS records,
        count(latency) AS confirmed, list(latency ORDER BY latency NULLS LAST) AS ranked
    FROM latencies GROUP BY ALL)"""


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery delay percentiles per producer."""
    return sketches.estimate_delivery_delay_percentiles(
        RAW_MESSAGES.read(spark, data_dir)
    )


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route late records to a separate output and return them.

    A record is late if it is over ten minutes behind the latest event time seen in its partition.
    """
    job = LateMessages(spark, new_work_folder(spark, "late_messages"))
    late_records = (
        job.catch_up(RAW_MESSAGES.stream(spark, data_dir)).outputs["late"].read()
    )
    return late_records.select(*POSITION_COLUMNS, "producer_id", "behind_micros")


STREAM_LATE_MESSAGES_SQL = """
SELECT partition_id, msg_offset, producer_id,
    max(epoch_us(created_at)) OVER (PARTITION BY partition_id ORDER BY msg_offset)
        - epoch_us(created_at) AS behind_micros
FROM (SELECT DISTINCT * FROM raw_messages) QUALIFY behind_micros > 600000000"""


def stream_dead_letter_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the dead-letter rate over sliding windows; return each window with its alert flag."""
    job = DeadLetterAlerts(
        spark, new_work_folder(spark, "dead_letter_alerts"), DEFAULT_PAIR_SUM
    )
    return job.catch_up(RAW_MESSAGES.stream_in_portions(spark, data_dir)).table.read()


STREAM_DEAD_LETTER_ALERTS_SQL = f"""
WITH {DELIVERIES_CTE},
windowed AS (
    SELECT num, time_bucket(INTERVAL 5 MINUTE, appended_at) - to_minutes(unnest([0, 5]))
        AS window_start
    FROM decoded)
SELECT window_start, count(*) AS messages, count(*) - count(num) AS dead_letters,
    count(*) FILTER (num NOT BETWEEN 0 AND {PAIR_SUM}) AS out_of_range,
    dead_letters / messages AS dead_share, messages >= 20 AND 10 * dead_letters > messages AS alert
FROM windowed GROUP BY window_start"""


def stream_producer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize messages by producer; return each session with its throughput."""
    job = ProducerSessions(spark, new_work_folder(spark, "sessions"))
    return job.catch_up(RAW_MESSAGES.stream_in_portions(spark, data_dir)).sessions()


STREAM_PRODUCER_SESSIONS_SQL = f"""
WITH {RECORDS_CTE},
paused AS (
    SELECT *, appended_at - lag(appended_at) OVER (PARTITION BY producer_id ORDER BY appended_at)
        > INTERVAL 5 MINUTE AS opens
    FROM records WHERE producer_id IS NOT NULL),
numbered AS (
    SELECT *, sum(if(opens, 1, 0)) OVER (PARTITION BY producer_id ORDER BY appended_at) AS nth
    FROM paused)
SELECT producer_id, min(appended_at) AS first_at, max(appended_at) AS last_at,
    count(*) AS messages, count(*) - count(num) AS dead_letters,
    (messages - 1) / (nullif(epoch_us(last_at) - epoch_us(first_at), 0) / 1e6) AS per_second
FROM numbered GROUP BY producer_id, nth"""
