"""Parquet input tables for the built-in queries, each with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pairloom.settings import BATCH_LIMIT_OPTIONS
from pairloom.sources.folders import stream_parquet

# Partition column for topic archives: the calendar day of appended_at.
DAY = "archive_day"


@dataclass(frozen=True)
class Table:
    """A table stored as ``<data_dir>/<name>.parquet``, which may be a file or a folder."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str, **options: str) -> DataFrame:
        """Read the table as a stream, starting from its earliest file."""
        return stream_parquet(spark, self.path(data_dir), self.schema, **options)

    def stream_in_portions(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Stream the table in size-limited micro-batches, for jobs that don't depend on order."""
        return self.stream(spark, data_dir, **BATCH_LIMIT_OPTIONS)


# Raw topic messages as delivered. Rows with the same partition and offset are duplicates.
RAW_MESSAGES = Table(
    "raw_messages",
    "partition_id BIGINT, msg_offset BIGINT, producer_id BIGINT, run_id BIGINT, msg_key BINARY,"
    " payload BINARY, created_at TIMESTAMP_NTZ, appended_at TIMESTAMP_NTZ",
)

# One row per producer run, with its settings and the number of messages it reported sending.
PRODUCER_RUNS = Table(
    "producer_runs",
    "run_id BIGINT, producer_id BIGINT, started_at TIMESTAMP_NTZ, events_per_second BIGINT,"
    " lower_bound BIGINT, upper_bound BIGINT, corrupt_probability DOUBLE, message_count BIGINT",
)

# Consumer group offset commits for the raw topic. A higher commit_id is more recent.
OFFSET_COMMITS = Table(
    "offset_commits",
    "commit_id BIGINT, group_id STRING, partition_id BIGINT, next_offset BIGINT,"
    " committed_at TIMESTAMP_NTZ",
)

# Decoded, unfiltered events from multiple topics. seq is unique and defines the arrival order.
NUMBER_EVENTS = Table(
    "number_events",
    "seq BIGINT, topic STRING, num BIGINT, event_time TIMESTAMP_NTZ, arrived_at TIMESTAMP_NTZ",
)

# Configuration of the jobs that pair those events.
PAIRING_JOBS = Table(
    "pairing_jobs",
    "job_id BIGINT, topic STRING, pair_sum BIGINT, group_id STRING, pair_topic STRING,"
    " dlq_topic STRING",
)

# Changelog of saved job balances. balance is the new value; null or 0 clears the entry.
BALANCE_LOG = Table(
    "balance_log",
    "change_id BIGINT, job_id BIGINT, pair_sum BIGINT, pair_key BIGINT, balance BIGINT,"
    " saved_at TIMESTAMP_NTZ",
)

# Messages from the jobs' pair topics. Rows with the same record_id are duplicates.
PAIR_MESSAGES = Table(
    "pair_messages",
    "record_id BIGINT, job_id BIGINT, payload BINARY, appended_at TIMESTAMP_NTZ",
)

# Messages from dead-letter topics, some manually labelled with their cause.
DLQ_BACKLOG = Table(
    "dlq_backlog",
    "letter_id BIGINT, job_id BIGINT, payload BINARY, appended_at TIMESTAMP_NTZ, cause STRING",
)

# Application events. props is a JSON string.
EVENTS = Table(
    "events", "event_id BIGINT, user_id BIGINT, event_type STRING, props STRING"
)
