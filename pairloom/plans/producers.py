"""Queries that generate raw messages or audit their producers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pairloom.functions.payloads import encode_number_payload
from pairloom.jobs.load_test import generate_topic, run_load_test
from pairloom.models.anomalies import rank_anomalous_runs
from pairloom.operators import backlog, gaps, generation, producers
from pairloom.plans.shared_sql import (
    DELIVERIES_CTE,
    RECORDS_CTE,
    RUNS_CTE,
    pair_totals_sql,
)
from pairloom.settings import DEFAULT_PAIR_SUM, DEFAULT_SEED, PRODUCER_DEFAULTS
from pairloom.sources.folders import new_work_folder
from pairloom.sources.tables import NUMBER_EVENTS, PRODUCER_RUNS, RAW_MESSAGES
from pairloom.sources.topics import FolderBroker


def _read_messages_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return RAW_MESSAGES.read(spark, data_dir), PRODUCER_RUNS.read(spark, data_dir)


def _cast_to_string(name: str) -> Column:
    return col(name).cast("string")


def publish_keyed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every event to its topic in the producers' wire format; return the messages."""
    broker = FolderBroker(new_work_folder(spark, "raw_topics"))
    broker.publish(
        generation.build_keyed_messages(NUMBER_EVENTS.read(spark, data_dir)), "initial"
    )
    return broker.read(spark).select(
        "topic", _cast_to_string("msg_key"), _cast_to_string("payload")
    )


PUBLISH_KEYED_MESSAGES_SQL = """
SELECT topic, 'Key ' || (row_number() OVER (PARTITION BY topic ORDER BY seq) - 1) AS msg_key,
    num::VARCHAR AS payload
FROM number_events"""


def generate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a raw topic from the producer run settings; return its messages."""
    runs = PRODUCER_RUNS.read(spark, data_dir)
    messages = generate_topic(runs, new_work_folder(spark, "generated"), DEFAULT_SEED)
    return messages.select(
        "run_id",
        "msg_no",
        _cast_to_string("msg_key"),
        "due_micros",
        _cast_to_string("payload"),
    )


def inject_corruption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the events as payloads and corrupt a random 1% of them."""
    messages = NUMBER_EVENTS.read(spark, data_dir).withColumn(
        "payload", encode_number_payload(col("num"))
    )
    probability = PRODUCER_DEFAULTS["corrupt_probability"]
    with_corruption = generation.inject_corruption(
        messages, probability, ["seq"], DEFAULT_SEED
    )
    return with_corruption.select(
        "seq", "topic", "corrupted", _cast_to_string("payload")
    )


def generate_and_pair_load_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the runs' messages, pair them as a stream and reconcile the message counts."""
    runs = PRODUCER_RUNS.read(spark, data_dir)
    return run_load_test(
        runs, new_work_folder(spark, "load_test"), DEFAULT_PAIR_SUM, DEFAULT_SEED
    )


def lost_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of producer sequence numbers that never reached the topic."""
    return gaps.lost_sends(*_read_messages_and_runs(spark, data_dir))


LOST_SENDS_SQL = """
WITH shown AS (
    SELECT run_id, try_cast(regexp_extract(
        try(decode(msg_key)), '^Key (0|[1-9][0-9]{0,17})$', 1) AS BIGINT) AS counter
    FROM raw_messages WHERE run_id IS NOT NULL AND counter IS NOT NULL),
expected AS (
    SELECT run_id, unnest(range(max(sends))) AS counter
    FROM (
        SELECT run_id, counter + 1 AS sends FROM shown
        UNION ALL
        SELECT run_id, message_count FROM producer_runs)
    GROUP BY run_id),
lost AS (
    SELECT *, counter - row_number() OVER (PARTITION BY run_id ORDER BY counter) AS stretch
    FROM expected ANTI JOIN shown USING (run_id, counter))
SELECT run_id, min(counter) AS first_missing, max(counter) AS last_missing, count(*) AS missing
FROM lost GROUP BY run_id, stretch"""


def repeated_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sends in the topic, which would be paired more than once."""
    duplicates = producers.find_duplicate_sends(RAW_MESSAGES.read(spark, data_dir))
    hex_columns = F.hex("msg_key").alias("key_hex"), F.hex("payload").alias(
        "payload_hex"
    )
    return duplicates.select(
        "run_id", *hex_columns, "records", "first_at", "spread_micros"
    )


REPEATED_SENDS_SQL = """
SELECT run_id, hex(msg_key) AS key_hex, hex(payload) AS payload_hex,
    count(DISTINCT (partition_id, msg_offset)) AS records, min(appended_at) AS first_at,
    epoch_us(max(appended_at)) - epoch_us(first_at) AS spread_micros
FROM raw_messages WHERE run_id IS NOT NULL AND msg_key IS NOT NULL
GROUP BY run_id, msg_key, payload HAVING records > 1"""


def producer_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each producer run's messages against its settings; return statistics and a verdict."""
    return producers.audit_runs(*_read_messages_and_runs(spark, data_dir))


PRODUCER_RUN_AUDIT_SQL = f"""
WITH {RECORDS_CTE}, {RUNS_CTE}
SELECT run_id, count(msg_offset) AS messages, count(msg_offset) - count(num) AS dead_letters,
    count(*) FILTER (num < lower OR num > upper) AS outside_bounds,
    min(num) AS min_num, max(num) AS max_num, CASE
        WHEN isnan(p) OR NOT (good_bounds AND p BETWEEN 0 AND 1 AND rate >= 1) THEN 'bad_settings'
        WHEN messages = 0 THEN 'silent'
        WHEN outside_bounds > 0 THEN 'out_of_bounds'
        WHEN dead_letters - messages * p > 1 + 4 * sqrt(messages * p * (1 - p)) THEN 'excess_junk'
        ELSE 'ok' END AS verdict
FROM runs LEFT JOIN records USING (run_id) GROUP BY run_id, good_bounds, p, rate"""


def payload_uniformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chi-square statistic for the uniformity of each producer run's numbers."""
    return producers.compute_uniformity_chi_square(
        *_read_messages_and_runs(spark, data_dir)
    )


PAYLOAD_UNIFORMITY_SQL = f"""
WITH {RECORDS_CTE}, {RUNS_CTE},
counts AS (
    SELECT run_id, upper - lower + 1 AS possible_values, count(*) AS n,
        sum(count(*)) OVER (PARTITION BY run_id) / possible_values AS expected
    FROM runs JOIN records USING (run_id) WHERE good_bounds AND num BETWEEN lower AND upper
    GROUP BY run_id, lower, upper, num)
SELECT run_id, sum(n)::BIGINT AS draws, possible_values, count(*) AS seen_values,
    sum((n - expected) ** 2 / expected) + (possible_values - count(*)) * expected AS chi_square
FROM counts GROUP BY run_id, possible_values, expected"""


def producer_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the backlog to producers by comparing their balances with the topic's."""
    return backlog.producer_imbalance(
        RAW_MESSAGES.read(spark, data_dir), DEFAULT_PAIR_SUM
    )


PRODUCER_IMBALANCE_SQL = f"""
WITH {DELIVERIES_CTE}
SELECT producer_id, pair_key, own.events AS event_count, own.pairs AS own_pairs,
    own.balance AS own_balance, whole.balance AS topic_balance
FROM ({pair_totals_sql("taken", "producer_id")}) own JOIN ({pair_totals_sql("taken")}) whole USING (pair_key)"""


def unusual_producer_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank producer runs by anomalies in their values, dead-letter rate, send rate and delay."""
    return rank_anomalous_runs(*_read_messages_and_runs(spark, data_dir))
