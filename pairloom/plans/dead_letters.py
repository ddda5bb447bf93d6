"""Queries on the dead-letter queue (DLQ) backlog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pairloom.jobs.redrive import Redrive
from pairloom.models.causes import label_backlog
from pairloom.models.clusters import cluster_letters
from pairloom.operators import dead_letters
from pairloom.plans.shared_sql import pair_totals_sql, with_event_number
from pairloom.settings import DEFAULT_SEED
from pairloom.sources.folders import new_work_folder
from pairloom.sources.tables import DLQ_BACKLOG, PAIRING_JOBS

SAMPLE_PER_JOB = 20
FREQUENT_ONE_IN = 100
CLUSTERS = 16


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish dead letters with recoverable formatting errors; return recovery counts per job."""
    redrive = Redrive(spark, new_work_folder(spark, "redrive"))
    redrive.run(DLQ_BACKLOG.read(spark, data_dir))
    return redrive.report(PAIRING_JOBS.read(spark, data_dir))


DEAD_LETTER_REDRIVE_SQL = rf"""
WITH tried AS MATERIALIZED (
    SELECT job_id, coalesce(num, try_cast(regexp_extract(
        try(decode(payload)),
        '^\x{{FEFF}}?[ \t\r\n]*([+-]?[0-9]+)(\.0+)?[ \t\r\n]*$', 1) AS BIGINT)) AS num
    FROM ({with_event_number("(SELECT DISTINCT * FROM dlq_backlog)")})),
taken AS MATERIALIZED (
    SELECT *, least(num, pair_sum - num) AS pair_key
    FROM tried JOIN pairing_jobs USING (job_id) WHERE num BETWEEN 0 AND pair_sum)
SELECT job_id, letters, recovered, letters - recovered AS still_dead,
    coalesce(sum(events), 0)::BIGINT AS in_range, coalesce(sum(pairs), 0)::BIGINT AS pairs
FROM (SELECT job_id, count(*) AS letters, count(num) AS recovered FROM tried GROUP BY ALL)
LEFT JOIN ({pair_totals_sql("taken", "job_id")}) USING (job_id) GROUP BY ALL"""


def dead_letter_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize dead letters by the character-class pattern of their payloads."""
    return dead_letters.summarize_dead_letter_patterns(
        DLQ_BACKLOG.read(spark, data_dir)
    )


DEAD_LETTER_PATTERNS_SQL = r"""
WITH letters AS (
    SELECT DISTINCT *, array_to_string([
        if(byte BETWEEN '20' AND '7E', chr(('0x' || byte)::INT), chr(1))
        FOR byte IN regexp_extract_all(hex(payload), '..')], '') AS text
    FROM dlq_backlog),
outlined AS (
    SELECT *, if(payload IS NULL, NULL, coalesce(array_to_string([
        CASE
            WHEN regexp_full_match(run, '[0-9]+') THEN '9'
            WHEN regexp_matches(run, '[A-Za-z ]') THEN 'a'
            WHEN run[1] = chr(1) THEN '?'
            ELSE run END
        FOR run IN regexp_extract_all(text, '[A-Za-z0-9 ]+|\x01+|.')], ''), '')) AS pattern
    FROM letters)
SELECT pattern, count(*) AS letters, count(DISTINCT payload) AS distinct_payloads,
    count(DISTINCT job_id) AS jobs, max(octet_length(payload)) AS longest_bytes,
    min(appended_at) AS first_seen, max(appended_at) AS last_seen
FROM outlined GROUP BY ALL"""


def dead_letter_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample twenty unlabelled dead letters per job for manual review, uniformly and reproducibly."""
    backlog = DLQ_BACKLOG.read(spark, data_dir)
    sample = dead_letters.sample_for_review(backlog, SAMPLE_PER_JOB, DEFAULT_SEED)
    return sample.select(
        "letter_id", "job_id", F.hex("payload").alias("payload_hex"), "candidates"
    )


def frequent_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payloads that account for at least 1% of dead letters."""
    frequent = dead_letters.frequent_payloads(
        DLQ_BACKLOG.read(spark, data_dir), FREQUENT_ONE_IN
    )
    return frequent.select(
        F.hex("payload").alias("payload_hex"),
        col("letters").alias("estimated_letters"),
        "total_letters",
    )


FREQUENT_DEAD_LETTERS_SQL = f"""
SELECT hex(payload) AS payload_hex, count(*) AS estimated_letters,
    (sum(count(*)) OVER ())::BIGINT AS total_letters
FROM (SELECT DISTINCT * FROM dlq_backlog WHERE payload IS NOT NULL) GROUP BY payload
QUALIFY estimated_letters * {FREQUENT_ONE_IN} >= total_letters"""


def dead_letter_cause_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each dead letter's failure cause with a model trained on hand-labelled examples."""
    predictions, _ = label_backlog(
        DLQ_BACKLOG.read(spark, data_dir), new_work_folder(spark, "causes")
    )
    return predictions.select("letter_id", "held_out", "predicted_cause")


def dead_letter_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster similar dead letters without using labels and return the cluster assignments."""
    return cluster_letters(DLQ_BACKLOG.read(spark, data_dir), CLUSTERS, DEFAULT_SEED)
