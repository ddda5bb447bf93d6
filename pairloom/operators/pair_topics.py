"""Validate and reconcile the messages that jobs published to their pair topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, when

from pairloom.functions.arithmetic import sum_if
from pairloom.functions.pairing import complement
from pairloom.operators.matching import PAIR_SCHEMA
from pairloom.operators.records import decode_records
from pairloom.session import broadcast_if_small


def validate_pair_messages(messages: DataFrame, jobs: DataFrame) -> DataFrame:
    """Validate messages against their job's sum. ``verdict`` is 'ok' or the first failed check."""
    low = col("record.low")
    high = col("record.high")
    pair_sum = col("pair_sum")
    verdict = (
        when(col("error").isNotNull(), "undecodable")
        .when(low.isNull() | high.isNull(), "incomplete")
        .when(pair_sum.isNull(), "no_job")
        .when(~(low.between(0, pair_sum) & high.between(0, pair_sum)), "out_of_range")
        .when(low > high, "swapped")
        .when((low == high) & (complement(low) - high == 1), "odd_sum_defect")
        .when(complement(low) != high, "wrong_sum")
        .otherwise("ok")
    )
    return (
        decode_records(messages, PAIR_SCHEMA)
        .join(broadcast_if_small(jobs.select("job_id", "pair_sum")), "job_id", "left")
        .select(*messages.columns, verdict.alias("verdict"))
    )


def count_pair_payloads(messages: DataFrame) -> DataFrame:
    """Count each job's distinct records by payload, so identical pairs are parsed only once."""
    return (
        messages.select("record_id", "job_id", "payload")
        .distinct()
        .groupBy("job_id", "payload")
        .agg(count("*").alias("messages"), F.min("record_id").alias("first_record_id"))
    )


def summarize_verdicts(validated_counts: DataFrame) -> DataFrame:
    """Aggregate validated payload counts to a record count and first record ID per job and verdict."""
    return validated_counts.groupBy("job_id", "verdict").agg(
        F.sum("messages").alias("messages"),
        F.min("first_record_id").alias("first_record_id"),
    )


def find_equivalent_jobs(jobs: DataFrame) -> DataFrame:
    """Return jobs with the same topic and sum as an earlier job, with the earliest as baseline."""
    baselines = jobs.groupBy("topic", "pair_sum").agg(
        F.min("job_id").alias("baseline_job_id")
    )
    return (
        jobs.join(baselines, ["topic", "pair_sum"])
        .filter(col("job_id") != col("baseline_job_id"))
        .select("job_id", "baseline_job_id")
    )


def reconcile_equivalent_jobs(messages: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the pairs whose published count differs between a job and its baseline."""
    published_pairs = (
        decode_records(count_pair_payloads(messages), PAIR_SCHEMA)
        .select(col("job_id").alias("writer"), "record.low", "record.high", "messages")
        .dropna(subset=["low", "high"])
    )
    job_writers = find_equivalent_jobs(jobs).withColumn(
        "writer", explode(array("job_id", "baseline_job_id"))
    )
    is_baseline = col("writer") == col("baseline_job_id")
    return (
        published_pairs.join(job_writers, "writer")
        .groupBy("job_id", "low", "high", "baseline_job_id")
        .agg(
            sum_if(is_baseline, col("messages")).alias("baseline_pairs"),
            sum_if(~is_baseline, col("messages")).alias("job_pairs"),
        )
        .withColumn("difference", col("job_pairs") - col("baseline_pairs"))
        .filter(col("difference") != 0)
    )
