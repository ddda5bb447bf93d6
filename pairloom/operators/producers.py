"""Audit the messages that producers sent against their settings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, when, zeroifnull

from pairloom.functions.arithmetic import micros_between, sum_if
from pairloom.operators.generation import validate_runs
from pairloom.operators.ingest import decode_events, deduplicate_records

# A run may exceed its expected corrupt count by this many standard deviations, plus one message.
MAX_CORRUPT_STDDEVS = 4


def count_sent_numbers(messages: DataFrame) -> DataFrame:
    """Count records per run and ``num`` as ``copies``. A null ``num`` means a corrupt payload."""
    decoded = decode_events(messages.filter(col("run_id").isNotNull()))
    records = deduplicate_records(decoded, "run_id", "num")
    return records.groupBy("run_id", "num").agg(count("*").alias("copies"))


def audit_runs(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Give each run a verdict: 'bad_settings', 'silent', 'out_of_bounds', 'excess_junk' or 'ok'."""
    num = col("num")
    record_count = zeroifnull("copies")
    run_stats = (
        validate_runs(runs)
        .join(count_sent_numbers(messages), "run_id", "left")
        .groupBy("run_id", "corrupt_probability", "refusal")
        .agg(
            F.sum(record_count).alias("messages"),
            sum_if(num.isNull(), record_count).alias("dead_letters"),
            sum_if(~_within_bounds(), record_count).alias("outside_bounds"),
            F.min(num).alias("min_num"),
            F.max(num).alias("max_num"),
        )
    )
    expected_corrupt = col("messages") * col("corrupt_probability")
    tolerance = 1 + MAX_CORRUPT_STDDEVS * sqrt(
        expected_corrupt * (1 - col("corrupt_probability"))
    )
    verdict = (
        when(col("refusal").isNotNull(), "bad_settings")
        .when(col("messages") == 0, "silent")
        .when(col("outside_bounds") > 0, "out_of_bounds")
        .when(col("dead_letters") - expected_corrupt > tolerance, "excess_junk")
        .otherwise("ok")
    )
    return run_stats.withColumn("verdict", verdict).drop(
        "corrupt_probability", "refusal"
    )


def compute_uniformity_chi_square(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square for each run against a uniform distribution over its bounds.

    Unobserved values all contribute equally, so wide ranges never need to be enumerated.
    """
    frequency = col("copies").cast("decimal(18, 0)")
    possible_values = (col("upper_bound") - col("lower_bound") + 1).alias(
        "possible_values"
    )
    run_stats = (
        validate_runs(runs)
        .filter(~col("refusal").eqNullSafe("bad_bounds"))
        .join(count_sent_numbers(messages), "run_id")
        .filter(_within_bounds())
        .groupBy("run_id", possible_values)
        .agg(
            F.sum("copies").alias("draws"),
            count("*").alias("seen_values"),
            F.sum(frequency * frequency).alias("squares"),
        )
    )
    # Subtract as decimals to avoid precision loss: the two terms are large and nearly equal.
    sample_size = col("draws").cast("decimal(18, 0)")
    numerator = col("squares") * col("possible_values") - sample_size * sample_size
    chi_square = numerator.cast("double") / sample_size
    return run_stats.select(
        "run_id",
        "draws",
        "possible_values",
        "seen_values",
        chi_square.alias("chi_square"),
    )


def find_duplicate_sends(messages: DataFrame) -> DataFrame:
    """Return messages duplicated by producer retries, with the time from first to last record.

    Each duplicate is an extra event for the matcher unless the job deduplicates its input.
    """
    id_cols = ["run_id", "msg_key", "payload"]
    first_at = F.min("appended_at")
    last_at = F.max("appended_at")
    return (
        deduplicate_records(
            messages.dropna(subset=["run_id", "msg_key"]), *id_cols, "appended_at"
        )
        .groupBy(*id_cols)
        .agg(
            count("*").alias("records"),
            first_at.alias("first_at"),
            micros_between(first_at, last_at).alias("spread_micros"),
        )
        .filter(col("records") > 1)
    )


def _within_bounds() -> Column:
    return col("num").between(col("lower_bound"), col("upper_bound"))
