"""Read, validate and carry over the balances saved by previous runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, shiftright, when, zeroifnull

from pairloom.functions.pairing import in_range, is_midpoint, pair_key, waiting_number
from pairloom.operators.matching import JOB_KEY_COLUMNS


def get_latest_changes(balance_log: DataFrame) -> DataFrame:
    """Return the latest change per key by ``change_id``, even if it zeroes the balance."""
    return balance_log.groupBy(*JOB_KEY_COLUMNS).agg(
        max_by("balance", "change_id").alias("balance"),
        F.max("change_id").alias("change_id"),
        max_by("saved_at", "change_id").alias("saved_at"),
    )


def validate_balances(balance_log: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return each saved non-zero balance with its job's ``present_sum`` and its ``fault``, if any.

    ``fault`` is the first failed check: 'no_job' if the job is unknown or has no sum, 'bad_key' if
    the key is out of range, 'bad_midpoint' if a midpoint's balance is not 1, and 'stale_sum' if the
    balance was saved under a different sum.
    """
    current_sums = jobs.select("job_id", col("pair_sum").alias("present_sum"))
    validation_error = (
        when(col("present_sum").isNull(), "no_job")
        .when(~col("pair_key").between(0, shiftright("pair_sum", 1)), "bad_key")
        .when(is_midpoint() & (col("balance") != 1), "bad_midpoint")
        .when(col("pair_sum") != col("present_sum"), "stale_sum")
    )
    return (
        get_latest_changes(balance_log)
        .filter(col("balance") != 0)
        .join(current_sums, "job_id", "left")
        .select(
            *JOB_KEY_COLUMNS, "balance", "present_sum", validation_error.alias("fault")
        )
    )


def split_invalid_balances(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated balances into valid rows, which a job can resume from, and invalid rows."""
    is_valid = col("fault").isNull()
    balances = validated.drop("present_sum")
    return balances.filter(is_valid).drop("fault"), balances.filter(~is_valid)


def count_carried_numbers(validated: DataFrame) -> DataFrame:
    """Count each job's unmatched numbers, regardless of the sum they were saved under.

    ``carried`` is the count per ``num``, and ``pair_sum`` is the job's current sum.
    """
    return (
        validated.filter(col("fault").isNull() | (col("fault") == "stale_sum"))
        .groupBy("job_id", "present_sum", waiting_number(col("balance")).alias("num"))
        .agg(F.sum(F.abs("balance")).alias("carried"))
        .withColumnRenamed("present_sum", "pair_sum")
    )


def summarize_carryover_outcomes(
    carryover: DataFrame, pair_totals: DataFrame
) -> DataFrame:
    """Return dropped, paired and waiting counts per carried-over number, given ``pair_totals``."""
    paired_count = zeroifnull("pairs") * when(is_midpoint(), 2).otherwise(1)
    dropped_count = when(in_range(), 0).otherwise(col("carried"))
    # A number above the sum gets a negative join key, which matches nothing in pair_totals.
    return (
        carryover.withColumn("pair_key", pair_key())
        .join(pair_totals.select(*JOB_KEY_COLUMNS, "pairs"), JOB_KEY_COLUMNS, "left")
        .select(
            "job_id",
            "num",
            "carried",
            dropped_count.alias("dropped"),
            paired_count.alias("paired"),
            (col("carried") - dropped_count - paired_count).alias("waiting"),
        )
    )
