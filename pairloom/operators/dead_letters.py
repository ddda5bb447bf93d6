"""Dead-letter backlog analysis. Rows with the same ``letter_id`` are counted once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    octet_length,
    row_number,
)

from pairloom.functions.draws import row_hash
from pairloom.functions.payloads import parse_event_number, misformatted_number, outline
from pairloom.operators.fanout import optimization_barrier
from pairloom.sources.folders import materialize


def deduplicate_dead_letters(dead_letters: DataFrame, *columns: str) -> DataFrame:
    """Select ``letter_id`` and the given columns, dropping duplicate rows."""
    return dead_letters.select("letter_id", *columns).distinct()


def recover_numbers(dead_letters: DataFrame) -> DataFrame:
    """Add ``num`` for payloads that decode successfully or contain a misformatted integer."""
    payload = col("payload")
    recovered_num = coalesce(parse_event_number(payload), misformatted_number(payload))
    return dead_letters.withColumn("num", optimization_barrier(recovered_num))


def summarize_dead_letter_patterns(dead_letters: DataFrame) -> DataFrame:
    """Aggregate dead letters by payload pattern to identify common failure modes."""
    payload_stats = (
        deduplicate_dead_letters(dead_letters, "job_id", "payload", "appended_at")
        .groupBy("job_id", "payload")
        .agg(
            count("*").alias("letters"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
    )
    return (
        payload_stats.withColumn(
            "pattern", optimization_barrier(outline(col("payload")))
        )
        .groupBy("pattern")
        .agg(
            F.sum("letters").alias("letters"),
            count_distinct("payload").alias("distinct_payloads"),
            count_distinct("job_id").alias("jobs"),
            F.max(octet_length("payload")).cast("long").alias("longest_bytes"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def frequent_payloads(dead_letters: DataFrame, one_in_n: int) -> DataFrame:
    """Return exact counts for payloads with a relative frequency of at least ``1 / one_in_n``.

    Deduplication already shuffles every dead letter, so an approximate sketch would save little.
    """
    non_null_letters = deduplicate_dead_letters(
        dead_letters.filter(col("payload").isNotNull()), "payload"
    )
    counts = materialize(
        non_null_letters.groupBy("payload").agg(count("*").alias("letters")), "payloads"
    )
    with_total = counts.withColumn(
        "total_letters", counts.agg(F.sum("letters")).scalar()
    )
    return with_total.filter(col("letters") * one_in_n >= col("total_letters"))


def sample_for_review(
    dead_letters: DataFrame, max_per_job: int, seed: int
) -> DataFrame:
    """Sample up to ``max_per_job`` unlabelled dead letters per job, uniformly and reproducibly.

    The rows with the smallest hashes are selected. Spark applies the limit in each task before
    shuffling by job, so a job with most of the backlog does not cause skew.
    """
    candidates = deduplicate_dead_letters(
        dead_letters.filter(col("cause").isNull()), "job_id", "payload"
    )
    sample_window = Window.partitionBy("job_id").orderBy(
        row_hash(seed, "letter_id"), "letter_id"
    )
    candidate_counts = candidates.groupBy("job_id").agg(count("*").alias("candidates"))
    return (
        candidates.withColumn("ticket", row_number().over(sample_window))
        .filter(col("ticket") <= max_per_job)
        .join(candidate_counts, "job_id")
        .select("letter_id", "job_id", "payload", "candidates")
    )
