"""Reprocess dead letters that were rejected only because of their formatting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pairloom.functions.payloads import encode_number_payload
from pairloom.operators.dead_letters import deduplicate_dead_letters, recover_numbers
from pairloom.operators.ingest import split_dead_letters, count_and_decode_payloads
from pairloom.operators.matching import (
    count_sides,
    filter_and_key_events,
    compute_pairs_and_balances,
)
from pairloom.operators.totals import union_and_sum
from pairloom.session import cached, rebalance_for_write
from pairloom.sources.stores import AppendLog

_DEAD_LETTER_SCHEMA = "letter_id BIGINT, job_id BIGINT, payload BINARY"


class Redrive:
    """Republishes recovered numbers per job and stores unrecoverable dead letters unchanged."""

    def __init__(self, spark: SparkSession, folder: str):
        self.recovered = AppendLog(
            spark, f"{folder}/recovered", _DEAD_LETTER_SCHEMA, ["job_id"]
        )
        self.still_dead = AppendLog(spark, f"{folder}/still_dead", _DEAD_LETTER_SCHEMA)

    def run(self, dead_letters: DataFrame) -> None:
        """Process dead letters, skipping those handled by an earlier run."""
        batch_id = max(self.recovered.next_batch_id(), self.still_dead.next_batch_id())
        processed = self.recovered.read().unionByName(self.still_dead.read())
        unprocessed = deduplicate_dead_letters(dead_letters, "job_id", "payload").join(
            processed, "letter_id", "anti"
        )
        with cached(recover_numbers(unprocessed)) as parsed:
            numbers, unrecoverable = split_dead_letters(parsed)
            messages = numbers.withColumn(
                "payload", encode_number_payload(col("num"))
            ).drop("num")
            self.recovered.append(rebalance_for_write(messages, "job_id"), batch_id)
            self.still_dead.append(unrecoverable, batch_id)

    def report(self, jobs: DataFrame) -> DataFrame:
        """Count each job's recovered and remaining dead letters, and pairs of recovered numbers."""
        numbers = count_and_decode_payloads(self.recovered.read(), "job_id")
        events = filter_and_key_events(
            numbers.join(jobs.select("job_id", "pair_sum"), "job_id")
        )
        pair_counts = compute_pairs_and_balances(
            count_sides(events, ["job_id"], "copies")
        )
        totals = union_and_sum(
            ["job_id"],
            numbers.select("job_id", col("copies").alias("recovered")),
            self.still_dead.read().select("job_id", lit(1).alias("still_dead")),
            pair_counts.select("job_id", col("arrivals").alias("in_range"), "pairs"),
        )
        dead_letter_count = (col("recovered") + col("still_dead")).alias("letters")
        return totals.select(
            "job_id", dead_letter_count, "recovered", "still_dead", "in_range", "pairs"
        )
