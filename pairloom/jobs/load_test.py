"""Generate a raw topic from producer settings, and put the live job under that load."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pairloom.functions.arithmetic import sum_if
from pairloom.functions.pairing import in_range
from pairloom.operators.generation import generate_messages, split_invalid_runs
from pairloom.operators.ingest import count_and_decode_payloads
from pairloom.operators.matching import with_pair_sum
from pairloom.operators.totals import union_and_sum
from pairloom.sources.folders import write_new
from pairloom.sources.topics import FolderTopic
from pairloom.streaming.validate_and_pair import ValidateAndPair

log = logging.getLogger(__name__)


def generate_topic(runs: DataFrame, folder: str, seed: int) -> DataFrame:
    """Write the runs' messages to ``<folder>/messages`` and read them back.

    Runs with invalid settings are skipped and written to ``<folder>/refused_runs``.
    """
    invalid_run_count = write_new(
        split_invalid_runs(runs)[1], f"{folder}/refused_runs"
    ).count()
    if invalid_run_count:
        log.warning(
            "refused %d producer runs, see %s/refused_runs", invalid_run_count, folder
        )
    return write_new(generate_messages(runs, seed), f"{folder}/messages")


def run_load_test(runs: DataFrame, folder: str, pair_sum: int, seed: int) -> DataFrame:
    """Generate messages, pair them as a stream and reconcile the counts, raising on a mismatch."""
    spark = runs.sparkSession
    messages = generate_topic(runs, folder, seed)
    job = ValidateAndPair(spark, folder, pair_sum)
    job.catch_up(FolderTopic(f"{folder}/messages").subscribe(spark, "load-test"))
    input_counts = with_pair_sum(count_and_decode_payloads(messages), pair_sum).agg(
        F.sum("copies").alias("messages"),
        sum_if(~in_range(), col("copies")).alias("out_of_range"),
    )
    counts = union_and_sum(
        [],
        input_counts,
        job.outputs.dead_letters.published(spark).select(lit(1).alias("dead_letters")),
        job.outputs.pairs.published(spark).select(lit(1).alias("pairs")),
        job.matcher.waiting_numbers().select("waiting"),
    ).select("messages", "dead_letters", "out_of_range", "pairs", "waiting")
    reconciliation = write_new(counts, f"{folder}/account")
    reconcile_message_counts(**reconciliation.first().asDict())
    return reconciliation


def reconcile_message_counts(
    messages: int, dead_letters: int, out_of_range: int, pairs: int, waiting: int
) -> None:
    """Raise unless every message is counted as dead-lettered, out of range, paired or unmatched."""
    accounted_count = dead_letters + out_of_range + 2 * pairs + waiting
    if accounted_count != messages:
        raise RuntimeError(
            f"{messages} messages were published but {accounted_count} are accounted for"
        )
