"""Reprocess a stored raw topic in one batch run."""

from pyspark.sql import DataFrame, SparkSession

from pairloom.jobs.outputs import Outputs
from pairloom.operators.ingest import split_dead_letters, count_and_decode_payloads
from pairloom.operators.matching import (
    count_sides,
    compute_pairs_and_balances,
    take_events,
)
from pairloom.session import cached
from pairloom.settings import check_pair_sum
from pairloom.sources.folders import pin_settings
from pairloom.sources.topics import FolderTopic


def replay(
    spark: SparkSession,
    pair_sum: int,
    source: FolderTopic,
    outputs: Outputs,
    initial_balances: DataFrame | None = None,
) -> None:
    """Read all of ``source`` once, and write its pairs and dead letters to two folder topics.

    ``initial_balances`` holds the balances carried over from records no longer in the source.

    The replay is idempotent: a rerun writes only missing output. Existing outputs are rejected,
    rather than mixed or overwritten, if they were written with a different ``pair_sum`` or before
    a source file was added, removed or rewritten.
    """
    check_pair_sum(pair_sum)
    messages = source.read(spark)
    fingerprint = source.fingerprint(spark)
    for output in (outputs.pairs, outputs.dead_letters):
        pin_settings(spark, output.path, pair_sum=pair_sum, source_files=fingerprint)
    with cached(count_and_decode_payloads(messages)) as decoded_counts:
        numbers, dead_letters = split_dead_letters(decoded_counts)
        counts = count_sides(take_events(numbers, pair_sum), copies="copies")
        outputs.publish(
            compute_pairs_and_balances(counts, initial_balances), dead_letters, "replay"
        )
