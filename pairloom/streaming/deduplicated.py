"""Streaming pairing job for topics with duplicates from redeliveries and producer retries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, xxhash64

from pairloom.functions.payloads import parse_key_counter
from pairloom.jobs.outputs import Outputs
from pairloom.operators.ingest import POSITION_COLUMNS, count_and_decode_payloads
from pairloom.operators.matching import count_pair_messages, take_events
from pairloom.operators.totals import union_and_sum
from pairloom.session import run_concurrently
from pairloom.sources.stores import AppendLog, parse_column_names
from pairloom.streaming.unique_log import DeduplicatedLog, compute_page_id
from pairloom.streaming.validate_and_pair import ValidateAndPair

_DEDUP_KEY_SCHEMA = "run_id BIGINT, msg_key BINARY, partition_id BIGINT, msg_offset BIGINT, payload BINARY"


class DeduplicatedPairing(ValidateAndPair):
    """Deduplicates messages across all micro-batches before pairing them.

    Messages with a run ID and a message key are deduplicated on those fields and the payload. All
    others are deduplicated by partition and offset. Previously seen keys are persisted in a log.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pair_sum: int,
        outputs: Outputs | None = None,
    ):
        super().__init__(spark, folder, pair_sum, outputs)
        page_id = xxhash64(
            compute_page_id("run_id", parse_key_counter(col("msg_key"))),
            compute_page_id("partition_id", col("msg_offset")),
        )
        self.seen = DeduplicatedLog(
            spark,
            f"{folder}/seen",
            _DEDUP_KEY_SCHEMA,
            identity=parse_column_names(_DEDUP_KEY_SCHEMA),
            page=page_id,
        )
        self.intake = AppendLog(
            spark,
            f"{folder}/intake",
            "pair_key BIGINT, deliveries BIGINT, messages BIGINT",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        has_run_and_key = col("run_id").isNotNull() & col("msg_key").isNotNull()
        return stream.select(
            *(
                when(has_run_and_key, col(name)).alias(name)
                for name in ("run_id", "msg_key")
            ),
            *(
                when(~has_run_and_key, col(name)).alias(name)
                for name in POSITION_COLUMNS
            ),
            "payload",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        deduped = self.seen.admit(batch, batch_id)
        input_counts = union_and_sum(
            ["pair_key"],
            self._per_key(batch, "deliveries"),
            self._per_key(deduped, "messages"),
        )
        run_concurrently(
            self.spark,
            partial(super().process, deduped, batch_id),
            partial(self.intake.append, input_counts, batch_id),
        )

    def report(self) -> DataFrame:
        """Return the unique message, duplicate and pair counts and the balance per pair key."""
        duplicate_count = (col("deliveries") - col("messages")).alias("copies_dropped")
        pair_counts = count_pair_messages(self.outputs.pairs.published(self.spark))
        return union_and_sum(
            ["pair_key"],
            self.intake.read().select("pair_key", "messages", duplicate_count),
            pair_counts.select(col("low").alias("pair_key"), "pairs"),
            self.matcher.balances().select("pair_key", "balance"),
        )

    def _per_key(self, messages: DataFrame, count_column: str) -> DataFrame:
        keyed_events = take_events(count_and_decode_payloads(messages), self.pair_sum)
        return keyed_events.select("pair_key", col("copies").alias(count_column))
