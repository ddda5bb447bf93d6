"""Streaming job: dead-letter malformed messages, drop out-of-range numbers and pair the rest."""

from urllib.parse import quote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pairloom.jobs.matcher import Matcher
from pairloom.jobs.outputs import Outputs
from pairloom.operators.ingest import split_dead_letters, count_and_decode_payloads
from pairloom.operators.matching import take_events
from pairloom.session import cached
from pairloom.settings import check_pair_sum
from pairloom.sources.topics import Topic, open_broker
from pairloom.streaming.base import StreamJob


class ValidateAndPair(StreamJob):
    """Publishes each pair in the micro-batch that completes it, and each dead letter unchanged.

    Each micro-batch is read once and aggregated to counts per payload, from which both outputs and
    the new balances are derived. If ``outputs`` is omitted, they are written to the job's folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pair_sum: int,
        outputs: Outputs | None = None,
    ):
        super().__init__(spark, folder, pair_sum=check_pair_sum(pair_sum))
        self.pair_sum = pair_sum
        self.outputs = outputs or Outputs.in_folder(folder)
        self.matcher = Matcher(spark, f"{folder}/balances")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("payload")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(count_and_decode_payloads(batch)) as payload_counts:
            numbers, dead_letters = split_dead_letters(payload_counts)
            match_results = self.matcher.advance(
                take_events(numbers, self.pair_sum), batch_id, "copies"
            )
            self.outputs.publish(match_results, dead_letters, self.label(batch_id))


def start_pairing(
    spark: SparkSession,
    pair_sum: int,
    source: Topic,
    group_id: str,
    outputs: Outputs,
    state_root: str,
    **trigger: object,
) -> StreamingQuery:
    """Start or resume the live job. Each consumer group has its own state under ``state_root``."""
    if not group_id:
        raise ValueError("the consumer group is missing")
    if source in (outputs.pairs, outputs.dead_letters):
        raise ValueError("a job cannot write to the topic that it reads")
    job = ValidateAndPair(
        spark, f"{state_root}/group={quote_plus(group_id)}", pair_sum, outputs
    )
    return job.start(source.subscribe(spark, group_id), **trigger)


def start_on_broker(
    spark: SparkSession,
    *,
    brokers: str,
    group_id: str,
    raw_topic: str,
    pair_topic: str,
    dead_letter_topic: str,
    pair_sum: int,
    state_root: str,
    broker_options: dict[str, str] | None = None,
    **trigger: object,
) -> StreamingQuery:
    """Run :func:`start_pairing` with three named topics on a Kafka or file-based broker."""
    broker = open_broker(brokers, **(broker_options or {}))
    outputs = Outputs(broker.topic(pair_topic), broker.topic(dead_letter_topic))
    source = broker.topic(raw_topic)
    return start_pairing(
        spark, pair_sum, source, group_id, outputs, state_root, **trigger
    )
