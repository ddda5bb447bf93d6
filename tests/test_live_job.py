"""Tests for the validate-and-pair job across batches, restarts and failures. Corrupt input is synthetic."""

import shutil
from collections import Counter
from dataclasses import dataclass, replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pairloom.jobs.outputs import Outputs
from pairloom.operators.ingest import decode_events
from pairloom.sources.topics import FolderTopic
from pairloom.streaming.deduplicated import DeduplicatedPairing
from pairloom.streaming.stateful_match import (
    read_checkpointed_balances,
    match_pair_stream,
)
from pairloom.streaming.validate_and_pair import ValidateAndPair, start_pairing
from tests.helpers import (
    MicroBatchFeed,
    assert_rows,
    collect_payload_counts,
    make_raw_rows,
)

# Per micro-batch: (input payloads, newly completed pairs, new dead letters, closing balances).
# The payloads include synthetic corrupt values.
MICRO_BATCHES = [
    ([b"3", b"3", b"6", b"junk", b"13"], [], [b"junk"], {3: -2, 6: 1}),
    (
        [b"9", b'{"num":6}', b"12", b"\xff\xfe", None],
        [(3, 9), (6, 6)],
        [b"\xff\xfe", None],
        {0: 1, 3: -1},
    ),
    ([b"9", b"9", b"0", b"6"], [(0, 12), (3, 9)], [], {3: 1, 6: 1}),
]


def to_pair_payloads(pairs):
    return Counter(b'{"low":%d,"high":%d}' % pair for pair in pairs)


@pytest.fixture
def feed(spark, folder):
    return MicroBatchFeed(spark, f"{folder}/raw")


def test_restart_resumes_from_checkpoint(spark, folder, feed):
    pairs, dead_letters = [], []
    for payloads, new_pairs, new_dead_letters, balances in MICRO_BATCHES:
        job = ValidateAndPair(spark, folder, 12).catch_up(
            feed.add(make_raw_rows(payloads))
        )
        pairs += new_pairs
        dead_letters += new_dead_letters
        assert collect_payload_counts(
            job.outputs.pairs.published(spark)
        ) == to_pair_payloads(pairs)
        assert collect_payload_counts(
            job.outputs.dead_letters.published(spark)
        ) == Counter(dead_letters)
        assert_rows(job.matcher.balances().drop("pair_sum"), list(balances.items()))
    assert job.outputs.pairs.published(spark).filter("msg_key IS NOT NULL").isEmpty()

    files = set(Path(folder).rglob("*.parquet"))
    ValidateAndPair(spark, folder, 12).catch_up(feed.stream())
    assert set(Path(folder).rglob("*.parquet")) == files
    with pytest.raises(ValueError, match="pair_sum"):
        ValidateAndPair(spark, folder, 13)


def test_rejects_state_with_missing_checkpoint(spark, folder, feed):
    job = ValidateAndPair(spark, folder, 12).catch_up(feed.stream())
    shutil.rmtree(f"{folder}/checkpoint")
    with pytest.raises(ValueError, match="was replaced"):
        job.catch_up(feed.stream())


@dataclass(frozen=True)
class FailAfterWriteTopic(FolderTopic):
    def publish(self, messages, label):
        super().publish(messages, label)
        raise OSError("connection lost")


def test_retry_of_partially_failed_batch_is_idempotent(spark, folder, feed):
    job = ValidateAndPair(spark, folder, 12).catch_up(
        feed.add(make_raw_rows([b"3", b"3"]))
    )
    failing_outputs = replace(
        job.outputs, pairs=FailAfterWriteTopic(job.outputs.pairs.path)
    )
    failing_job = ValidateAndPair(spark, folder, 12, failing_outputs)
    with pytest.raises(StreamingQueryException, match="connection lost"):
        failing_job.catch_up(feed.add(make_raw_rows([b"9", b"junk"])))
    job.catch_up(feed.add(make_raw_rows([b"9", b"9"])))
    assert collect_payload_counts(
        job.outputs.pairs.published(spark)
    ) == to_pair_payloads([(3, 9), (3, 9)])
    assert collect_payload_counts(job.outputs.dead_letters.published(spark)) == {
        b"junk": 1
    }
    assert_rows(job.matcher.waiting_numbers(), [(9, 1)])


def test_consumer_groups_are_independent_and_may_share_outputs(spark, folder, feed):
    feed.add(make_raw_rows([b"6", b"6", b"7"]))
    source = FolderTopic(f"{folder}/raw")
    outputs = Outputs.in_folder(folder)
    for group, pair_sum in [("even", 12), ("odd/new", 13), ("even", 12)]:
        start_pairing(
            spark, pair_sum, source, group, outputs, folder, availableNow=True
        ).awaitTermination()
    assert collect_payload_counts(outputs.pairs.read(spark)) == to_pair_payloads(
        [(6, 6), (6, 7)]
    )


@pytest.mark.parametrize(
    ("pair_sum", "group", "topics", "complaint"),
    [
        (None, "g", "abc", "pair sum"),
        ("twelve", "g", "abc", "pair sum"),
        (12, "", "abc", "consumer group"),
        (12, "g", "abb", "separate outputs"),
        (12, "g", "aba", "topic that it reads"),
    ],
)
def test_rejects_invalid_parameters(spark, folder, pair_sum, group, topics, complaint):
    source, pairs, dead_letters = (FolderTopic(f"{folder}/{name}") for name in topics)
    with pytest.raises(ValueError, match=complaint):
        start_pairing(
            spark, pair_sum, source, group, Outputs(pairs, dead_letters), folder
        )
    assert not list(Path(folder).iterdir())


def test_state_store_matcher_emits_same_pairs_across_restarts(spark, folder, feed):
    pairs, checkpoint = [], f"{folder}/checkpoint"
    for payloads, new_pairs, _, balances in MICRO_BATCHES:
        writer = match_pair_stream(
            decode_events(feed.add(make_raw_rows(payloads))), 12
        ).writeStream
        writer.trigger(availableNow=True).start(
            f"{folder}/pairs", "parquet", checkpointLocation=checkpoint
        ).awaitTermination()
        pairs += new_pairs
        assert_rows(spark.read.parquet(f"{folder}/pairs"), pairs)
        assert_rows(
            read_checkpointed_balances(spark, checkpoint), list(balances.items())
        )


def test_deduplicates_across_restarts(spark, folder, feed):
    key_fields = {"run_id": 1, "msg_key": b"Key 0"}
    initial_rows = make_raw_rows([b"3", None], 0, **key_fields) + make_raw_rows(
        [b"3", b"junk"], 2
    )
    resent_rows = make_raw_rows([b"3", None], 10, **key_fields)
    new_rows = make_raw_rows([b"9"], 20, **key_fields) + make_raw_rows(
        [b"9", b"9", b"junk"], 21, run_id=1
    )
    for rows in (initial_rows, resent_rows, initial_rows + new_rows):
        job = DeduplicatedPairing(spark, folder, 12).catch_up(feed.add(rows))
    assert_rows(job.report(), [(3, 5, 3, 2, 1)])
    assert collect_payload_counts(job.outputs.dead_letters.published(spark)) == {
        None: 1,
        b"junk": 2,
    }
