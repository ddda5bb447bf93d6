import math
import re
import string
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from pairloom.jobs.load_test import reconcile_message_counts, run_load_test
from pairloom.operators.generation import (
    generate_messages,
    inject_corruption,
    split_invalid_runs,
)
from pairloom.plans import producers
from pairloom.sources.topics import FolderTopic
from pairloom.streaming.producer import Publisher, generate_message_stream
from tests import brute_force
from tests.helpers import assert_rows, to_multiset, make_df, collect_payload_counts

RUN_SCHEMA = (
    "run_id BIGINT, message_count BIGINT, events_per_second BIGINT, lower_bound BIGINT,"
    " upper_bound BIGINT, corrupt_probability DOUBLE"
)


def assert_within_binomial_bounds(count, trials, probability):
    stddev = math.sqrt(trials * probability * (1 - probability))
    assert abs(count - trials * probability) <= 5 * stddev


def test_messages_are_numbered_and_scheduled_at_configured_rate(spark):
    runs = make_df(
        spark, RUN_SCHEMA, [(1, 2, 3, 6, 6, 0.0), (2, 0), (3, None), (4, -1)]
    )
    assert_rows(
        generate_messages(runs, seed=0),
        [(1, 0, b"Key 0", 333_333, b"6"), (1, 1, b"Key 1", 666_666, b"6")],
    )


def test_invalid_settings_are_rejected_with_reason(spark):
    settings = [(0, 0, 12), (1, 5, 4), (1, -1, 4), (1, 0, 2**32), (1, 0, 1, math.nan)]
    runs = make_df(
        spark, RUN_SCHEMA, [(n, 9, *setting) for n, setting in enumerate(settings)]
    )
    reasons = ["bad_rate", "bad_bounds", "bad_bounds", "bad_bounds", "bad_probability"]
    assert_rows(
        split_invalid_runs(runs)[1].select("run_id", "refusal"), enumerate(reasons)
    )
    assert generate_messages(runs, seed=0).isEmpty()


def test_default_runs_sample_uniformly_with_one_percent_corruption(spark):
    trials = 400_000
    payload_counts = collect_payload_counts(
        generate_messages(make_df(spark, RUN_SCHEMA, [(1, trials)]), seed=0)
    )
    for number in range(13):
        assert_within_binomial_bounds(
            payload_counts.pop(b"%d" % number), trials, 0.99 / 13
        )
    assert_within_binomial_bounds(len(payload_counts), trials, 0.01)
    assert all(
        re.fullmatch(rb"[A-Za-z0-9]{20}", payload) and n == 1
        for payload, n in payload_counts.items()
    )
    char_counts = Counter(b"".join(payload_counts).decode())
    for character in string.ascii_letters + string.digits:
        assert_within_binomial_bounds(
            char_counts[character], char_counts.total(), 1 / 62
        )


def test_random_values_depend_on_seed_not_partitioning(spark):
    runs = make_df(
        spark, RUN_SCHEMA, [(n, 50, 1, 0, 2**32 - 1, 0.3) for n in range(20)]
    )
    messages = generate_messages(runs, seed=1)
    assert to_multiset(messages) == to_multiset(
        generate_messages(runs.repartition(7), seed=1)
    )
    assert not collect_payload_counts(messages) & collect_payload_counts(
        generate_messages(runs, seed=2)
    )

    def corrupt_and_collect(df):
        return to_multiset(inject_corruption(df, 0.5, ["run_id", "msg_no"], seed=3))

    assert corrupt_and_collect(messages) == corrupt_and_collect(
        messages.repartition(3).sortWithinPartitions("payload")
    )


def test_corruption_probability_boundaries(spark):
    messages = make_df(spark, "seq BIGINT, payload BINARY", [(1, b"7"), (2, None)])
    assert_rows(
        inject_corruption(messages, 0, ["seq"], 0), [(1, b"7", False), (2, None, False)]
    )
    all_corrupted = inject_corruption(messages, 1, ["seq"], 0)
    assert_rows(all_corrupted.selectExpr("length(payload)"), [(20,), (20,)])
    for probability in (-0.1, 1.1, math.nan):
        with pytest.raises(ValueError, match="probability"):
            inject_corruption(messages, probability, ["seq"], 0)


def test_each_topic_has_expected_corruption_rate(spark, sample_dir):
    result = producers.inject_corruption(spark, sample_dir)
    counts = result.rollup("topic").agg(count_if("corrupted"), F.count("*"))
    for _, corrupted_count, event_count in counts.collect():
        assert_within_binomial_bounds(corrupted_count, event_count, 0.01)


def test_load_test_reconciles_message_counts(spark, folder):
    runs = make_df(
        spark, RUN_SCHEMA, [(1, 600, 1, 0, 20, 0.1), (2, 7, 1, 6, 6, 0.0), (3, 50, 0)]
    )
    report = run_load_test(runs, folder, 12, seed=0)
    published = collect_payload_counts(
        FolderTopic(f"{folder}/messages").read(spark)
    ).elements()
    numbers = [brute_force.parse_event_number(payload) for payload in published]
    pairs, unmatched = brute_force.pair_numbers(numbers, 12)
    out_of_range_count = sum(num is not None and num > 12 for num in numbers)
    assert_rows(
        report,
        [(607, numbers.count(None), out_of_range_count, len(pairs), len(unmatched))],
    )
    with pytest.raises(RuntimeError, match="accounted for"):
        reconcile_message_counts(
            messages=5, dead_letters=1, out_of_range=1, pairs=1, waiting=0
        )


def test_streaming_producer_publishes_consecutive_keys(spark, folder):
    topic = FolderTopic(f"{folder}/raw")
    stream = generate_message_stream(
        spark, events_per_second=50, upper_bound=0, corrupt_probability=0.0
    )
    query = Publisher(spark, f"{folder}/state", topic).start(stream)
    deadline = time.monotonic() + 60
    while topic.published(spark).isEmpty() and time.monotonic() < deadline:
        query.awaitTermination(1)
    query.stop()
    messages = to_multiset(topic.read(spark))
    assert messages and messages == Counter(
        (b"Key %d" % n, b"0") for n in range(len(messages))
    )


@pytest.mark.parametrize(
    "settings", [{"events_per_second": 0}, {"lower_bound": 13}, {"speed": 1}]
)
def test_streaming_producer_rejects_invalid_settings(spark, settings):
    with pytest.raises(ValueError, match="producer settings"):
        generate_message_stream(spark, **settings)
