from collections import Counter

import pytest

from pairloom.jobs.outputs import Outputs
from pairloom.operators.generation import build_keyed_messages
from pairloom.sources.topics import FolderBroker, KafkaBroker, open_broker
from pairloom.streaming.validate_and_pair import start_pairing
from tests.helpers import assert_rows, make_events_and_jobs
from tests.kafka_double import APPENDED_AT, FakeKafkaDataSource, read_stored_records


@pytest.mark.parametrize(
    "address", ["localhost:9092", "a:1, b:2", "SSL://host:9093", "[::1]:9092"]
)
def test_bootstrap_servers_resolve_to_kafka_broker(address):
    assert open_broker(address, maxOffsetsPerTrigger="5") == KafkaBroker(
        address, {"maxOffsetsPerTrigger": "5"}, "kafka"
    )


@pytest.mark.parametrize(
    "address", ["/data/topics", "./topics", "hdfs://namenode:8020/topics"]
)
def test_paths_resolve_to_folder_broker(address):
    assert open_broker(address) == FolderBroker(address)


@pytest.mark.parametrize("address", [None, "", "localhost"])
def test_rejects_invalid_broker_addresses(address):
    with pytest.raises(ValueError, match="broker address"):
        open_broker(address)


@pytest.mark.parametrize("name", [None, "", "../other", "a b"])
def test_rejects_invalid_topic_names(name):
    with pytest.raises(ValueError, match="topic name"):
        FolderBroker("/data").topic(name)


def test_folder_broker_routes_messages_by_topic_idempotently(spark, folder):
    events, _ = make_events_and_jobs(spark, [(12, [-3, None]), (12, [9])])
    broker = FolderBroker(folder)
    for _ in range(2):
        broker.publish(build_keyed_messages(events), "first")
    assert_rows(broker.topic("t0").read(spark), [(b"Key 0", b"-3"), (b"Key 1", None)])
    assert_rows(broker.topic("t1").read(spark), [(b"Key 0", b"9")])


def test_streaming_job_uses_kafka_connector_schema_and_options(spark, folder):
    spark.dataSource.register(FakeKafkaDataSource)
    broker = KafkaBroker(f"{folder}/cluster", connector=FakeKafkaDataSource.name())
    events, _ = make_events_and_jobs(spark, [(12, [3, None, 9, 13])])
    broker.publish(build_keyed_messages(events), "first")
    raw, pairs, dead_letters = map(broker.topic, ("t0", "pairs", "dlq"))
    query = start_pairing(
        spark, 12, raw, "group", Outputs(pairs, dead_letters), f"{folder}/state"
    )
    query.processAllAvailable()
    query.stop()

    assert Counter(read_stored_records(broker.servers, "t0"))[b"Key 2", b"9"] == 1
    assert read_stored_records(broker.servers, "dlq") == [(None, None)]
    expected_message = (
        0,
        0,
        None,
        b'{"low":3,"high":9}',
        APPENDED_AT.replace(tzinfo=None),
    )
    assert_rows(pairs.read(spark), [expected_message])
