"""A file-backed fake of Spark's Kafka connector with the same schema and options.

No broker is started: "bootstrap servers" is a directory with one subdirectory per topic.
"""

import pickle
import sys
import time
from datetime import UTC, datetime
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

APPENDED_AT = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)


def read_stored_records(bootstrap_servers, topic):
    """Return a topic's (key, value) records in offset order."""
    files = sorted(Path(bootstrap_servers, topic).glob("*.records"))
    return [record for file in files for record in pickle.loads(file.read_bytes())]


def _read_kafka_rows(options):
    assert options["startingOffsets"] == "earliest"
    topic = options["subscribe"]
    records = read_stored_records(options["kafka.bootstrap.servers"], topic)
    return [
        (*record, topic, 0, offset, APPENDED_AT, 0)
        for offset, record in enumerate(records)
    ]


class FakeKafkaDataSource(DataSource):
    def schema(self):
        return (
            "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT,"
            " timestamp TIMESTAMP, timestampType INT"
        )

    def reader(self, schema):
        return FakeKafkaReader(self.options)

    def simpleStreamReader(self, schema):
        assert self.options["kafka.group.id"]
        return FakeKafkaStreamReader(self.options)

    def writer(self, schema, overwrite):
        assert {"topic", "value"} <= set(schema.names) and not overwrite
        return FakeKafkaWriter(self.options)


class OptionsMixin:
    def __init__(self, options):
        self.options = options


class FakeKafkaReader(OptionsMixin, DataSourceReader):
    def read(self, partition):
        yield from _read_kafka_rows(self.options)


class FakeKafkaStreamReader(OptionsMixin, SimpleDataSourceStreamReader):
    def initialOffset(self):
        return {"next": 0}

    def read(self, start):
        rows = _read_kafka_rows(self.options)
        return iter(rows[start["next"] :]), {"next": len(rows)}

    def readBetweenOffsets(self, start, end):
        return iter(_read_kafka_rows(self.options)[start["next"] : end["next"]])


class FakeKafkaWriter(OptionsMixin, DataSourceWriter):
    def write(self, rows):
        for row in rows:
            topic_dir = Path(self.options["kafka.bootstrap.servers"], row.topic)
            topic_dir.mkdir(parents=True, exist_ok=True)
            record = row.asDict().get("key"), row.value
            (topic_dir / f"{time.time_ns()}.records").write_bytes(
                pickle.dumps([record])
            )
        return WriterCommitMessage()
