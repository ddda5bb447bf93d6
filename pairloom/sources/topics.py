"""A common interface for Kafka and file-based message topics.

Messages are rows with a binary ``payload`` and an optional binary ``msg_key``. Jobs publish in
labelled batches. File-based topics deduplicate batches by label, so their output is exactly-once.
Kafka output is at-least-once: a batch retried after a failure can produce duplicates.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, lit, unix_micros, xxhash64

from pairloom.functions.arithmetic import from_epoch_micros
from pairloom.session import rebalance_for_write, create_empty_df
from pairloom.sources.folders import (
    exists,
    write_partitions_once,
    stream_parquet,
    unescape_partitions,
    write_once,
)

MESSAGE_SCHEMA = "msg_key BINARY, payload BINARY"

# Valid Kafka topic names.
_TOPIC_NAME_PATTERN = re.compile(r"[A-Za-z0-9._-]{1,249}")
_KAFKA_SERVER_PATTERN = re.compile(r"(\w+://)?[^/]+:\d+")


class Topic(Protocol):
    """The interface for a job's message source or sink."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""

    def subscribe(self, spark: SparkSession, group_id: str) -> DataFrame:
        """Stream the topic's messages, starting from the earliest."""

    def publish(self, messages: DataFrame, label: str) -> None:
        """Append a batch of messages, blocking until all of them are written."""

    def published(self, spark: SparkSession) -> DataFrame:
        """Like :meth:`read`, but for an output topic that may not exist until its first batch."""


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet topic. ``options`` configure the stream reader (e.g. ``maxBytesPerTrigger``)."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(MESSAGE_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(self.path)
        )

    def subscribe(self, spark: SparkSession, group_id: str) -> DataFrame:
        return stream_parquet(
            spark, self.path, MESSAGE_SCHEMA, recursiveFileLookup="true", **self.options
        )

    def publish(self, messages: DataFrame, label: str) -> None:
        write_once(messages, f"{self.path}/batch={label}")

    def published(self, spark: SparkSession) -> DataFrame:
        return (
            self.read(spark)
            if exists(spark, self.path)
            else create_empty_df(spark, MESSAGE_SCHEMA)
        )

    def fingerprint(self, spark: SparkSession) -> int | None:
        """Hash the path, size and modification time of all files to detect changes."""
        files_df = spark.read.load(self.path, "binaryFile", recursiveFileLookup="true")
        return files_df.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[0]


@dataclass(frozen=True)
class FolderBroker:
    """A file-based broker that stores each topic under ``<root>/topic=<name>``."""

    root: str
    options: Mapping[str, str] = field(default_factory=dict)

    def topic(self, name: str) -> FolderTopic:
        return FolderTopic(f"{self.root}/topic={_check_topic_name(name)}", self.options)

    def publish(self, messages: DataFrame, label: str) -> None:
        """Append each message to the topic named in its ``topic`` column."""
        write_partitions_once(
            rebalance_for_write(messages, "topic"), "topic", self.root, f"batch={label}"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read messages from all topics, with a ``topic`` column."""
        stored_df = spark.read.schema(f"{MESSAGE_SCHEMA}, topic STRING").parquet(
            self.root
        )
        return unescape_partitions(stored_df, ["topic"]).select(
            "topic", "msg_key", "payload"
        )


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka cluster. ``options`` configure the connector (``maxOffsetsPerTrigger``, security)."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def topic(self, name: str) -> "KafkaTopic":
        return KafkaTopic(self, _check_topic_name(name))

    def publish(self, messages: DataFrame, label: str) -> None:
        """Append each message to the topic named in its ``topic`` column."""
        records_df = messages.withColumnsRenamed({"msg_key": "key", "payload": "value"})
        self.connect(records_df.write).mode("append").save()

    def connect(self, reader_or_writer):
        """Configure a Spark reader or writer to use this cluster."""
        return (
            reader_or_writer.format(self.connector)
            .option("kafka.bootstrap.servers", self.servers)
            .options(**self.options)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Messages also include their partition, offset and UTC timestamp."""

    broker: KafkaBroker
    name: str

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.read)

    def subscribe(self, spark: SparkSession, group_id: str) -> DataFrame:
        return self._load(spark.readStream.option("kafka.group.id", group_id))

    def publish(self, messages: DataFrame, label: str) -> None:
        self.broker.publish(messages.withColumn("topic", lit(self.name)), label)

    def published(self, spark: SparkSession) -> DataFrame:
        return self.read(spark)

    def _load(self, reader) -> DataFrame:
        reader = reader.options(subscribe=self.name, startingOffsets="earliest")
        return (
            self.broker.connect(reader)
            .load()
            .select(
                col("partition").cast("long").alias("partition_id"),
                col("offset").alias("msg_offset"),
                col("key").alias("msg_key"),
                col("value").alias("payload"),
                from_epoch_micros(unix_micros("timestamp")).alias("appended_at"),
            )
        )


def open_broker(address: str, **options: str) -> FolderBroker | KafkaBroker:
    """Return a Kafka broker for ``host:port[,host:port]``, or a folder broker for a path or URI."""
    if address and all(
        _KAFKA_SERVER_PATTERN.fullmatch(server.strip()) for server in address.split(",")
    ):
        return KafkaBroker(address, options)
    if address and "/" in address:
        return FolderBroker(address, options)
    raise ValueError(f"the broker address {address!r} is neither host:port nor a path")


def _check_topic_name(name: str) -> str:
    if not _TOPIC_NAME_PATTERN.fullmatch(name or ""):
        raise ValueError(f"{name!r} is not a legal topic name")
    return name
