"""Normalize a topic with multiple schema versions to the pairing job's format."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from pairloom.functions.payloads import encode_number_payload
from pairloom.functions.shapes import Shape, extract_number_by_shape
from pairloom.operators.fanout import optimization_barrier
from pairloom.operators.ingest import POSITION_COLUMNS, decode_events
from pairloom.sources.stores import RoutedLogs
from pairloom.streaming.base import StreamJob

CURRENT_VERSION = 1

_MESSAGE_SCHEMA = (
    "partition_id BIGINT, msg_offset BIGINT, schema_version BIGINT, payload BINARY"
)


class SchemaUpgrade(StreamJob):
    """Re-encodes messages as plain decimal numbers and dead-letters those of unknown versions.

    Version 1 is the pairing job's native format. ``versions`` maps the other versions to their
    payload shapes, and the first match is used. The ``upgraded`` folder can be read as a raw topic,
    and ``dead_letters`` preserves the original payloads.
    """

    def __init__(self, spark: SparkSession, folder: str, versions: Mapping[int, Shape]):
        if CURRENT_VERSION in versions:
            raise ValueError(
                f"version {CURRENT_VERSION} is the pairing job's own format"
            )
        super().__init__(spark, folder, versions=json.dumps(versions, default=str))
        self.versions = versions
        self.outputs = RoutedLogs(spark, f"{folder}/messages", _MESSAGE_SCHEMA)
        self.upgraded, self.dead_letters = (
            self.outputs["upgraded"],
            self.outputs["dead_letters"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        payload, num = col("payload"), col("num")
        parsed_by_version = {CURRENT_VERSION: num}
        parsed_by_version |= {
            version: extract_number_by_shape(payload, shape)
            for version, shape in self.versions.items()
        }
        first_match = coalesce(
            *(
                when(
                    number.isNotNull(),
                    struct(lit(version).alias("version"), number.alias("num")),
                )
                for version, number in parsed_by_version.items()
            )
        )
        schema_match = col("fit")
        return (
            decode_events(stream.select(*POSITION_COLUMNS, payload))
            .withColumn("fit", optimization_barrier(first_match))
            .select(
                *POSITION_COLUMNS,
                schema_match["version"].cast("long").alias("schema_version"),
                coalesce(encode_number_payload(schema_match["num"]), payload).alias(
                    "payload"
                ),
                when(schema_match.isNull(), "dead_letters")
                .otherwise("upgraded")
                .alias("output"),
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.outputs.append(batch, batch_id)
