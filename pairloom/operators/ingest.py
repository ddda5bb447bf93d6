"""Decode raw messages into numeric events, keeping failures as dead letters.

All functions except :func:`count_payload_shapes` support both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline_outer

from pairloom.functions.json_values import json_shape
from pairloom.functions.payloads import parse_event_number, rejection_reason
from pairloom.operators.fanout import optimization_barrier

POSITION_COLUMNS = ["partition_id", "msg_offset"]


def decode_events(messages: DataFrame) -> DataFrame:
    """Parse each ``payload`` into a ``num`` column, which is null if decoding fails."""
    return messages.withColumn(
        "num", optimization_barrier(parse_event_number(col("payload")))
    )


def split_dead_letters(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded messages into events and dead letters. Dead letters keep their raw payload."""
    decode_failed = col("num").isNull()
    return decoded.filter(~decode_failed).drop("payload"), decoded.filter(
        decode_failed
    ).drop("num")


def count_and_decode_payloads(
    messages: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Count identical payloads as ``copies``, then decode each distinct payload.

    Payloads in a topic have low cardinality, so this is much cheaper than decoding every message.
    """
    return decode_events(
        messages.groupBy(*group_cols, "payload").agg(count("*").alias("copies"))
    )


def get_dead_letters_with_reasons(messages: DataFrame) -> DataFrame:
    """Return the messages that fail to decode, each with a ``reason``."""
    _, dead_letters = split_dead_letters(decode_events(messages))
    return dead_letters.withColumn("reason", rejection_reason(col("payload")))


def deduplicate_records(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the partition, offset and given columns, dropping duplicate deliveries."""
    return messages.select(*POSITION_COLUMNS, *columns).distinct()


def count_payload_shapes(messages: DataFrame) -> DataFrame:
    """Count records by JSON type and top-level field, with first-seen and last-seen timestamps."""
    payloads = (
        deduplicate_records(messages, "payload", "appended_at")
        .groupBy("payload")
        .agg(
            count("*").alias("messages"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
        .withColumn("shape", json_shape(col("payload")))
    )
    return (
        payloads.select(
            "*", inline_outer("shape.fields").alias("field_name", "field_type")
        )
        .groupBy("shape.root_type", "field_name", "field_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
