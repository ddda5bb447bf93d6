"""Queries that decode, encode, route and store messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get_json_object, lit

from pairloom.functions.shapes import Slot
from pairloom.jobs import triage
from pairloom.operators import ingest
from pairloom.operators.ingest import POSITION_COLUMNS
from pairloom.operators.matching import PAIR_SCHEMA, take_events
from pairloom.operators.records import decode_records, encode_records
from pairloom.operators.totals import union_by_name
from pairloom.plans.shared_sql import (
    DELIVERIES_CTE,
    PAIR_SUM,
    with_first_value,
    with_integer_fields,
)
from pairloom.settings import DEFAULT_PAIR_SUM
from pairloom.sources import dumps
from pairloom.sources.folders import new_work_folder, write_new
from pairloom.sources.tables import EVENTS, PAIR_MESSAGES, RAW_MESSAGES
from pairloom.streaming.archive import TopicArchive
from pairloom.streaming.schema_upgrade import SchemaUpgrade
from pairloom.streaming.typed_ingest import TypedIngest

# Additional payload schema versions registered by the raw topic's producers.
SCHEMA_VERSIONS = {
    2: {"amount": Slot.NUMBER, "v": 2},
    3: {"num": Slot.NUMBER, "unit": Slot.TEXT},
    4: {"event": {"num": Slot.NUMBER}},
}


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the number in each raw message, setting ``decoded`` to false on failure."""
    decoded = ingest.decode_events(RAW_MESSAGES.read(spark, data_dir))
    return decoded.select(
        *POSITION_COLUMNS, col("num").isNotNull().alias("decoded"), "num"
    )


DECODE_EVENTS_SQL = f"""
WITH {DELIVERIES_CTE}
SELECT partition_id, msg_offset, num IS NOT NULL AS decoded, num FROM decoded"""


def keyed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number and pair key of each raw message that reaches the matcher."""
    events, _ = ingest.split_dead_letters(
        ingest.decode_events(RAW_MESSAGES.read(spark, data_dir))
    )
    return take_events(events, DEFAULT_PAIR_SUM).select(
        *POSITION_COLUMNS, "num", "pair_key"
    )


KEYED_EVENTS_SQL = f"""
WITH {DELIVERIES_CTE}
SELECT partition_id, msg_offset, num, pair_key FROM taken"""


def decode_pair_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each pair message into a typed record, including its hex payload and any error."""
    return decode_records(PAIR_MESSAGES.read(spark, data_dir), PAIR_SCHEMA).select(
        "record_id",
        col("error").isNull().alias("decoded"),
        "record.*",
        F.hex("payload").alias("payload_hex"),
        "error",
    )


def stream_typed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the application events' JSON into typed records and dead letters; return both."""
    job = TypedIngest(
        spark, new_work_folder(spark, "typed_ingest"), "k BIGINT", "event_id BIGINT"
    )
    job.catch_up(
        EVENTS.stream_in_portions(spark, data_dir).withColumnRenamed("props", "payload")
    )
    raw_text = col("payload").cast("string").alias("raw_text")
    return union_by_name(
        job.records.read().select("event_id", lit("records").alias("sink"), "record.k"),
        job.dead_letters.read().select(
            "event_id", lit("dead_letters").alias("sink"), raw_text
        ),
    )


STREAM_TYPED_INGEST_SQL = f"""
SELECT event_id, if(decoded, 'records', 'dead_letters') AS sink, k,
    if(decoded, NULL, props) AS raw_text
FROM ({with_integer_fields("events", "props", "k")})"""


def stream_schema_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize payloads with known schemas to plain numbers; return them and the dead letters."""
    job = SchemaUpgrade(
        spark, new_work_folder(spark, "schema_upgrade"), SCHEMA_VERSIONS
    )
    job.catch_up(RAW_MESSAGES.stream_in_portions(spark, data_dir))
    return union_by_name(
        job.upgraded.read().selectExpr(
            *POSITION_COLUMNS, "schema_version", "string(payload) AS upgraded"
        ),
        job.dead_letters.read().selectExpr(
            *POSITION_COLUMNS, "hex(payload) AS payload_hex"
        ),
    )


def export_records_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each application event as one compact JSON message; return the messages."""
    fields = ["event_id", "user_id", "event_type", "props"]
    messages = encode_records(EVENTS.read(spark, data_dir), fields)
    exported = write_new(messages, new_work_folder(spark, "json_export"))
    json_text = col("payload").cast("string")
    event_id = get_json_object(json_text, "$.event_id").cast("long")
    return exported.select(event_id.alias("event_id"), json_text.alias("json_text"))


EXPORT_RECORDS_JSON_SQL = """
SELECT event_id, to_json(struct_pack(event_id, user_id, event_type, props))::VARCHAR AS json_text
FROM events"""


def topic_dump_and_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the raw topic as JSON Lines and restore it byte for byte."""
    path = new_work_folder(spark, "topic_dump")
    dumps.dump(RAW_MESSAGES.read(spark, data_dir), path)
    return dumps.restore(spark, path, RAW_MESSAGES.schema).select(
        *POSITION_COLUMNS,
        "producer_id",
        "run_id",
        F.hex("msg_key").alias("key_hex"),
        F.hex("payload").alias("payload_hex"),
        "created_at",
        "appended_at",
    )


TOPIC_DUMP_AND_RESTORE_SQL = """
SELECT partition_id, msg_offset, producer_id, run_id, hex(msg_key) AS key_hex,
    hex(payload) AS payload_hex, created_at, appended_at
FROM raw_messages"""


def stream_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw topic into a deduplicated archive; return its inventory."""
    archive = TopicArchive(spark, new_work_folder(spark, "topic_archive"))
    return archive.catch_up(
        RAW_MESSAGES.stream_in_portions(spark, data_dir)
    ).inventory()


STREAM_TOPIC_ARCHIVE_SQL = """
SELECT partition_id, appended_at::DATE AS archive_day, count(*) AS records,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) - count(payload) AS null_payloads,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM (SELECT DISTINCT * FROM raw_messages) GROUP BY ALL"""


def dead_letters_with_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write undecodable raw messages by failure reason; return them with partition and offset."""
    messages = RAW_MESSAGES.read(spark, data_dir).select(*POSITION_COLUMNS, "payload")
    dead_letters = triage.write_dead_letters(
        messages, new_work_folder(spark, "dead_letters")
    )
    return dead_letters.select(
        *POSITION_COLUMNS, "reason", F.hex("payload").alias("payload_hex")
    )


DEAD_LETTERS_WITH_REASONS_SQL = f"""
WITH {DELIVERIES_CTE}
SELECT partition_id, msg_offset, CASE
    WHEN coalesce(octet_length(payload), 0) = 0 THEN 'no_payload'
    WHEN value IS NULL THEN 'malformed'
    WHEN NOT list_has_all(['num'], json_keys(value)) THEN 'unknown_field'
    ELSE 'bad_value' END AS reason, hex(payload) AS payload_hex
FROM ({with_first_value("(FROM decoded WHERE num IS NULL)")})"""


def out_of_range_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine well-formed but out-of-range numbers; return them with their producer IDs."""
    messages = RAW_MESSAGES.read(spark, data_dir).select(
        *POSITION_COLUMNS, "producer_id", "payload"
    )
    routed = triage.route_by_range(
        messages, DEFAULT_PAIR_SUM, new_work_folder(spark, "by_range")
    )
    quarantined = routed.filter(col("output") == "quarantine")
    return quarantined.select(*POSITION_COLUMNS, "producer_id", "num", "side")


OUT_OF_RANGE_QUARANTINE_SQL = f"""
WITH {DELIVERIES_CTE}
SELECT partition_id, msg_offset, producer_id, num, if(num < 0, 'below', 'above') AS side
FROM decoded WHERE num NOT BETWEEN 0 AND {PAIR_SUM}"""


def payload_shape_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw topic's JSON types and fields, with first and last seen timestamps."""
    return ingest.count_payload_shapes(RAW_MESSAGES.read(spark, data_dir))


_TYPE_NAMES = """MAP {
    'OBJECT': 'object', 'ARRAY': 'array', 'VARCHAR': 'string', 'BOOLEAN': 'boolean', 'NULL': 'null',
    'BIGINT': 'number', 'UBIGINT': 'number', 'DOUBLE': 'number'}"""

PAYLOAD_SHAPE_CENSUS_SQL = f"""
WITH parsed AS MATERIALIZED ({with_first_value("(SELECT DISTINCT * FROM raw_messages)")}),
fields AS (
    SELECT value, appended_at,
        unnest(if(len(json_keys(value)) > 0, json_keys(value), [NULL])) AS field_name,
        unnest(json_type(value, '$.*')) AS json_field_type
    FROM parsed)
SELECT coalesce({_TYPE_NAMES}[json_type(value)], 'invalid') AS root_type, field_name,
    {_TYPE_NAMES}[json_field_type] AS field_type,
    count(*) AS messages, min(appended_at) AS first_seen, max(appended_at) AS last_seen
FROM fields GROUP BY ALL"""
