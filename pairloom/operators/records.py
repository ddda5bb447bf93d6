"""Convert between JSON messages and records of a caller-supplied schema, in batch or streaming."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    col,
    exists,
    from_json,
    json_object_keys,
    lit,
    map_values,
    octet_length,
    replace,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from pairloom.functions.json_values import (
    has_other_fields,
    starts_with_pattern,
    decode_utf8_prefix,
)
from pairloom.operators.fanout import optimization_barrier

_TEXT_COLUMN = "_payload_text"
_CORRUPT_RECORD_COLUMN = "_unparsed"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Spark's defaults would omit null fields and truncate timestamps to milliseconds.
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def decode_records(messages: DataFrame, schema: StructType | str) -> DataFrame:
    """Add ``record`` and ``error`` columns to each message; exactly one of the two is null.

    A ``payload`` is valid if its first JSON value is an object whose fields, at any depth, all
    exist in ``schema`` and match their types. String fields accept any scalar as text, but reject
    objects and arrays. Missing fields are null, and duplicate fields keep their last value.
    Error codes are 'no_payload', 'not_an_object', 'malformed', 'unknown_field' and 'bad_value'.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    # As an expression, the text would be inlined into every check below. That repeats the decoding
    # and can make the generated method too large for the JVM to compile.
    text_df = messages.withColumn(_TEXT_COLUMN, decode_utf8_prefix(col("payload")))
    text = col(_TEXT_COLUMN)
    parse_schema = StructType(
        [*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    parsed = col("record")
    field_names = schema.names
    # Every JSON member has a colon, so skip the second parse if the parsed fields account for all.
    colon_count = octet_length(text) - octet_length(replace(text, lit(":")))
    non_null_count = array_size(
        array_remove(array(*(parsed[n].isNull() for n in field_names)), True)
    )
    container_as_text = _has_container_as_text(text, parsed, schema)
    error = (
        when(text.isNull() | (text == ""), "no_payload")
        .when(~text.rlike(starts_with_pattern("{")), "not_an_object")
        .when(
            (colon_count > non_null_count) & _has_unknown_field(text, schema),
            "unknown_field",
        )
        .when(
            parsed[_CORRUPT_RECORD_COLUMN].isNull(),
            when(container_as_text, "bad_value"),
        )
        .when(json_object_keys(text).isNull(), "malformed")
        .otherwise("bad_value")
    )
    return (
        text_df.withColumn(
            "record", from_json(text, parse_schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn("error", optimization_barrier(error))
        .withColumn(
            "record",
            when(col("error").isNull(), parsed.dropFields(_CORRUPT_RECORD_COLUMN)),
        )
        .drop(_TEXT_COLUMN)
    )


def _has_unknown_field(
    text: Column, data_type: StructType | ArrayType | MapType
) -> Column:
    """Check JSON ``text`` for fields not in ``data_type``, which ``from_json`` silently ignores."""
    if isinstance(data_type, StructType):
        has_unknown = has_other_fields(text, data_type.names)
        for field in data_type:
            if _contains_struct(field.dataType):
                as_text = from_json(
                    text, StructType([StructField(field.name, StringType())])
                )
                has_unknown |= _has_unknown_field(as_text[field.name], field.dataType)
        return has_unknown
    if isinstance(data_type, ArrayType):
        items, item_type = from_json(text, "array<string>"), data_type.elementType
    else:
        items = map_values(from_json(text, "map<string, string>"))
        item_type = data_type.valueType
    return exists(items, lambda item: _has_unknown_field(item, item_type))


def _has_container_as_text(text: Column, parsed: Column, schema: StructType) -> Column:
    """Check whether ``from_json`` coerced a JSON object or array into a string field.

    The payload is reparsed to confirm the original type only if a string starts with '{' or '['.
    """

    def has_container_prefix(value: Column) -> Column:
        return value.startswith("{") | value.startswith("[")

    as_variants = from_json(text, _strings_as_variants(schema))
    return _any_string_matches(
        parsed, schema, has_container_prefix
    ) & _any_string_matches(
        as_variants, schema, lambda value: has_container_prefix(to_json(value))
    )


def _any_string_matches(
    value: Column, data_type: DataType, predicate: Callable[[Column], Column]
) -> Column:
    """Check whether ``predicate`` holds for any part of ``value`` typed as a string in ``data_type``."""
    match data_type:
        case StringType():
            return predicate(value)
        case ArrayType():
            return exists(
                value,
                lambda item: _any_string_matches(
                    item, data_type.elementType, predicate
                ),
            )
        case MapType():
            return _any_string_matches(
                map_values(value), ArrayType(data_type.valueType), predicate
            )
        case StructType():
            conditions = (
                _any_string_matches(value[field.name], field.dataType, predicate)
                for field in data_type
            )
            return reduce(or_, conditions, lit(False))
    return lit(False)


def _strings_as_variants(data_type: DataType) -> DataType:
    match data_type:
        case StringType():
            return VariantType()
        case ArrayType():
            return ArrayType(_strings_as_variants(data_type.elementType))
        case MapType():
            return MapType(data_type.keyType, _strings_as_variants(data_type.valueType))
        case StructType():
            fields = (
                StructField(f.name, _strings_as_variants(f.dataType)) for f in data_type
            )
            return StructType(list(fields))
    return data_type


def _contains_struct(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _contains_struct(data_type.elementType)
    if isinstance(data_type, MapType):
        return _contains_struct(data_type.valueType)
    return isinstance(data_type, StructType)


def split_records(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the result of :func:`decode_records` into typed records and dead letters."""
    has_error = col("error").isNotNull()
    return decoded.filter(~has_error).drop("payload", "error"), decoded.filter(
        has_error
    ).drop("record")


def encode_json_payload(*columns: Column | str) -> Column:
    """Serialize the columns as a compact JSON object in UTF-8. Encoding errors fail the query."""
    return to_json(struct(*columns), JSON_WRITE_OPTIONS).cast("binary")


def encode_records(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Encode each row as a keyless message whose ``payload`` holds the given columns in order."""
    return df.select(encode_json_payload(*columns).alias("payload"))
