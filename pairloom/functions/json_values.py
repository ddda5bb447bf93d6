"""Detect the JSON type and structure of a payload.

Only the first JSON value is inspected, and it must be strict UTF-8. Trailing bytes are ignored,
except that an unquoted number or literal must be followed by whitespace or the end of the payload.
"""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    arrow_udf,
    coalesce,
    concat,
    decode,
    encode,
    from_json,
    is_valid_utf8,
    json_object_keys,
    lit,
    map_entries,
    regexp_extract,
    schema_of_variant,
    struct,
    substring,
    to_json,
    transform,
    try_parse_json,
    when,
)

from pairloom.functions.json_scanner import parse_first_value_shape

# Tokens of the JSON grammar (RFC 8259). Possessive quantifiers keep matching linear in the
# length of the payload.
WHITESPACE_CHAR = r"[ \t\r\n]"
OPTIONAL_WHITESPACE = rf"{WHITESPACE_CHAR}*+"
DIGITS = r"(?:0|[1-9][0-9]*+)"
NUMBER = rf"-?{DIGITS}(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

# Matches well-formed UTF-8 (RFC 3629) in a string decoded with one character per byte.
_CONTINUATION_BYTE = r"[\x80-\xBF]"
_VALID_UTF8_PREFIX = (
    rf"\A(?:[\x00-\x7F]++|(?:[\xC2-\xDF]|\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF]{_CONTINUATION_BYTE}|\xED[\x80-\x9F]"
    rf"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3]{_CONTINUATION_BYTE}|\xF4[\x80-\x8F]){_CONTINUATION_BYTE}){_CONTINUATION_BYTE})*+"
)


def decode_utf8_prefix(payload: Column) -> Column:
    """Decode the valid UTF-8 prefix, substituting one replacement character for any remainder.

    A JSON value that ends before the first invalid byte stays intact; any other is truncated.
    """
    text = payload.cast("string")
    valid_prefix = regexp_extract(
        decode(payload.cast("binary"), "ISO-8859-1"), _VALID_UTF8_PREFIX, 0
    )
    truncated = concat(
        encode(valid_prefix, "ISO-8859-1").cast("string"),
        lit("\N{REPLACEMENT CHARACTER}"),
    )
    return when(is_valid_utf8(text), text).otherwise(truncated)


def bare_token_pattern(token: str) -> str:
    """Build a regex matching payloads whose first value is the unquoted ``token``."""
    return rf"\A{OPTIONAL_WHITESPACE}({token})(?:{WHITESPACE_CHAR}|\z)"


def starts_with_pattern(character: str) -> str:
    """Build a regex matching payloads whose first value starts with ``character``."""
    return rf"\A{OPTIONAL_WHITESPACE}\Q{character}\E"


def json_shape(payload: Column) -> Column:
    """Return the first value's ``root_type`` and the ``name`` and ``type`` of its ``fields``.

    The type is 'invalid' if there is no valid first value or any object in it has duplicate keys.

    Spark's parser treats very long numbers, very long names and very deep nesting as malformed,
    and cannot tell whether invalid UTF-8 is inside the value or after it. Objects, arrays and
    strings that it rejects are therefore rechecked by a fallback scanner without those limits.
    """
    text = payload.cast("string")
    is_parseable = is_valid_utf8(text) & try_parse_json(text).isNotNull()
    needs_fallback = text.rlike(rf'\A{OPTIONAL_WHITESPACE}[{{\["]') & ~is_parseable
    value_type = (
        when(text.rlike(bare_token_pattern(NUMBER)), "number")
        .when(text.rlike(starts_with_pattern("{")), "object")
        .when(text.rlike(starts_with_pattern("[")), "array")
        .when(text.rlike(starts_with_pattern('"')), "string")
        .when(text.rlike(bare_token_pattern("true|false")), "boolean")
        .when(text.rlike(bare_token_pattern("null")), "null")
        .otherwise("invalid")
    )
    fields = transform(
        map_entries(from_json(text, "map<string, variant>")),
        lambda f: struct(
            f["key"].alias("name"), variant_type(f["value"]).alias("type")
        ),
    )
    native_shape = struct(
        value_type.alias("root_type"),
        when(value_type == "object", fields).otherwise(array()).alias("fields"),
    )
    return coalesce(
        _fallback_json_shape(when(needs_fallback, payload.cast("binary"))), native_shape
    )


def _fallback_json_shape(payload: Column) -> Column:
    @arrow_udf(
        "STRUCT<root_type: STRING, fields: ARRAY<STRUCT<name: STRING, type: STRING>>>"
    )
    def scan(payloads: pa.Array) -> pa.Array:
        field_type = pa.struct({"name": pa.string(), "type": pa.string()})
        shape_type = pa.struct(
            {"root_type": pa.string(), "fields": pa.list_(field_type)}
        )
        encoded = payloads.dictionary_encode()
        shapes = [
            parse_first_value_shape(value.as_py()) for value in encoded.dictionary
        ]
        return pa.array(shapes, shape_type).take(encoded.indices)

    return scan(payload)


def root_type(payload: Column) -> Column:
    """Return the JSON type of the first value, or 'invalid'; see :func:`json_shape`."""
    return json_shape(payload)["root_type"]


def variant_type(value: Column) -> Column:
    """Return the JSON type of a variant, or null if the variant is SQL NULL."""
    first_char = substring(to_json(value), 1, 1)
    # Detect objects and arrays by their first character because schema_of_variant fails the query
    # on some field names, such as unpaired surrogates.
    return (
        when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == "n", "null")
        .when(first_char.isin("t", "f"), "boolean")
        .when(schema_of_variant(value) == "STRING", "string")
        .when(value.isNotNull(), "number")
    )


def has_other_fields(text: Column, allowed_fields: list[str]) -> Column:
    """Check whether ``text`` is a JSON object with a top-level field not in ``allowed_fields``."""
    extra_fields = array_except(json_object_keys(text), lit(allowed_fields))
    return coalesce(array_size(extra_fields) > 0, lit(False))
