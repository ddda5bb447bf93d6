"""Encode and parse the wire format of raw topics: numeric payloads and counter-based keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    decode,
    exists,
    get_json_object,
    greatest,
    least,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    rpad,
    substr,
    when,
)

from pairloom.functions.json_values import (
    OPTIONAL_WHITESPACE,
    DIGITS,
    bare_token_pattern,
    json_shape,
)

KEY_PREFIX = "Key "

# Accepted event formats. Any letter of the field name may be written as a JSON escape.
_OPEN = rf"\A{OPTIONAL_WHITESPACE}\{{{OPTIONAL_WHITESPACE}"
_CLOSE = rf"{OPTIONAL_WHITESPACE}\}}"
_FIELD = rf'"(?:n|\\u006[eE])(?:u|\\u0075)(?:m|\\u006[dD])"{OPTIONAL_WHITESPACE}:{OPTIONAL_WHITESPACE}'
_BARE_INTEGER = bare_token_pattern(rf"-?{DIGITS}")
_BARE_STRING = rf'\A{OPTIONAL_WHITESPACE}("[^"\x00-\x1F]++")'
_FIELD_INTEGER = rf"{_OPEN}{_FIELD}(-?{DIGITS}){_CLOSE}"
_FIELD_STRING = rf'{_OPEN}{_FIELD}("[^"\x00-\x1F]++"){_CLOSE}'
_FIELD_DECIMAL = (
    rf"{_OPEN}{_FIELD}(-?)({DIGITS})(?:\.([0-9]++))?(?:[eE]([+-]?[0-9]++))?{_CLOSE}"
)
_FIELD_UNSET = rf'{_OPEN}(?:{_FIELD}(?:null|""))?{_CLOSE}'

# An integer with a byte-order mark, padding, a plus sign, leading zeros or a zero fraction.
_MISFORMATTED = rf"\A\x{{FEFF}}?{OPTIONAL_WHITESPACE}([+-]?[0-9]++)(?:\.0++)?{OPTIONAL_WHITESPACE}\z"

_LONG_DIGITS = 19


def parse_event_number(payload: Column) -> Column:
    """Parse the number from a payload, returning null if the payload is not a valid event.

    ``7``, ``"7"``, ``{"num":7}``, ``{"num":"7"}`` and ``{"num":7.9}`` all parse to 7. An object
    whose ``num`` is missing, null or empty parses to 0. The result must fit in 64 bits.

    Formats are matched by regex because Spark's JSON readers either reject bare numbers or round
    large decimals, and they raise an exception internally for every malformed payload.
    """
    text = payload.cast("string")

    def extract_token(pattern: str) -> Column:
        return regexp_extract(text, pattern, 1)

    return (
        when(_is_plain_decimal(text), text.cast("long"))
        .when(
            text.rlike(_FIELD_INTEGER), extract_token(_FIELD_INTEGER).try_cast("long")
        )
        .when(text.rlike(_BARE_INTEGER), extract_token(_BARE_INTEGER).try_cast("long"))
        .when(
            text.rlike(_BARE_STRING), _parse_quoted_integer(extract_token(_BARE_STRING))
        )
        .when(
            text.rlike(_FIELD_STRING),
            _parse_quoted_integer(extract_token(_FIELD_STRING)),
        )
        .when(text.rlike(_FIELD_UNSET), 0)
        .when(text.rlike(_FIELD_DECIMAL), _parse_truncated_decimal(text))
    )


def _is_plain_decimal(text: Column) -> Column:
    """Check whether ``text`` is 1 to 18 digits without padding, as nearly all payloads are."""
    return (
        octet_length(text).between(1, _LONG_DIGITS - 1)
        & (btrim(text, lit("0123456789")) == "")
        & (~text.startswith("0") | (text == "0"))
    )


def _parse_quoted_integer(json_string: Column) -> Column:
    unescaped = get_json_object(json_string, "$")
    return regexp_extract(unescaped, r"\A *+([+-]?[0-9]++) *+\z", 1).try_cast("long")


def _parse_truncated_decimal(text: Column) -> Column:
    """Truncate the digit string at the decimal point; exact for any precision and exponent."""
    sign, integer_part, fraction, exponent = (
        regexp_extract(text, _FIELD_DECIMAL, group) for group in (1, 2, 3, 4)
    )
    decimal_pos = length(integer_part) + concat(exponent, lit(".0")).cast("double")
    digit_count = greatest(
        lit(0), least(decimal_pos, length(text) + _LONG_DIGITS)
    ).cast("int")
    digits = rpad(concat(integer_part, fraction), digit_count, "0")
    return concat(sign, lit("0"), digits).try_cast("long")


def rejection_reason(payload: Column) -> Column:
    """Return the rejection reason for a payload that :func:`parse_event_number` cannot parse."""
    shape = json_shape(payload)
    return (
        when(payload.isNull() | (octet_length(payload) == 0), "no_payload")
        .when(shape["root_type"] == "invalid", "malformed")
        .when(
            exists(shape["fields"], lambda field: field["name"] != "num"),
            "unknown_field",
        )
        .otherwise("bad_value")
    )


def misformatted_number(payload: Column) -> Column:
    """Extract the integer from a payload such as ``007``, ``+7`` or ``7.0``, or return null."""
    text = payload.cast("string")
    number = regexp_extract(text, _MISFORMATTED, 1).try_cast("long")
    return when(text.rlike(_MISFORMATTED), number)


def encode_number_payload(number: Column) -> Column:
    """Encode a number in the producer format: a plain decimal string cast to binary."""
    return number.cast("string").cast("binary")


def encode_message_key(counter: Column) -> Column:
    """Encode a producer's message counter as a binary key, such as ``Key 7``."""
    return concat(lit(KEY_PREFIX), counter.cast("string")).cast("binary")


def parse_key_counter(key: Column) -> Column:
    """Parse the counter from a key built by :func:`encode_message_key`; null for any other key."""
    text = key.cast("string")
    counter = substr(text, lit(len(KEY_PREFIX) + 1))
    return when(
        text.startswith(KEY_PREFIX) & _is_plain_decimal(counter), counter.cast("long")
    )


def byte_text(payload: Column) -> Column:
    """Decode a payload with one character per byte so that regexes can match invalid UTF-8."""
    return decode(payload, "ISO-8859-1")


def outline(payload: Column) -> Column:
    """Mask digit runs as ``9``, words as ``a`` and unprintable bytes as ``?``, keeping punctuation.

    ``{"num":41`` becomes ``{"a":9``.
    """
    digits_masked = regexp_replace(byte_text(payload), "[0-9]++", "9")
    words_masked = regexp_replace(digits_masked, "9?[A-Za-z ][A-Za-z9 ]*+", "a")
    return regexp_replace(words_masked, r"[^\x20-\x7E]++", "?")
