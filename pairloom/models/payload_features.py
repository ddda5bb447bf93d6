"""Byte-level payload feature extraction for dead-letter models."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    concat,
    concat_ws,
    floor,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    when,
)

from pairloom.functions.json_values import root_type
from pairloom.functions.payloads import byte_text, outline

# Every byte belongs to exactly one of these classes.
BYTE_CLASSES = {
    "digit": "0-9",
    "upper": "A-Z",
    "lower": "a-z",
    "blank": r" \t\r\n",
    "structure": r'{}\[\]":',
    "numeric_mark": r"+,.\-",
    "other_mark": r"!#-*/;-@\\^_`|~",
    "unprintable": r"\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\xFF",
}


def payload_tokens(payload: Column) -> Column:
    """Return distinct tokens: outline n-grams, words, length bucket and byte classes present."""
    text = coalesce(byte_text(payload), lit(""))
    # Outlines contain no uppercase letters, so the S, E and N sentinels cannot collide with them.
    padded = concat(lit("S"), coalesce(outline(payload), lit("N")), lit("E"))
    ngrams = (regexp_extract_all(padded, lit(f"(?=(.{{{size}}}))")) for size in (2, 3))
    words = regexp_extract_all(text, lit(r"\b([A-Za-z]++)\b"))
    length_bucket = concat(
        lit("length "), floor(2 * log2(F.length(text) + 1)).cast("string")
    )
    classes = (
        when(text.rlike(f"[{chars}]"), name) for name, chars in BYTE_CLASSES.items()
    )
    summary_tokens = array(length_bucket, concat_ws(" ", lit("classes"), *classes))
    return array_distinct(concat(*ngrams, words, summary_tokens))


def byte_profile(payload: Column) -> Column:
    """Return a feature array of doubles in which similar payloads have similar values.

    The features are the proportion of each byte class, the bucketed length, and flags for whether
    the payload starts like JSON, ends like JSON and is valid JSON. Taking the fourth root of each
    proportion emphasizes presence over frequency. All values are quantized, which yields far fewer
    distinct profiles than dead letters.
    """
    text = coalesce(byte_text(payload), lit(""))
    length = F.length(text)
    counts = (
        F.length(regexp_replace(text, f"[^{c}]++", "")) for c in BYTE_CLASSES.values()
    )
    proportions = (ceil(4 * F.pow(count / (length + 1), 0.25)) / 4 for count in counts)
    flags = (
        text.rlike(r"\A[{\[]"),
        text.rlike(r"[}\]]\z"),
        root_type(payload) != "invalid",
    )
    return array(
        *proportions, floor(log2(length + 1)) / 6, *(f.cast("double") for f in flags)
    )
