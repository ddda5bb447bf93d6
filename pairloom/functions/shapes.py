"""Extract the number from a JSON object with a known shape.

A shape is a message template with a :class:`Placeholder` for each variable value, for example
``{"v": 2, "event": {"num": Placeholder.NUMBER, "unit": Placeholder.TEXT}}``. A payload matches if
its first value has exactly those fields, once each, regardless of order, whitespace or escaping.
"""

import json
from collections.abc import Iterator, Mapping
from enum import Enum
from itertools import islice, permutations, product

from pyspark.sql import Column
from pyspark.sql.functions import concat, regexp_extract

from pairloom.functions.json_values import (
    OPTIONAL_WHITESPACE,
    DIGITS,
    decode_utf8_prefix,
)

MAX_FIELD_ORDERS = 120


class Slot(Enum):
    """A variable value: the message's 64-bit integer (NUMBER), or any string or null (TEXT)."""

    NUMBER = rf"(-?{DIGITS})"
    TEXT = r'(?:"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"|null)'


type Shape = Mapping[str, Shape] | Slot | int | str


def extract_number_by_shape(payload: Column, shape: Shape) -> Column:
    """Extract the number from a payload, returning null if it does not match ``shape``."""
    patterns = list(islice(_build_shape_patterns(shape), MAX_FIELD_ORDERS + 1))
    if len(patterns) > MAX_FIELD_ORDERS:
        raise ValueError(
            f"the fields of {shape} can stand in over {MAX_FIELD_ORDERS} orders"
        )
    if not isinstance(shape, Mapping) or patterns[0].count(Slot.NUMBER.value) != 1:
        raise ValueError(f"{shape} is not an object with exactly one number")
    text = decode_utf8_prefix(payload)
    matches = (
        regexp_extract(text, rf"\A{OPTIONAL_WHITESPACE}{pattern}", 1)
        for pattern in patterns
    )
    return concat(*matches).try_cast("long")


def _build_shape_patterns(shape: Shape) -> Iterator[str]:
    """Yield one regex for each permutation of the shape's fields."""
    if isinstance(shape, Slot):
        yield shape.value
    elif isinstance(shape, str):
        yield '"' + "".join(map(_json_char_pattern, shape)) + '"'
    elif not isinstance(shape, Mapping):
        yield json.dumps(shape)
    else:
        field_patterns = [
            [
                f"{next(_build_shape_patterns(name))}{OPTIONAL_WHITESPACE}:{OPTIONAL_WHITESPACE}{value}"
                for value in _build_shape_patterns(field_shape)
            ]
            for name, field_shape in shape.items()
        ]
        for field_order in permutations(field_patterns):
            for combination in product(*field_order):
                yield rf"\{{{OPTIONAL_WHITESPACE}" + f"{OPTIONAL_WHITESPACE},{OPTIONAL_WHITESPACE}".join(
                    combination
                ) + rf"{OPTIONAL_WHITESPACE}\}}"


def _json_char_pattern(character: str) -> str:
    """Build a regex matching a JSON string character in its canonical or escaped form."""
    canonical = json.dumps(character, ensure_ascii=False)[1:-1]
    code_units = character.encode("utf-16-be").hex(" ", 2).split()
    escaped = "".join(rf"\\u(?i:{unit})" for unit in code_units)
    alternatives = ["".join(rf"\x{{{ord(char):x}}}" for char in canonical), escaped]
    return f"(?:{'|'.join(alternatives + [r'\\/'] * (character == '/'))})"
