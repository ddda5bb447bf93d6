"""Validate the first JSON value of a payload with no limit on size or nesting depth.

Executors run this only as a fallback for the few payloads that Spark's built-in parser rejects.
"""

import json
import re
import sys

from pyspark import cloudpickle

# Serialize this module with each task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKEN = re.compile(
    rb"""[ \t\r\n]*+(?:
        (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
      | (?P<number>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)
      | (?P<boolean>true|false) | (?P<null>null) | (?P<object>\{) | (?P<array>\[))""",
    re.VERBOSE,
)
_NEXT_CHAR = re.compile(rb"[ \t\r\n]*+(.?)", re.DOTALL)


def parse_first_value_shape(payload: bytes) -> tuple[str, list[tuple[str, str]]]:
    """Return the type of the first JSON value and the name and type of each top-level field.

    The type is 'invalid' if the value is not strict UTF-8 JSON or any object has duplicate keys.
    """
    try:
        return _scan_first_value(payload)
    except ValueError:
        return "invalid", []


def _scan_first_value(payload: bytes) -> tuple[str, list[tuple[str, str]]]:
    # One entry per open container: the keys seen so far for an object, or None for an array.
    stack: list[set[str] | None] = []
    root_type, fields, pos = None, [], 0
    while True:
        name = None
        if stack and stack[-1] is not None:
            name, pos = _read_member_name(payload, pos, stack[-1])
        token = _read_token(payload, pos)
        value_type, pos = token.lastgroup, token.end()
        root_type = root_type or value_type
        if name is not None and len(stack) == 1:
            fields.append((name.encode(errors="replace").decode(), value_type))

        just_opened = value_type in ("object", "array")
        if just_opened:
            stack.append(set() if value_type == "object" else None)
        lookahead = _NEXT_CHAR.match(payload, pos)
        while stack and lookahead[1] == (b"]" if stack[-1] is None else b"}"):
            stack.pop()
            just_opened = False
            lookahead = _NEXT_CHAR.match(payload, lookahead.end())
        if not stack:
            payload[: lookahead.start()].decode()
            return root_type, fields
        if not just_opened:
            pos = _consume_delimiter(b",", payload, lookahead.start())


def _read_member_name(
    payload: bytes, pos: int, seen_names: set[str]
) -> tuple[str, int]:
    token = _read_token(payload, pos)
    if (
        not token["string"]
        or (name := json.loads(token["string"].decode())) in seen_names
    ):
        raise ValueError("expected a new field name")
    seen_names.add(name)
    return name, _consume_delimiter(b":", payload, token.end())


def _read_token(payload: bytes, pos: int) -> re.Match:
    if token := _TOKEN.match(payload, pos):
        return token
    raise ValueError("expected a value")


def _consume_delimiter(expected: bytes, payload: bytes, pos: int) -> int:
    if (lookahead := _NEXT_CHAR.match(payload, pos))[1] == expected:
        return lookahead.end()
    raise ValueError(f"expected {expected}")
