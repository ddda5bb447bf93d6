"""Tests for upgrading legacy message formats. The corrupted payloads are synthetic."""

import pytest
from pyspark.sql.functions import col

from pairloom.functions.shapes import Slot, extract_number_by_shape
from pairloom.plans.ingest import stream_schema_upgrade
from tests import awkward_tables, brute_force
from tests.helpers import (
    LONG_MAX,
    LONG_MIN,
    assert_rows,
    mutate_payloads,
    make_raw_df,
    make_raw_rows,
)

VERSIONED_PAYLOADS = [
    *(
        b'{"amount":7,"v":2}',
        b' { "v" : 2 , "\\u0061mount" : -0 }\xff',
        b'{"amount":7,"v":2.0}',
    ),
    *(
        b'{"num":7,"unit":"\\"\xc3\xa9"}',
        b'{"unit":null,"nu\\u006D":-7}',
        b'{"num":7,"unit":1}',
    ),
    *(
        b'{"event":{"num":7}}x',
        b'{"event":{"num":7,"num":7}}',
        b'{"event":{"num":"7"}}',
    ),
    *(
        b'{"event":{"num":9223372036854775808}}',
        b'{"amount":7,"v":2,"v":2}',
        b'{"num":7.9}',
    ),
]


def parse_version_and_number(payload):
    if (number := brute_force.parse_event_number(payload)) is not None:
        return 1, number
    value = brute_force.parse_first_json_value(payload)
    match sorted(value) if brute_force.json_type(value) == "object" else None:
        case [("amount", number), ("v", int(2))]:
            version = 2
        case [("num", number), ("unit", str() | None)]:
            version = 3
        case [("event", brute_force.JsonObjectMembers([("num", number)]))]:
            version = 4
        case _:
            return None
    return (
        (version, number)
        if type(number) is int and LONG_MIN <= number <= LONG_MAX
        else None
    )


def test_schema_upgrade_matches_reference_parser(spark, folder, rng):
    payloads = [
        None,
        *VERSIONED_PAYLOADS,
        *mutate_payloads(rng, VERSIONED_PAYLOADS, 10_000),
    ]
    expected = []
    for offset, payload in enumerate(payloads):
        if parsed := parse_version_and_number(payload):
            expected.append((0, offset, parsed[0], str(parsed[1]), None))
        else:
            expected.append((0, offset, None, None, payload and payload.hex().upper()))
    assert {row[2] for row in expected} == {None, 1, 2, 3, 4}
    data_dir = awkward_tables.write(folder, {"raw_messages": make_raw_rows(payloads)})
    assert_rows(stream_schema_upgrade(spark, data_dir), expected)


def test_shapes_support_arbitrary_field_names_and_string_literals(spark):
    shape = {"a/\N{ROCKET}.": Slot.NUMBER, "kind": 'x"'}
    cases = {
        '{"a/\N{ROCKET}.":1,"kind":"x\\""}'.encode(): 1,
        b'{"kind":"x\\u0022","a\\/\\uD83D\\ude80.":2}': 2,
        '{"a/\N{ROCKET}b":3,"kind":"x\\""}'.encode(): None,
    }
    actual = make_raw_df(spark, cases).select(
        "payload", extract_number_by_shape(col("payload"), shape)
    )
    assert_rows(actual, list(cases.items()))
    with pytest.raises(ValueError, match="exactly one number"):
        extract_number_by_shape(col("payload"), {"a": Slot.TEXT})
