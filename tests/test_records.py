"""Tests for typed JSON records and dumps. The corrupted payloads and lines are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from pairloom.operators.matching import PAIR_SCHEMA
from pairloom.operators.records import decode_records, encode_records
from pairloom.plans.ingest import decode_pair_records
from pairloom.sources import dumps
from tests import brute_force
from tests.awkward_tables import PAIR_PAYLOADS
from tests.helpers import assert_rows, make_df, mutate_payloads, make_raw_df, run_sql


def expected_pair(payload):
    record = brute_force.parse_integer_record(payload, ["low", "high"])
    return (record is not None, *(record or (None, None)))


def test_typed_decoding_matches_reference_parser(spark, rng):
    payloads = PAIR_PAYLOADS + mutate_payloads(rng, PAIR_PAYLOADS, 15_000)
    decoded = decode_records(make_raw_df(spark, payloads), PAIR_SCHEMA)
    assert_rows(
        decoded.selectExpr("payload", "error IS NULL", "record.*"),
        [(payload, *expected_pair(payload)) for payload in payloads],
    )


def test_pair_decoding_preserves_payloads_and_reports_errors(spark, sample_dir):
    messages = run_sql(
        sample_dir, "SELECT *, hex(payload) AS hex FROM pair_messages"
    ).to_pylist()
    decoded = decode_pair_records(spark, sample_dir)
    assert_rows(
        decoded.drop("error"),
        [(m["record_id"], *expected_pair(m["payload"]), m["hex"]) for m in messages],
    )
    assert decoded.filter("decoded <> (error IS NULL) OR error = ''").isEmpty()


def test_decoding_classifies_errors_at_any_depth(spark):
    schema = "id INT, at STRUCT<x: DOUBLE>, tags ARRAY<STRUCT<t: STRING>>, m MAP<STRING, STRUCT<y: INT>>"
    expected_errors = {
        b'{"id":1,"at":{"x":1.5},"tags":[{"t":"a"},null],"m":{"any":{"y":2}}}': None,
        b'{"at":null,"tags":[]}': None,
        b'{"extra":1}': "unknown_field",
        b'{"at":{"z":1}}': "unknown_field",
        b'{"tags":[{"t":"a"},{"T":"b"}]}': "unknown_field",
        b'{"m":{"any":{"z":2}}}': "unknown_field",
        b'{"id":"1"}': "bad_value",
        b'{"id":4294967296}': "bad_value",
        b'{"at":{"x":true}}': "bad_value",
        b'{"id":1': "malformed",
        b"[]": "not_an_object",
        b"": "no_payload",
    }
    decoded = decode_records(make_raw_df(spark, expected_errors), schema)
    assert_rows(decoded.select("payload", "error"), list(expected_errors.items()))


def test_decoding_keeps_invalid_and_duplicate_messages_and_adds_result_columns(spark):
    cases = [
        (None, None, "no_payload"),
        (b"", None, "no_payload"),
        (b"\xff", None, "not_an_object"),
        (b'{"n":\xff1}', None, "malformed"),
        (b'{"n":1}\xff', (1,), None),
        (b'{"n":null}', (None,), None),
    ] * 2
    decoded = decode_records(make_df(spark, "payload BINARY", cases), "n BIGINT")
    assert decoded.columns == ["payload", "record", "error"]
    assert_rows(decoded, cases)


def test_string_field_rejects_objects_and_arrays_at_any_depth(spark):
    schema = (
        "s STRING, r STRUCT<s: STRING>, a ARRAY<STRING>, m MAP<STRING, ARRAY<STRING>>"
    )
    valid = [
        b'{"s":"{\\"a\\":1}","r":{"s":"[1]"},"a":["[",null],"m":{"k":["{}"]}}',
        b'{"s":1}',
    ]
    invalid = [b'{"s":{"a":1}}', b'{"s":[1]}', b'{"r":{"s":{}}}', b'{"a":["x",[]]}']
    invalid.append(b'{"s":"[","m":{"k":[{}]}}')
    decoded = decode_records(make_raw_df(spark, valid + invalid), schema)
    expected = [(payload, None) for payload in valid] + [
        (p, "bad_value") for p in invalid
    ]
    assert_rows(decoded.select("payload", "error"), expected)


def test_encoding_is_compact_and_keeps_nulls(spark):
    text = '"\\/\b\t\n\f\r\x1f\N{ROCKET}'
    df = make_df(spark, "n BIGINT, text STRING", [(None, text), (-1, None)])
    assert_rows(
        encode_records(df, ["text", "n"]),
        [
            ('{"text":"\\"\\\\/\\b\\t\\n\\f\\r\\u001F\N{ROCKET}","n":null}'.encode(),),
            (b'{"text":null,"n":-1}',),
        ],
    )


DUMP_SCHEMA = "n BIGINT, data BINARY, at TIMESTAMP_NTZ"


def test_dump_is_standard_json_and_round_trips(spark, folder):
    rows = [
        (1, b"\xff\n" * 200, datetime(2025, 3, 9, 2, 30, 0, 1)),
        (2, b"", datetime(1, 1, 1)),
        (None, None, None),
    ]
    dumps.dump(make_df(spark, DUMP_SCHEMA, rows), f"{folder}/dump")
    files = Path(folder, "dump").glob("*.json")
    records = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert {"n": None, "data": None, "at": None} in records
    assert {"n": 2, "data": "", "at": "0001-01-01T00:00:00.000000"} in records
    assert_rows(dumps.restore(spark, f"{folder}/dump", DUMP_SCHEMA), rows)


@pytest.mark.parametrize(
    "line",
    [
        *(
            '{"n":"one"}',
            '{"data":"%%%"}',
            '{"at":"noon"}',
            '{"m":1}',
            '{"n":1,"m":1}',
            '{"n":',
        ),
        *("[]", '[{"n":1},{"n":2}]', '{"n":1}{"n":2}', "null", ""),
    ],
)
def test_invalid_dump_line_is_reported_and_fails_restore(spark, folder, line):
    Path(folder, "part.json").write_text(f'{{"n":1}}\n{line}\n')
    assert_rows(
        dumps.find_invalid_lines(spark, folder, DUMP_SCHEMA).select("payload"),
        [(line,)],
    )
    with pytest.raises(Exception, match="does not fit the schema.*part.json"):
        dumps.restore(spark, folder, DUMP_SCHEMA).count()
