"""Tests for event decoding. All corrupted payloads and keys are synthetic."""

from pyspark.sql.functions import col

from pairloom.functions.json_scanner import parse_first_value_shape
from pairloom.functions.json_values import root_type
from pairloom.functions.payloads import (
    parse_key_counter,
    misformatted_number,
    encode_message_key,
    outline,
)
from pairloom.operators.ingest import (
    decode_events,
    get_dead_letters_with_reasons,
    count_payload_shapes,
    split_dead_letters,
)
from tests import brute_force
from tests.awkward_tables import EVENT_PAYLOADS, EDGE_CASE_PAYLOADS, REJECTED_PAYLOADS
from tests.helpers import assert_rows, mutate_payloads, make_raw_df


def test_decodes_all_event_formats(spark):
    decoded = decode_events(make_raw_df(spark, EVENT_PAYLOADS))
    assert_rows(decoded.select("payload", "num"), list(EVENT_PAYLOADS.items()))


def test_dead_letters_include_raw_payload_and_reason(spark):
    dead_letters = get_dead_letters_with_reasons(make_raw_df(spark, EDGE_CASE_PAYLOADS))
    expected = [
        (p, reason) for reason, payloads in REJECTED_PAYLOADS.items() for p in payloads
    ]
    assert_rows(dead_letters.select("payload", "reason"), expected)


def test_split_routes_each_message_to_exactly_one_output(spark):
    events, dead_letters = split_dead_letters(
        decode_events(make_raw_df(spark, EDGE_CASE_PAYLOADS))
    )
    offsets = events.select("msg_offset").union(dead_letters.select("msg_offset"))
    assert_rows(offsets, [(n,) for n in range(len(EDGE_CASE_PAYLOADS))])


def test_decoding_matches_reference_parser_on_fuzzed_payloads(spark, rng):
    payloads = mutate_payloads(rng, EDGE_CASE_PAYLOADS, 15_000)
    messages = make_raw_df(spark, payloads)
    assert_rows(
        decode_events(messages).select("payload", "num", root_type(col("payload"))),
        [
            (
                p,
                brute_force.parse_event_number(p),
                brute_force.json_type(brute_force.parse_first_json_value(p)),
            )
            for p in payloads
        ],
    )
    rejected = [p for p in payloads if brute_force.parse_event_number(p) is None]
    assert_rows(
        get_dead_letters_with_reasons(messages).select("payload", "reason"),
        [(p, brute_force.rejection_reason(p)) for p in rejected],
    )


def test_adversarial_payloads_do_not_fail_job(spark):
    # Synthetic parser stress cases: huge exponents and digit runs, deep nesting, unpaired surrogates.
    expected_numbers = {
        b'{"num":1e99999999999999999999}': None,
        b'{"num":0e99999999999999999999}': 0,
        b'{"num":1e-99999999999999999999}': 0,
        b'{"num":7.' + b"9" * 50_000 + b"}": 7,
        b"9" * 50_000: None,
        b"[" * 50_000: None,
        b'{"\\ud800":1,"\\ud801":{"\\ud800":1,"\\ud801":2}}': None,
    }
    messages = make_raw_df(spark, expected_numbers)
    assert_rows(
        decode_events(messages).select("payload", "num"), list(expected_numbers.items())
    )
    reasons = [
        (0, "bad_value"),
        (4, "bad_value"),
        (5, "malformed"),
        (6, "unknown_field"),
    ]
    assert_rows(
        get_dead_letters_with_reasons(messages).select("msg_offset", "reason"), reasons
    )
    assert_rows(
        count_payload_shapes(messages).drop("first_seen", "last_seen"),
        [
            ("object", "num", "number", 4),
            ("object", "?", "number", 1),
            ("object", "?", "object", 1),
            ("number", None, None, 1),
            ("invalid", None, None, 1),
        ],
    )


def test_large_or_deeply_nested_valid_json_is_not_malformed(spark):
    digits = b"1" * 1001
    name = "n" * 50_001
    nested = b"[" * 1001 + b"%b" + b"]" * 1001
    reasons = {
        b'{"num":%b}' % digits: "bad_value",
        b'{"x":%b}' % digits: "unknown_field",
        b'{"num":%b}' % (nested % b""): "bad_value",
        b'{"%b":null}' % name.encode(): "unknown_field",
        nested % b'{"a":1}': "bad_value",
        nested % b'{"a":1,"\\u0061":2}': "malformed",
        nested % b"1,": "malformed",
    }
    messages = make_raw_df(spark, [*reasons, b'{"num":7.%b}' % digits])
    assert_rows(
        get_dead_letters_with_reasons(messages).select("payload", "reason"),
        list(reasons.items()),
    )
    assert_rows(
        count_payload_shapes(messages).drop("first_seen", "last_seen"),
        [
            ("object", "num", "number", 2),
            ("object", "x", "number", 1),
            ("object", "num", "array", 1),
            ("object", name, "null", 1),
            ("array", None, None, 1),
            ("invalid", None, None, 2),
        ],
    )


def test_json_scanner_matches_reference_parser(rng):
    seeds = [
        b'{"a":[1,{"b":null},[]],"c":{}}',
        b'[true,"\\n",-1.5e3]',
        *EDGE_CASE_PAYLOADS,
    ]
    for payload in mutate_payloads(rng, seeds, 30_000) + mutate_payloads(
        rng, seeds[:2], 10_000
    ):
        if payload.startswith((b"{", b"[", b'"')):
            value = brute_force.parse_first_json_value(payload)
            value_type = brute_force.json_type(value)
            fields = (
                [(k, brute_force.json_type(v)) for k, v in value]
                if value_type == "object"
                else []
            )
            assert parse_first_value_shape(payload) == (value_type, fields)


def test_payload_shapes_count_objects_once_per_field(spark):
    payloads = [
        b'{"a":1e400,"b":"1"}',
        b'{"\\u0061":2,"A":null}',
        b"{}",
        b"[{}] x",
        b"7x",
    ]
    assert_rows(
        count_payload_shapes(make_raw_df(spark, payloads)).drop(
            "first_seen", "last_seen"
        ),
        [
            ("object", "a", "number", 2),
            ("object", "b", "string", 1),
            ("object", "A", "null", 1),
            ("object", None, None, 1),
            ("array", None, None, 1),
            ("invalid", None, None, 1),
        ],
    )


def assert_function_results(spark, column_fn, cases):
    results = make_raw_df(spark, cases).select("payload", column_fn(col("payload")))
    assert_rows(results, list(cases.items()))


def test_outline_reduces_payloads_to_patterns(spark):
    cases = {
        b'{"num":41': '{"a":9',
        b"7.50": "9.9",
        b"12 ab3,45?": "a,9?",
        b"\xff\n5\x00": "?9?",
        b"": "",
        None: None,
    }
    assert_function_results(spark, outline, cases)


def test_parses_misformatted_numbers(spark):
    cases = {
        b"007": 7,
        b"+7": 7,
        b"\xef\xbb\xbf -7.00\r\n": -7,
        b" \xef\xbb\xbf7": None,
    }
    unparseable = dict.fromkeys(
        [b"7.5", b"7.", b"9223372036854775808.0", b"7\x0b", None]
    )
    assert_function_results(spark, misformatted_number, cases | unparseable)


def test_key_counter_requires_exact_key_format(spark):
    valid_cases = {key: key for key in (b"Key 0", b"Key 10", b"Key " + b"9" * 18)}
    malformed_keys = [
        b"Key 01",
        b"key 1",
        b"Key  1",
        b"Key 1\n",
        b"Key " + b"1" * 19,
        b"Key \xff",
    ]
    invalid_cases = dict.fromkeys(malformed_keys)
    assert_function_results(
        spark,
        lambda key: encode_message_key(parse_key_counter(key)),
        valid_cases | invalid_cases,
    )
