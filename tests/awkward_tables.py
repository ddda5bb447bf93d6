"""Edge-case test tables that satisfy their schema constraints but are otherwise adversarial."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from pairloom.sources import tables
from tests.helpers import LONG_MAX, LONG_MIN, START, make_arrow_table

# All payloads are synthetic test data, and most are intentionally corrupted.
EVENT_PAYLOADS = {
    b"7": 7,
    b"0": 0,
    b"-0": 0,
    b"-1": -1,
    b"13": 13,
    b" \t\r\n7\n": 7,
    b"7 8": 7,
    b"7 abc": 7,
    b"7 \xff": 7,
    b'{"num":7}\xe2\x82': 7,
    b"9223372036854775807": LONG_MAX,
    b"-9223372036854775808": LONG_MIN,
    b'"7"': 7,
    b'" +007 "x': 7,
    b'"\\u0037"': 7,
    b'"-00000000000000000000000005"': -5,
    b'{"num":7}': 7,
    b'{ "num" : 7 }x': 7,
    b'{"n\\u0075\\u006D":7}': 7,
    b'{"num":"7"}': 7,
    b'{"num":7.9}': 7,
    b'{"num":-7.9}': -7,
    b'{"num":-0.9}': 0,
    b'{"num":1.2E+1}': 12,
    b'{"num":125e-1}': 12,
    b'{"num":1e-400}': 0,
    b'{"num":0.99999999999999999999999999999999999999999}': 0,
    b'{"num":9223372036854775807.9}': LONG_MAX,
    b"{}": 0,
    b'{"num":null}': 0,
    b'{"num":""}': 0,
    b" " * 30_000 + b"5": 5,
}
REJECTED_PAYLOADS = {
    "no_payload": [None, b""],
    "malformed": [
        *(
            b" \n",
            b"007",
            b"+7",
            b"-",
            b"7.",
            b"7abc",
            b"7,5",
            b"7\x00",
            b"NaN",
            b"true,",
        ),
        *(
            b"{'num':7}",
            b'{"num":7',
            b'{"num":7,}',
            b'{"num":07}',
            b'{"num":1,"num":2}',
        ),
        *(
            b"\xef\xbb\xbf7",
            b"\xff\xfe",
            b'"\xff"',
            b'"\t7"',
            "\N{FULLWIDTH DIGIT TWO}".encode(),
        ),
        *(
            b"7\xff",
            b'{"\xff":7}',
            b"aB3dE5gH7jK9mN1pQ2rS",
            b"line one\nline two " * 2000,
        ),
    ],
    "unknown_field": [
        *(
            b'{"num":7,"x":1}',
            b'{"NUM":7}',
            b'{"":null}',
            b'{"a":{"num":[1]},"b":true,"c":"1"}',
        ),
        '{"gr\N{LATIN SMALL LETTER O WITH DIAERESIS}sse":1.5}'.encode(),
    ],
    "bad_value": [
        *(
            b"null",
            b"true",
            b"7.0",
            b"7.5",
            b"8e0",
            b"[7]",
            b'""',
            b'"x"',
            b'"7.0"',
            b'"\\t7"',
        ),
        *(b"9223372036854775808", b"12345678901234567890", b'"9223372036854775808"'),
        *(
            b'{"num":true}',
            b'{"num":[7]}',
            b'{"num":"x"}',
            b'{"num":" "}',
            b'{"num":"7.9"}',
        ),
        *(
            b'["\xc3\xa9"]\xff',
            b"null \xff",
            b'{"num":1e19}',
            b'{"num":9223372036854775808}',
        ),
    ],
}
PAIR_PAYLOADS = [
    *(
        b'{"low":3,"high":9}',
        b'{"high":9,"low":3} x',
        b'{"low":9,"high":3}',
        b'{"low":6,"high":6}',
    ),
    *(
        b'{"low":6,"high":7}',
        b'{"low":-1,"high":13}',
        b'{"low":99,"low":0,"high":12}',
        b"{}",
    ),
    *(b'{"low":4}', b'{"low":1,"low":null,"high":2}', b'{"low":"x","low":1,"high":11}'),
    b'{"low":9223372036854775807,"high":9223372036854775807}',
    b'{"low":4611686018427387903,"high":4611686018427387903}',
    *(
        b'{"low":0,"high":9223372036854775808}',
        b'{"low":"3","high":9}',
        b'{"low":3.0,"high":9}',
    ),
    *(
        b'{"Low":3}',
        b'{"_unparsed":null}',
        b'[{"low":3}]',
        b'{"low":""}',
        b"{'low':3}",
        b"null",
    ),
    *(b'\xef\xbb\xbf{"low":3}', b'{"low":3,"hi', b"\xff", b"", b" ", None),
]
EDGE_CASE_PAYLOADS = [
    *EVENT_PAYLOADS,
    *(p for group in REJECTED_PAYLOADS.values() for p in group),
]

NAMES = ["a", "A", "", "007", "x/y=z %", "\N{SNOWMAN}", "\N{UMBRELLA}"]
SUMS = [12, 12, 13, 1, 0, 2, 7, 40, LONG_MAX, LONG_MAX - 1, -3, LONG_MIN, None]
EXTREME_VALUES = [LONG_MIN, -1, 2**62 - 1, 2**62, LONG_MAX - 1, LONG_MAX]
NUM_JOBS = 30
TABLES = [table for table in vars(tables).values() if isinstance(table, tables.Table)]


def build(seed=1):
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp(minutes=400):
        """Return a timestamp around midnight or the test time zone's DST gap, with frequent ties."""
        slot = rng.randrange(-20, minutes // 5)
        return START + timedelta(minutes=5 * slot, microseconds=choice([0, 0, 1]))

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 3)
        return rng.sample(rows, len(rows))

    def random_number():
        return (
            choice([None, *EXTREME_VALUES])
            if rng.random() < 0.1
            else choice([*range(14), *[3] * 6, 6, 7])
        )

    keys = [
        None,
        b"",
        b"key 1",
        b"Key 01",
        b"Key ",
        b"Key 1\n",
        b"\xff",
        b"Key " + b"1" * 19,
    ]
    keys += [b"Key %d" % n for n in range(40)]
    start_offsets = [-50, 0, LONG_MAX - 400]
    positions = [
        (p, start + n) for p, start in enumerate(start_offsets) for n in range(400)
    ]
    payloads = EDGE_CASE_PAYLOADS + [b"%d" % rng.randrange(13) for _ in range(900)]
    edge_case_timestamps = [
        None,
        datetime(1970, 1, 1),
        datetime(1600, 1, 1, microsecond=1),
    ]
    raw_rows = [
        (
            *position,
            choice([None, 1, 1, 2, 2**40, *range(10, 20)]),
            choice([None, *range(12)]),
            choice(keys),
            payload,
            choice(edge_case_timestamps) if rng.random() < 0.1 else random_timestamp(),
            random_timestamp() + timedelta(days=choice([0, 0, 0, 3])),
        )
        for position, payload in zip(rng.sample(positions, len(payloads)), payloads)
    ]
    producer_configs = [
        (None, None, None, None, 45),
        (3, 0, 12, 0.0, None),
        (0, 0, 12, 0.01, 5),
        (7, 6, 6, 1.0, 0),
        (1, 9, 2, 0.01, 10),
        (LONG_MAX, 0, 2**32 - 1, 0.5, 300),
        (1, 0, 2**32, 0.5, -4),
        (1, LONG_MIN, LONG_MAX, None, 1),
        (2, None, 20, float("nan"), 3),
        (2, 1, None, -0.1, LONG_MIN),
    ]
    job_topics = [*NAMES[:-1], "a", "idle", None]
    causes = [None, None, *NAMES]
    event_types = [None, *NAMES, '"\\\b\t\n\f\r\x01\x7f']
    return {
        "raw_messages": add_duplicates(raw_rows),
        "producer_runs": [
            (n + 3, 1, START, *config) for n, config in enumerate(producer_configs * 2)
        ],
        "offset_commits": add_duplicates(
            [
                (
                    n,
                    choice(NAMES),
                    choice([0, 1, 2, 9]),
                    choice([None, 0, 150, 151, *EXTREME_VALUES]),
                    random_timestamp(),
                )
                for n in range(45)
            ]
        ),
        "number_events": [
            (
                seq,
                choice([*NAMES, "a", "a"]),
                random_number(),
                choice([None, random_timestamp(), random_timestamp()]),
                random_timestamp(),
            )
            for seq in [
                LONG_MIN,
                LONG_MAX,
                *range(-700, 700),
                *range(2**60, 2**60 + 200),
            ]
        ],
        "pairing_jobs": [
            (n, choice(job_topics), SUMS[n % len(SUMS)], "g", choice([*NAMES, None]))
            for n in range(NUM_JOBS)
        ],
        "balance_log": add_duplicates(
            [
                (
                    n,
                    choice([0, 1, 2, 4, 8, 10, 11, 12, NUM_JOBS]),
                    choice(SUMS[:-1]),
                    choice([0, 1, 3, 6, 6, 7, *EXTREME_VALUES]),
                    choice([None, 0, 1, 1, 2, -1, -30, 25]),
                    random_timestamp(),
                )
                for n in range(900)
            ]
        ),
        "pair_messages": add_duplicates(
            [
                (n, rng.randint(0, NUM_JOBS), choice(PAIR_PAYLOADS), random_timestamp())
                for n in range(900)
            ]
        ),
        "dlq_backlog": add_duplicates(
            [
                (
                    n,
                    choice([0, 2, 8, 11, 12, NUM_JOBS]),
                    payload,
                    random_timestamp(9000),
                    choice(causes),
                )
                for n, payload in enumerate(
                    EDGE_CASE_PAYLOADS * 2 + [b"05", b"+6.00\r\n"] * 20
                )
            ]
        ),
        "events": add_duplicates(
            [
                (n, random_number(), choice(event_types), p and p.decode("latin-1"))
                for n, p in enumerate(
                    p and p.replace(b"low", b"k") for p in PAIR_PAYLOADS
                )
            ]
        ),
    }


def write(data_dir, rows_by_table):
    for table in TABLES:
        arrow_table = make_arrow_table(table.schema, rows_by_table.get(table.name, []))
        pq.write_table(arrow_table, table.path(str(data_dir)))
    return str(data_dir)
