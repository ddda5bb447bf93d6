from pairloom.operators.gaps import lost_sends, find_offset_gaps
from tests.helpers import LONG_MAX, LONG_MIN, assert_rows, make_df, at_minute


def test_finds_offset_gaps_within_and_across_bitmap_words(spark):
    offsets = {
        0: [*range(-70, 63), *range(65, 200), 201, 201, 2**40],
        1: [LONG_MIN, LONG_MIN + 2],
        2: [LONG_MAX - 2, LONG_MAX],
        3: range(1000, 1300),
    }
    rows = [
        (p, offset, at_minute(offset % 100)) for p in offsets for offset in offsets[p]
    ]
    schema = "partition_id BIGINT, msg_offset BIGINT, appended_at TIMESTAMP_NTZ"
    messages = make_df(spark, schema, rows)
    gaps = [
        (0, 63, 64),
        (0, 200, 200),
        (0, 202, 2**40 - 1),
        (1, LONG_MIN + 1, LONG_MIN + 1),
        (2, LONG_MAX - 1, LONG_MAX - 1),
    ]
    assert_rows(
        find_offset_gaps(messages),
        [
            (
                p,
                lo,
                hi,
                hi - lo + 1,
                at_minute((lo - 1) % 100),
                at_minute((hi + 1) % 100),
            )
            for p, lo, hi in gaps
        ],
    )


def test_finds_lost_messages_up_to_max_of_reported_and_observed_end(spark):
    # Per run: (reported message count, observed key counters, expected missing ranges).
    runs = [
        (6, [1, 1, 3], [(0, 0), (2, 2), (4, 5)]),
        (2, [0, 5], [(1, 4)]),
        (2, [2], [(0, 1)]),
        (2, [0, 1], []),
        (3, [], [(0, 2)]),
        (0, [], []),
        (None, [2], [(0, 1)]),
        (None, [], []),
        (LONG_MAX, [0], [(1, LONG_MAX - 1)]),
    ]
    keys = [
        (run_id, b"Key %d" % n)
        for run_id, (_, observed, _) in enumerate(runs)
        for n in observed
    ]
    reported_counts = [(run_id, count) for run_id, (count, _, _) in enumerate(runs)]
    result = lost_sends(
        make_df(
            spark,
            "run_id BIGINT, msg_key BINARY",
            [*keys, (None, b"Key 9"), (99, b"Key 1")],
        ),
        make_df(spark, "run_id BIGINT, message_count BIGINT", reported_counts),
    )
    expected = [
        (run_id, lo, hi, hi - lo + 1)
        for run_id, (_, _, missing) in enumerate(runs)
        for lo, hi in missing
    ]
    assert_rows(result, [*expected, (99, 0, 0, 1)])
