from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairloom.operators import lineage
from pairloom.operators.alerts import track_alerts
from pairloom.operators.matching import (
    count_sides,
    match_pairs,
    pair_counts,
    compute_pairs_and_balances,
    take_events,
)
from tests import brute_force
from tests.helpers import LONG_MAX, LONG_MIN, assert_rows, make_events_and_jobs, make_df


@pytest.mark.parametrize(
    ("pair_sum", "numbers", "pairs"),
    [
        (12, [9, 3], [(3, 9)]),
        (12, [3, 3, 9], [(3, 9)]),
        (12, [3, 9, 9, 9, 3], [(3, 9), (3, 9)]),
        (12, [6, 6, 6, 6, 6], [(6, 6), (6, 6)]),
        (12, [0, 12, -1, 13, None, LONG_MIN], [(0, 12)]),
        (0, [0, 0, 0, 1], [(0, 0)]),
        (-2, [-1, -1, 0], []),
        (13, [6, 6, 7, 3, 10], [(6, 7), (3, 10)]),
        (LONG_MAX, [0, LONG_MAX, LONG_MIN, -1], [(0, LONG_MAX)]),
    ],
)
def test_each_number_is_matched_at_most_once(spark, pair_sum, numbers, pairs):
    assert_rows(
        match_pairs(make_df(spark, "num BIGINT", zip(numbers)), pair_sum), pairs
    )


@pytest.mark.parametrize("pair_sum", [None, "12", 12.0, True, 2**63])
def test_pair_sum_must_be_64_bit_integer(spark, pair_sum):
    with pytest.raises(ValueError, match="pair sum"):
        match_pairs(make_df(spark, "num BIGINT", []), pair_sum)


def test_balance_changes_sign(spark):
    balances = lineage.running_balance(
        *make_events_and_jobs(spark, [(12, [3, 9, 9, 9, 3])])
    )
    assert_rows(
        balances.select("seq", "balance", "completes_pair"),
        [(0, -1, False), (1, 0, True), (2, 1, False), (3, 2, False), (4, 1, True)],
    )


def test_extreme_opening_balances_do_not_overflow(spark):
    key_schema = "pair_sum BIGINT, pair_key BIGINT"
    counts = make_df(
        spark,
        f"{key_schema}, lows BIGINT, highs BIGINT",
        [(12, 1, 1, 3), (12, 2, 5, 2)],
    )
    opening_balances = make_df(
        spark, f"{key_schema}, balance BIGINT", [(12, 1, LONG_MIN), (12, 2, LONG_MAX)]
    )
    result = compute_pairs_and_balances(counts, opening_balances).select(
        "pair_key", "pairs", "balance"
    )
    assert_rows(result, [(1, 3, LONG_MIN + 2), (2, 5, LONG_MAX - 3)])


NUMBERS = st.lists(st.integers(-1, 6), max_size=40)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(pair_sum=st.integers(0, 5), first=NUMBERS, second=NUMBERS)
def test_batch_boundary_does_not_affect_pair_or_unmatched_counts(
    spark, pair_sum, first, second
):
    def count_batch_sides(numbers):
        return count_sides(
            take_events(make_df(spark, "num BIGINT", zip(numbers)), pair_sum)
        )

    first_result = compute_pairs_and_balances(count_batch_sides(first))
    second_result = compute_pairs_and_balances(
        count_batch_sides(second),
        first_result.select("pair_sum", "pair_key", "balance"),
    )
    rows = first_result.collect() + second_result.collect()
    pairs, unmatched = brute_force.pair_numbers(first + second, pair_sum)
    assert sum(row.pairs for row in rows) == len(pairs)
    assert sum({row.pair_key: abs(row.balance) for row in rows}.values()) == len(
        unmatched
    )


def test_counts_lineage_and_queues_match_reference(spark, rng):
    pair_sums = [rng.randint(-1, 9) for _ in range(90)]
    cases = [
        (s, [rng.randint(-1, 10) for _ in range(rng.randrange(120))]) for s in pair_sums
    ]
    expected_links = []
    expected_unmatched = []
    expected_counts = Counter()
    for job_id, (pair_sum, numbers) in enumerate(cases):
        pairs, unmatched = brute_force.pair_numbers(numbers, pair_sum)
        for first, second in pairs:
            low, high = sorted((numbers[first], numbers[second]))
            expected_links.append(
                (1000 * job_id + first, 1000 * job_id + second, low, high)
            )
            expected_counts[job_id, low] += 1
        queue_lengths = Counter()
        for position in unmatched:
            queue_lengths[numbers[position]] += 1
            expected_unmatched.append(
                (1000 * job_id + position, queue_lengths[numbers[position]])
            )

    tables = make_events_and_jobs(spark, cases)
    links = lineage.link_pair_events(*tables)
    assert_rows(links.select("first_seq", "second_seq", "low", "high"), expected_links)
    assert_rows(
        lineage.waiting_events(*tables).select("seq", "queue_position"),
        expected_unmatched,
    )
    counts = pair_counts(*tables)
    assert_rows(
        counts.filter("pairs > 0").select("job_id", "low", "pairs"),
        [(*key, pairs) for key, pairs in expected_counts.items()],
    )
    assert counts.filter("event_count <> 2 * pairs + abs(balance)").isEmpty()


def test_alerts_match_reference(spark, rng):
    threshold = 3
    cases = [(12, rng.choices([3, 9], k=rng.choice([1, 5, 900]))) for _ in range(60)]
    initial_state = []
    expected_alerts = []
    expected_state = []
    for job_id, (_, numbers) in enumerate(cases):
        balance = rng.randint(-5, 5)
        is_raised = abs(balance) >= rng.randint(1, threshold)
        initial_state.append((job_id, 12, 3, -1, balance, is_raised))
        for seq, num in enumerate(numbers, 1000 * job_id):
            balance += 1 if num == 9 else -1
            if abs(balance) == (0 if is_raised else threshold):
                is_raised = not is_raised
                expected_alerts.append(
                    (seq, "raised", num) if is_raised else (seq, "cleared", 12 - num)
                )
        expected_state.append((seq, balance, is_raised))

    state_schema = "job_id LONG, pair_sum LONG, pair_key LONG, seq LONG, balance LONG, raised BOOLEAN"
    job_events = lineage.get_ordered_job_events(*make_events_and_jobs(spark, cases))
    result = track_alerts(
        job_events, spark.createDataFrame(initial_state, state_schema), threshold
    )
    assert_rows(
        result.filter("kind IS NOT NULL").select("seq", "kind", "waiting_num"),
        expected_alerts,
    )
    assert_rows(
        result.filter("closing").select("seq", "balance", "raised"), expected_state
    )
