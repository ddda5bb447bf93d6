import math

import pytest

from pairloom.operators.near_sum import max_pairs_near_sum
from pairloom.operators.sum_choice import (
    MAX_TASK_LINKS,
    get_candidate_sums,
    pair_greedily,
)
from pairloom.operators.what_if import compare_legacy_odd_sum_rule
from pairloom.plans import pairing
from pairloom.plans.shared_sql import DELIVERIES_CTE, pair_totals_sql
from pairloom.sources.tables import NUMBER_EVENTS, PAIRING_JOBS
from tests import brute_force
from tests.helpers import (
    LONG_MAX,
    assert_rows,
    make_events_and_jobs,
    run_sql,
    prefetch_test_results,
)


def test_legacy_odd_sum_rule_depends_on_event_order(spark):
    cases = [
        (13, [6, 7]),
        (13, [7, 6]),
        (13, [6, 6]),
        (13, [3]),
        (12, [6, 6]),
        (-3, [0]),
    ]
    assert_rows(
        compare_legacy_odd_sum_rule(*make_events_and_jobs(spark, cases)),
        [(0, 2, 0, 2, 1), (1, 2, 1, 0, 1), (2, 2, 1, 0, 0), (3, 0, 0, 0, 0)],
    )


@pytest.mark.parametrize("centre", [0, 2**16 - 3, 2**32 - 3])
def test_near_sum_matching_is_optimal(spark, centre, rng):
    """The `centre` values place keys on both sides of the tree's group boundaries."""
    cases = [(LONG_MAX, [0, 1, LONG_MAX, LONG_MAX, 2**62, 2**62])]
    for _ in range(900):
        span = rng.randrange(16)
        numbers = [centre + rng.randint(0, span) for _ in range(rng.randint(1, 16))]
        cases.append((2 * centre + span, numbers))
    result = max_pairs_near_sum(*make_events_and_jobs(spark, cases))
    expected = []
    for job_id, (pair_sum, numbers) in enumerate(cases):
        num_exact = len(brute_force.pair_numbers(numbers, pair_sum)[0])
        max_pairs = brute_force.max_near_sum_matching(numbers, pair_sum)
        expected.append(
            (job_id, len(numbers), num_exact, max_pairs, len(numbers) - 2 * max_pairs)
        )
    assert_rows(result, expected)


def test_near_sum_matching_rematches_long_chain_of_exact_pairs(spark):
    pair_sum = 10**6
    keys = range(2**16 - 200, 2**16 + 200)
    numbers = [*keys, *(pair_sum - key - 1 for key in keys)]
    result = max_pairs_near_sum(*make_events_and_jobs(spark, [(pair_sum, numbers)]))
    assert_rows(result.select("exact_pairs", "max_pairs"), [(399, 400)])


@pytest.mark.parametrize("max_task_links", [0, MAX_TASK_LINKS])
def test_greedy_pairing_breaks_ties_by_smallest_sum(spark, max_task_links):
    events, jobs = make_events_and_jobs(
        spark, [(5, [2, 2, 3, 9, -1, None]), (4, [7]), (12, [])]
    )
    steps = pair_greedily(events, get_candidate_sums(jobs), max_task_links)
    assert_rows(steps, [("t0", 1, 4, 1, 2), ("t0", 2, 12, 1, 0)])


@pytest.fixture(scope="module")
def drained(spark, request, data_dirs):
    def run_greedy_pairing(tables, max_task_links):
        events, jobs = (
            t.read(spark, data_dirs[tables]) for t in (NUMBER_EVENTS, PAIRING_JOBS)
        )
        return pair_greedily(events, get_candidate_sums(jobs), max_task_links).toArrow()

    yield from prefetch_test_results(request, run_greedy_pairing)


@pytest.mark.parametrize("max_task_links", [0, 12, MAX_TASK_LINKS])
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_greedy_pairing_matches_sequential_reference(
    drained, request, data_dirs, tables, max_task_links
):
    data_dir = data_dirs[tables]
    job_sums = run_sql(
        data_dir, "SELECT pair_sum FROM pairing_jobs WHERE pair_sum >= 0"
    )
    candidate_sums = set(job_sums["pair_sum"].to_pylist())
    topics = run_sql(
        data_dir, "SELECT topic, list(num) AS nums FROM number_events GROUP BY ALL"
    )
    assert_rows(
        drained[request.node.name].result(),
        [
            (topic["topic"], *step)
            for topic in topics.to_pylist()
            for step in brute_force.greedy_steps(topic["nums"], candidate_sums)
        ],
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_ten_percent_sample_estimates_pair_yield_within_tolerance(
    spark, data_dirs, tables
):
    data_dir = data_dirs[tables]
    key_totals = run_sql(
        data_dir, f"WITH {DELIVERIES_CTE} {pair_totals_sql('taken')}"
    ).to_pylist()
    estimates = {
        row.low: row for row in pairing.sampled_pair_yield(spark, data_dir).collect()
    }
    assert len(key_totals) == len(estimates) == 7
    for totals in key_totals:
        estimate = estimates[totals["pair_key"]]
        tolerance = 60 + 15 * math.sqrt(totals["events"])
        assert abs(estimate.estimated_events - totals["events"]) <= tolerance
        assert abs(estimate.estimated_pairs - totals["pairs"]) <= tolerance
