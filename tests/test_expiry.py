from datetime import timedelta
from itertools import accumulate

import pytest

from pairloom.operators import expiry
from pairloom.operators.expiry import EVENT_COLUMNS, expiring_outcomes
from pairloom.plans.configured_jobs import stream_pairs_with_expiry
from tests import brute_force
from tests.helpers import assert_rows, make_df, run_sql

MAX_WAIT = 10


@pytest.fixture
def tiny_arrow_batches(spark):
    """Reduce the Arrow batch size so that keys span many batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 400)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")


@pytest.mark.usefixtures("tiny_arrow_batches")
@pytest.mark.parametrize("hot_key_events", [10**6, 5])
def test_regular_and_hot_keys_match_reference(spark, hot_key_events, rng):
    rows, expected = [], []
    for job_id in range(360):
        pair_sum, max_gap, skew = (
            rng.randint(0, 4),
            rng.choice([1, 3, 8, 14]),
            rng.uniform(0.3, 3),
        )
        timestamps = accumulate(
            rng.randint(0, max_gap) for _ in range(rng.randrange(150))
        )
        jitter = rng.choice([0, 0, 0, 25])
        events = [
            (
                7 * n,
                int((pair_sum + 1) * rng.random() ** skew),
                ts + rng.randint(0, jitter),
            )
            for n, ts in enumerate(timestamps)
        ]
        rows += [
            (job_id, pair_sum, min(num, pair_sum - num), seq, num, ts)
            for seq, num, ts in events
        ]
        outcomes = brute_force.outcomes_with_expiry(events, pair_sum, MAX_WAIT)
        expected += [(job_id, seq, *outcome) for seq, outcome in outcomes.items()]
    events_df = make_df(
        spark, ", ".join(f"{name} BIGINT" for name in EVENT_COLUMNS), rows
    )
    result = expiring_outcomes(
        events_df, timedelta(microseconds=MAX_WAIT), hot_key_events, 2
    )
    assert_rows(result.select("job_id", "seq", "outcome", "partner_seq"), expected)


def test_out_of_order_hot_key_avoids_single_task_fallback(spark, rng, monkeypatch):
    events = [(n, [3, 9][n % 2], n - rng.choice([0, 0, 5])) for n in range(4000)]
    # Backdate this event far enough that it expires before its partner arrives.
    events[1500] = (1500, 3, 1400)
    fallback_inputs = []
    original_fn = expiry._follow_each_key
    monkeypatch.setattr(
        expiry,
        "_follow_each_key",
        lambda df, limit: fallback_inputs.append(df) or original_fn(df, limit),
    )
    schema = ", ".join(f"{name} BIGINT" for name in EVENT_COLUMNS)
    events_df = make_df(spark, schema, [(0, 12, 3, *event) for event in events])
    result = expiring_outcomes(
        events_df, timedelta(microseconds=MAX_WAIT), hot_key_events=100
    )
    outcomes = brute_force.outcomes_with_expiry(events, 12, MAX_WAIT)
    assert outcomes[1500] == ("expired", None)
    expected = [(seq, *outcome) for seq, outcome in outcomes.items()]
    assert_rows(result.select("seq", "outcome", "partner_seq"), expected)
    assert [df.count() for df in fallback_inputs] == [0]


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_streaming_query_matches_reference(spark, data_dirs, tables):
    data_dir = data_dirs[tables]
    events = run_sql(data_dir, "FROM number_events").to_pylist()
    end_time = max(event["arrived_at"] for event in events)
    expected = []
    for job in run_sql(
        data_dir, "FROM pairing_jobs WHERE pair_sum IS NOT NULL"
    ).to_pylist():
        job_events = [
            (e["seq"], e["num"], e["arrived_at"])
            for e in events
            if e["topic"] == job["topic"]
        ]
        outcomes = brute_force.outcomes_with_expiry(
            job_events, job["pair_sum"], timedelta(hours=1), end_time
        )
        expected += [
            (job["job_id"], seq, *outcome) for seq, outcome in outcomes.items()
        ]
    assert_rows(stream_pairs_with_expiry(spark, data_dir), expected)
