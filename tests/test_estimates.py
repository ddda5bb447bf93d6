"""Tests that sketches and samples stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from pairloom.operators.dead_letters import sample_for_review
from pairloom.operators.sketches import (
    estimate_delivery_delay_percentiles,
    estimate_distinct_state_keys,
)
from pairloom.operators.totals import union_by_name
from pairloom.plans import dead_letters, monitoring, pairing
from pairloom.plans.shared_sql import JOB_EVENTS_CTE
from tests.helpers import to_multiset, make_df, make_jobs_df, run_sql


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_key_estimates_are_close_to_exact_counts(spark, data_dirs, tables):
    data_dir = data_dirs[tables]
    daily_keys_sql = f"WITH {JOB_EVENTS_CTE} SELECT job_id, arrived_at::DATE, list(pair_key) FROM taken"
    result_df = pairing.approx_state_keys(spark, data_dir)
    estimates = {
        (job_id, day): metrics for job_id, day, *metrics in result_df.collect()
    }
    keys_by_job = {}
    for row in run_sql(
        data_dir, f"{daily_keys_sql} GROUP BY ALL ORDER BY 1, 2"
    ).to_pylist():
        job_id, day, keys = row.values()
        keys_by_job.setdefault(job_id, set()).update(keys)
        event_count, *estimated_counts = estimates.pop((job_id, day))
        assert event_count == len(keys)
        assert estimated_counts == pytest.approx(
            [len(set(keys)), len(keys_by_job[job_id])], rel=0.03, abs=1
        )
    assert not estimates


def test_key_estimates_are_accurate_for_a_million_keys(spark):
    events_df = spark.range(10**6).selectExpr(
        "'t0' AS topic",
        "id * 4096 AS num",
        "make_timestamp_ntz(2025, 3, 1 + id % 2, 0, 0, 0) AS arrived_at",
    )
    day1_row, day2_row = sorted(
        estimate_distinct_state_keys(events_df, make_jobs_df(spark, [2**62])).collect()
    )
    assert (day1_row.day_keys, day2_row.total_keys) == pytest.approx(
        (500_000, 10**6), rel=0.03
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_delay_percentiles_are_observed_values_at_expected_rank(
    spark, data_dirs, tables
):
    data_dir = data_dirs[tables]
    exact_delays = run_sql(
        data_dir,
        """SELECT producer_id,
            list_sort(list(epoch_us(appended_at) - epoch_us(created_at))) AS delays
        FROM (SELECT DISTINCT * FROM raw_messages WHERE created_at IS NOT NULL) GROUP BY ALL""",
    )
    result_df = monitoring.approx_delivery_delay(spark, data_dir)
    estimates = {row.producer_id: row for row in result_df.collect()}
    assert len(estimates) == exact_delays.num_rows
    for producer in exact_delays.to_pylist():
        delays, row = producer["delays"], estimates[producer["producer_id"]]
        assert (row.records, row.max_micros) == (len(delays), delays[-1])
        for percentile in (50, 95, 99):
            estimate = row[f"p{percentile}_micros"]
            target_rank = percentile * len(delays) / 100
            assert estimate in delays
            assert (
                bisect_left(delays, estimate)
                <= target_rank
                <= bisect_right(delays, estimate) + 1
            )


def test_delay_percentiles_are_accurate_for_a_million_records(spark):
    messages_df = spark.range(10**6).selectExpr(
        "0 AS partition_id",
        "id AS msg_offset",
        "1 AS producer_id",
        "TIMESTAMP_NTZ '2025-03-09' AS created_at",
        "created_at + id * INTERVAL '0.000001' SECOND AS appended_at",
    )
    row = estimate_delivery_delay_percentiles(messages_df).first()
    assert row[2:5] == pytest.approx((500_000, 950_000, 990_000), abs=1000)


def test_review_sample_selects_up_to_twenty_unlabelled_dead_letters_per_job(
    spark, sample_dir
):
    unlabelled_sql = (
        "SELECT letter_id, job_id, hex(payload) FROM dlq_backlog WHERE cause IS NULL"
    )
    candidates = to_multiset(run_sql(sample_dir, unlabelled_sql))
    candidate_counts = Counter(job_id for _, job_id, _ in candidates)
    sample = dead_letters.dead_letter_review_sample(spark, sample_dir).collect()
    assert all(
        row[:3] in candidates and row.candidates == candidate_counts[row.job_id]
        for row in sample
    )
    assert len(set(sample)) == len(sample)
    assert Counter(row.job_id for row in sample) == {
        job_id: min(n, 20) for job_id, n in candidate_counts.items()
    }


def test_review_sample_is_uniform_and_deterministic(spark):
    num_jobs = 100
    rows_per_job = 10
    sample_size = 3
    num_seeds = 8
    # Duplicate deliveries of each job's first dead letter must not raise its sampling probability.
    rows = [(n, n // rows_per_job) for n in range(num_jobs * rows_per_job)]
    rows += rows[::rows_per_job] * 29
    dead_letters_df = make_df(
        spark, "letter_id BIGINT, job_id BIGINT, payload BINARY, cause STRING", rows
    )
    baseline_df = sample_for_review(dead_letters_df, sample_size, seed=0)
    assert to_multiset(baseline_df) == to_multiset(
        sample_for_review(dead_letters_df.repartition(5), sample_size, seed=0)
    )
    samples_df = union_by_name(
        *(
            sample_for_review(dead_letters_df, sample_size, seed)
            for seed in range(num_seeds)
        )
    )
    selection_counts = Counter(
        row.letter_id % rows_per_job for row in samples_df.collect()
    )
    expected = num_jobs * num_seeds * sample_size / rows_per_job
    assert all(
        abs(selection_counts[i] - expected) < 4 * math.sqrt(expected)
        for i in range(rows_per_job)
    )
