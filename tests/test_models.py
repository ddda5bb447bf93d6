"""Tests for model accuracy on held-out data and synthetic faults."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from pairloom.models.anomalies import rank_anomalous_runs
from pairloom.models.causes import CauseModel, label_backlog
from pairloom.models.clusters import cluster_letters
from pairloom.models.forecast import backtest_last_day, fit_seasonality, forecast_day
from pairloom.operators.backlog import hourly_backlog
from pairloom.plans import dead_letters
from pairloom.sources.tables import (
    DLQ_BACKLOG,
    NUMBER_EVENTS,
    PAIRING_JOBS,
    PRODUCER_RUNS,
    RAW_MESSAGES,
)
from tests.helpers import START, assert_rows, to_multiset, make_df, at_minute, run_sql


def test_cause_model_is_accurate_on_held_out_dead_letters(spark, sample_dir, folder):
    backlog = DLQ_BACKLOG.read(spark, sample_dir)
    labelled, accuracy = label_backlog(backlog, f"{folder}/first")
    holdout_sql = """SELECT DISTINCT letter_id,
        appended_at::DATE >= max(appended_at::DATE) OVER () - 2 FROM dlq_backlog"""
    assert to_multiset(labelled.select("letter_id", "held_out")) == to_multiset(
        run_sql(sample_dir, holdout_sql)
    )
    holdout_rows = labelled.filter("held_out AND cause IS NOT NULL").collect()
    correct_count = sum(row.cause == row.predicted_cause for row in holdout_rows)
    assert len(holdout_rows) >= 100 and correct_count / len(holdout_rows) > 0.9
    assert accuracy.filter("cause IS NULL").first().correct == correct_count

    predictions = to_multiset(labelled.select("letter_id", "predicted_cause"))
    reloaded = CauseModel.load(f"{folder}/first/model").label(backlog.distinct())
    assert to_multiset(reloaded.select("letter_id", "predicted_cause")) == predictions

    masked_backlog = backlog.join(
        labelled.select("letter_id", "held_out"), "letter_id"
    ).withColumn("cause", expr("if(held_out, 'leaked', cause)"))
    relabelled, _ = label_backlog(masked_backlog.drop("held_out"), f"{folder}/second")
    assert to_multiset(relabelled.select("letter_id", "predicted_cause")) == predictions


@pytest.mark.parametrize("cause", [None, "noise", ""])
def test_cause_model_with_at_most_one_class_predicts_constant(spark, cause):
    backlog = make_df(
        spark, "payload BINARY, cause STRING", [(b"x", cause), (None, None)]
    )
    assert_rows(
        CauseModel.train(backlog).label(backlog).select("predicted_cause"),
        [(cause,)] * 2,
    )


def test_clusters_have_high_purity_against_labelled_causes(spark, sample_dir):
    causes = dict(
        list(
            to_multiset(run_sql(sample_dir, "SELECT letter_id, cause FROM dlq_backlog"))
        )
    )
    rows = dead_letters.dead_letter_clusters(spark, sample_dir).collect()
    assert sorted(row.letter_id for row in rows) == sorted(causes)
    cluster_sizes = Counter(row.cluster_id for row in rows)
    label_counts = defaultdict(Counter)
    for row in rows:
        assert row.cluster_letters == cluster_sizes[row.cluster_id]
        if causes[row.letter_id]:
            label_counts[row.cluster_id][causes[row.letter_id]] += 1
    majority_count = sum(max(counts.values()) for counts in label_counts.values())
    assert (
        majority_count / sum(counts.total() for counts in label_counts.values()) > 0.75
    )


def test_identical_payloads_form_single_cluster(spark):
    backlog = make_df(
        spark, DLQ_BACKLOG.schema, [(n, 1, None, at_minute(n)) for n in range(2)]
    )
    assert_rows(
        cluster_letters(backlog, 5, 0), [(n, None, 0, 2, None, START) for n in range(2)]
    )


def test_cluster_count_does_not_exceed_distinct_payload_patterns(spark):
    rows = [
        (n, 1, payload, START)
        for n, payload in enumerate([b"007", b"009", b"{", b"\xff"])
    ]
    clustered = cluster_letters(make_df(spark, DLQ_BACKLOG.schema, rows), 16, 0)
    assert_rows(
        clustered.select("letter_id", "cluster_letters"),
        [(0, 2), (1, 2), (2, 1), (3, 1)],
    )


def relative_squared_error(rows, events, jobs):
    """Return the forecast's squared error divided by that of a per-job hourly mean baseline."""
    hourly_rows = hourly_backlog(events, jobs).collect()
    forecast_start = min(row.hour_start for row in rows)
    training_days = (
        forecast_start.date() - min(hour.hour_start for hour in hourly_rows).date()
    ).days
    means = Counter()
    for hour in hourly_rows:
        if hour.hour_start < forecast_start:
            means[hour.job_id] += hour.pairs / (24 * training_days)
    assert Counter(row.job_id for row in rows) == dict.fromkeys(means, 24)
    assert all(0 <= row.forecast_pairs < math.inf for row in rows)
    squared_error = sum((row.forecast_pairs - row.actual_pairs) ** 2 for row in rows)
    return squared_error / sum(
        (means[row.job_id] - row.actual_pairs) ** 2 for row in rows
    )


def test_forecast_halves_baseline_error_on_high_volume_day(spark, large_sample_dir):
    events, jobs = (
        table.read(spark, large_sample_dir) for table in (NUMBER_EVENTS, PAIRING_JOBS)
    )
    rows = backtest_last_day(events, jobs).collect()
    assert sum(row.actual_pairs for row in rows) >= 5000
    assert relative_squared_error(rows, events, jobs) < 0.5


def test_forecast_beats_baseline_without_target_leakage(spark, sample_dir):
    events = NUMBER_EVENTS.read(spark, sample_dir)
    jobs = PAIRING_JOBS.read(spark, sample_dir)
    result = backtest_last_day(events, jobs)
    assert relative_squared_error(result.collect(), events, jobs) < 0.85

    (forecast_start,) = result.agg(F.min("hour_start")).first()
    in_training_period = col("arrived_at").cast("date") < forecast_start.date()
    masked_result = backtest_last_day(
        events.withColumn("num", when(in_training_period, col("num"))), jobs
    )
    assert to_multiset(masked_result.drop("actual_pairs")) == to_multiset(
        result.drop("actual_pairs")
    )


def test_forecast_preserves_noise_free_seasonal_peak(spark):
    history = [(1, START + timedelta(days=day, hours=2), 240) for day in range(5)]
    hourly = make_df(
        spark, "job_id BIGINT, hour_start TIMESTAMP_NTZ, pairs BIGINT", history
    )
    forecast = forecast_day(fit_seasonality(hourly, days=5), date(2025, 3, 9))
    assert_rows(
        forecast, [(1, at_minute(60 * hour), 240.0 * (hour == 2)) for hour in range(24)]
    )


def test_injected_faults_rank_first_with_correct_attribution(spark):
    rng = random.Random(0)
    baseline = {"numbers": range(13), "junk": 0.01, "interval": 1, "delay": 0.05}
    faults = {
        "junk": {"junk": 0.4},
        "range": {"numbers": range(100)},
        "bias": {"numbers": range(8)},
        "scatter": {"numbers": [0, 12]},
        "pace": {"interval": 30},
        "delay": {"delay": 900},
    }
    run_configs = [baseline | fault for fault in faults.values()] + [baseline] * 60
    messages = []
    for run_id, config in enumerate(run_configs):
        for n in range(200 if config is not baseline else rng.choice([1, 5, 200])):
            # Simulate corrupted messages with a synthetic invalid payload.
            payload = (
                b"junk"
                if rng.random() < config["junk"]
                else b"%d" % rng.choice(config["numbers"])
            )
            created_at = START + timedelta(seconds=n * config["interval"])
            appended_at = created_at + timedelta(
                seconds=config["delay"] * rng.uniform(0.5, 1.5)
            )
            messages.append(
                (run_id, n, 1, run_id, None, payload, created_at, appended_at)
            )
    runs = make_df(
        spark,
        PRODUCER_RUNS.schema,
        [(n, 1, START) for n in range(len(run_configs) + 1)],
    )
    ranked = sorted(
        rank_anomalous_runs(
            make_df(spark, RAW_MESSAGES.schema, messages), runs
        ).collect()
    )
    assert [row.rank for row in ranked] == list(range(1, len(run_configs) + 1))
    assert {row.run_id: row.main_trait for row in ranked[: len(faults)]} == dict(
        enumerate(faults)
    )
