from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from pairloom.operators.commit_latency import commit_latencies
from pairloom.operators.durations import MAX_RANKED, duration_statistics
from pairloom.plans.monitoring import TIME_TO_COMMIT_SQL, time_to_commit
from tests import awkward_tables
from tests.helpers import assert_rows, to_multiset, make_df, at_minute, run_sql

RECORD_SCHEMA = "partition_id BIGINT, msg_offset BIGINT, appended_at TIMESTAMP_NTZ"
COMMIT_SCHEMA = "group_id STRING, partition_id BIGINT, next_offset BIGINT, committed_at TIMESTAMP_NTZ"
MICROSECOND = timedelta(microseconds=1)


def percentiles(values):
    sorted_values = sorted(values) or [None]
    return tuple(
        sorted_values[(len(sorted_values) * percent + 99) // 100 - 1]
        for percent in (50, 95, 100)
    )


@pytest.mark.parametrize("max_ranked", [1, MAX_RANKED])
def test_duration_statistics_match_reference(spark, rng, max_ranked):
    durations = {
        "spread": [rng.randrange(2 ** rng.randrange(63)) for _ in range(999)],
        "crowded": [10**11 + rng.randrange(10**7) for _ in range(1000)],
        "negative": [rng.randrange(-(10**9), 10**6) for _ in range(1000)],
        "tied": [rng.randrange(-2, 3) for _ in range(200)],
        "extreme": [-(2**63), 2**63 - 2, 2**63 - 1],
        None: [7],
    }
    rows = [(key, value) for key, values in durations.items() for value in values]
    df = make_df(spark, "key STRING, value BIGINT", rows)
    actual = duration_statistics(df, ["key"], col("value"), max_ranked).collect()
    assert len(actual) == len(durations)
    for key, count, mean, *actual_percentiles in actual:
        assert (count, *actual_percentiles) == (
            len(durations[key]),
            *percentiles(durations[key]),
        )
        assert mean == pytest.approx(sum(durations[key]) / count)


def test_commit_latencies_match_reference(spark, rng):
    def make_timestamp(offset, jitter):
        return at_minute(1420) + timedelta(
            seconds=offset + rng.randint(-jitter, jitter)
        )

    jitters = {0: 0, 1: 3000}
    records = [
        (p, n, make_timestamp(n, jitters[p]))
        for p in jitters
        for n in range(-50, 2500, 3)
    ]
    commits = [
        (group, p, n + rng.choice([0] * 20 + [-900, 900]), make_timestamp(n + lag, 5))
        for group, lag, commit_interval in [
            ("live", 2, 7),
            ("slow", 4000, 600),
            ("early", -9000, 500),
        ]
        for p in jitters
        for n in range(0, 2400, commit_interval)
    ]
    latencies = defaultdict(list)
    for group in ("live", "slow", "early"):
        for p, offset, appended_at in records:
            commit_times = (
                c[3]
                for c in commits
                if c[:2] == (group, p) and c[2] > offset and c[3] >= appended_at
            )
            first_commit_at = min(commit_times, default=None)
            latencies[group, appended_at.date()].append(
                first_commit_at and (first_commit_at - appended_at) // MICROSECOND
            )
    expected = []
    for key, values in latencies.items():
        committed = [value for value in values if value is not None]
        expected.append((*key, len(values), len(committed), *percentiles(committed)))
    messages = make_df(spark, RECORD_SCHEMA, records + records[::5]).repartition(3)
    assert_rows(
        commit_latencies(messages, make_df(spark, COMMIT_SCHEMA, commits * 2)), expected
    )


def test_report_keeps_rows_with_nulls_and_groups_without_matching_commits(spark):
    records = [
        (0, 1, at_minute(0)),
        (0, None, at_minute(0)),
        (None, 1, at_minute(0)),
        (0, 2, None),
    ]
    commits = [
        ("live", 0, None, at_minute(1)),
        ("live", 0, 5, at_minute(2)),
        ("no position", 0, None, at_minute(1)),
        ("no time", 0, 5, None),
        ("no partition", None, 5, at_minute(1)),
        ("elsewhere", 7, 5, at_minute(1)),
        (None, 0, 5, at_minute(1)),
    ]
    messages = make_df(spark, RECORD_SCHEMA, records * 2)
    day = at_minute(0).date()
    groups = {commit[0] for commit in commits}
    empty_stats = (0, None, None, None)
    assert_rows(
        commit_latencies(messages, make_df(spark, COMMIT_SCHEMA, commits * 2)),
        [("live", day, 3, 1, *[timedelta(minutes=2) // MICROSECOND] * 3)]
        + [(group, day, 3, *empty_stats) for group in groups - {"live"}]
        + [(group, None, 1, *empty_stats) for group in groups],
    )
    assert commit_latencies(messages, make_df(spark, COMMIT_SCHEMA, [])).isEmpty()


def test_latencies_match_sql_with_multi_day_lag_rewinds_and_clock_skew(
    spark, folder, rng
):
    def make_timestamp(offset, skew_rate):
        return at_minute(
            3 * offset + (rng.randint(-3000, 3000) if rng.random() < skew_rate else 0)
        )

    skew_rates = {0: 0, 1: 0.01, 2: 0.5}
    records = [
        {
            "partition_id": p,
            "msg_offset": n,
            "appended_at": make_timestamp(n, skew_rates[p]),
        }
        for p in skew_rates
        for n in range(1500)
    ]
    consumer_groups = [
        ("live", 1, 2, 1500),
        ("slow", 400, 150, 1500),
        ("stopped", 0, 5, 600),
    ]
    commits = [
        (
            group,
            p,
            n + rng.choice([0] * 30 + [-300, 10**6]),
            make_timestamp(n + lag, skew_rates[p]),
        )
        for group, lag, commit_interval, end_offset in consumer_groups
        for p in skew_rates
        for n in range(0, end_offset, commit_interval)
    ]
    commits_with_ids = [(n, *commit) for n, commit in enumerate(commits)]
    awkward_tables.write(
        folder, {"raw_messages": records, "offset_commits": commits_with_ids}
    )
    assert to_multiset(time_to_commit(spark, folder)) == to_multiset(
        run_sql(folder, TIME_TO_COMMIT_SQL)
    )
