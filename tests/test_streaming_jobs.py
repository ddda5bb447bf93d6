"""Every streaming job gives the result of one uninterrupted run, wherever it stops or fails."""

import random
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pairloom.functions.shapes import Slot
from pairloom.operators.totals import union_by_name
from pairloom.sources.tables import (
    NUMBER_EVENTS,
    PAIR_MESSAGES,
    PAIRING_JOBS,
    RAW_MESSAGES,
)
from pairloom.streaming.archive import TopicArchive
from pairloom.streaming.many_jobs import PairManyJobs, PairTotals, PublishManyJobs
from pairloom.streaming.monitoring import (
    DeadLetterAlerts,
    LateMessages,
    ProducerSessions,
)
from pairloom.streaming.ordered import BacklogAlerts, PairingWithExpiry
from pairloom.streaming.schema_upgrade import SchemaUpgrade
from pairloom.streaming.typed_ingest import TypedIngest
from pairloom.streaming.windowed import WindowedPairing
from tests.helpers import (
    MicroBatchFeed,
    assert_rows,
    to_multiset,
    make_df,
    make_jobs_df,
    at_minute,
    make_raw_rows,
    run_sql,
    prefetch_test_results,
)


def swept(job):
    job.sweep()
    return job.outcomes()


# For each job: the table that it reads, the column whose order it needs, and its result.
JOB_CASES = {
    PublishManyJobs: (NUMBER_EVENTS, None, lambda job: job.pairs.read()),
    PairTotals: (NUMBER_EVENTS, None, lambda job: job.table.read()),
    WindowedPairing: (
        NUMBER_EVENTS,
        None,
        lambda job: union_by_name(job.windows.read(), job.late_events.read()),
    ),
    BacklogAlerts: (NUMBER_EVENTS, "seq", lambda job: job.changes.read()),
    PairingWithExpiry: (NUMBER_EVENTS, "seq", swept),
    TopicArchive: (RAW_MESSAGES, None, lambda job: job.records.read()),
    DeadLetterAlerts: (RAW_MESSAGES, None, lambda job: job.table.read()),
    ProducerSessions: (RAW_MESSAGES, None, lambda job: job.sessions()),
    LateMessages: (
        RAW_MESSAGES,
        "msg_offset",
        lambda job: union_by_name(
            job.outputs["late"].read(), job.outputs["on_time"].read()
        ),
    ),
    SchemaUpgrade: (
        RAW_MESSAGES,
        None,
        lambda job: union_by_name(job.upgraded.read(), job.dead_letters.read()),
    ),
    TypedIngest: (
        PAIR_MESSAGES,
        None,
        lambda job: union_by_name(job.records.read(), job.dead_letters.read()),
    ),
}
JOB_ARGUMENTS = {
    DeadLetterAlerts: [12],
    SchemaUpgrade: [{2: {"NUM": Slot.NUMBER}}],
    TypedIngest: ["low BIGINT, high BIGINT", "record_id BIGINT"],
}


def inject_failure_before_commit(job):
    """Make a job fail after it has written a batch, but before Spark records the batch as done."""
    process = job.process

    def process_then_fail(batch, batch_id):
        process(batch, batch_id)
        raise OSError("power cut")

    job.process = process_then_fail
    return job


def run_job(spark, data_dir, folder, job_type, interrupted):
    """A job's result, either from one batch or from three runs of which the second crashes."""
    table, order, result = JOB_CASES[job_type]
    jobs = [PAIRING_JOBS.read(spark, data_dir)] if table is NUMBER_EVENTS else []
    new_job = partial(
        job_type, spark, f"{folder}/job", *jobs, *JOB_ARGUMENTS.get(job_type, [])
    )
    feed = MicroBatchFeed(spark, f"{folder}/feed", table.schema)
    rows = run_sql(data_dir, f"FROM {table.name}").to_pylist()
    random.Random(0).shuffle(rows)
    if order:
        rows.sort(key=lambda row: row[order])
    if interrupted:
        third = len(rows) // 3
        new_job().catch_up(feed.add(rows[:third]))
        with pytest.raises(StreamingQueryException, match="power cut"):
            inject_failure_before_commit(new_job()).catch_up(
                feed.add(rows[third : 2 * third])
            )
        rows = rows[2 * third :]
    return to_multiset(result(new_job().catch_up(feed.add(rows))).drop("batch"))


@pytest.fixture(scope="module")
def both_runs(spark, request, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("runs")

    def run_both_ways(job_type):
        return [
            run_job(
                spark, awkward_dir, root / f"{job_type.__name__}-{way}", job_type, way
            )
            for way in (False, True)
        ]

    yield from prefetch_test_results(request, run_both_ways)


@pytest.mark.parametrize("job_type", JOB_CASES)
def test_restarts_and_a_repeated_batch_change_nothing(both_runs, request, job_type):
    uninterrupted, interrupted = both_runs[request.node.name].result()
    assert uninterrupted and interrupted == uninterrupted


def make_event_rows(numbers, first_seq=0, at=0):
    return [
        (seq, "t0", num, None, at_minute(at))
        for seq, num in enumerate(numbers, first_seq)
    ]


@pytest.fixture
def event_feed(spark, folder):
    return MicroBatchFeed(spark, f"{folder}/feed", NUMBER_EVENTS.schema)


def test_an_open_alert_is_not_raised_again_after_a_restart(spark, folder, event_feed):
    for first_seq, numbers in [(0, [3, 3, 3]), (10, [9, 3, 9]), (20, [9, 9, 9, 9, 9])]:
        job = BacklogAlerts(spark, folder, make_jobs_df(spark, [12]), threshold=3)
        job.catch_up(event_feed.add(make_event_rows(numbers, first_seq)))
    changes = job.changes.read().select("seq", "kind", "waiting_num")
    assert_rows(changes, [(2, "raised", 3), (21, "cleared", 3), (24, "raised", 9)])


def test_expired_events_leave_the_state_and_stray_batches_stop_the_job(
    spark, folder, event_feed
):
    job = PairingWithExpiry(spark, folder, make_jobs_df(spark, [12]))
    events = (
        make_event_rows([3, 4, 5])
        + make_event_rows([9], 3, at=60)
        + make_event_rows([8], 4, at=61)
    )
    job.catch_up(event_feed.add(events))
    assert_rows(job.waiting().select("num"), [(5,), (8,)])
    job.sweep()
    job.sweep()
    assert_rows(job.waiting().select("num"), [(8,)])
    assert_rows(job.logs["expired"].read().select("num"), [(4,), (5,)])
    with pytest.raises(StreamingQueryException, match="seq 2 came after 4"):
        job.catch_up(event_feed.add(make_event_rows([7], 2)))


def test_with_a_trusted_clock_idle_keys_expire_while_the_job_runs(
    spark, folder, event_feed
):
    job = PairingWithExpiry(
        spark, folder, make_jobs_df(spark, [12]), clock_slack=timedelta(minutes=5)
    )
    events = (
        make_event_rows([1])
        + make_event_rows([2], 1, at=1)
        + make_event_rows([3], 2, at=66)
    )
    job.catch_up(event_feed.add(events))
    assert_rows(job.waiting().select("num"), [(2,), (3,)])


def test_with_a_trusted_clock_closed_windows_leave_the_state(spark, folder, event_feed):
    job = WindowedPairing(
        spark, folder, make_jobs_df(spark, [12]), clock_slack=timedelta(0)
    )
    for num, sent, arrived, waiting in [(3, 0, 70, [3]), (4, 60, 71, [4])]:
        job.catch_up(
            event_feed.add([(num, "t0", num, at_minute(sent), at_minute(arrived))])
        )
        assert_rows(job.matcher.waiting_numbers().select("num"), zip(waiting))
    assert_rows(
        job.windows.read(), [(0, at_minute(start), 1, 0, 0, 1) for start in (0, 60)]
    )


def test_the_archive_compares_a_batch_only_with_those_that_it_overlaps(spark, folder):
    feed = MicroBatchFeed(spark, f"{folder}/feed")
    archive = TopicArchive(spark, folder)
    archive.catch_up(feed.add(make_raw_rows([b"1", b"2"])))
    archive.catch_up(feed.add(make_raw_rows([b"3"], first_offset=10**6)))
    # The damage is made up for the test: reading this batch would fail the job.
    for file in Path(archive.records.folder(1)).rglob("*.parquet"):
        file.write_bytes(b"unreadable")
    archive.catch_up(feed.add(make_raw_rows([b"1", b"2", b"2"])))
    assert_rows(archive.records.read([2]).select("msg_offset"), [(2,)])


def test_an_unseen_lower_offset_stops_the_job_while_a_copy_counts_once(spark, folder):
    feed = MicroBatchFeed(spark, f"{folder}/feed")
    job = LateMessages(spark, folder)
    job.catch_up(feed.add(make_raw_rows([b"1", b"2"], first_offset=10)))
    job.catch_up(feed.add(make_raw_rows([b"1", b"2", b"3"], first_offset=10)))
    assert_rows(
        job.outputs["on_time"].read().select("msg_offset"), [(10,), (11,), (12,)]
    )
    with pytest.raises(StreamingQueryException, match="offset 0 came after 12"):
        job.catch_up(feed.add(make_raw_rows([b"4", b"5"])))
    with pytest.raises(StreamingQueryException, match="offset 0 came after 12"):
        job.catch_up(feed.stream())


def test_a_late_record_joins_two_sessions(spark, folder):
    feed = MicroBatchFeed(spark, f"{folder}/feed")
    steps = [
        ([0, 10, 30], [(0, 0), (10, 10), (30, 30)]),
        ([5, 25], [(0, 10), (25, 30)]),
    ]
    for minutes, sessions in steps:
        rows = [
            make_raw_rows([b"1"], n, producer_id=1, appended_at=at_minute(n))[0]
            for n in minutes
        ]
        job = ProducerSessions(spark, folder).catch_up(feed.add(rows))
        expected = [(at_minute(first), at_minute(last)) for first, last in sessions]
        assert_rows(job.sessions().select("first_at", "last_at"), expected)


def test_jobs_without_a_parameter_are_reported(spark, folder, caplog):
    rows = [
        (1, "t", 12, None, "p"),
        (2, None, 12, "g", "p"),
        (3, "t", None, "g", None),
        (4, "t", -1, "g", "p"),
    ]
    job = PublishManyJobs(spark, folder, make_df(spark, PAIRING_JOBS.schema, rows))
    assert_rows(job.refused.drop("batch"), [(2, "topic"), (3, "pair_sum, pair_topic")])
    assert "refused 2 jobs" in caplog.text


def test_a_running_job_cannot_be_backfilled(spark, folder, event_feed):
    job = PairManyJobs(spark, folder, make_jobs_df(spark, [12]))
    job.catch_up(event_feed.add(make_event_rows([3])))
    with pytest.raises(ValueError, match="already holds balances"):
        job.backfill(make_df(spark, NUMBER_EVENTS.schema, make_event_rows([9])))
