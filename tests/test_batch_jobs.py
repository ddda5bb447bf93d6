"""Tests for batch job outputs and idempotency. Corrupt payloads and files are synthetic."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from pairloom.jobs import triage
from pairloom.jobs.balances import BalanceTable
from pairloom.jobs.daily import DailyPairing
from pairloom.jobs.outputs import Outputs
from pairloom.jobs.recovery import recover_groups
from pairloom.jobs.redrive import Redrive
from pairloom.jobs.replay import replay
from pairloom.sources.tables import BALANCE_LOG, NUMBER_EVENTS, OFFSET_COMMITS
from pairloom.sources.topics import FolderTopic
from pairloom.streaming.archive import TopicArchive
from pairloom.streaming.many_jobs import PairManyJobs
from tests.helpers import (
    MicroBatchFeed,
    assert_rows,
    make_df,
    make_jobs_df,
    at_minute,
    collect_payload_counts,
    make_raw_df,
    make_raw_rows,
)

PAIR_3_9_PAYLOAD = b'{"low":3,"high":9}'
# Synthetic payload that is invalid UTF-8 and contains a newline.
CORRUPT_PAYLOAD = b"\xff\n"


def test_replay_is_idempotent(spark, folder):
    feed = MicroBatchFeed(spark, f"{folder}/raw")
    feed.add(
        make_raw_rows([b"3", b"9", b"3", b"13", CORRUPT_PAYLOAD, CORRUPT_PAYLOAD, None])
    )
    source = FolderTopic(f"{folder}/raw")
    outputs = Outputs.in_folder(folder)
    for _ in range(2):
        replay(spark, 12, source, outputs)
        assert collect_payload_counts(outputs.pairs.read(spark)) == {
            PAIR_3_9_PAYLOAD: 1
        }
        assert collect_payload_counts(outputs.dead_letters.read(spark)) == {
            CORRUPT_PAYLOAD: 2,
            None: 1,
        }
    with pytest.raises(ValueError, match="was written with"):
        replay(spark, 13, source, outputs)
    feed.add(make_raw_rows([b"9"]))
    with pytest.raises(ValueError, match="was written with"):
        replay(spark, 12, source, outputs)


def test_replay_detects_overwritten_source_file(spark, folder):
    feed = MicroBatchFeed(spark, f"{folder}/raw")
    feed.add(make_raw_rows([b"3", b"9"]))
    source = FolderTopic(f"{folder}/raw")
    outputs = Outputs.in_folder(folder)
    replay(spark, 12, source, outputs)
    feed.files = 0
    feed.add(make_raw_rows([b"4", b"8"]))
    with pytest.raises(ValueError, match="was written with"):
        replay(spark, 12, source, outputs)


def test_daily_runs_prune_partitions_and_carry_balances_forward(spark, folder):
    rows = make_raw_rows([b"3", CORRUPT_PAYLOAD]) + make_raw_rows(
        [b"9"], 2, appended_at=at_minute(2 * 24 * 60)
    )
    archive = TopicArchive(spark, f"{folder}/archive")
    archive.catch_up(MicroBatchFeed(spark, f"{folder}/raw").add(rows))
    job = DailyPairing(spark, f"{folder}/daily", 12)
    job.run_day(archive.records.read(), date(2025, 3, 9))
    for file in Path(archive.records.path).glob("*/archive_day=2025-03-09/*.parquet"):
        file.write_bytes(b"unreadable")
    for day in (11, 11, 9):
        job.run_day(archive.records.read(), date(2025, 3, day))

    assert collect_payload_counts(job.outputs.pairs.read(spark)) == {
        PAIR_3_9_PAYLOAD: 1
    }
    pairs_df = spark.read.parquet(f"{folder}/daily/pairs/batch=2025-03-11")
    dead_letters_df = spark.read.parquet(
        f"{folder}/daily/dead_letters/batch=2025-03-09"
    )
    assert (
        collect_payload_counts(pairs_df),
        collect_payload_counts(dead_letters_df),
    ) == ({PAIR_3_9_PAYLOAD: 1}, {CORRUPT_PAYLOAD: 1})
    assert_rows(
        job.report().filter("pair_key = 3"),
        [(date(2025, 3, 9), 3, 1, 0, -1), (date(2025, 3, 11), 3, 1, 1, 0)],
    )
    with pytest.raises(ValueError, match="cannot be processed after"):
        job.run_day(archive.records.read(), date(2025, 3, 10))


def test_interrupted_daily_run_blocks_next_day_until_completed(
    spark, folder, monkeypatch
):
    def fail_publish(*args):
        raise OSError("disk full")

    job = DailyPairing(spark, folder, 12)
    messages_df = make_raw_df(spark, [b"3", b"9"])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Outputs, "publish", fail_publish)
        job.run_day(messages_df, date(2025, 3, 9))
    with pytest.raises(ValueError, match="was interrupted"):
        job.run_day(messages_df, date(2025, 3, 10))
    job.catch_up(messages_df)
    assert collect_payload_counts(job.outputs.pairs.read(spark)) == {
        PAIR_3_9_PAYLOAD: 1
    }


def test_consumer_group_recovery_emits_only_uncommitted_output(spark, folder):
    messages_df = make_raw_df(
        spark, [b"3", b"9", b"3", CORRUPT_PAYLOAD, b"9", None, b"6"]
    )
    commits = [
        (1, "ahead", 0, 99),
        (2, "halfway", 0, 6),
        (3, "halfway", 0, 4),
        (4, "new", 0, None),
    ]
    recovery = recover_groups(
        messages_df, make_df(spark, OFFSET_COMMITS.schema, commits), 12, folder
    )
    assert_rows(
        recovery.pairs,
        [
            ("halfway", PAIR_3_9_PAYLOAD),
            ("new", PAIR_3_9_PAYLOAD),
            ("new", PAIR_3_9_PAYLOAD),
        ],
    )
    assert_rows(
        recovery.dead_letters,
        [("halfway", None), ("new", None), ("new", CORRUPT_PAYLOAD)],
    )
    assert_rows(
        recovery.positions, [("ahead", 0, 99), ("halfway", 0, 7), ("new", 0, 7)]
    )
    assert_rows(
        recovery.balances.filter("balance != 0").select("pair_key", "balance"),
        [(6, 1)] * 3,
    )


def test_stale_change_does_not_restore_cleared_balance(spark, folder):
    def make_changes_df(*rows):
        entries = [
            (change_id, 1, 12, key, balance, at_minute(change_id))
            for change_id, key, balance in rows
        ]
        return make_df(spark, BALANCE_LOG.schema, entries)

    table = BalanceTable(spark, folder)
    newer_df = make_changes_df((5, 1, None), (6, 2, 4), (7, 3, 0))
    older_df = make_changes_df((1, 1, 9), (2, 2, 9), (3, 4, 9))
    for batch_df in (newer_df, older_df, older_df):
        table.merge(batch_df)
    with pytest.raises(Exception, match="stopped midway"):
        failing_expr = when(col("balance") > 0, raise_error("stopped midway")).cast(
            "long"
        )
        table.merge(make_changes_df((8, 2, 1)).withColumn("balance", failing_expr))
    assert_rows(
        table.read().select("pair_key", "balance", "change_id"), [(2, 4, 6), (4, 9, 3)]
    )


def test_stream_resumes_from_migrated_balances(spark, folder):
    saved_balances = [(1, 0, 20, 3, -2), (2, 0, 10, 1, 1), (3, 0, 20, 5, 4)]
    jobs_df = make_jobs_df(spark, [12])
    migration_report_df = PairManyJobs(spark, folder, jobs_df).migrate(
        make_df(spark, BALANCE_LOG.schema, saved_balances)
    )
    assert_rows(
        migration_report_df,
        [(0, 3, 2, 0, 1, 1), (0, 9, 1, 0, 1, 0), (0, 15, 4, 4, 0, 0)],
    )
    stream = MicroBatchFeed(spark, f"{folder}/feed", NUMBER_EVENTS.schema).add(
        [(0, "t0", 9)]
    )
    pipeline = PairManyJobs(spark, folder, jobs_df).catch_up(stream)
    assert collect_payload_counts(pipeline.pairs.read()) == {PAIR_3_9_PAYLOAD: 2}


def test_restore_quarantines_invalid_balances(spark, folder):
    entries = [
        (0, 12, 3, -2),
        (0, 12, 6, 2),
        (0, 12, 7, 1),
        (0, 10, 1, 1),
        (9, 12, 1, 1),
    ]
    saved_balances = [(change_id, *entry) for change_id, entry in enumerate(entries)]
    pipeline = PairManyJobs(spark, folder, make_jobs_df(spark, [12]))
    pipeline.restore(make_df(spark, BALANCE_LOG.schema, saved_balances))
    assert_rows(pipeline.matcher.waiting_numbers(), [(0, 3, 2)])
    faults_df = spark.read.parquet(f"{folder}/set_aside").select("fault")
    assert_rows(faults_df, zip(["bad_midpoint", "bad_key", "stale_sum", "no_job"]))


def test_repeated_redrive_publishes_only_new_dead_letters(spark, folder):
    dead_letters = [(1, 5, b"007"), (1, 5, b"007"), (2, 6, CORRUPT_PAYLOAD)]
    redrive = Redrive(spark, folder)
    for backlog in (dead_letters, dead_letters, [*dead_letters, (3, 6, b"+7.0")]):
        redrive.run(
            make_df(spark, "letter_id BIGINT, job_id BIGINT, payload BINARY", backlog)
        )
    assert_rows(
        redrive.recovered.read().select("job_id", "payload"), [(5, b"7"), (6, b"7")]
    )
    assert collect_payload_counts(redrive.still_dead.read()) == {CORRUPT_PAYLOAD: 1}


def test_route_by_range_sends_each_message_to_one_output(spark, folder):
    messages_df = make_raw_df(spark, [b"12", b"13", b"-1", CORRUPT_PAYLOAD])
    routed_df = triage.route_by_range(messages_df, 12, f"{folder}/out")
    assert_rows(
        routed_df.select("output", "num", "pair_key", "side", "payload"),
        [
            ("events", 12, 0, None, None),
            ("quarantine", 13, None, "above", None),
            ("quarantine", -1, None, "below", None),
            ("dead_letters", None, None, None, CORRUPT_PAYLOAD),
        ],
    )


def test_invalid_pair_messages_are_quarantined_once_and_unchanged(spark, folder):
    midpoint_payload = b'{"low":6,"high":6}'
    rows = [
        (1, 0, midpoint_payload),
        (2, 1, midpoint_payload),
        (2, 1, midpoint_payload),
        (3, 0, CORRUPT_PAYLOAD),
    ]
    messages_df = make_df(
        spark, "record_id BIGINT, job_id BIGINT, payload BINARY", rows
    )
    triage.audit_pair_topics(
        messages_df, make_jobs_df(spark, [12, 13]), f"{folder}/out"
    )
    quarantine_df = spark.read.parquet(f"{folder}/out")
    assert_rows(
        quarantine_df,
        [
            (2, 1, midpoint_payload, "odd_sum_defect"),
            (3, 0, CORRUPT_PAYLOAD, "undecodable"),
        ],
    )
