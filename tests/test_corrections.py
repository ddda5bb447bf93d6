"""Tests for archive retention and producer run retraction. Corrupt payloads are synthetic."""

from datetime import date, timedelta

import pytest

from pairloom.jobs import retention
from pairloom.jobs.daily import DailyPairing
from pairloom.jobs.outputs import Outputs
from pairloom.jobs.replay import replay
from pairloom.jobs.retention import RetainedTopic
from pairloom.jobs.retraction import retract_runs
from pairloom.sources.tables import OFFSET_COMMITS, RAW_MESSAGES
from tests.helpers import (
    START,
    assert_rows,
    make_df,
    at_minute,
    collect_payload_counts,
    make_raw_rows,
)

HOUR = timedelta(hours=1)


def make_offset_commit_df(spark, offset):
    return make_df(spark, OFFSET_COMMITS.schema, [(0, "g", 0, offset, START)])


@pytest.fixture
def archive(spark, folder):
    rows = make_raw_rows([b"3", b"6", b"3", b"6", b"4"])
    rows += make_raw_rows([b"9", b"\xff", b"9"], 5, appended_at=at_minute(61))
    retained_topic = RetainedTopic(spark, f"{folder}/archive", 12)
    retained_topic.add(make_df(spark, RAW_MESSAGES.schema, rows * 2))
    return retained_topic


def test_incremental_trims_carry_balances_forward_to_replay(spark, folder, archive):
    for offset in (2, 99, 99):
        archive.trim(make_offset_commit_df(spark, offset), HOUR)
    assert len(archive.superseded_folders()) == 2
    assert collect_payload_counts(archive.topic().read(spark)) == {b"9": 2, b"\xff": 1}
    assert_rows(archive.read("carried"), [(12, 3, -2), (12, 4, -1)])
    assert_rows(archive.read("deleted"), [(0, 5, 4)])

    outputs = Outputs.in_folder(folder)
    replay(spark, 12, archive.topic(), outputs, archive.read("carried"))
    assert collect_payload_counts(outputs.pairs.read(spark)) == {
        b'{"low":3,"high":9}': 2
    }
    with pytest.raises(ValueError, match="deleted up to 4"):
        archive.add(make_df(spark, RAW_MESSAGES.schema, make_raw_rows([b"4"], 4)))


def test_failed_trim_leaves_archive_unchanged(spark, archive, monkeypatch):
    original_write = retention.write_new

    def fail_after_writing_records(df, path):
        if not path.endswith("records"):
            raise OSError("power cut")
        return original_write(df, path)

    monkeypatch.setattr(retention, "write_new", fail_after_writing_records)
    with pytest.raises(OSError, match="power cut"):
        archive.trim(make_offset_commit_df(spark, 99), HOUR)
    assert (archive.read("records").count(), archive.read("carried").count()) == (8, 0)


def test_retraction_rematches_partner_and_job_resumes_from_corrected_state(
    spark, folder
):
    events = [
        (0, 1, b"3"),
        (0, 7, b"9"),
        (0, 7, b"\xff"),
        (1, 1, b"9"),
        (2, None, b"3"),
    ]
    rows = [
        make_raw_rows(
            [payload], offset, run_id=run_id, appended_at=at_minute(24 * 60 * day)
        )[0]
        for offset, (day, run_id, payload) in enumerate(events)
    ]
    messages_df = make_df(spark, RAW_MESSAGES.schema, rows)
    faulty_runs_df = make_df(spark, "run_id BIGINT", [(7,)])
    day1, day2, day3 = (date(2025, 3, day) for day in (9, 10, 11))
    job = DailyPairing(spark, folder, 12)
    job.catch_up(messages_df.filter("msg_offset < 4"))

    changes_df = retract_runs(job, messages_df, faulty_runs_df).filter("pair_key = 3")
    assert_rows(changes_df, [(day1, 3, 1, 1, 0, -1, -1), (day2, 3, 0, 0, 1, 1, 0)])
    revision_path = job.revisions.entry(0)
    assert_rows(
        spark.read.parquet(f"{revision_path}/corrections"),
        [(day1, 3, -1), (day2, 3, 1)],
    )
    assert collect_payload_counts(spark.read.parquet(f"{revision_path}/withdrawn")) == {
        b"9": 1,
        b"\xff": 1,
    }
    assert (
        retract_runs(job, messages_df, faulty_runs_df)
        .filter("correction != 0 OR withdrawn > 0")
        .isEmpty()
    )
    assert job.revisions.listed() == [0]

    job.run_day(messages_df, day3)
    assert_rows(
        job.report().filter("pair_key = 3"),
        [(day1, 3, 1, 0, -1), (day2, 3, 1, 1, 0), (day3, 3, 1, 0, -1)],
    )
