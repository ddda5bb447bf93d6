"""Tests for late-record classification and the number of source scans it requires."""

from datetime import timedelta

import pytest

from pairloom.operators.totals import union_by_name
from pairloom.streaming.monitoring import LateMessages
from tests.helpers import LONG_MAX, LONG_MIN, MicroBatchFeed, assert_rows, at_minute

RECORD_SCHEMA = "partition_id BIGINT, msg_offset BIGINT, created_at TIMESTAMP_NTZ"
MICROSECOND = timedelta(microseconds=1)
MICROS_PER_MINUTE = timedelta(minutes=1) // MICROSECOND


def read_late_flags(job):
    columns = ["partition_id", "msg_offset", "behind_micros"]
    return union_by_name(
        job.outputs["late"].read().selectExpr(*columns, "true AS late"),
        job.outputs["on_time"].read().selectExpr(*columns, "false AS late"),
    )


def reference_late_flags(records):
    watermarks = {}
    for partition, offset, created_at in sorted(
        set(records), key=lambda record: record[1]
    ):
        watermark = watermarks.get(partition)
        lag_micros = (
            (watermark - created_at) // MICROSECOND
            if watermark and created_at
            else None
        )
        yield partition, offset, lag_micros, lag_micros is not None and lag_micros > 10 * MICROS_PER_MINUTE
        watermarks[partition] = max(filter(None, [watermark, created_at]), default=None)


def test_first_batch_scans_source_three_times(spark, folder):
    records = [(n % 2, n, at_minute(n)) for n in range(100)]
    stream = MicroBatchFeed(spark, f"{folder}/feed", RECORD_SCHEMA).add(records)
    query = LateMessages(spark, folder, schema=RECORD_SCHEMA).start(
        stream, availableNow=True
    )
    query.awaitTermination()
    # One scan logs the offsets, one computes the per-page maxima, and one routes the records.
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3 * len(
        records
    )


@pytest.mark.parametrize("copy_every", [100, 1])
def test_watermarks_persist_across_pages_gaps_and_restarts(
    spark, folder, rng, copy_every
):
    sparse_offsets = (rng.randrange(-(2**60), 2**60) for _ in range(200))
    offsets = sorted({LONG_MIN, LONG_MAX, *sparse_offsets, *range(-5000, 9000)})
    records = [
        (
            partition,
            offset,
            (
                at_minute(n / 20 - rng.randrange(15))
                if rng.random() < non_null_rate
                else None
            ),
        )
        for n, offset in enumerate(offsets)
        for partition, non_null_rate in [(0, 0.9), (1, 0.0005), (2, 0)]
    ]
    feed = MicroBatchFeed(spark, f"{folder}/feed", RECORD_SCHEMA)
    midpoint = len(records) // 2
    for batch in (records[:midpoint], records[midpoint - 100 :]):
        deliveries = batch + batch[::copy_every]
        rng.shuffle(deliveries)
        job = LateMessages(spark, folder, schema=RECORD_SCHEMA).catch_up(
            feed.add(deliveries)
        )
    assert_rows(read_late_flags(job), reference_late_flags(records))


def test_handles_empty_batches_and_null_partitions_or_offsets(spark, folder):
    feed = MicroBatchFeed(spark, f"{folder}/feed", RECORD_SCHEMA)
    job = LateMessages(spark, folder, schema=RECORD_SCHEMA)
    job.catch_up(feed.add([]))
    null_partition_rows = [
        (None, 1, at_minute(30)),
        (None, 9000, at_minute(0)),
        (None, 9000, at_minute(0)),
    ]
    null_offset_rows = [
        (0, None, at_minute(60)),
        (0, 5, at_minute(40)),
        (1, None, None),
    ]
    job.catch_up(feed.add(null_partition_rows + null_offset_rows))
    assert_rows(
        read_late_flags(job),
        [
            (None, 1, None, False),
            (None, 9000, 30 * MICROS_PER_MINUTE, True),
            (0, 5, 20 * MICROS_PER_MINUTE, True),
        ],
    )
    assert_rows(
        job.marks.read(),
        [(None, 9000, at_minute(30)), (0, 5, at_minute(60)), (1, None, None)],
    )
