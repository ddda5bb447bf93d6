"""How long records lie on a topic until each consumer group has committed past them.

A commit *confirms* a record of its partition if its position is beyond the record and it was not
made before the record was appended. Neither offsets nor positions need to rise with time.

Comparing every record with every commit of its partition would be quadratic. So time is cut into
slots, and the records of a slot meet only the commits of the few slots that can be the first to
confirm one of them. Records travel in *chunks* of neighbouring offsets, and find their commit by
bisection. A busy partition is spread over all its slots.
"""

import sys
from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    inline,
    shiftright,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from pairloom.functions.arithmetic import MICROSECOND, calendar_day, div, epoch_micros
from pairloom.operators.durations import duration_statistics
from pairloom.operators.fanout import optimization_barrier, cross_join_values
from pairloom.operators.ingest import POSITION_COLUMNS
from pairloom.session import get_shuffle_partitions
from pairloom.sources.folders import materialize, temporary_work_folder, write_new

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLOT_DURATION = timedelta(minutes=10)
RECORDS_PER_TASK = 1_000_000

_GROUP_PARTITION_KEYS = ["group_id", "partition_id"]
_CHUNK_BITS = 10
_CHUNKS_PER_BATCH = 128
_SLOTS_PER_SPAN = 32


def commit_latencies(
    messages: DataFrame, commits: DataFrame, slot_duration: timedelta = SLOT_DURATION
) -> DataFrame:
    """Return total and confirmed record counts and latency stats per group and ``append_day``."""

    def with_time_slot(df: DataFrame, timestamp_col: str) -> DataFrame:
        micros = epoch_micros(col(timestamp_col))
        return df.withColumns(
            {"at": micros, "slot": div(micros, slot_duration // MICROSECOND)}
        ).drop(timestamp_col)

    day = calendar_day(col("appended_at")).alias("append_day")
    deliveries = with_time_slot(
        messages.select(*POSITION_COLUMNS, "appended_at", day), "appended_at"
    )
    report_keys = ["group_id", "append_day"]
    with temporary_work_folder(messages.sparkSession, "latencies") as folder:
        chunks = write_new(_record_chunks(deliveries), f"{folder}/chunks")
        candidates = _candidate_commits(chunks, with_time_slot(commits, "committed_at"))
        confirmed = write_new(
            chunks.filter(col("chunk").isNotNull())
            .join(candidates.hint("merge"), ["partition_id", "slot"])
            .select(*report_keys, "offsets", "times", "commits")
            .mapInArrow(
                _compute_chunk_latencies,
                "group_id STRING, append_day DATE, latencies ARRAY<BIGINT>",
            ),
            f"{folder}/confirmed",
        )
        latency_stats = duration_statistics(
            confirmed, report_keys, explode("latencies")
        )
        daily_counts = chunks.groupBy("append_day").agg(
            F.sum("records").alias("records")
        )
        report = (
            cross_join_values(daily_counts, commits.select("group_id").distinct())
            .join(latency_stats, report_keys, "left")
            .withColumn("confirmed", zeroifnull("count"))
            .select(
                *report_keys,
                "records",
                "confirmed",
                "median_micros",
                "p95_micros",
                "max_micros",
            )
        )
        return materialize(report, "commit_latencies")


def _record_chunks(deliveries: DataFrame) -> DataFrame:
    """Collect the ``offsets`` and ``times`` of distinct records per ``chunk``, slot and day.

    The task count scales with topic size to keep the records per task roughly constant.
    """
    default_parallelism = deliveries.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(deliveries.count() // RECORDS_PER_TASK + 1, default_parallelism)
    chunk_keys = ["partition_id", "chunk", "slot", "append_day"]
    return (
        deliveries.mapInArrow(_deduplicate_batches, deliveries.schema)
        .withColumn("chunk", shiftright("msg_offset", _CHUNK_BITS))
        .repartition(num_tasks, *chunk_keys)
        .groupBy(*chunk_keys)
        .agg(collect_set(struct("msg_offset", "at")).alias("held"))
        .select(
            *chunk_keys,
            size("held").alias("records"),
            array_min("held.msg_offset").alias("first_offset"),
            array_max("held.msg_offset").alias("last_offset"),
            col("held.msg_offset").alias("offsets"),
            col("held.at").alias("times"),
        )
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle, without buffering a task's whole input."""
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from grouped.aggregate([]).to_batches()


def _compute_chunk_latencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the ``latencies`` of confirmed records for each chunk and consumer group."""
    for batch in batches:
        for start in range(0, len(batch), _CHUNKS_PER_BATCH):
            chunks = batch.slice(start, _CHUNKS_PER_BATCH)
            offsets, append_times = (
                chunks[name].flatten().to_numpy() for name in ("offsets", "times")
            )
            commit_times, commit_offsets = (
                field.to_numpy() for field in chunks["commits"].flatten().flatten()
            )
            commit_counts = chunks["commits"].value_lengths().to_numpy()
            chunk_idx = np.repeat(
                np.arange(len(chunks)), chunks["times"].value_lengths().to_numpy()
            )
            end_idx = np.cumsum(commit_counts)[chunk_idx]
            max_commits = int(commit_counts.max())
            first_eligible_idx = _first_above(
                commit_times,
                append_times - 1,
                end_idx - commit_counts[chunk_idx],
                max_commits,
            )
            match_idx = _first_above(
                commit_offsets, offsets, first_eligible_idx, max_commits
            )
            is_confirmed = match_idx < end_idx
            list_offsets = np.searchsorted(
                chunk_idx[is_confirmed], np.arange(len(chunks) + 1)
            )
            latencies = pa.ListArray.from_arrays(
                list_offsets,
                commit_times[match_idx[is_confirmed]] - append_times[is_confirmed],
            )
            yield chunks.select(["group_id", "append_day"]).append_column(
                "latencies", latencies
            )


def _first_above(
    values: np.ndarray, threshold: np.ndarray, start: np.ndarray, width: int
) -> np.ndarray:
    """Return the first index at or after each ``start`` whose value exceeds its ``threshold``.

    If none of the next ``width`` values does, the returned index is past that range.
    """
    maxima = {1: values}
    while 2 * (step := max(maxima)) <= width:
        shifted = maxima[step].take(np.arange(len(values)) + step, mode="clip")
        maxima[2 * step] = np.maximum(maxima[step], shifted)
    for step, range_max in reversed(maxima.items()):
        start = start + step * (range_max.take(start, mode="clip") <= threshold)
    return start


def _candidate_commits(chunks: DataFrame, commits: DataFrame) -> DataFrame:
    """Collect candidate ``commits`` for each group, partition and record ``slot``.

    A candidate could be the first commit to confirm a record. They are sorted by commit time.
    """
    # Both uses need the same rows and aggregate, so they share one scan and one shuffle.
    commit_slots = (
        commits.filter(col("next_offset").isNotNull() & col("slot").isNotNull())
        .groupBy(*_GROUP_PARTITION_KEYS, col("slot").alias("commit_slot"))
        .agg(collect_set(struct("at", "next_offset")).alias("commits"))
        .withColumn("reach", array_max("commits.next_offset"))
    )
    # One entry per slot, so list size is bounded by the time range, regardless of commit rate.
    slot_max_offsets = commit_slots.groupBy(*_GROUP_PARTITION_KEYS).agg(
        collect_list(struct("commit_slot", "reach")).alias("reaches")
    )
    offset_bounds = [
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
    ]
    record_slots = chunks.groupBy("partition_id", "slot").agg(*offset_bounds)
    # Repartition explicitly: the join inputs are small, so AQE would run it as a single task
    # despite its large output.
    num_partitions = get_shuffle_partitions(chunks.sparkSession)
    spans = (
        record_slots.repartition(num_partitions, "partition_id")
        .groupBy("partition_id", div(col("slot"), _SLOTS_PER_SPAN).alias("span"))
        .agg(
            *offset_bounds,
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
            collect_list(struct("slot", "first_offset", "last_offset")).alias("slots"),
        )
        .join(
            slot_max_offsets.repartition(num_partitions, "partition_id"), "partition_id"
        )
    )
    # Prune the full list once per span of adjacent slots, so each slot scans only the remainder.
    slots = _prune_candidates(spans, "first_slot", "last_slot").select(
        *_GROUP_PARTITION_KEYS, "reaches", inline("slots")
    )
    return (
        _prune_candidates(slots, "slot", "slot")
        .select(
            *_GROUP_PARTITION_KEYS,
            "slot",
            explode("reaches.commit_slot").alias("commit_slot"),
        )
        .join(commit_slots, [*_GROUP_PARTITION_KEYS, "commit_slot"])
        .groupBy(*_GROUP_PARTITION_KEYS, "slot")
        .agg(sort_array(flatten(collect_list("commits"))).alias("commits"))
    )


def _prune_candidates(
    record_ranges: DataFrame, first_slot_col: str, last_slot_col: str
) -> DataFrame:
    """Filter ``reaches`` to the commit slots that could be first to confirm a record in the row.

    Each row covers the records between the two slot columns, from ``first_offset`` to
    ``last_offset``.
    """

    def slots_past_offset(offset_col: str, min_slot: Column) -> Column:
        def is_candidate(entry: Column) -> Column:
            return (entry["commit_slot"] >= min_slot) & (
                entry["reach"] > col(offset_col)
            )

        return F.filter("reaches", is_candidate)

    # Slots after the first one that confirms every record in the range can be pruned.
    cutoff_slot = array_min(
        slots_past_offset("last_offset", col(last_slot_col) + 1)["commit_slot"]
    )
    candidates = F.filter(
        slots_past_offset("first_offset", col(first_slot_col)),
        lambda entry: col("settled").isNull()
        | (entry["commit_slot"] <= col("settled")),
    )
    return record_ranges.withColumn(
        "settled", optimization_barrier(cutoff_slot)
    ).withColumn("reaches", candidates)
