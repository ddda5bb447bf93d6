"""Relate the committed positions of consumer groups to the records of a topic.

The positions cut each partition into *segments* that every group has read either fully or not at
all. Records are aggregated per segment first, so they are never repeated for each group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    lit,
    max_by,
    octet_length,
    struct,
    zeroifnull,
)

from pairloom.operators.fanout import cross_join_values
from pairloom.operators.ingest import deduplicate_records
from pairloom.operators.scans import with_preceding_max, with_blocks
from pairloom.operators.totals import union_by_name
from pairloom.sources.folders import materialize

_MIN_OFFSET = -(2**63)


def committed_positions(commits: DataFrame) -> DataFrame:
    """Return the latest committed ``next_offset`` per group and partition, even if it is a rewind.

    The result is materialized so that Spark knows its size when planning joins with the records.
    """
    latest_offset = max_by("next_offset", "commit_id").alias("next_offset")
    return materialize(
        commits.groupBy("group_id", "partition_id").agg(latest_offset), "committed"
    )


def positions_for_partitions(
    partitions: DataFrame, committed_offsets: DataFrame
) -> DataFrame:
    """Return every group's position in each given partition, including those with no commit.

    ``unread_from`` is the first segment that the group has not read.
    """
    groups = committed_offsets.select("group_id").distinct()
    return (
        cross_join_values(partitions.select("partition_id").distinct(), groups)
        .join(committed_offsets, ["group_id", "partition_id"], "left")
        .withColumn("unread_from", _offset_or_min(col("next_offset")))
    )


def with_segments(records: DataFrame, committed_offsets: DataFrame) -> DataFrame:
    """Add ``segment``: the partition's highest committed offset at or below the record's offset."""
    boundaries = committed_offsets.groupBy("partition_id").agg(
        collect_set("next_offset").alias("cuts")
    )
    segment_start = array_max(
        F.filter("cuts", lambda offset: offset <= col("msg_offset"))
    )
    joined = records.join(boundaries, "partition_id", "left")
    return joined.withColumn("segment", _offset_or_min(segment_start)).drop("cuts")


def _offset_or_min(offset: Column) -> Column:
    return coalesce(offset, lit(_MIN_OFFSET))


def aggregate_unread_segments(
    segments: DataFrame,
    positions: DataFrame,
    extra_keys: Sequence[str] = (),
    **aggregates: Column
) -> DataFrame:
    """Add aggregates over all segments at or after each consumer position.

    ``extra_keys`` lists additional columns that must match between the two inputs.
    """
    unread_window = Window.partitionBy("partition_id", *extra_keys).orderBy(
        desc("segment")
    )
    return (
        union_by_name(segments, positions.withColumnRenamed("unread_from", "segment"))
        .withColumns(
            {name: expr.over(unread_window) for name, expr in aggregates.items()}
        )
        .filter(col("group_id").isNotNull())
    )


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return record lag, byte lag and the oldest unread timestamp per group and partition."""
    committed_offsets = committed_positions(commits)
    payload_size = zeroifnull(octet_length("payload")).alias("size")
    segments = (
        with_segments(
            deduplicate_records(messages, payload_size, "appended_at"),
            committed_offsets,
        )
        .groupBy("partition_id", "segment")
        .agg(
            count("*").alias("records"),
            F.sum("size").alias("size"),
            F.min("appended_at").alias("oldest"),
        )
    )
    segments = materialize(segments, "segments")
    lag_metrics = {
        "unread": F.sum(zeroifnull("records")),
        "unread_bytes": F.sum(zeroifnull("size")),
        "oldest_unread_at": F.min("oldest"),
    }
    positions = aggregate_unread_segments(
        segments, positions_for_partitions(segments, committed_offsets), **lag_metrics
    )
    return positions.select("group_id", "partition_id", "next_offset", *lag_metrics)


def consumer_rewinds(commits: DataFrame) -> DataFrame:
    """Return the commits that rewind or clear a group's offset, causing it to reprocess records."""
    previous_commit = {"previous": struct("commit_id", "next_offset")}
    distinct_commits = with_blocks(commits, "commit_id").distinct()
    from_offset = col("previous.next_offset")
    to_offset = col("next_offset")
    return (
        with_preceding_max(
            distinct_commits,
            ["group_id", "partition_id"],
            ["commit_id"],
            previous_commit,
        )
        .filter(
            from_offset.isNotNull() & (to_offset.isNull() | (to_offset < from_offset))
        )
        .select(
            "group_id",
            "partition_id",
            "commit_id",
            "committed_at",
            from_offset.alias("from_offset"),
            to_offset.alias("to_offset"),
        )
    )
