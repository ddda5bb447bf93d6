"""Parquet stores with idempotent writes by batch ID, so a retried batch is stored only once.

Each store supports one writer at a time and any number of readers.
"""

from collections.abc import Iterable, Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by
from pyspark.sql.types import StructType

from pairloom.session import broadcast_if_small, rebalance_for_write, create_empty_df
from pairloom.sources.batches import BatchIndex
from pairloom.sources.folders import (
    exists,
    write_partitions_once,
    unescape_partitions,
    write_once,
    write_text,
)


class AppendLog:
    """An append-only Parquet dataset with one ``batch=<n>`` folder per batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.batches = BatchIndex(spark, path)

    def folder(self, batch_id: int) -> str:
        return self.batches.entry(batch_id)

    def batch_ids(self) -> list[int]:
        """Return all batch IDs, ascending. Unlike other methods, this always lists the folder."""
        return self.batches.listed()

    def next_batch_id(self) -> int:
        return self.batches.next_id()

    def has(self, batch_id: int) -> bool:
        return self.batches.has(batch_id)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the given batch, unless that batch already exists."""
        if not self.has(batch_id):
            self.batches.announce(batch_id)
            write_once(df, self.folder(batch_id), self.partition_by)

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), with the batch ID in a ``batch`` column."""
        schema = f"{self.schema}, batch BIGINT"
        requested_paths = (
            [self.path] if batch_ids is None else map(self.folder, batch_ids)
        )
        paths = [path for path in requested_paths if exists(self.spark, path)]
        if not paths:
            return create_empty_df(self.spark, schema)
        stored_df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return unescape_partitions(stored_df, self.partition_by)


class RoutedLogs:
    """Logs that share a schema and are written in one pass, routed by the ``output`` column."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._complete = BatchIndex(spark, f"{path}/_complete")

    def __getitem__(self, output: str) -> AppendLog:
        return self.narrowed(output, self.schema)

    def narrowed(self, output: str, schema: str) -> AppendLog:
        """Return the log for ``output``, projected to the columns in ``schema``."""
        return AppendLog(self.spark, f"{self.path}/output={output}", schema)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch to each log that does not have it yet, then mark the batch as complete."""
        if not self._complete.has(batch_id):
            write_partitions_once(df, "output", self.path, f"batch={batch_id}")
            self._complete.announce(batch_id)
            write_text(self.spark, self._complete.entry(batch_id), "")

    def last_batch_id(self, before: int | None = None) -> int | None:
        """Return the latest completed batch ID, optionally limited to IDs less than ``before``."""
        return self._complete.last(before)


class KeyedTable:
    """A merge-on-read table with one row per key, updated by batch upserts.

    A batch writes only its changed rows. Every ``snapshot_every`` batches, changes are compacted
    into a snapshot, which limits the number of folders that a read must merge. Writing a row that
    fails the SQL predicate ``present`` deletes its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: str,
        values: str,
        present: str = "true",
        snapshot_every: int = 16,
    ):
        self.keys = parse_column_names(keys)
        self.values = parse_column_names(values)
        self.present = present
        self.snapshot_every = snapshot_every
        self.changes = AppendLog(spark, f"{path}/changes", f"{keys}, {values}")
        self.snapshots = AppendLog(spark, f"{path}/snapshots", f"{keys}, {values}")

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table's current state, or its state prior to batch ID ``before``.

        ``matching`` filters the result to the keys present in another DataFrame. If that DataFrame
        is small enough to broadcast, the rest of the table is scanned but not shuffled.
        """
        snapshot_ids, change_ids = self._layers(before)
        df = self.changes.read(change_ids)
        if snapshot_ids:
            df = df.unionByName(self.snapshots.read(snapshot_ids))
        if matching is not None and (snapshot_ids or change_ids):
            join_keys = [key for key in self.keys if key in matching.columns]
            df = df.join(
                broadcast_if_small(matching.select(*join_keys)), join_keys, "left_semi"
            )
        if len(snapshot_ids) + len(change_ids) > 1:
            latest_values = [max_by(name, "batch").alias(name) for name in self.values]
            df = df.groupBy(*self.keys).agg(*latest_values)
        return df.select(*self.keys, *self.values).filter(self.present)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert, update or delete one row per key. Batch IDs must increase monotonically."""
        self.changes.append(
            rebalance_for_write(df.select(*self.keys, *self.values)), batch_id
        )
        if len(self._layers(batch_id + 1)[1]) >= self.snapshot_every:
            self.compact(batch_id)

    def compact(self, batch_id: int, keep: Column | str = "true") -> None:
        """Write a snapshot as of ``batch_id``, dropping rows that fail ``keep`` from the table."""
        self.snapshots.append(self.read(before=batch_id + 1).filter(keep), batch_id)

    def add(self, increments: DataFrame, batch_id: int) -> None:
        """Add ``increments`` to the stored values for each key. New keys start at 0."""
        stored_df = self.read(before=batch_id, matching=increments)
        totals = [F.sum(name).alias(name) for name in self.values]
        self.upsert(
            stored_df.unionByName(increments).groupBy(*self.keys).agg(*totals), batch_id
        )

    def superseded_folders(self) -> list[str]:
        """List the folders a retention job can safely delete, even if the last batch is retried."""
        change_ids = self.changes.batch_ids()
        snapshot_ids = self._layers(change_ids[-1])[0] if change_ids else []
        if not snapshot_ids:
            return []
        return [self.changes.folder(n) for n in change_ids if n <= snapshot_ids[0]] + [
            self.snapshots.folder(n)
            for n in self.snapshots.batch_ids()
            if n < snapshot_ids[0]
        ]

    def _layers(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return batch IDs below ``before`` for the latest snapshot, if any, and later changes."""
        snapshot_id = self.snapshots.batches.last(before)
        change_index = self.changes.batches
        if snapshot_id is None:
            return [], list(change_index.latest_first(before))
        return [snapshot_id], list(
            takewhile(lambda n: n > snapshot_id, change_index.latest_first(before))
        )


def parse_column_names(schema: str) -> list[str]:
    """Return the column names in a DDL schema such as ``"job_id BIGINT, topic STRING"``."""
    return StructType.fromDDL(schema).names if schema else []
