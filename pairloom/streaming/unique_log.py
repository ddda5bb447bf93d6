"""Deduplicate rows across any number of micro-batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, xxhash64

from pairloom.operators.ingest import POSITION_COLUMNS
from pairloom.session import cached, rebalance_for_write
from pairloom.sources.stores import AppendLog, KeyedTable

PAGE_BITS = 12


def compute_page_id(source_column: str, counter: Column) -> Column:
    """Return an ID shared by a few thousand consecutive messages of a partition or producer run."""
    return xxhash64(source_column, shiftright(counter, PAGE_BITS))


class DeduplicatedLog:
    """An append-only log that stores each row once, no matter how late its duplicates arrive.

    The ``identity`` columns form the deduplication key. An index maps each ``page``, a coarse bucket
    derived from that key, to the batches containing its rows, so a batch is compared only with the
    few earlier batches that share a page. Unlike streaming ``dropDuplicates``, this avoids unbounded
    executor state and removes duplicates within each task before the shuffle.

    By default, rows are topic records deduplicated by partition and offset.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_by: Sequence[str] = (),
        identity: Sequence[str] = POSITION_COLUMNS,
        page: Column | None = None,
    ):
        self.identity = identity
        self.page = (
            compute_page_id("partition_id", col("msg_offset")) if page is None else page
        )
        self.rows = AppendLog(spark, f"{folder}/records", schema, partition_by)
        self.index = KeyedTable(
            spark, f"{folder}/pages", "page LONG, holder LONG", "count LONG"
        )

    def admit(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Append the rows that are not stored yet, and return them."""
        if not self.rows.has(batch_id):
            new_rows = self._unseen(batch, batch_id)
            partition_columns = self.rows.partition_by
            self.rows.append(
                (
                    rebalance_for_write(new_rows, *partition_columns)
                    if partition_columns
                    else new_rows
                ),
                batch_id,
            )
        appended_rows = self.rows.read([batch_id])
        page_counts = appended_rows.groupBy(
            self.page.alias("page"), col("batch").alias("holder")
        ).count()
        self.index.upsert(page_counts, batch_id)
        return appended_rows

    def admitted(self, batch_id: int) -> int:
        """Return the number of rows a batch appended, using the index to avoid scanning them."""
        return self.index.changes.read([batch_id]).agg(F.sum("count")).first()[0] or 0

    def _unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        deduped = batch.distinct()
        if self.rows.batches.last() is None:
            return deduped
        with cached(batch.select(self.page.alias("page")).distinct()) as page_ids:
            index_entries = self.index.read(before=batch_id, matching=page_ids)
            stored_rows = self.rows.read(
                stored_batch_id
                for (stored_batch_id,) in index_entries.select("holder")
                .distinct()
                .collect()
            )
        join_conditions = [
            deduped[name].eqNullSafe(stored_rows[name]) for name in self.identity
        ]
        return deduped.join(stored_rows, join_conditions, "left_anti")
