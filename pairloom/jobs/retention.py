"""Apply retention to a stored topic while preserving unmatched numbers from expired records."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from pairloom.operators.consumers import committed_positions
from pairloom.operators.ingest import count_and_decode_payloads
from pairloom.operators.matching import (
    KEY_COLUMNS,
    count_sides,
    compute_pairs_and_balances,
    take_events,
)
from pairloom.operators.totals import union_by_name
from pairloom.session import broadcast_if_small, create_empty_df
from pairloom.settings import check_pair_sum
from pairloom.sources.batches import BatchIndex
from pairloom.sources.folders import materialize, pin_settings, write_new
from pairloom.sources.stores import parse_column_names
from pairloom.sources.tables import RAW_MESSAGES
from pairloom.sources.topics import FolderTopic

_PARTS = {
    "records": RAW_MESSAGES.schema,
    "carried": "pair_sum BIGINT, pair_key BIGINT, balance BIGINT",
    "deleted": "partition_id BIGINT, records BIGINT, last_offset BIGINT",
}


class RetainedTopic:
    """An archive of raw records, plus the balances carried over from deleted records.

    Every change writes a full snapshot (a *generation*), so records and balances stay consistent
    even if a run is interrupted. Earlier generations are never read again. As with all stored
    data, cleanup is left to the owner: see :meth:`superseded_folders`.
    """

    def __init__(self, spark: SparkSession, folder: str, pair_sum: int):
        pin_settings(spark, folder, pair_sum=check_pair_sum(pair_sum))
        self.spark = spark
        self.pair_sum = pair_sum
        self.generations = BatchIndex(spark, folder)

    def add(self, messages: DataFrame) -> None:
        """Add and deduplicate records. Raise ``ValueError`` if any is in a deleted offset range."""
        messages = messages.select(parse_column_names(RAW_MESSAGES.schema))
        with_deleted_offsets = messages.join(
            broadcast_if_small(self.read("deleted")), "partition_id"
        )
        if stale := with_deleted_offsets.filter("msg_offset <= last_offset").first():
            raise ValueError(
                f"partition {stale.partition_id} is deleted up to {stale.last_offset}"
            )
        self._advance(records=self.read("records").unionByName(messages).distinct())

    def trim(self, commits: DataFrame, retention: timedelta) -> None:
        """Delete all records before the first one that must be retained in each partition.

        A record must be retained if any group's committed position is not past it, or if it was
        appended within ``retention`` of the latest record.
        """
        records = self.read("records")
        start_offsets = materialize(
            _first_retained_offsets(records, commits, retention), "first_needed"
        )
        with_start_offsets = records.join(
            broadcast_if_small(start_offsets), "partition_id", "left"
        )
        is_retained = coalesce(col("msg_offset") >= col("first_needed"), lit(False))
        expired = with_start_offsets.filter(~is_retained)
        if expired.isEmpty():
            return
        carried_balances = self.read("carried")
        counts = count_sides(
            take_events(count_and_decode_payloads(expired), self.pair_sum),
            copies="copies",
        )
        balances = union_by_name(
            compute_pairs_and_balances(counts, carried_balances),
            carried_balances.join(counts, KEY_COLUMNS, "left_anti"),
        )
        expired_offsets = expired.selectExpr(
            "partition_id", "1L AS records", "msg_offset AS last_offset"
        )
        self._advance(
            records=with_start_offsets.filter(is_retained),
            carried=balances.filter(col("balance") != 0),
            deleted=union_by_name(self.read("deleted"), expired_offsets)
            .groupBy("partition_id")
            .agg(
                F.sum("records").alias("records"),
                F.max("last_offset").alias("last_offset"),
            ),
        )

    def read(self, part: str) -> DataFrame:
        """Read the current 'records', 'carried' balances or per-partition 'deleted' summary."""
        if self.generations.last() is None:
            return create_empty_df(self.spark, _PARTS[part])
        return self.spark.read.schema(_PARTS[part]).parquet(self._path(part))

    def topic(self) -> FolderTopic:
        """Return the source topic for a replay, which must start from the 'carried' balances."""
        return FolderTopic(self._path("records"))

    def superseded_folders(self) -> list[str]:
        """List earlier generations' folders. Deleted records use space until these are removed."""
        return [
            self.generations.entry(generation)
            for generation in self.generations.listed()[:-1]
        ]

    def _path(self, part: str) -> str:
        return f"{self.generations.entry(self.generations.last())}/{part}"

    def _advance(self, **updates: DataFrame) -> None:
        with self.generations.next_entry() as folder:
            for part, schema in _PARTS.items():
                df = updates[part] if part in updates else self.read(part)
                write_new(df.select(parse_column_names(schema)), f"{folder}/{part}")


def _first_retained_offsets(
    records: DataFrame, commits: DataFrame, retention: timedelta
) -> DataFrame:
    positions = committed_positions(commits).groupBy("partition_id")
    min_offsets = broadcast_if_small(
        positions.agg(F.min("next_offset").alias("unread_from"))
    )
    age = records.agg(F.max("appended_at")).scalar() - col("appended_at")
    return (
        records.join(min_offsets, "partition_id", "left")
        .filter((age <= retention) | (col("msg_offset") >= col("unread_from")))
        .groupBy("partition_id")
        .agg(F.min("msg_offset").alias("first_needed"))
    )
