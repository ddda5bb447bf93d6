"""Maintain a table of saved balances from a change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pairloom.operators.matching import JOB_KEY_COLUMNS
from pairloom.operators.saved_state import get_latest_changes
from pairloom.session import cached
from pairloom.sources.stores import KeyedTable


class BalanceTable:
    """Current balances, merged from a change log with duplicate and out-of-order records."""

    def __init__(self, spark: SparkSession, path: str):
        # Cleared entries remain as tombstones whose change_id stops stale changes restoring them.
        self.entries = KeyedTable(
            spark,
            path,
            keys="job_id BIGINT, pair_sum BIGINT, pair_key BIGINT",
            values="balance BIGINT, change_id BIGINT, saved_at TIMESTAMP_NTZ",
        )

    def merge(self, changes: DataFrame) -> None:
        """Atomically upsert the changes that are newer than the stored rows."""
        with cached(get_latest_changes(changes)) as latest_changes:
            stored = self.entries.read(matching=latest_changes)
            stored_ids = stored.select(
                *JOB_KEY_COLUMNS, col("change_id").alias("known_id")
            )
            is_newer = col("known_id").isNull() | (col("change_id") > col("known_id"))
            updates = latest_changes.join(stored_ids, JOB_KEY_COLUMNS, "left").filter(
                is_newer
            )
            self.entries.upsert(updates, self.entries.changes.next_batch_id())

    def read(self) -> DataFrame:
        return self.entries.read().filter(col("balance") != 0)
