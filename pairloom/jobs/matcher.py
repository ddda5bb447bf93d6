"""Stateful pairing across batches, shared by batch and streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pairloom.functions.pairing import waiting_number
from pairloom.operators.matching import count_sides, compute_pairs_and_balances
from pairloom.session import cached
from pairloom.sources.stores import KeyedTable, parse_column_names

# Batch ID of the initial state, which precedes a stream's first batch (ID 0).
OPENING_BATCH = -1


class Matcher:
    """Pairs each batch with unmatched numbers from earlier batches, stored in a balance table.

    ``scope`` declares grouping columns, such as ``"job_id BIGINT"``; each group pairs separately.
    The state is a regular table, so a batch job can pass it to a stream and anyone can query it.
    """

    def __init__(self, spark: SparkSession, path: str, scope: str = ""):
        self.scope = parse_column_names(scope)
        self.table = KeyedTable(
            spark,
            path,
            keys=", ".join(filter(None, [scope, "pair_sum BIGINT, pair_key BIGINT"])),
            values="arrivals BIGINT, pairs BIGINT, balance BIGINT",
            present="balance != 0",
        )

    def advance(
        self, events: DataFrame, batch_id: int, count_col: str | None = None
    ) -> DataFrame:
        """Store and return the ``arrivals``, new ``pairs`` and ``balance`` of the batch's keys.

        Idempotent: rerunning a batch returns the stored result, so its outputs are identical.
        """
        if not self.table.changes.has(batch_id):
            with cached(count_sides(events, self.scope, count_col)) as counts:
                opening_balances = self.balances(before=batch_id, matching=counts)
                self.table.upsert(
                    compute_pairs_and_balances(counts, opening_balances), batch_id
                )
        return self.table.changes.read([batch_id]).drop("batch")

    def open_with(self, balances: DataFrame) -> None:
        """Initialize the state with the given opening balances."""
        zero_counts = dict.fromkeys(["arrivals", "pairs"], lit(0).cast("long"))
        self.table.upsert(balances.withColumns(zero_counts), OPENING_BATCH)

    def balances(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the keys with a non-zero ``balance``. See ``KeyedTable.read`` for arguments."""
        return self.table.read(before, matching).drop("arrivals", "pairs")

    def waiting_numbers(self) -> DataFrame:
        """Return the current unmatched count (``waiting``) for each ``num``."""
        balance = col("balance")
        return self.balances().select(
            *self.scope,
            waiting_number(balance).alias("num"),
            F.abs(balance).alias("waiting")
        )
