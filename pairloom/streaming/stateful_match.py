"""Pairing as a stateful streaming transformation, with balances in Spark's state store.

Use this to add pairing to a custom query with any sink. The built-in jobs store their balances in
a table instead, so that they can share them with batch runs.
"""

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pairloom.functions.pairing import is_low, pair_columns
from pairloom.operators.fanout import repeat_rows
from pairloom.operators.matching import take_events, with_pair_sum


def match_pair_stream(events: DataFrame, pair_sum: int) -> DataFrame:
    """Emit one ``(low, high)`` row per pair in the micro-batch that completes it.

    Spark does no map-side aggregation for a state function, so events are first counted within each
    Arrow batch. The few hot keys then receive partial counts instead of individual events, and the
    resulting pair counts are expanded back into rows across the cluster.
    """

    # Both functions are nested so that Spark serializes them by value for the executors.
    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_key = pa.table(batch).group_by("pair_key", use_threads=False)
            counts = by_key.aggregate([("low", "sum"), ("low", "count")])
            yield from counts.select(["pair_key", "low_sum", "low_count"]).to_batches()

    def update_key_state(
        key: tuple, partial_counts: Iterator[pd.DataFrame], state: GroupState
    ):
        pair_key = int(key[0])
        (balance,) = state.getOption or (0,)
        low_count = max(-balance, 0)
        high_count = max(balance, 0)
        for chunk in partial_counts:
            low_count += int(chunk["lows"].sum())
            high_count += int((chunk["events"] - chunk["lows"]).sum())
        if 2 * pair_key == pair_sum:
            pair_count, balance = divmod(high_count, 2)
        else:
            pair_count = min(low_count, high_count)
            balance = high_count - low_count
        if balance:
            state.update((balance,))
        else:
            state.remove()
        yield pd.DataFrame({"pair_key": [pair_key], "pairs": [pair_count]})

    match_results = (
        take_events(events, pair_sum)
        .select("pair_key", is_low().cast("long").alias("low"))
        .mapInArrow(pre_aggregate, "pair_key BIGINT, lows BIGINT, events BIGINT")
        .groupBy("pair_key")
        .applyInPandasWithState(
            update_key_state,
            "pair_key BIGINT, pairs BIGINT",
            "balance BIGINT",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    pair_counts = with_pair_sum(match_results, pair_sum).select(
        *pair_columns(), "pairs"
    )
    return repeat_rows(pair_counts, "pairs").drop("copy_no")


def read_checkpointed_balances(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the ``balance`` of each ``pair_key`` from a :func:`match_pair_stream` checkpoint."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.pair_key", col("value.groupState.balance"))
