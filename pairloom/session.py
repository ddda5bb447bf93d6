"""Spark session utilities."""

import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 500_000

_COALESCE_CACHE_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_CACHE_SETTING_LOCK = threading.Lock()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or the default parallelism if larger."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a narrow join input and add a broadcast hint if it has at most ``max_rows`` rows.

    Larger inputs use a shuffle join, where adaptive query execution (AQE) splits skewed partitions.
    """
    return broadcast(rows) if rows.count() <= max_rows else rows


def rebalance_for_write(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Coalesce small partitions and split large ones before a write, if AQE is enabled."""
    aqe_enabled = (
        rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    return rows.hint("rebalance", *partition_cols) if aqe_enabled else rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lost partitions are recomputed from lineage."""
    _persist_coalesced(rows)
    try:
        yield rows
    finally:
        rows.unpersist()


def _persist_coalesced(rows: DataFrame) -> None:
    """Persist with partition coalescing enabled. By default, Spark keeps even empty partitions."""
    conf = rows.sparkSession.conf
    with _CACHE_SETTING_LOCK:
        previous_value = conf.get(_COALESCE_CACHE_CONF)
        conf.set(_COALESCE_CACHE_CONF, "true")
        try:
            rows.persist()
        finally:
            conf.set(_COALESCE_CACHE_CONF, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent actions concurrently, waiting for all to finish before raising any error."""

    def run_action(action: Callable[[], object]) -> None:
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        action()

    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_action), action)
            for action in actions
        ]
    for future in futures:
        future.result()
