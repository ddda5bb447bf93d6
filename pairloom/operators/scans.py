"""Running aggregates that stay parallel under key skew.

A plain window sorts all rows of a key in one task. Here the order column is bucketed into *blocks*.
The window is partitioned by key and block, and each partition starts with a seed row holding the
aggregate of the preceding blocks. Order columns must not be null.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    split,
    when,
    zeroifnull,
)

from pairloom.session import get_shuffle_partitions

BLOCKS_PER_TASK = 8
MAX_BLOCKS = 2**14
_SKETCH_SIZE_PER_BLOCK = 16
_MAX_SKETCH_SIZE = 2**16 - 1
_OPENING_BLOCK = -1


def with_blocks(df: DataFrame, order_col: str) -> DataFrame:
    """Add a ``block`` number that is non-decreasing in the numeric column ``order_col``.

    Boundaries are quantiles, so blocks are balanced even for sparse or clustered values. They are
    estimated eagerly, in one pass over the column. They only affect how work is distributed:
    every row is kept, and results do not depend on them.
    """
    num_blocks = min(
        BLOCKS_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_BLOCKS
    )
    sketch_size = min(_SKETCH_SIZE_PER_BLOCK * num_blocks, _MAX_SKETCH_SIZE)
    sketch = kll_sketch_agg_double(col(order_col).cast("double"), sketch_size)
    ranks = split(lit(" ".join(str(n / num_blocks) for n in range(1, num_blocks))), " ")
    quantiles = kll_sketch_get_quantile_double(sketch, ranks.cast("array<double>"))
    (quantile_values,) = df.agg(when(count(order_col) > 0, quantiles)).first()
    boundaries = sorted(set(quantile_values or [0.0]))
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol=order_col, outputCol="block"
    )
    return bucketizer.transform(df).withColumn("block", col("block").cast("long"))


def block_window(keys: Sequence[str], *order_cols: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and block, ordered by ``order_cols``."""
    return Window.partitionBy(*keys, "block").orderBy(*order_cols)


def up_to_here(window: WindowSpec) -> WindowSpec:
    """Return ``window`` framed from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before_here(window: WindowSpec) -> WindowSpec:
    """Return ``window`` framed from the start of the partition through the previous row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    values: dict[str, Column],
    initial_state: DataFrame | None = None,
) -> DataFrame:
    """Add each named value's running sum as ``<name>`` and its per-key total as ``total_<name>``.

    ``initial_state`` provides each key's starting sums, in columns of the same names.
    """
    return _prefix_scan(df, keys, order_cols, values, initial_state, F.sum, up_to_here)


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    values: dict[str, Column],
    initial_state: DataFrame | None = None,
) -> DataFrame:
    """Add each named value's maximum over the key's preceding rows, or null if there is none.

    ``initial_state`` provides each key's starting maxima, in columns of the same names.
    """
    scanned = _prefix_scan(
        df, keys, order_cols, values, initial_state, F.max, before_here
    )
    return scanned.drop(*(f"total_{name}" for name in values))


def with_preceding_flag(
    df: DataFrame, keys: Sequence[str], order_col: str, flag_col: str
) -> DataFrame:
    """Add ``previous``, the last non-null value of a boolean column in the key's preceding rows."""
    flag_positions = {
        "last_set": when(col(flag_col), col(order_col)),
        "last_unset": when(~col(flag_col), col(order_col)),
    }
    last_position = greatest(*flag_positions)
    previous = when(
        last_position.isNotNull(), last_position.eqNullSafe(col("last_set"))
    )
    return (
        with_preceding_max(df, keys, [order_col], flag_positions)
        .withColumn("previous", previous)
        .drop(*flag_positions)
    )


def compute_peak_running_sum(
    df: DataFrame, keys: Sequence[str], order_col: str, delta: Column
) -> DataFrame:
    """Return each key's row count (``steps``), ``total`` and ``peak`` running sum, starting at 0."""
    block_stats = (
        df.withColumn(
            "level", F.sum(delta).over(up_to_here(block_window(keys, order_col)))
        )
        .groupBy(*keys, "block")
        .agg(
            count("*").alias("steps"),
            F.sum(delta).alias("total"),
            F.max("level").alias("peak"),
        )
    )
    block_offset = F.sum("total").over(
        before_here(Window.partitionBy(*keys).orderBy("block"))
    )
    return (
        block_stats.withColumn("peak", col("peak") + zeroifnull(block_offset))
        .groupBy(*keys)
        .agg(
            F.sum("steps").alias("steps"),
            F.sum("total").alias("total"),
            greatest(F.max("peak"), lit(0)).alias("peak"),
        )
    )


def aggregate_by_block(
    df: DataFrame,
    keys: Sequence[str],
    values: dict[str, Column],
    agg_func: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Aggregate ``values`` by key and block. Shares its scan with a running sum in the same plan."""
    agg_exprs = (agg_func(name).alias(name) for name in values)
    return df.withColumns(values).groupBy(*keys, "block").agg(*agg_exprs)


def _prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    values: dict[str, Column],
    initial_state: DataFrame | None,
    agg_func: Callable[[str], Column],
    frame: Callable[[WindowSpec], WindowSpec],
) -> DataFrame:
    block_aggs = aggregate_by_block(df, keys, values, agg_func)
    df = df.withColumns(values)
    if initial_state is not None:
        block_aggs = block_aggs.unionByName(
            initial_state.withColumn("block", lit(_OPENING_BLOCK))
        )
    key_window = Window.partitionBy(*keys).orderBy("block")
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    seed_exprs = {name: agg_func(name).over(before_here(key_window)) for name in values}
    seed_exprs |= {
        f"total_{name}": agg_func(name).over(unbounded_window) for name in values
    }
    # Seed rows have null order columns, so each sorts first in its block.
    window = frame(block_window(keys, *order_cols))
    return (
        df.unionByName(block_aggs.withColumns(seed_exprs), allowMissingColumns=True)
        .withColumns({name: agg_func(name).over(window) for name in seed_exprs})
        .filter(col(order_cols[0]).isNotNull())
    )
