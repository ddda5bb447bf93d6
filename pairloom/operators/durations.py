"""Exact duration statistics for groups of any size.

Durations are mostly distinct, so ranking them all would incur memory and shuffle costs for every
row. Instead, they are counted in log-scale buckets (the ``block`` column). The counts identify the
bucket that contains each percentile, and only that bucket is processed further.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    least,
    lit,
    log1p,
    signum,
    when,
    zeroifnull,
)

from pairloom.functions.arithmetic import div
from pairloom.operators.scans import before_here
from pairloom.session import broadcast_if_small
from pairloom.sources.folders import materialize

MAX_RANKED = 250_000

# Approximate ratio of a bucket's distance from zero to its width.
_RESOLUTION = 256


def duration_statistics(
    df: DataFrame, keys: Sequence[str], micros: Column, max_ranked: int = MAX_RANKED
) -> DataFrame:
    """Return the count, mean, median, 95th percentile and maximum of non-null ``micros`` per key.

    Percentiles use the nearest-rank method. Each percentile's bucket is split until at most
    ``max_ranked`` distinct durations remain to be ranked; this limit does not affect the result.
    ``df`` is read at least twice, so materialize or cache it first.
    """
    duration = col("micros")
    durations = df.select(*keys, micros.alias("micros")).filter(duration.isNotNull())
    summary_cols = [*keys, "count", "mean_micros", "max_micros"]

    def refine_buckets(target_buckets: DataFrame, bucket_id: Column) -> DataFrame:
        key_conditions = [
            durations[key].eqNullSafe(target_buckets[key]) for key in keys
        ]
        in_bucket = duration.between(col("low"), col("high"))
        sub_buckets = (
            durations.join(
                broadcast_if_small(target_buckets), [*key_conditions, in_bucket]
            )
            .drop(*(target_buckets[key] for key in keys))
            .groupBy(*summary_cols, "percent", "rank", bucket_id.alias("block"))
            .agg(*_bucket_aggregates())
        )
        return _find_percentile_buckets(sub_buckets, keys)

    key_window = Window.partitionBy(*keys)
    buckets = (
        durations.groupBy(*keys, _log_bucket(duration).alias("block"))
        .agg(
            *_bucket_aggregates(),
            F.sum(duration.cast("decimal(19, 0)")).alias("summed"),
        )
        .withColumn("count", F.sum("size").over(key_window))
        .withColumn("max_micros", F.max("high").over(key_window))
        .withColumn(
            "mean_micros",
            F.sum("summed").over(key_window).cast("double") / col("count"),
        )
        .withColumn("percent", explode(lit([50, 95])))
        .withColumn("rank", div(col("count") * col("percent") + 99, 100))
    )
    target_buckets = materialize(
        _find_percentile_buckets(buckets, keys), "percentile_blocks"
    )
    is_oversized = least("size", col("high") - col("low") + 1) > max_ranked
    while not target_buckets.filter(is_oversized).isEmpty():
        refined = refine_buckets(target_buckets, _log_bucket(duration - col("low")))
        target_buckets = materialize(refined, "percentile_blocks")

    def percentile(percent: int) -> Column:
        return F.min(when(col("percent") == percent, col("low")))

    return (
        refine_buckets(target_buckets, duration)
        .groupBy(*summary_cols)
        .agg(percentile(50).alias("median_micros"), percentile(95).alias("p95_micros"))
        .select(
            *keys, "count", "mean_micros", "median_micros", "p95_micros", "max_micros"
        )
    )


def _log_bucket(micros: Column) -> Column:
    """Return a log-scale bucket ID that is monotonically non-decreasing in ``micros``."""
    value = micros.cast("double")
    return floor(signum(value) * log1p(F.abs(value)) * _RESOLUTION)


def _bucket_aggregates() -> list[Column]:
    """Return aggregates for a bucket's row count (``size``) and bounds (``low``, ``high``)."""
    return [
        count("*").alias("size"),
        F.min("micros").alias("low"),
        F.max("micros").alias("high"),
    ]


def _find_percentile_buckets(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the bucket containing ``rank`` for each key and ``percent``.

    The returned ``rank`` is relative to that bucket.
    """
    preceding_window = before_here(
        Window.partitionBy(*keys, "percent").orderBy("block")
    )
    rank_in_bucket = col("rank") - zeroifnull(F.sum("size").over(preceding_window))
    return buckets.withColumn("rank", rank_in_bucket).filter(
        col("rank").between(1, col("size"))
    )
