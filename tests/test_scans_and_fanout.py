import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, lit, spark_partition_id, struct

from pairloom.operators.fanout import cross_join_values, repeat_rows
from pairloom.operators.scans import (
    compute_peak_running_sum,
    with_preceding_max,
    with_running_sums,
    with_blocks,
)
from tests.helpers import assert_rows, to_multiset, make_df


@pytest.fixture
def rows(spark):
    """Return rows skewed to key 0, with sort values clustered at both ends of the 64-bit range."""
    return spark.range(4000).selectExpr(
        "if(id % 5 = 0, nullif(id % 7, 1), 0) AS key",
        "if(id < 3000, id - 9000000000000000000, id * id * 500000000000) AS place",
        "hash(id) % 10 AS value",
    )


def ordered_window():
    return Window.partitionBy("key").orderBy("place")


def test_running_sums_match_window_sums(rows):
    actual = with_running_sums(
        with_blocks(rows, "place"), ["key"], ["place"], {"sum": col("value")}
    )
    expected = rows.select(
        "place",
        F.sum("value").over(ordered_window()),
        F.sum("value").over(Window.partitionBy("key")),
    )
    assert to_multiset(actual.select("place", "sum", "total_sum")) == to_multiset(
        expected
    )


def test_preceding_max_of_struct_matches_lag(rows):
    max_exprs = {"previous": struct("place", "value")}
    actual = with_preceding_max(
        with_blocks(rows, "place"), ["key"], ["place"], max_exprs
    )
    expected = rows.select("place", lag("value").over(ordered_window()))
    assert to_multiset(actual.select("place", "previous.value")) == to_multiset(
        expected
    )


def test_peak_running_sum_matches_max_window_sum(rows):
    peaks = compute_peak_running_sum(
        with_blocks(rows, "place"), ["key"], "place", col("value")
    )
    sums = rows.withColumn(
        "level", greatest(F.sum("value").over(ordered_window()), lit(0))
    )
    assert to_multiset(peaks.select("key", "peak")) == to_multiset(
        sums.groupBy("key").max("level")
    )


@pytest.mark.parametrize(
    "place",
    [
        "id",
        "id * id * id",
        "if(id % 1000 = 0, id * 90000000000000, id)",
        "id + 9000000000000000000",
    ],
)
def test_blocks_are_balanced_for_any_value_distribution(spark, place):
    blocks = with_blocks(spark.range(100_000).selectExpr(f"{place} AS place"), "place")
    assert blocks.groupBy("block").count().agg(F.max("count")).first()[0] < 100_000 / 16


def test_repeat_rows_distributes_large_count_across_tasks(spark):
    repeat_counts = {"a": 1001, "b": 0, "c": None, "d": -1}
    df = make_df(spark, "name STRING, times BIGINT", repeat_counts.items())
    repeated = repeat_rows(df, "times", tasks=8, chunk_rows=10)
    assert_rows(repeated, [("a", n) for n in range(1001)])
    assert (
        repeated.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 130
    )


@pytest.mark.parametrize("max_inline", [2, 100])
def test_cross_join_returns_cartesian_product_with_or_without_inlining(
    spark, max_inline
):
    values = make_df(spark, "name STRING", zip("abcde"))
    joined = cross_join_values(spark.range(3), values, max_inline)
    assert_rows(joined, [(n, name) for n in range(3) for name in "abcde"])
