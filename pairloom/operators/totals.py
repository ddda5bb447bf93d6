"""Combine counts from several sources into one report."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_and_sum(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum every non-key column by ``keys``, treating missing values as 0.

    This replaces a chain of full outer joins with a single shuffle of partial sums.
    """
    combined = union_by_name(*dfs)
    measures = [name for name in combined.columns if name not in keys]
    return combined.groupBy(*keys).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in measures)
    )
