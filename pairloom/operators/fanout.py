"""Helpers that expand one row into many without overloading a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least, lit, pmod, sequence
from pyspark.sql.types import ArrayType

from pairloom.functions.arithmetic import div
from pairloom.session import get_shuffle_partitions

CHUNK_ROWS = 100_000
MAX_INLINE_VALUES = 1_000


def optimization_barrier(column: Column) -> Column:
    """Wrap ``column`` so that downstream filters reuse its result.

    Without this, Catalyst inlines an expensive expression into every filter that references it.
    """
    return explode(array(column))


def repeat_rows(
    df: DataFrame,
    count_col: str,
    tasks: int | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Repeat each row by the count in ``count_col``, numbering the copies in ``copy_no``.

    Each row is split into chunks, which are repartitioned across ``tasks`` tasks before being
    exploded. Even a count in the billions then uses the whole cluster with a minimal shuffle.
    """
    last_copy = col(count_col) - 1
    chunks = df.filter(col(count_col) > 0).withColumn(
        "chunk", explode(sequence(lit(0), div(last_copy, chunk_rows)))
    )
    chunk_start = col("chunk") * chunk_rows
    copy_numbers = sequence(
        chunk_start, least(chunk_start + (chunk_rows - 1), last_copy)
    )
    repartitioned = chunks.repartition(tasks or get_shuffle_partitions(df.sparkSession))
    return repartitioned.withColumn("copy_no", explode(copy_numbers)).drop(
        "chunk", count_col
    )


def expand_counts(df: DataFrame, count_col: str, total: int | None = None) -> DataFrame:
    """Run :func:`repeat_rows` with a task count sized to the output, to avoid many small files.

    Without an estimated ``total``, this reads ``df`` twice, so materialize or cache it first.
    """
    if total is None:
        total = df.agg(F.sum(count_col)).first()[0] or 0
    tasks = min(total // CHUNK_ROWS + 1, get_shuffle_partitions(df.sparkSession))
    return repeat_rows(df, count_col, tasks).drop("copy_no")


def cross_join_values(
    df: DataFrame, values: DataFrame, max_inline: int = MAX_INLINE_VALUES
) -> DataFrame:
    """Cross join ``df`` with the single-column DataFrame ``values``.

    Up to ``max_inline`` values are inlined as a literal in the plan. Longer lists use a salted
    join, so they are never collected in full.
    """
    (field,) = values.schema
    collected = [row[0] for row in values.limit(max_inline + 1).collect()]
    if len(collected) <= max_inline:
        literal = lit(collected).cast(ArrayType(field.dataType))
        return df.withColumn(field.name, explode(literal))
    num_buckets = get_shuffle_partitions(df.sparkSession)
    salted_values = values.withColumn(
        "slot", pmod(F.hash(field.name), lit(num_buckets))
    )
    replicated = df.withColumn("slot", explode(sequence(lit(0), lit(num_buckets - 1))))
    return replicated.join(salted_values, "slot").select(*df.columns, field.name)
