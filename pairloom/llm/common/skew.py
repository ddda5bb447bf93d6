"""A salted join that keeps partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from pairloom.session import get_shuffle_partitions

MAX_HOT_KEYS = 100_000
MIN_ROWS_PER_SALT = 256


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join on fixed-width keys, salting hot keys to mitigate skew.

    Rows of ``left`` with a hot key are salted by hashing ``spread_by``, and matching ``right``
    rows are replicated for each salt. A hot key has more than ``1 / MAX_HOT_KEYS`` of the rows,
    so there are fewer than ``MAX_HOT_KEYS`` of them and the list is safe to broadcast.

    ``counts`` optionally gives a precomputed ``count`` per ``left`` key; rare keys may be omitted.
    """
    if counts is None:
        counts = left.groupBy(*keys).count()
    total_rows, max_count = counts.agg(F.sum("count"), F.max("count")).first()
    rows_per_salt = max(MIN_ROWS_PER_SALT, (total_rows or 0) // MAX_HOT_KEYS + 1)
    if (max_count or 0) <= rows_per_salt:
        return left.join(right.hint("merge"), list(keys), how)

    salts_needed = least(
        ceil(col("count") / rows_per_salt),
        lit(get_shuffle_partitions(left.sparkSession)),
    )
    hot_keys = broadcast(
        counts.filter(col("count") > rows_per_salt).select(
            *keys, salts_needed.alias("salts")
        )
    )
    n_salts = coalesce("salts", lit(1))
    salted_left = left.join(hot_keys, list(keys), "left").withColumn(
        "salt", pmod(xxhash64(spread_by), n_salts)
    )
    replicated_right = right.join(hot_keys, list(keys), "left").withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_left.join(replicated_right.hint("merge"), [*keys, "salt"], how).drop(
        "salt", "salts"
    )
