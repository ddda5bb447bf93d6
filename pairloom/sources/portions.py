"""Split a stored table into buckets to simulate incremental runs and restarts on real data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64


def split_by_hash(
    df: DataFrame, num_buckets: int, hash_cols: Sequence[str]
) -> list[DataFrame]:
    """Assign each row to exactly one of ``num_buckets`` DataFrames by hashing ``hash_cols``."""
    bucket = pmod(xxhash64(*hash_cols), lit(num_buckets))
    return [df.filter(bucket == n) for n in range(num_buckets)]
