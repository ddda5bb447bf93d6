"""Deterministic pseudorandom values derived from a seed and a row's key columns.

Unlike ``rand``, the results do not depend on row order, partitioning or task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    lit,
    pmod,
    sha2,
    shiftrightunsigned,
    substring,
    translate,
    unhex,
    xxhash64,
)

JUNK_LENGTH = 20
_DOUBLE_BITS = 53


def row_hash(seed: int, *key_cols: Column | str) -> Column:
    """Derive a per-row seed. The functions below draw mutually independent values from it."""
    return xxhash64(lit(seed), *key_cols)


def bernoulli_trial(row_seed: Column, probability: Column | float) -> Column:
    """Return true with the given probability."""
    bits = shiftrightunsigned(xxhash64(row_seed, lit("chance")), 64 - _DOUBLE_BITS)
    return bits / 2.0**_DOUBLE_BITS < probability


def uniform_integer(row_seed: Column, lower: Column, upper: Column) -> Column:
    """Sample an integer uniformly from ``lower`` to ``upper``, inclusive."""
    return lower + pmod(xxhash64(row_seed, lit("integer")), upper - lower + 1)


def random_junk_payload(row_seed: Column) -> Column:
    """Generate a binary payload of 20 random ASCII alphanumeric characters."""
    # Base64 with "+" and "/" removed is uniform over the 62 alphanumeric characters.
    encoded = base64(unhex(sha2(row_seed.cast("string"), 384)))
    return substring(translate(encoded, "+/", ""), 1, JUNK_LENGTH).cast("binary")
