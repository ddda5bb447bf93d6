"""Column expressions for one-to-one pairing.

These expressions read the library's standard columns:

``pair_sum``
    The target sum of the two numbers in a pair.
``num``
    An event's number. It is a *low* if it is smaller than its complement. Every other number is
    counted as a *high*, including the *midpoint*, exactly half of an even sum.
``pair_key``
    The smaller of a number and its complement, shared by both sides of a pair.

A key's *balance* is its unmatched highs minus its unmatched lows, so 0 or 1 at the midpoint. The
pair count and balance depend only on a key's low and high counts, not on arrival order, which
allows pairing to run as an aggregation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    shiftright,
    try_subtract,
    when,
)


def in_range() -> Column:
    """Check whether ``num`` is between 0 and ``pair_sum``, inclusive."""
    return expr("num >= 0 AND num <= pair_sum")


def complement(number: Column) -> Column:
    """Return ``pair_sum`` minus ``number``, or null on overflow."""
    return try_subtract(col("pair_sum"), number)


def pair_key() -> Column:
    """Return the pair key of ``num``, which must be in range."""
    return expr("least(num, try_subtract(pair_sum, num))")


def is_low() -> Column:
    """Check whether ``num`` is strictly less than its complement."""
    return expr("num < try_subtract(pair_sum, num)")


def is_midpoint() -> Column:
    """Check whether ``pair_key`` equals its own complement. Never true for an odd sum."""
    return expr("pair_key = try_subtract(pair_sum, pair_key)")


def count_pairs(low_count: Column, high_count: Column) -> Column:
    """Compute the number of pairs for a key from its low and high counts."""
    return when(is_midpoint(), shiftright(high_count, 1)).otherwise(
        least(low_count, high_count)
    )


def remaining_balance(low_count: Column, high_count: Column) -> Column:
    """Compute a key's balance after matching, from its low and high counts."""
    return when(is_midpoint(), high_count % 2).otherwise(high_count - low_count)


def waiting_lows(balance: Column) -> Column:
    """Return the number of unmatched lows, treating a null balance as 0."""
    return -least(balance, lit(0))


def waiting_highs(balance: Column) -> Column:
    """Return the number of unmatched highs, treating a null balance as 0."""
    return greatest(balance, lit(0))


def waiting_number(balance: Column) -> Column:
    """Return the unmatched number for a key with a non-zero balance."""
    return when(balance < 0, col("pair_key")).otherwise(complement(col("pair_key")))


def pair_columns() -> list[Column]:
    """Derive a pair's ``low`` and ``high`` columns from its key."""
    return [expr("pair_key AS low"), expr("try_subtract(pair_sum, pair_key) AS high")]
