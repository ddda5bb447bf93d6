"""Compute each job's maximum matching when a pair may differ from the target sum by one.

A low with key k may then match a high with key k - 1, k or k + 1. A greedy sweep from the outermost
key inwards is optimal: each key's surplus is matched against the next key first, and any remainder
stays unmatched. The innermost numbers may also pair with each other.

The sweep is sequential, but every *segment* of keys transforms its incoming surplus in the same
way: the surplus is clamped to ``least..most``, the clipped amount and ``lost`` further numbers stay
unmatched, and ``shift`` is added. Composing two segments gives another of the same form, so the
sweep runs as a tree aggregation with bounded group sizes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    get,
    greatest,
    least,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from pairloom.functions.arithmetic import div
from pairloom.functions.pairing import is_midpoint
from pairloom.operators.matching import (
    assign_to_jobs,
    count_sides,
    compute_pairs_and_balances,
)

_KEY_BITS = 62
_GROUP_BITS = 16


def max_pairs_near_sum(
    events: DataFrame, jobs: DataFrame, group_bits: int = _GROUP_BITS
) -> DataFrame:
    """Return each job's exact-sum pair count and its maximum with a sum tolerance of one.

    Each group in the tree aggregation holds at most ``2 ** group_bits`` segments.
    """
    key = col("pair_key")
    lows = col("lows")
    highs = col("highs")
    leaf_segment = _segment_struct(
        key, key, least=-highs, most=lows, shift=highs - lows, lost=lit(0)
    )
    nodes = compute_pairs_and_balances(
        count_sides(assign_to_jobs(events, jobs), ["job_id"])
    ).select(
        "job_id",
        "pair_sum",
        key.alias("node"),
        when(~is_midpoint(), leaf_segment).alias("stretch"),
        when(is_midpoint(), highs).otherwise(0).alias("midpoints"),
        col("arrivals").alias("event_count"),
        col("pairs").alias("exact_pairs"),
    )
    segments = col("parts")
    composed = aggregate(
        F.slice(segments, 2, size(segments)), get(segments, 0), _compose_segments
    )
    totals = [
        F.sum(name).alias(name) for name in ("midpoints", "event_count", "exact_pairs")
    ]
    for _ in range(0, _KEY_BITS, group_bits):
        nodes = (
            nodes.groupBy(
                "job_id", "pair_sum", shiftright("node", group_bits).alias("node")
            )
            .agg(sort_array(collect_list("stretch")).alias("parts"), *totals)
            .withColumn("stretch", composed)
        )
    return nodes.withColumn(
        "unmatched", _unmatched_count(col("stretch"), col("midpoints"))
    ).select(
        "job_id",
        "event_count",
        "exact_pairs",
        div(col("event_count") - col("unmatched"), 2).alias("max_pairs"),
        "unmatched",
    )


def _segment_struct(
    first_key: Column, last_key: Column, **transform_fields: Column
) -> Column:
    fields = {"first": first_key, "last": last_key, **transform_fields}
    return struct(*(value.cast("long").alias(name) for name, value in fields.items()))


def _clamp(value: Column, lower: Column, upper: Column) -> Column:
    return greatest(lower, least(value, upper))


def _compose_segments(outer: Column, inner: Column) -> Column:
    """Return the segment equivalent to applying ``outer`` and then ``inner``."""
    # Surplus cannot carry over a key that has no events.
    is_adjacent = (inner["first"] == outer["last"] + 1).cast("long")
    lower = inner["least"] * is_adjacent - outer["shift"]
    upper = inner["most"] * is_adjacent - outer["shift"]
    gap_adjustment = (1 - is_adjacent) * _clamp(lit(0), inner["least"], inner["most"])
    composed_lower = _clamp(lower, outer["least"], outer["most"])
    # This is 0 unless the two ranges are disjoint, in which case every surplus is clipped.
    clipped = _clamp(composed_lower, lower, upper) - composed_lower
    return _segment_struct(
        outer["first"],
        inner["last"],
        least=composed_lower,
        most=_clamp(upper, outer["least"], outer["most"]),
        shift=outer["shift"] + clipped + gap_adjustment + inner["shift"],
        lost=outer["lost"] + F.abs(clipped) + F.abs(gap_adjustment) + inner["lost"],
    )


def _unmatched_count(segment: Column, midpoints: Column) -> Column:
    """Count unmatched numbers after a full sweep. ``segment`` is null if a job has only midpoints."""
    clamped_input = _clamp(lit(0), segment["least"], segment["most"])
    unmatched_in_sweep = zeroifnull(segment["lost"] + F.abs(clamped_input))
    surplus = zeroifnull(F.abs(clamped_input + segment["shift"]))
    reaches_middle = segment["last"] == div(col("pair_sum") - 1, 2)
    midpoint_matches = when(reaches_middle, least(surplus, midpoints)).otherwise(0)
    unmatched_in_middle = when(
        reaches_middle & (col("pair_sum") % 2 == 1), surplus % 2
    ).otherwise(surplus - midpoint_matches + (midpoints - midpoint_matches) % 2)
    return unmatched_in_sweep + unmatched_in_middle
