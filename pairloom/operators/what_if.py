"""What-if analysis: measure the impact of a legacy matching rule and estimate a replay's output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, when, zeroifnull

from pairloom.functions.arithmetic import div
from pairloom.functions.pairing import is_low, pair_columns, count_pairs
from pairloom.operators.ingest import count_and_decode_payloads
from pairloom.operators.lineage import get_ordered_job_events
from pairloom.operators.matching import (
    KEY_COLUMNS,
    count_sides,
    take_events,
    explode_pair_keys,
)
from pairloom.operators.scans import compute_peak_running_sum
from pairloom.settings import check_probability


def compare_legacy_odd_sum_rule(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Compare correct pairing with a legacy rule that treats half an odd sum as a midpoint.

    For sum 13, that rule increments a counter on every 7. A 6 decrements it and emits the invalid
    pair (6, 6), unless the counter is 0, in which case it is set to 1. Each such reflection adds 2
    relative to an unbounded counter, so the number of reflections follows from that one's minimum.
    """
    odd_sum_jobs = jobs.filter(col("pair_sum") % 2 == 1)
    middle_events = get_ordered_job_events(events, odd_sum_jobs).filter(
        col("pair_key") == div(col("pair_sum"), 2)
    )
    deficits = compute_peak_running_sum(
        middle_events, ["job_id"], "seq", when(is_low(), 1).otherwise(-1)
    )
    event_count, final_deficit, max_deficit = (
        zeroifnull(name) for name in ("steps", "total", "peak")
    )
    lows = div(event_count + final_deficit, 2)
    legacy_pairs = lows - div(max_deficit + 1, 2)
    return odd_sum_jobs.join(deficits, "job_id", "left").select(
        "job_id",
        event_count.alias("middle_events"),
        legacy_pairs.alias("legacy_pairs"),
        (event_count - 2 * legacy_pairs).alias("legacy_balance"),
        least(lows, event_count - lows).alias("correct_pairs"),
    )


def sampled_pair_yield(
    messages: DataFrame, pair_sum: int, fraction: float, seed: int
) -> DataFrame:
    """Estimate event and pair counts per key by decoding only a random ``fraction`` of a topic."""
    if check_probability(fraction) == 0:
        raise ValueError("nothing can be estimated from a fraction of 0")
    sample = count_and_decode_payloads(
        messages.select("payload").sample(float(fraction), seed=seed)
    )
    counts = count_sides(take_events(sample, pair_sum), copies="copies")
    keys = explode_pair_keys(messages.sparkSession.range(1).drop("id"), pair_sum)
    lows, highs = (
        F.round(zeroifnull(n) / fraction).cast("long") for n in ("lows", "highs")
    )
    return keys.join(counts, KEY_COLUMNS, "left").select(
        *pair_columns(),
        (lows + highs).alias("estimated_events"),
        count_pairs(lows, highs).alias("estimated_pairs"),
    )
