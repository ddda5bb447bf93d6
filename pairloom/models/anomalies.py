"""Rank producer runs by their deviation from baseline traffic.

Each run is described by a few features. The baseline is the median and the IQR-based scale of each
feature across all runs, which are robust to a minority of outliers. Features based on proportions
or means are scaled by their standard error, so that short runs are not flagged by chance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
    zeroifnull,
)

from pairloom.functions.arithmetic import MICROS_PER_SECOND, micros_between
from pairloom.operators.generation import validate_runs
from pairloom.operators.ingest import decode_events, deduplicate_records
from pairloom.operators.scans import with_running_sums, with_blocks
from pairloom.sources.folders import materialize

# Lower bound on each feature's scale, so that a small deviation in a near-constant feature is not
# scored as an outlier.
MIN_SPREAD = {
    "junk": 1.0,
    "range": 0.25,
    "bias": 1.0,
    "scatter": 1.0,
    "pace": 0.25,
    "delay": 0.5,
}
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349


def compute_run_features(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row of features per run that has messages. Undefined features are null.

    ``junk`` is the excess of undecodable messages over the configured rate. ``range`` measures how
    far values fall outside the bounds. ``bias`` and ``scatter`` compare their mean and variance
    with a uniform distribution. ``pace`` is the log ratio of observed to configured throughput,
    and ``delay`` is the signed log of the median delivery latency in seconds.
    """
    delay = micros_between(col("created_at"), col("appended_at")) / MICROS_PER_SECOND
    decoded = decode_events(messages.filter(col("run_id").isNotNull()))
    run_stats = (
        deduplicate_records(
            decoded, "run_id", "num", "appended_at", delay.alias("delay")
        )
        .groupBy("run_id")
        .agg(
            count("*").alias("messages"),
            count("num").alias("numbers"),
            F.min("num").cast("double").alias("least"),
            F.max("num").cast("double").alias("most"),
            avg("num").alias("mean"),
            var_samp("num").alias("variance"),
            percentile_approx("appended_at", [0.25, 0.75], 1000).alias("middle_half"),
            percentile_approx("delay", 0.5, 1000).alias("delay"),
        )
    )
    return (
        validate_runs(runs)
        .join(run_stats, "run_id")
        .select(
            "run_id",
            "producer_id",
            "messages",
            *_number_features(),
            *_timing_features()
        )
    )


def _number_features() -> list[Column]:
    message_count = col("messages")
    valid_count = col("numbers")
    lower = col("lower_bound").cast("double")
    upper = col("upper_bound").cast("double")
    width = F.abs(upper - lower) + 1
    uniform_variance = (width * width - 1) / 12
    corrupt_rate = greatest(lit(0.0), least("corrupt_probability", lit(1.0)))
    # The Anscombe transform stabilises the variance of counts, including small ones.
    excess_junk = 2 * (
        sqrt(message_count - valid_count + 3 / 8)
        - sqrt(message_count * corrupt_rate + 3 / 8)
    )
    overshoot = greatest(lower - col("least"), col("most") - upper, lit(0.0))
    bias = (col("mean") - (lower + upper) / 2) * sqrt(
        try_divide(valid_count, uniform_variance)
    )
    dispersion = (sqrt(try_divide("variance", uniform_variance)) - 1) * sqrt(
        5 * valid_count
    )
    in_bounds = overshoot == 0
    return [
        excess_junk.alias("junk"),
        when(in_bounds, 0.0)
        .otherwise(1 + log1p(log1p(overshoot / width)))
        .alias("range"),
        when(in_bounds, bias).alias("bias"),
        when(in_bounds, dispersion).alias("scatter"),
    ]


def _timing_features() -> list[Column]:
    quartiles = col("middle_half")
    observed_seconds = micros_between(quartiles[0], quartiles[1]) / MICROS_PER_SECOND
    expected_seconds = try_divide(col("messages") / 2, "events_per_second")
    # Add one second to both durations so that jitter does not dominate very short runs.
    log_rate_ratio = log((expected_seconds + 1) / (observed_seconds + 1))
    return [log_rate_ratio.alias("pace"), asinh("delay").alias("delay")]


def rank_anomalous_runs(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the ``score``, ``rank`` and most anomalous feature of each run that has messages.

    The feature columns hold robust z-scores, and the anomaly score is their Euclidean norm.
    """
    features = materialize(compute_run_features(messages, runs), "run_traits")
    feature_quartiles = features.approxQuantile(
        list(MIN_SPREAD), [0.25, 0.5, 0.75], 0.0001
    )
    z_scores = {}
    for (name, min_spread), quartiles in zip(MIN_SPREAD.items(), feature_quartiles):
        q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
        scale = max((q3 - q1) / _IQR_PER_SIGMA, min_spread)
        z_scores[name] = F.round(zeroifnull((col(name) - median) / scale), 3)
    score = F.round(sqrt(sum(F.pow(name, 2) for name in z_scores)), 3)
    top_feature = greatest(
        *(
            struct(F.abs(name).alias("size"), lit(name).alias("name"))
            for name in z_scores
        )
    )
    scored = features.withColumns(z_scores).withColumns(
        {
            "score": score,
            "order": -score,
            "main_trait": top_feature["name"],
            "ranking": lit(0),
        }
    )
    ranked = with_running_sums(
        with_blocks(scored, "order"), ["ranking"], ["order", "run_id"], {"rank": lit(1)}
    )
    return ranked.select(
        "rank", "run_id", "producer_id", "messages", "score", "main_trait", *z_scores
    )
