"""Forecast each job's hourly pair count from its daily seasonality.

The model is a harmonic regression on the hour of the day, fitted for all jobs at once by
aggregation. Each harmonic is shrunk by the fraction of its power attributable to day-to-day noise,
so low-volume jobs get a smooth curve while high-volume jobs keep their sharp peaks.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    explode,
    greatest,
    hour,
    lit,
    sequence,
    sin,
    try_divide,
    when,
    zeroifnull,
)

from pairloom.functions.arithmetic import at_hour, calendar_day
from pairloom.operators.backlog import hourly_backlog
from pairloom.sources.folders import materialize

HOURS = 24
# A harmonic contributes only to the extent that its power exceeds this multiple of the noise.
NOISE_MARGIN = 2


def fit_seasonality(hourly_pairs: DataFrame, days: int) -> DataFrame:
    """Fit the ``cosine`` and ``sine`` coefficients for each job and ``harmonic``.

    ``hourly_pairs`` contains ``pairs`` by ``hour_start`` over a history of ``days`` days.
    Missing hours are treated as 0.
    """
    profile = hourly_pairs.groupBy("job_id", hour("hour_start").alias("hour")).agg(
        (F.sum("pairs") / days).alias("mean"),
        (F.sum(F.pow("pairs", 2)) / days).alias("mean_square"),
    )
    variance_of_mean = (col("mean_square") - F.pow("mean", 2)) / max(days - 1, 1)
    spectrum = (
        profile.withColumn("harmonic", explode(sequence(lit(0), lit(HOURS // 2))))
        .groupBy("job_id", "harmonic")
        .agg(
            F.sum(col("mean") * cos(_angle())).alias("cosine"),
            F.sum(col("mean") * sin(_angle())).alias("sine"),
            F.sum(variance_of_mean).alias("noise"),
        )
    )
    noise_ratio = try_divide(
        NOISE_MARGIN * col("noise"), F.pow("cosine", 2) + F.pow("sine", 2)
    )
    shrinkage_factor = when(col("harmonic") == 0, 1).otherwise(
        greatest(1 - noise_ratio, lit(0))
    )
    scale = (
        shrinkage_factor
        * when(col("harmonic").isin(0, HOURS // 2), 1).otherwise(2)
        / HOURS
    )
    coefficients = ((col(name) * scale).alias(name) for name in ("cosine", "sine"))
    return spectrum.select("job_id", "harmonic", *coefficients)


def forecast_day(coefficients: DataFrame, day: date) -> DataFrame:
    """Return each job's ``forecast_pairs`` for the 24 hours of ``day``."""
    harmonic_term = col("cosine") * cos(_angle()) + col("sine") * sin(_angle())
    return (
        coefficients.withColumn("hour", explode(sequence(lit(0), lit(HOURS - 1))))
        .groupBy("job_id", at_hour(lit(day), col("hour")).alias("hour_start"))
        .agg(
            greatest(F.round(F.sum(harmonic_term), 6), lit(0.0)).alias("forecast_pairs")
        )
    )


def backtest_last_day(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Fit on all but the last day of events and return that day's forecast and actual pairs."""
    arrival_day = calendar_day(col("arrived_at"))
    first_day, last_day = events.agg(F.min(arrival_day), F.max(arrival_day)).first()
    history_days = (last_day - first_day).days if last_day else 0
    join_keys = ["job_id", "hour_start"]
    hourly_pairs = materialize(
        hourly_backlog(events, jobs).select(*join_keys, "pairs"), "hourly"
    )
    history = hourly_pairs.filter(calendar_day(col("hour_start")) < last_day)
    return (
        forecast_day(fit_seasonality(history, max(history_days, 1)), last_day)
        .join(hourly_pairs, join_keys, "left")
        .select(*join_keys, zeroifnull("pairs").alias("actual_pairs"), "forecast_pairs")
    )


def _angle() -> Column:
    return col("harmonic") * col("hour") * (2 * math.pi / HOURS)
