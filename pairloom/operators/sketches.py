"""Capacity estimates from mergeable sketches, whose size does not grow with the data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from pairloom.functions.arithmetic import calendar_day, micros_between
from pairloom.operators.ingest import deduplicate_records
from pairloom.operators.matching import assign_to_jobs
from pairloom.operators.scans import up_to_here

# 2**15 registers give a standard error of about 0.6%.
HLL_LOG_REGISTERS = 15
# This size gives a rank error of about 0.04%.
KLL_SIZE = 8192
DELAY_PERCENTILES = (50, 95, 99)


def estimate_distinct_state_keys(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative number of distinct pair keys for each job."""
    daily_sketches = (
        assign_to_jobs(events, jobs)
        .groupBy("job_id", calendar_day(col("arrived_at")).alias("arrival_day"))
        .agg(
            count("*").alias("event_count"),
            hll_sketch_agg("pair_key", HLL_LOG_REGISTERS).alias("keys"),
        )
    )
    cumulative_window = up_to_here(Window.partitionBy("job_id").orderBy("arrival_day"))
    return daily_sketches.withColumns(
        {
            "day_keys": hll_sketch_estimate("keys"),
            "total_keys": hll_sketch_estimate(
                hll_union_agg("keys").over(cumulative_window)
            ),
        }
    ).drop("keys")


def estimate_delivery_delay_percentiles(messages: DataFrame) -> DataFrame:
    """Estimate percentiles of the delay from record creation to topic append, per producer.

    Unlike ``percentile_approx``, the sketch preserves 64-bit values exactly, so every estimate is
    an observed delay.
    """
    delay = micros_between(col("created_at"), col("appended_at")).alias("delay")
    producer_sketches = (
        deduplicate_records(
            messages.filter(col("created_at").isNotNull()), "producer_id", delay
        )
        .groupBy("producer_id")
        .agg(
            count("*").alias("records"),
            kll_sketch_agg_bigint("delay", KLL_SIZE).alias("delays"),
            F.max("delay").alias("max_micros"),
        )
    )
    percentile_cols = [
        kll_sketch_get_quantile_bigint("delays", lit(percent / 100)).alias(
            f"p{percent}_micros"
        )
        for percent in DELAY_PERCENTILES
    ]
    return producer_sketches.select(
        "producer_id", "records", *percentile_cols, "max_micros"
    )
