"""Retract the messages of faulty producer runs from completed daily results.

Pairs depend only on counts, and each day's counts can be derived from the stored results. Daily
results are therefore recomputed by decoding only the retracted messages.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, shiftright, when, zeroifnull

from pairloom.functions.arithmetic import calendar_day
from pairloom.functions.pairing import remaining_balance, is_midpoint, count_pairs
from pairloom.jobs.daily import DailyPairing, day_number
from pairloom.operators.ingest import count_and_decode_payloads
from pairloom.operators.matching import count_sides, take_events, with_pair_sum
from pairloom.operators.scans import up_to_here
from pairloom.session import broadcast_if_small
from pairloom.sources.folders import materialize, write_new


def retract_runs(job: DailyPairing, messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Recompute completed days without the messages whose ``run_id`` is in ``runs``.

    Atomically adds one revision to the job, containing the ``withdrawn`` messages, the signed
    ``corrections`` for downstream consumers, and the results that the job resumes from.
    Runs retracted by an earlier revision are skipped. Returns the results for every day and
    pair key, including unchanged ones.
    """
    spark = job.spark
    day = calendar_day(col("appended_at"))
    runs = runs.select(col("run_id").cast("long")).dropna().distinct()
    if retracted_run_paths := [
        f"{job.revisions.entry(revision)}/runs" for revision in job.revisions.listed()
    ]:
        runs = runs.join(
            spark.read.parquet(*retracted_run_paths), "run_id", "left_anti"
        )
    runs = materialize(runs, "runs")
    processed = messages.filter(day.isin(job.finished_days()))
    retracted = processed.join(broadcast_if_small(runs), "run_id", "left_semi")
    retracted = materialize(retracted.select(messages.columns), "withdrawn")

    events = take_events(
        count_and_decode_payloads(retracted, day.alias("run_day")), job.pair_sum
    )
    stored_results = with_pair_sum(job.report(), job.pair_sum)
    retracted_counts = count_sides(events, ["run_day"], "copies")
    revised_results = materialize(
        _apply_retractions(stored_results, retracted_counts), "figures"
    )
    if not retracted.isEmpty():
        with job.revisions.next_entry() as folder:
            changed = revised_results.filter(col("correction") != 0)
            corrections = changed.select("run_day", "pair_key", "correction")
            write_new(retracted.select("run_id").distinct(), f"{folder}/runs")
            write_new(retracted, f"{folder}/withdrawn")
            write_new(corrections, f"{folder}/corrections")
            changelog = job.matcher_in(folder).table.changes
            write_new(_as_daily_results(revised_results), changelog.path, ["batch"])
    return revised_results.drop("pair_sum", "arrivals")


def _apply_retractions(
    stored_results: DataFrame, retracted_counts: DataFrame
) -> DataFrame:
    # Each key has one row per day, so window partition size is bounded by the number of days.
    day_window = Window.partitionBy("pair_key").orderBy("run_day")

    def running_sum(column: str) -> Column:
        return F.sum(zeroifnull(column)).over(up_to_here(day_window))

    total_arrivals = running_sum("arrivals")
    old_lows = when(is_midpoint(), 0).otherwise(
        shiftright(total_arrivals - col("balance"), 1)
    )
    side_counts = old_lows - running_sum(
        "lows"
    ), total_arrivals - old_lows - running_sum("highs")
    new_pairs = col("formed") - lag("formed", 1, 0).over(day_window)
    return (
        stored_results.join(
            retracted_counts, ["run_day", "pair_sum", "pair_key"], "left"
        )
        .withColumns(
            {
                "formed": count_pairs(*side_counts),
                "new_balance": remaining_balance(*side_counts),
            }
        )
        .select(
            "run_day",
            "pair_sum",
            "pair_key",
            "arrivals",
            zeroifnull(col("lows") + col("highs")).alias("withdrawn"),
            col("pairs").alias("old_pairs"),
            new_pairs.alias("new_pairs"),
            (new_pairs - col("pairs")).alias("correction"),
            "new_balance",
        )
    )


def _as_daily_results(revised_results: DataFrame) -> DataFrame:
    return revised_results.select(
        day_number(col("run_day")).alias("batch"),
        "pair_sum",
        "pair_key",
        (col("arrivals") - col("withdrawn")).alias("arrivals"),
        col("new_pairs").alias("pairs"),
        col("new_balance").alias("balance"),
    )
