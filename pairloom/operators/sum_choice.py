"""Select the best pair sum for each topic, either as a single sum or as a greedy sequence."""

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    desc,
    explode,
    lit,
    row_number,
    when,
    zeroifnull,
)

from pairloom.functions.arithmetic import sum_if
from pairloom.functions.pairing import complement, is_midpoint
from pairloom.operators.fanout import cross_join_values
from pairloom.operators.matching import (
    count_sides,
    filter_and_key_events,
    compute_pairs_and_balances,
)
from pairloom.operators.totals import union_by_name
from pairloom.sources.folders import materialize

# Maximum number of links (pairable keys) that one task may hold in memory: tens of megabytes.
MAX_TASK_LINKS = 200_000


def get_candidate_sums(jobs: DataFrame) -> DataFrame:
    """Return the distinct non-negative pair sums configured in ``jobs``."""
    return jobs.where(col("pair_sum") >= 0).select("pair_sum").distinct()


def _count_numbers(events: DataFrame) -> DataFrame:
    return events.groupBy("topic", "num").agg(F.count("*").alias("copies"))


def _compute_pairs_per_sum(number_counts: DataFrame, sums: DataFrame) -> DataFrame:
    """Compute each topic's pairs for every sum, cross joining distinct numbers instead of events."""
    return compute_pairs_and_balances(
        count_sides(
            filter_and_key_events(cross_join_values(number_counts, sums)),
            ["topic"],
            "copies",
        )
    )


def _is_best_sum() -> Column:
    """Check whether a row's sum forms the most pairs in its topic; ties go to the smallest sum."""
    rank_window = Window.partitionBy("topic").orderBy(desc("pairs"), "pair_sum")
    return row_number().over(rank_window) == 1


def pair_sum_sweep(events: DataFrame, sums: DataFrame) -> DataFrame:
    """Evaluate every sum for each topic and flag the one that forms the most pairs."""
    number_counts = _count_numbers(events)
    topic_totals = number_counts.groupBy("topic").agg(
        sum_if(col("num").isNotNull(), col("copies")).alias("numbers")
    )
    pairs_per_sum = (
        _compute_pairs_per_sum(number_counts, sums)
        .groupBy("topic", "pair_sum")
        .agg(
            F.sum(col("lows") + col("highs")).alias("in_range"),
            F.sum("pairs").alias("pairs"),
        )
    )
    return (
        cross_join_values(topic_totals, sums)
        .join(pairs_per_sum, ["topic", "pair_sum"], "left")
        .withColumns({name: zeroifnull(name) for name in ("in_range", "pairs")})
        .select(
            "topic",
            "pair_sum",
            "in_range",
            (col("numbers") - col("in_range")).alias("dropped"),
            "pairs",
            (col("in_range") - 2 * col("pairs")).alias("waiting"),
            _is_best_sum().alias("is_best"),
        )
    )


def pair_greedily(
    events: DataFrame, sums: DataFrame, max_task_links: int = MAX_TASK_LINKS
) -> DataFrame:
    """Pair each topic's unmatched numbers in rounds, always using the sum with the most pairs.

    A *link* is a key that can still form a pair under some sum. Rounds run as distributed joins
    over all topics while any topic has more than ``max_task_links`` links. Each round exhausts one
    sum and the link count drops quickly, so each topic then finishes in a single task.
    """
    number_counts = _count_numbers(events.where(col("num") >= 0))
    links = _compute_pairs_per_sum(number_counts, sums)
    rounds = []
    for round_no in count(1):
        links = materialize(links.where(col("pairs") > 0), "links")
        if (
            links.groupBy("topic")
            .count()
            .where(col("count") > max_task_links)
            .isEmpty()
        ):
            break
        pairs_per_sum = links.groupBy("topic", "pair_sum").agg(
            F.sum("pairs").alias("pairs")
        )
        best_sums = materialize(
            pairs_per_sum.withColumn("picked", _is_best_sum()).where("picked"), "picks"
        )
        rounds.append(best_sums.withColumn("round_no", lit(round_no)))
        links = _remove_paired_numbers(
            links.join(best_sums, ["topic", "pair_sum"], "left_semi"), links
        )
    topic_totals = number_counts.groupBy("topic").agg(F.sum("copies").alias("pool"))
    cumulative_paired = 2 * F.sum("pairs").over(
        Window.partitionBy("topic").orderBy("round_no")
    )
    return (
        union_by_name(*rounds, _finish_small_topics(links, round_no))
        .join(topic_totals, "topic")
        .withColumn("remaining", col("pool") - cumulative_paired)
        .select("topic", "round_no", "pair_sum", "pairs", "remaining")
    )


def _remove_paired_numbers(selected_links: DataFrame, links: DataFrame) -> DataFrame:
    """Subtract the numbers paired in ``selected_links`` from ``links`` and recompute its pairs."""
    low = col("pair_key")
    high = complement(col("pair_key"))
    consumed_counts = selected_links.select(
        "topic",
        explode(array_distinct(array(low, high))).alias("num"),
        (col("pairs") * when(is_midpoint(), 2).otherwise(1)).alias("spent"),
    )
    for side, number in (("lows", when(~is_midpoint(), low)), ("highs", high)):
        links = (
            links.withColumn("num", number)
            .join(consumed_counts, ["topic", "num"], "left")
            .withColumn(side, col(side) - zeroifnull("spent"))
            .drop("num", "spent")
        )
    return compute_pairs_and_balances(links)


def _finish_small_topics(links: DataFrame, first_round: int) -> DataFrame:
    """Run the remaining greedy rounds in memory for topics with few links left."""

    def pair_topic_greedily(group_key: tuple, links_pdf: pd.DataFrame) -> pd.DataFrame:
        endpoints = np.stack(
            [links_pdf["pair_key"], links_pdf["pair_sum"] - links_pdf["pair_key"]]
        )
        low_idx, high_idx = np.unique(endpoints, return_inverse=True)[1].reshape(
            endpoints.shape
        )
        counts = np.zeros(endpoints.size, np.int64)
        counts[low_idx] = links_pdf["lows"]
        counts[high_idx] = links_pdf["highs"]
        rounds = []
        while True:
            pairs = np.where(
                low_idx == high_idx,
                counts[low_idx] // 2,
                np.minimum(counts[low_idx], counts[high_idx]),
            )
            if not pairs.any():
                return pd.DataFrame(rounds)
            pairs_per_sum = (
                pd.Series(pairs).groupby(links_pdf["pair_sum"].to_numpy()).sum()
            )
            rounds.append(
                (
                    *group_key,
                    first_round + len(rounds),
                    pairs_per_sum.idxmax(),
                    pairs_per_sum.max(),
                )
            )
            is_selected = links_pdf["pair_sum"].to_numpy() == pairs_per_sum.idxmax()
            counts[low_idx[is_selected]] -= pairs[is_selected]
            counts[high_idx[is_selected]] -= pairs[is_selected]

    schema = "topic STRING, round_no BIGINT, pair_sum BIGINT, pairs BIGINT"
    return links.groupBy("topic").applyInPandas(pair_topic_greedily, schema)
