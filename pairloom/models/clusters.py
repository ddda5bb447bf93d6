"""Unsupervised clustering of dead letters by byte-level payload similarity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    lit,
    max_by,
    sqrt,
    struct,
)

from pairloom.functions.payloads import outline
from pairloom.models.payload_features import byte_profile
from pairloom.operators.dead_letters import deduplicate_dead_letters
from pairloom.operators.fanout import expand_counts
from pairloom.session import cached
from pairloom.sources.folders import materialize


def cluster_letters(dead_letters: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Assign each dead letter to one of at most ``num_clusters`` clusters of similar payloads.

    Each row also includes its cluster's size, most common pattern and first-seen timestamp.
    A recently appeared cluster indicates a new failure mode.
    """
    payload = col("payload")
    with_profiles = deduplicate_dead_letters(
        dead_letters, "payload", "appended_at"
    ).withColumns({"pattern": outline(payload), "profile": byte_profile(payload)})
    letter_profiles = materialize(with_profiles.drop("payload"), "profiles")
    assignments = _assign_clusters(letter_profiles, num_clusters, seed)
    summaries = (
        assignments.groupBy("cluster_id", "pattern")
        .agg(count("*").alias("letters"), F.min("appended_at").alias("first_seen"))
        .groupBy("cluster_id")
        .agg(
            F.sum("letters").alias("cluster_letters"),
            max_by("pattern", struct("letters", "pattern")).alias("typical_pattern"),
            F.min("first_seen").alias("cluster_first_seen"),
        )
    )
    # Safe to broadcast: there is one row per cluster, regardless of input size.
    return assignments.join(broadcast(summaries), "cluster_id", "left").select(
        "letter_id", "pattern", col("cluster_id").cast("long"), *summaries.columns[1:]
    )


def _assign_clusters(
    dead_letters: DataFrame, num_clusters: int, seed: int
) -> DataFrame:
    """Fit k-means on the byte profiles and add each dead letter's ``cluster_id``.

    Profiles are weighted by the square root of their count so that high-volume junk does not mask
    rare failures. Weights are applied by replicating rows, because Spark ignores weights when it
    initializes the centroids.
    """
    weighted = dead_letters.groupBy("profile").agg(
        floor(sqrt(count("*"))).alias("weight")
    )
    with cached(weighted) as profiles:
        num_clusters = min(num_clusters, profiles.count())
        if num_clusters < 2:
            return dead_letters.withColumn("cluster_id", lit(0))
        kmeans = KMeans(
            k=num_clusters, seed=seed, predictionCol="cluster_id", solver="row"
        )
        model = kmeans.fit(_with_features(expand_counts(profiles, "weight")))
    return model.transform(_with_features(dead_letters))


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(col("profile")))
