"""Build verified similarity edges from candidate buckets without an all-pairs comparison.

A cluster of near-duplicates fills its buckets with redundant candidate pairs. To avoid these, each
set is first compared with the *hub* (the most central set) of each of its buckets, which takes
linear time and connects most of the cluster. After that, only pairs from different components
need comparing. The resulting components are the same as if every pair had been verified.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, coalesce, col, count, max_by, struct

from pairloom.llm.common.components import connected_components
from pairloom.llm.common.scratch import Store
from pairloom.llm.common.skew import salted_join


class JaccardThreshold:
    """An inclusive minimum Jaccard similarity, evaluated in integers to avoid rounding errors."""

    def __init__(self, similarity: float):
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        self.shared, self.whole = (
            Fraction(similarity).limit_denominator(10**6).as_integer_ratio()
        )

    def margin(self, overlap: Column, size_sum: Column) -> Column:
        """Return a margin, non-negative if two sets of total size ``size_sum`` overlap enough."""
        return (self.whole + self.shared) * overlap.cast(
            "long"
        ) - self.shared * size_sum.cast("long")

    def can_spare(self, n_unshared: Column, size: Column) -> Column:
        """Return whether a set with ``n_unshared`` unmatched elements can meet the threshold."""
        size = size.cast("long")
        return self.whole * (size - n_unshared) >= self.shared * size


@dataclass(frozen=True)
class BucketLinker:
    """Links the ``sets`` (``node``, ``shingles``) that share a bucket and meet the threshold.

    ``postings`` maps each ``group`` to a ``bucket``, with a representative ``node``, its
    ``centrality`` in the bucket, and a ``sketch``. ``may_link`` must be true for the sketches of
    two similar sets in at least one bucket that they share. ``members`` lists each ``node`` of
    each ``group``; if omitted, every node is a singleton group with the same ID.
    """

    sets: DataFrame
    postings: DataFrame
    may_link: Callable[[Column, Column], Column]
    threshold: JaccardThreshold
    store: Store
    members: DataFrame | None = None

    def spanning_links(self) -> DataFrame:
        """Return edges that form the same components as all similar pairs within the buckets."""
        components = connected_components(self._verified(self._hub_pairs()), self.store)
        return components.union(self._verified(self._open_pairs(components)))

    def _hub_pairs(self) -> DataFrame:
        hub = F.max(struct("centrality", "node", "sketch")).alias("hub")
        hubs = self.store(
            self.postings.groupBy("bucket").agg(hub, count("*").alias("count"))
        )
        pairs = (
            salted_join(self.postings, hubs, ["bucket"], "group", counts=hubs)
            .filter(self.may_link(col("sketch"), col("hub.sketch")))
            .select("group", col("hub.node").alias("other"))
            .distinct()
        )
        if self.members is None:
            return pairs.toDF("node", "other")
        return salted_join(self.members, pairs, ["group"], "node").select(
            "node", "other"
        )

    def _open_pairs(self, components: DataFrame) -> DataFrame:
        """Return the candidate pairs that are not yet connected.

        A *cell* is the members of one group within one component. At least one cell of each pair
        lies outside its bucket's largest component, which avoids a self-join of that component.
        """
        component = coalesce("component", "node")
        if self.members is None:
            cells = self.postings.join(components, "node", "left")
            cells = cells.withColumn("component", component)
        else:
            members = self.members.join(components, "node", "left")
            members = self.store(members.withColumn("component", component))
            cells = self.postings.join(
                members.select("group", "component").distinct(), "group"
            )
        pairs = self._cell_pairs(
            self.store(cells.select("bucket", "group", "component", "sketch"))
        )
        if self.members is None:
            return pairs.select("cell.group", "other_cell.group").toDF("node", "other")

        members = members.select(struct("group", "component").alias("cell"), "node")
        node_cell_pairs = salted_join(members, pairs, ["cell"], "node").select(
            "node", "other_cell"
        )
        other_members = members.toDF("other_cell", "other")
        return salted_join(
            self.store(node_cell_pairs), other_members, ["other_cell"], "node"
        ).drop("other_cell")

    def _cell_pairs(self, cells: DataFrame) -> DataFrame:
        mixed_buckets = self.store(
            cells.groupBy("bucket", "component")
            .agg(count("*").alias("cells"))
            .groupBy("bucket")
            .agg(
                max_by("component", "cells").alias("largest"),
                count("*").alias("components"),
                F.sum("cells").alias("count"),
            )
            .filter(col("components") > 1)
        )
        cells = self.store(
            salted_join(
                cells, mixed_buckets, ["bucket"], "group", counts=mixed_buckets
            ).select(
                "bucket",
                struct("group", "component").alias("cell"),
                "sketch",
                (col("component") == col("largest")).alias("inside"),
            )
        )
        outside_largest = cells.filter(~col("inside")).drop("inside")
        outside_largest = outside_largest.toDF("bucket", "other_cell", "other_sketch")
        return (
            salted_join(
                cells, outside_largest, ["bucket"], "cell", counts=mixed_buckets
            )
            .filter(self.may_link(col("sketch"), col("other_sketch")))
            .filter(col("cell.component") != col("other_cell.component"))
            .filter(col("inside") | (col("cell") < col("other_cell")))
            .select("cell", "other_cell")
            .distinct()
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        return verify_candidate_pairs(pairs, self.sets, self.threshold, self.store)


def verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: JaccardThreshold, store: Store
) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose ``shingles`` meet the Jaccard threshold."""
    pairs = store(pairs.filter(col("node") != col("other")))
    if pairs.isEmpty():
        return pairs
    sets = sets.select("node", "shingles")
    with_shingles = salted_join(
        salted_join(pairs, sets, ["node"], "other"),
        sets.toDF("other", "other_shingles"),
        ["other"],
        spread_by="node",
        counts=pairs.groupBy("other").count(),
    )
    overlap = F.size(array_intersect("shingles", "other_shingles"))
    size_sum = F.size("shingles") + F.size("other_shingles")
    return with_shingles.filter(threshold.margin(overlap, size_sum) >= 0).select(
        "node", "other"
    )
