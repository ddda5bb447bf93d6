"""Distributed connected components for graphs too large for a single machine.

Edges always point from a larger node to a smaller one. In each iteration, every task first merges
its local edges. Then each node's parents are linked to the smallest of them, and pointer jumping
redirects every edge to its grandparent. Path lengths halve, so few iterations are needed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from pairloom.llm.common.scratch import Store
from pairloom.llm.common.skew import salted_join

MAX_EDGES_PER_MERGE = 1_000_000


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Label each non-root ``node`` with its ``component``, the smallest node it can reach.

    ``edges`` must have two non-null 64-bit integer columns.
    """
    edges = edges.toDF("node", "parent")
    while True:
        edges = store(
            edges.mapInArrow(_merge_partition_edges, "node BIGINT, parent BIGINT")
        )
        endpoints = edges.union(edges.select("parent", lit(None)))
        node_stats = endpoints.groupBy("node").agg(
            F.min("parent").alias("smallest"),
            count("parent").alias("parents"),
            count("*").alias("count"),
        )
        needs_update = (col("parents") > 0) & (col("count") > 1)
        internal_nodes = store(node_stats.filter(col("count") > 1))
        jump_targets = internal_nodes.filter(needs_update).select("node", "smallest")
        if jump_targets.isEmpty():
            return edges.toDF("node", "component")

        min_parent = coalesce("smallest", "parent")
        relinked_edges = edges.join(jump_targets, "node", "left").select(
            when(col("parent") == min_parent, col("node")).otherwise(col("parent")),
            min_parent,
        )
        edges = salted_join(
            relinked_edges.toDF("node", "parent"),
            jump_targets.toDF("parent", "smallest"),
            ["parent"],
            spread_by="node",
            how="left",
            counts=internal_nodes.select(col("node").alias("parent"), "count"),
        ).select("node", min_parent.alias("parent"))


def _merge_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge chunks of edges into star graphs, leaving each node at most one parent per chunk."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= MAX_EDGES_PER_MERGE:
            yield _to_star_edges(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    endpoints = endpoints.reshape(2, len(edges))
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    has_parent = parent != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[parent[has_parent]]}
    )
