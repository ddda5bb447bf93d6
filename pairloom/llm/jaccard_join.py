"""Exact Jaccard self-join on word n-grams, using grouped prefix filtering.

1. Deduplicate documents with identical shingle sets.
2. Count shingles in a fixed part of the hash range to prune documents with too many unique
   shingles to match any other. This removes most documents and is an exact bound, not an estimate.
3. Sort each remaining set's shingles by ascending document frequency. Two matching sets must share
   a shingle among the first few of both, their *prefixes*.
4. Group sets by size and prefix. Apply size and positional filters to pairs of groups before
   expanding them into candidate pairs for verification.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    least,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pairloom.llm.common.batches import (
    counts_to_offsets,
    list_array,
    slice_text_batches,
)
from pairloom.llm.common.components import connected_components
from pairloom.llm.common.linking import BucketLinker, JaccardThreshold
from pairloom.llm.common.rows import KEY_TYPE, keyed_texts, row_key, unique_column_name
from pairloom.llm.common.scratch import Store, scratch_tables
from pairloom.llm.common.skew import salted_join
from pairloom.llm.common.words import Words, set_digests
from pairloom.sources.folders import materialize

SHINGLE_WORDS = 4
SIMILARITY = 0.85


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    A text's shingle set contains its distinct n-grams of ``shingle_words`` words, with A to Z
    lowercased; a shorter text produces one shingle. Two documents are linked if the Jaccard
    similarity of their sets is at least ``similarity``. ``component_id`` is the smallest id in the
    document's connected component, or its own id if it has no links.

    Null texts and texts without words have an empty set and no links. Texts are never truncated.
    A row with a null id has no links and a null component. Rows that share an id are treated as one
    document with the links of all their texts. Other columns are ignored, and empty input returns
    an empty DataFrame.
    """
    labelled = _assign_components(docs, shingle_words, similarity)
    return labelled.select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Keep the lowest-id document of each :func:`find_near_duplicates` component, unchanged.

    Rows without links are kept, including those with no words or a null id. Rows with the same id
    and text are deduplicated.
    """
    labelled = _assign_components(docs, shingle_words, similarity)
    key = unique_column_name(docs, "key")
    duplicate_keys = labelled.filter(col("doc_id") != col("component_id")).select(
        col("key").alias(key)
    )
    return _deduplicate_and_filter(
        docs.withColumn(key, row_key()), key, duplicate_keys, "left_anti"
    ).drop(key)


def _deduplicate_and_filter(
    df: DataFrame, key: str, keys: DataFrame, how: str
) -> DataFrame:
    """Deduplicate on ``key`` and filter by materialized ``keys``.

    Matching the key types lets both steps share one shuffle.
    """
    deduplicated = df.withColumn(key, col(key).cast(KEY_TYPE)).dropDuplicates([key])
    return deduplicated.join(keys.hint("merge"), key, how)


def _assign_components(
    docs: DataFrame, shingle_words: int, similarity: float
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    threshold = JaccardThreshold(similarity)
    texts = keyed_texts(docs, col("doc_id").cast("long").alias("doc_id"))
    # Sample twice the allowed unmatched fraction, enough to prune a set that is half unique.
    sample_fraction = min(1.0, 2 * (1 - similarity))
    with scratch_tables(docs.sparkSession, "jaccard-join") as store:
        shingled = store(_shingle_texts(texts, shingle_words, sample_fraction))
        linkable = shingled.filter(col("doc_id").isNotNull() & (col("size") > 0))
        distinct_sets = store(_distinct_candidates(linkable, threshold))
        candidates = _deduplicate_and_filter(texts, "key", distinct_sets, "left_semi")
        sets = store(_shingle_texts(candidates, shingle_words))
        duplicate_sets = distinct_sets.filter(col("count") > 1)
        duplicates = salted_join(
            linkable.drop("key"),
            duplicate_sets,
            ["digest"],
            "row",
            counts=duplicate_sets,
        )
        links = _prefix_join(sets, threshold, store).union(
            duplicates.select("doc_id", "key.rank")
        )
        components = connected_components(links, store)
        # Rows with a null id join on their row number to avoid skew; any match is ignored.
        nodes = shingled.withColumn("node", coalesce("doc_id", "row"))
        labelled = nodes.join(components, "node", "left")
        component = when(col("doc_id").isNotNull(), coalesce("component", "doc_id"))
        results = [col("size").alias("n_shingles"), component.alias("component_id")]
        return materialize(
            labelled.select("key", "doc_id", *results), "near-duplicates"
        )


def _shingle_texts(
    texts: DataFrame, shingle_words: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Return, per ``row``, the ``size`` and ``digest`` of the full shingle set, plus the
    ``shingles`` in the lowest ``sample_fraction`` of the hash range."""
    max_hash = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = Words.of(batch["text"])
            shingles, bounds = words.shingle_sets(
                words.bounds[:-1], words.counts, shingle_words
            )
            in_sample = shingles <= max_hash
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "doc_id": batch["doc_id"],
                    "size": np.diff(bounds),
                    "digest": set_digests(shingles, bounds),
                    "shingles": list_array(
                        shingles[in_sample], counts_to_offsets(in_sample)[bounds]
                    ),
                }
            )

    schema = f"key {KEY_TYPE}, doc_id BIGINT, size BIGINT, digest BINARY, shingles ARRAY<BIGINT>"
    return texts.mapInArrow(shingle_batches, schema).withColumn(
        "row", monotonically_increasing_id()
    )


def _distinct_candidates(shingled: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return the ``digest``, minimum ``key`` and ``count`` of each set that may have an exact or
    near duplicate."""
    unique_counts = (
        shingled.select("row", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("row").alias("row"), count("*").alias("holders"))
        .filter(col("holders") == 1)
        .groupBy("row")
        .agg(count("*").alias("private"))
    )
    return (
        shingled.join(unique_counts, "row", "left")
        .filter(threshold.can_spare(zeroifnull("private"), col("size")))
        .groupBy("digest")
        .agg(F.min("key").alias("key"), count("*").alias("count"))
    )


def _prefix_join(
    sets: DataFrame, threshold: JaccardThreshold, store: Store
) -> DataFrame:
    sets = sets.select("row", col("doc_id").alias("node"), "size", "shingles")
    # A group hash collision is harmless: it only adds candidates.
    members = _prefixes(sets, threshold, store).withColumn(
        "group", xxhash64("size", "prefix")
    )
    members = store(members)
    groups = members.groupBy("group", "size", "prefix").agg(F.min("node").alias("node"))
    size = col("size")
    suffix_size = col("size") - col("position")
    postings = groups.select("group", "node", "size", inline("prefix")).select(
        col("shingle").alias("bucket"),
        "group",
        "node",
        threshold.margin(suffix_size, size).alias("centrality"),
        struct(size, suffix_size.alias("rest")).alias("sketch"),
    )

    def may_link(left: Column, right: Column) -> Column:
        """Apply the positional filter: sets can overlap only from their first shared shingle on."""
        max_overlap = least(left["rest"], right["rest"])
        return threshold.margin(max_overlap, left["size"] + right["size"]) >= 0

    members = members.select("group", "node")
    return BucketLinker(
        sets, store(postings), may_link, threshold, store, members
    ).spanning_links()


def _prefixes(sets: DataFrame, threshold: JaccardThreshold, store: Store) -> DataFrame:
    """Return each set's ``prefix`` as an array of (``position``, ``shingle``) structs.

    Shingles unique to one set count toward positions but are omitted, so near duplicates that
    differ only in their unique shingles share the same prefix.
    """
    entries = sets.select("row", "node", "size", explode("shingles").alias("shingle"))
    shared_counts = store(entries.groupBy("shingle").count().filter(col("count") > 1))
    frequency_window = Window.partitionBy("row").orderBy(
        asc_nulls_first("count"), "shingle"
    )
    return (
        salted_join(
            entries, shared_counts, ["shingle"], "row", how="left", counts=shared_counts
        )
        .withColumn("position", row_number().over(frequency_window) - 1)
        .filter(
            col("count").isNotNull() & threshold.can_spare(col("position"), col("size"))
        )
        .groupBy("row", "node", "size")
        .agg(sort_array(collect_list(struct("position", "shingle"))).alias("prefix"))
    )
