"""Best-fit packing of tokenized documents into training sequences of a fixed capacity.

Chunks are hashed into groups of bounded size, and each group is packed with best-fit decreasing.
Nearly full sequences are final. Underfull ones are repacked as items at the next level of a merge
tree, which has fewer groups. Only lengths, not token ids, are shuffled to compute the placement.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from pairloom.llm.common.batches import (
    binary_array,
    counts_to_offsets,
    run_indices_and_positions,
    slice_text_batches,
)
from pairloom.llm.common.rows import unique_column_name, text_or_empty
from pairloom.llm.common.scratch import scratch_tables
from pairloom.llm.common.shipping import broadcast_object
from pairloom.llm.tokenization import SLICE_BYTES, Tokenizer
from pairloom.sources.folders import materialize

CAPACITY = 2048
NEARLY_FULL = 0.99
GROUP_SIZE = 16_384
FAN_IN = 16


def split_into_chunks(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = CAPACITY,
    separator_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``separator_id``, and split it if it exceeds ``capacity``.

    Every chunk after a document's first has exactly ``capacity`` tokens. Each output row has the
    ``doc_id``, the zero-based chunk index ``piece``, the chunk's ``start`` and ``length`` in
    tokens, and its token ``ids`` as little-endian unsigned 32-bit integers.

    Null or empty text yields one chunk containing only the separator. Texts are never truncated.
    Each row is chunked independently, including duplicates and rows with null ids. Other columns
    are ignored, and empty input yields empty output.
    """
    broadcast_tokenizer = broadcast_object(docs.sparkSession, tokenizer)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            ids, offsets = broadcast_tokenizer.value.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], separator_id).astype("<u4")
            n_full_chunks, remainder = np.divmod(
                np.diff(offsets).astype(np.int64), capacity
            )
            doc_idx, chunk_idx = run_indices_and_positions(n_full_chunks + 1)
            end = remainder[doc_idx] + 1 + chunk_idx * capacity
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": binary_array(ids, ids.itemsize * counts_to_offsets(length)),
                }
            )

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return texts.mapInArrow(tokenize_and_chunk, schema)


def pack(
    chunks: DataFrame,
    capacity: int = CAPACITY,
    fill_threshold: float = NEARLY_FULL,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset`` within it.

    Sequences are filled contiguously from offset 0. Sequence ids and tie-breaking between equal
    lengths are arbitrary, but the result is materialized, so it is stable across reads. Other
    columns are preserved, and the two output columns overwrite any with the same names. A null
    length counts as 0, and a length below 0 or above ``capacity`` raises ``ValueError``. Empty
    input yields empty output.
    """
    item_column = unique_column_name(chunks, "item")
    placement_column = unique_column_name(chunks, "placed")
    chunks = materialize(
        chunks.withColumn(item_column, monotonically_increasing_id()), "pieces"
    )
    items = chunks.select(
        col(item_column).alias("item"), zeroifnull("length").alias("length")
    )
    n_items, n_invalid = items.agg(
        count("*"), count_if(~items.length.between(0, capacity))
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have a length outside 0 to {capacity}")

    with scratch_tables(chunks.sparkSession, "packing-levels") as store:
        n_branches = math.ceil(max(n_items, 1) / group_size)
        levels = [store(_pack_groups(items, n_branches, capacity, seed=0))]
        while n_branches > 1:
            bins = levels[-1].filter(col("item") == col("bin"))
            underfull = bins.filter(col("fill") < fill_threshold * capacity)
            items = underfull.select("item", col("fill").alias("length"))
            n_branches = math.ceil(n_branches / FAN_IN)
            # If few bins fill up, use more groups than branches to keep the group size bounded.
            n_groups = max(n_branches, math.ceil(items.count() / group_size))
            levels.append(
                store(_pack_groups(items, n_groups, capacity, seed=len(levels)))
            )
        placements = materialize(_resolve_nested_bins(levels), "places")

    placements = placements.select(
        col("item").alias(item_column), struct("bin", "offset").alias(placement_column)
    )
    output_columns = {
        "sequence_id": col(placement_column)["bin"],
        "offset": col(placement_column)["offset"],
    }
    return (
        chunks.join(placements, item_column)
        .withColumns(output_columns)
        .drop(item_column, placement_column)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's token ``ids`` and list its ``doc_ids`` and chunk ``offsets``."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(chunks["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        chunks["doc_id"].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin with enough remaining capacity.

    Returns each item's bin id and offset. A bin's id is the index of its first item.
    """
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_spaces: list[int] = []
    bins, offsets = [], []
    for item_idx, length in enumerate(lengths):
        idx = bisect_left(free_spaces, length)
        if idx == len(free_spaces):
            free_space, bin_id = capacity, item_idx
        else:
            free_space = free_spaces[idx]
            bin_id = bins_by_free_space[free_spaces[idx]].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[idx]
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
    return bins, offsets


def _pack_groups(
    items: DataFrame, n_groups: int, capacity: int, seed: int
) -> DataFrame:
    """Hash items into groups and pack each group independently.

    Returns each ``item`` with its ``bin`` (the id of the bin's first item), its ``offset``, and
    the bin's total length as ``fill``.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        item_ids = group["item"].to_numpy()
        lengths = group["length"].to_numpy()
        bins, offsets = best_fit(lengths.tolist(), capacity)
        fill = np.bincount(bins, lengths).astype(np.int64)
        return pa.table(
            {
                "item": item_ids,
                "bin": item_ids[bins],
                "offset": offsets,
                "fill": fill[bins],
            }
        )

    bucketed = items.withColumn(
        "group", pmod(xxhash64(lit(seed), "item"), lit(n_groups))
    )
    schema = "item BIGINT, bin BIGINT, offset BIGINT, fill BIGINT"
    return bucketed.groupBy("group").applyInArrow(pack_group, schema)


def _resolve_nested_bins(levels: list[DataFrame]) -> DataFrame:
    """Resolve each item's final bin and cumulative offset across all packing levels."""
    placements = levels[-1].select("item", "bin", "offset")
    for level in reversed(levels[:-1]):
        placements = level.join(
            placements.toDF("bin", "outer", "shift"), "bin", "left"
        ).select(
            "item",
            coalesce("outer", "bin").alias("bin"),
            (col("offset") + zeroifnull("shift")).alias("offset"),
        )
    return placements
