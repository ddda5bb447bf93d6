"""Near-duplicate paragraph detection with MinHash LSH, exact Jaccard and connected components.

Lines too short to be paragraphs are *joined* with adjacent short lines, in sliding windows that
start and end at every line, so that duplicates align regardless of the surrounding text. Joined
units overlap, so transitive clustering would chain through them and flag the first occurrence
too. Each joined unit is therefore compared with earlier units only.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    monotonically_increasing_id,
    shiftright,
    size,
    struct,
    xxhash64,
)

from pairloom.llm.common.batches import (
    SLICE_BYTES,
    counts_to_offsets,
    list_array,
    run_indices_and_positions,
    slice_text_batches,
)
from pairloom.llm.common.components import connected_components
from pairloom.llm.common.linking import (
    BucketLinker,
    JaccardThreshold,
    verify_candidate_pairs,
)
from pairloom.llm.common.rows import KEY_TYPE
from pairloom.llm.common.scratch import Store, scratch_tables
from pairloom.llm.common.skew import salted_join
from pairloom.llm.common.words import Words, mix64, set_digests
from pairloom.sources.folders import materialize

MAX_HASHES = 64
_BITMAP_WORDS = 8
_BITMAP_FIELDS = [f"bits_{n}" for n in range(_BITMAP_WORDS)]


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two sets collide if all ``rows`` MinHashes of any band match."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, similarity: float, recall: float, max_hashes: int = MAX_HASHES
    ) -> "Banding":
        """Return the most selective banding that achieves ``recall`` at the given similarity."""
        if not 0 < recall < 1:
            raise ValueError("the recall must lie between 0 and 1")
        if similarity == 1:
            return cls(1, max_hashes)
        for rows in range(max_hashes, 0, -1):
            bands = math.ceil(math.log1p(-recall) / math.log1p(-(similarity**rows)))
            if bands * rows <= max_hashes:
                break
        return cls(bands, rows)

    def recall(self, similarity: float) -> float:
        """Return the collision probability for two sets with the given Jaccard similarity."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return one LSH bucket ID per band for each shingle set. Sets must be non-empty."""
        values = shingles.astype(np.uint32)
        multipliers = mix64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        ).astype(np.uint32)
        buckets = np.empty((len(offsets) - 1, self.bands), np.uint64)
        for band, band_multipliers in enumerate(
            multipliers.reshape(self.bands, self.rows) | 1
        ):
            bucket = np.full(len(buckets), band << 32, np.uint64)
            for multiplier in band_multipliers:
                bucket = mix64(
                    bucket ^ np.minimum.reduceat(values * multiplier, offsets[:-1])
                )
            buckets[:, band] = bucket
        return list_array(
            buckets.ravel().view(np.int64), np.arange(len(offsets)) * self.bands
        )


def find_duplicate_paragraphs(
    texts: DataFrame,
    min_words: int,
    shingle_words: int,
    similarity: float,
    recall: float,
) -> DataFrame:
    """Return the ``key`` and byte range (``start``, ``end``) of each paragraph after the first in its
    cluster, and of the later unit in each similar, non-overlapping pair involving a joined unit.
    """
    threshold = JaccardThreshold(similarity)
    banding = Banding.tuned(similarity, recall)
    with scratch_tables(texts.sparkSession, "paragraphs") as store:
        units = store(
            _compute_unit_signatures(texts, min_words, shingle_words, banding)
        )
        distinct_units = store(
            units.groupBy("digest", "joined").agg(
                F.min("node").alias("node"),
                F.min("place").alias("place"),
                F.first("buckets").alias("buckets"),
            )
        )
        locations = distinct_units.select("node", "joined", "place").hint("merge")
        candidate_units = store(
            _find_bucket_collisions(distinct_units, store).join(locations, "node")
        )
        shingle_sets = store(_with_shingles(candidate_units, texts, shingle_words))
        edges = _find_similarity_edges(
            shingle_sets.filter(~col("joined")), threshold, store
        )
        first_occurrences = (
            distinct_units.join(connected_components(edges, store), "node", "left")
            .groupBy(coalesce("component", "node"))
            .agg(F.min("place").alias("place"))
        )
        duplicates = units.join(first_occurrences, "place", "left_anti").select(
            "place", "digest", "joined"
        )
        duplicate_spans = _filter_overlapping_copies(
            store(duplicates), distinct_units
        ).union(_find_later_similar_units(shingle_sets, threshold, store))
        return materialize(duplicate_spans.select("place.*"), "later-paragraphs")


def _compute_unit_signatures(
    texts: DataFrame, min_words: int, shingle_words: int, banding: Banding
) -> DataFrame:
    """Return each unit's ``node`` ID, location (``place``), shingle set ``digest``, LSH ``buckets``
    and ``joined`` flag, which is true for joined short lines and false for a paragraph.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = Words.of(batch["text"])
            line_offsets = np.union1d(
                words.offsets, np.flatnonzero(words.data == ord("\n")) + 1
            )
            first_word = np.searchsorted(words.starts, line_offsets)
            line_doc_idx = (
                np.searchsorted(words.offsets, line_offsets[:-1], side="right") - 1
            )
            line_ranges = _unit_line_ranges(
                np.diff(first_word), line_doc_idx, min_words
            )
            for chunk in _split_by_size(
                line_offsets[line_ranges[1]] - line_offsets[line_ranges[0]]
            ):
                start_line, end_line = line_ranges[:, chunk]
                doc_idx = line_doc_idx[start_line]
                start = line_offsets[start_line]
                end = line_offsets[end_line]
                shingle_sets = words.shingle_sets(
                    first_word[start_line],
                    first_word[end_line] - first_word[start_line],
                    shingle_words,
                )
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(doc_idx),
                        "start": (start - words.offsets[doc_idx]).astype(np.int32),
                        "end": (end - words.offsets[doc_idx]).astype(np.int32),
                        "joined": end_line - start_line > 1,
                        "digest": set_digests(*shingle_sets),
                        "buckets": banding.buckets(*shingle_sets),
                    }
                )

    location_schema = f"key {KEY_TYPE}, start INT, end INT"
    schema = f"{location_schema}, joined BOOLEAN, digest BINARY, buckets ARRAY<BIGINT>"
    return texts.mapInArrow(compute_signatures, schema).select(
        monotonically_increasing_id().alias("node"),
        struct("key", "start", "end").alias("place"),
        "joined",
        "digest",
        "buckets",
    )


def _unit_line_ranges(
    word_counts: np.ndarray, doc_idx: np.ndarray, min_words: int
) -> np.ndarray:
    """Return a 2 x N array of each unit's start line and exclusive end line.

    A unit is the shortest range that starts or ends at a given line and has at least ``min_words``
    words. Units never cross documents, and a line that meets the minimum by itself is never joined.
    """
    lines = np.flatnonzero(word_counts)
    word_offsets = counts_to_offsets(word_counts[lines])
    indices = np.arange(len(lines))
    is_paragraph = word_counts[lines] >= min_words
    segment_ids = doc_idx[lines] + 2 * np.cumsum(is_paragraph) - is_paragraph
    forward = [
        indices,
        np.searchsorted(word_offsets, word_offsets[:-1] + min_words) - 1,
    ]
    backward = [
        np.searchsorted(word_offsets, word_offsets[1:] - min_words, side="right") - 1,
        indices,
    ]
    ranges = np.concatenate([forward, backward], axis=1)
    ranges = ranges[:, (ranges[0] >= 0) & (ranges[1] < len(lines))]
    first, last = lines[
        np.unique(ranges[:, segment_ids[ranges[0]] == segment_ids[ranges[1]]], axis=1)
    ]
    return np.stack([first, last + 1])


def _split_by_size(sizes: np.ndarray) -> list[np.ndarray]:
    """Chunk unit indices by byte size. Units overlap, so their total can far exceed the input."""
    chunk_ids = np.cumsum(sizes) // SLICE_BYTES
    return np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(chunk_ids)) + 1)


def _find_bucket_collisions(distinct_units: DataFrame, store: Store) -> DataFrame:
    """Return each colliding ``node``, its shared ``buckets`` and their total size (``centrality``).

    Buckets whose units all overlap are skipped. For this check, byte offsets are shifted by a hash
    of the document key so that units from different documents do not appear to overlap.
    """
    doc_offset = shiftright(xxhash64("place.key"), 1)
    postings = distinct_units.select(
        "node", "place", explode("buckets").alias("bucket")
    )
    has_disjoint_units = F.min(doc_offset + col("place.end")) <= F.max(
        doc_offset + col("place.start")
    )
    bucket_stats = postings.groupBy("bucket").agg(
        has_disjoint_units.alias("apart"), count("*").alias("count")
    )
    shared_buckets = store(bucket_stats.filter("apart").drop("apart"))
    return (
        salted_join(
            postings.drop("place"),
            shared_buckets,
            ["bucket"],
            "node",
            counts=shared_buckets,
        )
        .groupBy("node")
        .agg(
            collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
        )
    )


def _with_shingles(units: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    """Add each unit's ``shingles`` and an XOR ``bitmap`` in which each shingle toggles one bit.

    Shingles are recomputed from the source texts to avoid storing the words of every unit.
    """
    passthrough_cols = ["node", "place", "joined", "buckets", "centrality"]

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words, flat_units = Words.of(batch["text"]), batch["units"].flatten()
            doc_offsets = words.offsets[
                run_indices_and_positions(batch["units"].value_lengths().to_numpy())[0]
            ]
            locations = flat_units.field("place")
            start, end = (
                doc_offsets + locations.field(field).to_numpy()
                for field in ("start", "end")
            )
            for chunk in _split_by_size(end - start):
                start_word, end_word = np.searchsorted(
                    words.starts, [start[chunk], end[chunk]]
                )
                shingles, offsets = words.shingle_sets(
                    start_word, end_word - start_word, shingle_words
                )
                bitmap_words = np.zeros(len(chunk) * _BITMAP_WORDS, np.int64)
                slots = (
                    run_indices_and_positions(np.diff(offsets))[0] * _BITMAP_WORDS
                    + (shingles >> 6) % _BITMAP_WORDS
                )
                np.bitwise_xor.at(bitmap_words, slots, 1 << (shingles & 63))
                bitmaps = list_array(
                    bitmap_words, np.arange(len(offsets)) * _BITMAP_WORDS
                )
                columns = {
                    name: flat_units.field(name).take(chunk)
                    for name in passthrough_cols
                }
                new_columns = {
                    "shingles": list_array(shingles, offsets),
                    "bitmap": bitmaps,
                }
                yield pa.record_batch(columns | new_columns)

    units_by_doc = units.groupBy("place.key").agg(
        collect_list(struct(*passthrough_cols)).alias("units")
    )
    texts_with_units = texts.join(units_by_doc.hint("merge"), "key").dropDuplicates(
        ["key"]
    )
    passthrough_schema = units.select(passthrough_cols).schema.toDDL()
    schema = f"{passthrough_schema}, shingles ARRAY<BIGINT>, bitmap ARRAY<BIGINT>"
    return texts_with_units.mapInArrow(compute_shingles, schema)


def _bitmap_sketch() -> Column:
    bitmap_cols = (
        col("bitmap")[i].alias(field) for i, field in enumerate(_BITMAP_FIELDS)
    )
    return struct(size("shingles").alias("size"), *bitmap_cols).alias("sketch")


def _passes_bitmap_filter(
    threshold: JaccardThreshold, one: Column, other: Column
) -> Column:
    """Check if a pair can meet the threshold. Each differing bit implies an unshared shingle."""
    hamming_distance = sum(
        bit_count(one[field].bitwiseXOR(other[field])) for field in _BITMAP_FIELDS
    )
    total_size = one["size"] + other["size"]
    max_overlap = least(
        shiftright(total_size - hamming_distance, 1), one["size"], other["size"]
    )
    return threshold.margin(max_overlap, total_size) >= 0


def _find_similarity_edges(
    shingle_sets: DataFrame, threshold: JaccardThreshold, store: Store
) -> DataFrame:
    postings = shingle_sets.select(
        explode("buckets").alias("bucket"),
        col("node").alias("group"),
        "node",
        "centrality",
        _bitmap_sketch(),
    )
    prefilter = partial(_passes_bitmap_filter, threshold)
    return BucketLinker(
        shingle_sets, postings, prefilter, threshold, store
    ).spanning_links()


def _follows(location: Column, other: Column) -> Column:
    same_doc = location["key"] == other["key"]
    return (location["key"] > other["key"]) | (
        same_doc & (location["start"] >= other["end"])
    )


def _filter_overlapping_copies(
    duplicates: DataFrame, distinct_units: DataFrame
) -> DataFrame:
    """Return each duplicate's ``place``, except joined units that overlap their first occurrence."""
    joined_units = duplicates.filter("joined").select(
        "place", xxhash64("digest").alias("set")
    )
    first_occurrences = (
        distinct_units.filter("joined")
        .select("place", xxhash64("digest"))
        .toDF("first", "set")
    )
    pairs = salted_join(joined_units, first_occurrences, ["set"], "place")
    non_overlapping = pairs.filter(_follows(col("place"), col("first")))
    return (
        duplicates.filter(~col("joined"))
        .select("place")
        .union(non_overlapping.select("place"))
    )


def _find_later_similar_units(
    shingle_sets: DataFrame, threshold: JaccardThreshold, store: Store
) -> DataFrame:
    """Return the ``place`` of each unit that follows a similar unit, unless both are paragraphs.

    Most near-duplicates match the first unit in a bucket, so that comparison runs first. Only the
    unmatched units are then compared with the whole bucket.
    """
    unit = struct("place", "node", "joined", _bitmap_sketch()).alias("unit")
    postings = shingle_sets.select("node", unit, explode("buckets").alias("bucket"))
    bucket_heads = store(
        postings.groupBy("bucket")
        .agg(
            F.min("unit").alias("earlier"),
            F.max("unit.joined").alias("joined"),
            count("*").alias("count"),
        )
        .filter("joined")
    )

    def match_earlier_units(df: DataFrame, candidates: DataFrame) -> DataFrame:
        pairs = (
            salted_join(df, candidates, ["bucket"], "node", counts=bucket_heads)
            .filter(col("unit.joined") | col("earlier.joined"))
            .filter(_follows(col("unit.place"), col("earlier.place")))
            .filter(
                _passes_bitmap_filter(
                    threshold, col("unit.sketch"), col("earlier.sketch")
                )
            )
            .select("node", col("earlier.node").alias("other"))
        )
        return (
            verify_candidate_pairs(pairs.distinct(), shingle_sets, threshold, store)
            .select("node")
            .distinct()
        )

    head_matches = store(
        match_earlier_units(postings, bucket_heads.select("bucket", "earlier"))
    )
    bucket_members = postings.select("bucket", col("unit").alias("earlier"))
    remaining_matches = match_earlier_units(
        postings.join(head_matches.hint("merge"), "node", "left_anti"), bucket_members
    )
    return shingle_sets.join(
        head_matches.union(remaining_matches).hint("merge"), "node", "left_semi"
    ).select("place")
