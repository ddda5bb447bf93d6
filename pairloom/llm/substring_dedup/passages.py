"""Detect duplicate passages that are not aligned with paragraph boundaries.

The *anchor* of a sliding window of words is its minimizer: the n-gram with the smallest hash.
Identical windows have the same anchor regardless of position, and adjacent windows usually share
one, so only a fraction of all positions is shuffled. The windows around an anchor form its
*context*.

A context that has occurred before is a duplicate in its entirety. When an anchor has several
distinct contexts, as at the boundaries of a duplicate passage, their first occurrences are compared
window by window. Together, the two passes find exactly the windows that have occurred before.
Contexts and windows are compared by a 96-bit hash.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count

from pairloom.llm.common.batches import run_indices_and_positions, slice_text_batches
from pairloom.llm.common.expressions import merge_spans, span
from pairloom.llm.common.rows import KEY_TYPE
from pairloom.llm.common.scratch import Store, scratch_tables
from pairloom.llm.common.skew import salted_join
from pairloom.llm.common.words import MULTIPLIERS, Words, mix64
from pairloom.sources.folders import materialize

_RUN_SCHEMA = (
    f"key {KEY_TYPE}, start INT, end INT, hash BIGINT, check INT, again BOOLEAN"
)


def find_duplicate_passages(
    texts: DataFrame, window_words: int, anchor_words: int
) -> DataFrame:
    """Return the ``key`` and byte range (``start``, ``end``) of spans covering duplicate windows."""
    with scratch_tables(texts.sparkSession, "anchors") as store:
        contexts = store(_extract_anchor_contexts(texts, window_words, anchor_words))
        shared_anchors = store(
            contexts.groupBy("anchor")
            .agg(
                (F.min("hash") != F.max("hash")).alias("varied"),
                count("*").alias("count"),
            )
            .filter(col("count") > 1)
        )
        candidates = store(
            salted_join(
                contexts, shared_anchors, ["anchor"], "key", counts=shared_anchors
            ).drop("count")
        )
        candidates = store(
            _flag_duplicate_runs(candidates, store).select(
                "key", "start", "end", "varied", "later"
            )
        )
        unresolved = candidates.filter(col("varied") & ~col("later"))
        windows = _flag_duplicate_runs(
            store(_extract_windows(texts, unresolved, window_words)), store
        )
        duplicates = [
            runs.filter("later").select("key", "start", "end")
            for runs in (candidates, windows)
        ]
        return materialize(duplicates[0].union(duplicates[1]), "later-passages")


def _flag_duplicate_runs(runs: DataFrame, store: Store) -> DataFrame:
    """Add a ``later`` flag for runs that already occurred in the same or an earlier document."""
    hash_cols = ["hash", "check"]
    duplicate_hashes = store(
        runs.groupBy(hash_cols)
        .agg(F.min("key.rank").alias("first_rank"), count("*").alias("count"))
        .filter(col("count") > 1)
    )
    is_duplicate = col("again") | (col("key.rank") > coalesce("first_rank", "key.rank"))
    joined = salted_join(
        runs, duplicate_hashes, hash_cols, "key", how="left", counts=duplicate_hashes
    )
    return joined.withColumn("later", is_duplicate)


def _extract_anchor_contexts(
    texts: DataFrame, window_words: int, anchor_words: int
) -> DataFrame:
    """Return one row per anchor, with the run covering its context and the ``anchor`` hash."""
    context_radius = window_words - anchor_words

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = Words.of(batch["text"])
            ngram_counts = np.where(
                words.counts >= window_words, words.counts - anchor_words + 1, 0
            )
            if not ngram_counts.any():
                continue
            doc_idx, position = run_indices_and_positions(ngram_counts)
            word_idx = words.bounds[doc_idx] + position
            hashes = words.run_hashes(word_idx, anchor_words)
            anchor_idx = _window_minima(hashes, doc_idx, context_radius + 1)
            doc_idx = doc_idx[anchor_idx]
            word_idx = word_idx[anchor_idx]
            start_word = np.maximum(word_idx - context_radius, words.bounds[doc_idx])
            length = (
                np.minimum(word_idx + window_words, words.bounds[doc_idx + 1])
                - start_word
            )
            contexts = _build_run_columns(
                batch["key"], words, doc_idx, start_word, length
            )
            yield pa.record_batch(
                contexts | {"anchor": hashes[anchor_idx].view(np.int64)}
            )

    return texts.mapInArrow(extract_contexts, f"{_RUN_SCHEMA}, anchor BIGINT")


def _extract_windows(
    texts: DataFrame, contexts: DataFrame, window_words: int
) -> DataFrame:
    """Return one run per sliding window within the merged spans of the given contexts."""

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words, spans = Words.of(batch["text"]), batch["spans"].flatten()
            doc_idx = run_indices_and_positions(
                batch["spans"].value_lengths().to_numpy()
            )[0]
            start_word, end_word = (
                np.searchsorted(
                    words.starts, words.offsets[doc_idx] + spans.field(field).to_numpy()
                )
                for field in ("start", "end")
            )
            span_idx, position = run_indices_and_positions(
                end_word - start_word - window_words + 1
            )
            window_starts = start_word[span_idx] + position
            yield pa.record_batch(
                _build_run_columns(
                    batch["key"], words, doc_idx[span_idx], window_starts, window_words
                )
            )

    merged_spans = contexts.groupBy("key").agg(
        merge_spans(collect_set(span(col("start"), col("end")))).alias("spans")
    )
    return texts.join(merged_spans.hint("merge"), "key").mapInArrow(
        generate_windows, _RUN_SCHEMA
    )


def _build_run_columns(
    keys: pa.Array,
    words: Words,
    doc_idx: np.ndarray,
    start_word: np.ndarray,
    length: np.ndarray | int,
) -> dict[str, pa.Array | np.ndarray]:
    """Build the columns for runs given in order. ``again`` flags repeats within a document."""
    hashes = words.run_hashes(start_word, length)
    seen_in_doc = np.ones(len(doc_idx), bool)
    seen_in_doc[
        np.unique(hashes ^ mix64(doc_idx.astype(np.uint64)), return_index=True)[1]
    ] = False
    return {
        "key": keys.take(doc_idx),
        "start": (words.starts[start_word] - words.offsets[doc_idx]).astype(np.int32),
        "end": (words.ends[start_word + length - 1] - words.offsets[doc_idx]).astype(
            np.int32
        ),
        "hash": hashes.view(np.int64),
        "check": words.run_hashes(start_word, length, MULTIPLIERS[1]).astype(np.int32),
        "again": seen_in_doc,
    }


def _window_minima(hashes: np.ndarray, doc_idx: np.ndarray, width: int) -> np.ndarray:
    """Return the positions with the minimum hash in any ``width``-sized window of a document."""
    minima = _sliding_extrema(np.minimum, hashes, width)
    minima[doc_idx[: len(minima)] != doc_idx[width - 1 :]] = 0
    return np.flatnonzero(
        _sliding_extrema(np.maximum, np.pad(minima, width - 1), width) == hashes
    )


def _sliding_extrema(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the sliding minimum or maximum over ``width`` values by doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = ufunc(values[:-step], values[step:])
        current_width = current_width + step
    return values
