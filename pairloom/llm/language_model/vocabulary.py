"""Tokenization, corpus token counts, and the size-limited vocabulary broadcast to each task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, log2

from pairloom.llm.common.batches import run_indices_and_positions, slice_text_batches
from pairloom.llm.common.words import Words
from pairloom.llm.language_model.network import Architecture

_END_TOKEN_HASH = 0
_END_TOKEN_SUFFIX = ord("\n")
_NUM_SUFFIXES = 2**16
_COUNT_STEPS_PER_DOUBLING = 8


@dataclass(frozen=True)
class Tokens:
    """Word tokens for a batch of texts, with one end token appended to each text.

    ``hashes`` and ``endings`` (two-byte suffixes) have one entry per distinct token. For each
    occurrence, ``codes`` indexes those arrays, ``text`` identifies the source text, and
    ``position`` is the position within it.
    """

    hashes: np.ndarray
    endings: np.ndarray
    codes: np.ndarray
    text: np.ndarray
    position: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        words = Words.of(texts)
        occurrence_indices = np.empty(len(words.vocabulary), np.int64)
        occurrence_indices[words.codes] = np.arange(len(words.codes))
        starts = words.starts[occurrence_indices]
        ends = words.ends[occurrence_indices]
        high_bytes = np.where(ends - starts > 1, words.data[ends - 2], 0).astype(
            np.int32
        )
        return cls(
            np.append(words.vocabulary.view(np.int64), _END_TOKEN_HASH),
            np.append(
                (high_bytes << 8) | words.data[ends - 1], _END_TOKEN_SUFFIX
            ).astype(np.int32),
            np.insert(words.codes, words.bounds[1:], len(words.vocabulary)),
            *run_indices_and_positions(words.counts + 1),
        )


@dataclass(frozen=True)
class Vocabulary:
    """The sorted ``hashes`` of the most frequent tokens, with their ``counts`` and ``units``.

    Out-of-vocabulary tokens fall back to the unit for their suffix. ``unit_mass`` sums count + 1
    over the tokens of each unit, and each suffix unit also reserves mass for one unseen word.
    """

    hashes: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    ending_units: np.ndarray
    unit_mass: np.ndarray
    n_tokens: int
    n_distinct: int

    def look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct token's unit and count. Out-of-vocabulary tokens have count 0."""
        order = np.argsort(tokens.hashes)
        idx = np.empty_like(order)
        idx[order] = np.searchsorted(self.hashes, tokens.hashes[order])
        in_vocab = idx < len(self.hashes)
        in_vocab[in_vocab] = self.hashes[idx[in_vocab]] == tokens.hashes[in_vocab]
        units = self.ending_units[tokens.endings]
        counts = np.zeros(len(idx), np.int64)
        units[in_vocab], counts[in_vocab] = (
            self.units[idx[in_vocab]],
            self.counts[idx[in_vocab]],
        )
        return units, counts


def count_words(texts: DataFrame) -> DataFrame:
    """Return the hash (``word``), suffix (``ending``) and ``count`` of each distinct token."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            tokens = Tokens.of(batch["text"])
            counts = np.bincount(tokens.codes)
            yield pa.record_batch(
                {"word": tokens.hashes, "ending": tokens.endings, "count": counts}
            )

    partial_counts = texts.mapInArrow(
        count_batches, "word BIGINT, ending INT, count BIGINT"
    )
    return partial_counts.groupBy("word").agg(
        F.min("ending").alias("ending"), F.sum("count").alias("count")
    )


def build_vocabulary(
    counts: DataFrame, architecture: Architecture, max_words: int
) -> Vocabulary:
    """Select units and number them by descending mass, so units in a class have similar mass."""
    hashes, word_suffixes, word_counts = _collect_sorted_columns(
        _select_top_words(counts, max_words), "word"
    )
    suffix_counts = counts.groupBy("ending").agg(F.sum("count"), count("*"))
    suffixes, n_tokens, n_distinct = _collect_sorted_columns(suffix_counts, "ending")

    n_suffix_units = architecture.endings
    n_units = architecture.width**2
    top_idx = np.argsort(-word_counts, kind="stable")[: n_units - n_suffix_units]
    suffix_mass = np.bincount(suffixes, n_tokens + n_distinct, _NUM_SUFFIXES)
    suffix_mass = suffix_mass - np.bincount(
        word_suffixes[top_idx], word_counts[top_idx] + 1, _NUM_SUFFIXES
    )
    # Suffixes too rare for a dedicated unit share unit 0.
    suffix_units = np.zeros(_NUM_SUFFIXES, np.int32)
    suffix_units[np.argsort(-suffix_mass, kind="stable")[: n_suffix_units - 1]] = (
        np.arange(1, n_suffix_units)
    )
    units = suffix_units[word_suffixes]
    units[top_idx] = n_suffix_units + np.arange(len(top_idx))

    mass = np.bincount(suffix_units, suffix_mass, n_units)
    mass[:n_suffix_units] += 1
    mass[units[top_idx]] = word_counts[top_idx] + 1
    order = np.argsort(-mass, kind="stable")
    rank = np.argsort(order).astype(np.int32)
    totals = int(n_tokens.sum()), int(n_distinct.sum())
    return Vocabulary(
        hashes, word_counts, rank[units], rank[suffix_units], mass[order], *totals
    )


def _select_top_words(counts: DataFrame, max_words: int) -> DataFrame:
    """Select up to ``max_words`` of the most frequent words using a small histogram of counts."""
    bucket = floor(log2("count") * _COUNT_STEPS_PER_DOUBLING).alias("step")
    buckets, bucket_sizes = _collect_sorted_columns(
        counts.groupBy(bucket).count(), "step"
    )
    exceeds_limit = np.cumsum(bucket_sizes[::-1])[::-1] > max_words
    return counts.filter(bucket > int(buckets[exceeds_limit].max(initial=-1)))


def _collect_sorted_columns(small_df: DataFrame, sort_column: str) -> list[np.ndarray]:
    return [
        column.to_numpy() for column in small_df.toArrow().sort_by(sort_column).columns
    ]
