"""Tokenize a batch of texts and compute 64-bit hashes of words and word n-grams.

Texts are split on ASCII whitespace, and only A to Z are lowercased.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from pairloom.llm.common.batches import (
    binary_array,
    counts_to_offsets,
    concat_text_bytes,
    run_indices_and_positions,
)

# SplitMix64 finalizer multipliers. Both are odd, so they also work as polynomial hash bases.
MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MULTIPLIERS[1]
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, stored as flat arrays.

    Text ``i`` is ``data[offsets[i]:offsets[i + 1]]`` and contains the words from ``bounds[i]`` to
    ``bounds[i + 1]`` (exclusive). Word ``j`` is ``data[starts[j]:ends[j]]``, and its hash is
    ``vocabulary[codes[j]]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    vocabulary: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        raw, offsets = concat_text_bytes(texts)
        data = np.frombuffer(raw.lower(), np.uint8)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        encoded = binary_array(
            data[in_word], counts_to_offsets(ends - starts)
        ).dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        bounds = np.searchsorted(starts, offsets)
        return cls(
            data, offsets, bounds, starts, ends, hashes, encoded.indices.to_numpy()
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def run_hashes(
        self, starts: np.ndarray, lengths: np.ndarray | int, base: int = MULTIPLIERS[0]
    ) -> np.ndarray:
        """Return the rolling hash of each word span. The cost is independent of span length."""
        powers = np.cumprod(np.full(len(self.codes), base, np.uint64))
        inverses = np.cumprod(np.full(len(self.codes), pow(base, -1, 2**64), np.uint64))
        prefix_sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(self.vocabulary[self.codes] * powers, out=prefix_sums[1:])
        return mix64(
            (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverses[starts]
        )

    def shingle_sets(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingles of each word span as signed hashes and offsets.

        A non-empty span with fewer than ``width`` words produces a single shingle.
        """
        counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
        span_ids, positions = run_indices_and_positions(counts)
        shingles = self.run_hashes(
            starts[span_ids] + positions, np.minimum(lengths, width)[span_ids]
        )
        shingles = shingles.view(np.int64)
        for start, end in pairwise(counts_to_offsets(counts).tolist()):
            shingles[start:end].sort()
        is_first = positions == 0
        is_first[1:] |= shingles[1:] != shingles[:-1]
        return shingles[is_first], counts_to_offsets(
            np.bincount(span_ids[is_first], minlength=len(counts))
        )


def set_digests(shingles: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a 128-bit digest of each sorted shingle set."""
    digests = [
        xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(bounds.tolist())
    ]
    return pa.array(digests, pa.binary())
