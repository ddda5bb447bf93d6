"""Distributed training by iterative parameter mixing.

Each step broadcasts the weights, runs gradient descent on each partition, and averages the
updates in a shuffle. Each weight row's update is weighted by how often its task visited that row.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from pairloom.llm.common.batches import slice_text_batches
from pairloom.llm.common.rows import keyed_texts
from pairloom.llm.common.shipping import broadcast_object
from pairloom.llm.language_model.network import Architecture, Network
from pairloom.llm.language_model.vocabulary import (
    Tokens,
    Vocabulary,
    build_vocabulary,
    count_words,
)
from pairloom.sources.folders import materialize

MAX_BROADCAST_WORDS = 2**19

_BLOCK_ROWS = 128
_BLOCK_SCHEMA = "first_row BIGINT, visits BINARY, change BINARY"


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. ``counts`` holds the frequency of every training token."""

    counts: DataFrame
    vocabulary: Vocabulary
    network: Network


def train_language_model(
    docs: DataFrame,
    architecture: Architecture = Architecture(),
    epochs: int = 1,
    steps_per_epoch: int = 2,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> LanguageModel:
    """Train a model on all tokens in ``docs``. Each epoch assigns rows to its steps by hash.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended per text.
    Tokens are identified by 64-bit hashes. Null text is treated as empty, and duplicate rows are
    each counted. Empty input yields an untrained model. Token counts are independent of
    partitioning, but the weights vary slightly with it.
    """
    texts = keyed_texts(docs)
    counts = materialize(count_words(texts.select("text")), "word-counts")
    vocabulary = build_vocabulary(counts, architecture, max_broadcast_words)
    network = Network.untrained(architecture, vocabulary.unit_mass)
    for epoch in range(epochs):
        assigned_step = pmod(xxhash64(lit(epoch), "key"), lit(steps_per_epoch))
        for step in range(steps_per_epoch):
            network = _train_step(
                texts.filter(assigned_step == step).select("text"), vocabulary, network
            )
    return LanguageModel(counts, vocabulary, network)


def _train_step(texts: DataFrame, vocabulary: Vocabulary, network: Network) -> Network:
    broadcast_model = broadcast_object(texts.sparkSession, (vocabulary, network))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = None
        for batch in slice_text_batches(batches):
            vocab, initial = broadcast_model.value
            trained = trained or initial.copy()
            tokens = Tokens.of(batch["text"])
            trained.learn(vocab.look_up(tokens)[0][tokens.codes], tokens.position)
        if trained:
            yield _encode_update_blocks(
                trained.visits - initial.visits, trained.weights - initial.weights
            )

    shape = network.weights.shape

    def average_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _encode_update_blocks(*_average_updates(batches, shape))

    updates = texts.mapInArrow(train_partition, _BLOCK_SCHEMA).repartition("first_row")
    averaged = updates.mapInArrow(average_partition, _BLOCK_SCHEMA).toArrow()
    broadcast_model.destroy()
    visits, deltas = _average_updates(averaged.to_batches(), shape)
    return replace(
        network, weights=network.weights + deltas, visits=network.visits + visits
    )


def _encode_update_blocks(visits: np.ndarray, deltas: np.ndarray) -> pa.RecordBatch:
    """Serialize visit counts and float16 weight deltas in row blocks, skipping unvisited blocks."""
    block_starts = np.arange(0, len(visits), _BLOCK_ROWS)
    block_starts = block_starts[np.add.reduceat(visits, block_starts) > 0]

    def encode_column(values: np.ndarray, dtype: type) -> pa.Array:
        blocks = [
            values[i : i + _BLOCK_ROWS].astype(dtype).tobytes() for i in block_starts
        ]
        return pa.array(blocks, pa.binary())

    return pa.record_batch(
        {
            "first_row": block_starts,
            "visits": encode_column(visits, np.int64),
            "change": encode_column(deltas, np.float16),
        }
    )


def _average_updates(
    batches: Iterator[pa.RecordBatch], shape: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's total visits and the visit-weighted running mean of its deltas."""
    visits = np.zeros(shape[0], np.int64)
    mean_deltas = np.zeros(shape, np.float32)
    for batch in batches:
        for first_row, encoded_visits, encoded_deltas in zip(*batch.columns):
            rows = slice(first_row.as_py(), first_row.as_py() + _BLOCK_ROWS)
            block_visits = np.frombuffer(encoded_visits.as_py(), np.int64)
            visits[rows] += block_visits
            visit_fraction = (block_visits / np.maximum(visits[rows], 1)).astype(
                np.float32
            )[:, None]
            block_deltas = np.frombuffer(encoded_deltas.as_py(), np.float16).reshape(
                -1, shape[1]
            )
            mean_deltas[rows] += visit_fraction * (block_deltas - mean_deltas[rows])
    return visits, mean_deltas
