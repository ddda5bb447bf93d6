"""The two softmaxes of the model, evaluated and trained on batches of tokens inside a task."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

MINIBATCH_SIZE = 2048

# A row's step shrinks with the root of its visits, counted from this many.
_HEAD_START = 64
# However often a row occurs in a minibatch, it moves by at most this many mean gradients.
_MAX_MEAN_STEP = 2.0
_MAX_LOGIT = 60.0


@dataclass(frozen=True)
class Architecture:
    """``width`` classes of ``width`` units each, up to ``endings`` of them for rare words.

    Each of ``contexts`` is a feature template that lists how far back its tokens lie: ``(1, 2)``
    is a trigram, and ``(2,)`` skips a word. A template hashes into ``rows_per_context`` rows of
    weights, best a prime number.
    """

    width: int = 32
    endings: int = 256
    contexts: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    rows_per_context: int = 40_009
    learning_rate: float = 1.0

    def __post_init__(self):
        if not 0 < self.endings < self.width**2:
            raise ValueError("the classes must have room for endings and for words")


@dataclass(frozen=True)
class Network:
    """Row 0 of ``bias`` is the log prior of the classes, and row ``1 + c`` that of the units in
    class ``c``. ``visits`` counts the examples from which each row of ``weights`` has learnt.
    """

    architecture: Architecture
    bias: np.ndarray
    weights: np.ndarray
    visits: np.ndarray

    @classmethod
    def untrained(cls, architecture: Architecture, unit_mass: np.ndarray) -> "Network":
        """A network that predicts each unit by its share of the mass, whatever came before."""
        grid = unit_mass.reshape(architecture.width, architecture.width)
        masses = np.maximum(np.vstack([grid.sum(axis=1), grid]), 1e-20)
        bias = np.log(masses / masses.sum(axis=1, keepdims=True)).astype(np.float32)
        rows = len(architecture.contexts) * architecture.rows_per_context
        weights = np.zeros((rows, architecture.width), np.float32)
        return cls(architecture, bias, weights, np.zeros(rows, np.int64))

    def copy(self) -> "Network":
        """A copy to train."""
        # Unpickled arrays have dtype objects of their own, for which np.add.at is far slower.
        weights = self.weights.view(np.float32).copy()
        visits = self.visits.view(np.int64).copy()
        return replace(self, weights=weights, visits=visits)

    def log10_probabilities(
        self, units: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """For each unit, at the given position in its text, given the units before it there."""
        total = np.zeros(len(units))
        for part, rows, softmax, targets in self._minibatches(units, positions):
            logits = self._logits(rows, softmax)
            total[part] += logits[np.arange(len(targets)), targets]
            total[part] -= np.log(np.einsum("ij->i", np.exp(logits, out=logits)))
        return total / np.log(10)

    def learn(self, units: np.ndarray, positions: np.ndarray) -> None:
        """Take a stochastic gradient step on the log likelihood of each minibatch, in place.

        The gradient is the right outcome minus the expected one. An outcome drawn from the model
        estimates the latter without bias, so each example changes only two weights per feature.
        """
        width = self.architecture.width
        flat_weights = self.weights.reshape(-1)
        running_sum = np.triu(np.ones((width, width), np.float32))
        rng = np.random.default_rng(self.visits.sum())
        for _, rows, softmax, targets in self._minibatches(units, positions):
            cumulative = np.exp(self._logits(rows, softmax)) @ running_sum
            levels = cumulative[:, -1:] * rng.random((len(targets), 1), np.float32)
            drawn = (cumulative > levels).argmax(axis=1)
            steps = self._visit(rows).ravel()
            np.add.at(flat_weights, (rows * width + targets).ravel(), steps)
            np.subtract.at(flat_weights, (rows * width + drawn).ravel(), steps)

    def _visit(self, rows: np.ndarray) -> np.ndarray:
        """Count a visit to each of the rows, and give the step for it."""
        before = self.visits[rows]
        np.add.at(self.visits, rows.ravel(), 1)
        after = self.visits[rows]
        decayed = self.architecture.learning_rate / np.sqrt(after + _HEAD_START)
        return np.minimum(decayed, _MAX_MEAN_STEP / (after - before)).astype(np.float32)

    def _logits(self, rows: np.ndarray, softmax: np.ndarray) -> np.ndarray:
        logits = self.bias.take(softmax, axis=0)
        for feature in rows:
            logits += self.weights.take(feature, axis=0)
        return np.minimum(logits, _MAX_LOGIT, out=logits)

    def _minibatches(self, units: np.ndarray, positions: np.ndarray) -> Iterator[tuple]:
        """For each slice of tokens and each of its two choices: the slice, the weight rows of
        every template, the softmax that decides, and the right outcome."""
        width = self.architecture.width
        size = self.architecture.rows_per_context
        templates = self.architecture.contexts
        hashes = np.array([self._hash(units, positions, lags) for lags in templates])
        regions = size * np.arange(len(hashes))[:, None]
        classes, members = np.divmod(units, width)
        for softmax, targets in (
            (np.zeros_like(units), classes),
            (1 + classes, members),
        ):
            rows = hashes + softmax
            rows[rows >= size] %= size
            rows += regions
            for start in range(0, len(units), MINIBATCH_SIZE):
                part = slice(start, start + MINIBATCH_SIZE)
                yield part, rows[:, part], softmax[part], targets[part]

    def _hash(
        self, units: np.ndarray, positions: np.ndarray, lags: tuple[int, ...]
    ) -> np.ndarray:
        """The first of the consecutive rows, one per softmax, that belong to each context."""
        width = self.architecture.width
        size = self.architecture.rows_per_context
        before_text = width**2
        context = np.zeros(len(units), np.int64)
        for lag in lags:
            earlier = np.where(positions >= lag, np.roll(units, lag), before_text)
            context = context * (before_text + 1) + earlier
        return context * (width + 1) % size
