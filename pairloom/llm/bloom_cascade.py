"""A cascade of Bloom filters: exact set membership as a column expression.

The first level holds the member keys. The second holds the first level's false positives, the
third holds the member keys that are false positives of the second, and so on until a level has
no false positives. A key is a member if it passes an odd number of levels. The result is exact
only for the member keys and the universe that the cascade was built over.

The size is a few bytes per member key and grows only logarithmically with the universe size.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    explode,
    expr,
    forall,
    lit,
    pmod,
    sequence,
    shiftright,
    split,
    transform,
    xxhash64,
)

from pairloom.llm.common.scratch import scratch_tables

# Lower than the size-optimal rate, since each extra level costs a few Spark jobs.
MAX_ERROR_RATE = 1 / 64


@dataclass(frozen=True)
class BloomFilter:
    """One level of a cascade. ``words`` stores its bit array as 64-bit words."""

    seed: int
    probes: int
    words: list[int]

    @classmethod
    def build(
        cls, keys: DataFrame, n_keys: int, error_rate: float, seed: int
    ) -> "BloomFilter":
        """Build a filter for ``n_keys`` keys on the cluster and collect its words to the driver."""
        n_words = math.ceil(-n_keys * math.log(error_rate) / math.log(2) ** 2 / 64)
        bloom = cls(seed, max(1, round(-math.log2(error_rate))), [0] * n_words)
        bit_indices = transform(
            bloom._probe_numbers(), lambda probe: bloom._bit(col("key"), probe)
        )
        nonzero_words = (
            keys.select(explode(bit_indices).alias("bit"))
            .groupBy(shiftright("bit", 6))
            .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")))
        )
        for index, word in nonzero_words.collect():
            bloom.words[index] = word
        return bloom

    def may_contain(self, key: Column) -> Column:
        # A single string literal needs only one JVM call and is constant-folded into an array.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<bigint>")

        def is_set(probe: Column) -> Column:
            bit = self._bit(key, probe)
            return bit_get(words[shiftright(bit, 6)], (bit % 64).cast("int")) == 1

        return forall(self._probe_numbers(), is_set)

    def _probe_numbers(self) -> Column:
        return sequence(lit(1), lit(self.probes))

    def _bit(self, key: Column, probe: Column) -> Column:
        return pmod(xxhash64(lit(self.seed), probe, key), lit(64 * len(self.words)))


@dataclass(frozen=True)
class BloomCascade:
    """A Bloom filter cascade. An empty member set has no levels."""

    levels: list[BloomFilter]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, universe_size: int
    ) -> "BloomCascade":
        """Build a cascade from two DataFrames with a non-null ``key`` column.

        The universe is scanned once, and only keys that pass the first level are shuffled.
        ``universe_size`` may be an estimate: it sets the first level's error rate so that there
        are about as many false positives as member keys.
        """
        levels: list[BloomFilter] = []
        with scratch_tables(members.sparkSession, "bloom-levels") as store:
            included, excluded = store(
                members.select("key").distinct()
            ), universe.select("key")
            while n_keys := included.count():
                error_rate = min(MAX_ERROR_RATE, n_keys / max(universe_size, 1))
                levels.append(
                    BloomFilter.build(included, n_keys, error_rate, seed=len(levels))
                )
                false_positives = excluded.filter(levels[-1].may_contain(col("key")))
                if len(levels) == 1:
                    false_positives = false_positives.distinct().join(
                        included, "key", "left_anti"
                    )
                included, excluded, universe_size = (
                    store(false_positives),
                    included,
                    n_keys,
                )
        return cls(levels)

    def contains(self, key: Column) -> Column:
        """Return whether a key from the universe is a member."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.may_contain(key) & ~is_member
        return is_member
