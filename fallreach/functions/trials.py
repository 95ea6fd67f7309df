"""Bitsets of Monte Carlo trials, stored as arrays of 64-bit words with one bit per trial."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr, lit, xxhash64

TRIAL_BITSET_TYPE = "array<bigint>"
WORD_BITS = 64

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def _draw_uniform(keys: np.ndarray, draw_indices: np.ndarray) -> np.ndarray:
    """Return the uniform [0, 1) samples at `draw_indices` in the random sequence seeded by each key."""
    state = keys[:, None] + (draw_indices + 1) * _GAMMA
    state = (state ^ state >> 30) * _FIRST_MIX
    state = (state ^ state >> 27) * _SECOND_MIX
    return ((state ^ state >> 31) >> 11) / 2.0**53


def to_bitsets(words: np.ndarray) -> pa.Array:
    """Convert a matrix of words to a column with one bitset per row."""
    offsets = np.arange(len(words) + 1, dtype=np.int32) * words.shape[1]
    return pa.ListArray.from_arrays(offsets, words.ravel())


@dataclass(frozen=True)
class Trials:
    """A set of `count` independent trials generated from `seed`. `count` must be a multiple of 64.

    By Hoeffding's bound, a probability estimated from 2,048 trials is off by 0.05 less than once in
    10,000 estimates, and by 0.1 less than once in 10^17.
    """

    count: int = 2048
    seed: int = 0

    def __post_init__(self):
        if self.count <= 0 or self.count % WORD_BITS:
            raise ValueError(
                f"the number of trials must be a positive multiple of {WORD_BITS}, not {self.count}"
            )

    @property
    def words(self) -> int:
        return self.count // WORD_BITS

    def _by_word(self, template: str) -> Column:
        return expr(
            f"array({', '.join(template.format(word) for word in range(self.words))})"
        )

    def all_if(self, condition: str) -> Column:
        """Return a full bitset where the SQL condition is true, and an empty one otherwise."""
        return expr(f"array_repeat(if({condition}, -1L, 0L), {self.words})")

    def drawn(self, key: str, probability: float) -> Column:
        """Sample a bitset of Bernoulli trials with the given probability. Rows with the same `key` share outcomes."""
        if not 0 <= probability <= 1:
            raise ValueError(f"a chance lies between 0 and 1, unlike {probability}")
        indices = np.arange(self.count, dtype=np.uint64).reshape(self.words, WORD_BITS)

        def draw(hashes: pa.Array) -> pa.Array:
            keys = hashes.to_numpy().view(np.uint64)
            return to_bitsets(
                np.hstack(
                    [
                        np.packbits(_draw_uniform(keys, word) < probability, 1)
                        for word in indices
                    ]
                ).view("<i8")
            )

        return arrow_udf(draw, TRIAL_BITSET_TYPE)(xxhash64(lit(self.seed), key))

    def union(self, bitset_col: str, over: str = "") -> Column:
        """Aggregate bitsets with bitwise OR, within each group or `over` a SQL window."""
        return self._by_word(
            f"bit_or({bitset_col}[{{}}])" + (f" OVER ({over})" if over else "")
        )

    def share(self, bitset_col: str) -> Column:
        """Return the fraction of trials that are set in a bitset."""
        return expr(
            f"aggregate({bitset_col}, 0, (total, word) -> total + bit_count(word)) / {self.count}"
        )

    def matrix(self, bitsets: pa.ChunkedArray) -> np.ndarray:
        """Convert a column of bitsets to a matrix of words, treating null as the empty set."""
        bitsets, words = bitsets.combine_chunks(), np.zeros(
            (len(bitsets), self.words), np.int64
        )
        words[bitsets.is_valid().to_numpy(zero_copy_only=False)] = (
            bitsets.flatten().to_numpy().reshape(-1, self.words)
        )
        return words
