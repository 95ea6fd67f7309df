"""A minimal perfect hash function over 128-bit keys, using about 3.3 bits per key (Limasset et al., 2017).

Keys are hashed into a bit array. Keys with no collision set their bit, and colliding keys are rehashed
into a smaller array at the next level. A key's slot is its rank: the number of set bits before its own.
"""

from typing import NamedTuple

import numpy as np

from fallreach.llm.arrays import offsets, splitmix64

_BITS_PER_KEY = 2


def _hash_positions(
    high: np.ndarray, low: np.ndarray, level: int, size: int
) -> np.ndarray:
    return (
        splitmix64(splitmix64(high + np.uint64(level)) ^ low) % np.uint64(size)
    ).astype(np.int64)


class PerfectHash(NamedTuple):
    """A minimal perfect hash, stored as the concatenated bit arrays of all levels and each level's size in bits."""

    words: np.ndarray
    levels: np.ndarray

    @classmethod
    def of(cls, high: np.ndarray, low: np.ndarray) -> "PerfectHash":
        """Build a hash that maps n distinct keys, given as high and low uint64 halves, to slots 0 to n - 1."""
        levels = []
        while len(high):
            size = 64 * -(-_BITS_PER_KEY * len(high) // 64)
            positions = _hash_positions(high, low, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            has_collision = ~levels[-1][positions]
            if has_collision.all() and len(np.unique([high, low], axis=1).T) < len(
                high
            ):
                raise ValueError("the keys of a perfect hash must be distinct")
            high = high[has_collision]
            low = low[has_collision]
        bits = np.concatenate([np.zeros(0, bool), *levels])
        return cls(
            np.packbits(bits, bitorder="little").view("<u8"),
            np.array(list(map(len, levels)), "<i8"),
        )

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. An unknown key returns -1 or another key's slot."""
        word_ranks = offsets(np.bitwise_count(self.words))
        key_slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        for level, (start, size) in enumerate(zip(offsets(self.levels), self.levels)):
            word, bit = np.divmod(
                start + _hash_positions(high[pending], low[pending], level, size), 64
            )
            shifted_words = self.words[word] >> bit.astype(np.uint64)
            is_set = shifted_words & 1 == 1
            key_slots[pending[is_set]] = (
                word_ranks[word + 1] - np.bitwise_count(shifted_words)
            )[is_set]
            pending = pending[~is_set]
        return key_slots
