"""Represent full texts as sets of 64-bit word shingle hashes, with MinHash signatures and exact overlap counts."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fallreach.llm.arrays import (
    Words,
    chunks,
    offsets,
    run_ids,
    concat_ranges,
    run_sums,
    splitmix64,
    iter_text_slices,
    to_numpy,
)

SHINGLE_WORDS = 5

# Maximum number of matrix cells or enumerated pairs held in memory per chunk when counting overlaps.
_CELLS_PER_STEP = 1 << 19

# Approximate cost of enumerating one pair of sets, measured in matrix product cells.
_CELLS_PER_PAIR = 500


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the count per text."""
    words = Words.of(pc.utf8_split_whitespace(pc.utf8_lower(texts)))
    vocab_bytes = to_numpy(words.vocabulary.cast(pa.large_binary()))
    padded_lengths = np.maximum(words.counts, shingle_size)
    starts = offsets(padded_lengths)[:-1]
    counts = padded_lengths - shingle_size + 1
    word_hashes = np.zeros(padded_lengths.sum(), np.uint64)
    word_hashes[concat_ranges(starts, words.counts)] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64
    )[words.codes]
    rolling_hashes = np.zeros(len(word_hashes) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * np.uint64(0x9E3779B97F4A7C15)
            + word_hashes[shift : shift + len(rolling_hashes)]
        )
    hashes = splitmix64(rolling_hashes[concat_ranges(starts, counts)])
    bounds = offsets(counts)
    for start, end in pairwise(bounds):
        hashes[start:end].sort()
    is_first = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    is_first[bounds[:-1]] = True
    return hashes[is_first], run_sums(is_first, counts)


class _InvertedIndex(NamedTuple):
    """Maps each shingle to its posting list, a contiguous slice of `sets` with the ids of the sets containing it."""

    sets: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def of(self, shingle_ids: np.ndarray) -> np.ndarray:
        return self.sets[
            concat_ranges(self.starts[shingle_ids], self.counts[shingle_ids])
        ]

    def matrix(self, shingle_ids: np.ndarray, num_sets: int) -> np.ndarray:
        incidence = np.zeros((num_sets, len(shingle_ids)), np.float32)
        incidence[self.of(shingle_ids), run_ids(self.counts[shingle_ids])] = 1
        return incidence


class ShingleSets:
    """The set of distinct shingles (word n-grams of length `shingle_size`) for each text in a batch.

    Texts are lowercased and split on whitespace. A text with too few words, or none, yields a single shingle.
    """

    def __init__(self, hashes: np.ndarray, sizes: np.ndarray):
        self.hashes = hashes
        self.sizes = sizes
        self._bounds = offsets(sizes)

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int = SHINGLE_WORDS) -> "ShingleSets":
        parts = [
            _hash_shingles(texts[rows], shingle_size)
            for rows in iter_text_slices(texts)
        ]
        return cls(*map(np.concatenate, zip(*parts)))

    def __getitem__(self, rows: slice) -> "ShingleSets":
        return ShingleSets(
            self.hashes[self._bounds[rows.start] : self._bounds[rows.stop]],
            self.sizes[rows],
        )

    def least(self) -> np.ndarray:
        """Return each set's minimum hash. Two sets share it with probability equal to their Jaccard similarity."""
        return self.hashes[self._bounds[:-1]]

    def digests(self) -> Iterator[bytes]:
        """Yield a 16-byte digest per set. Equal sets have equal digests."""
        return (
            xxhash.xxh3_128_digest(self.hashes[start:end])
            for start, end in pairwise(self._bounds)
        )

    def signatures(self, num_hashes: int) -> np.ndarray:
        """Return one row of `num_hashes` MinHash values per set, each truncated to its low 16 bits."""
        values = self.hashes.astype(np.uint32)
        min_hashes = np.empty((len(self.sizes), num_hashes), "<u2")
        permuted = np.empty_like(values)
        for column, multiplier in enumerate(
            splitmix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        ):
            min_hashes[:, column] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), self._bounds[:-1]
            )
        return min_hashes

    def _inverted(self) -> tuple[np.ndarray, _InvertedIndex]:
        order = np.argsort(self.hashes)
        shingles, counts = np.unique(self.hashes, return_counts=True)
        return shingles, _InvertedIndex(
            run_ids(self.sizes)[order], offsets(counts), counts
        )

    def overlaps(self, other: "ShingleSets") -> np.ndarray:
        """Return the matrix of intersection sizes between these sets and those in `other`.

        Shingles shared by many pairs are counted by matrix multiplication, and the rest by enumerating pairs.
        """
        (left_shingles, left_index), (right_shingles, right_index) = (
            self._inverted(),
            other._inverted(),
        )
        _, left_ids, right_ids = np.intersect1d(
            left_shingles, right_shingles, assume_unique=True, return_indices=True
        )
        overlap_counts = np.zeros((len(self.sizes), len(other.sizes)), np.int32)
        pair_counts = left_index.counts[left_ids] * right_index.counts[right_ids]
        is_frequent = pair_counts * _CELLS_PER_PAIR >= overlap_counts.size
        for chunk in chunks(
            np.full(is_frequent.sum(), max(overlap_counts.shape)), _CELLS_PER_STEP
        ):
            left_matrix = left_index.matrix(
                left_ids[is_frequent][chunk], len(self.sizes)
            )
            right_matrix = right_index.matrix(
                right_ids[is_frequent][chunk], len(other.sizes)
            )
            overlap_counts += (left_matrix @ right_matrix.T).astype(np.int32)
        left_ids = left_ids[~is_frequent]
        right_ids = right_ids[~is_frequent]
        for chunk in chunks(pair_counts[~is_frequent], _CELLS_PER_STEP):
            probe_ids = np.repeat(right_ids[chunk], left_index.counts[left_ids[chunk]])
            cells = np.repeat(
                left_index.of(left_ids[chunk]), right_index.counts[probe_ids]
            ) * len(overlap_counts.T) + right_index.of(probe_ids)
            np.add.at(overlap_counts.reshape(-1), cells, np.int32(1))
        return overlap_counts
