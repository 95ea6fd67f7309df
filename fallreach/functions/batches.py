"""Flatten Arrow batches of geometries into NumPy arrays for vectorized processing."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fallreach.functions.geometry import POLYGON

# Geometry kind for a polygon that represents a larger one around a single grid cell. Its rings are
# already oriented with the interior on the left, and their order does not identify shells or holes.
PATCH = 4

# Index pairs per chunk. Bounds task memory and keeps the arrays in the CPU cache.
PAIRS_PER_CHUNK = 1 << 15

# The equivalent limit for pairs of whole rows, measured by the number of values they contain.
VALUES_PER_CHUNK = 1 << 18


def numbers(values: pa.Array) -> np.ndarray:
    """Convert a numeric Arrow array to NumPy, mapping null to NaN."""
    return values.to_numpy(zero_copy_only=False)


def counting(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each item's group index and its offset within that group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        group_idx,
        np.arange(len(group_idx)) - (np.cumsum(counts) - counts)[group_idx],
    )


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first item in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def nest(items: pa.Array, parent_idx: np.ndarray, num_parents: int) -> pa.ListArray:
    """Group items into one list per parent. Items must be sorted by `parent_idx`."""
    offsets = np.concatenate(
        [[0], np.cumsum(np.bincount(parent_idx, minlength=num_parents))]
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), items)


def record(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length arrays, mapping NaN to null."""
    arrays = [pa.array(field, from_pandas=True) for field in fields.values()]
    return pa.StructArray.from_arrays(arrays, list(fields))


def iter_range_pairs(
    range_starts: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of pairs (i, j), where j covers `counts[i]` indices starting at `range_starts[i]`."""
    chunk_starts = np.flatnonzero(mark_run_starts(np.cumsum(counts) // PAIRS_PER_CHUNK))
    for start, stop in zip(chunk_starts, [*chunk_starts[1:], len(range_starts)]):
        i, offset = counting(counts[start:stop])
        i += start
        yield i, range_starts[i] + offset


def iter_same_row_pairs(
    a_row: np.ndarray, b_row: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of index pairs (i, j) where `a_row[i] == b_row[j]`. `b_row` must be sorted."""
    if len(a_row) and len(b_row):
        row_counts = np.bincount(b_row, minlength=a_row.max() + 1)
        yield from iter_range_pairs(
            (np.cumsum(row_counts) - row_counts)[a_row], row_counts[a_row]
        )


class Edges(NamedTuple):
    """Line segments, each with its batch row and ring index."""

    row: np.ndarray
    ring: np.ndarray
    x1: np.ndarray
    y1: np.ndarray
    x2: np.ndarray
    y2: np.ndarray

    def take(self, indices: np.ndarray) -> "Edges":
        return Edges(*(field[indices] for field in self))

    def boxes(self) -> tuple[np.ndarray, ...]:
        return (
            np.minimum(self.x1, self.x2),
            np.minimum(self.y1, self.y2),
            np.maximum(self.x1, self.x2),
            np.maximum(self.y1, self.y2),
        )

    def lengths(self) -> np.ndarray:
        return np.sqrt((self.x2 - self.x1) ** 2 + (self.y2 - self.y1) ** 2)

    def side(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return each point's orientation: positive if left of its edge, negative if right, 0 if collinear."""
        return (self.x2 - self.x1) * (y - self.y1) - (self.y2 - self.y1) * (x - self.x1)

    def eastward(self) -> "Edges":
        """Normalize edge direction so that each edge starts at its smaller endpoint, ordered by x, then y."""
        flip = (self.x1 > self.x2) | ((self.x1 == self.x2) & (self.y1 > self.y2))
        x1 = np.where(flip, self.x2, self.x1)
        x2 = np.where(flip, self.x1, self.x2)
        y1 = np.where(flip, self.y2, self.y1)
        y2 = np.where(flip, self.y1, self.y2)
        return Edges(self.row, self.ring, x1, y1, x2, y2)


def _unnest(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    sizes = numbers(lists.value_lengths().fill_null(0))
    return lists.flatten(), np.repeat(np.arange(len(lists)), sizes)


def value_counts(column: pa.Array) -> np.ndarray:
    """Count the scalar values in each row of a column. Eight bytes of string or binary data count as one value."""
    if pa.types.is_struct(column.type):
        return sum(map(value_counts, column.flatten()), np.zeros(len(column)))
    if pa.types.is_list(column.type):
        items, parent_idx = _unnest(column)
        return np.bincount(parent_idx, value_counts(items), len(column))
    if column.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return numbers(pc.binary_length(column).fill_null(0)) / 8
    return np.ones(len(column))


def rechunk_by_size(
    chunks: Iterable[np.ndarray], sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Rechunk (2, n) arrays of index pairs so that each chunk's `sizes` sum to about `VALUES_PER_CHUNK`."""
    remainder = np.zeros((2, 0), int)
    for chunk in chunks:
        pairs = np.hstack([remainder, chunk])
        chunk_starts = np.flatnonzero(
            mark_run_starts(
                np.cumsum(sizes[pairs].sum(0)).astype(int) // VALUES_PER_CHUNK
            )
        )
        *full_chunks, remainder = np.hsplit(pairs, chunk_starts[1:])
        yield from full_chunks
    if remainder.size:
        yield remainder


class Shapes:
    """A batch of geometries as flat vertex arrays `x` and `y`, with each vertex's `ring` and batch `row`."""

    def __init__(self, geom: pa.StructArray):
        kind, srid, coords = geom.flatten()
        members, self.member_row = _unnest(coords)
        rings, self.ring_member = _unnest(members)
        points, self.ring = _unnest(rings)
        self.size = len(geom)
        self.kind = numbers(kind.fill_null(0))
        self.srid = numbers(srid.fill_null(0))
        self.ring_row = self.member_row[self.ring_member]
        self.ring_is_shell = mark_run_starts(self.ring_member)
        self.row = self.ring_row[self.ring]
        self.x, self.y = (numbers(axis) for axis in points.flatten())
        self.starts_ring = mark_run_starts(self.ring)

    def edges(self) -> Edges:
        """Return all edges in stored order. A single-vertex ring produces a zero-length edge."""
        ends_ring = np.roll(self.starts_ring, -1)
        start = np.flatnonzero(~ends_ring | self.starts_ring)
        end = start + ~ends_ring[start]
        return Edges(
            self.row[start],
            self.ring[start],
            self.x[start],
            self.y[start],
            self.x[end],
            self.y[end],
        )

    def is_polygon(self) -> np.ndarray:
        return self.kind >= POLYGON

    def boxes(self) -> np.ndarray:
        """Return bounding boxes as a (4, n) array of xmin, ymin, xmax, ymax; NaN for null or empty geometries."""
        boxes = np.full((4, self.size), np.nan)
        row_starts = np.flatnonzero(mark_run_starts(self.row))
        boxes[:, self.row[row_starts]] = [
            ufunc.reduceat(axis, row_starts)
            for ufunc in (np.minimum, np.maximum)
            for axis in (self.x, self.y)
        ]
        return boxes

    def ring_origins(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first vertex of each ring."""
        origins = np.zeros((2, len(self.ring_row)))
        origins[:, self.ring[self.starts_ring]] = (
            self.x[self.starts_ring],
            self.y[self.starts_ring],
        )
        return origins[0], origins[1]

    def fan(self, edges: Edges) -> tuple[Edges, np.ndarray]:
        """Return the edges relative to their ring's first vertex, and twice the signed area of each fan triangle."""
        x, y = (axis[edges.ring] for axis in self.ring_origins())
        local_edges = Edges(
            edges.row,
            edges.ring,
            edges.x1 - x,
            edges.y1 - y,
            edges.x2 - x,
            edges.y2 - y,
        )
        return (
            local_edges,
            local_edges.x1 * local_edges.y2 - local_edges.x2 * local_edges.y1,
        )

    def ring_signs(self, edges: Edges) -> np.ndarray:
        """Return +1 for each ring with the polygon's interior on its left, otherwise -1."""
        is_ccw = np.bincount(edges.ring, self.fan(edges)[1], len(self.ring_row)) >= 0
        interior_on_left = (is_ccw == self.ring_is_shell) | (
            self.kind[self.ring_row] == PATCH
        )
        return np.where(interior_on_left, 1.0, -1.0)


def unpack_shape_pair(a: pa.StructArray, b: pa.StructArray) -> tuple[Shapes, Shapes]:
    """Unpack two geometry columns for row-wise comparison, raising if their known SRIDs differ."""
    left, right = Shapes(a), Shapes(b)
    if np.any((left.srid != right.srid) & (left.srid > 0) & (right.srid > 0)):
        raise ValueError("cannot compare shapes in different coordinate systems")
    return left, right
