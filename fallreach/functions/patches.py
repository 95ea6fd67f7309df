"""Split large polygons into patches: small polygons that match the original around one grid cell.

A run of vertices entirely outside one side of a window can be replaced by a single edge without
changing anything inside the window. No vertex is moved or added, so testing against a patch gives
a result that is bit-for-bit identical to testing against the full polygon.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from fallreach.functions.batches import (
    PATCH,
    Shapes,
    counting,
    nest,
    record,
    mark_run_starts,
)
from fallreach.functions.geometry import GEOMETRY
from fallreach.functions.grid import LEVEL_BITS, SPAN_BITS

# A patch with more vertices than this is subdivided, unless it is already at the finest grid level.
PATCH_VERTICES = 64


class _Rings(NamedTuple):
    """Vertices of open rings, each labelled with its patch ID and ring ID."""

    patch: np.ndarray
    ring: np.ndarray
    x: np.ndarray
    y: np.ndarray

    def take(self, index: np.ndarray) -> "_Rings":
        return _Rings(*(field[index] for field in self))

    def extents(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each ring's start index and vertex count."""
        first = np.flatnonzero(mark_run_starts(self.ring) | mark_run_starts(self.patch))
        return first, np.diff(first, append=len(self.ring))

    def shortcut(self, outside: np.ndarray) -> "_Rings":
        """Drop each `outside` vertex whose two neighbours are also `outside`."""
        first, sizes = self.extents()
        last = first + sizes - 1
        prev_outside = np.roll(outside, 1)
        next_outside = np.roll(outside, -1)
        prev_outside[first], next_outside[last] = outside[last], outside[first]
        return self.take(np.flatnonzero(~(prev_outside & outside & next_outside)))

    def of_patches(self, mask: np.ndarray) -> "_Rings":
        """Keep the patches selected by `mask` and renumber them from 0."""
        selected = self.take(mask[self.patch])
        return selected._replace(patch=(np.cumsum(mask) - 1)[selected.patch])

    def geometries(self, srid: np.ndarray) -> pa.StructArray:
        first, sizes = self.extents()
        ring, position = counting(sizes + 1)
        closed_indices = first[ring] + position % sizes[ring]
        rings = nest(
            record(x=self.x[closed_indices], y=self.y[closed_indices]), ring, len(first)
        )
        members = nest(rings, self.patch[first], len(srid))
        coords = nest(members, np.arange(len(srid)), len(srid))
        return record(kind=np.full(len(srid), PATCH, np.int8), srid=srid, coords=coords)


def _orient_rings(shapes: Shapes) -> _Rings:
    edges = shapes.edges()
    rings = _Rings(edges.row, edges.ring, edges.x1, edges.y1)
    direction = shapes.ring_signs(edges)[edges.ring]
    return rings.take(np.lexsort((np.arange(len(direction)) * direction, edges.ring)))


def _cut(polygons: pa.StructArray, cell_size: float, margin: float) -> pa.ListArray:
    """Subdivide all polygons in a batch into quadrants, top down, collecting finished patches at each level."""
    shapes = Shapes(polygons)
    padded_bounds = np.nan_to_num(shapes.boxes()) - np.array(
        [[margin], [margin], [0], [0]]
    )
    west, south, east, north = np.floor(padded_bounds / cell_size).astype(np.int64)
    shift = np.ceil(np.log2(np.maximum(east - west, north - south) + 1)).astype(
        np.int64
    )
    max_shift = LEVEL_BITS * -(np.minimum(SPAN_BITS - shift, 0) // LEVEL_BITS)
    shape_id = np.arange(shapes.size)
    column = west >> shift
    row = south >> shift
    rings, tolerance = _orient_rings(shapes), cell_size / 1024
    finished_shape_ids, finished_patches = [], []
    while len(shape_id):
        count = len(shape_id)
        shape_id = np.tile(shape_id, 4)
        shift = np.tile(shift, 4)
        column = np.concatenate([column, column + 1, column, column + 1])
        row = np.concatenate([row, row, row + 1, row + 1])
        patch = np.concatenate(
            [rings.patch + quadrant * count for quadrant in range(4)]
        )
        rings = _Rings(patch, *(np.tile(field, 4) for field in rings[1:]))
        width = cell_size * 2.0**shift
        rings = rings.shortcut(rings.x < (column * width - tolerance)[rings.patch])
        rings = rings.shortcut(
            rings.x > ((column + 1) * width + margin + tolerance)[rings.patch]
        )
        rings = rings.shortcut(rings.y < (row * width - tolerance)[rings.patch])
        rings = rings.shortcut(
            rings.y > ((row + 1) * width + margin + tolerance)[rings.patch]
        )

        sizes = np.bincount(rings.patch, minlength=len(shape_id))
        is_valid_level = (shift % LEVEL_BITS == 0) & (shift <= max_shift[shape_id])
        done = (sizes > 0) & is_valid_level & ((sizes <= PATCH_VERTICES) | (shift == 0))
        geometries = rings.of_patches(done).geometries(shapes.srid[shape_id[done]])
        finished_shape_ids.append(shape_id[done])
        finished_patches.append(
            record(shift=shift[done], i=column[done], j=row[done], patch=geometries)
        )

        pending = (sizes > 0) & ~done
        rings = rings.of_patches(pending)
        shape_id = shape_id[pending]
        shift = shift[pending] - 1
        column = column[pending] * 2
        row = row[pending] * 2
    shape_id = np.concatenate(finished_shape_ids)
    order = np.argsort(shape_id, kind="stable")
    return nest(
        pa.concat_arrays(finished_patches).take(order), shape_id[order], shapes.size
    )


def split_into_patches(geom: str, cell_size: float, margin: float = 0.0) -> Column:
    """Split a polygon into an array of `(shift, i, j, patch)` over non-overlapping grid cells.

    Each patch matches the polygon within its cell and up to `margin` east and north of it.
    """

    @arrow_udf(f"array<struct<shift:bigint,i:bigint,j:bigint,patch:{GEOMETRY}>>")
    def cut_into_patches(polygons: pa.Array) -> pa.Array:
        return _cut(polygons, cell_size, margin)

    return cut_into_patches(geom)
