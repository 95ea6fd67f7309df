"""Simplify the parts of shapes that lie outside a window, without moving or adding any vertex."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

from fallreach.functions.batches import Shapes, nest, numbers, record, mark_run_starts
from fallreach.functions.geometry import COORDS


def _trim(geom: pa.Array, window: pa.Array) -> pa.Array:
    shapes, (west, south, east, north) = Shapes(geom), map(numbers, window.flatten())
    x = shapes.x
    y = shapes.y
    row = shapes.row
    vertex_ids = np.arange(len(shapes.x))
    for outside_mask in (x < west[row], x > east[row], y < south[row], y > north[row]):
        outside = outside_mask[vertex_ids]
        ring = shapes.ring[vertex_ids]
        is_endpoint = mark_run_starts(ring) | np.roll(mark_run_starts(ring), -1)
        keep = is_endpoint | ~(np.roll(outside, 1) & outside & np.roll(outside, -1))
        vertex_ids = vertex_ids[keep & np.isin(ring, ring[~outside])]
    member = shapes.ring_member[shapes.ring[vertex_ids]]
    vertex_ids = vertex_ids[
        np.isin(member, member[shapes.ring_is_shell[shapes.ring[vertex_ids]]])
    ]
    rings, ring = np.unique(shapes.ring[vertex_ids], return_inverse=True)
    members, member = np.unique(shapes.ring_member[rings], return_inverse=True)
    paths = nest(record(x=x[vertex_ids], y=y[vertex_ids]), ring, len(rings))
    return nest(
        nest(paths, member, len(members)), shapes.member_row[members], shapes.size
    )


def trimmed(geom: str, window: str) -> Column:
    """Return a simplified line or polygon that matches `geom` within the bounding box `window`.

    A run of vertices outside one side of the box is replaced by a single edge. Rings entirely outside
    one side are dropped.
    """
    return col(geom).withField("coords", arrow_udf(_trim, COORDS)(geom, window))
