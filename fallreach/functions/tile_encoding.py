"""Encode shapes as one layer of a vector map tile (the MVT format, version 2)."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

from fallreach.functions.batches import Edges, Shapes, numbers, mark_run_starts
from fallreach.functions.binary import fixed_width, from_sizes, gathered, joined

# Tile width and the buffer around the tile, both in integer tile coordinates.
EXTENT, BUFFER = 4096, 64

# Vertices encoded per chunk. Encoding uses about 40 times the memory of the coordinates themselves.
VERTICES_PER_STEP = 1 << 14

# Constants from the MVT specification: command IDs, geometry types and protobuf field numbers.
_MOVE_TO, _LINE_TO, _CLOSE_PATH = 1, 2, 7
_LINESTRING, _POLYGON = 2, 3
_TILE_LAYER = 3
_LAYER_NAME = 1
_LAYER_FEATURE = 2
_LAYER_KEY = 3
_LAYER_VALUE = 4
_LAYER_EXTENT = 5
_LAYER_VERSION = 15
_FEATURE_ID = 1
_FEATURE_TAGS = 2
_FEATURE_TYPE = 3
_FEATURE_GEOMETRY = 4
_VALUE_DOUBLE = 3


def _encode_varints(values) -> pa.Array:
    shifted = np.asarray(values).astype(np.uint64)[:, None] >> np.arange(
        0, 64, 7, np.uint64
    )
    sizes = np.maximum((shifted > 0).sum(1), 1)
    varint_bytes = (shifted & 127).astype(np.uint8) | (shifted > 127).astype(
        np.uint8
    ) << 7
    return from_sizes(varint_bytes[np.arange(10) < sizes[:, None]], sizes)


def _encode_varint_field(field: int, values) -> pa.Array:
    return joined(bytes([field << 3]), _encode_varints(values))


def _encode_bytes_field(field: int, content: pa.Array) -> pa.Array:
    return joined(
        bytes([field << 3 | 2]),
        _encode_varints(numbers(pc.binary_length(content))),
        content,
    )


def _clamp_to_tile(edges: Edges) -> Edges:
    """Split edges at the buffered tile bounds, clamp outside coordinates to those bounds, and round.

    Clamping does not affect geometry inside the tile, and the buffer boundary is never visible.
    """
    dx, dy = edges.x2 - edges.x1, edges.y2 - edges.y1
    bounds = (-BUFFER, EXTENT + BUFFER)
    with np.errstate(divide="ignore", invalid="ignore"):
        crossings = [
            (bound - start) / delta
            for start, delta in ((edges.x1, dx), (edges.y1, dy))
            for bound in bounds
        ]
    fraction = np.sort(
        np.nan_to_num(np.stack([0 * dx, *crossings, 0 * dx + 1], 1)).clip(0, 1)
    )
    x, y = (
        np.rint(
            np.where(
                fraction < 1, start[:, None] + delta[:, None] * fraction, end[:, None]
            )
        ).clip(*bounds)
        for start, delta, end in ((edges.x1, dx, edges.x2), (edges.y1, dy, edges.y2))
    )
    endpoints = (
        values.ravel().astype(np.int64)
        for values in (x[:, :-1], y[:, :-1], x[:, 1:], y[:, 1:])
    )
    segments = Edges(np.repeat(edges.row, 5), np.repeat(edges.ring, 5), *endpoints)
    return segments.take((segments.x1 != segments.x2) | (segments.y1 != segments.y2))


def _normalize_winding(shapes: Shapes, edges: Edges) -> Edges:
    """Drop rings collapsed by rounding, then orient shells to positive area and holes to negative area."""
    area = np.bincount(
        edges.ring, edges.x1 * edges.y2 - edges.x2 * edges.y1, len(shapes.ring_row)
    )
    has_shell = np.isin(
        shapes.ring_member, shapes.ring_member[shapes.ring_is_shell & (area != 0)]
    )
    edges = edges.take(((area != 0) & has_shell)[edges.ring])
    flip = ((area > 0) != shapes.ring_is_shell)[edges.ring]
    endpoints = np.where(flip, [edges.x2, edges.y2, edges.x1, edges.y1], edges[2:])
    order = np.lexsort((np.arange(len(flip)) * np.where(flip, -1, 1), edges.ring))
    return Edges(edges.row, edges.ring, *endpoints).take(order)


def _encode_geometry(shapes: Shapes, is_polygon: bool) -> pa.Array:
    """Encode each shape as MVT geometry commands; empty if the shape collapses at this scale."""
    edges = _clamp_to_tile(shapes.edges())
    edges = _normalize_winding(shapes, edges) if is_polygon else edges
    starts_ring = mark_run_starts(edges.ring)
    closes_ring = np.roll(starts_ring, -1) & is_polygon
    cursor_x, cursor_y = (
        np.where(
            mark_run_starts(edges.row), 0, np.roll(np.where(closes_ring, start, end), 1)
        )
        for start, end in ((edges.x1, edges.x2), (edges.y1, edges.y2))
    )
    deltas = np.array(
        [
            edges.x1 - cursor_x,
            edges.y1 - cursor_y,
            edges.x2 - edges.x1,
            edges.y2 - edges.y1,
        ]
    )
    deltas = deltas << 1 ^ deltas >> 63
    line_count = np.bincount(edges.ring)[edges.ring] - is_polygon
    commands = [
        1 << 3 | _MOVE_TO,
        *deltas[:2],
        line_count << 3 | _LINE_TO,
        *deltas[2:],
        1 << 3 | _CLOSE_PATH,
    ]
    emit_mask = np.stack([starts_ring] * 4 + [~closes_ring] * 2 + [closes_ring], 1)
    commands = np.stack(np.broadcast_arrays(*commands), 1)[emit_mask]
    return gathered(
        _encode_varints(commands), edges.row[np.nonzero(emit_mask)[0]], shapes.size
    )


def _encode_geometry_in_chunks(geom: pa.StructArray) -> tuple[pa.Array, bool]:
    """Run `_encode_geometry` in chunks, returning the encoded shapes and whether they are polygons."""
    shapes = Shapes(geom)
    is_polygon = bool(shapes.is_polygon().any())
    cumulative_vertices = np.cumsum(np.bincount(shapes.row, minlength=shapes.size))
    chunks = pairwise(
        [
            *np.flatnonzero(mark_run_starts(cumulative_vertices // VERTICES_PER_STEP)),
            shapes.size,
        ]
    )
    return (
        pa.concat_arrays(
            [
                _encode_geometry(Shapes(geom[start:stop]), is_polygon)
                for start, stop in chunks
            ]
        ),
        is_polygon,
    )


def encode_features(features: pa.Table, value_offset: int) -> tuple[bytes, int]:
    """Encode rows of `id`, `value` and `geom` in tile coordinates; return the bytes and non-empty feature count.

    The bytes are a fragment of a layer body. They end with the fragment's distinct values, indexed from
    `value_offset`, so fragments of a layer can be encoded independently and concatenated.
    """
    geometries, is_polygon = _encode_geometry_in_chunks(
        features["geom"].combine_chunks()
    )
    values = features["value"].combine_chunks().dictionary_encode()
    tags = joined(
        b"\0", _encode_varints(numbers(values.indices.fill_null(0)) + value_offset)
    )
    encoded = joined(
        _encode_varint_field(_FEATURE_ID, features["id"].to_numpy()),
        _encode_bytes_field(_FEATURE_TAGS, pc.if_else(values.is_valid(), tags, b"")),
        _encode_varint_field(
            _FEATURE_TYPE,
            np.full(len(features), _POLYGON if is_polygon else _LINESTRING),
        ),
        _encode_bytes_field(_FEATURE_GEOMETRY, geometries),
    ).filter(numbers(pc.binary_length(geometries)) > 0)
    doubles = fixed_width(numbers(values.dictionary).astype("<f8"))
    value_table = _encode_bytes_field(
        _LAYER_VALUE, joined(bytes([_VALUE_DOUBLE << 3 | 1]), doubles)
    )
    return b"".join(
        pa.concat_arrays(
            [_encode_bytes_field(_LAYER_FEATURE, encoded), value_table]
        ).to_pylist()
    ), len(encoded)


@arrow_udf(BinaryType())
def layer_head(name: pa.Array, key: pa.Array, body_bytes: pa.Array) -> pa.Array:
    """Encode the header of a layer whose values belong to the property `key`. Layers concatenate into a tile."""
    fields = joined(
        _encode_varint_field(_LAYER_VERSION, np.full(len(name), 2)),
        _encode_bytes_field(_LAYER_NAME, name.cast(pa.binary())),
        _encode_bytes_field(_LAYER_KEY, key.cast(pa.binary())),
        _encode_varint_field(_LAYER_EXTENT, np.full(len(name), EXTENT)),
    )
    size = numbers(pc.binary_length(fields)) + numbers(body_bytes)
    return joined(bytes([_TILE_LAYER << 3 | 2]), _encode_varints(size), fields)
