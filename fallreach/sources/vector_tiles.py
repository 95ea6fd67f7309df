"""Build a vector tile pyramid from layers, using the standard XYZ tiling scheme."""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    expr,
    greatest,
    lit,
    nanvl,
    when,
)

from fallreach.functions import geometry as G
from fallreach.functions.relations import meets
from fallreach.functions.tile_encoding import (
    BUFFER,
    EXTENT,
    encode_features,
    layer_head,
)
from fallreach.functions.trimming import trimmed
from fallreach.operators.shapes import with_column_once
from fallreach.operators.skew import (
    repartition_for_fanout,
    join_lookup,
    with_group_totals,
)
from fallreach.session import checkpoint, checkpoint_observed

WORLD_WIDTH = 2 * math.pi * G.EARTH_RADIUS

# A tile layer that exceeds either limit is split into parts, which are encoded in parallel.
FEATURES_PER_PART = 50_000
VERTICES_PER_PART = 3_000_000

# Values are rounded so that unchanged data produces byte-identical tiles.
VALUE_DECIMALS = 3

_ZOOMS_PER_STEP = 3

# SQL expressions for half the world width and for the width of one tile.
_HALF = f"{WORLD_WIDTH / 2}D"
_WIDTH = f"({WORLD_WIDTH}D / shiftleft(1L, zoom))"

_TILE_KEY_COLUMNS = ["zoom", "tile_x", "tile_y", "layer"]
_SCHEMA = "zoom long, tile_x long, tile_y long, layer string, key string, part long, features long, data binary"


class TileLayer(NamedTuple):
    """EPSG:3857 features with `id` and `geom`, rendered with one numeric attribute over a range of zoom levels."""

    name: str
    rows: DataFrame
    value: str
    min_zoom: int
    max_zoom: int


def _select_features(layer: TileLayer) -> DataFrame:
    return layer.rows.filter(G.has_geometry()).select(
        lit(layer.name).alias("layer"),
        lit(layer.value).alias("key"),
        "id",
        nanvl(
            F.round(col(layer.value).cast("double"), VALUE_DECIMALS), lit(None)
        ).alias("value"),
        "geom",
        G.bounds().alias("box"),
        lit(layer.min_zoom).alias("min_zoom"),
        lit(layer.max_zoom).alias("max_zoom"),
    )


def _in_tiles(features: DataFrame, zooms: str) -> DataFrame:
    """Explode each feature into the subtiles at `zooms` whose buffered bounds intersect its bounding box."""

    def explode_tile_range(axis: str, low: str, high: str) -> Column:
        min_index = f"shiftleft({axis}, zoom - above)"
        max_index = f"shiftleft({axis} + 1, zoom - above) - 1"
        first, last = (
            f"least(greatest(floor(({edge}) / {_WIDTH} + ({buffer_offset}D)), {min_index}), {max_index})"
            for edge, buffer_offset in (
                (low, -BUFFER / EXTENT),
                (high, BUFFER / EXTENT),
            )
        )
        return expr(f"explode(sequence({first}, {last}))")

    return (
        features.withColumn("above", col("zoom"))
        .withColumn("zoom", expr(f"explode({zooms})"))
        .withColumn(
            "tile_x",
            explode_tile_range("tile_x", f"{_HALF} + box.xmin", f"{_HALF} + box.xmax"),
        )
        .withColumn(
            "tile_y",
            explode_tile_range("tile_y", f"{_HALF} - box.ymax", f"{_HALF} - box.ymin"),
        )
        .drop("above")
    )


def _clip_to_tiles(tiled_df: DataFrame) -> DataFrame:
    """Clip features to their buffered tile bounds, dropping those that do not intersect them."""
    west = f"(tile_x * {_WIDTH} - {_HALF})"
    north = f"({_HALF} - tile_y * {_WIDTH})"
    clip_bbox = G.box(
        west,
        f"{north} - {_WIDTH}",
        f"{west} + {_WIDTH}",
        north,
        f"{_WIDTH} * {BUFFER / EXTENT}D",
    )
    clipped_df = with_column_once(
        tiled_df.withColumn("window", clip_bbox), "geom", trimmed("geom", "window")
    )
    return (
        clipped_df.filter(meets("geom", G.rectangle("window")))
        .withColumn("box", G.bounds())
        .drop("window")
    )


def assign_features_to_tiles(layers: Sequence[TileLayer]) -> DataFrame:
    """Return one row per feature and candidate tile, with the geometry needed to render it in that tile.

    At zoom levels where a feature is no wider than a tile, it is assigned unclipped to the few tiles its bounding
    box overlaps. Higher levels are processed a few at a time, keeping only intersecting tiles and clipping each time.
    """
    extent = "greatest(box.xmax - box.xmin, box.ymax - box.ymin, 1e-3D)"
    last_zoom_expr = f"int(greatest(least(log2({WORLD_WIDTH}D / {extent}), max_zoom), 0)) AS last_zoom"
    root_tile = "0 AS zoom", "0L AS tile_x", "0L AS tile_y"
    features = reduce(DataFrame.union, map(_select_features, layers)).selectExpr(
        "*", last_zoom_expr, *root_tile
    )
    metric_exprs = {"unfinished": expr("count_if(last_zoom < max_zoom)")}
    features, metrics = checkpoint_observed(features, **metric_exprs)
    tiled_dfs = [_in_tiles(features, "sequence(least(min_zoom, last_zoom), last_zoom)")]
    while metrics["unfinished"]:
        pending_df = repartition_for_fanout(
            tiled_dfs[-1].filter("zoom = last_zoom AND zoom < max_zoom"),
            *_TILE_KEY_COLUMNS,
            "id",
        )
        pending_df = pending_df.withColumn(
            "last_zoom", expr(f"least(zoom + {_ZOOMS_PER_STEP}, max_zoom)")
        )
        clipped_df, metrics = checkpoint_observed(
            _clip_to_tiles(_in_tiles(pending_df, "sequence(zoom + 1, last_zoom)")),
            **metric_exprs,
        )
        tiled_dfs.append(clipped_df)
    return (
        reduce(DataFrame.unionByName, tiled_dfs)
        .filter("zoom >= min_zoom")
        .select(*_TILE_KEY_COLUMNS, "key", "id", "value", "geom")
    )


def _to_pixel_coordinates(tiled_df: DataFrame) -> DataFrame:
    x = f"(({_HALF} + v.x) / width - tile_x) * {EXTENT}"
    y = f"(({_HALF} - v.y) / width - tile_y) * {EXTENT}"
    return (
        tiled_df.withColumn("width", expr(_WIDTH))
        .withColumn("geom", G.map_vertices("geom", x, y))
        .drop("width")
    )


def _encode_part(features: pa.Table) -> pa.Table:
    (tile,) = (
        features.select([*_TILE_KEY_COLUMNS, "key", "part"]).slice(0, 1).to_pylist()
    )
    data, feature_count = encode_features(
        features.sort_by("id"), features["first_value"][0].as_py() or 0
    )
    return pa.Table.from_pylist([tile | {"features": feature_count, "data": data}])


def _assign_parts(
    tiled_df: DataFrame, features_per_part: int, vertices_per_part: int
) -> DataFrame:
    """Hash each feature to a `part`. For split tile layers, add the part's value table offset as `first_value`."""
    load_factor = greatest(
        count("*") / features_per_part, F.sum(G.vertex_count()) / vertices_per_part
    )
    part_counts = tiled_df.groupBy(_TILE_KEY_COLUMNS).agg(
        ceil(load_factor).alias("parts")
    )
    salted_df = join_lookup(
        tiled_df, part_counts.filter("parts > 1"), _TILE_KEY_COLUMNS, "left"
    )
    salted_df = salted_df.withColumn(
        "part", expr("pmod(xxhash64(id), coalesce(parts, 1))")
    )
    value_counts = (
        salted_df.filter("parts > 1")
        .groupBy(*_TILE_KEY_COLUMNS, "part")
        .agg(expr("count(DISTINCT value) AS own"))
    )
    offset = F.sum("own").over(
        Window.partitionBy(_TILE_KEY_COLUMNS).orderBy("part")
    ) - col("own")
    return join_lookup(
        salted_df,
        value_counts.select(*_TILE_KEY_COLUMNS, "part", offset.alias("first_value")),
        [*_TILE_KEY_COLUMNS, "part"],
        "left",
    )


def vector_tiles(
    layers: Sequence[TileLayer],
    features_per_part: int = FEATURES_PER_PART,
    vertices_per_part: int = VERTICES_PER_PART,
) -> DataFrame:
    """Return one row per tile, layer and part, with its feature count (`features`) and encoded `data`.

    To build a tile file, concatenate its rows' `data` ordered by layer and part. Each part is a byte
    range of a single encoded layer. Geometries smaller than a pixel are omitted at that zoom level.
    """
    pixel_df = _to_pixel_coordinates(
        _assign_parts(
            assign_features_to_tiles(layers), features_per_part, vertices_per_part
        )
    )
    encoded_df = checkpoint(
        pixel_df.groupBy(*_TILE_KEY_COLUMNS, "part").applyInArrow(_encode_part, _SCHEMA)
    )
    layer_aggs = (
        "min(part) AS first_part",
        "sum(features) AS drawn",
        "sum(octet_length(data)) AS body_bytes",
    )
    data_with_header = when(
        expr("part = first_part"),
        concat(layer_head("layer", "key", "body_bytes"), "data"),
    )
    parts_df = with_group_totals(
        encoded_df, _TILE_KEY_COLUMNS, *map(expr, layer_aggs)
    ).filter("drawn > 0")
    return parts_df.select(
        *_TILE_KEY_COLUMNS,
        "part",
        "features",
        coalesce(data_with_header, "data").alias("data"),
    )
