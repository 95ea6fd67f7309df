"""Measure how much of a line or polygon is covered by a set of buffered shapes."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

from fallreach.functions import geometry as G
from fallreach.functions.relations import common_area
from fallreach.functions.spans import spans_within, merge_spans_by_piece
from fallreach.operators.box_join import BoxJoinSide, box_join
from fallreach.operators.shapes import distinct_geometries, with_struct_fields
from fallreach.operators.squares import intersecting_squares
from fallreach.session import checkpoint

# Lines are measured in straight pieces of at most this length.
MAX_PIECE_LENGTH = 128.0

# Maximum distance between transects, regardless of polygon size. Thin polygons use tighter spacing,
# down to MIN_TRANSECT_SPACING, and every polygon gets at least MIN_TRANSECT_ROWS rows regardless.
TRANSECT_SPACING = 5.0
MIN_TRANSECT_SPACING = 1 / 16
MIN_TRANSECT_ROWS = 64

# Transect slope, in rows per piece.
_TRANSECT_RISE = 3
_INVERSE_GOLDEN_RATIO = (5**0.5 - 1) / 2


def subdivide_edges(edges: DataFrame) -> DataFrame:
    """Split edges `x1`, `y1`, `x2`, `y2` into equal pieces no longer than MAX_PIECE_LENGTH."""
    num_pieces = ceil(G.point_distance("x1", "y1", "x2", "y2") / MAX_PIECE_LENGTH)
    exploded = edges.withColumn("_n", num_pieces).selectExpr(
        "*", "explode(sequence(1, _n)) AS _k"
    )
    endpoints = {
        f"{axis}{end}": expr(f"{axis}1 + ({axis}2 - {axis}1) * (_k + {end - 2}) / _n")
        for axis in "xy"
        for end in (1, 2)
    }
    return exploded.withColumns(endpoints).drop("_n", "_k")


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, start, stop = merge_spans_by_piece(
            batch["_piece"].to_numpy(), batch["_line"], batch["geom"], batch["radius"]
        )
        piece_rows = batch.drop_columns(["_line", "geom", "radius"]).take(row_indices)
        yield piece_rows.append_column("start", pa.array(start)).append_column(
            "stop", pa.array(stop)
        )


def prepare_buffered_shapes(shapes: DataFrame) -> BoxJoinSide:
    """Build a join side of polygons that each cover their interior and everything within their `radius`."""
    return BoxJoinSide(
        distinct_geometries(shapes, expr("max(radius) AS radius")).drop("copies"),
        G.bounds(margin="radius"),
    )


def covered_lengths(pieces: DataFrame, shapes: BoxJoinSide) -> DataFrame:
    """Return the `covered` length and non-coordinate columns of each straight piece that a shape overlaps.

    Pieces have endpoints `x1`, `y1`, `x2`, `y2`, and `shapes` comes from `prepare_buffered_shapes`.
    Overlapping coverage is counted once. A piece may produce several rows; sum them for its total.
    Spans are merged per batch before the shuffle, so a piece covered by many shapes shuffles few rows.
    """
    columns = [name for name in pieces.columns if name not in ("x1", "y1", "x2", "y2")]
    pieces_with_id = pieces.withColumn("_piece", monotonically_increasing_id())
    piece_box = G.box(
        "least(x1, x2)", "least(y1, y2)", "greatest(x1, x2)", "greatest(y1, y2)"
    )
    pairs = box_join(BoxJoinSide(pieces_with_id, piece_box), shapes)
    pairs = pairs.select(
        *columns,
        "_piece",
        G.segment("x1", "y1", "x2", "y2").alias("_line"),
        "geom",
        "radius",
    )
    spans = pairs.mapInArrow(
        _merge_spans,
        pairs.selectExpr(*columns, "_piece", "radius start", "radius stop").schema,
    )
    preceding_spans = (
        Window.partitionBy("_piece")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    added_length = col("stop") - greatest("start", F.max("stop").over(preceding_spans))
    return spans.select(*columns, added_length.alias("covered")).filter("covered > 0")


def _build_transects(squares: DataFrame, key: str) -> DataFrame:
    """Build transects across a polygon's part of each square, each with the `width` of the strip it represents.

    Transects are slightly sloped, and each column of squares is offset by a different golden-ratio fraction of
    the spacing. This avoids aliasing, such as a row of houses falling between two transects along a whole street.
    """
    side_length = f"{MAX_PIECE_LENGTH}D"
    first_row = f"floor((greatest(j * {side_length}, box.ymin) - box.ymin) / spacing) - {_TRANSECT_RISE}"
    last_row = f"floor((least((j + 1) * {side_length}, box.ymax) - box.ymin) / spacing)"
    transects = (
        squares.selectExpr("*", f"explode(sequence({first_row}, {last_row})) AS row")
        .selectExpr(
            "*",
            f"i * {side_length} AS x",
            f"box.ymin + (row + pmod(0.5D + i * {_INVERSE_GOLDEN_RATIO}D, 1)) * spacing AS y",
            f"{side_length} AS dx",
            f"{_TRANSECT_RISE} * spacing AS dy",
        )
        .withColumn("geom", G.segment("x", "y", "x + dx", "y + dy"))
    )
    clipped = transects.select(
        "*", inline(spans_within("geom", "zone_geom", lit(0.0)))
    ).selectExpr(
        "*",
        f"greatest(start / hypot(dx, dy), (j * {side_length} - y) / dy) AS share1",
        f"least(stop / hypot(dx, dy), ((j + 1) * {side_length} - y) / dy) AS share2",
    )
    endpoints = (
        f"{axis} + d{axis} * share{end} AS {axis}{end}"
        for end in (1, 2)
        for axis in "xy"
    )
    return clipped.filter("share1 < share2").selectExpr(
        key, "spacing * dx / hypot(dx, dy) AS width", *endpoints
    )


def covered_areas(polygons: DataFrame, key: str, shapes: BoxJoinSide) -> DataFrame:
    """Estimate the `covered_area`, by `key`, of each polygon near any of the `shapes` from `prepare_buffered_shapes`.

    Coverage is computed exactly along transects. These are generated only in grid squares within range of a
    shape, whose area is known exactly, so empty regions cost nothing and add no error.
    """
    part_geom = G.shape(G.POLYGON, G.WEB_MERCATOR, "array(rings)").alias("geom")
    measures = struct(
        G.area().alias("area"), G.length().alias("border"), G.bounds().alias("box")
    )
    parts = with_struct_fields(
        polygons.selectExpr(key, "explode(geom.coords) AS rings").select(
            key, part_geom
        ),
        measures,
    )
    width_based_spacing = f"greatest(area / border / 16, {MIN_TRANSECT_SPACING}D)"
    spacing = f"least({TRANSECT_SPACING}D, {width_based_spacing}, (box.ymax - box.ymin) / {MIN_TRANSECT_ROWS}) AS spacing"
    parts_with_spacing = checkpoint(
        parts.filter("area > 0").selectExpr(key, "box", spacing, "geom")
    )
    squares = intersecting_squares(parts_with_spacing, MAX_PIECE_LENGTH, near=shapes)
    transects = checkpoint(_build_transects(squares, key))
    spans = covered_lengths(transects, shapes)
    covered_area = spans.selectExpr(
        key, "covered * width AS covered", "0D AS crossed", "0D AS ground"
    )
    sampled_area = transects.selectExpr(
        key, "0D", "hypot(x2 - x1, y2 - y1) * width", "0D"
    )
    exact_area = squares.select(
        key, lit(0.0), lit(0.0), common_area("geom", "zone_geom")
    )
    estimate = expr(
        "try_divide(sum(covered), sum(crossed)) * sum(ground) AS covered_area"
    )
    return covered_area.union(sampled_area).union(exact_area).groupBy(key).agg(estimate)
