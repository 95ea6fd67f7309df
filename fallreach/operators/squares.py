"""Cover polygons with grid squares, at a cost that scales with their geometry rather than their bounding box."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fallreach.functions import geometry as G
from fallreach.operators.box_join import BoxJoinSide, box_join
from fallreach.operators.shapes import with_struct_fields
from fallreach.operators.skew import repartition_for_fanout
from fallreach.operators.zone_join import ZoneIndex
from fallreach.session import checkpoint, checkpoint_observed

# Each refinement step splits a square into this many columns and rows.
_SPLIT_FACTOR = 16


def _explode_square_ranges(ranges: DataFrame) -> DataFrame:
    columns = ranges.selectExpr("south", "north", "explode(sequence(west, east)) AS i")
    return columns.selectExpr("i", "explode(sequence(south, north)) AS j")


def _with_square_geometry(squares: DataFrame, width: float, srid: int) -> DataFrame:
    offsets = ((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))
    ring = ", ".join(
        f"struct((i + {dx}) * {width}D AS x, (j + {dy}) * {width}D AS y)"
        for dx, dy in offsets
    )
    return squares.withColumn(
        "geom", G.shape(G.POLYGON, srid, f"array(array(array({ring})))")
    )


def intersecting_squares(
    polygons: DataFrame,
    width: float,
    srid: int = G.WEB_MERCATOR,
    near: BoxJoinSide | None = None,
) -> DataFrame:
    """Join polygons in `srid` to the grid squares of size `width` that they intersect, as in `ZoneIndex.join`.

    Each square has a column index `i`, a row index `j` and a `geom`. If `near` is given, it must also intersect
    one of that side's bounding boxes. The search starts with coarse squares and subdivides only those that match.
    """
    part_geom = G.shape(G.POLYGON, srid, "array(rings)").alias("geom")
    parts = polygons.selectExpr("explode(geom.coords) AS rings").select(part_geom)
    level = expr(
        f"int(log({_SPLIT_FACTOR}, greatest(xmax - xmin, ymax - ymin, {width}D) / {width}D)) AS level"
    )
    boxes = with_struct_fields(parts, G.bounds()).select(*G.BOX_FIELDS, level)
    (boxes, stats), index, child_ranges = (
        checkpoint_observed(boxes, top=F.max("level")),
        ZoneIndex(polygons, srid),
        None,
    )
    for level in range(stats["top"] or 0, -1, -1):
        size, sides = width * _SPLIT_FACTOR**level, ("west", "south", "east", "north")
        ranges = boxes.filter(f"level = {level}").selectExpr(
            *(f"floor({side} / {size}D)" for side in G.BOX_FIELDS)
        )
        ranges = ranges if child_ranges is None else ranges.union(child_ranges)
        squares = _with_square_geometry(
            repartition_for_fanout(
                _explode_square_ranges(ranges.toDF(*sides)), "i", "j"
            ).distinct(),
            size,
            srid,
        )
        if near is not None:
            nearby = box_join(
                BoxJoinSide(
                    squares.select("i", "j", G.bounds().alias("box")),
                    "box",
                    near.cell_size,
                ),
                near,
            )
            squares = _with_square_geometry(
                repartition_for_fanout(nearby.select("i", "j").distinct(), "j", "i"),
                size,
                srid,
            )
        matches = checkpoint(index.join(squares))
        child_bounds = (
            f"{axis} * {_SPLIT_FACTOR} + {offset}"
            for offset in (0, _SPLIT_FACTOR - 1)
            for axis in "ij"
        )
        child_ranges = matches.select("i", "j").distinct().selectExpr(*child_bounds)
    return matches
