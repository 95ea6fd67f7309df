"""Queries for hexagon grids, heat maps and clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fallreach.functions import geometry as G
from fallreach.functions.well_known import to_wkt
from fallreach.operators.shapes import with_struct_fields
from fallreach.plans import hexagons, surfaces
from fallreach.plans.exposure import Exposure
from fallreach.sources.layers import create_scratch_layer
from fallreach.sources.tables import Tables


def _unobstructed_points(spark: SparkSession, folder: str) -> DataFrame:
    return Exposure.of(Tables(spark, folder)).unobstructed


def hex_exposure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the exposure of unobstructed road points by H3 cell and store it with the cell boundaries.

    One row per resolution 10 cell (about 130 metres across) that contains a point; `west` to `north` give
    its bounding box. A uniform grid reveals patterns that neighbourhoods of varying size obscure.
    """
    target = create_scratch_layer(spark, "hexagons")
    hexagons.append_hexagons(_unobstructed_points(spark, folder), target)
    bounds = ("xmin AS west", "ymin AS south", "xmax AS east", "ymax AS north")
    return with_struct_fields(target.read(), G.bounds()).selectExpr(
        "hex", "id", "point_count", "sum_height_width", *bounds
    )


def hex_resolution_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll the exposure hexagons up to coarser H3 resolutions.

    One row per ancestor cell at resolutions 6 to 9, for zoomed-out maps. `peak` is the maximum exposure
    among its resolution 10 cells, which a sum alone would hide.
    """
    return hexagons.resolution_rollup(
        hexagons.hex_totals(_unobstructed_points(spark, folder))
    )


def place_hex_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Count places per H3 cell worldwide.

    One row per resolution 10 cell, with its record count, distinct id count and centre. A very high count
    often indicates a source's default coordinate.
    """
    return hexagons.place_hex_cells(Tables(spark, folder).places)


def world_place_hexagons(
    spark: SparkSession, folder: str, resolution: int = 2
) -> DataFrame:
    """Store worldwide place record counts as H3 polygons that render correctly on a planar map.

    One row per non-empty cell, with its boundary. A cell that crosses the antimeridian is split into two
    `members` so that it does not render as a band across the map.
    """
    cells = hexagons.place_hexagons(Tables(spark, folder).places, resolution)
    return (
        create_scratch_layer(spark, "place-hexagons")
        .replace(cells)
        .select(
            "hex",
            "row_count",
            expr("size(geom.coords) AS members"),
            G.area().alias("square_degrees"),
            to_wkt().alias("wkt"),
        )
    )


def zone_hex_population(spark: SparkSession, folder: str) -> DataFrame:
    """Distribute each neighbourhood's population evenly across the H3 cells that cover it.

    One row per neighbourhood and cell whose centre it contains. Join on `hex` to compare population with
    exposure.
    """
    return hexagons.zone_hex_population(Tables(spark, folder).zones)


def planar_hex_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Sum exposure on a planar hexagon grid and smooth it over adjacent cells.

    One row per hexagon (`q`, `r`) that contains a point or is adjacent to one that does. Hexagons have
    sides of 100 map units. Smoothing preserves the total.
    """
    return surfaces.planar_hex_exposure(_unobstructed_points(spark, folder))


def exposure_heat_map(spark: SparkSession, folder: str) -> DataFrame:
    """Build a smoothed exposure surface on a square grid from the road points.

    One row per 50-unit cell that contains a point or is adjacent to one that does. `heat` is the
    Gaussian-weighted exposure around its centre.
    """
    return surfaces.heat_map(_unobstructed_points(spark, folder))


def exposure_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Find dense clusters of highly exposed road points.

    One row per unobstructed point with a height-to-setback ratio of at least 3. Each is labelled `core`,
    `border` or `noise`. Clusters indicate road sections that are likely to be blocked.
    """
    return surfaces.exposure_clusters(_unobstructed_points(spark, folder))
