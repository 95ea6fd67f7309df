"""Blocks enclosed by streets: the units in which a city is inspected, evacuated and rebuilt."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fallreach.functions import geometry as G
from fallreach.functions.values import round_for_comparison
from fallreach.operators.faces import polygonize
from fallreach.operators.ids import assign_ids
from fallreach.operators.shapes import centroids, with_area
from fallreach.operators.spatial_join import update_from
from fallreach.operators.zone_join import ZoneIndex
from fallreach.plans.exposure import exposure_ratio

# Smaller polygons are slivers between lines that were meant to coincide.
MIN_BLOCK_AREA = 1.0


def street_blocks(streets: DataFrame, min_area: float = MIN_BLOCK_AREA) -> DataFrame:
    """Polygonize streets into an EPSG:3857 block layer with `area` and an `id` assigned from west to east."""
    polygons = with_area(polygonize(streets)).filter(
        round_for_comparison("area") >= min_area
    )
    return assign_ids(polygons, order_by=[G.first_vertex(), "area"]).select(
        "id", "area", "geom"
    )


def block_exposure(
    blocks: DataFrame, buildings: DataFrame, points: DataFrame
) -> DataFrame:
    """Add each block's `building_count`, and `sum_height_width` over the road `points` of those buildings.

    A building belongs to every block that contains its centroid, including on the boundary.
    """
    point_ratios = exposure_ratio(points).selectExpr(
        "centroid_x AS x", "centroid_y AS y", "0 AS buildings", "ratio"
    )
    contributions = point_ratios.union(
        centroids(buildings).selectExpr("x", "y", "1 AS buildings", "0D AS ratio")
    )
    totals = (
        ZoneIndex(blocks.select("id", "geom"))
        .locate(contributions)
        .groupBy("id")
        .agg(
            expr("sum(buildings) AS building_count"),
            expr("sum(ratio) AS sum_height_width"),
        )
    )
    return update_from(blocks, totals, "id", reset=True).fillna(0, totals.columns[1:])
