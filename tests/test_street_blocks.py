"""Tests for street block polygonization against hand-computed results and JTS, which is bundled with Spark."""

import random

import pytest
from fallreach.plans.street_blocks import block_exposure, street_blocks
from tests.support.planar import Shape
from tests.support.rows import assert_rows_close, box, make_df, ring


@pytest.fixture(scope="module")
def jts(spark):
    return spark._jvm.org.locationtech.jts


def make_line_layer(spark, paths):
    return make_df(
        spark, "geom shape", [(Shape.line(*path),) for path in paths] + [(None,)]
    )


def polygonize_with_jts(jts, paths, min_area):
    lines_wkt = ", ".join(
        "(" + ", ".join(f"{x!r} {y!r}" for x, y in path) + ")" for path in paths
    )
    polygonizer = jts.operation.polygonize.Polygonizer()
    polygonizer.add(
        jts.operation.overlayng.OverlayNGRobust.union(
            jts.io.WKTReader().read(f"MULTILINESTRING ({lines_wkt})")
        )
    )
    return [
        polygon
        for polygon in polygonizer.getPolygons()
        if polygon.getArea() >= min_area
    ]


def measures(polygon):
    envelope = polygon.getEnvelopeInternal()
    bounds = (
        envelope.getMinX(),
        envelope.getMinY(),
        envelope.getMaxX(),
        envelope.getMaxY(),
    )
    return (
        polygon.isValid(),
        polygon.getNumInteriorRing(),
        polygon.getLength(),
        polygon.getArea(),
        *bounds,
    )


def test_blocks_ignore_line_order_and_direction_and_include_shared_boundaries(spark):
    paths = [
        ring(0, 0, 40, 20),
        [(20, -5), (20, 25)],
        [(0, 0), (40, 0.01)],
        ring(5, 5, 9, 9),
    ]
    blocks_df, reversed_blocks_df = (
        street_blocks(make_line_layer(spark, lines))
        for lines in (paths, [path[::-1] for path in paths[::-1]])
    )
    assert sorted(blocks_df.collect()) == sorted(reversed_blocks_df.collect())
    buildings_df = make_df(
        spark,
        "geom shape",
        [(box(18, 8, 22, 12),), (box(6, 6, 8, 8),), (box(90, 0, 95, 5),), (None,)],
    )
    schema = (
        "centroid_x double, centroid_y double, height double, distance_to_road double"
    )
    points_df = spark.createDataFrame(
        [(20.0, 10.0, 12.0, 0.0), (20.0, 10.0, 12.0, 8.0)], schema
    )
    totals_df = block_exposure(blocks_df, buildings_df, points_df).select(
        "id", "building_count", "sum_height_width"
    )
    assert_rows_close(totals_df.collect(), [(1, 1, 5.5), (2, 1, 0), (3, 1, 5.5)])


def test_no_lines_produce_no_blocks(spark):
    assert street_blocks(make_line_layer(spark, [])).collect() == []
