"""Joins of layers that are stored in different coordinate systems."""

import math
from itertools import permutations

import pytest
from pyspark.sql.functions import lit, raise_error

from fallreach.functions.geometry import LON_LAT, WEB_MERCATOR
from fallreach.operators.coordinate_systems import CoordinateSystemError, infer_srid
from fallreach.operators.shapes import declared_crs, reproject, set_crs
from fallreach.operators.spatial_join import (
    prepare_right_side,
    distance_join,
    flag_overlap,
    spatial_join,
    transfer_attribute,
)
from fallreach.plans.conflation import extract_region, region_index
from fallreach.plans.exposure import roads_within_reach
from fallreach.plans.overlaps import layer_overlap
from fallreach.queries.layers import cross_system_overlaps
from fallreach.sources.tables import Tables
from tests.support.ellipsoid import chord_distance, to_zone, utm_srid_at
from tests.support.planar import BruteForceIndex, Shape, to_lonlat
from tests.support.rows import assert_rows_close, box, make_df, polygon
from tests.support.town import EMPTY_GEOMETRY, on_map

# The town's UTM zone, the adjacent zone, and a CRS on a different datum, which cannot be reprojected.
OWN_ZONE = utm_srid_at(*to_lonlat(*on_map(0, 0)))
NEXT_ZONE = OWN_ZONE + 1
BRITISH_GRID = 27700

HOUSES = [(1, box(0, 0, 10, 10)), (2, box(20, 0, 30, 10)), (3, box(500, 500, 510, 510))]
SHEDS = [(7, box(5, 5, 22, 8)), (8, box(34, 0, 40, 10))]


def layer(spark, key, rows, srid):
    """Build a layer near the town with no CRS in its schema. SRIDs other than lon/lat or UTM get map units."""

    def project(x, y):
        lonlat = to_lonlat(*on_map(x, y))
        if srid in (OWN_ZONE, NEXT_ZONE):
            return to_zone(srid, *lonlat)
        return lonlat if srid == LON_LAT else on_map(x, y)

    shapes = [(row_id, shape.mapped(project).stored(srid)) for row_id, shape in rows]
    return make_df(
        spark,
        f"{key} int, geom shape",
        [*shapes, (98, None), (99, EMPTY_GEOMETRY | {"srid": 0})],
    )


@pytest.mark.parametrize(
    "systems",
    [(LON_LAT, WEB_MERCATOR), (WEB_MERCATOR, LON_LAT), (BRITISH_GRID, BRITISH_GRID)],
)
def test_join_uses_left_layer_crs(spark, systems):
    houses = layer(spark, "id", HOUSES, systems[0])
    sheds = layer(spark, "shed", SHEDS, systems[1])
    pairs = spatial_join(houses, sheds).select("id", "shed", "other_geom.srid")
    assert_rows_close(pairs.collect(), [(1, 7, systems[0]), (2, 7, systems[0])])
    assert_rows_close(
        spatial_join(houses, sheds, "anti").collect(), houses.filter("id > 2").collect()
    )
    nearby_pairs = distance_join(houses, sheds, 5.0).select("id", "shed", "distance")
    assert_rows_close(nearby_pairs.collect(), [(1, 7, 0), (2, 7, 0), (2, 8, 4)])


@pytest.mark.parametrize(
    "systems", [(OWN_ZONE, WEB_MERCATOR), (LON_LAT, OWN_ZONE), (NEXT_ZONE, OWN_ZONE)]
)
def test_utm_layer_joins_with_other_crs(spark, systems):
    houses = layer(spark, "id", HOUSES, systems[0])
    sheds = layer(spark, "shed", SHEDS, systems[1])
    pairs = spatial_join(houses, sheds).select("id", "shed", "other_geom.srid")
    assert_rows_close(pairs.collect(), [(1, 7, systems[0]), (2, 7, systems[0])])
    gap_metres = chord_distance(to_lonlat(*on_map(30, 10)), to_lonlat(*on_map(34, 10)))
    nearby_pairs = distance_join(houses, sheds, gap_metres + 0.1, srid=OWN_ZONE).select(
        "id", "shed", "distance"
    )
    assert_rows_close(
        nearby_pairs.collect(),
        [(1, 7, 0), (2, 7, 0), (2, 8, gap_metres)],
        1e-3 * gap_metres,
    )


def test_large_polygon_is_subdivided_in_utm(spark):
    vertices = [
        (9000 * math.cos(n / 80) - 8800, 9000 * math.sin(n / 80)) for n in range(500)
    ]
    province = layer(spark, "fid", [(1, polygon(*vertices))], LON_LAT)
    assert prepare_right_side(province, OWN_ZONE).vast_and_rest()[0] is not None
    assert_rows_close(
        layer_overlap(layer(spark, "id", HOUSES, OWN_ZONE), province).collect(),
        [(OWN_ZONE, 2, 2, 3)],
    )


def test_each_geometry_is_reprojected_from_its_own_srid(spark):
    houses = layer(spark, "id", HOUSES, WEB_MERCATOR)
    mixed = layer(spark, "shed", SHEDS, LON_LAT).union(
        layer(spark, "shed", HOUSES[2:], WEB_MERCATOR)
    )
    assert_rows_close(
        spatial_join(mixed, houses, srid=LON_LAT).select("shed", "id").collect(),
        [(7, 1), (7, 2), (3, 3)],
    )
    assert_rows_close(layer_overlap(houses, mixed).collect(), [(WEB_MERCATOR, 3, 3, 2)])
    with pytest.raises(
        CoordinateSystemError,
        match="EPSG:3857 cannot be compared with those in EPSG:4326",
    ):
        spatial_join(mixed, houses)


@pytest.mark.parametrize(
    ("srid", "reason"),
    [(0, "unknown"), (None, "unknown"), (BRITISH_GRID, "cannot be compared")],
)
def test_unknown_or_unsupported_crs_raises(spark, srid, reason):
    supported, other = (
        layer(spark, "id", HOUSES, crs).withColumn("height", lit(1))
        for crs in (WEB_MERCATOR, srid)
    )
    for join in (
        spatial_join,
        flag_overlap,
        distance_join,
        transfer_attribute,
        layer_overlap,
    ):
        for sides in ((supported, other), (other, supported)):
            with pytest.raises(CoordinateSystemError, match=reason):
                join(*sides)


def test_declared_crs_is_preserved_and_validated(spark, tmp_path):
    projected = reproject(layer(spark, "id", HOUSES, LON_LAT), WEB_MERCATOR)
    projected.filter("id > 1").write.parquet(str(tmp_path / "houses"))
    assert declared_crs(spark.read.parquet(str(tmp_path / "houses"))) == WEB_MERCATOR
    assert (
        infer_srid(projected.filter(raise_error("no row is read").isNull()))
        == WEB_MERCATOR
    )
    with pytest.raises(CoordinateSystemError):
        flag_overlap(
            projected,
            projected.union(set_crs(layer(spark, "id", SHEDS, LON_LAT), LON_LAT)),
        )


def test_join_grid_resolution_is_similar_in_degrees_and_map_units(spark):
    points = layer(
        spark, "id", [(n, Shape.line((130 * n, 0))) for n in range(50)], LON_LAT
    )
    for srid in (LON_LAT, WEB_MERCATOR):
        assert (
            prepare_right_side(points.filter("id < 50"), srid)
            .prepare()
            .rows.select("_west")
            .distinct()
            .count()
            == 50
        )


def test_buildings_are_flagged_against_footprints_and_zones_in_degrees(spark, city):
    tables = Tables(spark, str(city.folder))
    boundary_index = BruteForceIndex(city.level(4))
    flagged = flag_overlap(tables.buildings, tables.height_footprints).select(
        "id", "osm"
    )
    assert_rows_close(
        flagged.collect(),
        [(key, bool(matches)) for key, matches in city.footprints_on.items()],
    )
    in_city = spatial_join(
        tables.buildings, tables.zones.filter("admin_level = 4"), "semi"
    ).select("id")
    assert_rows_close(
        in_city.collect(),
        [(row.id,) for row in city.buildings if boundary_index.meeting(row.shape)],
    )
    zone_flags = flag_overlap(tables.zones, tables.buildings, key="fid").select(
        "fid", "osm"
    )
    assert_rows_close(
        zone_flags.collect(),
        [(zone.fid, bool(city.built.meeting(zone.shape))) for zone in city.zones],
    )


@pytest.mark.parametrize("srid", [LON_LAT, OWN_ZONE])
def test_region_extraction_and_exposure_accept_lonlat_or_utm_layers(spark, srid):
    zones = layer(spark, "fid", [(1, box(-50, -50, 25, 50))], WEB_MERCATOR).withColumn(
        "name", lit("Centre")
    )
    houses = layer(spark, "id", HOUSES, srid).withColumn("height", lit(6.0))
    streets = layer(spark, "id", [(5, Shape.line((-9, -4), (15, -4)))], srid)
    in_region = extract_region(houses, zones, "Centre")
    assert_rows_close(in_region.collect(), houses.filter("id <= 2").collect())
    pairs = roads_within_reach(in_region, streets).select(
        "building_id", "road_id", "distance_to_road"
    )
    assert_rows_close(pairs.collect(), [(1, 5, 4)])
    with pytest.raises(CoordinateSystemError):
        region_index(zones, "Centre", WEB_MERCATOR).keep_meeting(houses)


def test_cross_system_overlaps(run, city):
    lonlat_layers = {"admin_zones": city.zones, "height_footprints": city.heights}
    layers = lonlat_layers | {"road_segments": city.roads, "buildings": city.buildings}
    expected = []
    for name, rows in layers.items():
        for row in rows:
            row.degrees = (
                row.stored
                if name in lonlat_layers
                else row.shape and row.shape.mapped(to_lonlat)
            )
    for name, other in permutations(layers, 2):
        srid, field = (
            (LON_LAT, "degrees") if name in lonlat_layers else (WEB_MERCATOR, "shape")
        )
        other_index = BruteForceIndex(layers[other], field)
        hit_counts = [
            len(other_index.meeting(getattr(row, field))) for row in layers[name]
        ]
        expected.append(
            (
                name,
                other,
                srid,
                sum(hit_counts),
                len(hit_counts) - hit_counts.count(0),
                hit_counts.count(0),
            )
        )
    assert_rows_close(run(cross_system_overlaps), expected)
