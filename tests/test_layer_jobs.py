"""Test storage, data quality and export jobs using reference implementations and round trips."""

import math
from collections import Counter

from fallreach.queries import layers as jobs
from tests.support.city import road_filter_reason, is_valid_height
from tests.support.formats import read_wkt, write_wkb
from tests.support.planar import EARTH_RADIUS, Shape, gap, to_lonlat
from tests.support.rows import assert_rows_close


def map_layers(city):
    """Return the name, rows, key column and correct SRID of each map layer."""
    return [
        ("admin_zones", city.zones, "fid", 4326),
        ("road_segments", city.roads, "id", 3857),
        ("buildings", city.buildings, "id", 3857),
        ("height_footprints", city.heights, "ogc_fid", 4326),
    ]


def test_standardize_layers(run, city):
    expected = [
        (
            (
                name,
                getattr(row, key_col),
                row.geom["srid"] != srid,
                len(row.shape.points),
                *row.shape.box,
            )
            if row.shape
            else (name, getattr(row, key_col), False, 0, None, None, None, None)
        )
        for name, rows, key_col, srid in map_layers(city)
        for row in rows
    ]
    assert_rows_close(run(jobs.standardize_layers), expected)


def test_layer_write_modes(run, city):
    row_count = len(city.buildings)
    vertex_count = sum(len(building.shape.points) for building in city.built.rows)
    expected = [
        (1, "create", "written", row_count, row_count, vertex_count),
        (2, "create", "refused", row_count, row_count, vertex_count),
        (3, "create_if_absent", "skipped", row_count, row_count, vertex_count),
        (4, "append", "written", 2 * row_count, row_count, 2 * vertex_count),
        (5, "replace", "written", row_count, row_count, vertex_count),
    ]
    assert_rows_close(run(jobs.layer_write_modes), expected)


def test_catalog_city_tables(run, city):
    tables = {name: rows for name, rows, *_ in map_layers(city)}
    tables |= {
        "city_roads": city.cut.roads,
        "city_buildings": city.cut.buildings,
        "city_heights": city.cut.heights,
    }
    expected = []
    for name, rows in tables.items():
        points = [point for row in rows if row.stored for point in row.stored.points]
        extent = (
            agg_func((p[axis] for p in points), default=None)
            for agg_func in (min, max)
            for axis in (0, 1)
        )
        expected.append(
            (
                name,
                len(rows),
                sum(bool(row.stored) for row in rows),
                len(points),
                *extent,
            )
        )
    assert_rows_close(run(jobs.catalog_city_tables), expected, tolerance=0)


def test_layer_counts(run, city):
    assert dict(run(jobs.layer_counts)) == {
        "places_read": len(city.records),
        "places_loaded": len(city.clean_records),
        "buildings": len(city.buildings),
        "eligible_roads": sum(
            road_filter_reason(road).startswith("kept") for road in city.roads
        ),
        "road_points": len(city.points),
        "blocked_lines": len(city.blocked),
        "unobstructed_points": len(city.clear),
    }


def test_layer_quality_report(run, city):
    expected = []
    for name, rows, _, _ in map_layers(city):
        shapes = [row.stored for row in rows if row.stored]
        issue_counts = {
            "no_geometry": len(rows) - len(shapes),
            "zero_size": sum(
                (shape.area if shape.is_polygon else shape.length) == 0
                for shape in shapes
            ),
            "repeated_vertex": sum(
                any(a == b for a, b in shape.edges) for shape in shapes
            ),
            "srid_unset": sum(not row.geom["srid"] for row in rows if row.stored),
            "copied_geometry": len(shapes)
            - len({repr(shape.members) for shape in shapes}),
        }
        if hasattr(rows[0], "height"):
            issue_counts["height_null"] = sum(row.height is None for row in rows)
            issue_counts["height_invalid"] = (
                sum(not is_valid_height(row.height) for row in rows)
                - issue_counts["height_null"]
            )
        expected += [
            (name, issue, count, len(rows)) for issue, count in issue_counts.items()
        ]
    assert_rows_close(run(jobs.layer_quality_report), expected)


def test_building_window_reads(run, city):
    windows = (
        (zone.fid, city.built.near(zone.shape)) for zone in city.level(6) if zone.shape
    )
    expected = [
        (
            fid,
            len(buildings),
            max(
                (b.height for b in buildings if is_valid_height(b.height)), default=None
            ),
        )
        for fid, buildings in windows
    ]
    assert_rows_close(run(jobs.building_window_reads), expected)


def test_geometry_exchange_formats(run, city):
    rows_by_id = {row.id: row for row in run(jobs.geometry_exchange_formats)}
    assert len(rows_by_id) == len(city.buildings)
    for building in city.buildings:
        _, geom_type, wkb_hex, wkt, vertex_count = rows_by_id[building.id]
        if shape := building.shape:
            assert geom_type == ("MULTIPOLYGON" if shape.members[1:] else "POLYGON")
            assert wkb_hex == write_wkb(shape).hex().upper()
            assert (read_wkt(wkt).members, vertex_count) == (
                shape.members,
                len(shape.points),
            )
        else:
            assert geom_type is wkb_hex is wkt is vertex_count is None


def douglas_peucker(path):
    distances = [round(gap(point, path[0], path[-1]), 6) for point in path]
    if max(distances) <= 10:
        return [path[0], path[-1]]
    split_index = distances.index(max(distances))
    return douglas_peucker(path[: split_index + 1])[:-1] + douglas_peucker(
        path[split_index:]
    )


def test_simplify_zone_borders(run, city):
    def simplify_ring(ring):
        return (
            simplified_ring
            if len(simplified_ring := douglas_peucker(ring)) >= 4
            else ring
        )

    expected = []
    for zone in (zone for zone in city.zones if zone.shape):
        simplified = Shape(
            [[simplify_ring(ring) for ring in member] for member in zone.shape.members]
        )
        expected.append(
            (
                zone.fid,
                len(zone.shape.points),
                len(simplified.points),
                zone.shape.area,
                simplified.area,
            )
        )
    assert_rows_close(run(jobs.simplify_zone_borders), expected, tolerance=1e-4)


def test_export_road_geojson(run, city):
    expected = []
    for road in (road for road in city.roads if city.profile[road.id][0]):
        path = road.shape.mapped(to_lonlat).points
        expected.append(
            (
                road.id,
                road.name,
                city.profile[road.id][3],
                len(path),
                *path[0],
                *path[-1],
            )
        )
    assert_rows_close(run(jobs.export_road_geojson), expected, tolerance=1e-10)


def test_export_vector_tiles(run, city):
    tiles = run(jobs.export_vector_tiles)
    assert {tile.layer for tile in tiles} == {"zones", "roads", "buildings"}
    tile_width = 2 * math.pi * EARTH_RADIUS / 2**15
    visible_points = (
        building.shape.points[0]
        for building in city.built.rows
        if building.shape.area > 4
    )
    min_counts = Counter(
        (math.floor(x / tile_width) + 2**14, math.floor(-y / tile_width) + 2**14)
        for x, y in visible_points
    )
    actual_counts = Counter(
        {
            (t.tile_x, t.tile_y): t.features
            for t in tiles
            if (t.layer, t.zoom) == ("buildings", 15)
        }
    )
    assert (
        min_counts <= actual_counts and actual_counts.total() < 1.3 * min_counts.total()
    )
