"""Test extraction, comparison and conflation of building sources against pure-Python reference implementations."""

import statistics
from itertools import combinations

import pytest

from fallreach.plans.conflation import conflate_buildings
from fallreach.queries import conflation as jobs
from tests.support.city import is_valid_height
from tests.support.formats import read_wkt
from tests.support.planar import BruteForceIndex, segments_cross, to_lonlat
from tests.support.rows import assert_rows_close, box, make_df, group_by, mean, ratio
from tests.support.town import CITY


def test_extract_city_layers(run, city):
    expected = [("roads", row.id, len(row.shape.points)) for row in city.cut.roads]
    expected += [
        ("buildings", row.id, len(row.shape.points)) for row in city.cut.buildings
    ]
    expected += [
        ("heights", row.ogc_fid, len(row.shape.points)) for row in city.cut.heights
    ]
    assert_rows_close(run(jobs.extract_city_layers), expected)


def merged_rows(city):
    return [
        (row.source, row.source_id, row.height, row.shape.area)
        for row in city.merged.buildings
    ]


def test_conflate_buildings(run, city):
    rows = run(jobs.conflate_buildings)
    assert_rows_close([row[:2] + row[3:] for row in rows], merged_rows(city))
    rows_by_source = group_by(rows, lambda row: row.source)
    assert all(row.id == row.source_id for row in rows_by_source["base"])
    assert min(row.id for row in rows_by_source["heights"]) > max(
        row.id for row in rows_by_source["base"]
    )
    assert len({row.id for row in rows}) == len(rows)


def test_conflate_buildings_transfers_heights_and_appends_unmatched_footprints(spark):
    schema = "id bigint, height double, geom shape"
    mapped = [
        (10, 6.0, box(0, 0, 10, 10)),
        (11, 9.0, box(20, 0, 30, 10)),
        (12, 3.0, box(40, 0, 50, 10)),
    ]
    estimated = [
        (1, None, box(1, 1, 4, 4)),
        (2, 15.0, box(5, 1, 25, 9)),
        (3, 12.0, box(60, 0, 70, 10)),
    ]
    merged = conflate_buildings(
        make_df(spark, schema, mapped), make_df(spark, schema, estimated)
    )
    expected = [
        (10, None, "base", 10),
        (11, 15, "base", 11),
        (12, 3, "base", 12),
        (13, 12, "heights", 3),
    ]
    assert_rows_close(merged.drop("geom").collect(), expected)


def test_conflate_three_sources(run, city):
    boundary_index = BruteForceIndex(zone for zone in city.zones if zone.name == CITY)
    expected = merged_rows(city)
    for duplicates in group_by(city.listed_lines, lambda row: row.line).values():
        row = min(duplicates, key=lambda row: row.line_id)
        if (
            row.shape
            and not city.merged.built.meeting(row.shape)
            and boundary_index.meeting(row.shape)
        ):
            height = row.properties.get("height")
            has_height = type(height) in (int, float) and height > 0
            expected.append(
                ("tiles", row.line_id, height if has_height else None, row.shape.area)
            )
    assert_rows_close(run(jobs.conflate_three_sources), expected)


def test_city_exposure_run(run, city):
    assert_rows_close(
        run(jobs.city_exposure_run),
        [vars(row).values() for row in city.merged.report.values()],
    )


def test_city_hexagons(run, city):
    rows = run(jobs.city_hexagons)
    points = city.merged.clear
    assert sum(row.point_count for row in rows) == len(points)
    assert sum(row.sum_height_width for row in rows) == pytest.approx(
        sum(point.ratio for point in points)
    )
    densest_cell = max(rows, key=lambda row: row.point_count)
    hexagon = read_wkt(densest_cell.wkt)
    assert (
        sum(hexagon.holds(to_lonlat(*point.at)) for point in points)
        == densest_cell.point_count
    )


def test_flag_mapped_footprints(run, city):
    expected = [
        (f.ogc_fid, f.height, bool(city.built.meeting(f.shape))) for f in city.heights
    ]
    assert_rows_close(run(jobs.flag_mapped_footprints), expected)


def test_unmatched_footprints(run, city):
    expected = [
        (f.ogc_fid, f.height, f.shape and f.shape.area)
        for f in city.heights
        if not city.built.meeting(f.shape)
    ]
    assert_rows_close(run(jobs.unmatched_footprints), expected)


def test_building_footprint_pairs(run, city):
    expected = [
        (
            building.id,
            footprint and footprint.ogc_fid,
            building.height,
            footprint and footprint.height,
        )
        for building in city.buildings
        for footprint in city.footprints_on[building.id] or [None]
    ]
    assert_rows_close(run(jobs.building_footprint_pairs), expected)


def test_footprint_best_match(run, city):
    assert_rows_close(run(jobs.footprint_best_match), city.best_matches)


def test_height_source_conflicts(run, city):
    expected = []
    for building in (
        building for building in city.buildings if is_valid_height(building.height)
    ):
        heights = [
            footprint.height
            for footprint in city.footprints_on[building.id]
            if is_valid_height(footprint.height)
        ]
        if heights and round(abs(building.height - statistics.median(heights)), 6) > 6:
            expected.append(
                (building.id, len(heights), building.height, statistics.median(heights))
            )
    assert_rows_close(run(jobs.height_source_conflicts), expected)


def test_mapping_completeness(run, city):
    detections = BruteForceIndex(city.listed_lines)
    expected = []
    for zone in city.level(10):
        matches = detections.meeting(zone.shape)
        mapped_count = sum(row.osm for row in matches)
        new_area = sum(row.shape.area for row in matches if not row.osm)
        expected.append(
            (
                zone.fid,
                len(matches),
                mapped_count,
                ratio(mapped_count, len(matches)),
                new_area,
            )
        )
    assert_rows_close(run(jobs.mapping_completeness), expected, tolerance=1e-4)


def test_repair_footprints(run, city):
    rows = {row.line_id: row for row in run(jobs.repair_footprints)}
    valid_lines = [line for line in city.judged_lines if line.shape]
    assert rows.keys() == {line.line_id for line in valid_lines}
    for line in valid_lines:
        line.repaired = read_wkt(rows[line.line_id].wkt)
        assert bool(line.repaired) == (
            rows[line.line_id].status not in ("collapsed", "duplicate")
        )
    repaired_index = BruteForceIndex(valid_lines, "repaired")
    for line in repaired_index.rows:
        shape = line.repaired
        assert shape.area >= 1
        assert shape.common_area(line.shape) == pytest.approx(
            shape.area, abs=0.001 * shape.length
        )
        assert all(len(set(ring)) == len(ring) - 1 for ring in shape.rings)
        assert not any(segments_cross(*e, *f) for e, f in combinations(shape.edges, 2))
        assert all(
            other is line or shape.common_area(other.repaired) < 1e-6
            for other in repaired_index.near(shape)
        )
    assert {row.status for row in rows.values()} >= {
        "kept",
        "untangled",
        "trimmed",
        "duplicate",
    }
    assert len(repaired_index.rows) > 0.75 * len(valid_lines)
    for shape in (
        line.shape for line in valid_lines if rows[line.line_id].status == "duplicate"
    ):
        assert any(
            shape.common_area(other.repaired) > 0
            for other in repaired_index.near(shape)
        )


def test_align_footprint_sources(run, city):
    def max_overlap_ratio(shape):
        return max(
            (
                shape.common_area(building.shape) / shape.area
                for building in city.built.near(shape)
            ),
            default=0,
        )

    rows = {row.ogc_fid: row for row in run(jobs.align_footprint_sources)}
    assert rows.keys() == {footprint.ogc_fid for footprint in city.heights}
    before, after = [], []
    for footprint in (
        footprint
        for footprint in city.heights
        if footprint.shape and footprint.shape.area
    ):
        row, (x, y) = rows[footprint.ogc_fid], footprint.shape.points[0]
        assert read_wkt(row.wkt).points[0] == pytest.approx(
            (x + row.shift_x, y + row.shift_y), abs=1e-6
        )
        before.append(max_overlap_ratio(footprint.shape))
        after.append(max_overlap_ratio(read_wkt(row.wkt)))
    assert mean(after) > mean(before)
