"""Test geometry measures and spatial relations against known values and a pure-Python reference."""

import math
import time
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException, SparkRuntimeException

from fallreach.functions import geometry as G
from fallreach.functions import edge_trees, overlay, relations, spans
from fallreach.functions.outlines import centre_of_area
from fallreach.operators import shapes
from tests.support.planar import Shape, segments_cross
from tests.support.rows import assert_rows_close, box, make_df, polygon, ring
from tests.support.sampling import contains_point
from tests.support.town import EMPTY_GEOMETRY, GEOMETRY, on_map, make_star

COURTYARD = Shape([[ring(0, 0, 10, 10), ring(2, 2, 4, 4)]])
U_SHAPE = polygon((0, 0), (6, 0), (6, 6), (4, 6), (4, 2), (2, 2), (2, 6), (0, 6))
TWO_PIECES = Shape([[ring(0, 0, 2, 2)], [ring(10, 0, 14, 2)]])
FLAT = polygon((0, 0), (8, 4), (2, 1))

# Small integer coordinates make shared vertices, shared edges and collinear edges common.
positions = st.tuples(st.integers(-2, 12), st.integers(-2, 12))
lines = st.lists(positions, min_size=2, max_size=5).map(lambda path: Shape.line(*path))
polygons = st.one_of(
    st.lists(positions, min_size=3, max_size=3).map(
        lambda vertices: polygon(*vertices)
    ),
    st.builds(
        lambda shape, offset, axis_order: shape.mapped(
            lambda x, y: (x + offset[0] // 2, y + offset[1] // 2)[::axis_order]
        ),
        st.sampled_from([COURTYARD, U_SHAPE, TWO_PIECES]),
        positions,
        st.sampled_from([1, -1]),
    ),
)
arbitrary_polygons = st.lists(positions, min_size=3, max_size=9).map(
    lambda vertices: polygon(*vertices)
)
thorough_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def batches_of(*strategies):
    return st.lists(st.tuples(*strategies), min_size=1, max_size=8)


def call_arrow_function(udf, rows):
    """Call an Arrow UDF directly on rows, translating geometries to realistic map coordinates first."""
    columns = (
        (
            pa.array([shape.mapped(on_map).stored() for shape in column], GEOMETRY)
            if isinstance(column[0], Shape)
            else pa.array(column, pa.float64())
        )
        for column in zip(*rows)
    )
    return udf.func(*columns).to_pylist()


@thorough_settings
@given(batches_of(polygons | lines, polygons | lines | positions.map(Shape.line)))
def test_intersects_and_distance(pairs):
    assert call_arrow_function(relations.meets, pairs) == [a.meets(b) for a, b in pairs]
    assert call_arrow_function(relations.distance, pairs) == pytest.approx(
        [a.distance(b) for a, b in pairs]
    )


@thorough_settings
@given(
    batches_of(
        polygons | arbitrary_polygons | lines,
        polygons | arbitrary_polygons | lines | positions.map(Shape.line),
    )
)
def test_edge_tree_index_preserves_distances(pairs):
    with patch.object(edge_trees, "PAIRS_WORTH_A_TREE", 6):
        indexed_distances = call_arrow_function(relations.distance, pairs)
    assert indexed_distances == call_arrow_function(relations.distance, pairs)


def long_pairs(num_vertices):
    """Pair a polygon with a disjoint one, an overlapping one, one whose hole surrounds it, and a short line."""
    star = make_star(0, 0, 900, num_vertices, dent=0.99)
    hole = make_star(0, 0, 1000, num_vertices, dent=0.99)
    polygon_with_hole = Shape([[ring(-2000, -2000, 2000, 2000), hole.rings[0]]])
    translated = (
        star.mapped(lambda x, y, offset=offset: (x + offset, y + offset / 3))
        for offset in (2500, 700)
    )
    return [
        (star, other)
        for other in (*translated, polygon_with_hole, Shape.line((950, 0), (2000, 30)))
    ]


def test_distance_is_exact_and_fast_for_high_vertex_counts():
    with patch.object(edge_trees, "PAIRS_WORTH_A_TREE", math.inf):
        brute_force_distances = call_arrow_function(relations.distance, long_pairs(700))
    assert (
        call_arrow_function(relations.distance, long_pairs(700))
        == brute_force_distances
        and brute_force_distances[1] == 0
    )
    for pair in long_pairs(8000):
        geom_arrays = [pa.array([shape.stored()], GEOMETRY) for shape in pair]
        start_time = time.thread_time()
        relations.distance.func(*geom_arrays)
        assert time.thread_time() - start_time < 1


@thorough_settings
@given(batches_of(polygons, positions))
def test_point_in_polygon(pairs):
    assert call_arrow_function(
        relations.holds, [(shape, *on_map(*point)) for shape, point in pairs]
    ) == [s.holds(point) for s, point in pairs]


@thorough_settings
@given(batches_of(polygons, polygons))
def test_intersection_area(pairs):
    assert call_arrow_function(relations.common_area, pairs) == pytest.approx(
        [a.common_area(b) for a, b in pairs], abs=1e-9
    )


@thorough_settings
@given(batches_of(polygons))
def test_area_and_centroid(rows):
    for actual, (shape,) in zip(call_arrow_function(centre_of_area, rows), rows):
        assert tuple(actual.values()) == pytest.approx(
            (shape.area, *on_map(*shape.centroid)), abs=1e-8, rel=0
        )


@thorough_settings
@given(batches_of(lines, positions))
def test_closest_point(pairs):
    for actual, (line, point) in zip(
        call_arrow_function(
            relations.closest_point, [(line, *on_map(*point)) for line, point in pairs]
        ),
        pairs,
    ):
        squared_distance, closest, _ = line.nearest(point)
        assert tuple(actual.values())[:3] == pytest.approx(
            (math.sqrt(squared_distance), *on_map(*closest)), abs=1e-8, rel=0
        )


@thorough_settings
@given(batches_of(lines, polygons))
def test_line_length_inside_polygon(pairs):
    assert call_arrow_function(spans.inside_length, pairs) == pytest.approx(
        [a.length_inside(b) for a, b in pairs], abs=1e-9
    )


def rebuild(rows):
    coords = pa.array(
        [[shape.stored()["coords"] for shape in row] for row in rows],
        pa.list_(GEOMETRY["coords"].type),
    )
    return [
        Shape.of({"kind": 3, "coords": members})
        for members in overlay.subtract_polygons(coords).to_pylist()
    ]


@thorough_settings
@given(
    batches_of(
        arbitrary_polygons | polygons,
        st.lists(polygons | arbitrary_polygons, max_size=2),
    )
)
def test_polygon_difference_is_valid_and_covers_exactly_the_remaining_area(rows):
    x, y = np.random.default_rng(0).uniform(-2, 12, (2, 3000))
    results = rebuild([subject, *clip_polygons] for subject, clip_polygons in rows)
    for (subject, clip_polygons), difference in zip(rows, results, strict=True):
        expected_mask = contains_point(subject, x, y) & ~np.any(
            [contains_point(clip, x, y) for clip in clip_polygons], axis=0
        )
        assert (
            expected_mask
            == (difference is not None and contains_point(difference, x, y))
        ).all()
        if difference:
            assert difference.area == pytest.approx(difference.common_area(difference))
            assert all(len(set(ring)) == len(ring) - 1 for ring in difference.rings)
            assert not any(
                segments_cross(*e, *f) for e, f in combinations(difference.edges, 2)
            )


def test_polygon_difference_is_fast_for_high_vertex_counts():
    subject = make_star(0, 0, 900, 4000, dent=0.99)
    start_time = time.thread_time()
    (difference,) = rebuild([[subject, box(-10, -10, 10, 10)]])
    assert time.thread_time() - start_time < 1
    assert list(map(len, difference.rings)) == [
        4001,
        5,
    ] and difference.area == pytest.approx(subject.area - 400)


def test_validity_check_handles_holes_and_multipolygons():
    shell = ring(0, 0, 10, 10)
    inner_ring = ring(2, 2, 4, 4)
    invalid_coords = [
        [[shell, ring(12, 2, 14, 4)]],
        [[shell], [inner_ring]],
        [[shell, ring(0, 2, 4, 4)]],
    ]
    invalid_coords.append([[shell, ring(1, 1, 8, 8), inner_ring]])
    geometries = [
        COURTYARD,
        TWO_PIECES,
        U_SHAPE,
        *map(Shape, invalid_coords),
        polygon((0, 0), (2, 2), (2, 0), (0, 2)),
    ]
    assert (
        call_arrow_function(
            overlay.is_plainly_valid, [(shape,) for shape in geometries]
        )
        == [True] * 3 + [False] * 5
    )


def test_spans_within_distance():
    road = Shape.line((-20, -3), (30, -3), (30, 5), (-20, 5))
    actual = call_arrow_function(
        spans.spans_within,
        [
            (road, box(0, 0, 10, 10), 5),
            (road, box(0, 0, 10, 10), 1),
            (road, box(0, 90, 1, 91), 9),
        ],
    )
    assert [[tuple(span.values()) for span in row] for row in actual] == [
        [(16, 34), (73, 93)],
        [(77, 89)],
        [],
    ]


def test_measures_match_known_values_regardless_of_translation_and_winding(spark):
    cases = [
        (COURTYARD, 96, 48, 61 / 12, 61 / 12),
        (U_SHAPE, 28, 32, 3, 19 / 7),
        (TWO_PIECES, 12, 20, 25 / 3, 1),
    ]
    cases += [(FLAT, 0, 2 * math.hypot(8, 4), 4, 2)]
    cases += [
        (shape.mapped(lambda x, y: (y, x)), area, length, y, x)
        for shape, area, length, x, y in cases
    ]
    cases += [
        (shape.mapped(on_map), area, length, *on_map(x, y))
        for shape, area, length, x, y in cases
    ]
    cases += [
        (missing_geom, None, None, None, None)
        for missing_geom in (None, EMPTY_GEOMETRY, EMPTY_GEOMETRY | {"coords": [[[]]]})
    ]
    layer_df = make_df(
        spark, "id int, geom shape", [(n, case[0]) for n, case in enumerate(cases)]
    )
    measures_df = shapes.with_centroid(layer_df).select(
        "id", "area", G.area(), G.length(), "centroid_x", "centroid_y"
    )
    assert_rows_close(
        measures_df.collect(),
        [(n, case[1], *case[1:]) for n, case in enumerate(cases)],
        tolerance=1e-9,
    )


def test_lines_and_points_have_zero_area_and_correct_centroids(spark):
    multiline = Shape([[[(0, 0), (6, 0)]], [[(0, 8), (2, 8)]]], is_polygon=False)
    multipoint = Shape([[[(0, 0)]], [[(4, 2)]]], is_polygon=False).stored() | {
        "kind": G.POINT
    }
    cases = [
        (Shape.line((0, 0), (10, 0), (10, 10)), 0, 7.5, 2.5),
        (Shape.line(*ring(0, 0, 4, 2)).mapped(on_map), 0, *on_map(2, 1)),
        (COURTYARD, 96, 61 / 12, 61 / 12),
        (multiline, 0, 2.5, 2),
        (Shape.line((3, 4), (3, 4)), 0, 3, 4),
        (EMPTY_GEOMETRY | {"kind": G.LINE}, None, None, None),
        (Shape.line((5, 6)), 0, 5, 6),
        (multipoint, 0, 2, 1),
    ]
    layer_df = make_df(
        spark, "id int, geom shape", [(n, case[0]) for n, case in enumerate(cases)]
    ).coalesce(1)
    measures_df = shapes.with_centroid(layer_df).select(
        "id", G.area(), "area", "centroid_x", "centroid_y"
    )
    assert_rows_close(
        measures_df.collect(),
        [(n, case[1], *case[1:]) for n, case in enumerate(cases)],
        tolerance=1e-9,
    )


def test_null_and_empty_geometries_never_intersect(spark):
    pairs_df = make_df(
        spark,
        "a shape, b shape",
        [(None, COURTYARD), (COURTYARD, EMPTY_GEOMETRY), (None, None)],
    )
    result_df = pairs_df.select(
        relations.meets("a", "b"),
        relations.distance("a", "b"),
        relations.common_area("a", "b"),
    )
    assert result_df.distinct().collect() == [(False, None, 0)]


def test_web_mercator_projection_round_trip(spark):
    places_df = spark.createDataFrame(
        [(29.0, 41.0), (-73.5, -33.25), (180.0, -89.9)],
        "longitude double, latitude double",
    )
    projected_df = shapes.reproject(
        shapes.points_from_lonlat(places_df), G.WEB_MERCATOR
    )
    expected = [(3228265.233005, 5012341.663848), (-8181982.573306, -3928534.490427)]
    assert_rows_close(
        shapes.with_start_xy(projected_df).select("x", "y").collect()[:2], expected
    )
    round_trip_df = shapes.with_start_xy(
        shapes.reproject(shapes.reproject(projected_df, G.WEB_MERCATOR), G.LON_LAT)
    )
    assert_rows_close(
        round_trip_df.select("x", "y").collect(), places_df.collect(), tolerance=1e-12
    )


def test_unknown_or_mismatched_crs_raises(spark):
    layer_df = make_df(spark, "geom shape, other shape", [(COURTYARD, COURTYARD)])
    with pytest.raises(SparkRuntimeException, match="coordinate system is unknown"):
        shapes.reproject(shapes.set_crs(layer_df, 0), G.WEB_MERCATOR).collect()
    with pytest.raises(PythonException, match="different coordinate systems"):
        shapes.with_distance(
            shapes.set_crs(layer_df, G.LON_LAT), "geom", "other"
        ).collect()
