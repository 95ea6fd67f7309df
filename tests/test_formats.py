"""Tests for GeoJSON, WKT, WKB, vector tiles and footprint repair."""

import struct
import tracemalloc
from itertools import product

import pyarrow as pa
import pytest

from fallreach.functions import tile_encoding
from fallreach.plans.repair import repair_footprints
from fallreach.sources.vector_tiles import (
    WORLD_WIDTH,
    TileLayer,
    assign_features_to_tiles,
    vector_tiles,
)
from tests.support.formats import read_tile
from tests.support.planar import Shape
from tests.support.rows import assert_rows_close, box, make_df, group_by, polygon, ring
from tests.support.town import geojson_feature, make_star

SQUARE = [list(vertex) for vertex in ring(1, 1, 2, 2)]
VALID_LINE = geojson_feature([SQUARE])


def with_corner(position):
    return geojson_feature([[SQUARE[0], position, *SQUARE[2:]]])


# Synthetic GeoJSON lines keyed by expected status. Most are deliberately malformed.
LINES = {
    "blank": [None, "", " \t "],
    "bad_json": [
        VALID_LINE[:-1],
        VALID_LINE + "}",
        VALID_LINE + " x",
        f"{VALID_LINE},{VALID_LINE}",
        VALID_LINE * 2,
        f"[{VALID_LINE}]",
        f"{VALID_LINE}]",
        "null",
        "7",
        '"text"',
    ],
    "not_polygon": [
        "{}",
        '{"geometry": null}',
        '{"geometry": 5}',
        geojson_feature([SQUARE], "polygon"),
        geojson_feature([SQUARE], None),
    ],
    "bad_coordinates": [
        geojson_feature(coords)
        for coords in (
            None,
            [],
            [[]],
            SQUARE,
            [[SQUARE]],
            [SQUARE, []],
            [SQUARE[:2]],
            "x",
        )
    ],
    "self_crossing": [
        geojson_feature([[[0, 0], [2, 2], [2, 0], [0, 2]]]),
        geojson_feature([[[0, 0], [2, 0], [0, 2], [2, 2]]]),
    ],
    "open_ring": [
        geojson_feature([SQUARE[:3]]),
        geojson_feature([[SQUARE], [SQUARE[:-1]]], "MultiPolygon"),
    ],
    "ok": [
        VALID_LINE,
        f" {VALID_LINE}\t",
        geojson_feature([[SQUARE]], "MultiPolygon"),
        geojson_feature([[SQUARE[0]] * 4]),
        VALID_LINE.replace("{}", "[1]"),
    ],
}
LINES["bad_json"] += [
    VALID_LINE.replace('"', "'"),
    with_corner([float("nan"), 1]),
    VALID_LINE.replace("[2, 1]", "[2, 1,]"),
    f"{VALID_LINE},",
]
LINES["not_polygon"] += [
    '{"geometry": "{\\"type\\": \\"Polygon\\"}"}',
    VALID_LINE.replace("geometry", "Geometry"),
]
LINES["bad_coordinates"] += map(
    with_corner,
    ([2], [], None, [2, None], ["2", 1], [2, True], [181, 1], [2, -90], [[2], 1]),
)
LINES["bad_coordinates"] += [
    geojson_feature([SQUARE], "MultiPolygon"),
    geojson_feature([[SQUARE[0], SQUARE[1], SQUARE[0]]]),
]
LINES["ok"] += map(
    with_corner, ([2, 1, 30], [2, 1, None], [2, 1, "high"], [180, -89.9], [2e0, 1e-3])
)
LINES["bad_json"] += [
    f'{VALID_LINE}],"x":[1',
    f'{VALID_LINE}], "complete": true}} junk',
    f'{VALID_LINE}], "items": [{VALID_LINE}',
]
LINES["ok"] += [with_corner([2, 1, ["t"]]), with_corner([2, 1, {"f": [True]}])]
LINES["ok"] += [
    geojson_feature([[SQUARE]], "MultiPolygon").replace(
        '"coordinates"', '"bbox": [1], "bbox": [2], "coordinates"'
    )
]
LINES["bad_coordinates"] += [
    geojson_feature(str([SQUARE])),
    geojson_feature([str(SQUARE)]),
    with_corner({"x": 2, "y": 1}),
]


def test_vector_tiles_decode_to_clipped_geometries_with_correct_winding(spark):
    def pixels_to_map(shape):
        """Convert pixel coordinates in the zoom 10 tile south-east of the origin to map units."""
        return shape.mapped(
            lambda x, y: (x * WORLD_WIDTH / 2**22, -y * WORLD_WIDTH / 2**22)
        )

    def signed_area(path):
        return (
            sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in Shape.line(*path).edges) / 2
        )

    schema = "id bigint, height double, geom shape"
    multipolygon = Shape(
        [
            [ring(100, 100, 400, 400)[::-1], ring(200, 200, 300, 300)],
            [ring(500, 100, 510, 110)],
        ]
    )
    polygon_rows = [
        (1, 9.5, pixels_to_map(multipolygon)),
        (2, None, pixels_to_map(box(4000, 900, 4400, 1000))),
        (3, 1.0, pixels_to_map(box(99, 99, 99.1, 99.1))),
    ]
    line_rows = [
        (
            2**40 + n,
            n % 5 / 2,
            pixels_to_map(Shape.line((100, 200), (300, 150 + n), (700, 900))),
        )
        for n in range(12)
    ]
    layers = [
        TileLayer(name, make_df(spark, schema, rows), "height", 10, 10)
        for name, rows in (("areas", polygon_rows), ("lines", line_rows))
    ]
    parts = group_by(
        sorted(vector_tiles(layers, features_per_part=5).collect()),
        lambda row: (row.tile_x, row.tile_y),
    )
    tiles = {
        tile: read_tile(b"".join(row.data for row in rows))
        for tile, rows in parts.items()
    }

    def pop_polygon_summaries(tile):
        return [
            (feature_id, properties, list(map(signed_area, paths)))
            for feature_id, properties, paths in tiles[tile].pop("areas")
        ]

    assert pop_polygon_summaries((512, 512)) == [
        (1, {"height": 9.5}, [90_000, -10_000, 100]),
        (2, {}, [160 * 100]),
    ]
    assert pop_polygon_summaries((513, 512)) == [(2, {}, [368 * 100])]
    assert tiles[512, 512].keys() == {"lines"} and len(tiles) == 2
    assert [row.part for row in parts[512, 512] if row.layer == "lines"] == [0, 1, 2]
    expected = [
        (2**40 + n, {"height": n % 5 / 2}, [[(100, 200), (300, 150 + n), (700, 900)]])
        for n in range(12)
    ]
    assert sorted(sum(tiles[512, 512].values(), [])) == expected


def test_encoding_peak_memory_is_bounded_by_input_size(monkeypatch):
    shapes = (
        make_star(2000, 2000, 2500, 200),
        box(9, 9, 9.1, 9.1),
        make_star(99, 99, 80, 300),
    )
    geometries = [
        {field: shape.stored()[field] for field in ("kind", "srid", "coords")}
        for shape in shapes
    ]
    geom = pa.Table.from_pylist(geometries * 500).to_struct_array()
    features = pa.table(
        {"id": range(1500), "value": [n % 7 / 2 for n in range(1500)], "geom": geom}
    )
    tracemalloc.start()
    try:
        _, encoded_count = tile_encoding.encode_features(features, 0)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert encoded_count == 1000 and peak_bytes < 12 * features.nbytes

    single_batch_result = tile_encoding.encode_features(features[:9], 0)
    monkeypatch.setattr(tile_encoding, "VERTICES_PER_STEP", 1)
    assert tile_encoding.encode_features(features[:9], 0) == single_batch_result


def test_tile_exceeding_vertex_limit_is_encoded_in_parts(spark):
    polygon_rows = [(n, n / 2, make_star(9e3, 9e3, 8e3, 99)) for n in range(12)]
    layers = [
        TileLayer(
            "areas",
            make_df(spark, "id bigint, height double, geom shape", polygon_rows),
            "height",
            10,
            10,
        )
    ]
    (unsplit_tile,), parts = vector_tiles(layers).collect(), sorted(
        vector_tiles(layers, vertices_per_part=400).collect()
    )
    assert [row.part for row in parts] == [0, 1, 2]
    assert (
        sorted(read_tile(b"".join(row.data for row in parts))["areas"])
        == read_tile(unsplit_tile.data)["areas"]
    )


def test_large_geometries_are_assigned_only_to_intersecting_tiles_without_distortion(
    spark,
):
    tile_width = WORLD_WIDTH / 2**15
    diagonal = Shape.line(
        *(
            (n * tile_width * 0.4 + 9, n * tile_width * 0.41 + 5 * (n % 2))
            for n in range(400)
        )
    )
    multipolygon = Shape(
        [
            [
                make_star(0, 0, radius * tile_width, 600, dent=0.98).rings[0]
                for radius in (9, 5)
            ],
            [ring(0, 0, 50, 50)],
        ]
    )
    shapes = {"line": diagonal, "area": multipolygon}
    layer_dfs = {
        name: make_df(
            spark, "id bigint, height double, geom shape", [(1, 2.0, shapes[name])]
        )
        for name in shapes
    }
    assignments = assign_features_to_tiles(
        [TileLayer(name, layer_dfs[name], "height", 15, 15) for name in shapes]
    ).collect()

    def buffered_tile_box(tile_x, tile_y):
        west = (tile_x - 2**14) * tile_width
        north = (2**14 - tile_y) * tile_width
        buffer = tile_width / 64
        return box(
            west - buffer,
            north - tile_width - buffer,
            west + tile_width + buffer,
            north + buffer,
        )

    tiles_near_line = (
        (2**14 + n, 2**14 - n - offset)
        for n in range(-2, 163)
        for offset in range(-3, 9)
    )
    candidates = {
        "line": tiles_near_line,
        "area": product(range(2**14 - 11, 2**14 + 11), repeat=2),
    }
    expected = [
        (name, *tile)
        for name in shapes
        for tile in candidates[name]
        if shapes[name].meets(buffered_tile_box(*tile))
    ]
    assert_rows_close(
        [(row.layer, row.tile_x, row.tile_y) for row in assignments], expected
    )
    assert sum(name == "line" for name, *_ in expected) < 400
    for row in assignments[::7]:
        clipped, original, tile = (
            Shape.of(row.geom),
            shapes[row.layer],
            buffered_tile_box(row.tile_x, row.tile_y),
        )
        measure = Shape.common_area if original.is_polygon else Shape.length_inside
        assert len(clipped.points) < 60 and measure(clipped, tile) == pytest.approx(
            measure(original, tile)
        )


def test_repair_footprints_matches_known_results(spark):
    cases = [
        (0.9, box(0, 0, 10, 10), "kept", 100),
        (0.9, box(8, 2, 14, 8), "trimmed", 24),
        (0.9, box(0, 10, 10, 15), "kept", 50),
        (0.9, box(0, 0, 10, 10), "duplicate", None),
        (0.2, box(-3, -1, 8, 9), "duplicate", None),
        (None, polygon((30, 0), (40, 10), (40, 0), (30, 10)), "untangled", 50),
        (
            0.5,
            polygon((50, 0), (60, 0), (60, 5), (70, 5), (60, 5), (60, 10), (50, 10)),
            "kept",
            100,
        ),
        (0.5, polygon((80, 0), (85, 5), (90, 10)), "collapsed", None),
        (0.5, polygon((95, 0), (95, 0), (95, 0)), "collapsed", None),
        (0.5, Shape([[ring(100, 0, 130, 30), ring(110, 10, 120, 20)]]), "kept", 800),
        (0.5, box(140, 0, 144, 40), "kept", 160),
        (0.5, box(132, 18, 152, 22), "trimmed", 64),
        (0.7, box(200, 0, 210, 10), "kept", 100),
        (0.8, box(200, 0, 222, 10), "duplicate", None),
        (0.9, box(212, 0, 222, 10), "kept", 100),
    ]
    footprints_df = make_df(
        spark,
        "id bigint, confidence double, geom shape",
        [(n, *case[:2]) for n, case in enumerate(cases)],
    )
    repaired = sorted(repair_footprints(footprints_df).collect())
    assert [(row.status, row.area_after) for row in repaired] == [
        case[2:] for case in cases
    ]
    assert Shape.of(repaired[6].geom).box == (50, 0, 60, 10)
    assert [len(repaired[n].geom.coords) for n in (5, 9, 11)] == [2, 1, 2]
