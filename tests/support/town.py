"""Synthetic dataset for a small town, covering the edge cases found in real map data.

All names, places, URLs and deliberately malformed lines are made up for the tests.
"""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fallreach.sources.places import ATTRIBUTES, STUDY_BOX
from tests.support.planar import Shape, to_lonlat
from tests.support.rows import box, polygon, ring

ORIGIN = (3_150_000, 4_780_000)
BLOCK, BLOCKS = 100, 6
SIDE = BLOCK * BLOCKS
CITY = "İlvaren"

_VERTEX = pa.struct([("x", pa.float64()), ("y", pa.float64())])
GEOMETRY = pa.struct(
    [
        ("kind", pa.int8()),
        ("srid", pa.int32()),
        ("coords", pa.list_(pa.list_(pa.list_(_VERTEX)))),
    ]
)
_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "shape": GEOMETRY,
}
EMPTY_GEOMETRY = {"kind": 3, "srid": 3857, "coords": []}


def on_map(x, y):
    return x + ORIGIN[0], y + ORIGIN[1]


def in_degrees(x, y):
    return tuple(round(angle, 7) for angle in to_lonlat(*on_map(x, y)))


def _flat(shape):
    return shape.mapped(on_map).stored() if isinstance(shape, Shape) else shape


def _lonlat(shape, srid=4326):
    return shape.mapped(in_degrees).stored(srid) if isinstance(shape, Shape) else shape


def make_star(x, y, radius, num_vertices, dent=0.9):
    radii = (radius * (dent if n % 2 else 1) for n in range(num_vertices))
    polar = ((r, 2 * math.pi * n / num_vertices) for n, r in enumerate(radii))
    return polygon(
        *(
            (x + round(r * math.cos(a) * 64) / 64, y + round(r * math.sin(a) * 64) / 64)
            for r, a in polar
        )
    )


def _make_house(rng, x, y):
    width = rng.randint(8, 22)
    depth = rng.randint(8, 20)
    skew = rng.choice([0, 0, 1.5, -2.25])
    corners = [
        (x, y),
        (x + width, y + skew),
        (x + width - skew, y + depth + skew),
        (x - skew, y + depth),
    ]
    return polygon(*corners[:: rng.choice([1, -1])])


def _make_roads(rng):
    streets = []
    for line in range(BLOCKS + 1):
        for step in range(BLOCKS):
            for axis in (1, -1):
                bend = rng.choice([0, 0, 3.5, -2.75])
                path = [
                    (step * BLOCK, line * BLOCK),
                    (step * BLOCK + 50, line * BLOCK + bend),
                    (step * BLOCK + 100, line * BLOCK),
                ]
                highway = (
                    "primary"
                    if line == 1
                    else rng.choice(
                        ["residential"] * 6 + ["footway", "Footway", "service"]
                    )
                )
                name = rng.choice(
                    ["Irmak Sokak", " IRMAK  sokak\t", "İnci Yolu", "ınci yolu", ""]
                )
                streets.append(
                    (
                        10 * line + axis,
                        "highway",
                        highway,
                        0,
                        0,
                        name,
                        Shape.line(*(p[::axis] for p in path)),
                    )
                )
    stub = Shape.line((20, 310), (80, 310))
    diagonal = Shape.line(
        *((-40 + 13 * n, -25 + 12 * n + 3 * (n % 3)) for n in range(56))
    )
    edge_cases = [
        Shape.line(*streets[30][-1].points[::-1]),
        Shape.line((150, 160), (150, 160)),
        Shape.line((SIDE, 0), (640, -30), (640, -30), (680, -30)),
        Shape.line((680, -30), (700, -10), (720, -30), (680, -30)),
        Shape.line((900, 900), (950, 900), (950, 975)),
        Shape.line((160, 240), (200, 200), (260, 170), (300, 100), (330, 60)),
        diagonal,
        None,
        {"kind": 2, "srid": 3857, "coords": []},
    ]
    streets += [
        (500 + n, "highway", "service", 0, 0, "Çakıl Yolu", shape)
        for n, shape in enumerate(edge_cases)
    ]
    streets += [
        (600, "railway", "rail", 0, 0, "Hat", stub),
        (601, None, "service", 0, 0, "Ara", stub),
        (602, "highway", "", 0, 0, "Ara", stub),
        (603, "highway", None, 0, 0, "Ara", stub),
        (604, "highway", "service", 1, 0, "Ara", stub),
        (605, "highway", "service", 0, None, "Ara", stub),
        (606, "highway", "service", 0, 0, None, stub),
        (607, "highway", "service", 0, 0, "Sahil TÜNELİ", stub),
        (608, "highway", "steps", 0, 0, 'Sahil "Tuneli"', stub),
    ]
    return [
        (7000 + 3 * n, *street[:-1], _flat(street[-1]))
        for n, street in enumerate(streets)
    ]


def _make_outlines(rng):
    plots = [
        (i * BLOCK + dx, j * BLOCK + dy)
        for i in range(BLOCKS)
        for j in range(BLOCKS)
        for dx in (4, 38, 72)
        for dy in (4, 30, 74)
    ]
    houses = [_make_house(rng, x, y) for x, y in plots if rng.random() < 0.6]
    row_houses = [box(610 + 10 * n, 104, 620 + 10 * n, 116) for n in range(9)]
    edge_cases = [
        Shape([[ring(-70, 200, -10, 260), ring(-55, 215, -25, 245)]]),
        box(-45, 225, -35, 235),
        Shape([[ring(-30, 300, -20, 310)], [ring(-14, 300, -4, 312)]]),
        polygon(
            (-36, 400),
            (-6, 400),
            (-6, 430),
            (-16, 430),
            (-16, 408),
            (-26, 408),
            (-26, 430),
            (-36, 430),
        ),
        polygon((-12, 500), (-4, 500), (-8, 500)),
        polygon((-20, 100), (0, 100), (0, 100), (0, 120), (-20, 120)),
        box(-30, 120, -20, 130),
        box(295, 450, 305, 462),
        box(-22, -22, -6, -6),
        box(-44, -44, -28, -28),
        make_star(640, 320, 30, 120),
    ]
    return (
        houses
        + row_houses
        + edge_cases
        + [houses[3]] * 12
        + [houses[40].mapped(lambda x, y: (x + 2, y + 1))]
    )


def _buildings(rng, outlines):
    rows = []
    for n, shape in enumerate([*outlines, None, EMPTY_GEOMETRY]):
        height = rng.choice(
            [None, None, 0.0, -1.0, *(3.0 * storeys for storeys in range(1, 9))]
        )
        building_type = "house" if (height or 0) < 10 else "apartments"
        rows.append(
            [
                1000 + 7 * n,
                rng.choice([building_type] * 6 + ["yes", "", None, "school"]),
                height,
                _flat(shape),
            ]
        )
    for row, shape in zip(rows, outlines):
        if shape.box[1] == 104 and shape.box[0] >= 610:
            row[2] = 21.0 if shape.box[0] == 610 else None
        elif shape.box[0] < 0:
            row[2] = 48.0
    rows[5][2], rows[6][2], rows[7][2] = 150.0, math.nan, math.inf
    return rows


def _perturb_footprint(rng, shape):
    """Simulate a footprint from another source: add random jitter, plus a systematic offset in the north."""
    dx = rng.uniform(-0.4, 0.4) + 3 * (shape.box[1] > 300)
    dy = rng.uniform(-0.4, 0.4)
    return shape.mapped(lambda x, y: (x + dx, y + dy))


def _make_height_footprints(rng, outlines, buildings):
    rows = []
    for shape, (_, _, height, _) in zip(outlines, buildings):
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            estimate = (
                round(0.8 * (height or 7) + rng.uniform(0, 3), 2)
                if (height or 0) < 100
                else 30.0
            )
            rows.append(
                (
                    rng.choice([estimate] * 9 + [None, -1.0, 0.0, 150.0]),
                    _perturb_footprint(rng, shape),
                )
            )
    unmatched = [_make_house(rng, 10 + 45 * n, -40) for n in range(12)]
    rows += [
        (15.0, shape)
        for shape in [
            *unmatched,
            *unmatched[:1] * 8,
            box(-53, 217, -48, 222),
            box(9e4, 9e4, 9e4 + 9, 9e4 + 9),
            None,
        ]
    ]
    rng.shuffle(rows)
    return [
        (n + 1, height, _lonlat(shape, rng.choice([0, 0, None, 4326])))
        for n, (height, shape) in enumerate(rows)
    ]


def _zones(rng):
    def make_cell(west, south, east, north):
        """Build a rectangle with zigzag edges that depend only on position, so adjacent cells share a boundary."""
        outline = []
        for (x1, y1), (x2, y2) in Shape.line(*ring(west, south, east, north)).edges:
            steps = (abs(x2 - x1) + abs(y2 - y1)) // 20
            outline += [
                (x1 + (x2 - x1) * n // steps, y1 + (y2 - y1) * n // steps)
                for n in range(steps)
            ]
        return polygon(
            *(
                (x - 10.3 + 4 * (y // 20 % 2), y - 12.7 + 5 * (x // 20 % 2))
                for x, y in outline
            )
        )

    shapes = [
        make_cell(160 * i, 160 * j, 160 * i + 160, 160 * j + 160)
        for i in range(4)
        for j in range(3)
    ]
    enclave = ring(40, 40, 90, 90)
    shapes[0] = Shape([[shapes[0].rings[0], enclave], [ring(900, 880, 990, 990)]])
    shapes += [
        Shape([[enclave]]),
        make_cell(0, 480, 2400, 640),
        box(100, 100, 260, 220),
        box(2000, -900, 2200, -700),
    ]
    zones = [
        (
            f"Mahalle {n}",
            10,
            rng.choice([None, 0.0, *map(float, range(100, 900, 70))]),
            shape,
        )
        for n, shape in enumerate(shapes)
    ]
    city = make_star(300, 300, 420, 400, dent=0.97)
    zones += [
        (None, 10, 50.0, polygon((0, 55), (80, 55), (30, 55))),
        ("Nowhere", 10, 70.0, None),
        (CITY, 10, 20.0, box(590, 280, 700, 360)),
        (CITY, 4, 9000.0, Shape([[city.rings[0], ring(195, 195, 305, 305)]])),
        ("Ilvaren", 4, None, box(-200, -200, 100, 100)),
        ("West", 6, 4000.0, make_cell(0, 0, 320, 480)),
        ("East", 6, 4000.0, make_cell(320, 0, 640, 480)),
        ("Old", 6, None, box(200, 30, 450, 250)),
        ("Far", 6, 1.0, box(5000, 5000, 5100, 5100)),
        ("Lost", 6, 1.0, None),
        ("Country", 2, 1e6, make_star(0, 0, 9e5, 90)),
        ("Unranked", None, 5.0, box(0, 0, 150, 150)),
    ]
    rng.shuffle(zones)
    return [(5 * n + 2, *zone[:-1], _lonlat(zone[-1])) for n, zone in enumerate(zones)]


def _make_edits(rng, buildings):
    rows, start = [], datetime(2025, 1, 1, tzinfo=UTC)
    for edit_id in rng.sample(range(1, 1000), 220):
        building_id = rng.choice(
            [buildings[0][0], rng.choice(buildings)[0], rng.randint(9000, 9020)]
        )
        edited_at = start + timedelta(hours=6 * rng.randint(0, 30))
        published_at = edited_at + timedelta(hours=rng.choice([0, 1, 1, 24, 25, 200]))
        edit_type = rng.choice(["create", "modify", "modify", "Delete", "delete"])
        shape = rng.choice(
            [_make_house(rng, rng.randint(0, SIDE), rng.randint(0, SIDE))] * 9 + [None]
        )
        state = (
            "house",
            rng.choice([None, -1.0, math.nan, 6.0, 12.0, 18.0, 24.0, 120.0]),
            _flat(shape),
        )
        rows.append(
            (
                edit_id,
                building_id,
                edit_type,
                rng.randint(1, 4),
                edited_at,
                published_at,
                *((None,) * 3 if edit_type == "delete" else state),
            )
        )
    return rows + rng.sample(rows, 25)


def geojson_feature(coordinates, kind="Polygon", **properties):
    return json.dumps(
        {
            "type": "Feature",
            "properties": properties,
            "geometry": {"type": kind, "coordinates": coordinates},
        }
    )


def _make_tile_lines(rng, outlines):
    def make_feature(shape, **overrides):
        members = shape.mapped(in_degrees).members
        properties = {
            "height": rng.choice([-1, 0, 9.5, 12, "12", None]),
            "confidence": rng.random(),
            **overrides,
        }
        return (
            geojson_feature(members[0], **properties)
            if len(members) == 1
            else geojson_feature(members, "MultiPolygon", **properties)
        )

    lines = [
        make_feature(_perturb_footprint(rng, shape))
        for shape in outlines
        if rng.random() < 0.8
    ]
    lines += [make_feature(_make_house(rng, 5 + 16 * n, 612)) for n in range(30)]
    lines += [
        make_feature(
            polygon((250, 52), (270, 66), (270, 52), (250, 68)),
            note='"type": "Point" ' * 300,
        )
    ]
    square = [list(in_degrees(*corner)) for corner in ring(450, 54, 460, 64)]
    lines += lines[-3:] * 4 + [
        geojson_feature([square[:-1]]),
        geojson_feature([[[*corner, 7] for corner in square]]),
        geojson_feature([[square[0], square[1], square[0]]]),
        geojson_feature([[*square[:2], [28.3, None], *square[3:]]]),
        geojson_feature(square[0], "Point"),
        geojson_feature([]),
        geojson_feature([square])[:-9],
        "<error>transfer broke off</error>",
        " ",
        None,
    ]
    urls = [
        f"https://tiles.example/{name}.geojsonl"
        for name in ("a", "a", "b,1", "c", "foreign", "unlisted")
    ]
    return [
        (3 * n, rng.choice(urls) if n < 150 else urls[n % 4], line)
        for n, line in enumerate(lines)
    ]


def _make_manifest():
    tiles = {
        "a": "Turkey",
        "b,1": "Turkey",
        "c": "Turkey",
        "absent": "Turkey",
        "foreign": "Turkey ",
    }
    rows = [
        (f"https://tiles.example/{name}.geojsonl", location, date(2024, 5, 1))
        for name, location in tiles.items()
    ]
    return [
        *rows,
        rows[0],
        (rows[2][0], 'Oskaria, "Republic" of', None),
        (None, "Turkey", None),
        (rows[4][0], None, None),
    ]


def _make_places(rng):
    labels = [
        "Outdoors > Park",
        "Food > Eatery > Grill",
        "Food > Bakery",
        "Shops",
        "outdoors > Pond",
        None,
    ]
    records = []
    for n in range(260):
        longitude, latitude = in_degrees(
            *(
                (250, 250)
                if n % 9 == 0
                else (rng.uniform(-80, 700), rng.uniform(-80, 700))
            )
        )
        records.append(
            {
                "fsq_place_id": rng.choice(
                    [f"p{n}"] * 8 + [f"p{n // 2}", f"Ü{n}", "", None]
                ),
                "name": rng.choice(
                    [
                        "Işık Fırın",
                        " IŞIK  FIRIN",
                        "Çay Evi",
                        "",
                        " ",
                        None,
                        f'It\'s "no."\n{n} \U0001f375',
                    ]
                ),
                "latitude": latitude,
                "longitude": longitude,
                "address": rng.choice(["", " ", None, "1 Örnek Sokak"]),
                "country": rng.choice(["TR", "TR", "tr", "", None]),
                "date_refreshed": rng.choice(
                    [None, date(2023, 1, 1), date(2024, 2, 2)]
                ),
                "date_closed": rng.choice([None] * 6 + [date(2022, 3, 3)]),
                "fsq_category_ids": rng.choice([None, [], ["a", "a"]]),
                "fsq_category_labels": rng.choice(
                    [None, *(rng.choices(labels, k=size) for size in (0, 1, 1, 2, 3))]
                ),
            }
        )
    landmarks = [
        (110, 95, "Health > Hospital"),
        (930, 910, "Health > Hospital"),
        (5000, 0, "Health > Hospital"),
    ]
    landmarks += [
        (480, 510, "Safety > Fire Station"),
        (5, 190, "Safety > Fire Station"),
        (90_000, 40_000, "Outdoors > Park"),
    ]
    for n, (x, y, label) in enumerate(landmarks):
        longitude, latitude = in_degrees(x, y)
        records.append(
            {
                "fsq_place_id": f"l{n}",
                "name": "Uzun " * 9000,
                "latitude": latitude,
                "longitude": longitude,
                "fsq_category_labels": [label],
            }
        )
    edge_coords = [
        (None, 28.0),
        (math.nan, 28.0),
        (0.0, 28.0),
        (28.3, 39.4),
        (95.0, 28.0),
        (90.0, 180.0),
        (-33.25, -73.5),
        (STUDY_BOX.south, STUDY_BOX.east),
    ]
    records += [
        {"fsq_place_id": f"s{n}", "latitude": p[0], "longitude": p[1]}
        for n, p in enumerate(edge_coords)
    ]
    return [
        [record.get(name) for name in ATTRIBUTES] for record in records + records[:20]
    ]


def write_table(folder: Path, name: str, columns: str, rows) -> None:
    schema = pa.schema(
        [
            (column.split()[0], _TYPES[column.split()[1]])
            for column in columns.split(",")
        ]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, folder / f"{name}.parquet")


def write_town(folder: Path, seed: int = 1) -> Path:
    rng = random.Random(seed)
    outlines = _make_outlines(rng)
    buildings = _buildings(rng, outlines)
    state_ddl = "building_type string, height double, geom shape"
    road_ddl = "id bigint, way_id bigint, class string, highway string, tunnel int, bridge int, name string"
    edit_ddl = "edit_id bigint, building_id bigint, edit_type string, editor_id bigint"
    tables = {
        "admin_zones": (
            "fid bigint, name string, admin_level int, population double, geom shape",
            _zones(rng),
        ),
        "road_segments": (f"{road_ddl}, geom shape", _make_roads(rng)),
        "buildings": (f"id bigint, {state_ddl}", buildings),
        "height_footprints": (
            "ogc_fid bigint, height double, geom shape",
            _make_height_footprints(rng, outlines, buildings),
        ),
        "building_edits": (
            f"{edit_ddl}, edited_at timestamp, published_at timestamp, {state_ddl}",
            _make_edits(rng, buildings),
        ),
        "tile_manifest": (
            "url string, location string, upload_date date",
            _make_manifest(),
        ),
        "tile_lines": (
            "line_id bigint, url string, line string",
            _make_tile_lines(rng, outlines),
        ),
        "places": (
            ",".join(f"{name} {dtype}" for name, dtype in ATTRIBUTES.items()),
            _make_places(rng),
        ),
    }
    for name, (columns, rows) in tables.items():
        write_table(folder, name, columns, rows)
    return folder
