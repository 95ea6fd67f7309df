"""In-memory input tables and pure-Python reference implementations of shared pipeline stages."""

import json
import math
import re
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import combinations
from pathlib import Path
from types import SimpleNamespace as Record

import pyarrow.parquet as pq

from tests.support.planar import (
    BruteForceIndex,
    Shape,
    segments_cross,
    to_lonlat,
    to_map,
    turn,
)
from tests.support.rows import group_by, mean, ratio
from tests.support.town import CITY

NON_VEHICLE_CLASSES = ("cycleway", "footway", "pedestrian", "steps")


def is_valid_height(height):
    return height is not None and 0 <= height < math.inf


def fold(name):
    return re.sub(
        r"[ \t\n\r\f\v]+", " ", re.sub("[İIı]", "i", name or "").lower()
    ).strip(" ")


def join_non_null(texts):
    return (
        None if texts is None else "|".join(text for text in texts if text is not None)
    )


def road_filter_reason(road):
    reasons = {
        "class": getattr(road, "class") != "highway",
        "highway": road.highway in (None, "", "".join(NON_VEHICLE_CLASSES)),
        "tunnel": road.tunnel != 0,
        "bridge": road.bridge != 0,
        "no_name": road.name is None,
        "tunnel_name": "tünel" in (road.name or "").lower(),
        "kept_path": road.highway in NON_VEHICLE_CLASSES,
    }
    return next((reason for reason, applies in reasons.items() if applies), "kept_road")


def _reject_json_constant(constant):
    raise ValueError(constant)


def _is_valid_coordinate_array(value, depth):
    if depth:
        return (
            isinstance(value, list)
            and bool(value)
            and all(_is_valid_coordinate_array(item, depth - 1) for item in value)
        )
    is_numeric = isinstance(value, list) and [
        type(coord) in (int, float) for coord in value[:2]
    ] == [True, True]
    return is_numeric and abs(value[0]) <= 180 and abs(value[1]) < 90


def validate_line(line):
    """Parse a raw GeoJSON line and return its validation status, lon/lat geometry and properties."""
    if not (line or "").strip():
        return "blank", None, None
    try:
        feature = json.loads(line, parse_constant=_reject_json_constant)
    except ValueError:
        feature = None
    if not isinstance(feature, dict):
        return "bad_json", None, None
    geometry = feature.get("geometry")
    if not isinstance(geometry, dict) or geometry.get("type") not in (
        "Polygon",
        "MultiPolygon",
    ):
        return "not_polygon", None, None
    members = (
        [geometry.get("coordinates")]
        if geometry["type"] == "Polygon"
        else geometry.get("coordinates")
    )
    if not _is_valid_coordinate_array(members, 3):
        return "bad_coordinates", None, None
    input_members = [
        [[tuple(position[:2]) for position in ring] for ring in member]
        for member in members
    ]
    shape = Shape(
        [
            [ring + ring[:1] * (ring[0] != ring[-1]) for ring in member]
            for member in input_members
        ]
    )
    if min(map(len, shape.rings)) < 4:
        return "bad_coordinates", None, None
    self_crosses = any(
        segments_cross(*e, *f)
        for ring in shape.rings
        for e, f in combinations(Shape.line(*ring).edges, 2)
    )
    status = (
        "self_crossing"
        if self_crosses
        else "ok" if shape.members == input_members else "open_ring"
    )
    return status, shape, feature.get("properties")


def find_roads_in_reach(building, roads, reach=None):
    """Return the nearest point on each road in reach, sorted by distance to the building's centroid."""
    if not building.shape or not is_valid_height(building.height):
        return []
    reach = building.height if reach is None else reach(building)
    candidates = []
    for road in roads.near(building.shape, reach):
        distance = building.shape.distance(road.shape)
        if distance <= reach:
            centroid = building.shape.centroid
            squared_distance, nearest_point, edge = road.shape.nearest(centroid)
            candidates.append(
                Record(
                    key=(building.id, road.id),
                    building=building,
                    road=road,
                    at=nearest_point,
                    shape=Shape.line(nearest_point),
                    line=Shape.line(nearest_point, centroid),
                    squared=squared_distance,
                    side=turn(*edge, centroid),
                    distance=distance,
                    ratio=building.height / max(distance, 3),
                )
            )
    return sorted(candidates, key=lambda point: (point.squared, point.road.id))


def compute_road_profile(roads, points):
    """Map each road id to its point count, mean height, mean distance and exposure."""
    profile = dict.fromkeys((road.id for road in roads), (0, None, None, None))
    for road_id, road_points in group_by(points, lambda point: point.road.id).items():
        height = mean(p.building.height for p in road_points)
        distance = mean(p.distance for p in road_points)
        profile[road_id] = len(road_points), height, distance, height / max(distance, 3)
    return profile


def _load(folder, table_name, is_lonlat=False):
    rows = [
        Record(**row)
        for row in pq.read_table(folder / f"{table_name}.parquet").to_pylist()
    ]
    for row in rows:
        row.stored = Shape.of(getattr(row, "geom", None))
        row.shape = (
            row.stored.mapped(to_map) if is_lonlat and row.stored else row.stored
        )
    return rows


@dataclass
class City:
    """A city's input tables. Rows hold geometry in the source CRS as `stored` and in EPSG:3857 as `shape`."""

    folder: Path
    zones: list
    heights: list
    roads: list
    buildings: list
    edits: list
    manifest: list
    lines: list
    records: list

    def __repr__(self):
        return f"City({self.folder})"

    @staticmethod
    def read(folder):
        lonlat_tables = (
            _load(folder, name, True) for name in ("admin_zones", "height_footprints")
        )
        other_names = (
            "road_segments",
            "buildings",
            "building_edits",
            "tile_manifest",
            "tile_lines",
            "places",
        )
        return City(
            folder, *lonlat_tables, *(_load(folder, name) for name in other_names)
        )

    def level(self, admin_level):
        return [zone for zone in self.zones if zone.admin_level == admin_level]

    @cached_property
    def built(self):
        return BruteForceIndex(self.buildings)

    @cached_property
    def neighbourhoods(self):
        return BruteForceIndex(self.level(10))

    @cached_property
    def eligible(self):
        return BruteForceIndex(
            road for road in self.roads if road_filter_reason(road).startswith("kept")
        )

    @cached_property
    def points(self):
        return [
            point
            for building in self.buildings
            for point in find_roads_in_reach(building, self.eligible)[:2]
        ]

    @cached_property
    def profile(self):
        return compute_road_profile(self.roads, self.points)

    @cached_property
    def in_sight(self):
        return {point.key: self.built.meeting(point.line) for point in self.points}

    @cached_property
    def blocked(self):
        return [point for point in self.points if len(self.in_sight[point.key]) > 1]

    @cached_property
    def clear(self):
        blocked_coords = {point.at for point in self.blocked}
        return [point for point in self.points if point.at not in blocked_coords]

    @cached_property
    def centred_in(self):
        """Map each zone's fid to the buildings whose centroid lies in that zone."""
        zone_index = BruteForceIndex(self.zones)
        buildings_by_zone = {zone.fid: [] for zone in self.zones}
        for building in self.built.rows:
            for zone in zone_index.holding(building.shape.centroid):
                buildings_by_zone[zone.fid].append(building)
        return buildings_by_zone

    @cached_property
    def report(self):
        exposed_roads = BruteForceIndex(
            road for road in self.roads if self.profile[road.id][0]
        )
        clear_points = BruteForceIndex(self.clear)
        report = {}
        for zone in self.zones:
            area_deg2, area_m2 = (
                shape and shape.area for shape in (zone.stored, zone.shape)
            )
            row = Record(fid=zone.fid, admin_level=zone.admin_level)
            row.pop_area = row.population_area = ratio(zone.population, area_deg2)
            row.built = row.exposure = row.points_area = row.area = row.points = (
                row.buildings
            ) = None
            if zone.admin_level == 10:
                candidates = clear_points.near(zone.shape, 1) if zone.shape else []
                row.built = ratio(
                    area_m2,
                    sum(
                        building.shape.area
                        for building in self.built.meeting(zone.shape)
                    ),
                )
                row.exposure = mean(
                    self.profile[road.id][3]
                    for road in exposed_roads.meeting(zone.shape)
                )
                row.points_area = ratio(
                    sum(zone.shape.holds(point.at) for point in candidates), area_deg2
                )
                row.area = ratio(area_m2, 1e6)
                row.points = sum(
                    zone.stored.holds(to_lonlat(*point.at)) for point in candidates
                )
                row.buildings = len(self.centred_in[zone.fid])
            row.calc = (row.points_area or 0) + 1e6 * (row.exposure or 0)
            report[zone.fid] = row
        return report

    @cached_property
    def footprints_on(self):
        footprint_index = BruteForceIndex(self.heights)
        return {
            building.id: footprint_index.meeting(building.shape)
            for building in self.buildings
        }

    @cached_property
    def best_matches(self):
        matches = []
        for building in (
            building for building in self.built.rows if building.shape.area > 0
        ):
            candidates = []
            for footprint in (
                f for f in self.footprints_on[building.id] if f.shape.area > 0
            ):
                intersection_area = building.shape.common_area(footprint.shape)
                iou = intersection_area / (
                    building.shape.area + footprint.shape.area - intersection_area
                )
                candidates.append(
                    (
                        building.id,
                        footprint.ogc_fid,
                        iou,
                        building.height,
                        footprint.height,
                    )
                )
            valid_matches = (match for match in candidates if round(match[2], 6) >= 0.3)
            matches += sorted(
                valid_matches, key=lambda match: (-round(match[2], 6), match[1])
            )[:1]
        return matches

    @cached_property
    def cut(self):
        """Filter roads, buildings and height footprints to those intersecting a zone named `CITY`."""
        city_zones = [zone for zone in self.zones if zone.name == CITY]
        projected_index = BruteForceIndex(city_zones)
        lonlat_index = BruteForceIndex(city_zones, "stored")
        return replace(
            self,
            roads=[road for road in self.roads if projected_index.meeting(road.shape)],
            buildings=[
                building
                for building in self.buildings
                if projected_index.meeting(building.shape)
            ],
            heights=[
                footprint
                for footprint in self.heights
                if lonlat_index.meeting(footprint.stored)
            ],
        )

    @cached_property
    def merged(self):
        """Return the city's tables with base buildings and height footprints merged."""
        footprint_index = BruteForceIndex(self.cut.heights, "stored")
        rows = []
        for building in self.cut.buildings:
            matches = footprint_index.meeting(building.shape.mapped(to_lonlat))
            height = min(
                matches, key=lambda footprint: footprint.ogc_fid, default=building
            ).height
            rows.append(
                Record(
                    source="base",
                    source_id=building.id,
                    id=building.id,
                    height=height,
                    shape=building.shape,
                )
            )
        for unmatched in (
            footprint
            for footprint in self.cut.heights
            if not self.cut.built.meeting(footprint.shape)
        ):
            rows.append(
                Record(
                    source="heights",
                    source_id=unmatched.ogc_fid,
                    id=-1 - len(rows),
                    height=unmatched.height,
                    shape=unmatched.shape,
                )
            )
        return replace(self.cut, buildings=rows)

    @cached_property
    def judged_lines(self):
        for row in self.lines:
            row.verdict, row.stored, row.properties = validate_line(row.line)
            row.shape = row.stored and row.stored.mapped(to_map)
        return self.lines

    @cached_property
    def listed_urls(self):
        return {row.url for row in self.manifest if row.location == "Turkey"} - {None}

    @cached_property
    def listed_lines(self):
        """Return the lines from the study country's files, with `osm` flagging those that intersect a building."""
        lines = [row for row in self.judged_lines if row.url in self.listed_urls]
        for row in lines:
            row.osm = bool(self.built.meeting(row.shape))
        return lines

    @cached_property
    def clean_records(self):
        return [
            Record(
                **{
                    name: None if value == "" else value
                    for name, value in vars(row).items()
                }
            )
            for row in self.records
            if 35.71056077182571 <= (row.latitude or 0) <= 42.237869676245595
            and 25.283581252371732 <= (row.longitude or 0) <= 45.21968507382431
        ]

    @cached_property
    def places(self):
        def version_sort_key(row):
            parts = (
                row.date_refreshed,
                row.date_closed,
                row.latitude,
                row.longitude,
                row.name,
            )
            return [
                (part is not None, part)
                for part in (*parts, join_non_null(row.fsq_category_labels))
            ]

        versions = group_by(
            (row for row in self.clean_records if row.fsq_place_id),
            lambda row: row.fsq_place_id,
        )
        places = [
            Record(**vars(max(rows, key=version_sort_key)))
            for rows in versions.values()
        ]
        for place in places:
            place.id, place.at = place.fsq_place_id, to_map(
                place.longitude, place.latitude
            )
            place.shape = Shape.line(place.at)
            place.labels = [
                label for label in place.fsq_category_labels or [] if label is not None
            ]
        return places

    def open_places(self, prefix=None):
        still_open = [place for place in self.places if place.date_closed is None]
        return [
            p
            for p in still_open
            if prefix is None or any(label.startswith(prefix) for label in p.labels)
        ]

    @cached_property
    def ordered_edits(self):
        deduplicated = {edit.edit_id: edit for edit in self.edits}.values()
        return sorted(deduplicated, key=lambda edit: (edit.edited_at, edit.edit_id))

    @cached_property
    def edited(self):
        """Return the tables with all building edits applied."""
        state = {
            building.id: Record(**vars(building), edit_id=None, edit_type=None)
            for building in self.buildings
        }
        state |= {
            edit.building_id: Record(**vars(edit), id=edit.building_id)
            for edit in self.ordered_edits
        }
        return replace(
            self, buildings=[row for row in state.values() if row.edit_type != "delete"]
        )
