"""End-to-end pipeline for one city, with persisted stages that resume after an interruption and refresh on change."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fallreach.functions.geometry import LON_LAT, WEB_MERCATOR
from fallreach.operators.ids import assign_ids
from fallreach.operators.shapes import set_crs
from fallreach.operators.spatial_join import flag_overlap, obstacles
from fallreach.plans import conflation, exposure, hexagons
from fallreach.plans.roads import LITERAL_EXCLUDED_CLASSES
from fallreach.plans.zones import TWO_FACTOR, IndicatorCalculator, select_zones
from fallreach.session import Once, run_concurrently
from fallreach.sources.catalog import Schema
from fallreach.sources.layers import Layer
from fallreach.sources.stages import Stages, Versioned, files_version
from fallreach.sources.tables import Tables, require_columns

STUDY_CITY = "İlvaren"


class InputTables(NamedTuple):
    """Names of the four source tables that a city's data is extracted from."""

    zones: str = "admin_zones"
    roads: str = "road_segments"
    buildings: str = "buildings"
    height_footprints: str = "height_footprints"


def _cuts(
    zones: DataFrame,
    roads: DataFrame,
    buildings: DataFrame,
    height_footprints: DataFrame,
    city: str,
) -> dict[str, Callable[[], DataFrame]]:
    """Return callables that filter the stored roads, buildings and heights to a city, each in its own CRS."""
    mercator_index, lonlat_index = (
        conflation.region_index(set_crs(zones, LON_LAT), city, srid)
        for srid in (WEB_MERCATOR, LON_LAT)
    )
    heights = set_crs(height_footprints, LON_LAT).withColumnRenamed("ogc_fid", "id")
    return {
        "roads": lambda: mercator_index.keep_meeting(
            set_crs(roads, WEB_MERCATOR), stored=True
        ),
        "buildings": lambda: mercator_index.keep_meeting(
            set_crs(buildings, WEB_MERCATOR), stored=True
        ),
        "heights": lambda: lonlat_index.keep_meeting(heights, stored=True),
    }


def create_city_tables(
    spark: SparkSession,
    inputs: InputTables,
    city: str,
    schema: str,
    replace: bool = False,
) -> None:
    """Extract a city from catalog tables into `city_roads`, `city_buildings` and `city_heights` in `schema`.

    If any of the three exists, nothing is written unless `replace` is set.
    """
    target = Schema(spark, schema).create_if_absent()
    extractors = {
        f"city_{name}": extractor
        for name, extractor in _cuts(*map(spark.table, inputs), city).items()
    }
    if not replace:
        target.require_absent(*extractors)

    def write_table(table: str) -> None:
        target.write(table, extractors[table](), replace)

    run_concurrently(spark, *(partial(write_table, table) for table in extractors))


class Settings(NamedTuple):
    """Analysis parameters; see `road_points`, `prune_points`, `zone_report` and `hex_aggregate`."""

    roads_per_building: int = exposure.ROADS_PER_BUILDING
    excluded: Sequence[str] = LITERAL_EXCLUDED_CLASSES
    match: str = "coordinates"
    weights: Mapping[str, float] = TWO_FACTOR
    resolution: int = hexagons.RESOLUTION


# Required columns for each pipeline input.
_INPUT_COLUMNS = {
    "zones": ("fid", "name", "admin_level", "population", "geom"),
    "all_roads": ("id", "class", "highway", "tunnel", "bridge", "name", "geom"),
    "all_buildings": ("id", "height", "geom"),
    "all_heights": ("ogc_fid", "height", "geom"),
}


def _flag_overlapping_heights(heights: DataFrame, buildings: DataFrame) -> DataFrame:
    return flag_overlap(heights, obstacles(buildings, stored=True))


def _update_building_heights(buildings: DataFrame, heights: DataFrame) -> DataFrame:
    return conflation.transfer_heights(buildings, heights, stored=True)


def _merge_buildings(updated: DataFrame, flagged: DataFrame) -> DataFrame:
    return conflation.append_unmatched(updated, flagged.filter("NOT osm"), "heights")


def _build_connector_lines(points: DataFrame) -> DataFrame:
    return assign_ids(exposure.connector_lines(points), "line_id")


def _find_blocked_lines(points: DataFrame, buildings: DataFrame) -> DataFrame:
    return exposure.blocked_lines(
        exposure.connector_lines(points), obstacles(buildings, stored=True)
    )


def _build_road_profile(roads: DataFrame, points: DataFrame) -> DataFrame:
    return exposure.floor_road_distance(exposure.road_profile(roads, points))


def _build_zone_report(
    indicators: IndicatorCalculator,
    built: DataFrame,
    streets: DataFrame,
    points: DataFrame,
    weights: Mapping[str, float],
) -> DataFrame:
    return indicators.report(
        weights, lambda: built, lambda: streets, lambda: indicators.of_points(points)
    )


class CityRun:
    """Analysis pipeline for one city that persists each stage as a layer in `folder`.

    A stage is reused if its output is complete and was built from the same inputs and settings. Otherwise it
    is recomputed, along with its downstream stages. The results therefore always match a full run, without
    recomputing up-to-date stages. `stages.outcomes` records which stages were recomputed and why.

    A plain DataFrame input needs an extra scan for change detection; a `Versioned` input does not.
    A folder can only be reused for the city that was first analysed in it.
    """

    def __init__(
        self,
        zones: DataFrame | Versioned,
        roads: DataFrame | Versioned,
        buildings: DataFrame | Versioned,
        height_footprints: DataFrame | Versioned,
        city: str,
        folder: str,
        settings: Settings = Settings(),
    ):
        inputs = zones, roads, buildings, height_footprints
        layers = [
            source.rows if isinstance(source, Versioned) else source
            for source in inputs
        ]
        for layer, (name, columns) in zip(layers, _INPUT_COLUMNS.items()):
            require_columns(layer, name.removeprefix("all_"), columns)
        self.spark = layers[0].sparkSession
        self.city = city
        self.settings = settings
        self.stages = Stages(self.spark, folder)
        self._cuts = _cuts(*layers, city)
        self._indicators = Once(
            lambda: IndicatorCalculator(set_crs(layers[0], LON_LAT))
        )
        # Extraction uses only the city's outline from the zones, so population updates invalidate only zone stages.
        sources = dict(
            zip(_INPUT_COLUMNS, inputs),
            outline=select_zones(layers[0], city).select("geom"),
        )
        versioned = run_concurrently(
            self.spark, *(partial(Versioned.of, source) for source in sources.values())
        )
        self._known: dict[str, Versioned] = dict(zip(sources, versioned))

    @classmethod
    def of(
        cls, tables: Tables, city: str, folder: str, settings: Settings = Settings()
    ) -> "CityRun":
        """Create a run from a folder of input tables. A table counts as changed if any of its files has changed."""

        def load_versioned_table(name: str) -> Versioned:
            version = files_version(tables.spark, tables.path(name))
            return Versioned(tables.as_stored(name), version)

        inputs = run_concurrently(
            tables.spark,
            *(partial(load_versioned_table, name) for name in InputTables()),
        )
        return cls(*inputs, city, folder, settings)

    @property
    def row_counts(self) -> dict[str, int]:
        """The persisted row count of each stage that this run has processed so far."""
        return {
            stage: outcome.row_count for stage, outcome in self.stages.outcomes.items()
        }

    def layer(self, stage: str) -> Layer:
        """Return the persisted output of a stage."""
        return self.stages.layer(stage)

    def _stage(
        self,
        name: str,
        compute: Callable[..., DataFrame],
        *dependencies: str,
        **parameters: object,
    ) -> DataFrame:
        """Return a stage's output, computing it if missing or stale. `dependencies` names inputs and upstream stages."""
        inputs = {source: self._known[source] for source in dependencies}
        self._known[name] = self.stages.up_to_date(name, compute, inputs, parameters)
        return self._known[name].rows

    def _cut(self, name: str) -> DataFrame:
        return self._stage(
            name,
            lambda *_, city: self._cuts[name](),
            "outline",
            f"all_{name}",
            city=self.city,
        )

    def extract(self) -> list[DataFrame]:
        """Persist and return the city's roads, buildings and height footprints."""
        if any(
            record["parameters"]["city"] != self.city
            for record in map(self.stages.record, self._cuts)
            if record
        ):
            raise ValueError(
                f"{self.stages.folder} belongs to the analysis of another city"
            )
        return run_concurrently(
            self.spark, *(partial(self._cut, name) for name in self._cuts)
        )

    def conflate(self) -> DataFrame:
        """Persist and return the merged buildings. Overlap flags are persisted before any footprints are appended."""
        self.extract()
        run_concurrently(
            self.spark,
            lambda: self._stage(
                "flagged_heights", _flag_overlapping_heights, "heights", "buildings"
            ),
            lambda: self._stage(
                "updated_buildings", _update_building_heights, "buildings", "heights"
            ),
        )
        return self._stage(
            "merged_buildings", _merge_buildings, "updated_buildings", "flagged_heights"
        )

    def _zone_stage(
        self,
        name: str,
        compute: Callable[..., DataFrame],
        *dependencies: str,
        **parameters: object,
    ) -> DataFrame:
        """Run a stage that also depends on the zones, passing it the shared `IndicatorCalculator`."""

        def compute_with_indicators(
            _: DataFrame, *layers: DataFrame, **kwargs: object
        ) -> DataFrame:
            return compute(self._indicators(), *layers, **kwargs)

        return self._stage(
            name, compute_with_indicators, "zones", *dependencies, **parameters
        )

    def _profile_roads(self) -> None:
        self._stage("profiled_roads", _build_road_profile, "roads", "road_points")
        self._zone_stage(
            "zone_streets", IndicatorCalculator.of_streets, "profiled_roads"
        )

    def _remove_shielded(self) -> None:
        run_stage = self._stage
        match = self.settings.match
        run_concurrently(
            self.spark,
            lambda: run_stage("connector_lines", _build_connector_lines, "road_points"),
            lambda: run_stage(
                "blocked_lines", _find_blocked_lines, "road_points", "merged_buildings"
            ),
        )
        run_concurrently(
            self.spark,
            lambda: run_stage(
                "unobstructed_points",
                exposure.prune_points,
                "road_points",
                "blocked_lines",
                match=match,
            ),
            lambda: run_stage(
                "unobstructed_lines",
                exposure.prune_lines,
                "connector_lines",
                "blocked_lines",
            ),
        )

    def _analyse_streets(self) -> None:
        k = self.settings.roads_per_building
        excluded = self.settings.excluded
        self._stage(
            "road_points",
            exposure.road_points,
            "merged_buildings",
            "roads",
            k=k,
            excluded=excluded,
        )
        run_concurrently(self.spark, self._profile_roads, self._remove_shielded)

    def run(self) -> DataFrame:
        """Bring every stage up to date, running independent ones concurrently, and return the persisted zone report."""
        if self._known["outline"].rows.isEmpty():
            raise ValueError(f"no zone is named {self.city!r}")
        self.conflate()
        count_buildings = partial(
            self._zone_stage,
            "zone_buildings",
            IndicatorCalculator.of_buildings,
            "merged_buildings",
        )
        run_concurrently(self.spark, self._analyse_streets, count_buildings)
        weights = dict(self.settings.weights)
        resolution = self.settings.resolution
        report_inputs = "zone_buildings", "zone_streets", "unobstructed_points"
        report, _ = run_concurrently(
            self.spark,
            lambda: self._zone_stage(
                "zone_report", _build_zone_report, *report_inputs, weights=weights
            ),
            lambda: self._stage(
                "hexagons",
                hexagons.hex_aggregate,
                "unobstructed_points",
                resolution=resolution,
            ),
        )
        return report
