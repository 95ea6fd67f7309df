"""Streaming jobs for building edits. Duplicate and out-of-order events do not affect the results."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from fallreach.functions.geometry import WEB_MERCATOR
from fallreach.functions.values import (
    is_positive_height,
    round_for_comparison,
    valid_height_or_null,
)
from fallreach.operators.ranking import latest_per_key, scan_in_order
from fallreach.operators.shapes import set_crs, with_centroid
from fallreach.plans.edits import EDIT_ORDER, edit_events, snapshot_events
from fallreach.plans.exposure import StreetMatcher, exposure_ratio
from fallreach.plans.zones import NEIGHBOURHOOD, select_zones, build_zone_index
from fallreach.session import checkpoint
from fallreach.sources.keyed_layers import (
    KeyedLayer,
    LastWriteWinsLayer,
    in_buckets,
    compact_latest_folders,
    filter_by_keys,
)
from fallreach.streaming.jobs import StreamJob, deduplicate_stream

ALERT_RATIO = 5.0
JUMP_FACTOR = 2.0


class ExposureAlerts(StreamJob):
    """Emit an alert exactly once for each edit that leaves a building's road exposure ratio at or above a threshold."""

    table = "building_edits"

    def __init__(self, roads: DataFrame, folder: str, min_ratio: float = ALERT_RATIO):
        super().__init__(roads.sparkSession, folder)
        self._alerts = self.layer("alerts")
        self._matcher = StreetMatcher(roads)
        self._least_ratio = min_ratio

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            set_crs(stream_df.filter("edit_type != 'delete'"), WEB_MERCATOR), "edit_id"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        edits = checkpoint(batch_df)
        points = self._matcher.points(
            edits.selectExpr("edit_id AS id", "height", "geom")
        )
        high_exposure_df = exposure_ratio(points).filter(
            round_for_comparison("ratio") >= self._least_ratio
        )
        alerts = high_exposure_df.withColumnRenamed("building_id", "edit_id").join(
            edits, "edit_id"
        )
        columns = (
            "edit_id",
            "road_id",
            "building_id",
            "edited_at",
            "distance_to_road",
            "ratio",
        )
        self._alerts.write(alerts.select(*columns), "append", str(batch_id))

    def result(self) -> DataFrame:
        return self._alerts.read()


class ZoneBuildingStock(StreamJob):
    """Incrementally maintain the building count and mean height for each neighbourhood.

    Only edited buildings are reassigned to zones, and only the totals of their old and new zones are
    updated. Heights are summed as decimals, grouped by `magnitude` (powers of 65,536), so rounding
    errors do not accumulate and outliers do not cause overflow.
    """

    table = "building_edits"

    def __init__(self, zones: DataFrame, buildings: DataFrame, folder: str):
        super().__init__(zones.sparkSession, folder)
        self._stock = KeyedLayer(self.layer("stock"), ["id"], EDIT_ORDER)
        self.totals = LastWriteWinsLayer(self.layer("totals"), ["fid", "magnitude"])
        self._buildings = buildings
        self._index = build_zone_index(zones, NEIGHBOURHOOD)
        self._neighbourhoods = select_zones(zones, admin_level=NEIGHBOURHOOD).select(
            "fid"
        )

    def _placed(self, events: DataFrame) -> DataFrame:
        """Replace each geometry with the `fids` of zones containing its centroid. Expects one event per building."""
        state_columns = ["id", *EDIT_ORDER, "height"]
        centroids = with_centroid(events.withColumn("height", valid_height_or_null()))
        centroids = checkpoint(
            centroids.select(*state_columns, "deleted", "centroid_x", "centroid_y")
        )
        zone_matches = self._index.locate(
            centroids.filter("NOT deleted"), "centroid_x", "centroid_y"
        )
        combined_df = centroids.unionByName(zone_matches, allowMissingColumns=True)
        return combined_df.groupBy(state_columns).agg(expr("collect_list(fid) AS fids"))

    def _adjust(self, new_states: DataFrame, old_states: DataFrame, label: str) -> None:
        """Upsert zone totals and building states. Totals are written first, while the old states are still readable."""
        signed_states = new_states.selectExpr("fids", "height", "1 AS sign").union(
            old_states.selectExpr("fids", "height", "-1")
        )
        magnitude = "int(log(65536, greatest(height, 1))) AS magnitude"
        deltas = signed_states.selectExpr(
            "explode(fids) AS fid", magnitude, "sign", "height"
        ).selectExpr(
            "fid",
            "magnitude",
            "sign AS buildings",
            "if(height IS NULL, 0, sign) AS measured",
            "cast(sign * height * pow(65536, -magnitude) AS decimal(38, 18)) AS heights",
        )
        sum_exprs = [F.sum(name).alias(name) for name in deltas.columns[2:]]
        updates = checkpoint(deltas.groupBy("fid", "magnitude").agg(*sum_exprs))
        if self.totals.layer.exists():
            updates = (
                updates.unionByName(self.totals.look_up(updates))
                .groupBy("fid", "magnitude")
                .agg(*sum_exprs)
            )
        self.totals.put(updates, label)
        self._stock.put(new_states, label)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        if not self._stock.layer.exists():
            snapshot = checkpoint(self._placed(snapshot_events(self._buildings)))
            self._adjust(snapshot, snapshot.limit(0), "snapshot")
        return edit_events(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_states = checkpoint(
            self._placed(latest_per_key(batch_df, ["id"], EDIT_ORDER))
        )
        existing_states = checkpoint(self._stock.look_up(incoming_states))
        new_states = self._stock.newer(incoming_states, existing_states)
        self._adjust(
            new_states, existing_states.join(new_states, "id", "semi"), str(batch_id)
        )

    def result(self) -> DataFrame:
        totals = self._neighbourhoods.unionByName(
            self.totals.read().filter("buildings > 0"), allowMissingColumns=True
        )
        return totals.groupBy("fid").agg(
            expr("coalesce(sum(buildings), 0) AS num_buildings"),
            expr(
                "try_divide(sum(heights * pow(65536, magnitude)), sum(measured)) AS avg_height"
            ),
        )


class HeightJumps(StreamJob):
    """Flag edits that change a building's height by at least `factor` (by default, doubling or halving it).

    A late-arriving edit can fall between any two earlier ones, so the full height history is stored, bucketed
    by building. Each batch writes flags only for its own readings and for their immediate successors.
    """

    table = "building_edits"

    def __init__(self, buildings: DataFrame, folder: str, factor: float = JUMP_FACTOR):
        super().__init__(buildings.sparkSession, folder)
        self._readings, self.verdicts = self.layer("readings"), LastWriteWinsLayer(
            self.layer("verdicts"), ["edit_id"]
        )
        self._first_readings = buildings.filter(is_positive_height()).selectExpr(
            "id AS building_id", "height"
        )
        self._is_jump = f"height >= {factor}D * previous_height OR {factor}D * height <= previous_height"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        readings = stream_df.filter(
            expr("edit_type != 'delete'") & is_positive_height()
        )
        return deduplicate_stream(
            readings.select("building_id", *EDIT_ORDER, "editor_id", "height"),
            "edit_id",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_readings = checkpoint(batch_df).withColumn(
            "batch", lit(batch_id).cast("bigint")
        )
        append_df = (
            new_readings
            if batch_id
            else new_readings.unionByName(
                self._first_readings, allowMissingColumns=True
            )
        )
        bucket_by_building = partial(in_buckets, keys=["building_id"])
        self._readings.write(bucket_by_building(append_df), "append", str(batch_id))
        compact_latest_folders(self._readings, bucket_by_building)
        flagged_df = scan_in_order(
            checkpoint(
                filter_by_keys(
                    self._readings.read(), new_readings.select("building_id")
                )
            ),
            ["building_id"],
            EDIT_ORDER,
            previous={"previous_height": col("height"), "previous_batch": col("batch")},
        ).withColumn("suspect", expr(self._is_jump))
        updates = flagged_df.filter(
            f"if(batch = {batch_id}, suspect, previous_batch = {batch_id})"
        )
        columns = (
            "edit_id",
            "building_id",
            "editor_id",
            "previous_height",
            "height",
            "suspect",
        )
        self.verdicts.put(updates.select(*columns), str(batch_id))

    def result(self) -> DataFrame:
        return self.verdicts.read().filter("suspect").drop("suspect")
