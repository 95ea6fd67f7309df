"""Exact streaming distinct counts per zone.

Each row is expanded into facts such as "this editor was active in this district on this day". The facts
are deduplicated in Spark's state store and then aggregated. The state is keyed by fact rather than
by zone, so a hot zone is spread across all partitions. There is no watermark, because duplicates
and late rows must be handled the same way regardless of when they arrive.

Rows are assigned to zones per micro-batch in a separate query, because measuring skew and salting hot
cells requires a batch DataFrame. The aggregation query reads the facts that the first query writes.
"""

from abc import abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from fallreach.functions.geometry import LON_LAT, WEB_MERCATOR
from fallreach.operators.shapes import centroids
from fallreach.plans.zones import DISTRICT, NEIGHBOURHOOD, build_zone_index
from fallreach.session import checkpoint
from fallreach.sources import files
from fallreach.sources.keyed_layers import LastWriteWinsLayer
from fallreach.sources.places import clean_places_with_id
from fallreach.streaming.jobs import StreamJob, deduplicate_stream

# An edit is late if it is published more than this many hours after it was made.
LATENESS_THRESHOLD_HOURS = 24


class ChainedQueries(NamedTuple):
    """A job's two streaming queries, awaited and stopped together."""

    locating: StreamingQuery
    counting: StreamingQuery

    def awaitTermination(self) -> None:
        """Block until both queries terminate. If either fails, stop the other."""
        try:
            while not all([query.awaitTermination(1) for query in self]):
                pass
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self:
            query.stop()


class _ZoneCounts(StreamJob):
    """Base job that aggregates `totals` over distinct facts grouped by `keys` and upserts the changed rows."""

    admin_level: int
    srid = WEB_MERCATOR
    fact_schema: str
    keys: Sequence[str]
    totals: Sequence[str]

    def __init__(self, zones: DataFrame, folder: str):
        super().__init__(zones.sparkSession, folder)
        self._index = build_zone_index(zones, self.admin_level, srid=self.srid)
        self._facts, self._counts = self.layer("facts"), LastWriteWinsLayer(
            self.layer("counts"), self.keys
        )

    @abstractmethod
    def facts(self, batch_df: DataFrame) -> DataFrame:
        """Convert a micro-batch into per-zone facts matching `fact_schema`."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._facts.write(self.facts(batch_df), "append", str(batch_id))

    def store_counts(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert the aggregates updated by one micro-batch of facts."""
        self._counts.put(checkpoint(updates_df), str(batch_id))

    def start(
        self, stream_df: DataFrame, state_partitions: int | None = None, **trigger
    ) -> ChainedQueries:
        locating_query = super().start(stream_df, **trigger)
        if trigger.get("availableNow"):
            locating_query.awaitTermination()
        # Facts left behind by a failed write are still valid, and deduplication prevents double counting.
        facts_df = self.spark.readStream.schema(self.fact_schema).parquet(
            f"{files.literal(self._facts.path)}/*"
        )
        counts_df = (
            deduplicate_stream(facts_df, *facts_df.columns)
            .groupBy(*self.keys)
            .agg(*map(expr, self.totals))
        )
        writer = counts_df.writeStream.outputMode("update").foreachBatch(
            self.store_counts
        )
        return ChainedQueries(
            locating_query, self._launch(writer, "counting", state_partitions, trigger)
        )

    def result(self) -> DataFrame:
        return self._counts.read()


class PlaceZoneCounts(_ZoneCounts):
    """Counts distinct and closed places per neighbourhood from a stream of raw place records."""

    table, admin_level, srid, keys = "places", NEIGHBOURHOOD, LON_LAT, ("fid",)
    fact_schema = "fid bigint, fact string, place string, day date"
    totals = (
        "count(place) FILTER (WHERE fact = 'seen') AS place_count",
        "count(place) FILTER (WHERE fact = 'closed') AS closed_count",
        "max(day) AS last_refreshed",
    )

    def facts(self, batch_df: DataFrame) -> DataFrame:
        facts_sql = """inline(array(
            struct('seen' AS fact, fsq_place_id AS place, date(null) AS day),
            struct('closed' AS fact, if(date_closed IS NULL, null, fsq_place_id) AS place, date(null) AS day),
            struct('refreshed' AS fact, string(null) AS place, date_refreshed AS day)))"""
        located_df = self._index.locate(
            clean_places_with_id(batch_df), "longitude", "latitude"
        )
        return located_df.selectExpr("bigint(fid) AS fid", facts_sql)


class EditActivity(_ZoneCounts):
    """Counts edits, edited buildings and editors per district and UTC day; late edits are counted separately."""

    table, admin_level, keys = "building_edits", DISTRICT, ("fid", "edit_day")
    fact_schema = "fid bigint, edit_day date, fact string, subject bigint"
    subjects = {
        "edits": "edit_id",
        "building_count": "building_id",
        "editors": "editor_id",
    }
    totals = [
        f"count_if(fact = '{fact}') AS {fact}" for fact in (*subjects, "late_edits")
    ]

    def facts(self, batch_df: DataFrame) -> DataFrame:
        on_time_sql = ", ".join(
            f"struct('{fact}' AS fact, {subject} AS subject)"
            for fact, subject in self.subjects.items()
        )
        is_late = f"unix_micros(published_at) - unix_micros(edited_at) > {LATENESS_THRESHOLD_HOURS} * 3600000000"
        facts_col = expr(
            f"if({is_late}, array(struct('late_edits' AS fact, edit_id AS subject)), array({on_time_sql}))"
        )
        utc_day = expr(
            "date_from_unix_date(int(floor(unix_seconds(edited_at) / 86400)))"
        )
        edits_df = centroids(
            batch_df, utc_day.alias("edit_day"), facts_col.alias("facts")
        )
        return self._index.locate(edits_df).selectExpr(
            "bigint(fid) AS fid", "edit_day", "inline(facts)"
        )
