"""Streaming ingestion of line-delimited building footprints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from fallreach.functions import geometry as G
from fallreach.operators.shapes import reproject
from fallreach.operators.skew import join_lookup
from fallreach.operators.spatial_join import flag_overlap, obstacles
from fallreach.session import checkpoint, run_concurrently
from fallreach.sources.footprints import STUDY_LOCATION, listed_urls, sorted_out
from fallreach.sources.geojson import parse_footprints
from fallreach.streaming.jobs import StreamJob


class FootprintTiles(StreamJob):
    """Ingest one location's footprints, flag overlaps with the base map and maintain per-file totals.

    Valid records are written to the `footprints` layer and invalid records to `rejected`.
    """

    table = "tile_lines"

    def __init__(
        self,
        manifest: DataFrame,
        buildings: DataFrame,
        folder: str,
        location: str = STUDY_LOCATION,
    ):
        super().__init__(manifest.sparkSession, folder)
        self.footprints, self.rejected = self.layer("footprints"), self.layer(
            "rejected"
        )
        self._totals = self.layer("totals")
        self._urls = listed_urls(manifest, location)
        self._mapped = obstacles(buildings)

    def _totals_after(self, valid_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
        lines = valid_df.unionByName(rejected_df, allowMissingColumns=True)
        metrics_df = lines.select(
            "url",
            expr("bigint(fault IS NULL) AS footprints"),
            expr("bigint(fault IS NOT NULL) AS rejected"),
            expr("bigint(osm IS TRUE) AS mapped"),
            coalesce(G.area(), lit(0.0)).alias("total_area"),
        )
        if self._totals.exists():
            metrics_df = metrics_df.union(self._totals.read())
        return metrics_df.groupBy("url").agg(
            *(F.sum(name).alias(name) for name in metrics_df.columns[1:])
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_footprints(join_lookup(batch_df, self._urls, ["url"]))
        lines = checkpoint(
            sorted_out(reproject(parsed_df, G.WEB_MERCATOR), "line_id AS id")
        )
        valid_df = checkpoint(
            flag_overlap(
                lines.filter("fault IS NULL").select("id", "url", "geom"), self._mapped
            )
        )
        rejected_df = lines.filter("fault IS NOT NULL").drop("geom")
        totals = self._totals_after(valid_df, rejected_df)
        run_concurrently(
            self.spark,
            lambda: self.footprints.write(valid_df, "append", str(batch_id)),
            lambda: self.rejected.write(rejected_df, "append", str(batch_id)),
            lambda: self._totals.write(totals, "replace", str(batch_id)),
        )

    def result(self) -> DataFrame:
        return self._totals.read()
