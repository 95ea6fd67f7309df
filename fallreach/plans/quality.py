"""Data quality checks to run on layers before analysis."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from fallreach.functions import geometry as G
from fallreach.operators.shapes import reproject, set_crs


def count_layer_rows(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` of each named layer, including empty layers."""
    counts = (
        layer.agg(lit(name).alias("stage"), F.expr("count(*) AS row_count"))
        for name, layer in layers.items()
    )
    return reduce(DataFrame.union, counts)


def standardize_layer(layer: DataFrame, key: str, source_srid: int) -> DataFrame:
    """Rename `key` to `id` and reproject geometries from their actual CRS, `source_srid`, to EPSG:3857.

    `relabelled` flags geometries whose declared SRID was missing or differed from `source_srid`.
    """
    srid_mismatch = G.has_geometry() & ~col("geom.srid").eqNullSafe(source_srid)
    flagged = layer.withColumn("relabelled", srid_mismatch).withColumnRenamed(key, "id")
    return reproject(set_crs(flagged, source_srid), G.WEB_MERCATOR)


def count_layer_faults(layer: DataFrame) -> DataFrame:
    """Return one row per `fault` type, with the number of `faulty_rows` and the layer's `total_rows`."""
    row_checks = {"srid_unset": "present AND coalesce(geom.srid, 0) = 0"}
    if "height" in layer.columns:
        row_checks["height_null"] = "height IS NULL"
        row_checks["height_invalid"] = "height < 0 OR height >= double('inf')"
    geometries = (
        layer.withColumn("present", G.has_geometry())
        .groupBy("present", "geom.coords")
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("max(geom.kind) AS kind"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in row_checks.items()
            ),
        )
        .withColumn("geom", struct("kind", "coords"))
    )
    size = when(col("kind") == G.LINE, G.length()).otherwise(G.area())
    has_repeated_vertex = F.expr(
        f"exists(flatten(coords), ring -> size({G.dedup_consecutive_vertices('ring')}) < size(ring))"
    )
    count_exprs = {
        "no_geometry": F.expr("if(present, 0, copies)"),
        "zero_size": when(size == 0, col("copies")),
        "repeated_vertex": when(has_repeated_vertex, col("copies")),
        "copied_geometry": F.expr("if(present, copies - 1, 0)"),
        **{name: col(name) for name in row_checks},
        "total_rows": col("copies"),
    }
    totals = geometries.agg(
        *(
            coalesce(F.sum(expr), lit(0)).alias(name)
            for name, expr in count_exprs.items()
        )
    )
    return totals.unpivot("total_rows", None, "fault", "faulty_rows").select(
        "fault", "faulty_rows", "total_rows"
    )
