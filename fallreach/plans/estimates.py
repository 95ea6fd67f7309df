"""Statistical models for height calibration, population estimation and neighbourhood clustering."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, lit, stddev_pop, when

from fallreach.functions.values import is_finite, is_positive_height
from fallreach.operators.fitting import k_means, fit_lad_line, least_squares
from fallreach.operators.shapes import centroids
from fallreach.plans.matching import best_matches
from fallreach.plans.zones import (
    NEIGHBOURHOOD,
    select_zones,
    with_zone_area,
    build_zone_index,
)
from fallreach.session import checkpoint, checkpoint_and_count, checkpoint_observed

# Features for neighbourhood clustering, mapping each z-score column to its source indicator.
TYPE_FEATURES = {
    "z_population": "population_area",
    "z_points": "points_area",
    "z_height_width": "building_height_width",
}


def calibrate_heights(buildings: DataFrame, footprints: DataFrame) -> DataFrame:
    """Calibrate footprint heights with a linear fit that predicts the heights of matched buildings.

    The fit uses least absolute deviations, so it is robust to outliers.
    """
    has_positive_heights = is_positive_height("building_height") & is_positive_height(
        "footprint_height"
    )
    pairs, pair_count = checkpoint_and_count(
        best_matches(buildings, footprints).filter(has_positive_heights)
    )
    intercept, slope = fit_lad_line(pairs, "footprint_height", "building_height") or (
        0.0,
        1.0,
    )
    return footprints.filter(is_positive_height()).select(
        "ogc_fid",
        lit(pair_count).cast("bigint").alias("pair_count"),
        "height",
        (intercept + slope * col("height")).alias("calibrated_height"),
        lit(intercept).alias("intercept"),
        lit(slope).alias("slope"),
    )


def estimate_population(zones: DataFrame, buildings: DataFrame) -> DataFrame:
    """Estimate each neighbourhood's population from the number and area of its buildings."""
    building_stats = (
        build_zone_index(zones, NEIGHBOURHOOD)
        .locate(centroids(buildings, "area"))
        .groupBy("fid")
        .agg(expr("count(*) AS num_buildings"), expr("sum(area) AS footprint_area"))
    )
    features = ["num_buildings", "footprint_area"]
    neighbourhoods = with_zone_area(
        select_zones(zones, admin_level=NEIGHBOURHOOD)
    ).filter("zone_area > 0")
    features_df = checkpoint(
        neighbourhoods.join(building_stats, "fid", "left")
        .fillna(0, features)
        .select("fid", *features, "population")
    )
    prediction = least_squares(
        features_df.filter(is_finite("population")), "population", features
    )
    estimate = when(prediction < 0, 0.0).otherwise(prediction)
    filled_population = when(is_finite("population"), col("population")).otherwise(
        estimate
    )
    return features_df.withColumns(
        {"estimate": estimate, "filled_population": filled_population}
    )


def neighbourhood_typology(
    report: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster the neighbourhoods of a zone report by their standardised density and exposure."""
    neighbourhoods = select_zones(report, admin_level=NEIGHBOURHOOD).filter("area > 0")
    features = (
        when(is_finite(indicator), col(indicator)).otherwise(0.0).alias(name)
        for name, indicator in TYPE_FEATURES.items()
    )
    features_df, metrics = checkpoint_observed(
        neighbourhoods.select("fid", *features),
        **{f"mean_{name}": avg(name) for name in TYPE_FEATURES},
        **{f"spread_{name}": stddev_pop(name) for name in TYPE_FEATURES},
    )
    z_scores = features_df.withColumns(
        {
            name: (
                (col(name) - metrics[f"mean_{name}"]) / stddev
                if (stddev := metrics[f"spread_{name}"])
                else lit(0.0)
            )
            for name in TYPE_FEATURES
        }
    )
    return z_scores.withColumn(
        "cluster_no", k_means(z_scores, list(TYPE_FEATURES), num_clusters, seed)
    )
