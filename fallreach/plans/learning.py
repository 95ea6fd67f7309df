"""Train models on labelled buildings to predict building height and use.

Both jobs use cross-fitting: buildings are assigned to folds by a hash of their id, and each labelled
building is scored by a model that saw no labels from its fold, in training or in any feature.
Unlabelled buildings are scored by the final model, which is trained on all labels and saved.
"""

import logging
from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import (
    FeatureHasher,
    IndexToString,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    collect_set,
    count,
    expr,
    least,
    lit,
    log1p,
    percentile_approx,
    sqrt,
    when,
)

from fallreach.functions import geometry as G
from fallreach.operators.shapes import centroids
from fallreach.operators.skew import join_lookup
from fallreach.plans.places import main_categories, open_places, project_places
from fallreach.session import checkpoint, checkpoint_observed, run_concurrently

log = logging.getLogger(__name__)

NUM_FOLDS = 3
ROWS_PER_TASK = 20_000
NO_FOLD = -1

# Heights above the maximum are treated as data errors; the default is used when there is no training data.
MAX_HEIGHT_LABEL = 300.0
DEFAULT_HEIGHT = 9.0

# Values of `building_type` that are treated as unlabelled.
UNKNOWN_TYPES = ("", "yes")

# Grid cell sizes for spatial context features: adjacent buildings, street and neighbourhood.
CONTEXT_CELL_SIZES = (32, 128, 512)

# Top-level place categories that help predict the use of nearby buildings.
FEATURE_CATEGORIES = ("Food", "Health", "Learning", "Services", "Shops")

_SHAPE_FEATURES = ["size", "size_squared", "compactness", "corners"]


class PredictionResult(NamedTuple):
    """Predictions for all buildings, with evaluation metrics on held-out data."""

    predictions: DataFrame
    report: dict


def _build_base_features(buildings: DataFrame, seed: int) -> DataFrame:
    """Return each building's fold, centroid, validated height and shape features."""
    log_area = log1p(F.abs("area"))
    return centroids(
        buildings,
        "id",
        "building_type",
        expr(f"int(pmod(xxhash64({seed}L, id), {NUM_FOLDS})) AS fold"),
        expr(
            f"if(height > 0 AND height <= {MAX_HEIGHT_LABEL}, height, null) AS known_height"
        ),
        log_area.alias("size"),
        (log_area * log_area).alias("size_squared"),
        (sqrt(F.abs("area")) / (G.length() + 1)).alias("compactness"),
        F.log(G.vertex_count()).alias("corners"),
    )


def _with_neighbourhood_sums(
    df: DataFrame, source_df: DataFrame, cell_size: int, terms: dict[str, str]
) -> DataFrame:
    """Add sums of `terms` over the `source_df` rows in each row's 3x3 grid neighbourhood.

    Terms are cast to integers, so the sums do not depend on row order.
    """
    cell_exprs = [f"floor({axis} / {cell_size}) AS cell_{axis}" for axis in "xy"]
    sums = [F.sum(name).alias(name) for name in terms]
    cell_terms = source_df.selectExpr(
        *cell_exprs, *(f"bigint({term}) AS {name}" for name, term in terms.items())
    )
    neighbourhood_sums = (
        cell_terms.groupBy("cell_x", "cell_y")
        .agg(*sums)
        .withColumn("cell_x", expr("explode(sequence(cell_x - 1, cell_x + 1))"))
        .withColumn("cell_y", expr("explode(sequence(cell_y - 1, cell_y + 1))"))
        .groupBy("cell_x", "cell_y")
        .agg(*sums)
    )
    joined = join_lookup(
        df.selectExpr("*", *cell_exprs),
        neighbourhood_sums,
        ["cell_x", "cell_y"],
        "left",
    )
    return joined.drop("cell_x", "cell_y").fillna(0, list(terms))


def _cross_fit(
    df: DataFrame,
    label_col: str,
    build_features: Callable[[DataFrame, int], DataFrame],
    fit: Callable[[DataFrame], PipelineModel],
    output_cols: list[Column],
    fallback_cols: list[Column],
    model_path: str,
) -> DataFrame:
    """Train one model per held-out fold and a final model concurrently, and score every row."""
    df = df.withColumn("fold", expr(f"if({label_col} IS NULL, {NO_FOLD}, fold)"))
    df, metrics = checkpoint_observed(df, folds=collect_set("fold"))

    def predict_fold(fold: int) -> DataFrame:
        features = build_features(df, fold)
        fold_features = features.filter(col("fold") == fold)
        if not set(metrics["folds"]) - {fold, NO_FOLD}:
            return fold_features.select("id", label_col, *fallback_cols)
        model = fit(features.filter(~col("fold").isin(fold, NO_FOLD)))
        if fold == NO_FOLD:
            model.save(model_path)
        return model.transform(fold_features).select("id", label_col, *output_cols)

    fold_predictions = run_concurrently(
        df.sparkSession,
        *(partial(predict_fold, fold) for fold in range(NO_FOLD, NUM_FOLDS)),
    )
    return reduce(DataFrame.union, fold_predictions)


_LOG_HEIGHT = "bigint(1e6D * ln(known_height))"


def height_inputs(buildings: DataFrame, seed: int = 0) -> DataFrame:
    """Build base features, plus per-fold sums and counts of the known log heights near each building."""
    df = base_features = checkpoint(_build_base_features(buildings, seed))
    for cell_size in CONTEXT_CELL_SIZES:
        terms = {}
        for fold in range(NUM_FOLDS):
            terms[f"heights_{cell_size}_{fold}"] = (
                f"if(fold = {fold}, {_LOG_HEIGHT}, 0)"
            )
            terms[f"known_{cell_size}_{fold}"] = f"fold = {fold}"
        df = _with_neighbourhood_sums(
            df, base_features.filter("known_height IS NOT NULL"), cell_size, terms
        )
    return df


def height_features(inputs: DataFrame, held_out: int = NO_FOLD) -> DataFrame:
    """Add the height model's features, excluding each row's own label and the held-out fold to avoid leakage.

    The neighbourhood mean log height is shrunk towards 0 where labels are sparse. The `lacking_*`
    columns hold the shrinkage weight, which lets the model learn the prior.
    """
    training_folds = [fold for fold in range(NUM_FOLDS) if fold != held_out]
    is_training_row = f"known_height IS NOT NULL AND fold != {held_out}"
    feature_exprs = []
    for cell_size in CONTEXT_CELL_SIZES:
        log_sum, label_count = (
            " + ".join(f"{name}_{cell_size}_{fold}" for fold in training_folds)
            for name in ("heights", "known")
        )
        shrinkage = f"1 / (1 + {label_count} - int({is_training_row}))"
        smoothed_mean = f"({log_sum} - if({is_training_row}, {_LOG_HEIGHT}, 0)) / 1e6D * {shrinkage}"
        feature_exprs += [
            f"{smoothed_mean} AS nearby_{cell_size}",
            f"{shrinkage} AS lacking_{cell_size}",
        ]
    return inputs.selectExpr("*", *feature_exprs, "ln(known_height) AS label")


def _fit_height_model(training: DataFrame) -> PipelineModel:
    context_cols = [
        f"{name}_{cell_size}"
        for cell_size in CONTEXT_CELL_SIZES
        for name in ("nearby", "lacking")
    ]
    stages = [
        FeatureHasher(inputCols=["building_type"], outputCol="type", numFeatures=128),
        VectorAssembler(
            inputCols=["type", *_SHAPE_FEATURES, *context_cols], outputCol="features"
        ),
        LinearRegression(solver="normal", regParam=1e-3),
    ]
    return Pipeline(stages=stages).fit(training)


def predict_heights(
    buildings: DataFrame, model_path: str, seed: int = 0
) -> PredictionResult:
    """Predict every building's height from its shape, its type and nearby building heights.

    The model saved at `model_path` predicts log heights from `height_features(height_inputs(...))`.
    """
    height_expr = f"round(least(greatest(exp(prediction), 0.01D), {MAX_HEIGHT_LABEL}D), 2) AS predicted_height"
    predictions = _cross_fit(
        height_inputs(buildings, seed),
        "known_height",
        height_features,
        _fit_height_model,
        [expr(height_expr)],
        [lit(DEFAULT_HEIGHT).alias("predicted_height")],
        model_path,
    )
    predictions, metrics = checkpoint_observed(
        predictions, median=percentile_approx("known_height", 0.5)
    )
    report = (
        predictions.agg(
            expr("count(known_height) AS labels"),
            expr("avg(abs(known_height - predicted_height)) AS held_out_error"),
            avg(F.abs(col("known_height") - lit(metrics["median"]))).alias(
                "median_error"
            ),
        )
        .first()
        .asDict()
    )
    log.info("mean absolute height errors: %s", report)
    return PredictionResult(predictions, report)


_USE_SUMS = {
    "neighbours": "1",
    "sizes": "1e3D * size",
    "known": "known_height > 0",
    "heights": "10 * known_height",
}


def use_features(buildings: DataFrame, places: DataFrame, seed: int = 0) -> DataFrame:
    """Build the use classifier's features: shape, height, and aggregates of nearby buildings and open places."""
    base_features, venues = run_concurrently(
        buildings.sparkSession,
        lambda: checkpoint(_build_base_features(buildings, seed)),
        lambda: checkpoint(
            project_places(open_places(places), main_categories().alias("categories"))
        ),
    )
    category_terms = {
        name: f"array_contains(categories, '{name}')" for name in FEATURE_CATEGORIES
    }
    df = _with_neighbourhood_sums(
        base_features, base_features, CONTEXT_CELL_SIZES[1], _USE_SUMS
    )
    df = _with_neighbourhood_sums(
        df, venues, CONTEXT_CELL_SIZES[0] // 4, category_terms
    )
    return df.withColumns(
        {
            "known_type": when(
                ~col("building_type").isin(*UNKNOWN_TYPES), col("building_type")
            ),
            "height": expr("coalesce(known_height, -1)"),
            "relative_height": expr(
                "coalesce(try_divide(10 * known_height * known, heights), -1)"
            ),
            "heights": expr("coalesce(try_divide(heights, 10 * known), -1)"),
            "sizes": expr("sizes / 1e3D / neighbours"),
        }
    )


def _fit_use_model(seed: int, training: DataFrame) -> PipelineModel:
    feature_cols = [
        *_SHAPE_FEATURES,
        "height",
        "relative_height",
        *_USE_SUMS,
        *FEATURE_CATEGORIES,
    ]
    indexer = StringIndexer(
        inputCol="known_type", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(training)
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        RandomForestClassifier(
            numTrees=10,
            maxDepth=7,
            featureSubsetStrategy="0.6",
            minInstancesPerNode=5,
            bootstrap=False,
            seed=seed,
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted_type", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(training))


def classify_use(
    buildings: DataFrame, places: DataFrame, model_path: str, seed: int = 0
) -> PredictionResult:
    """Predict every building's type. The model saved at `model_path` expects the output of `use_features`."""
    features = use_features(buildings, places, seed)
    df, metrics = checkpoint_observed(
        features, any_type=F.min("known_type"), count=count("*")
    )

    # Bootstrapping is disabled, but Spark still samples candidate split thresholds by partition and row order.
    # Partition and sort by id to keep training deterministic.
    df = df.repartition(
        1 + metrics["count"] // ROWS_PER_TASK, "id"
    ).sortWithinPartitions("id")
    confidence = least(F.round(array_max(vector_to_array("probability")), 6), lit(1.0))
    predictions = _cross_fit(
        df,
        "known_type",
        lambda features_df, _: features_df,
        partial(_fit_use_model, seed),
        [col("predicted_type"), confidence.alias("confidence")],
        [
            lit(metrics["any_type"]).cast("string").alias("predicted_type"),
            lit(0.0).alias("confidence"),
        ],
        model_path,
    )
    predictions = checkpoint(predictions)
    by_type = predictions.filter("known_type IS NOT NULL").rollup("known_type")
    accuracy = dict(
        by_type.agg(expr("avg(int(predicted_type = known_type))")).collect()
    )
    report = {"accuracy": accuracy.pop(None, None), "accuracy_by_type": accuracy}
    log.info("held-out accuracy: %s", report)
    return PredictionResult(predictions, report)
