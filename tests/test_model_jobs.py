"""Tests for ML and regression jobs: held-out accuracy, label leakage and fit optimality."""

import math
import random
import statistics
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, exp, when

from fallreach.plans import learning
from fallreach.queries import models as jobs
from fallreach.sources.places import get_latest_places
from fallreach.sources.tables import Tables
from tests.support.city import is_valid_height
from tests.support.rows import assert_rows_close, box, make_df, mean


def error_relative_to_median_baseline(predictions):
    labelled = [row for row in predictions if row.known_height]
    median = statistics.median(row.known_height for row in labelled)
    mae = mean(abs(row.known_height - row.predicted_height) for row in labelled)
    return mae / mean(abs(row.known_height - median) for row in labelled)


@pytest.fixture
def sloping_skyline(spark):
    """Buildings whose height increases eastward and varies by type, with noise, nulls and outliers."""
    rng, rows = random.Random(3), []
    for i, j in product(range(40), repeat=2):
        building_type, scale = rng.choice(
            [("house", 0.5), ("apartments", 1.5), (None, 1.0)]
        )
        height = (4 + i / 2) * scale * rng.uniform(0.7, 1.3)
        rows.append(
            (
                40 * i + j,
                building_type,
                rng.choice([height] * 20 + [None, -1.0, 999.0]),
                box(30 * i, 30 * j, 30 * i + 12, 30 * j + 9),
            )
        )
    rows += [(-1, "house", 12.0, box(500, 15, 510, 25)), (-2, "house", 12.0, None)]
    return make_df(
        spark, "id bigint, building_type string, height double, geom shape", rows
    )


def test_predict_building_heights(run, city):
    rows = run(jobs.predict_building_heights)
    labels = [
        (b.id, b.height if 0 < (b.height or 0) <= 300 else None)
        for b in city.built.rows
    ]
    assert_rows_close([row[:2] for row in rows], labels)
    assert all(0 < row.predicted_height < math.inf for row in rows)


def test_predicted_heights_beat_median_baseline_on_sample_city(spark, data_dir):
    assert (
        error_relative_to_median_baseline(
            jobs.predict_building_heights(spark, str(data_dir / "sf0.01")).collect()
        )
        <= 0.8
    )


def test_classify_building_use(run, city):
    rows = run(jobs.classify_building_use)
    labels = [
        (b.id, None if b.building_type in ("", "yes") else b.building_type)
        for b in city.built.rows
    ]
    assert_rows_close([row[:2] for row in rows], labels)
    type_counts = Counter(row.known_type for row in rows if row.known_type)
    assert all(
        row.predicted_type in type_counts and 0 <= row.confidence <= 1 for row in rows
    )
    accuracy = mean(
        row.predicted_type == row.known_type for row in rows if row.known_type
    )
    assert accuracy >= max(type_counts.values()) / type_counts.total() + 0.08


def test_height_prediction_has_no_label_leakage(sloping_skyline, tmp_path):
    buildings_df = sloping_skyline
    is_target = col("id") == -1
    altered_df = buildings_df.withColumn(
        "height", when(is_target, 290.0).otherwise(col("height"))
    )
    original, altered = (
        learning.predict_heights(df, str(tmp_path / name))
        for name, df in (("a", buildings_df), ("b", altered_df))
    )
    assert (
        original.predictions.filter(is_target).first()[2]
        == altered.predictions.filter(is_target).first()[2]
    )
    error_ratio = error_relative_to_median_baseline(original.predictions.collect())
    assert (
        original.report["held_out_error"] / original.report["median_error"]
        == pytest.approx(error_ratio)
        and error_ratio <= 0.8
    )

    unlabelled_df = learning.height_features(
        learning.height_inputs(buildings_df)
    ).filter("known_height IS NULL")
    rescored_df = (
        PipelineModel.load(str(tmp_path / "a"))
        .transform(unlabelled_df)
        .select("id", "known_height", exp("prediction"))
    )
    assert_rows_close(
        original.predictions.filter("known_height IS NULL").collect(),
        rescored_df.collect(),
        tolerance=0.006,
    )


def test_use_prediction_has_no_label_leakage(spark, city, tmp_path):
    tables = Tables(spark, str(city.folder))
    is_target = col("id") == next(
        building.id for building in city.built.rows if building.building_type == "house"
    )
    altered_df = tables.buildings.withColumn(
        "building_type", when(is_target, "abbey").otherwise(col("building_type"))
    )
    original, altered = (
        learning.classify_use(
            df, get_latest_places(tables.places), str(tmp_path / name)
        )
        for name, df in (("a", tables.buildings), ("b", altered_df))
    )
    assert (
        original.predictions.filter(is_target).first()[2:]
        == altered.predictions.filter(is_target).first()[2:]
    )
    assert altered.report["accuracy_by_type"]["abbey"] == 0


def test_calibrate_footprint_heights(run, city):
    pairs = [
        (match[4], match[3])
        for match in city.best_matches
        if all(is_valid_height(h) and h for h in match[3:])
    ]
    x, y = np.array(pairs).T
    rows = run(jobs.calibrate_footprint_heights)
    intercept, slope = rows[0][4:]
    heights = (
        (f.ogc_fid, f.height)
        for f in city.heights
        if is_valid_height(f.height) and f.height
    )
    assert_rows_close(
        rows,
        [
            (key, len(pairs), h, intercept + slope * h, intercept, slope)
            for key, h in heights
        ],
    )
    min_l1_loss = min(
        np.abs(y - b * x - np.median(y - b * x)).sum() for b in np.linspace(-1, 3, 4001)
    )
    assert np.abs(y - intercept - slope * x).sum() <= 1.003 * min_l1_loss


def test_estimate_missing_population(run, city):
    zones = [zone for zone in city.neighbourhoods.rows if zone.shape.area > 0]
    building_stats = [
        (len(buildings), sum(b.shape.area for b in buildings))
        for buildings in (city.centred_in[zone.fid] for zone in zones)
    ]
    design_matrix = np.array([(1, *row) for row in building_stats])
    population = np.array([zone.population for zone in zones], float)
    is_known = np.isfinite(population)
    estimates = (
        design_matrix
        @ np.linalg.lstsq(design_matrix[is_known], population[is_known])[0]
    ).clip(0)
    imputed = np.where(is_known, population, estimates)
    expected = [
        (zone.fid, *building_stats[i], zone.population, estimates[i], imputed[i])
        for i, zone in enumerate(zones)
    ]
    assert_rows_close(run(jobs.estimate_missing_population), expected)


def test_neighbourhood_typology(run, city):
    rows = sorted(run(jobs.neighbourhood_typology))
    reports = [
        city.report[fid]
        for fid in sorted(z.fid for z in city.neighbourhoods.rows if z.shape.area > 0)
    ]
    features = np.array(
        [
            [value or 0 for value in (r.population_area, r.points_area, r.exposure)]
            for r in reports
        ]
    )
    z_scores = (features - features.mean(0)) / features.std(0)
    assert_rows_close(
        [row[:4] for row in rows],
        [(report.fid, *scores) for report, scores in zip(reports, z_scores)],
    )

    def centroid_distances(labels):
        return np.linalg.norm(
            z_scores[:, None]
            - [z_scores[labels == label].mean(0) for label in np.unique(labels)],
            axis=2,
        )

    actual_labels = np.array([row.cluster_no for row in rows]) - 1
    assert set(actual_labels) == {0, 1, 2, 3}
    assigned_distances = centroid_distances(actual_labels)[
        np.arange(len(z_scores)), actual_labels
    ]
    assert assigned_distances == pytest.approx(
        centroid_distances(actual_labels).min(1), abs=0.01
    )
    rng, costs = np.random.default_rng(0), []
    for _ in range(200):
        labels = np.linalg.norm(
            z_scores[:, None] - rng.choice(z_scores, 4, replace=False), axis=2
        ).argmin(1)
        for _ in range(20):
            labels = centroid_distances(labels).argmin(1)
        costs.append((centroid_distances(labels).min(1) ** 2).sum())
    assert (assigned_distances**2).sum() <= 1.05 * min(costs)
