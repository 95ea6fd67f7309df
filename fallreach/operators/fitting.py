"""Fit small models to large tables. Only fixed-size aggregates are collected to the driver."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    covar_pop,
    expr,
    lit,
    struct,
)

from fallreach.session import checkpoint_observed

# A line fit converges once its error is provably within this relative tolerance of the minimum.
LINE_TOLERANCE = 0.002
_SLOPES_PER_PASS = 17

# Number of k-means initialisation trials, and the approximate size of the fixed grid they run on.
_TRIALS = 40
_GRID_CELLS = 1 << 19

# The grid is uniform in asinh(asinh(z)) up to this value, which corresponds to 200,000 standard deviations.
_GRID_EXTENT = 3.25


def least_squares(df: DataFrame, target: str, features: Sequence[str]) -> Column:
    """Return the ordinary least squares prediction, with an intercept, or null if the fit is not unique."""
    columns = [*features, target]
    covariance_exprs = (array(*(covar_pop(a, b) for b in columns)) for a in features)
    means, covariance = df.agg(
        array(*map(avg, columns)), array(*covariance_exprs)
    ).first()
    covariance = np.array(covariance, float)
    stddev = np.sqrt(np.diag(covariance))
    if not (stddev > 0).all():
        return lit(None).cast("double")
    correlation = covariance[:, :-1] / np.outer(stddev, stddev)
    if np.linalg.eigvalsh(correlation)[0] < 1e-12:
        return lit(None).cast("double")
    slopes = np.linalg.solve(correlation, covariance[:, -1] / stddev) / stddev
    terms = (
        slope * (col(name) - mean)
        for slope, name, mean in zip(slopes.tolist(), features, means)
    )
    return sum(terms, lit(means[-1]))


def _evaluate_slopes(
    points: DataFrame, slopes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each slope's optimal intercept (the median residual), mean absolute error and robust error scale."""
    residuals = [f"y - ({slope!r}D) * x" for slope in slopes.tolist()]
    quartiles = (
        f"percentile_approx({residual}, array(0.25, 0.5, 0.75))"
        for residual in residuals
    )
    q1, medians, q3 = np.array(points.selectExpr(*quartiles).first()).T
    errors = (
        f"avg(abs({residual} - ({median!r}D)))"
        for residual, median in zip(residuals, medians.tolist())
    )
    errors = np.array(points.selectExpr(*errors).first())
    return medians, errors, np.minimum(errors, (q3 - q1) / 2)


def fit_lad_line(df: DataFrame, x: str, y: str) -> tuple[float, float] | None:
    """Return the intercept and slope of the least absolute deviations line, or None if x is constant.

    The error is convex in the slope. Each pass evaluates evenly spaced slopes, then widens the search range if
    the best is on its boundary and narrows it otherwise, until convexity bounds the remaining improvement.
    That bound is compared with a robust error scale, since outliers inflate the mean error.
    """
    points, metrics = checkpoint_observed(
        df.selectExpr(f"{x} AS x", f"{y} AS y"), varies=expr("min(x) < max(x)")
    )
    if not metrics["varies"]:
        return None
    centre, half_width = 1.0, 1.0
    while True:
        slopes = centre + half_width * np.linspace(-1, 1, _SLOPES_PER_PASS)
        intercepts, errors, error_scales = _evaluate_slopes(points, slopes)
        best = 1 + errors[1:-1].argmin()
        centre = slopes[best]
        if errors.min() < errors[best]:
            half_width *= 8
            continue
        half_width = slopes[best + 1] - centre
        max_improvement = max(errors[best - 1], errors[best + 1]) - errors[best]
        if max_improvement <= LINE_TOLERANCE * error_scales[
            best
        ] or half_width < 1e-14 * max(abs(centre), 1e-3):
            return float(intercepts[best]), float(centre)


def _run_k_means_trial(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run one weighted k-means++ trial (Arthur and Vassilvitskii, 2007) and return its cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return sum(
            (coords - centroid_coords[:, None]) ** 2
            for coords, centroid_coords in zip(points.T, centroids.T)
        ).T

    centroids, sampling_weights = points[:0], weights
    while len(centroids) < k and sampling_weights.sum() > 0:
        centroids = np.vstack(
            [
                centroids,
                points[
                    rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
        sampling_weights = weights * squared_distances(centroids).min(1)
    cost = np.inf
    while (
        new_cost := weights @ (sq_dists := squared_distances(centroids)).min(1)
    ) < cost:
        cluster_weights = weights * (
            sq_dists.argmin(1) == np.arange(len(centroids))[:, None]
        )
        cluster_weights = cluster_weights[cluster_weights.any(1)]
        cost, centroids = new_cost, cluster_weights @ points / cluster_weights.sum(
            1, keepdims=True
        )
    return cost, centroids


def _nearest_centre(features: Sequence[str], centroids: np.ndarray) -> Column:
    """Return each row's nearest centroid as `struct<gap, number>`: the squared distance and the cluster ID."""
    candidates = []
    for cluster_id, centroid in enumerate(centroids.tolist(), 1):
        sq_dist = " + ".join(
            f"pow({name} - ({coord!r}D), 2)" for name, coord in zip(features, centroid)
        )
        candidates.append(expr(f"struct({sq_dist} AS gap, {cluster_id} AS number)"))
    return array_min(array(*candidates))


def grid_summary(df: DataFrame, features: Sequence[str]) -> np.ndarray:
    """Return the row count and feature means of each non-empty grid cell. Cells widen with distance from 0."""
    bins_per_side = int(_GRID_CELLS ** (1 / len(features)) / 2) or 1
    bin_exprs = (
        f"floor(asinh(asinh({name})) * {bins_per_side / _GRID_EXTENT}D)"
        for name in features
    )
    clamped_bins = (
        f"least(greatest({bin_expr}, -{bins_per_side}), {bins_per_side - 1})"
        for bin_expr in bin_exprs
    )
    cells = df.groupBy(expr(f"array({', '.join(clamped_bins)})")).agg(
        count("*"), *map(avg, features)
    )
    return np.array([row[1:] for row in sorted(cells.collect())], float)


def k_means(df: DataFrame, features: Sequence[str], k: int, seed: int = 0) -> Column:
    """Cluster rows on a few standardised features and return the 1-based cluster ID. Scans `df` many times.

    Initialisation runs multiple trials on the `grid_summary`, which covers every row. The best result is then
    refined on the full data until no centroid moves by more than 0.002.
    """
    means = [avg(name).alias(name) for name in features]
    summary = grid_summary(df, features)
    if not len(summary):
        return lit(1)
    rng = np.random.default_rng(seed)
    trials = (
        _run_k_means_trial(summary[:, 1:].round(9), summary[:, 0], k, rng)
        for _ in range(_TRIALS)
    )
    centroids = min(trials, key=lambda trial: trial[0])[1]
    while True:
        centroids = np.unique(centroids, axis=0)
        nearest = _nearest_centre(features, centroids)
        cluster_means = sorted(df.groupBy(nearest["number"]).agg(*means).collect())
        new_centroids = np.array([row[1:] for row in cluster_means])
        if len(new_centroids) < k:
            sq_dist, *farthest = df.agg(
                F.max(struct(nearest["gap"], *features))
            ).first()[0]
            new_centroids = (
                np.vstack([new_centroids, farthest])
                if sq_dist > 1e-16
                else new_centroids
            )
        if (
            new_centroids.shape == centroids.shape
            and np.linalg.norm(new_centroids - centroids, axis=1).max() <= 0.002
        ):
            return nearest["number"]
        centroids = new_centroids
