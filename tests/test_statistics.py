"""Tests for ranking, median, ID assignment and model fitting operators."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, lit

from fallreach.operators.fitting import (
    grid_summary,
    k_means,
    fit_lad_line,
    least_squares,
)
from fallreach.operators.ids import assign_ids
from fallreach.operators.ranking import exact_medians, scan_in_order, top_k
from tests.support.rows import assert_rows_close, group_by, explain_plan


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_scan_in_order_matches_window_functions(any_scale, keys):
    df = any_scale.range(500).selectExpr(
        "id", "nullif(if(id % 3 > 0, 5, id % 11), 0) AS key", "nullif(id % 4, 0) AS v"
    )
    order_by = [desc("v"), "id"]
    actual_df = scan_in_order(
        df,
        keys,
        order_by,
        {"total": col("id")},
        {"before": col("v")},
        {"after": col("v")},
    )
    window = Window.partitionBy(*keys).orderBy(*order_by)
    expected_df = df.select(
        "*", F.sum("id").over(window), lag("v").over(window), lead("v").over(window)
    )
    assert_rows_close(actual_df.collect(), expected_df.collect())


def test_exact_medians_of_weighted_values(any_scale):
    rng = random.Random(1)
    rows = [
        (min(rng.randint(0, 30), 12), float(rng.randint(0, 60)), rng.randint(1, 3))
        for _ in range(150)
    ]
    actual_df = exact_medians(
        any_scale.createDataFrame(rows, "key int, value double, n int"),
        ["key"],
        "value",
        "n",
    )
    groups = group_by(
        (row[:2] for row in rows for _ in range(row[2])), lambda row: row[0]
    )
    assert_rows_close(
        actual_df.collect(),
        [
            (key, len(group), statistics.median(v for _, v in group))
            for key, group in groups.items()
        ],
    )


def test_top_k_applies_limit_before_shuffle(spark):
    plan = explain_plan(
        top_k(spark.range(99).selectExpr("id", "id % 2 AS key"), ["key"], ["id"], 2)
    )
    assert "Partial" in plan[plan.index("Exchange") :]


def test_duplicate_rows_get_unique_consecutive_ids(spark):
    df = spark.range(0, 40, 1, 9).filter("id NOT BETWEEN 8 AND 19").select(lit("same"))
    assert sorted(row.id for row in assign_ids(df, start=100).collect()) == list(
        range(100, 128)
    )


@pytest.mark.parametrize("slope", [1.25, -400.0, 0.0])
def test_fit_lad_line_is_robust_to_outliers(spark, slope):
    df = spark.range(1, 200).selectExpr(
        "double(id) AS x", f"if(id % 9 = 0, 1e4, 3 + {slope}D * id) AS y"
    )
    assert fit_lad_line(df, "x", "y") == pytest.approx((3, slope), abs=1e-6)


def test_fits_without_unique_solution_return_null(spark):
    df = spark.range(9).selectExpr(
        "double(id) AS a", "0.1D * id + 3 AS b", "7D AS fixed", "double(id * id) AS y"
    )
    assert fit_lad_line(df, "fixed", "y") is None
    for train_df, features in (
        (df, ["a", "b"]),
        (df, ["a", "fixed"]),
        (df.limit(0), ["a"]),
    ):
        assert df.select(
            least_squares(train_df, "y", features)
        ).distinct().collect() == [(None,)]


@pytest.mark.parametrize(
    ("values", "clusters"), [([0, 0, 1], 2), ([0, 1e-4, 2e-4, 3, 3], 4), ([], 0)]
)
def test_k_means_creates_one_cluster_per_distinct_value_up_to_k(
    spark, values, clusters
):
    df = spark.createDataFrame([(float(value),) for value in values], "z double")
    assert {label for (label,) in df.select(k_means(df, ["z"], 4)).collect()} == set(
        range(1, clusters + 1)
    )


def test_k_means_uses_all_rows_of_high_cardinality_input(spark):
    features = ["a", "b", "c"]
    offsets = ["4 * (id % 2) - 2", "4 * (id DIV 2 % 2) - 2", "0"]
    feature_exprs = [
        f"{offset} + 0.7 * randn({seed}) AS {name}"
        for seed, (offset, name) in enumerate(zip(offsets, features))
    ]
    df = spark.range(0, 300_000, 1, 1).selectExpr("id % 4 AS blob", *feature_exprs)
    summary = grid_summary(df, features)
    assert len(summary) > 20_000 and summary[:, 0].sum() == 300_000
    actual = (
        df.groupBy("blob", k_means(df, features, 4).alias("cluster"))
        .count()
        .filter("count > 74000")
        .collect()
    )
    assert (
        len({row.blob for row in actual}) == len({row.cluster for row in actual}) == 4
    )


def test_ids_are_assigned_only_to_rows_matching_filter(spark):
    actual = assign_ids(spark.range(0, 30, 1, 4).toDF("n"), where="n % 3 = 1").collect()
    assert [row.id for row in sorted(actual)] == [
        n // 3 + 1 if n % 3 == 1 else None for n in range(30)
    ]


def test_ordered_ids_are_independent_of_partitioning(any_scale):
    tied_height_expr = "if(id % 3 = 0, 7, nullif(id % 50, 1)) AS height"
    df = any_scale.range(300).selectExpr(tied_height_expr, "map('n', id DIV 6) AS tags")
    first_run, second_run = (
        sorted(
            assign_ids(
                df.repartition(num_partitions), order_by=[desc("height")]
            ).collect(),
            key=lambda row: row.id,
        )
        for num_partitions in (2, 5)
    )
    heights = [-1 if row.height is None else row.height for row in first_run]
    assert (
        first_run == second_run
        and [row.id for row in first_run] == list(range(1, 301))
        and heights == sorted(heights, reverse=True)
    )
