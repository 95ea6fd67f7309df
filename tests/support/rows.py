"""Helpers for building input rows and comparing result rows."""

import math
from collections import defaultdict
from contextlib import redirect_stdout
from io import StringIO

import pytest

from fallreach.functions.geometry import GEOMETRY
from tests.support.planar import Shape


def ring(west, south, east, north):
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def box(*bounds):
    return Shape([[ring(*bounds)]])


def polygon(*vertices):
    return Shape([[[*vertices, vertices[0]]]])


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples. The schema type `shape` is shorthand for an EPSG:3857 geometry."""
    data = [
        [value.stored() if isinstance(value, Shape) else value for value in row]
        for row in rows
    ]
    return spark.createDataFrame(data, schema.replace(" shape", f" {GEOMETRY}"))


def explain_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain()
        df.explain("formatted")
    return output.getvalue()


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def mean(values):
    values = list(values)
    return sum(values) / len(values) if values else None


def ratio(numerator, denominator):
    return numerator / denominator if numerator is not None and denominator else None


def connected_components(nodes, edges):
    """Map each node to the set of all nodes connected to it."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        0 if math.isnan(value) else round(value, 3)
        for value in row
        if isinstance(value, float)
    ]


def assert_rows_close(actual, expected, tolerance=1e-6):
    """Assert that two collections of rows are equal, ignoring order and comparing floats within a tolerance."""
    actual = [tuple(row) for row in actual]
    float_indices = {
        i for row in actual for i, value in enumerate(row) if isinstance(value, float)
    }
    expected = [
        tuple(
            float(value) if i in float_indices and value is not None else value
            for i, value in enumerate(row)
        )
        for row in expected
    ]
    assert expected, "the test data does not exercise this job"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        approx_values = (
            (
                pytest.approx(v, rel=1e-9, abs=tolerance, nan_ok=True)
                if isinstance(v, float)
                else v
            )
            for v in expected_row
        )
        assert actual_row == expected_row or actual_row == tuple(
            approx_values
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)
