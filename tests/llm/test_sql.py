"""Tests for the corpus jobs that have a SQL equivalent, checked against DuckDB."""

import duckdb
import pytest

from fallreach.llm import queries
from tests.llm.corpus import assert_rows_equal


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.find_exact_duplicates, "exact_duplicates"),
        (queries.drop_repeated_lines, "repeated_lines"),
    ],
)
def test_job_matches_duckdb_query(spark, data_dir, job, statement):
    input_dir = data_dir / "sf0.01"
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW documents AS FROM '{input_dir}/documents.parquet'")
    assert_rows_equal(
        job(spark, str(input_dir)).collect(),
        conn.execute(queries.read_duckdb_sql(statement)).fetchall(),
    )
