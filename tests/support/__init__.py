"""Test data and pure Python reference implementations for validating the Spark jobs."""
