"""Test helpers for comparing results and running DuckDB queries on a directory of Parquet tables."""

import math
from collections.abc import Iterable, Sequence
from contextlib import contextmanager

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.awkward_tables import DATASETS


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect(config={"threads": 2})
    for name in DATASETS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql)


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    if value is None:
        return (0, 0)
    return (1, float(f"{value:.6f}") if isinstance(value, float) else value)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(expected, (list, tuple)) and actual is not None:
        return len(actual) == len(expected) and all(
            _is_close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(expected, float) and isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
):
    """Assert that rows match in any order, including duplicates, comparing floats within ``tolerance``."""
    actual = sorted(
        actual.collect() if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str):
    expected = run_sql(data_dir, sql)
    assert result.columns == expected.columns
    assert_rows(result, expected.fetchall())


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, object]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
