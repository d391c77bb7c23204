"""Helpers for comparing results with reference SQL or with each other, ignoring row order."""

import math
from pathlib import Path

import duckdb
import numpy as np

from tillwise.columns import FEATURES
from tillwise.plans.features_sql import TICKET_FEATURES
from tillwise.sources.tables import SCHEMAS


def records(df):
    """Collect a DataFrame as a list of dicts, using Arrow to avoid time zone conversion of wall-clock times."""
    return df.toArrow().to_pylist()


def run_reference_sql(sql, data_dir):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = conn.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def compute_reference_features(data_dir):
    """Compute the expected feature rows with DuckDB, independently of Spark."""
    return run_reference_sql(TICKET_FEATURES, data_dir)


def to_matrix(rows, columns=FEATURES):
    return np.array(
        [[row[name] for name in columns] for row in rows], dtype=float
    ).reshape(len(rows), len(columns))


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that columns and rows match, comparing floats within a relative or absolute tolerance."""
    actual, expected = (
        sorted(r if isinstance(r, list) else records(r), key=_sort_key)
        for r in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert all(
            _is_close(actual_row[name], expected_row[name], tolerance)
            for name in expected_row
        ), f"{actual_row} != {expected_row}"


def _sort_key(row):
    exact_values = [
        str(value)
        for value in row.values()
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        f"{value:.6g}" if isinstance(value, float) else "" for value in row.values()
    ]


def _is_close(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
