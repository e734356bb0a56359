"""Helpers for comparing job results with each other and with reference SQL queries."""

from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame


def parametrize_job_results(*job_names: str, feeds=("sample", "awkward", "empty")):
    """Parametrize a test with the ``result`` of each named job on each feed."""
    cases = [(name, feed) for name in job_names for feed in feeds]
    return pytest.mark.parametrize("result", cases, indirect=True, ids="-".join)


def _normalize_timestamp(value):
    """Convert a timezone-aware timestamp to naive UTC, to match the SQL results."""
    if isinstance(value, datetime) and value.tzinfo:
        return (value - value.utcoffset()).replace(tzinfo=None)
    return value


def collect_rows(df: DataFrame) -> list[dict]:
    return [
        {k: _normalize_timestamp(v) for k, v in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def collect_sorted_values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, in a deterministic order."""
    return sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))), key=repr
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[dict]]:
    """Run a DuckDB query over a data folder's tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{table}'")
        result = connection.sql(sql)
        return result.columns, [
            dict(zip(result.columns, row)) for row in result.fetchall()
        ]


def fetch_sql_rows(sql: str, data_dir: str) -> list[dict]:
    return run_sql(sql, data_dir)[1]


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_float_key = [
        "" if isinstance(value, float) else repr(value) for value in values
    ]
    return non_float_key, [value for value in values if isinstance(value, float)]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small float tolerance."""
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        if row != expected_row:
            approx = {
                k: pytest.approx(v, 1e-9, 1e-9)
                for k, v in expected_row.items()
                if type(v) is float
            }
            assert row == expected_row | approx
    assert len(actual) == len(expected)
