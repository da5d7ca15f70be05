"""Helpers for comparing Spark results with DuckDB results and hand-written expected rows."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from branchvoice.sources.inputs import INPUT_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def to_records(table: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dicts, converting maps to dicts and timezone-aware timestamps to naive UTC datetimes."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in arrow_table.to_pylist(maps_as_pydicts="strict")
    ]


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(row: dict) -> tuple[list, list]:
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, (float, dict))
    ]
    return exact_values, [
        round(value, 6) for value in row.values() if isinstance(value, float)
    ]


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table | list[dict],
    expected: DataFrame | pa.Table | list[dict],
) -> None:
    """Assert that the columns match in order and the rows match in any order, with a small tolerance for doubles."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else to_records(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"(found, wanted) {mismatches} in {actual_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(plan) -> list[list[str]]:
    """Return the columns shuffled by each exchange in a physical plan. Adaptive query execution must be disabled."""
    children = plan.children()
    child_columns = [
        columns
        for i in range(children.size())
        for columns in get_shuffled_columns(children.apply(i))
    ]
    return child_columns + [list(plan.schema().fieldNames())] * (
        plan.nodeName() == "Exchange"
    )
