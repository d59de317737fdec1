"""Helpers for comparing a job's output with its reference SQL query."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa

INPUT_TABLES = (
    "strike_reports strike_exports station_catalog observations archive_files "
    "manifest_lines service_replies load_log state_zones catalog_files"
).split()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(file_pattern)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    actual, expected = (
        table.sort_by([(field.name, "ascending") for field in sort_fields])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for i, pair in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _same(*pair), (
                name,
                *(t.slice(i, 1).to_pylist() for t in (actual, expected)),
            )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _same(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
