"""Reading results into plain Python values, and comparing them with DuckDB's."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def collect_ordered_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """A result's rows as they come, with decimals as text so that their scale shows."""
    table = (frame.select(*columns) if columns else frame).toArrow()
    return [
        tuple(str(value) if isinstance(value, Decimal) else value for value in row)
        for row in _to_tuples(table)
    ]


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Like ``ordered_rows``, but sorted, with nulls first."""
    return sorted(collect_ordered_rows(frame, *columns), key=_sort_key)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_table(found: pa.Table, expected: pa.Table) -> None:
    """Same columns, types and rows in any order. Only floating-point values may differ slightly."""
    assert [(f.name, f.type) for f in found.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert found.num_rows == expected.num_rows
    found_rows, expected_rows = (
        sorted(_to_tuples(t), key=_sort_key) for t in (found, expected)
    )
    for found_row, expected_row in zip(found_rows, expected_rows):
        if found_row != expected_row:
            assert found_row == tuple(_approx_if_float(value) for value in expected_row)


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sort_key(row: tuple) -> tuple:
    exact = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    inexact = [value for value in row if isinstance(value, float)]
    return [(present, str(type(value)), value) for present, value in exact], inexact
