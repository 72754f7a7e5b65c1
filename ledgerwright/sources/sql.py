"""Ad hoc SQL over the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from ledgerwright.ledger import Ledger
from ledgerwright.operators.cleaning import normalize_columns
from ledgerwright.session import run_concurrently
from ledgerwright.tables import WAREHOUSE_TABLES


def register_views(ledger: Ledger) -> None:
    """Register the ledger's warehouse tables as temp views and drop views of missing tables."""
    for table in WAREHOUSE_TABLES:
        if ledger.has(table):
            ledger.read(table).createOrReplaceTempView(table.name)
        else:
            ledger.spark.catalog.dropTempView(table.name)


def sql_query(
    ledger: Ledger, statement: str, parameters: Sequence[Any] = ()
) -> DataFrame:
    """Run a SQL statement and return the result with lowercase column names.

    ``parameters`` are bound to ``?`` placeholders, never interpolated into the SQL text.
    """
    register_views(ledger)
    return normalize_columns(ledger.spark.sql(statement, args=list(parameters)))


def sql_scalar(ledger: Ledger, statement: str, parameters: Sequence[Any] = ()) -> Any:
    """Return the first column of a statement's first row, or None if the result is empty."""
    return _first_value(sql_query(ledger, statement, parameters))


def sql_scalars(ledger: Ledger, statements: Mapping[str, str]) -> dict[str, Any]:
    """Run named statements concurrently and return their scalar results by name."""
    register_views(ledger)
    actions = [
        partial(_first_value, ledger.spark.sql(sql)) for sql in statements.values()
    ]
    return dict(zip(statements, run_concurrently(ledger.spark, actions)))


def _first_value(result: DataFrame) -> Any:
    row = result.first()
    return None if row is None else row[0]
