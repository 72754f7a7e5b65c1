"""Null-safe boolean conditions that treat null as false."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be negated safely."""
    return coalesce(condition, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def are_present(*columns: str) -> Column:
    """Check that all of the given columns are non-null."""
    return all_of(col(name).isNotNull() for name in columns)


def first_failure(otherwise: str | None = None, **checks: Column) -> Column:
    """Return the name of the first check that is false or null, or ``otherwise`` if all pass."""
    failures = [
        when(~holds(condition), lit(name)) for name, condition in checks.items()
    ]
    return coalesce(*failures, lit(otherwise))
