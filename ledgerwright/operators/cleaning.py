"""Helpers for normalizing, deduplicating and conforming DataFrames to table schemas."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, nanvl

from ledgerwright.distributed.hot_keys import apply_per_key
from ledgerwright.tables import LINE_KEY, Table


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lowercase all column names."""
    return df.toDF(*[name.lower() for name in df.columns])


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    return df.withColumns(
        {
            name: nanvl(f"`{name}`", lit(None).cast(sql_type))
            for name, sql_type in df.dtypes
            if sql_type in ("float", "double")
        }
    )


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select a table's columns by case-insensitive name and cast them to their declared types.

    Missing columns and NaN values become null. Extra columns are dropped.
    """
    df = normalize_nulls(normalize_columns(df))
    quoted_columns = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *[
            f"CAST({quoted_columns.get(name, 'NULL')} AS {sql_type}) AS `{name}`"
            for name, sql_type in table.types.items()
        ]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def distinct_lines(lines: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate posting lines, returning the line key and the given columns.

    Duplicates are exact copies, so ``distinct`` over the selected columns is sufficient. It
    shuffles only those columns and deduplicates map-side before the shuffle.
    """
    return lines.select(*LINE_KEY, *columns).distinct()


def aggregate_by_document(
    lines: DataFrame, columns: Collection[str], *aggregates: Column
) -> DataFrame:
    """Deduplicate lines and aggregate the given columns per document."""

    def aggregate_subset(subset: DataFrame) -> DataFrame:
        return (
            distinct_lines(subset, *columns).groupBy("document_number").agg(*aggregates)
        )

    return apply_per_key(lines, "document_number", aggregate_subset)
