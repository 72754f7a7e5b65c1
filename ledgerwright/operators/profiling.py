"""Data profiling for the ledger: value distributions, skew and cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    explode,
    get,
    length,
    lit,
    pmod,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trim,
    unix_date,
    when,
    xxhash64,
)

from ledgerwright.distributed.medians import lower_percentiles
from ledgerwright.functions.lines import line_count
from ledgerwright.functions.money import AMOUNT_TYPE, cents, zero_if_null
from ledgerwright.functions.periods import FiscalCalendar
from ledgerwright.functions.text import match_reference
from ledgerwright.ledger import Ledger
from ledgerwright.operators.cleaning import union_all
from ledgerwright.sources.scratch import materialize
from ledgerwright.tables import Table

# 2**13 hashes per sketch give a standard error of about 1.1%, and exact counts below 8,192.
_SKETCH_BITS = 13
_REFERENCE_BUCKETS = 2**14

DOCUMENT_SKETCHES = Table(
    "document_sketches",
    {
        "company_code": "string",
        "fiscal_period_key": "bigint",
        "lines": "bigint",
        "sketch": "binary",
    },
)


def column_profile(df: DataFrame) -> DataFrame:
    """Compute the null count, distinct count and top value frequency of each column.

    Each column is read once. String columns also get a blank count and maximum length.
    """
    value = col("value")
    count = col("count")
    is_null = col("is_null")
    string_columns = {name: col(name) for name, dtype in df.dtypes if dtype == "string"}
    encoded_columns = {
        name: _encode_as_bigint(name, dtype)
        for name, dtype in df.dtypes
        if name not in string_columns
    }
    string_counts = _value_counts(df, string_columns).withColumns(
        {"blanks": when(trim(value) == "", count).otherwise(0), "length": length(value)}
    )
    return (
        union_all(
            [
                string_counts.drop("value"),
                _value_counts(df, encoded_columns).drop("value"),
            ]
        )
        .groupBy("column_name")
        .agg(
            zero_if_null(F.max(when(is_null, count))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            zero_if_null(F.max(when(~is_null, count))).alias("top_count"),
            F.sum("blanks").alias("blank_count"),
            F.max("length").alias("max_length"),
        )
    )


def _encode_as_bigint(column: str, sql_type: str) -> Column:
    """Encode each distinct value as a unique bigint, which is far cheaper to group than strings."""
    if sql_type == "date":
        return unix_date(column).cast("bigint")
    if sql_type == "timestamp_ntz":
        seconds = (col(column) - lit("1970-01-01").cast(sql_type)).cast("decimal(18,6)")
        return (seconds * 10**6).cast("bigint")
    if sql_type == AMOUNT_TYPE:
        return cents(column)
    if sql_type in ("int", "bigint"):
        return col(column).cast("bigint")
    raise TypeError(f"cannot profile {column}: {sql_type} is not a type of the ledger")


def _value_counts(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Count each ``value`` per column. Every column gets a null row, even if its ``count`` is 0."""
    column_names = lit(list(columns))
    counts = (
        df.select(posexplode(array(*columns.values())).alias("place", "value"))
        .groupBy("place", "value")
        .count()
        .select(get(column_names, "place").alias("column_name"), "value", "count")
    )
    default_null_counts = df.sparkSession.range(1).select(
        explode(column_names).alias("column_name"), lit(0).alias("count")
    )
    return union_all([counts, default_null_counts]).withColumn(
        "is_null", col("value").isNull()
    )


def frequent_references(ledger: Ledger, one_in: int = 500) -> DataFrame:
    """Find references on at least ``1 / one_in`` of the referenced lines, with exact line counts.

    These heavy hitters (placeholders and recurring references) break matching by reference. Nearly
    all references are rare, so counting them all would shuffle the ledger. Instead a first pass
    counts a fixed number of hash buckets; a frequent reference can only be in a frequent bucket.
    """
    references = (
        ledger.postings.filter(trim("reference") != "")
        .select(match_reference().alias("match_reference"))
        .withColumn(
            "bucket", pmod(xxhash64("match_reference"), lit(_REFERENCE_BUCKETS))
        )
    )
    bucket_counts = materialize(
        references.groupBy("bucket").agg(line_count().alias("lines"))
    )
    is_frequent = col("lines") * one_in >= col("all_lines")
    # Safe to broadcast: at most one_in buckets can reach the frequency threshold.
    frequent_buckets = broadcast(
        bucket_counts.withColumn(
            "all_lines", bucket_counts.agg(F.sum("lines")).scalar()
        )
        .filter(is_frequent)
        .drop("lines")
    )
    return (
        references.join(frequent_buckets, "bucket")
        .groupBy("match_reference", "all_lines")
        .agg(line_count().alias("lines"))
        .filter(is_frequent)
        .drop("all_lines")
    )


def approx_amount_percentiles(
    ledger: Ledger, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute amount percentiles per account.

    A sketch locates each percentile, and the amount is then read from the actual rows.
    """
    lines = ledger.postings.join(ledger.accounts, "gl_account_key")
    return lower_percentiles(
        lines, "gl_account", "amount_local", "amount", percentiles
    ).select("gl_account", "percentile", col("count").alias("lines"), "amount")


def document_sketches(ledger: Ledger) -> DataFrame:
    """Build a mergeable theta sketch of document numbers per company and period.

    The union of theta sketches depends only on the set of numbers seen, regardless of order or
    duplicates.
    """
    return (
        ledger.postings_in_calendar.join(ledger.companies, "company_code_key")
        .groupBy("company_code", "fiscal_period_key")
        .agg(
            line_count().alias("lines"),
            theta_sketch_agg(xxhash64("document_number"), _SKETCH_BITS).alias("sketch"),
        )
    )


def approx_document_counts(sketches: DataFrame, calendar: FiscalCalendar) -> DataFrame:
    """Merge sketches into line counts and estimated document counts, cubed by company and year."""
    document_count = theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_BITS))
    return (
        sketches.select("*", *calendar.describe("fiscal_year"))
        .cube("company_code", "fiscal_year")
        .agg(F.sum("lines").alias("lines"), document_count.alias("documents"))
    )
