"""Data quality checks for ledger completeness, balance and referential integrity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    every,
    inline,
    lag,
    lit,
    some,
    struct,
    when,
)

from ledgerwright.functions.conditions import first_failure, holds
from ledgerwright.functions.lines import (
    credit_total,
    debit_total,
    document_count,
    is_debit_or_credit,
    is_credit,
    is_debit,
    line_count,
)
from ledgerwright.functions.money import (
    difference,
    zero_if_null,
    sum_amount,
    integer_divide,
)
from ledgerwright.functions.parsing import matches_pattern
from ledgerwright.ledger import Ledger
from ledgerwright.operators.account_rules import matches_posting_rule
from ledgerwright.operators.cleaning import (
    distinct_lines,
    aggregate_by_document,
    union_all,
)
from ledgerwright.tables import MASTER_DATA, POSTINGS, WAREHOUSE_TABLES

# Increasing bucket sizes for document numbers; the last covers all numbers of up to 18 digits.
_GAP_BUCKET_SIZES = (10**4, 10**9, 10**14, 10**18)


def has_postings(ledger: Ledger) -> bool:
    """Check whether the postings table exists and is non-empty. Any other errors propagate."""
    return ledger.has(POSTINGS) and not ledger.postings.isEmpty()


def table_stats(ledger: Ledger) -> DataFrame:
    """Return the row count of each of the seven warehouse tables, dimensions first."""
    counts = union_all(
        ledger.read(table).select(
            lit(table.name).alias("table_name"),
            lit(position).alias("place"),
            lit(table.label).alias("label"),
            line_count().alias("row_count"),
        )
        for position, table in enumerate(WAREHOUSE_TABLES, start=1)
    )
    return counts.withColumn("has_rows", col("row_count") > 0)


def ledger_balance_check(ledger: Ledger) -> DataFrame:
    """Return one row with total debits, total credits and whether they balance to the cent."""
    totals = ledger.postings.agg(
        debit_total().alias("debit_total"), credit_total().alias("credit_total")
    )
    return totals.withColumn("balanced", col("debit_total") == col("credit_total"))


def monthly_balance_check(ledger: Ledger) -> DataFrame:
    """Return debits, credits and their variance per fiscal month, including balanced months."""
    return (
        ledger.postings_in_calendar.groupBy("fiscal_period_key")
        .agg(debit_total().alias("total_debits"), credit_total().alias("total_credits"))
        .select(
            *ledger.calendar.describe("fiscal_year", "calendar_month", "month_name"),
            "total_debits",
            "total_credits",
            difference("total_debits", "total_credits").alias("variance"),
        )
        .orderBy("fiscal_year", "calendar_month")
    )


def yearly_control_totals(ledger: Ledger) -> DataFrame:
    """Return line count, debits and credits per fiscal year, for reconciling ledger snapshots."""
    return ledger.postings_in_calendar.groupBy("fiscal_year").agg(
        line_count().alias("lines"),
        debit_total().alias("debit_total"),
        credit_total().alias("credit_total"),
    )


def balance_aggregates() -> list[Column]:
    """Return aggregate expressions for a document's line count, debits, credits and variance."""
    return [
        line_count().alias("lines"),
        debit_total().alias("debits"),
        credit_total().alias("credits"),
        difference(debit_total(), credit_total()).alias("variance"),
    ]


def double_entry_violation() -> Column:
    """Return an aggregate naming the first double-entry check a document fails, or null."""
    return first_failure(
        bad_line=every(holds(is_debit_or_credit()) & col("amount_local").isNotNull()),
        one_sided=some(is_debit()) & some(is_credit()),
        unbalanced=debit_total() == credit_total(),
    )


def unbalanced_documents(ledger: Ledger) -> DataFrame:
    """Return documents that violate double entry, with the first failed check as ``fault``."""
    aggregates = [*balance_aggregates(), double_entry_violation().alias("fault")]
    documents = aggregate_by_document(
        ledger.postings, ["debit_credit", "amount_local"], *aggregates
    )
    return documents.dropna(subset="fault")


def orphan_keys(ledger: Ledger) -> DataFrame:
    """Return null and unknown foreign keys, with the lines and amounts reports omit as a result."""
    lines = ledger.postings
    key_checks = {"fiscal_period_key": ledger.calendar.has_period()}
    for dimension in MASTER_DATA:
        dimension_keys = ledger.read(dimension).select(
            dimension.key, lit(True).alias(dimension.name)
        )
        lines = lines.join(dimension_keys, dimension.key, "left")
        key_checks[dimension.key] = col(dimension.name)
    key_structs = [
        struct(
            lit(key).alias("key_column"),
            col(key).alias("key_value"),
            holds(is_known).alias("is_known"),
        )
        for key, is_known in key_checks.items()
    ]
    return (
        lines.filter(first_failure(**key_checks).isNotNull())
        .select("document_number", "amount_local", inline(array(*key_structs)))
        .filter(~col("is_known"))
        .groupBy("key_column", "key_value")
        .agg(
            line_count().alias("lines"),
            document_count().alias("documents"),
            sum_amount().alias("amount"),
        )
    )


def document_number_gaps(ledger: Ledger) -> DataFrame:
    """Find gaps in the ledger-wide document number sequence.

    Gaps are detected within buckets of 10,000 numbers, then between those buckets' min/max ranges
    in successively larger buckets. This limits each window partition to 100,000 rows.
    """
    document_number = col("document_number")
    ranges = (
        ledger.postings.filter(matches_pattern(document_number, "[0-9]{1,18}"))
        .select(document_number.try_cast("bigint").alias("low"))
        .distinct()
        .withColumn("high", col("low"))
    )
    candidate_gaps = []
    for bucket_size in _GAP_BUCKET_SIZES:
        ranges = ranges.withColumn("range", integer_divide("low", bucket_size))
        previous_high = lag("high").over(Window.partitionBy("range").orderBy("low"))
        candidate_gaps.append(
            ranges.select(
                (previous_high + 1).alias("gap_start"),
                (col("low") - 1).alias("gap_end"),
            )
        )
        ranges = ranges.groupBy("range").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    gap_size = col("gap_end") - col("gap_start") + 1
    return (
        union_all(candidate_gaps)
        .withColumn("missing", gap_size)
        .filter(col("missing") > 0)
    )


def period_cutoff_errors(ledger: Ledger) -> DataFrame:
    """Return lines whose posting date is not in their fiscal period; ``fault`` gives the reason."""
    booked_period = col("fiscal_period_key")
    expected_period = ledger.calendar.period_of("posting_date")
    fault = first_failure(
        no_date=col("posting_date").isNotNull(),
        outside_calendar=expected_period.isNotNull(),
        unknown_period=ledger.calendar.has_period(),
        booked_later=booked_period <= expected_period,
        booked_earlier=booked_period >= expected_period,
    )
    return distinct_lines(
        ledger.postings.filter(fault.isNotNull()),
        "posting_date",
        "fiscal_period_key",
        expected_period.alias("date_period_key"),
        "amount_local",
        fault.alias("fault"),
    )


def posting_rule_conformance(ledger: Ledger) -> DataFrame:
    """Return the count and amount of lines violating posting rules, per document type and side."""
    return (
        ledger.postings.filter(is_debit_or_credit())
        .groupBy("doc_type_key", "gl_account_key", "debit_credit")
        .agg(line_count().alias("lines"), sum_amount().alias("amount"))
        .join(ledger.accounts, "gl_account_key")
        .join(ledger.document_types, "doc_type_key")
        .withColumn("off_rule", ~matches_posting_rule())
        .groupBy("doc_type", "debit_credit")
        .agg(
            F.sum("lines").alias("lines"),
            zero_if_null(F.sum(when(col("off_rule"), col("lines")))).alias(
                "off_rule_lines"
            ),
            sum_amount("amount", where=col("off_rule")).alias("off_rule_amount"),
        )
    )
