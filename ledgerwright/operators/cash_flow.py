"""Cash flow statement per company, using the direct method."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, try_multiply

from ledgerwright.functions.lines import CASH, has_fs_line_item, signed_amount
from ledgerwright.functions.money import difference, zero_if_null, sum_amount
from ledgerwright.ledger import Ledger
from ledgerwright.operators.cleaning import union_all
from ledgerwright.operators.statements import booked_lines
from ledgerwright.sources.scratch import materialize

UNEXPLAINED = "Unexplained"

_COMPANY_YEAR_KEY = ["company_code", "fiscal_year"]
_PURPOSE_COLUMNS = ["account_type", "fs_line_item"]
_CENTS_TYPE = "decimal(30,0)"


def cash_flow_statement(ledger: Ledger) -> DataFrame:
    """Break down each company's yearly change in cash into receipts and payments by purpose.

    Each cash line is reported under its own company and year. It is allocated pro rata, to the
    cent, across the lines on the opposite side of its document, whose accounts determine the
    purpose. Transfers between cash accounts appear under Cash. Any amount not covered by the
    opposite side is ``Unexplained``. Negative debits count as credits, and vice versa.
    """
    amounts = materialize(_aggregate_cash_documents(ledger))
    cash = (
        amounts.filter(has_fs_line_item(CASH))
        .groupBy(
            "document_number", col("is_debit").alias("is_receipt"), *_COMPANY_YEAR_KEY
        )
        .agg(F.sum("cents").alias("cash"))
    )
    explained = (
        cash.join(_counterpart_ranges(amounts), ["document_number", "is_receipt"])
        .groupBy(*_COMPANY_YEAR_KEY, "is_receipt", *_PURPOSE_COLUMNS)
        .agg(
            F.sum(_share(col("so_far")) - _share(col("so_far") - col("cents"))).alias(
                "cash"
            )
        )
    )
    unexplained = union_all(
        [cash, explained.drop(*_PURPOSE_COLUMNS).withColumn("cash", -col("cash"))]
    )
    amount = col("cash").cast(_CENTS_TYPE) * Decimal("0.01")
    is_receipt = col("is_receipt")
    return (
        union_all([explained, unexplained.withColumn("fs_line_item", lit(UNEXPLAINED))])
        .groupBy(*_COMPANY_YEAR_KEY, *_PURPOSE_COLUMNS)
        .agg(
            sum_amount(amount, is_receipt).alias("received"),
            sum_amount(amount, ~is_receipt).alias("paid"),
        )
        .filter((col("received") != 0) | (col("paid") != 0))
        .withColumn("net_flow", difference("received", "paid"))
    )


def _aggregate_cash_documents(ledger: Ledger) -> DataFrame:
    """Sum cents by side, company, year and purpose for each document that has a cash line.

    Output rows per document are bounded by dimension cardinality, regardless of its line count.
    """
    lines = booked_lines(ledger).filter(col("amount_local") != 0)
    return (
        lines.groupBy(
            "document_number",
            (signed_amount() > 0).alias("is_debit"),
            *_COMPANY_YEAR_KEY,
            *_PURPOSE_COLUMNS,
        )
        .agg((sum_amount(F.abs("amount_local")) * 100).cast(_CENTS_TYPE).alias("cents"))
        .join(lines.filter(has_fs_line_item(CASH)), "document_number", "left_semi")
    )


def _counterpart_ranges(amounts: DataFrame) -> DataFrame:
    """Return running totals over the purposes per document side, and the larger side's total."""
    side_window = Window.partitionBy("document_number", "is_receipt").orderBy(
        *_PURPOSE_COLUMNS
    )
    return (
        amounts.repartition("document_number")
        .groupBy(
            "document_number", (~col("is_debit")).alias("is_receipt"), *_PURPOSE_COLUMNS
        )
        .agg(F.sum("cents").alias("cents"))
        .withColumn("so_far", F.sum("cents").over(side_window))
        .withColumn(
            "whole", F.max("so_far").over(Window.partitionBy("document_number"))
        )
    )


def _share(cumulative_cents: Column) -> Column:
    """Return the pro rata share of cash for ``cumulative_cents``, truncated to whole cents."""
    return zero_if_null(
        call_function("div", try_multiply("cash", cumulative_cents), col("whole"))
    )
