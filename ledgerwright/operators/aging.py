"""Aging reports for open receivables and payables.

Lines are grouped into items by company and reference; a line without a reference is its own item.
Age is measured from an item's earliest posting date. Overpaid items are reported as unapplied.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when

from ledgerwright.functions.lines import (
    PAYABLES,
    RECEIVABLES,
    is_debit_or_credit,
    line_count,
    has_fs_line_item,
    signed_amount,
)
from ledgerwright.functions.money import sum_amount
from ledgerwright.functions.text import match_reference
from ledgerwright.ledger import Ledger
from ledgerwright.operators.cleaning import distinct_lines
from ledgerwright.tables import LINE_KEY


def receivables_aging(ledger: Ledger, as_of: date | None = None) -> DataFrame:
    """Return aged receivables per company on ``as_of`` (default: the calendar's last day)."""
    return _build_aging_report(
        ledger, RECEIVABLES, signed_amount(), as_of or ledger.calendar.last_day
    )


def payables_aging(ledger: Ledger, as_of: date | None = None) -> DataFrame:
    """Return aged payables per company on ``as_of`` (default: the calendar's last day)."""
    return _build_aging_report(
        ledger, PAYABLES, -signed_amount(), as_of or ledger.calendar.last_day
    )


def _build_aging_report(
    ledger: Ledger, fs_line_item: str, amount_owed: Column, as_of: date
) -> DataFrame:
    accounts = ledger.accounts.filter(has_fs_line_item(fs_line_item))
    postings_to_date = ledger.postings.filter(
        is_debit_or_credit() & (col("posting_date") <= as_of)
    )
    lines = distinct_lines(
        postings_to_date.join(accounts, "gl_account_key", "left_semi"),
        "company_code_key",
        "posting_date",
        match_reference().alias("reference"),
        amount_owed.alias("owed"),
    )
    fallback_keys = [when(col("reference").isNull(), col(name)) for name in LINE_KEY]
    items = lines.groupBy("company_code_key", "reference", *fallback_keys).agg(
        sum_amount("owed").alias("balance"),
        datediff(lit(as_of), F.min("posting_date")).alias("age"),
    )
    balance, age = col("balance"), col("age")
    bucket = (
        when(balance < 0, "unapplied")
        .when(age <= 30, "0-30")
        .when(age <= 60, "31-60")
        .when(age <= 90, "61-90")
        .otherwise("over_90")
    )
    return (
        items.filter(balance != 0)
        .join(ledger.companies, "company_code_key")
        .groupBy("company_code", bucket.alias("bucket"))
        .agg(line_count().alias("items"), sum_amount(balance).alias("open_amount"))
    )
