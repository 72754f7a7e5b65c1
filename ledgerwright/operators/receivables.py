"""Accounts receivable: FIFO clearing and matching of receipts to invoices."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, desc, lit, struct, trim, when

from ledgerwright.distributed.clearing import clear_oldest_first
from ledgerwright.distributed.ordered import next_non_null, with_window_measures
from ledgerwright.functions.lines import (
    RECEIVABLES,
    is_debit_or_credit,
    is_credit,
    is_debit,
    is_positive,
    has_fs_line_item,
)
from ledgerwright.ledger import Ledger
from ledgerwright.operators.cleaning import distinct_lines
from ledgerwright.tables import LINE_KEY

# A receipt fully settles an invoice if it matches on this key and is entered within this window.
SETTLEMENT_KEY = ["company_code_key", "reference", "amount_local"]
SETTLEMENT_WINDOW = timedelta(days=90)


def receivable_lines(ledger: Ledger) -> DataFrame:
    """Return the debits (invoices) and credits (receipts) on receivables accounts."""
    accounts = ledger.accounts.filter(has_fs_line_item(RECEIVABLES))
    return ledger.postings.filter(is_debit_or_credit()).join(
        accounts, "gl_account_key", "left_semi"
    )


def receivables_fifo_clearing(ledger: Ledger) -> DataFrame:
    """Apply each company's receipts to its invoices in FIFO order, ignoring references."""
    lines = distinct_lines(
        receivable_lines(ledger)
        .filter(is_positive())
        .dropna(subset=["company_code_key", "posting_date"]),
        "company_code_key",
        "posting_date",
        is_debit().alias("is_bill"),
        col("amount_local").alias("amount"),
    )
    return clear_oldest_first(
        lines, ["company_code_key"], ["posting_date", *LINE_KEY]
    ).select(
        col("bill.document_number").alias("debit_document"),
        col("bill.line_item").alias("debit_line"),
        col("payment.document_number").alias("credit_document"),
        col("payment.line_item").alias("credit_line"),
        "company_code_key",
        "applied",
        datediff("payment.posting_date", "bill.posting_date").alias("days"),
    )


def match_receipts(lines: DataFrame) -> DataFrame:
    """Match each invoice to the first receipt that settles it in full, if any.

    Expects deduplicated receivable lines. A receipt may match several invoices. Each invoice is
    compared only with the next receipt for its key, so recurring invoices with the same reference
    and amount are no more expensive to match than others.
    """
    has_valid_key = col("company_code_key").isNotNull() & (trim("reference") != "")
    receipt = when(is_credit() & has_valid_key, struct("document_number", "entered_at"))
    # Break timestamp ties by sorting invoices before receipts.
    order_by = ["entered_at", desc("debit_credit"), *LINE_KEY]
    invoices = with_window_measures(
        lines, SETTLEMENT_KEY, order_by, receipt=next_non_null(receipt)
    ).filter(is_debit())
    within_window = col("receipt.entered_at") <= col("entered_at") + lit(
        SETTLEMENT_WINDOW
    )
    return invoices.select(
        *LINE_KEY,
        "amount_local",
        when(within_window, col("receipt.document_number")).alias("receipt_document"),
        when(within_window, col("receipt.entered_at")).alias("settled_at"),
    )
