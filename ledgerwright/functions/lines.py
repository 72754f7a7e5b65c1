"""Debit/credit indicators, account classes and shared report measures for posting lines.

Strings are compared exactly, so a line whose indicator is null, ``d`` or ``C `` is neither a debit
nor a credit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_distinct, lit, when

from ledgerwright.functions.money import sum_amount

DEBIT = "D"
CREDIT = "C"

# Values of account_type.
ASSET = "Asset"
LIABILITY = "Liability"
EQUITY = "Equity"
REVENUE = "Revenue"
EXPENSE = "Expense"

# Values of fs_line_item that the jobs depend on.
CASH = "Cash"
RECEIVABLES = "Receivables"
PAYABLES = "Payables"
FIXED_ASSETS = "PPE"
GROUP_RECEIVABLES = "Group Receivables"
GROUP_PAYABLES = "Group Payables"


def is_debit() -> Column:
    return col("debit_credit") == DEBIT


def is_credit() -> Column:
    return col("debit_credit") == CREDIT


def is_debit_or_credit() -> Column:
    return col("debit_credit").isin(DEBIT, CREDIT)


def is_positive() -> Column:
    return col("amount_local") > 0


def has_account_type(*account_types: str) -> Column:
    return col("account_type").isin(*account_types)


def has_fs_line_item(*fs_line_items: str) -> Column:
    return col("fs_line_item").isin(*fs_line_items)


def is_revenue_credit() -> Column:
    return has_account_type(REVENUE) & is_credit()


def is_expense_debit() -> Column:
    return has_account_type(EXPENSE) & is_debit()


def signed_amount(amount_col: str = "amount_local") -> Column:
    """Return the amount for debits, the negated amount for credits, and null otherwise."""
    return when(is_debit(), col(amount_col)).when(is_credit(), -col(amount_col))


def debit_total() -> Column:
    return sum_amount(where=is_debit())


def credit_total() -> Column:
    return sum_amount(where=is_credit())


def line_count() -> Column:
    return count(lit(1))


def document_count() -> Column:
    return count_distinct("document_number")
