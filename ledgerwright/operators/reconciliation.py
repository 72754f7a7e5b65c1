"""Source-to-ledger, cross-report and intercompany reconciliations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, some

from ledgerwright.distributed.hot_keys import spread
from ledgerwright.functions.conditions import first_failure, holds
from ledgerwright.functions.lines import (
    EXPENSE,
    GROUP_PAYABLES,
    GROUP_RECEIVABLES,
    REVENUE,
    debit_total,
    is_revenue_credit,
    is_debit_or_credit,
    is_expense_debit,
    is_credit,
    is_debit,
    has_account_type,
    has_fs_line_item,
    signed_amount,
)
from ledgerwright.functions.money import difference, sum_amount
from ledgerwright.functions.text import match_reference
from ledgerwright.ledger import Ledger
from ledgerwright.operators.cleaning import distinct_lines, aggregate_by_document
from ledgerwright.operators.postings import number_documents, get_converted_documents


def source_ledger_reconciliation(ledger: Ledger) -> DataFrame:
    """Compare source and ledger amounts for every document in either, and assign a ``status``."""
    source_df = number_documents(get_converted_documents(ledger)).select(
        "document_number", "document_id", col("amount_local").alias("source_amount")
    )
    ledger_df = aggregate_by_document(
        ledger.postings,
        ["debit_credit", "amount_local"],
        debit_total().alias("ledger_amount"),
    )
    # Size the join partitions for the larger table. A side already partitioned this way is not
    # shuffled again.
    max_rows = max(ledger.source_documents.count(), ledger.postings.count())
    source_df, ledger_df = (
        spread(df, ["document_number"], max_rows) for df in (source_df, ledger_df)
    )
    amount_diff = difference("source_amount", "ledger_amount")
    status = first_failure(
        source_only=col("ledger_amount").isNotNull(),
        ledger_only=col("document_id").isNotNull(),
        unpriced=col("source_amount").isNotNull(),
        different=amount_diff == 0,
        otherwise="matched",
    )
    return source_df.join(ledger_df, "document_number", "full").select(
        "document_number",
        "source_amount",
        "ledger_amount",
        amount_diff.alias("difference"),
        status.alias("status"),
    )


def report_tie_out(ledger: Ledger) -> DataFrame:
    """Reconcile the monthly report to the company report for each period.

    The monthly report includes all credits and debits on revenue and expense accounts. The company
    report excludes expense credits, revenue debits and lines without a known company.
    """
    has_company = col("has_company")
    filters = {
        "all_credits": is_credit(),
        "expense_credits": is_credit() & has_account_type(EXPENSE),
        "orphan_revenue": is_revenue_credit() & ~has_company,
        "company_revenue": is_revenue_credit() & has_company,
        "all_debits": is_debit(),
        "revenue_debits": is_debit() & has_account_type(REVENUE),
        "orphan_expenses": is_expense_debit() & ~has_company,
        "company_expenses": is_expense_debit() & has_company,
    }
    return (
        ledger.postings.filter(is_debit_or_credit())
        .join(
            ledger.accounts.filter(has_account_type(REVENUE, EXPENSE)), "gl_account_key"
        )
        .join(ledger.companies, "company_code_key", "left")
        .withColumn("has_company", col("company_code").isNotNull())
        # Pre-aggregate to evaluate one sum per line instead of eight.
        .groupBy("fiscal_period_key", "account_type", "debit_credit", "has_company")
        .agg(sum_amount().alias("amount_local"))
        .groupBy("fiscal_period_key")
        .agg(
            holds(ledger.calendar.has_period()).alias("in_calendar"),
            *[
                sum_amount(where=condition).alias(name)
                for name, condition in filters.items()
            ],
        )
    )


def intercompany_reconciliation(ledger: Ledger) -> DataFrame:
    """Reconcile intercompany receivables against payables by reference."""
    is_receivable = has_fs_line_item(GROUP_RECEIVABLES)
    is_payable = has_fs_line_item(GROUP_PAYABLES)
    lines = distinct_lines(
        ledger.postings.filter(is_debit_or_credit()).join(
            ledger.accounts.filter(is_receivable | is_payable), "gl_account_key"
        ),
        "company_code_key",
        "fs_line_item",
        match_reference().alias("match_reference"),
        signed_amount().alias("signed"),
    )
    receivable = sum_amount("signed", where=is_receivable)
    payable = sum_amount(-col("signed"), where=is_payable)
    status = first_failure(
        unreferenced=col("match_reference").isNotNull(),
        one_sided=some(is_receivable) & some(is_payable),
        different=receivable == payable,
        otherwise="matched",
    )
    return lines.groupBy("match_reference").agg(
        receivable.alias("receivable"),
        payable.alias("payable"),
        difference(receivable, payable).alias("difference"),
        count_distinct("company_code_key").alias("companies"),
        status.alias("status"),
    )
