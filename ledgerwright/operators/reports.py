"""Standard management reports.

Reports read the ledger without deduplication, so duplicate rows are counted. A line with a missing
key is excluded only from reports that need that key. Revenue and expenses have two definitions:
the monthly reports classify by debit/credit indicator alone, while the others also require a
matching account type. ``reconciliation.report_tie_out`` reconciles the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, when

from ledgerwright.functions.lines import (
    EXPENSE,
    REVENUE,
    credit_total,
    debit_total,
    document_count,
    is_revenue_credit,
    is_expense_debit,
    is_credit,
    is_debit,
    line_count,
    has_account_type,
)
from ledgerwright.functions.money import PERCENT_TYPE, difference, percent, sum_amount
from ledgerwright.functions.periods import month_label
from ledgerwright.ledger import Ledger


def profit_and_loss_lines(ledger: Ledger) -> DataFrame:
    """Return revenue and expense lines in known periods, joined to their accounts."""
    lines = ledger.postings_in_calendar.join(ledger.accounts, "gl_account_key")
    return lines.filter(has_account_type(REVENUE, EXPENSE))


def revenue_lines(ledger: Ledger) -> DataFrame:
    """Return revenue credits in known periods, joined to their profit centers."""
    lines = ledger.postings_in_calendar.join(ledger.accounts, "gl_account_key")
    return lines.filter(is_revenue_credit()).join(
        ledger.profit_centers, "profit_center_key"
    )


def expense_lines(ledger: Ledger) -> DataFrame:
    """Return expense debits regardless of period, joined to their accounts."""
    return ledger.postings.join(ledger.accounts, "gl_account_key").filter(
        is_expense_debit()
    )


def revenue_and_expenses() -> list[Column]:
    """Return aggregate expressions that sum revenue credits and expense debits."""
    return [
        sum_amount(where=is_revenue_credit()).alias("revenue"),
        sum_amount(where=is_expense_debit()).alias("expenses"),
    ]


def monthly_pnl(ledger: Ledger) -> DataFrame:
    """Compute revenue (all credits), expenses (all debits) and net amount per fiscal month.

    The net amount subtracts every non-credit line, so a line with a null or invalid debit/credit
    indicator reduces it without appearing in revenue or expenses.
    """
    amount = col("amount_local")
    month_cols = ledger.calendar.describe(
        "fiscal_year", "calendar_month", "month_name", "calendar_quarter"
    )
    return (
        profit_and_loss_lines(ledger)
        .groupBy("fiscal_period_key")
        .agg(
            credit_total().alias("revenue"),
            debit_total().alias("expenses"),
            sum_amount(when(is_credit(), amount).otherwise(-amount)).alias(
                "net_amount"
            ),
        )
        .select(*month_cols, "revenue", "expenses", "net_amount")
        .orderBy("fiscal_year", "calendar_month")
    )


def monthly_trend(ledger: Ledger) -> DataFrame:
    """Return monthly revenue and expenses for charting, with a ``period`` label such as 2024-03."""
    return monthly_pnl(ledger).select(
        month_label().alias("period"), "revenue", "expenses"
    )


def kpi_summary(ledger: Ledger) -> DataFrame:
    """Total the monthly P&L and add net income and margin; return no rows if it is empty."""
    revenue = col("total_revenue")
    net_income = difference(revenue, "total_expenses")
    margin = (
        when(revenue > 0, percent(net_income, revenue)).otherwise(0).cast(PERCENT_TYPE)
    )
    return (
        profit_and_loss_lines(ledger)
        .agg(
            credit_total().alias("total_revenue"),
            debit_total().alias("total_expenses"),
            line_count().alias("lines"),
        )
        .filter(col("lines") > 0)
        .select(
            revenue,
            "total_expenses",
            net_income.alias("net_income"),
            margin.alias("margin_pct"),
        )
    )


def company_pnl(ledger: Ledger) -> DataFrame:
    """Compute revenue, expenses and document count per company, highest revenue first."""
    companies = ledger.companies.drop("region")
    totals = (
        ledger.postings.join(ledger.accounts, "gl_account_key")
        .groupBy("company_code_key")
        .agg(*revenue_and_expenses(), document_count().alias("documents"))
    )
    enriched = companies.join(totals, "company_code_key").drop("company_code_key")
    return enriched.orderBy(desc("revenue"), "company_code")


def entity_revenue_ranking(ledger: Ledger) -> DataFrame:
    """Rank companies with positive revenue in ascending order, for a horizontal bar chart."""
    revenue = (
        ledger.postings.join(ledger.accounts, "gl_account_key")
        .filter(is_revenue_credit())
        .groupBy("company_code_key")
        .agg(sum_amount().alias("revenue"))
        .filter(col("revenue") > 0)
    )
    # An unpartitioned window is safe here: there is only one row per company.
    rank = row_number().over(Window.orderBy("revenue", "company_code"))
    return (
        revenue.join(ledger.companies, "company_code_key")
        .select(
            "company_code", "company_name", "country", "revenue", rank.alias("place")
        )
        .orderBy("place")
    )


def expense_by_category(ledger: Ledger) -> DataFrame:
    """Sum expense debits and count documents by account group and statement line, largest first."""
    return (
        expense_lines(ledger)
        .groupBy("account_group", "fs_line_item")
        .agg(sum_amount().alias("amount"), document_count().alias("documents"))
        .orderBy(desc("amount"), "account_group", "fs_line_item")
    )


def expense_share(ledger: Ledger) -> DataFrame:
    """Compute each statement line's expense debits and percentage of total expenses."""
    amounts = (
        expense_lines(ledger).groupBy("fs_line_item").agg(sum_amount().alias("amount"))
    )
    # An unpartitioned window is safe here: there is only one row per statement line.
    with_total = amounts.withColumn(
        "overall", F.sum("amount").over(Window.partitionBy())
    )
    share = percent(col("amount"), col("overall"))
    return with_total.select("fs_line_item", "amount", share.alias("share_pct"))


def cost_center_spend(ledger: Ledger) -> DataFrame:
    """Sum debits and count their documents per cost center, across all account types."""
    cost_centers = ledger.cost_centers.drop("responsible_person")
    totals = (
        ledger.postings.filter(is_debit())
        .groupBy("cost_center_key")
        .agg(sum_amount().alias("total_spend"), document_count().alias("documents"))
    )
    enriched = cost_centers.join(totals, "cost_center_key").drop("cost_center_key")
    return enriched.orderBy(desc("total_spend"), "cost_center")


def profit_center_pnl(ledger: Ledger) -> DataFrame:
    """Compute revenue and expenses per profit center, highest revenue first."""
    totals = (
        ledger.postings.join(ledger.accounts, "gl_account_key")
        .groupBy("profit_center_key")
        .agg(*revenue_and_expenses())
    )
    enriched = ledger.profit_centers.join(totals, "profit_center_key").drop(
        "profit_center_key"
    )
    return enriched.orderBy(desc("revenue"), "profit_center")


def quarterly_segment_revenue(ledger: Ledger) -> DataFrame:
    """Compute each business segment's revenue for every quarter in which it has postings."""
    return (
        ledger.postings_in_calendar.join(ledger.accounts, "gl_account_key")
        .join(ledger.profit_centers, "profit_center_key")
        .groupBy(
            "fiscal_year", *ledger.calendar.describe("calendar_quarter"), "segment"
        )
        .agg(sum_amount(where=is_revenue_credit()).alias("revenue"))
        .orderBy("fiscal_year", "calendar_quarter", "segment")
    )


def document_type_summary(ledger: Ledger) -> DataFrame:
    """Compute line count, document count and gross amount (debits + credits) per document type."""
    totals = ledger.postings.groupBy("doc_type_key").agg(
        line_count().alias("line_items"),
        document_count().alias("documents"),
        sum_amount().alias("total_amount"),
    )
    enriched = ledger.document_types.join(totals, "doc_type_key").drop("doc_type_key")
    return enriched.orderBy(desc("documents"), "doc_type")
