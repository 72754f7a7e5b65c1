"""Financial statements, period closing, cost allocation and open items."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerwright.ledger import open_ledger
from ledgerwright.operators import (
    aging,
    allocation,
    budgets,
    cash_flow,
    closing,
    consolidation,
    payment_matching,
    receivables,
    revaluation,
    statements,
)
from ledgerwright.sources.store import Store
from ledgerwright.warehouse import period_close


def trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balances and movements per company, account and period."""
    return statements.trial_balance(open_ledger(spark, data_dir))


def balance_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each company's year-end balance sheets."""
    return statements.balance_sheet(open_ledger(spark, data_dir))


def income_statement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build yearly income statements in EUR and USD, with subtotals."""
    return statements.income_statement_rollup(open_ledger(spark, data_dir))


def cash_flow_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's yearly cash receipts and payments by category."""
    return cash_flow.cash_flow_statement(open_ledger(spark, data_dir))


def pnl_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of revenue, expenses and document counts by country, segment and year."""
    return statements.pnl_cube(open_ledger(spark, data_dir))


def revenue_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each profit center's monthly revenue with the prior year."""
    return statements.revenue_year_over_year(open_ledger(spark, data_dir))


def account_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running account balance after each line."""
    return statements.account_running_balance(open_ledger(spark, data_dir))


def daily_cash_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cash flows and balances per company."""
    return statements.daily_cash_position(open_ledger(spark, data_dir))


def year_end_closing_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the closing entries that transfer each year's net income to equity."""
    return closing.year_end_closing_entries(open_ledger(spark, data_dir))


def late_posting_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact of post-close entries on each month's net income."""
    return closing.late_posting_restatement(open_ledger(spark, data_dir))


def depreciation_run(spark: SparkSession, data_dir: str, life: int = 36) -> DataFrame:
    """Compute monthly depreciation and book value per cost center."""
    return closing.depreciation_run(open_ledger(spark, data_dir), life)


def cost_allocation(spark: SparkSession, data_dir: str, cycles: int = 20) -> DataFrame:
    """Compute each cost center's expenses before and after service cost allocation."""
    return allocation.cost_allocation(open_ledger(spark, data_dir), cycles)


def allocation_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cost centers with circular allocations."""
    return allocation.allocation_loops(open_ledger(spark, data_dir))


def receivables_aging(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Report open receivables by age at ``as_of`` (default: the last day of the calendar)."""
    return aging.receivables_aging(open_ledger(spark, data_dir), as_of)


def payables_aging(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Report open payables by age at ``as_of`` (default: the last day of the calendar)."""
    return aging.payables_aging(open_ledger(spark, data_dir), as_of)


def receivables_fifo_clearing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply customer receipts to invoices in FIFO order."""
    return receivables.receivables_fifo_clearing(open_ledger(spark, data_dir))


def unreferenced_payment_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest matching invoices for payments without a usable reference."""
    return payment_matching.unreferenced_payment_matching(open_ledger(spark, data_dir))


def budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and budgeted expenses per cost center and period, with YTD totals."""
    return budgets.budget_variance(open_ledger(spark, data_dir))


def fx_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue open foreign-currency items at period closing rates and compute unrealised gains."""
    return revaluation.fx_revaluation(open_ledger(spark, data_dir))


def group_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate year-end group figures, eliminating matched intercompany transactions."""
    return consolidation.group_consolidation(open_ledger(spark, data_dir))


def month_end_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_period: int | None = None,
) -> DataFrame:
    """Post depreciation and revaluation through ``last_period`` and return adjusted balances."""
    ledger = open_ledger(spark, data_dir)
    if last_period is None:
        last_period = ledger.calendar.last_period
    close_output = period_close.close_periods(
        ledger, Store(spark, output_dir), last_period
    )
    entries = close_output.read(period_close.CLOSING_ENTRIES)
    return period_close.adjusted_balances(ledger, entries, last_period)
