"""Management reports and dashboard pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwright.ledger import open_ledger
from ledgerwright.operators import pages, reports, spend


def monthly_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, expenses and net result per fiscal month."""
    return reports.monthly_pnl(open_ledger(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and expenses as a chart series."""
    return reports.monthly_trend(open_ledger(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, expenses, net income and margin for the whole ledger."""
    return reports.kpi_summary(open_ledger(spark, data_dir))


def company_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, expenses and document count per company."""
    return reports.company_pnl(open_ledger(spark, data_dir))


def entity_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by ascending revenue, excluding those with no revenue."""
    return reports.entity_revenue_ranking(open_ledger(spark, data_dir))


def expense_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expenses and document count per account group and statement line."""
    return reports.expense_by_category(open_ledger(spark, data_dir))


def expense_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement line's share of total expenses."""
    return reports.expense_share(open_ledger(spark, data_dir))


def cost_center_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total debits and document count per cost center."""
    return reports.cost_center_spend(open_ledger(spark, data_dir))


def profit_center_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and expenses per profit center."""
    return reports.profit_center_pnl(open_ledger(spark, data_dir))


def quarterly_segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per quarter and business segment."""
    return reports.quarterly_segment_revenue(open_ledger(spark, data_dir))


def document_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, document count and gross amount per document type."""
    return reports.document_type_summary(open_ledger(spark, data_dir))


def financial_overview_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all metrics for the financial overview page."""
    return pages.financial_overview_page(open_ledger(spark, data_dir))


def segment_analysis_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all metrics for the segment analysis page."""
    return pages.segment_analysis_page(open_ledger(spark, data_dir))


def data_quality_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all metrics for the data quality page."""
    return pages.data_quality_page(open_ledger(spark, data_dir))


def top_postings_per_cost_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three largest debits per cost center and year."""
    return spend.top_postings_per_cost_center(open_ledger(spark, data_dir))


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to cost centers by their share of spend."""
    return spend.spend_concentration(open_ledger(spark, data_dir))


def department_spend_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly spend by department, using department assignments as of each posting date."""
    return spend.department_spend_as_of(open_ledger(spark, data_dir))


def spend_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate expenses by each word in their header text."""
    return spend.spend_by_keyword(open_ledger(spark, data_dir))


def account_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount transferred between each pair of accounts."""
    return spend.account_flow_matrix(open_ledger(spark, data_dir))
