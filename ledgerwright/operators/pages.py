"""Dashboard metrics as one long-format table per page: panel, item, measure and figure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, grouping, inline, lit, some, struct, when

from ledgerwright.functions.lines import (
    EXPENSE,
    REVENUE,
    is_revenue_credit,
    is_expense_debit,
    is_credit,
    is_debit,
    has_account_type,
)
from ledgerwright.functions.money import (
    TOTAL_TYPE,
    as_column,
    difference,
    percent,
    sum_amount,
)
from ledgerwright.functions.periods import month_label, quarter_label
from ledgerwright.ledger import Ledger
from ledgerwright.operators import checks, reports
from ledgerwright.operators.cleaning import union_all
from ledgerwright.sources.scratch import materialize

_FIGURE_SCHEMA = f"panel string, item string, measure string, figure {TOTAL_TYPE}"
_ALL = "all"


def financial_overview_page(ledger: Ledger) -> DataFrame:
    """Return KPIs, the monthly trend, revenue by entity, expense breakdown and table row counts.

    The result is empty if the ledger is missing or empty.
    """
    if not checks.has_postings(ledger):
        return ledger.spark.createDataFrame([], _FIGURE_SCHEMA)
    revenue = col("revenue")
    expenses = col("expenses")
    spent = col("spent")
    net_income = difference(revenue, expenses)
    by_period, by_company, by_line, in_calendar = map(
        col, ["by_period", "by_company", "by_line", "in_calendar"]
    )
    kpis = _build_figure_array(
        "kpi",
        lit(_ALL),
        total_revenue=revenue,
        total_expenses=expenses,
        net_income=net_income,
        margin_pct=when(revenue > 0, percent(net_income, revenue)).otherwise(0),
    )
    trend = _build_figure_array(
        "trend", month_label(), revenue=revenue, expenses=expenses
    )
    entity = _build_figure_array("entity", col("company_code"), revenue=col("earned"))
    share = percent(spent, col("all_spent"))
    expense = _build_figure_array(
        "expense", col("fs_line_item"), amount=spent, share_pct=share
    )
    figures = (
        when(by_period & in_calendar, trend)
        .when(
            by_company & col("company_code").isNotNull() & (col("earned") > 0), entity
        )
        .when(by_line & col("has_spending"), expense)
        .when(~(by_period | by_company | by_line) & in_calendar, kpis)
    )
    return (
        _overview_totals(ledger)
        .select(inline(figures))
        .unionByName(_tables_panel(ledger))
    )


def _overview_totals(ledger: Ledger) -> DataFrame:
    """Aggregate revenue and expenses by period, company, statement line and overall in one pass."""
    grouping_columns = {
        "by_period": "fiscal_period_key",
        "by_company": "company_code",
        "by_line": "fs_line_item",
    }
    in_calendar = col("in_calendar")
    totals = (
        ledger.postings.join(
            ledger.accounts.filter(has_account_type(REVENUE, EXPENSE)), "gl_account_key"
        )
        .join(ledger.companies, "company_code_key", "left")
        .withColumn("in_calendar", ledger.calendar.has_period())
        .withColumn("fiscal_period_key", when(in_calendar, col("fiscal_period_key")))
        .groupingSets(
            [[], *[[column] for column in grouping_columns.values()]],
            *grouping_columns.values(),
        )
        .agg(
            *[
                (grouping(column) == 0).alias(name)
                for name, column in grouping_columns.items()
            ],
            some(in_calendar).alias("in_calendar"),
            some(is_expense_debit()).alias("has_spending"),
            sum_amount(where=in_calendar & is_credit()).alias("revenue"),
            sum_amount(where=in_calendar & is_debit()).alias("expenses"),
            sum_amount(where=is_revenue_credit()).alias("earned"),
            sum_amount(where=is_expense_debit()).alias("spent"),
        )
    )
    # The unpartitioned window is small: one row for each period, company and statement line.
    total_spent = F.sum(when(col("by_line"), col("spent"))).over(Window.partitionBy())
    month_columns = ledger.calendar.describe("fiscal_year", "calendar_month")
    return totals.select("*", total_spent.alias("all_spent"), *month_columns)


def _build_figure_array(panel: str, item: Column, **measures: Column) -> Column:
    return array(
        *[
            struct(lit(panel), item, lit(name), figure).cast(
                f"struct<{_FIGURE_SCHEMA}>"
            )
            for name, figure in measures.items()
        ]
    )


def segment_analysis_page(ledger: Ledger) -> DataFrame:
    """Return profit center P&L, quarterly revenue by segment and cost center spend."""
    aggregated_ledger = _preaggregate_ledger(
        ledger, "profit_center_key", "gl_account_key", "fiscal_period_key"
    )
    pnl = reports.profit_center_pnl(aggregated_ledger)
    quarterly_revenue = reports.quarterly_segment_revenue(aggregated_ledger)
    spend = reports.cost_center_spend(ledger)
    all_periods = lit(_ALL)
    return union_all(
        [
            _unpivot_to_panel(
                "profit_center",
                pnl,
                ["revenue", "expenses"],
                item="profit_center",
                period=all_periods,
            ),
            _unpivot_to_panel(
                "segment",
                quarterly_revenue,
                ["revenue"],
                item="segment",
                period=quarter_label(),
            ),
            _unpivot_to_panel(
                "cost_center",
                spend,
                ["total_spend", "documents"],
                item="cost_center",
                period=all_periods,
            ),
        ]
    )


def data_quality_page(ledger: Ledger) -> DataFrame:
    """Return monthly and overall debit-credit balances, document type stats and row counts."""
    aggregated_ledger = _preaggregate_ledger(ledger, "fiscal_period_key")
    monthly_balances = checks.monthly_balance_check(aggregated_ledger)
    overall_balance = checks.ledger_balance_check(aggregated_ledger)
    doc_types = reports.document_type_summary(ledger)
    return union_all(
        [
            _unpivot_to_panel(
                "balance",
                monthly_balances,
                ["total_debits", "total_credits", "variance"],
                item=month_label(),
            ),
            _unpivot_to_panel(
                "ledger",
                overall_balance,
                ["debit_total", "credit_total"],
                item=lit(_ALL),
            ),
            _unpivot_to_panel(
                "doc_type",
                doc_types,
                ["line_items", "documents", "total_amount"],
                item="doc_type",
            ),
            _tables_panel(ledger),
        ]
    )


def _preaggregate_ledger(ledger: Ledger, *keys: str) -> Ledger:
    """Return the ledger with its postings pre-aggregated by ``keys`` and debit/credit side.

    Reports that only sum amounts return the same results on it, so they can share one scan.
    """
    totals = ledger.postings.groupBy(*keys, "debit_credit").agg(
        sum_amount().alias("amount_local")
    )
    return ledger.with_postings(materialize(totals))


def _tables_panel(ledger: Ledger) -> DataFrame:
    return _unpivot_to_panel(
        "tables", checks.table_stats(ledger), ["row_count"], item="label"
    )


def _unpivot_to_panel(
    name: str, report: DataFrame, measures: list[str], **labels: Column | str
) -> DataFrame:
    wide = report.select(
        lit(name).alias("panel"),
        *[as_column(label).alias(column) for column, label in labels.items()],
        *[col(measure).cast(TOTAL_TYPE) for measure in measures],
    )
    return wide.unpivot(["panel", *labels], measures, "measure", "figure")
