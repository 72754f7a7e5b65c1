"""Test the standard reports against hand-calculated results for six documents."""

import pytest

from ledgerwright import Ledger, open_ledger
from ledgerwright.operators import checks, pages, reports
from ledgerwright.sources.sql import sql_query, sql_scalar
from tests.support.comparison import collect_ordered_rows, rows
from tests.support.ledgers import (
    CASH,
    CREDITORS,
    DEBTORS,
    FEES,
    PLANT,
    RENT,
    SALES,
    WAGES,
    entry,
    line,
)


@pytest.fixture
def ledger(make):
    isles_keys = {"company_code_key": 2, "cost_center_key": 2, "profit_center_key": 2}
    return make.ledger(
        [
            *entry(1, DEBTORS, SALES, "1000.00", "2024-01-15", doc_type_key=1),
            *entry(2, RENT, CREDITORS, "400.00", "2024-01-31", doc_type_key=2),
            *entry(
                3, DEBTORS, FEES, "115.00", "2024-02-29", doc_type_key=1, **isles_keys
            ),
            # Posts only to balance sheet accounts.
            *entry(
                4,
                PLANT,
                CASH,
                "5000.00",
                "2024-03-10",
                doc_type_key=3,
                cost_center_key=3,
            ),
            # Revenue reversal.
            *entry(5, SALES, DEBTORS, "100.00", "2024-02-01"),
            # Out of balance by one cent.
            line(6, 1, WAGES, "D", "50.01", "2024-12-31", **isles_keys),
            line(6, 2, CREDITORS, "C", "50.00", "2024-12-31", **isles_keys),
        ]
    )


def test_monthly_pnl_counts_a_debit_to_revenue_as_an_expense(ledger):
    assert collect_ordered_rows(reports.monthly_pnl(ledger)) == [
        ("2024", 1, "January", 1, "1000.00", "400.00", "600.00"),
        ("2024", 2, "February", 1, "115.00", "100.00", "15.00"),
        ("2024", 12, "December", 4, "0.00", "50.01", "-50.01"),
    ]
    assert collect_ordered_rows(reports.monthly_trend(ledger), "period") == [
        ("2024-01",),
        ("2024-02",),
        ("2024-12",),
    ]


def test_company_and_profit_center_pnl_ignore_a_debit_to_revenue(ledger):
    assert collect_ordered_rows(reports.company_pnl(ledger)) == [
        ("0200", "North", "Norland", "EUR", "1000.00", "400.00", 4),
        ("0100", "Isles", "Islandia", "GBP", "115.00", "50.01", 2),
    ]
    assert collect_ordered_rows(
        reports.profit_center_pnl(ledger), "profit_center", "revenue", "expenses"
    ) == [
        ("P1", "1000.00", "400.00"),
        ("P2", "115.00", "50.01"),
    ]


def test_expenses_sort_descending_and_entities_ascending(ledger):
    assert collect_ordered_rows(reports.expense_by_category(ledger)) == [
        ("Overheads", "Premises", "400.00", 1),
        ("Overheads", "Staff", "50.01", 1),
    ]
    assert rows(reports.expense_share(ledger)) == [
        ("Premises", "400.00", "88.9"),
        ("Staff", "50.01", "11.1"),
    ]
    ranking_df = reports.entity_revenue_ranking(ledger)
    assert collect_ordered_rows(ranking_df, "company_code", "place") == [
        ("0100", 1),
        ("0200", 2),
    ]


def test_cost_center_spend_includes_all_debits(ledger):
    assert collect_ordered_rows(
        reports.cost_center_spend(ledger), "cost_center", "total_spend", "documents"
    ) == [
        ("K1", "5000.00", 1),
        ("K3", "1500.00", 3),
        ("K2", "165.01", 2),
    ]


def test_document_type_summary_sums_debits_and_credits(ledger):
    summary_df = reports.document_type_summary(ledger)
    assert collect_ordered_rows(
        summary_df, "doc_type", "line_items", "documents", "total_amount"
    ) == [
        ("CI", 4, 2, "2230.00"),
        ("JE", 4, 2, "300.01"),
        ("FA", 2, 1, "10000.00"),
        ("SI", 2, 1, "800.00"),
    ]


def test_segment_with_lines_but_no_revenue_shows_zero(ledger):
    assert collect_ordered_rows(reports.quarterly_segment_revenue(ledger)) == [
        ("2024", 1, "Home", "115.00"),
        ("2024", 1, "Machines", "1000.00"),
        ("2024", 4, "Home", "0.00"),
    ]


def test_kpis(ledger):
    assert rows(reports.kpi_summary(ledger)) == [
        ("1115.00", "550.01", "564.99", "50.7")
    ]


def test_balance_checks_detect_one_cent_variance(ledger):
    assert rows(checks.ledger_balance_check(ledger)) == [("6665.01", "6665.00", False)]
    assert collect_ordered_rows(
        checks.monthly_balance_check(ledger), "calendar_month", "variance"
    ) == [
        (1, "0.00"),
        (2, "0.00"),
        (3, "0.00"),
        (12, "0.01"),
    ]


def test_line_with_null_debit_credit_reduces_only_net_amount(make):
    ledger = make.ledger([line(1, 1, RENT, None, "10.00")])
    assert rows(reports.monthly_pnl(ledger), "revenue", "expenses", "net_amount") == [
        ("0.00", "0.00", "-10.00")
    ]
    assert rows(reports.kpi_summary(ledger)) == [("0.00", "0.00", "0.00", "0.0")]


def test_orphan_account_key_drops_line_only_from_reports_that_join_accounts(make):
    ledger = make.ledger([line(1, 1, 999, "D", "10.00")])
    assert rows(reports.company_pnl(ledger)) == []
    assert rows(reports.cost_center_spend(ledger), "total_spend") == [("10.00",)]
    assert rows(checks.orphan_keys(ledger)) == [("gl_account_key", 999, 1, 1, "10.00")]


def test_reports_run_on_filtered_ledger(ledger):
    isles_ledger = ledger.with_postings(ledger.postings.filter("company_code_key = 2"))
    assert rows(reports.kpi_summary(isles_ledger), "total_revenue") == [("115.00",)]


def test_missing_ledger_has_no_postings_and_an_empty_overview(spark, ledger, tmp_path):
    missing_ledger = open_ledger(spark, str(tmp_path / "nowhere"))
    assert checks.has_postings(ledger)
    assert not checks.has_postings(missing_ledger)
    assert rows(pages.financial_overview_page(missing_ledger)) == []
    with pytest.raises(LookupError, match="fact_gl_posting"):
        reports.monthly_pnl(Ledger(spark))


def test_sql_query_resolves_ledger_tables_and_lowercases_column_names(ledger):
    result_df = sql_query(
        ledger,
        """SELECT MONTH_NAME, COUNT(*) AS LINES
           FROM FACT_GL_POSTING JOIN DIM_FISCAL_PERIOD USING (FISCAL_PERIOD_KEY)
           WHERE AMOUNT_LOCAL > ? GROUP BY 1""",
        [1000],
    )
    assert result_df.columns == ["month_name", "lines"]
    assert rows(result_df) == [("March", 2)]


def test_parameter_binding_prevents_sql_injection(ledger):
    statement = "SELECT company_name FROM dim_company_code WHERE company_code = ?"
    assert sql_scalar(ledger, statement, ["0100"]) == "Isles"
    # Simulated SQL injection attempt.
    assert sql_scalar(ledger, statement, ["x' OR '1' = '1"]) is None
