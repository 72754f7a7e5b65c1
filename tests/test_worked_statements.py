"""Test a small ledger's statements, dashboard pages and tables against hand-calculated results."""

from datetime import date, datetime

import pytest

from ledgerwright.plans import accounting, loading, posting, quality, reporting, streams
from tests.support.comparison import rows
from tests.support.ledgers import (
    CASH,
    RENT,
    SALES,
    LedgerBuilder,
    document,
    entry,
    line,
)

ISLES_COMPANY_KEYS = {
    "company_code_key": 2,
    "profit_center_key": 2,
    "cost_center_key": 2,
    "doc_type_key": 2,
}
POSTING_LINES = [
    *entry(1, CASH, SALES, "100.00", "2024-10-15"),
    *entry(2, CASH, SALES, "150.00", "2025-10-15"),
    *entry(3, RENT, CASH, "30.00", "2025-12-01", **ISLES_COMPANY_KEYS),
    # Edge cases: a duplicate row, a null amount sharing another line's posting date, and a line
    # with an invalid debit/credit indicator and null or orphan foreign keys.
    line(3, 1, RENT, "D", "30.00", "2025-12-01", **ISLES_COMPANY_KEYS),
    line(4, 1, CASH, "C", None, "2025-10-15"),
    line(
        5, 1, None, "d", "7.00", "2025-12-01", fiscal_period_key=49, doc_type_key=None
    ),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    source_dir = LedgerBuilder(spark, tmp_path_factory).folder(POSTING_LINES)
    return lambda job: job(spark, source_dir)


def panel(page_df, panel_name):
    return rows(page_df.filter(page_df.panel == panel_name).drop("panel"))


def test_trial_balance_carries_balances_forward_through_empty_periods(run):
    result_df = run(accounting.trial_balance)
    assert result_df.count() == 15 + 15 + 1 + 1
    assert rows(
        result_df.filter("fiscal_period_key IN (45, 46, 48) AND gl_account <> '4000'")
    ) == [
        ("0100", "1000", 48, "0.00", "0.00", "30.00", "-30.00"),
        ("0100", "6000", 48, "0.00", "60.00", "0.00", "60.00"),
        ("0200", "1000", 45, "100.00", "0.00", "0.00", "100.00"),
        ("0200", "1000", 46, "100.00", "150.00", "0.00", "250.00"),
        ("0200", "1000", 48, "250.00", "0.00", "0.00", "250.00"),
    ]


def test_income_statement_rolls_up_subtotals(run):
    assert rows(
        run(accounting.income_statement_rollup).filter("fiscal_year = '2025'")
    ) == [
        ("2025", 0, None, None, None, "90.00", "90.00", 0.6),
        ("2025", 1, "Expense", None, None, "-60.00", "-60.00", -0.4),
        ("2025", 1, "Revenue", None, None, "150.00", "150.00", 1.0),
        ("2025", 2, "Expense", "Overheads", None, "-60.00", "-60.00", -0.4),
        ("2025", 2, "Revenue", "Trading", None, "150.00", "150.00", 1.0),
        ("2025", 3, "Expense", "Overheads", "Premises", "-60.00", "-60.00", -0.4),
        ("2025", 3, "Revenue", "Trading", "Sales", "150.00", "150.00", 1.0),
    ]


def test_pnl_cube_counts_distinct_documents_per_cell(run):
    assert rows(run(accounting.pnl_cube).filter("totalled IN (0, 3, 6, 7)")) == [
        (0, "Islandia", "Home", "2025", "0.00", "60.00", 1),
        (0, "Norland", "Machines", "2024", "100.00", "0.00", 1),
        (0, "Norland", "Machines", "2025", "150.00", "0.00", 2),
        (3, "Islandia", None, None, "0.00", "60.00", 1),
        (3, "Norland", None, None, "250.00", "0.00", 3),
        (6, None, None, "2024", "100.00", "0.00", 1),
        (6, None, None, "2025", "150.00", "60.00", 3),
        (7, None, None, None, "250.00", "60.00", 4),
    ]


def test_revenue_is_compared_year_over_year(run):
    result_df = run(accounting.revenue_year_over_year)
    assert rows(result_df.filter("fiscal_period_key IN (12, 34, 45, 46)")) == [
        ("P1", 12, "0.00", "0.00", "0.00", None, None),
        ("P1", 34, "100.00", "100.00", "100.00", "0.00", None),
        ("P1", 45, "0.00", "0.00", "100.00", "0.00", None),
        ("P1", 46, "150.00", "150.00", "150.00", "100.00", 0.5),
    ]


def test_running_balance_breaks_ties_by_document_number(run):
    assert rows(
        run(accounting.account_running_balance).filter(f"gl_account_key = {CASH}")
    ) == [
        ("0000000001", 1, 1, CASH, date(2024, 10, 15), "100.00", "100.00"),
        ("0000000002", 1, 1, CASH, date(2025, 10, 15), "150.00", "250.00"),
        ("0000000003", 2, 2, CASH, date(2025, 12, 1), "-30.00", "-30.00"),
        ("0000000004", 1, 1, CASH, date(2025, 10, 15), "0.00", "250.00"),
    ]


def test_segment_analysis_page_reports_measures_per_panel(run):
    assert rows(run(reporting.segment_analysis_page)) == [
        ("cost_center", "K2", "all", "documents", "1.00"),
        ("cost_center", "K2", "all", "total_spend", "60.00"),
        ("cost_center", "K3", "all", "documents", "2.00"),
        ("cost_center", "K3", "all", "total_spend", "250.00"),
        ("profit_center", "P1", "all", "expenses", "0.00"),
        ("profit_center", "P1", "all", "revenue", "250.00"),
        ("profit_center", "P2", "all", "expenses", "60.00"),
        ("profit_center", "P2", "all", "revenue", "0.00"),
        ("segment", "Home", "2025-Q4", "revenue", "0.00"),
        ("segment", "Machines", "2024-Q4", "revenue", "100.00"),
        ("segment", "Machines", "2025-Q4", "revenue", "150.00"),
    ]


def test_data_quality_page_reports_imbalance(run):
    page_df = run(reporting.data_quality_page)
    assert panel(page_df.filter("measure = 'variance'"), "balance") == [
        ("2024-10", "variance", "0.00"),
        ("2025-10", "variance", "0.00"),
        ("2025-12", "variance", "30.00"),
    ]
    assert panel(page_df, "ledger") == [
        ("all", "credit_total", "280.00"),
        ("all", "debit_total", "310.00"),
    ]
    assert panel(page_df.filter("item = 'SI'"), "doc_type") == [
        ("SI", "documents", "1.00"),
        ("SI", "line_items", "3.00"),
        ("SI", "total_amount", "90.00"),
    ]


def test_table_stats_count_all_stored_rows(run):
    assert rows(run(quality.table_stats), "place", "label", "row_count") == [
        (1, "Company Code", 2),
        (2, "Gl Account", 12),
        (3, "Cost Center", 3),
        (4, "Profit Center", 2),
        (5, "Fiscal Period", 48),
        (6, "Document Type", 4),
        (7, "Gl Posting", 9),
    ]


def test_account_pools_and_control_accounts_use_account_code_order(run):
    assert rows(run(posting.account_pools).filter("account_type = 'Expense'")) == [
        ("Expense", 0, "6000", 12, 2, "60.00", "0.00"),
        ("Expense", 1, "6100", 11, 0, "0.00", "0.00"),
    ]
    assert rows(
        run(posting.control_accounts).filter("fs_line_item IN ('Cash', 'Receivables')")
    ) == [
        ("Cash", "1000", 19, 4, "250.00", "30.00"),
        ("Receivables", "1100", 18, 0, "0.00", "0.00"),
    ]


def test_line_on_hour_boundary_falls_into_four_sliding_windows(run):
    window_starts = [
        datetime(2025, 12, 1, *time) for time in [(11, 15), (11, 30), (11, 45), (12, 0)]
    ]
    assert rows(
        run(streams.stream_posting_volume).filter("span_start > '2025-11-01'")
    ) == [
        (start, *volume)
        for start in window_starts
        for volume in [(None, 1, "0.00"), ("AP", 3, "60.00")]
    ]


def test_dashboard_reflects_newly_loaded_documents(spark, make):
    documents = [
        document(1, base_amount=999.0),
        *[document(1, revision=2, base_amount=200.0)] * 2,
        document(2, doc_type="SI", base_amount=50.0),
        document(3, base_amount=None),
    ]
    page_df = loading.documents_to_dashboard(
        spark, make.folder(POSTING_LINES, source_documents=documents)
    )
    assert rows(page_df.filter("panel <> 'tables' OR item = 'Gl Posting'")) == [
        ("entity", "0200", "revenue", "200.00"),
        ("expense", "Premises", "amount", "50.00"),
        ("expense", "Premises", "share_pct", "100.00"),
        ("kpi", "all", "margin_pct", "75.00"),
        ("kpi", "all", "net_income", "150.00"),
        ("kpi", "all", "total_expenses", "50.00"),
        ("kpi", "all", "total_revenue", "200.00"),
        ("tables", "Gl Posting", "row_count", "4.00"),
        ("trend", "2024-02", "expenses", "50.00"),
        ("trend", "2024-02", "revenue", "200.00"),
    ]


def test_append_preserves_existing_lines_and_replace_overwrites_them(
    spark, make, store
):
    source_dir = make.folder(
        entry(9, CASH, SALES, "5.00"), source_documents=[document(1)]
    )
    jobs = [loading.append_table, loading.append_table, loading.replace_table]
    assert [rows(job(spark, source_dir, store.root)) for job in jobs] == [
        [(25, 2, 1, "5.00", "5.00")],
        [(25, 4, 1, "10.00", "10.00")],
        [(26, 2, 1, "100.00", "100.00")],
    ]
