"""Test accounting invariants and operator parameters on handwritten cases."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerwright import open_ledger
from ledgerwright.operators import (
    aging,
    allocation,
    audit,
    cash_flow,
    closing,
    corrections,
    payables,
    reconciliation,
    reports,
    statements,
)
from tests.support.comparison import rows
from tests.support.ledgers import (
    CASH,
    CREDITORS,
    DEBTORS,
    PLANT,
    RENT,
    SALES,
    entry,
    line,
)


def numbers(*columns):
    return [col(name).cast("int") for name in columns]


@pytest.fixture
def two_years(make):
    return make.ledger(
        [
            *entry(1, DEBTORS, SALES, "900.00", "2024-11-30", reference="A"),
            *entry(2, RENT, CREDITORS, "200.00", "2024-12-01", reference="B"),
            *entry(3, CASH, DEBTORS, "600.00", "2025-01-10", reference=" a"),
            *entry(4, CREDITORS, CASH, "250.00", "2025-01-20", reference="B"),
        ]
    )


def test_balance_sheet_satisfies_accounting_equation(two_years):
    balance_sheet_df = statements.balance_sheet(two_years).filter(
        "fiscal_year = '2025'"
    )
    assert rows(balance_sheet_df, "section", "fs_line_item", "balance") == [
        ("Asset", "Cash", "350.00"),
        ("Asset", "Receivables", "300.00"),
        ("Liability", "Payables", "-50.00"),
        ("Result", None, "700.00"),
    ]


def test_cash_flows_reconcile_to_cash_balance(two_years):
    cash_flows_df = cash_flow.cash_flow_statement(two_years)
    assert rows(cash_flows_df, "fs_line_item", "net_flow") == [
        ("Payables", "-250.00"),
        ("Receivables", "600.00"),
    ]
    positions = rows(statements.daily_cash_position(two_years), "cash_date", "balance")
    assert positions[-1] == (date(2025, 12, 31), "350.00")


def test_closing_entries_balance_against_equity(two_years):
    entries_df = closing.year_end_closing_entries(two_years)
    assert rows(entries_df, "gl_account", "debit_credit", "amount") == [
        ("3000", "C", "700.00"),
        ("4000", "D", "900.00"),
        ("6000", "C", "200.00"),
    ]


def test_aging_excludes_postings_after_as_of_date(two_years):
    year_end = date(2024, 12, 31)
    columns = ("bucket", "open_amount")
    assert rows(aging.receivables_aging(two_years, year_end), *columns) == [
        ("31-60", "900.00")
    ]
    assert rows(aging.payables_aging(two_years, year_end), *columns) == [
        ("0-30", "200.00")
    ]
    assert rows(aging.receivables_aging(two_years), *columns) == [("over_90", "300.00")]
    assert rows(aging.payables_aging(two_years), *columns) == [("unapplied", "-50.00")]


def test_late_posting_cutoff_is_midnight_after_last_open_day(make):
    ledger = make.ledger(
        [
            line(
                1,
                1,
                SALES,
                "C",
                "1.00",
                entered_at=datetime(2024, 2, 3, 23, 59, 59, 999_999),
            ),
            line(2, 1, SALES, "C", "2.00", entered_at=datetime(2024, 2, 4)),
        ]
    )
    restated_df = closing.late_posting_restatement(ledger, days_to_close=3)
    assert rows(restated_df, "net_at_close", "late_net", "late_documents") == [
        ("1.00", "2.00", 1)
    ]


def test_assets_are_rounded_individually_and_fully_depreciated(make):
    purchases = [line(n, 1, PLANT, "D", "100.00") for n in (1, 2)]
    schedule_df = closing.depreciation_run(make.ledger(purchases * 2), life=3)
    assert rows(schedule_df, "fiscal_period_key", "assets", "charge", "book_value") == [
        (26, 2, "66.66", "133.34"),
        (27, 2, "66.68", "66.66"),
        (28, 2, "66.66", "0.00"),
    ]


def test_allocation_preserves_total_cost(make):
    ledger = make.ledger(
        [line(1, 1, RENT, "D", "80.00")],
        allocation_rules=[(1, 2, 5), (2, 1, 1), (2, 3, 3)],
    )
    allocated_df = allocation.cost_allocation(ledger, cycles=3)
    assert rows(allocated_df, "cost_center", "final_cost") == [
        ("K1", 60),
        ("K2", 20),
        ("K3", 0),
    ]
    assert rows(allocation.allocation_loops(ledger)) == [
        ("K2", "K2", 2, False),
        ("K3", "K2", 2, False),
    ]


def test_monetary_unit_sample_selects_line_reaching_selection_point(make):
    amounts = ["9.99", "0.01", "99.99", "200.01"]
    ledger = make.ledger(
        [line(n, 1, RENT, "D", amount) for n, amount in enumerate(amounts)]
    )
    sample_df = audit.monetary_unit_sample(ledger, interval=100, first_point=10)
    assert rows(sample_df, *numbers("document_number"), "hits") == [(1, 1), (3, 3)]


def test_duplicate_invoices_allow_one_edit_within_date_window(make):
    invoices = [(1, "AB-123", 1), (2, "ab 123", 8), (3, "AB-1234", 9), (4, "AB-132", 9)]
    ledger = make.ledger(
        line(n, 1, CREDITORS, "C", "5.00", f"2024-01-{day:02d}", reference=reference)
        for n, reference, day in invoices
    )
    pairs_df = payables.duplicate_invoice_candidates(ledger, within_days=7)
    actual = rows(
        pairs_df, *numbers("first_document", "second_document"), "days_apart", "edits"
    )
    assert actual == [(1, 2, 7, 0), (2, 3, 1, 1)]


def test_document_is_reversed_at_most_once(make):
    account_pairs = [
        (RENT, CASH),
        (RENT, CASH),
        (CASH, RENT),
        (RENT, CASH),
        (CASH, RENT),
    ]
    ledger = make.ledger(
        row
        for n, accounts in enumerate(account_pairs)
        for row in entry(n, *accounts, "5.00")
    )
    pairs_df = corrections.reversal_pairs(ledger)
    assert rows(pairs_df, *numbers("first_document", "second_document")) == [
        (0, 2),
        (1, 4),
    ]


def test_tie_out_matches_monthly_and_company_pnl(spark, sample_dir):
    def sum_columns(report_df, *columns) -> list[Decimal]:
        return list(report_df.agg(*[F.sum(name) for name in columns]).first())

    ledger = open_ledger(spark, sample_dir)
    tie_out_df = reconciliation.report_tie_out(ledger)
    monthly_totals = sum_columns(reports.monthly_pnl(ledger), "revenue", "expenses")
    company_totals = sum_columns(reports.company_pnl(ledger), "revenue", "expenses")
    assert monthly_totals != company_totals
    assert (
        sum_columns(tie_out_df.filter("in_calendar"), "all_credits", "all_debits")
        == monthly_totals
    )
    assert (
        sum_columns(tie_out_df, "company_revenue", "company_expenses") == company_totals
    )
