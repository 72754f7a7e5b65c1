"""Test spend analysis and cost center history against hand-calculated results."""

from datetime import datetime
from decimal import Decimal

from ledgerwright.plans import accounting, loading, reporting
from tests.support.comparison import rows
from tests.support.ledgers import CASH, CREDITORS, RENT, WAGES, line

MARCH, MAY, JULY = (datetime(2024, month, 1, 18) for month in (3, 5, 7))
COST_CENTER_CHANGES = [
    (1, "K3", "U", MARCH, "Shop", "Loses the tie", "Owner 1", "Field"),
    *[(2, "K3", "U", MARCH, "Shop", "Online", "Owner 1", "Field")] * 2,
    (3, "K3", "D", MAY, None, None, None, None),
    (4, "K3", "U", JULY, "Shop", None, "Owner 1", "Field"),
    (5, "K2", "U", MAY, "Canteen", "Services", "Owner 2", "Office"),
]


def test_scd2_history_adds_version_only_when_record_changes(spark, make):
    history_df = loading.cost_center_history(
        spark, make.folder(cost_center_changes=COST_CENTER_CHANGES)
    )
    assert rows(
        history_df, "cost_center", "version_no", "department", "valid_from", "valid_to"
    ) == [
        ("K1", 1, "Making", None, None),
        ("K2", 1, "Services", None, None),
        ("K3", 1, "Retail", None, MARCH),
        ("K3", 2, "Online", MARCH, MAY),
        ("K3", 3, None, JULY, None),
    ]


def test_spend_is_attributed_to_department_as_of_posting_date(spark, make):
    lines = [
        line(1, 1, RENT, "D", "1.00", "2024-02-29"),
        *[line(2, 1, RENT, "D", "2.00", "2024-03-01")] * 2,
        line(3, 1, RENT, "D", None, "2024-06-01"),
        line(4, 1, RENT, "D", "8.00", "2024-07-01"),
    ]
    result_df = reporting.department_spend_as_of(
        spark, make.folder(lines, cost_center_changes=COST_CENTER_CHANGES)
    )
    assert rows(result_df) == [
        (2024, None, "8.00", 1, "8.00"),
        (2024, "Online", "4.00", 2, "4.00"),
        (2024, "Retail", "1.00", 1, "0.00"),
    ]


def test_abc_class_changes_exactly_at_cumulative_share_threshold(spark, make):
    spend = [(1, "40.00"), (1, "40.00"), (2, "10.00"), (3, "10.00"), (99, "5.00")]
    lines = [
        line(key, 1, RENT, "D", amount, cost_center_key=key) for key, amount in spend
    ]
    result_df = reporting.spend_concentration(
        spark, make.folder([*lines, line(7, 1, RENT, "D", None)])
    )
    assert rows(result_df) == [
        ("K1", "10.00", 2, 0.9, "B"),
        ("K2", "10.00", 3, 1.0, "B"),
        ("K3", "80.00", 1, 0.8, "A"),
    ]


def test_keywords_ignore_case_and_unicode_normalization_form(spark, make):
    texts = [(1, "3.00", "Café, CAFÉ to go"), (2, None, "café-rent"), (3, "9.00", None)]
    lines = [
        line(1, n, RENT, "D", amount, document_header_text=text)
        for n, amount, text in texts
    ]
    result_df = reporting.spend_by_keyword(spark, make.folder(lines * 2))
    assert rows(result_df) == [("café", 2, 1, "3.00"), ("rent", 1, 1, "0.00")]


def test_debits_are_allocated_to_credits_proportionally(spark, make):
    lines = [
        *[line(1, 1, RENT, "D", "60.00")] * 2,
        line(1, 2, WAGES, "D", "40.00"),
        line(1, 3, CASH, "C", "75.00"),
        line(1, 4, CREDITORS, "C", "25.00"),
        line(1, 5, CREDITORS, "C", None),
        line(2, 1, RENT, "D", "5.00"),
    ]
    assert rows(reporting.account_flow_matrix(spark, make.folder(lines))) == [
        ("1000", "6000", 45.0, 1),
        ("1000", "6100", 30.0, 1),
        ("2000", "6000", 15.0, 1),
        ("2000", "6100", 10.0, 1),
    ]


def test_budget_variance_uses_latest_approved_budget(spark, make):
    def make_budget(budget_id, period, version, status, amount):
        return budget_id, 1, RENT, period, version, status, amount and Decimal(amount)

    budgets = [
        make_budget(9, 25, 1, "approved", "10.00"),
        make_budget(2, 25, 2, "approved", "20.00"),
        *[make_budget(3, 25, 2, "approved", "80.00")] * 2,
        make_budget(4, 25, 3, "draft", "40.00"),
        make_budget(5, 25, 4, "approved", None),
        make_budget(6, 26, 1, "approved", "15.00"),
    ]
    lines = [
        *[line(1, 1, RENT, "D", "45.00")] * 2,
        line(1, 2, WAGES, "D", "10.00"),
        line(1, 3, RENT, "C", "99.00"),
        line(2, 1, RENT, "D", "7.00", "2023-12-31"),
    ]
    assert rows(
        accounting.budget_variance(spark, make.folder(lines, budgets=budgets))
    ) == [
        ("K3", 24, "7.00", "0.00", "7.00", "7.00", None, "7.00"),
        ("K3", 25, "100.00", "80.00", "10.00", "20.00", 0.25, "20.00"),
        ("K3", 26, "0.00", "15.00", "0.00", "-15.00", -1.0, "5.00"),
    ]
