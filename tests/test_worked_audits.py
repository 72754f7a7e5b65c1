"""Test data quality checks, audits and reconciliations against hand-calculated results."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from ledgerwright.plans import auditing, quality
from tests.support.comparison import rows
from tests.support.ledgers import (
    CASH,
    CREDITORS,
    DEBTORS,
    GROUP_CREDITORS,
    GROUP_DEBTORS,
    RENT,
    SALES,
    WAGES,
    document,
    entry,
    line,
)


@pytest.fixture
def run(spark, make):
    """Provide a helper that runs a job on the given lines and casts document numbers to int."""

    def run_job(job, lines=(), **extra_tables):
        result_df = job(spark, make.folder(lines, **extra_tables))
        number_columns = {"document_number", "first_document", "last_document"} & set(
            result_df.columns
        )
        return result_df.withColumns(
            {name: col(name).cast("int") for name in number_columns}
        )

    return run_job


def test_gap_detection_ignores_leading_zeros_and_non_numeric_values(run):
    numbers = ["0003", "3", "4", "6", "7x", " 8", "1000000000000"]
    lines = [
        line(0, 1, RENT, "D", "1.00", document_number=number) for number in numbers
    ]
    result_df = run(quality.document_number_gaps, lines * 2)
    assert rows(result_df) == [(5, 5, 1), (7, 999_999_999_999, 999_999_999_993)]


def test_reference_on_one_in_500_rows_meets_frequency_threshold(run):
    references = [*map(str, range(1497)), " rent", "Rent ", "RENT", *[None, " "] * 50]
    lines = [
        line(n, 1, RENT, "D", "1.00", reference=text)
        for n, text in enumerate(references)
    ]
    assert rows(run(quality.frequent_references, lines)) == [("RENT", 3)]


def test_column_profile_compares_values_without_normalization(run):
    references = [None, "", " ", "é\U0001f4ce!", "a", "A"]
    lines = [
        line(n, 1, RENT, "D", None, reference=text) for n, text in enumerate(references)
    ]
    profile_df = run(quality.ledger_column_profile, lines + lines[-1:])
    assert rows(
        profile_df.filter("column_name IN ('reference', 'amount_local', 'line_item')")
    ) == [
        ("amount_local", 7, 0, 0, None, None),
        ("line_item", 0, 1, 7, None, None),
        ("reference", 1, 5, 2, 2, 3),
    ]


def test_benford_first_digit_skips_leading_zeros(run):
    amounts = ["0.07", "1.00", "19.99", "100.00", "-5.00", None]
    lines = [
        line(n, 1, RENT, "D", amount, created_by=None)
        for n, amount in enumerate(amounts)
    ]
    result_df = run(auditing.first_digit_test, lines + lines[:1])
    deviation = pytest.approx(2 * (1 - math.log10(2) - math.log10(8 / 7)) / 9)
    assert rows(result_df.filter("digit IN (1, 2, 7)")) == [
        (None, 1, 3, 0.75, pytest.approx(0.30103), deviation),
        (None, 2, 0, 0.0, pytest.approx(0.1760913), deviation),
        (None, 7, 1, 0.25, pytest.approx(0.05799195), deviation),
    ]


def test_outlier_must_exceed_fifty_median_absolute_deviations(run):
    amounts = [*["9.00", "10.00", "11.00"] * 10, "60.00", "60.01", None]
    lines = [line(n, 1, RENT, "D", amount) for n, amount in enumerate(amounts)]
    result_df = run(auditing.amount_outliers, lines * 2)
    assert rows(result_df) == [(31, 1, "6000", "60.01", "10.00", "1.00")]


def test_percentiles_return_input_amounts_without_precision_loss(run):
    lines = [
        line(1, 1, RENT, "D", "99999999999999.99"),
        *[line(2, n, WAGES, "D", f"9999999999999999.{90 + n}") for n in range(10)],
    ]
    assert rows(run(quality.approx_amount_percentiles, lines)) == [
        *[("6000", percentile, 1, "99999999999999.99") for percentile in (50, 90, 99)],
        ("6100", 50, 10, "9999999999999999.94"),
        ("6100", 90, 10, "9999999999999999.98"),
        ("6100", 99, 10, "9999999999999999.99"),
    ]


def test_partial_payments_by_invoice_creator_violate_segregation_of_duties(run):
    lines = [
        line(1, 1, CREDITORS, "C", "100.00", reference="inv-1"),
        *[line(2, 1, CREDITORS, "D", "60.00", reference="INV-1")] * 2,
        line(3, 1, CREDITORS, "D", "40.00", reference=" INV-1"),
        line(4, 1, CREDITORS, "D", "5.00", reference="INV-1", created_by="another"),
        *entry(5, CREDITORS, CREDITORS, "9.00", reference=None),
    ]
    assert rows(run(auditing.duty_conflicts, lines)) == [("0200", "clerk", 1, "100.00")]


def test_correction_chains_follow_exact_references_to_other_documents(run):
    references = {
        1: "0000000003",
        2: "0000000001",
        3: "0000000002",
        4: "0000000002",
        5: "0000000005",
    }
    references |= {6: " 0000000001", 7: "0000000099", 8: None, 9: "0000000008"}
    lines = [
        line(number, 1, RENT, "D", "1.00", reference=text)
        for number, text in references.items()
    ]
    assert rows(run(auditing.correction_chains, lines * 2)) == [
        *[(number, 1, 4, 4) for number in (1, 2, 3, 4)],
        *[(number, 8, 9, 2) for number in (8, 9)],
    ]


def test_usd_rate_outliers_allow_five_percent_tolerance(run):
    usd_amounts = ["200.00", "200.00", "200.00", "210.00", "189.99", None]
    lines = [
        line(n, 1, RENT, "D", "100.00", amount_usd=amount and Decimal(amount))
        for n, amount in enumerate(usd_amounts)
    ]
    result_df = run(
        auditing.usd_rate_outliers,
        [*lines, *lines[4:] * 9, line(9, 1, RENT, "D", "99.99")],
    )
    assert rows(result_df) == [(4, 1, 25, "1.899900", "2.000000")]


def test_missing_fx_rate_is_filled_from_last_known_rate(run):
    rates = [(1, 1, None), (2, 5, 1.2), (3, 5, 1.3), (4, 9, math.nan), (5, 10, 1.4)]
    documents = [
        document(n, company_code="0100", posting_date=date(2024, 1, day), fx_rate=rate)
        for n, day, rate in rates
    ]
    result_df = run(auditing.fx_rate_backfill, source_documents=documents * 2)
    assert rows(result_df) == [(1, "GBP", None, None, None), (4, "GBP", 3, 1.3, 4)]


def test_reconciles_each_document_with_its_source(run):
    documents = [document(1), document(2), document(3, base_amount=None), document(4)]
    amounts = {1: "100.00", 2: "99.99", 3: "1.00", 5: None}
    lines = [
        row for n, amount in amounts.items() for row in entry(n, DEBTORS, SALES, amount)
    ]
    result_df = run(
        auditing.source_ledger_reconciliation, lines * 2, source_documents=documents * 2
    )
    assert rows(result_df) == [
        (1, "100.00", "100.00", "0.00", "matched"),
        (2, "100.00", "99.99", "0.01", "different"),
        (3, None, "1.00", None, "unpriced"),
        (4, "100.00", None, None, "source_only"),
        (5, None, "0.00", None, "ledger_only"),
    ]


def test_reconciles_intercompany_receivables_with_payables(run):
    lines = [
        line(1, 1, GROUP_DEBTORS, "D", "5.00", reference="a"),
        line(2, 1, GROUP_CREDITORS, "C", "5.00", reference="A ", company_code_key=2),
        line(3, 1, GROUP_DEBTORS, "D", "5.00", reference="B"),
        line(4, 1, GROUP_CREDITORS, "C", None, reference="B", company_code_key=None),
        line(5, 1, GROUP_DEBTORS, "C", "1.00", reference="C"),
        line(6, 1, GROUP_CREDITORS, "C", "2.00", reference=" "),
    ]
    assert rows(run(auditing.intercompany_reconciliation, lines + lines[:1])) == [
        (None, "0.00", "2.00", "-2.00", 1, "unreferenced"),
        ("A", "5.00", "5.00", "0.00", 2, "matched"),
        ("B", "5.00", "0.00", "5.00", 1, "different"),
        ("C", "-1.00", "0.00", "-1.00", 1, "one_sided"),
    ]


def test_unbalanced_document_reports_highest_priority_error(run):
    lines = [
        *entry(1, RENT, CASH, "5.00"),
        line(1, 1, RENT, "D", "5.00"),
        line(2, 1, RENT, "D", None),
        line(3, 1, RENT, "D", "5.00"),
        line(4, 1, RENT, "D", "5.00"),
        line(4, 2, CASH, "C", "5.01"),
    ]
    assert rows(run(quality.unbalanced_documents, lines)) == [
        (2, 1, "0.00", "0.00", "0.00", "bad_line"),
        (3, 1, "5.00", "0.00", "5.00", "one_sided"),
        (4, 2, "5.00", "5.01", "-0.01", "unbalanced"),
    ]


def test_fiscal_period_must_match_posting_date(run):
    date_period_pairs = [(date(2024, 1, 31), period) for period in (25, 26, 24, None)]
    date_period_pairs += [(None, 25), (date(2026, 1, 1), 49)]
    lines = [
        line(
            n,
            1,
            RENT,
            None,
            "1.00",
            posting_date=posting_date,
            fiscal_period_key=period,
        )
        for n, (posting_date, period) in enumerate(date_period_pairs)
    ]
    result_df = run(quality.period_cutoff_errors, lines * 2)
    assert rows(result_df, "document_number", "date_period_key", "fault") == [
        (1, 25, "booked_later"),
        (2, 25, "booked_earlier"),
        (3, 25, "unknown_period"),
        (4, None, "no_date"),
        (5, None, "outside_calendar"),
    ]


def test_lines_are_validated_against_category_posting_rules(run):
    lines = [
        *entry(1, DEBTORS, SALES, "5.00", doc_type_key=1),
        *entry(2, CASH, SALES, "3.00", doc_type_key=1) * 2,
        *entry(3, RENT, CASH, None),
    ]
    assert rows(run(quality.posting_rule_conformance, lines)) == [
        ("CI", "C", 3, 0, "0.00"),
        ("CI", "D", 3, 2, "6.00"),
        ("JE", "C", 1, 1, "0.00"),
        ("JE", "D", 1, 0, "0.00"),
    ]
