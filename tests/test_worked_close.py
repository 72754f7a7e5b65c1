"""Hand-calculated tests of cash flow, revaluation, consolidation, period close and feed loads."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerwright.plans import accounting, loading, reporting
from ledgerwright.sources import extracts, messages
from ledgerwright.tables import REJECTED_DOCUMENTS
from tests.support.comparison import assert_same_table, rows, run_sql
from tests.support.ledgers import (
    CASH,
    DEBTORS,
    FEES,
    GROUP_CREDITORS,
    GROUP_DEBTORS,
    PLANT,
    RENT,
    SALES,
    document,
    entry,
    line,
)


def test_cash_flow_reports_only_cash_movements_under_cash_line_company(spark, make):
    lines = [
        line(1, 1, CASH, "D", "100.00"),
        line(1, 2, DEBTORS, "D", "900.00"),
        line(1, 3, SALES, "C", "666.67"),
        line(1, 4, FEES, "C", "333.33"),
        line(2, 1, RENT, "D", "40.00"),
        line(2, 2, CASH, "C", "50.00", company_code_key=2),
    ]
    assert rows(accounting.cash_flow_statement(spark, make.folder(lines))) == [
        ("0100", "2024", None, "Unexplained", "0.00", "10.00", "-10.00"),
        ("0100", "2024", "Expense", "Premises", "0.00", "40.00", "-40.00"),
        ("0200", "2024", "Revenue", "Fees", "33.33", "0.00", "33.33"),
        ("0200", "2024", "Revenue", "Sales", "66.67", "0.00", "66.67"),
    ]


def test_net_cash_flow_equals_cash_account_movement(spark, large_dir):
    movements_sql = """
        SELECT company_code, (2022 + (fiscal_period_key - 1) // 12)::VARCHAR AS fiscal_year,
               sum(if(debit_credit = 'D', amount_local, -amount_local)) AS net
        FROM fact_gl_posting JOIN dim_company_code USING (company_code_key)
        JOIN dim_gl_account USING (gl_account_key)
        WHERE fs_line_item = 'Cash' AND debit_credit IN ('D', 'C')
          AND fiscal_period_key BETWEEN 1 AND 48
        GROUP BY ALL"""
    grouped_flows = accounting.cash_flow_statement(spark, large_dir).groupBy(
        "company_code", "fiscal_year"
    )
    assert_same_table(
        grouped_flows.agg(F.sum("net_flow").alias("net")).toArrow(),
        run_sql(movements_sql, large_dir),
    )


@pytest.fixture
def foreign_folder(make):
    """Write a ledger with two foreign currency invoices and a fixed asset.

    The USD invoice is half paid in February and settled in April. The CHF invoice has no rates.
    """
    lines = [
        *[line(1, 1, DEBTORS, "D", "9.00", "2022-01-10", reference="bill")] * 2,
        line(2, 1, DEBTORS, "C", "4.50", "2022-02-10", reference="BILL"),
        line(3, 1, DEBTORS, "C", "4.50", "2022-04-10", reference="BILL "),
        line(4, 1, DEBTORS, "D", "1.00", "2025-12-10"),
        line(5, 1, PLANT, "D", "100.00", "2022-01-10"),
    ]
    foreign_amounts = [
        (1, "USD", "10.00"),
        (2, "USD", "5.00"),
        (3, "USD", "5.00"),
        (4, "CHF", "1.00"),
    ]
    subledger = [
        (f"{n:010d}", 1, None, currency, Decimal(amount))
        for n, currency, amount in foreign_amounts
    ]
    quotes = [
        (date(2021, 12, 1), "0.95"),
        (date(2022, 2, 28), "2"),
        (date(2022, 2, 28), "0.801"),
    ]
    quotes += [(date(2022, 3, 31), "0")]
    rates = [
        (n, "USD", rate_date, Decimal(rate))
        for n, (rate_date, rate) in enumerate(quotes)
    ]
    return make.folder(lines, subledger_lines=subledger * 2, closing_rates=rates)


def test_open_items_are_revalued_until_settled(spark, foreign_folder):
    result_df = accounting.fx_revaluation(spark, foreign_folder).drop(
        "company_code", "gl_account"
    )
    assert rows(result_df) == [
        ("CHF", 48, 1, "1.00", "1.00", None, None, None),
        ("USD", 1, 1, "10.00", "9.00", "0.950000", "9.50", "0.50"),
        ("USD", 2, 1, "5.00", "4.50", "0.801000", "4.01", "-0.49"),
        ("USD", 3, 1, "5.00", "4.50", "0.801000", "4.01", "-0.49"),
    ]


def test_rerunning_month_end_close_does_not_duplicate_postings(
    spark, foreign_folder, store
):
    accounting.month_end_close(spark, foreign_folder, store.root, last_period=3)
    rerun_df = accounting.month_end_close(
        spark, foreign_folder, store.root, last_period=2
    )
    assert rows(rerun_df.drop("company_code")) == [
        ("1100", 1, "9.00", "0.00", "0.50", "9.50"),
        ("1100", 2, "-4.50", "0.00", "-0.99", "4.01"),
        ("1500", 1, "100.00", "0.00", "0.00", "100.00"),
        ("1500", 2, "0.00", "-2.78", "0.00", "97.22"),
        ("650000", 2, "0.00", "2.78", "0.00", "2.78"),
        ("720000", 1, "0.00", "0.00", "-0.50", "-0.50"),
        ("720000", 2, "0.00", "0.00", "0.99", "0.49"),
    ]


def test_intercompany_recharge_is_eliminated_once_both_sides_are_posted(spark, make):
    lines = [
        *entry(1, GROUP_DEBTORS, FEES, "5.00", "2024-12-30", reference="r1") * 2,
        *entry(
            2,
            RENT,
            GROUP_CREDITORS,
            "5.00",
            "2025-01-02",
            reference="R1 ",
            company_code_key=2,
        ),
        *entry(3, GROUP_DEBTORS, FEES, "2.00", "2025-06-01", reference=None),
        *entry(4, CASH, FEES, "100.00", "2025-06-01"),
    ]
    result_df = accounting.group_consolidation(spark, make.folder(lines))
    assert rows(
        result_df.filter("fs_line_item IN ('Fees', 'Premises')").drop("account_type")
    ) == [
        ("2024", "Fees", "-5.00", "0.00", "-5.00", "-5.00", "-5.00"),
        ("2025", "Fees", "-107.00", "-5.00", "-2.00", "-102.00", "-97.00"),
        ("2025", "Premises", "5.00", "5.00", "0.00", "0.00", "0.00"),
    ]


def test_each_document_is_loaded_from_highest_priority_valid_feed(spark, make, store):
    def make_message(message_id, document_number, amount):
        lines = [
            {"gl_account": account, "debit_credit": side, "amount": amount}
            for account, side in [("1000", "D"), ("4000", "C")]
        ]
        header = {"document_number": f"{document_number:010d}", "company_code": "0200"}
        return (
            message_id,
            received_at,
            json.dumps(header | {"posting_date": "2024-01-15", "lines": lines}),
        )

    def make_extract(file_id, *lines):
        header = "document_number|line_item|debit_credit|amount_local"
        return file_id, "lines.txt", received_at, "\n".join([header, *lines])

    # Synthetic feed records, some deliberately malformed.
    received_at = datetime(2024, 1, 15, 12)
    source_dir = make.folder(
        [row for number in (2, 3, 4) for row in entry(number, CASH, SALES, "1.00")] * 2,
        source_documents=[document(1), document(2, base_amount=None)],
        journal_messages=[
            make_message(1, 1, "7.00"),
            make_message(2, 2, "8.00"),
            make_message(3, 2, "20.00"),
            (4, received_at, "{"),
        ],
        posting_extracts=[
            make_extract(1, "0000000003|1|D|3.00", "0000000003|2|C|9.00", "cut|line"),
            make_extract(2, "0000000003|2|C|3.00", "0000000004|1|D|4.00"),
        ],
    )
    for _ in range(2):
        result_df = loading.load_all_feeds(spark, source_dir, store.root).filter(
            "line_item = 1"
        )
        document_number_col = col("document_number").cast("int")
        assert rows(
            result_df, document_number_col, "feed", "outcome", "amount_local"
        ) == [
            (1, "message", "superseded", "7.00"),
            (1, "source", "loaded", "100.00"),
            (2, "ledger", "superseded", "1.00"),
            (2, "message", "loaded", "20.00"),
            (3, "extract", "loaded", "3.00"),
            (3, "ledger", "superseded", "1.00"),
            (4, "extract", "faulty", "4.00"),
            (4, "ledger", "loaded", "1.00"),
        ]
    quarantine_tables = [
        REJECTED_DOCUMENTS,
        messages.REFUSED_MESSAGES,
        extracts.REJECTED_EXTRACT_LINES,
    ]
    assert [store.snapshot().read(table).count() for table in quarantine_tables] == [
        1,
        1,
        1,
    ]
    assert rows(reporting.kpi_summary(spark, store.root), "total_revenue") == [
        ("121.00",)
    ]
