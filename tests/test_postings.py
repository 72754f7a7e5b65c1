import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import concat_ws

from ledgerwright.operators import checks, postings
from tests.support.comparison import collect_ordered_rows, rows
from tests.support.ledgers import CASH, DEBTORS, FEES, MASTER_DATA, PLANT, document


def get_validation_results(make, documents, *columns, **tables):
    ledger = make.ledger(source_documents=documents, **tables)
    return [
        row[1:]
        for row in rows(
            postings.validate_current_documents(ledger), "document_id", *columns
        )
    ]


def test_builds_debit_and_credit_line_per_document(make):
    ledger = make.ledger(
        source_documents=[
            document(7, account_selector=1, tax_code="T1"),
            document(8, doc_type="FA"),
        ]
    )
    columns = [
        "document_number",
        "line_item",
        "debit_credit",
        "gl_account_key",
        "fiscal_period_key",
    ]
    assert rows(
        postings.build_postings(ledger),
        *columns,
        "amount_local",
        "amount_usd",
        "tax_code",
    ) == [
        ("0000000007", 1, "D", DEBTORS, 26, "100.00", "110.00", "T1"),
        ("0000000007", 2, "C", FEES, 26, "100.00", "110.00", "T1"),
        ("0000000008", 1, "D", PLANT, 26, "100.00", "110.00", None),
        ("0000000008", 2, "C", CASH, 26, "100.00", "110.00", None),
    ]


def test_document_numbers_are_zero_padded_after_sign_and_never_truncated(make):
    documents = [document(-5), document(12345678901)]
    assert get_validation_results(make, documents, "document_number") == [
        ("-000000005",),
        ("12345678901",),
    ]


def test_cap_applies_before_fx_conversion_and_usd_derives_from_base_amount(make):
    documents = [
        document(1, company_code="0100", base_amount=6e6, fx_rate=1.18, usd_rate=1.15),
        document(2, company_code="0100", base_amount=0.10, fx_rate=1.15, usd_rate=1.05),
        document(
            3, company_code="0200", base_amount=1.005, fx_rate=math.nan, usd_rate=1.0
        ),
    ]
    assert get_validation_results(make, documents, "amount_local", "amount_usd") == [
        ("5900000.00", "5750000.00"),
        ("0.12", "0.11"),
        ("1.01", "1.01"),
    ]


def test_amounts_round_half_up_from_their_decimal_repr(spark):
    rng = random.Random(1)
    ties = [
        float(f"{rng.randrange(10 ** rng.randint(1, 8))}5e-3") for _ in range(5_000)
    ]
    amounts = [value for tie in ties for value in (math.nextafter(tie, 0), tie)]
    df = spark.createDataFrame([(amount,) for amount in amounts], "base_amount double")
    expected = [
        Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount in amounts
    ]
    assert collect_ordered_rows(postings.cap_amounts(df), "capped_amount") == [
        (str(x),) for x in expected
    ]


def test_account_selector_indexes_pools_in_account_code_order(make):
    documents = [document(n, doc_type="JE", account_selector=n) for n in (-1, 0, 1, 2)]
    account_pair = concat_ws(" to ", "debit.gl_account", "credit.gl_account")
    assert get_validation_results(make, documents, account_pair) == [
        ("1500 to 2200",),
        ("6000 to 4000",),
        ("6100 to 4100",),
        ("1000 to 2000",),
    ]


def test_rejection_reason_is_first_failing_check(make):
    invalid_by_reason = {
        "company_code": {"company_code": "200"},
        "cost_center": {"cost_center": "K3 "},
        "profit_center": {"profit_center": "p1"},
        "doc_type": {"doc_type": None},
        "period": {"posting_date": date(2026, 1, 1)},
        "account": {"account_selector": None},
        "amount": {"base_amount": None},
        "rate": {"usd_rate": 0.0},
    }
    overrides = list(invalid_by_reason.values())
    documents = [
        document(
            n,
            **{
                name: value
                for fields in overrides[n:]
                for name, value in fields.items()
            },
        )
        for n in range(len(invalid_by_reason) + 1)
    ]
    assert [
        reason for (reason,) in get_validation_results(make, documents, "reason")
    ] == [*invalid_by_reason, None]


def test_does_not_fall_back_to_older_valid_revision(make):
    documents = [document(1, revision=2, base_amount=-1.0), document(1)]
    assert get_validation_results(make, documents, "revision", "reason") == [
        (2, "amount")
    ]


def test_documents_without_a_control_account_are_rejected(make):
    accounts = [
        row for row in MASTER_DATA["dim_gl_account"] if row[-1] != "Receivables"
    ]
    documents = [document(1, doc_type="CI"), document(2, doc_type="SI")]
    assert get_validation_results(
        make, documents, "reason", dim_gl_account=accounts
    ) == [("account",), (None,)]


def test_built_postings_pass_the_ledger_checks(make):
    documents = [
        document(n, doc_type=doc_type, account_selector=n)
        for n, doc_type in enumerate(["CI", "SI", "FA", "JE"] * 9)
    ]
    source_ledger = make.ledger(source_documents=documents)
    posted_ledger = source_ledger.with_postings(postings.build_postings(source_ledger))
    assert posted_ledger.postings.count() == 72
    for check in (
        checks.unbalanced_documents,
        checks.orphan_keys,
        checks.period_cutoff_errors,
    ):
        assert rows(check(posted_ledger)) == []
    assert set(
        rows(checks.posting_rule_conformance(posted_ledger), "off_rule_lines")
    ) == {(0,)}
