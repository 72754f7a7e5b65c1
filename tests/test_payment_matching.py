from pyspark.sql.functions import col, when

from ledgerwright import open_ledger
from ledgerwright.operators.payment_matching import unreferenced_payment_matching
from tests.support.comparison import rows, run_sql
from tests.support.ledgers import CREDITORS, DEBTORS, line


def test_matches_each_payment_type_to_its_bills(make):
    def make_item(number, partner, side, amount, reference=None, account=DEBTORS):
        day = f"2024-01-{number:02d}"
        return line(
            number,
            1,
            account,
            side,
            amount,
            day,
            cost_center_key=partner,
            reference=reference,
        )

    ledger = make.ledger(
        [
            make_item(1, 1, "D", "100.00"),
            make_item(2, 1, "D", "100.00", "PAID"),
            make_item(3, 1, "C", "100.00", " paid"),
            make_item(4, 1, "C", "100.00", "unknown"),
            make_item(5, 2, "C", "200.00", account=CREDITORS),
            make_item(6, 2, "D", "196.00", account=CREDITORS),
            make_item(7, 3, "D", "999.00"),
            make_item(8, 3, "D", "30.00", "STANDING"),
            make_item(9, 3, "D", "40.00", "STANDING"),
            make_item(10, 3, "C", "70.00", "STANDING"),
            make_item(11, 4, "D", "500.00"),
            make_item(12, 4, "C", "120.00"),
            make_item(13, 5, "C", "10.00"),
            make_item(14, 5, "D", "10.00"),
        ]
    )
    doc_cols = [col(name).cast("int") for name in ("payment_document", "bill_document")]
    assert rows(
        unreferenced_payment_matching(ledger), *doc_cols, "applied", "basis"
    ) == [
        (4, 1, "100.00", "same_amount"),
        (6, 5, "196.00", "small_difference"),
        (10, 8, "30.00", "several_bills"),
        (10, 9, "40.00", "several_bills"),
        (12, 11, "120.00", "part_payment"),
        (13, None, None, "unmatched"),
    ]


def test_handles_combined_payments_duplicate_amounts_and_later_bills(make):
    # Each partner's items in date order; payments are negative.
    amounts_by_partner = {
        1: [100, 200, 5000, -300],
        2: [50, 50, 50, 9000, -50, -50, -50],
        3: [1000, 7000, -990, 995],
        4: [5000, 100, 6000, 200, 7000, -300],
        5: [*[10] * 9, 4000, -90],
        6: [70, 40, -100],
    }
    lines = [
        line(
            100 * partner + n,
            1,
            DEBTORS,
            "D" if amount > 0 else "C",
            f"{abs(amount)}.00",
            f"2024-01-{n:02d}",
            cost_center_key=partner,
        )
        for partner, amounts in amounts_by_partner.items()
        for n, amount in enumerate(amounts, start=1)
    ]
    doc_cols = [col(name).cast("int") for name in ("payment_document", "bill_document")]
    assert rows(
        unreferenced_payment_matching(make.ledger(lines)), *doc_cols, "applied", "basis"
    ) == [
        (104, 101, "100.00", "several_bills"),
        (104, 102, "200.00", "several_bills"),
        (205, 203, "50.00", "same_amount"),
        (206, 202, "50.00", "same_amount"),
        (207, 201, "50.00", "same_amount"),
        (303, 301, "990.00", "small_difference"),
        (406, 402, "100.00", "several_bills"),
        (406, 404, "200.00", "several_bills"),
        *[(511, bill, "10.00", "several_bills") for bill in range(501, 510)],
        (603, 601, "60.00", "on_account"),
        (603, 602, "40.00", "on_account"),
    ]


def test_matches_every_payment_covering_the_oldest_open_bills(make):
    # Each partner's items in date order; payments are negative.
    amounts_by_partner = {
        1: [*[10] * 9, *[20] * 9, 4000, -90, -180],
        2: [*[10] * 7, -70, *[10] * 7, -70, *[10] * 7, 4000, -5, -70],
        3: [*[10] * 7, *[21] * 7, -147, -70, *[21] * 7, -147],
        4: [1000, *[20] * 7, 4000, -980, -140],
        5: [*[10] * 7, -70, -140, *[20] * 7],
    }
    lines = [
        line(
            100 * partner + n,
            1,
            DEBTORS,
            "D" if amount > 0 else "C",
            f"{abs(amount)}.00",
            f"2024-01-{n:02d}",
            cost_center_key=partner,
        )
        for partner, amounts in amounts_by_partner.items()
        for n, amount in enumerate(amounts, start=1)
    ]

    def make_matches(payment, first_bill, last_bill):
        return [
            (payment, bill, "several_bills")
            for bill in range(first_bill, last_bill + 1)
        ]

    doc_cols = [col(name).cast("int") for name in ("payment_document", "bill_document")]
    assert rows(
        unreferenced_payment_matching(make.ledger(lines)), *doc_cols, "basis"
    ) == [
        *make_matches(120, 101, 109),
        *make_matches(121, 110, 118),
        *make_matches(208, 201, 207),
        *make_matches(216, 209, 215),
        (225, 224, "part_payment"),
        *make_matches(226, 217, 223),
        *make_matches(315, 308, 314),
        *make_matches(316, 301, 307),
        *make_matches(324, 317, 323),
        (410, 401, "small_difference"),
        *make_matches(411, 402, 408),
        *make_matches(508, 501, 507),
        (509, None, "unmatched"),
    ]


def test_applied_total_never_exceeds_bill_or_payment_amount(spark, awkward_dir):
    proposals = (
        unreferenced_payment_matching(open_ledger(spark, awkward_dir))
        .dropna()
        .toPandas()
    )
    assert (
        len(proposals) and (proposals.days >= 0).all() and (proposals.applied > 0).all()
    )
    for side, limit_col in [("bill", "open_amount"), ("payment", "payment_amount")]:
        by_line = proposals.groupby([f"{side}_document", f"{side}_line"])
        assert (by_line.applied.sum() <= by_line[limit_col].max()).all()


def test_matches_payments_with_masked_references_with_high_precision_and_recall(
    spark, sample_dir
):
    ground_truth = run_sql(
        """WITH lines AS (
               SELECT DISTINCT * FROM fact_gl_posting JOIN dim_gl_account USING (gl_account_key)
               WHERE fs_line_item = 'Receivables' AND amount_local > 0 AND posting_date IS NOT NULL
           ), bills AS (
               FROM lines WHERE debit_credit = 'D'
               QUALIFY count(*) OVER (PARTITION BY company_code_key, reference) = 1
           )
           SELECT DISTINCT payment.document_number AS payment, bills.document_number AS bill
           FROM lines AS payment JOIN bills USING (company_code_key, reference)
           WHERE payment.debit_credit = 'C' ORDER BY ALL""",
        sample_dir,
    )
    held_out = {
        (pair["payment"], pair["bill"]) for pair in ground_truth.to_pylist()[::5]
    }
    ledger = open_ledger(spark, sample_dir)
    is_masked = col("document_number").isin([payment for payment, _ in held_out])
    masked_df = ledger.postings.withColumn(
        "reference", when(~is_masked, col("reference"))
    )
    proposals_df = unreferenced_payment_matching(ledger.with_postings(masked_df))
    matches = set(rows(proposals_df, "payment_document", "bill_document"))
    assert len(matches & held_out) > 0.9 * len(held_out)
    masked_payments = dict(held_out)
    proposed = {
        (payment, bill)
        for payment, bill in matches
        if payment in masked_payments and bill
    }
    assert len(proposed & held_out) > 0.9 * len(proposed)
