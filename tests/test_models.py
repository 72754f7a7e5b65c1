"""Test the models against naive baselines on held-out data, and on degenerate ledgers."""

import math
from datetime import date, datetime
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from ledgerwright import open_ledger
from ledgerwright.models import (
    anomalies,
    forecast,
    payment_delays,
    peer_groups,
    tax_codes,
)
from ledgerwright.plans import learning
from tests.support.comparison import rows, run_sql
from tests.support.ledgers import (
    CASH,
    CREDITORS,
    DEBTORS,
    RENT,
    RESERVES,
    SALES,
    WAGES,
    entry,
    line,
)

BILL_DELAYS_SQL = """
    WITH lines AS (
        SELECT DISTINCT * FROM fact_gl_posting JOIN dim_gl_account USING (gl_account_key)
        WHERE fs_line_item = 'Receivables'
          AND posting_date IS NOT NULL AND company_code_key IS NOT NULL AND reference IS NOT NULL
    )
    SELECT document_number, line_item, posting_date,
           (SELECT min(posting_date) FROM lines
            WHERE debit_credit = 'C' AND company_code_key = bill.company_code_key
              AND reference = bill.reference AND posting_date >= bill.posting_date) AS paid
    FROM lines AS bill
    WHERE debit_credit = 'D'
    QUALIFY count(*) OVER (PARTITION BY company_code_key, reference) = 1
"""
NEW_YEAR = date(2025, 1, 1)


@pytest.mark.parametrize(
    "job",
    [
        learning.revenue_forecast,
        learning.expense_category_suggestion,
        learning.tax_code_suggestion,
        learning.payment_delay_prediction,
        learning.cost_center_clusters,
        learning.journal_anomaly_scores,
    ],
)
def test_models_handle_empty_and_edge_case_ledgers(spark, empty_dir, awkward_dir, job):
    empty_df = job(spark, empty_dir)
    edge_case_df = job(spark, awkward_dir)
    assert rows(empty_df) == []
    assert empty_df.dtypes == edge_case_df.dtypes
    floats = [
        value for row in rows(edge_case_df) for value in row if isinstance(value, float)
    ]
    assert all(math.isfinite(value) and value >= 0 for value in floats)


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(spark, large_dir):
    ledger = open_ledger(spark, large_dir)
    forecasts = rows(forecast.revenue_forecast(ledger))
    revenue_table = run_sql(
        """SELECT segment, fiscal_period_key - 24 AS month, sum(amount_local)::DOUBLE AS revenue
           FROM fact_gl_posting JOIN dim_gl_account USING (gl_account_key)
           JOIN dim_profit_center USING (profit_center_key)
           WHERE account_type = 'Revenue' AND debit_credit = 'C' GROUP BY ALL""",
        large_dir,
    )
    revenue = {
        (row["segment"], row["month"]): row["revenue"]
        for row in revenue_table.to_pylist()
    }
    assert all(
        float(actual) == pytest.approx(revenue[s, m + 12])
        for s, m, actual, _ in forecasts
    )
    error = sum(abs(float(actual) - predicted) for _, _, actual, predicted in forecasts)
    assert error < 0.9 * sum(
        abs(float(actual) - revenue[s, m]) for s, m, actual, _ in forecasts
    )

    training_ledger = ledger.with_postings(
        ledger.postings.where("fiscal_period_key <= 36")
    )
    assert [row[3] for row in rows(forecast.revenue_forecast(training_ledger))] == [
        row[3] for row in forecasts
    ]


def test_expense_categories_beat_majority_class_baseline(spark, sample_dir, tmp_path):
    scored = learning.expense_category_suggestion(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    baseline_accuracy = scored.actual.value_counts(normalize=True).max()
    assert (scored.actual == scored.suggested).mean() > baseline_accuracy + 0.35
    assert scored.confidence.between(0, 1).all()
    assert list(tmp_path.glob("category_model/*/*.parquet"))


def test_rare_token_in_large_vocabulary_determines_category(spark, make):
    def make_expense(number, account, text, day="2024-01-15"):
        return line(number, 1, account, "D", "5.00", day, document_header_text=text)

    filler = " ".join(map("".join, product("abcdefghi", repeat=4)))
    train = [
        make_expense(1, RENT, f"{filler} lease"),
        make_expense(2, WAGES, f"{filler} overtime"),
    ]
    holdout = [
        make_expense(3, RENT, "Overtime", "2025-01-01"),
        make_expense(4, RENT, "new lease", "2025-01-01"),
    ]
    scored_df = learning.expense_category_suggestion(
        spark, make.folder(train + holdout * 2)
    )
    assert rows(scored_df, "document_number", "suggested", "confidence") == [
        ("0000000003", "Staff", pytest.approx(2 / 3)),
        ("0000000004", "Premises", pytest.approx(2 / 3)),
    ]


def test_suggestions_are_trained_only_on_lines_before_cutoff(spark, make):
    holdout = [
        line(n, 1, WAGES, "D", "5.00", "2025-03-01", tax_code="NEW")
        for n in range(1, 9)
    ]
    train = [
        line(9, 1, RENT, "D", None, "2024-12-31", tax_code="OLD", company_code_key=None)
    ]
    for lines, category, code in [
        (holdout, None, None),
        (holdout + train, "Premises", "OLD"),
    ]:
        data_dir = make.folder(lines)
        categories_df = learning.expense_category_suggestion(spark, data_dir)
        assert rows(categories_df, "suggested") == [(category,)] * 8
        assert (
            rows(learning.tax_code_suggestion(spark, data_dir), "suggested")
            == [(code,)] * 8
        )


def test_tax_code_suggestions_meet_accuracy_threshold(spark, sample_dir):
    scored = tax_codes.tax_code_suggestion(open_ledger(spark, sample_dir)).toPandas()
    labeled = scored.dropna(subset="tax_code")
    assert scored.suggested.notna().all()
    assert (labeled.tax_code == labeled.suggested).mean() > 0.8


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_actual_payment_delays_match_reference_sql(request, spark, data):
    data_dir = request.getfixturevalue(data)
    delays_df = payment_delays.bill_delays(open_ledger(spark, data_dir))
    expected = run_sql(BILL_DELAYS_SQL, data_dir)
    assert rows(delays_df, *expected.column_names) == sorted(
        tuple(r.values()) for r in expected.to_pylist()
    )


def test_predicted_payment_delays_beat_median_baseline(spark, sample_dir):
    bills = run_sql(BILL_DELAYS_SQL, sample_dir).to_pylist()
    median_days = np.median(
        [
            (b["paid"] - b["posting_date"]).days
            for b in bills
            if b["paid"] and b["paid"] < NEW_YEAR
        ]
    )
    scored = learning.payment_delay_prediction(spark, sample_dir).toPandas()
    assert len(scored) == sum(bill["posting_date"] >= NEW_YEAR for bill in bills)
    mae = (scored.actual_days - scored.predicted_days).abs().mean()
    assert mae < 0.7 * (scored.actual_days - median_days).abs().mean()


def test_bill_paid_after_cutoff_is_excluded_from_training(make):
    ledger = make.ledger(
        [
            *entry(1, DEBTORS, SALES, "5.00", "2024-12-20", reference="A"),
            *entry(2, CASH, DEBTORS, "5.00", "2025-01-01", reference="A"),
            *entry(3, DEBTORS, SALES, "5.00", "2025-02-01", reference="B"),
        ]
    )
    assert rows(payment_delays.payment_delay_prediction(ledger)) == [
        ("0000000003", 1, None, None)
    ]


def test_clusters_are_compact_and_assign_cost_centers_to_nearest_centroid(
    spark, sample_dir
):
    centers = peer_groups.cost_center_clusters(
        open_ledger(spark, sample_dir)
    ).toPandas()
    centers = centers.set_index("cost_center").sort_index()
    expenses = run_sql(
        """SELECT cost_center, coalesce(fs_line_item, '?') AS label, amount_local::DOUBLE AS amount
           FROM fact_gl_posting JOIN dim_gl_account USING (gl_account_key)
           JOIN dim_cost_center USING (cost_center_key)
           WHERE account_type = 'Expense' AND debit_credit = 'D' AND amount_local > 0""",
        sample_dir,
    ).to_pandas()
    amounts = expenses.pivot_table(
        "amount", "cost_center", "label", aggfunc="sum", fill_value=0
    )
    profiles = amounts.div(amounts.sum(axis=1), axis=0)
    centroids = profiles.groupby(centers.cluster_no).mean()
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)

    assert list(centers.cluster_no.unique()) == list(range(1, 9))
    assert np.allclose(centers.total_expense.astype(float), amounts.sum(axis=1))
    assert np.allclose(
        centers.distance, distances[np.arange(len(centers)), centers.cluster_no - 1]
    )
    assert np.isclose(centers.distance, distances.min(axis=1)).mean() >= 0.99
    assert (centers.distance**2).sum() < 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()


def test_injected_anomalies_rank_highest(make):
    normal = [
        row for n in range(100) for row in entry(n, RENT, CREDITORS, f"{120 + n}.50")
    ]
    outliers = [
        *entry(201, RENT, CREDITORS, "987654.32"),
        *entry(202, RESERVES, CREDITORS, "150.50"),
        *entry(203, RENT, CREDITORS, "150.50", entered_at=datetime(2024, 1, 15, 3)),
    ]
    scores_df = anomalies.journal_anomaly_scores(make.ledger(normal + outliers * 50))
    ranking = rows(scores_df, "place", "document_number", "main_reason")
    assert [rank for rank, _, _ in ranking] == list(range(1, 104))
    assert sorted(row[1:] for row in ranking[:3]) == [
        ("0000000201", "size"),
        ("0000000202", "account"),
        ("0000000203", "entry_time"),
    ]
    assert scores_df.where(col("score") > 0).count() == 3


def test_single_document_from_new_user_ranks_higher_outside_business_hours(make):
    normal = [
        row for n in range(100) for row in entry(n, RENT, CREDITORS, f"{120 + n}.50")
    ]
    day_entry = entry(201, RENT, CREDITORS, "150.50", created_by="newcomer")
    night_entry = entry(
        202,
        RENT,
        CREDITORS,
        "150.50",
        created_by="stranger",
        entered_at=datetime(2024, 1, 15, 3),
    )
    scores_df = anomalies.journal_anomaly_scores(
        make.ledger(normal + day_entry + night_entry)
    )
    flagged_df = scores_df.where(col("score") > 0)
    assert rows(flagged_df, "place", "document_number") == [
        (1, "0000000202"),
        (2, "0000000201"),
    ]
