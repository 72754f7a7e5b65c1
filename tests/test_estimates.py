"""Test sketch-based estimates against exact results."""

import math
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerwright import open_ledger
from ledgerwright.operators import profiling
from ledgerwright.plans import quality
from tests.support.comparison import rows, run_sql

pytestmark = pytest.mark.parametrize("data", ["large_dir", "awkward_dir", "empty_dir"])


def test_percentiles_are_observed_amounts_within_half_percent_rank_error(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)
    exact_table = run_sql(
        """SELECT gl_account, list(amount_local ORDER BY amount_local) AS amounts
           FROM fact_gl_posting JOIN dim_gl_account USING (gl_account_key)
           WHERE amount_local IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    amounts_by_account = {
        row["gl_account"]: row["amounts"] for row in exact_table.to_pylist()
    }
    actual = defaultdict(list)
    estimates_df = quality.approx_amount_percentiles(spark, data_dir)
    for account, percentile, line_count, amount in rows(estimates_df):
        assert line_count == len(amounts_by_account[account])
        min_rank = max(1, math.floor((percentile - 0.5) / 100 * line_count))
        max_rank = math.ceil((percentile + 0.5) / 100 * line_count)
        assert Decimal(amount) in amounts_by_account[account][min_rank - 1 : max_rank]
        actual[account].append(Decimal(amount))
    assert actual.keys() == amounts_by_account.keys()
    assert all(
        len(values) == 3 and values == sorted(values) for values in actual.values()
    )


def test_approx_document_counts_are_within_tolerance_and_ignore_duplicates(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)
    exact_rows = run_sql(
        """SELECT company_code, (2022 + (fiscal_period_key - 1) // 12)::VARCHAR AS year,
                  count(*) AS lines, count(DISTINCT document_number) AS documents
           FROM fact_gl_posting JOIN dim_company_code USING (company_code_key)
           WHERE fiscal_period_key BETWEEN 1 AND 48
           GROUP BY CUBE (company_code, year) HAVING lines > 0
           ORDER BY company_code NULLS FIRST, year NULLS FIRST""",
        data_dir,
    ).to_pylist()
    estimates_df = quality.approx_document_counts(spark, data_dir)
    assert rows(estimates_df) == [
        (
            row["company_code"],
            row["year"],
            row["lines"],
            pytest.approx(row["documents"], rel=0.04),
        )
        for row in exact_rows
    ]

    ledger = open_ledger(spark, data_dir)
    duplicated_ledger = ledger.with_postings(
        ledger.postings.union(ledger.postings).repartition(5)
    )
    recomputed_df = profiling.approx_document_counts(
        profiling.document_sketches(duplicated_ledger), ledger.calendar
    )
    assert rows(recomputed_df.drop("lines")) == rows(estimates_df.drop("lines"))
