"""Audit analytics: Benford's law, outlier detection and monetary unit sampling."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count_if,
    get,
    lit,
    posexplode,
    size,
    substring,
    zip_with,
)

from ledgerwright.distributed.medians import lower_median
from ledgerwright.distributed.ordered import with_window_measures, running_sum
from ledgerwright.functions.lines import is_debit, is_positive, line_count
from ledgerwright.functions.money import AMOUNT_TYPE, TOTAL_TYPE, cents, integer_divide
from ledgerwright.ledger import Ledger
from ledgerwright.operators.cleaning import distinct_lines
from ledgerwright.sources.scratch import materialize
from ledgerwright.tables import LINE_KEY

# Expected frequency of each leading digit under Benford's law.
_BENFORD_SHARES = {digit: math.log10(1 + 1 / digit) for digit in range(1, 10)}


def first_digit_test(ledger: Ledger) -> DataFrame:
    """Compare the leading-digit distribution of each user's debits with Benford's law.

    Fabricated amounts tend to deviate from it. ``mean_deviation`` is the mean absolute deviation
    across a user's nine rows, one per digit.
    """
    debits = ledger.postings.filter(is_debit() & is_positive())
    leading_digit = substring(cents("amount_local").cast("string"), 1, 1).cast("int")
    digit_counts = (
        distinct_lines(debits, "created_by", leading_digit.alias("digit"))
        .groupBy("created_by")
        .agg(
            array(*[count_if(col("digit") == d) for d in _BENFORD_SHARES]).alias(
                "counts"
            ),
            line_count().alias("all_lines"),
        )
        .withColumn("expected", lit(list(_BENFORD_SHARES.values())))
    )
    deviations = zip_with(
        "counts",
        "expected",
        lambda count, expected: F.abs(count / col("all_lines") - expected),
    )
    mean_deviation = aggregate(deviations, lit(0.0), lambda acc, x: acc + x) / size(
        "counts"
    )
    return (
        digit_counts.withColumn("mean_deviation", mean_deviation)
        .select("*", posexplode("counts").alias("index", "lines"))
        .select(
            "created_by",
            (col("index") + 1).alias("digit"),
            "lines",
            (col("lines") / col("all_lines")).alias("observed_share"),
            get("expected", "index").alias("expected_share"),
            "mean_deviation",
        )
    )


def amount_outliers(
    ledger: Ledger, mad_threshold: int = 50, min_lines: int = 30
) -> DataFrame:
    """Return lines more than ``mad_threshold`` MADs above their account's median amount.

    Unlike the mean and standard deviation, the median and median absolute deviation (MAD) are
    robust to outliers. Accounts with fewer than ``min_lines`` lines or a zero MAD are skipped.
    """
    account_key = "gl_account_key"
    lines = materialize(
        ledger.postings.filter(is_positive())
        .join(ledger.accounts, account_key, "left_semi")
        .transform(distinct_lines, account_key, "amount_local")
    )
    medians = lower_median(lines, account_key, "amount_local", "median_amount")
    medians = medians.filter(col("count") >= min_lines).drop("count")
    residual = col("amount_local") - col("median_amount")
    mad = col("median_deviation")
    deviations = lines.join(medians, account_key).withColumn(
        "deviation", F.abs(residual).cast(AMOUNT_TYPE)
    )
    account_mads = lower_median(
        deviations, account_key, "deviation", "median_deviation"
    ).filter(mad > 0)
    return (
        deviations.join(account_mads, account_key)
        .filter(residual > mad * mad_threshold)
        .join(ledger.accounts, account_key)
        .select(
            *LINE_KEY, "gl_account", "amount_local", "median_amount", "median_deviation"
        )
    )


def monetary_unit_sample(
    ledger: Ledger, interval: int = 100_000, first_point: int = 50_000
) -> DataFrame:
    """Return a deterministic sample of each company's debits, weighting every euro equally.

    Debits are accumulated in document order, with sampling points at ``first_point`` and every
    ``interval`` after it. A line is selected if its range of the running total contains a
    sampling point; ``hits`` is the number of points it contains.
    """
    if not 0 < first_point <= interval:
        raise ValueError("the first point must lie within the first interval")
    debits = (
        ledger.postings.filter(is_debit() & is_positive())
        .join(ledger.companies, "company_code_key")
        .transform(distinct_lines, "company_code", "amount_local")
    )

    def count_points_up_to(amount: Column) -> Column:
        return integer_divide(
            amount.cast("bigint") + (interval - first_point), interval
        )

    running_total = col("cumulative_amount").cast(TOTAL_TYPE)
    hits = count_points_up_to(running_total) - count_points_up_to(
        running_total - col("amount_local")
    )
    return (
        with_window_measures(
            debits,
            ["company_code"],
            LINE_KEY,
            cumulative_amount=running_sum("amount_local"),
        )
        .withColumns({"cumulative_amount": running_total, "hits": hits})
        .filter(col("hits") > 0)
    )
