"""Predict how long customers take to pay."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_min,
    col,
    collect_set,
    datediff,
    percentile,
    struct,
    when,
)

from ledgerwright.distributed.joins import join_back
from ledgerwright.functions.lines import is_credit, is_debit, line_count
from ledgerwright.functions.money import zero_if_null
from ledgerwright.ledger import Ledger
from ledgerwright.operators.cleaning import distinct_lines
from ledgerwright.operators.receivables import receivable_lines
from ledgerwright.sources.scratch import materialize
from ledgerwright.tables import LINE_KEY

_ITEM_KEY = ["company_code_key", "reference"]
# Bill columns that correlate with payment terms, in fitting order.
_FACTORS = ["profit_center_key", "company_code_key", "doc_type_key"]
# A factor value seen on this many bills has its correction shrunk by half.
_SHRINKAGE_PRIOR_COUNT = 10


def bill_delays(ledger: Ledger) -> DataFrame:
    """Return bills with a unique reference per company, with their first ``paid`` date."""
    lines = receivable_lines(ledger).dropna(subset=[*_ITEM_KEY, "posting_date"])
    detail_cols = [
        name for name in ["posting_date", *_FACTORS] if name not in _ITEM_KEY
    ]
    bills = (
        distinct_lines(lines.filter(is_debit()), *_ITEM_KEY, *detail_cols)
        .groupBy(*_ITEM_KEY)
        .agg(
            line_count().alias("bills"),
            any_value(struct(*LINE_KEY, *detail_cols)).alias("bill"),
        )
        .filter(col("bills") == 1)
        .select(*_ITEM_KEY, "bill.*")
    )
    # Each reference's set of dates is bounded by the calendar, regardless of its receipt count.
    receipt_dates = collect_set("posting_date").alias("receipt_days")
    receipts = lines.filter(is_credit()).groupBy(*_ITEM_KEY).agg(receipt_dates)
    paid_date = array_min(
        F.filter("receipt_days", lambda day: day >= col("posting_date"))
    )
    return bills.join(receipts, _ITEM_KEY, "left").select(
        *bills.columns,
        paid_date.alias("paid"),
        datediff(paid_date, "posting_date").alias("actual_days"),
    )


def payment_delay_prediction(ledger: Ledger, cutoff: date | None = None) -> DataFrame:
    """Return predicted and actual days to first payment for each bill dated ``cutoff`` or later.

    The model is trained on bills paid before the cutoff, by default the start of the calendar's
    last year. It starts from their median delay and adds a shrunken median residual for each
    factor in turn. Medians are robust to the long tail of very late payments.
    """
    cutoff = cutoff or ledger.calendar.start_of_last_year
    bills = materialize(bill_delays(ledger))
    delays = (
        bills.filter(col("paid") < cutoff).groupBy(*_FACTORS, "actual_days").count()
    )
    median_delay = delays.agg(_weighted_median(col("actual_days"))).scalar()
    delays = materialize(delays.withColumn("estimate", median_delay))
    predictions = bills.filter(col("posting_date") >= cutoff).withColumn(
        "estimate", median_delay
    )

    shrinkage = F.sum("count") / (F.sum("count") + _SHRINKAGE_PRIOR_COUNT)
    for factor in _FACTORS:
        median_residual = _weighted_median(col("actual_days") - col("estimate"))
        corrections = delays.groupBy(factor).agg(
            (shrinkage * median_residual).alias("correction")
        )
        delays = _apply_corrections(delays, corrections, factor)
        predictions = _apply_corrections(predictions, corrections, factor)
    predicted_days = when(col("estimate") < 0, 0.0).otherwise(col("estimate"))
    return predictions.select(
        *LINE_KEY, "actual_days", predicted_days.alias("predicted_days")
    )


def _weighted_median(days: Column) -> Column:
    """Return the median weighted by ``count``, rounding to whole days to limit cardinality."""
    return percentile(F.round(days), 0.5, col("count"))


def _apply_corrections(
    bills: DataFrame, corrections: DataFrame, factor: str
) -> DataFrame:
    return (
        join_back(bills, corrections, [factor], "left")
        .withColumn("estimate", col("estimate") + zero_if_null("correction"))
        .drop("correction")
    )
