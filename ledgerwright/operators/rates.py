"""Backfill missing exchange rates and detect rate outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, max_by

from ledgerwright.distributed.joins import join_as_of_day
from ledgerwright.distributed.medians import lower_median
from ledgerwright.functions.money import HOME_CURRENCY, is_valid_rate
from ledgerwright.ledger import Ledger
from ledgerwright.operators.cleaning import distinct_lines
from ledgerwright.operators.postings import get_latest_revisions, resolve_dimension_keys
from ledgerwright.sources.scratch import materialize
from ledgerwright.tables import COMPANIES, LINE_KEY

_IMPLIED_RATE_TYPE = "decimal(24,6)"
# Below this amount, rounding to cents distorts the implied rate.
_MIN_AMOUNT_FOR_RATE_CHECK = 100


def fx_rate_backfill(ledger: Ledger) -> DataFrame:
    """Propose a rate for each foreign-currency document that lacks a valid one.

    An as-of join takes the rate from the latest document in the same currency that has a valid
    rate and is dated on or before the posting date. Ties are broken by the highest document id.
    """
    foreign_documents = materialize(
        resolve_dimension_keys(
            get_latest_revisions(ledger.source_documents), ledger, (COMPANIES,)
        )
        .filter((col("currency") != HOME_CURRENCY) & col("posting_date").isNotNull())
        .select("document_id", "currency", "posting_date", "fx_rate")
    )
    has_rate = is_valid_rate("fx_rate")
    daily_rates = (
        foreign_documents.filter(has_rate)
        .groupBy("currency", "posting_date")
        .agg(
            F.max("document_id").alias("donor_id"),
            max_by("fx_rate", "document_id").alias("proposed_rate"),
            col("posting_date").alias("donor_date"),
        )
    )
    return join_as_of_day(
        foreign_documents.filter(~has_rate), daily_rates, "currency", "posting_date"
    ).select(
        "document_id",
        "currency",
        "donor_id",
        "proposed_rate",
        datediff("posting_date", "donor_date").alias("age_days"),
    )


def usd_rate_outliers(ledger: Ledger, tolerance_percent: int = 5) -> DataFrame:
    """Find lines whose implied USD rate deviates from the period median beyond the tolerance."""
    local_amount = col("amount_local")
    rate = col("implied_rate")
    median = col("median_rate")
    implied_rate = (col("amount_usd") / local_amount).cast(_IMPLIED_RATE_TYPE)
    lines = materialize(
        ledger.postings_in_calendar.filter(local_amount >= _MIN_AMOUNT_FOR_RATE_CHECK)
        .dropna(subset="amount_usd")
        .transform(distinct_lines, "fiscal_period_key", "amount_local", "amount_usd")
        .select(*LINE_KEY, "fiscal_period_key", implied_rate.alias("implied_rate"))
    )
    medians = lower_median(lines, "fiscal_period_key", "implied_rate", "median_rate")
    is_outlier = F.abs(rate - median) * 100 > F.abs(median) * tolerance_percent
    return (
        lines.join(medians, "fiscal_period_key")
        .filter(is_outlier)
        .select(*lines.columns, median)
    )
