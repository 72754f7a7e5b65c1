"""Forecast monthly revenue per segment one year ahead."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    explode,
    greatest,
    lit,
    regr_intercept,
    sequence,
    sin,
    try_divide,
)

from ledgerwright.functions.money import sum_amount
from ledgerwright.functions.periods import MONTHS
from ledgerwright.ledger import Ledger
from ledgerwright.operators.reports import revenue_lines
from ledgerwright.sources.scratch import materialize


def revenue_forecast(ledger: Ledger) -> DataFrame:
    """Forecast the calendar's last year from prior years and return it alongside the actuals.

    A few years of history cannot support twelve monthly effects, so each segment is fitted with a
    level and one annual harmonic by least squares. Seasonality is damped by the fraction
    attributable to the segment's noise, so that a large one-off sale is not treated as seasonal.
    Growth is pooled across segments. Outliers are neither capped nor removed.
    """
    calendar = ledger.calendar
    lines = revenue_lines(ledger).select(
        "segment", "amount_local", *calendar.describe("calendar_year", "calendar_month")
    )
    is_training = col("calendar_year") < calendar.last_year
    history = materialize(
        lines.filter(is_training)
        .groupBy("segment", "calendar_year", "calendar_month")
        .agg(sum_amount().cast("double").alias("revenue"))
    )

    # Level, cosine and sine are orthogonal over whole years, so each coefficient is a simple mean.
    n_months = calendar.last_period - MONTHS
    scaled_revenue = col("revenue") / n_months
    angle = col("calendar_month") * (2 * math.pi / MONTHS)
    coefficients = history.groupBy("segment").agg(
        F.sum(scaled_revenue).alias("level"),
        F.sum(2 * scaled_revenue * cos(angle)).alias("cosine"),
        F.sum(2 * scaled_revenue * sin(angle)).alias("sine"),
        F.sum(scaled_revenue * col("revenue")).alias("mean_square"),
    )
    squared_amplitude = col("cosine") ** 2 + col("sine") ** 2
    residual_variance = col("mean_square") - col("level") ** 2 - squared_amplitude / 2
    # Sampling variance of each harmonic coefficient; the fit uses three degrees of freedom.
    coef_variance = 2 * residual_variance / (n_months - 3)
    damping = greatest(1 - try_divide(2 * coef_variance, squared_amplitude), lit(0.0))
    seasonality = col("cosine") * cos(angle) + col("sine") * sin(angle)
    baseline = col("level") + damping * seasonality
    growth = _growth_factor(history, calendar.first_year, calendar.last_year)
    forecasts = coefficients.withColumn(
        "calendar_month", explode(sequence(lit(1), lit(MONTHS)))
    ).select(
        "segment",
        "calendar_month",
        greatest(baseline * growth, lit(0.0)).alias("forecast"),
    )

    return (
        forecasts.unionByName(lines.filter(~is_training), allowMissingColumns=True)
        .groupBy("segment", "calendar_month")
        .agg(
            sum_amount().alias("actual"),
            F.round(F.max("forecast"), 2).alias("forecast"),
        )
        .dropna(subset="forecast")
    )


def _growth_factor(history: DataFrame, first_year: int, year: int) -> Column:
    """Extrapolate the linear trend in yearly totals to ``year``, as a ratio to their mean."""
    yearly = history.groupBy("calendar_year").agg(F.sum("revenue").alias("revenue"))
    trend = regr_intercept("revenue", col("calendar_year") - year)
    expected = coalesce(trend, avg("revenue"))
    return yearly.agg(
        try_divide(expected * (year - first_year), F.sum("revenue"))
    ).scalar()
