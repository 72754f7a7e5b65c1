"""Machine learning jobs. Predictive models train on earlier years and score the calendar's last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerwright.ledger import open_ledger
from ledgerwright.models import (
    anomalies,
    expense_categories,
    forecast,
    payment_delays,
    peer_groups,
    tax_codes,
)
from ledgerwright.sources.scratch import materialize
from ledgerwright.sources.store import Store


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one year of monthly revenue per segment and return it with the actuals."""
    return forecast.revenue_forecast(open_ledger(spark, data_dir))


def expense_category_suggestion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save an expense category classifier, then score recent expenses."""
    ledger = open_ledger(spark, data_dir)
    examples = materialize(expense_categories.expense_examples(ledger))
    is_train = col("posting_date") < ledger.calendar.start_of_last_year
    counts = expense_categories.train_category_model(examples.filter(is_train))
    model = Store(spark, output_dir).replace_table(
        expense_categories.CATEGORY_MODEL, counts
    )
    return expense_categories.suggest_categories(model, examples.filter(~is_train))


def tax_code_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a tax code for each recent revenue and expense line."""
    return tax_codes.tax_code_suggestion(open_ledger(spark, data_dir))


def payment_delay_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the days to first payment for each recent customer invoice."""
    return payment_delays.payment_delay_prediction(open_ledger(spark, data_dir))


def cost_center_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cost centers into peer groups by expense mix."""
    return peer_groups.cost_center_clusters(open_ledger(spark, data_dir))


def journal_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all documents by anomaly score for audit review."""
    return anomalies.journal_anomaly_scores(open_ledger(spark, data_dir))
