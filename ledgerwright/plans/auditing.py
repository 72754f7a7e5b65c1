"""Audit tests and reconciliations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwright.ledger import open_ledger
from ledgerwright.operators import audit, corrections, payables, rates, reconciliation


def first_digit_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each user's leading-digit distribution against Benford's law."""
    return audit.first_digit_test(open_ledger(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines with unusually large amounts for their account."""
    return audit.amount_outliers(open_ledger(spark, data_dir))


def monetary_unit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of debits, weighted by amount."""
    return audit.monetary_unit_sample(open_ledger(spark, data_dir))


def duplicate_invoice_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier bills that look as if they were keyed in twice."""
    return payables.duplicate_invoice_candidates(open_ledger(spark, data_dir))


def duty_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segregation-of-duties conflicts: users who entered and paid the same supplier invoice."""
    return payables.duty_conflicts(open_ledger(spark, data_dir))


def reversal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents to their reversals."""
    return corrections.reversal_pairs(open_ledger(spark, data_dir))


def correction_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with all their corrections."""
    return corrections.correction_chains(open_ledger(spark, data_dir))


def usd_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose USD amount is inconsistent with the period's exchange rate."""
    return rates.usd_rate_outliers(open_ledger(spark, data_dir))


def fx_rate_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest exchange rates for foreign-currency documents with a missing rate."""
    return rates.fx_rate_backfill(open_ledger(spark, data_dir))


def source_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source against the stored ledger at document level."""
    return reconciliation.source_ledger_reconciliation(open_ledger(spark, data_dir))


def report_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the monthly report to the company report."""
    return reconciliation.report_tie_out(open_ledger(spark, data_dir))


def intercompany_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile intercompany receivables against payables by reference."""
    return reconciliation.intercompany_reconciliation(open_ledger(spark, data_dir))
