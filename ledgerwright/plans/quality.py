"""Data quality checks and profiling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwright.ledger import open_ledger
from ledgerwright.operators import checks, profiling
from ledgerwright.sources.store import Store


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the seven warehouse tables."""
    return checks.table_stats(open_ledger(spark, data_dir))


def ledger_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether total debits equal total credits."""
    return checks.ledger_balance_check(open_ledger(spark, data_dir))


def monthly_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare debits with credits for each fiscal month."""
    return checks.monthly_balance_check(open_ledger(spark, data_dir))


def unbalanced_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that violate double-entry rules."""
    return checks.unbalanced_documents(open_ledger(spark, data_dir))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no matching dimension row."""
    return checks.orphan_keys(open_ledger(spark, data_dir))


def document_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the document number sequence."""
    return checks.document_number_gaps(open_ledger(spark, data_dir))


def period_cutoff_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose fiscal period does not match their posting date."""
    return checks.period_cutoff_errors(open_ledger(spark, data_dir))


def posting_rule_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the ledger violates the account determination rules."""
    return checks.posting_rule_conformance(open_ledger(spark, data_dir))


def frequent_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references that occur too often to be useful as identifiers."""
    return profiling.frequent_references(open_ledger(spark, data_dir))


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate amount percentiles per account."""
    return profiling.approx_amount_percentiles(open_ledger(spark, data_dir))


def ledger_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, skew and string lengths for every ledger column."""
    return profiling.column_profile(open_ledger(spark, data_dir).postings)


def approx_document_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write document sketches and use them to estimate document counts per company and year."""
    ledger = open_ledger(spark, data_dir)
    sketches = Store(spark, output_dir).replace_table(
        profiling.DOCUMENT_SKETCHES, profiling.document_sketches(ledger)
    )
    return profiling.approx_document_counts(sketches, ledger.calendar)
