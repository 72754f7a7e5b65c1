"""The full posting pipeline, plus its individual steps for tracing how a document was processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerwright.ledger import open_ledger
from ledgerwright.operators import account_rules, postings
from ledgerwright.sources.store import Store
from ledgerwright.tables import DOCUMENT_TYPES, LINE_KEY, POSTING_COLUMNS
from ledgerwright.warehouse.loading import validate_and_quarantine


def build_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build balanced posting lines from the source documents, quarantining rejected documents."""
    with Store(spark, output_dir).new_version() as draft:
        validated = validate_and_quarantine(open_ledger(spark, data_dir), draft)
    return postings.expand_double_entry(validated).select(*POSTING_COLUMNS)


def validate_source_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each source document's validation result, quarantining rejected documents."""
    with Store(spark, output_dir).new_version() as draft:
        validated = validate_and_quarantine(open_ledger(spark, data_dir), draft)
    accepted = col("reason").isNull().alias("accepted")
    return validated.select("document_id", "revision", accepted, "reason")


def fiscal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fiscal periods with the number of source documents dated in each."""
    return postings.documents_per_period(open_ledger(spark, data_dir))


def number_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a posting document number to each source document."""
    ids = open_ledger(spark, data_dir).source_documents.select("document_id").distinct()
    return postings.number_documents(ids)


def resolve_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each source document's codes to dimension surrogate keys."""
    ledger = open_ledger(spark, data_dir)
    documents = postings.get_latest_revisions(ledger.source_documents)
    keys = [dimension.key for dimension in postings.CODED_DIMENSIONS]
    resolved = postings.resolve_dimension_keys(documents, ledger)
    return resolved.select("document_id", *keys, "currency", "category")


def assign_fiscal_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a fiscal period to each source document."""
    ledger = open_ledger(spark, data_dir)
    documents = postings.get_latest_revisions(ledger.source_documents)
    with_period = postings.assign_fiscal_period(documents, ledger.calendar)
    return with_period.select("document_id", "posting_date", "fiscal_period_key")


def cap_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source document's amount at cent precision and whether it was capped."""
    documents = postings.get_latest_revisions(
        open_ledger(spark, data_dir).source_documents
    )
    was_capped = col("capped_amount").isNotNull() & (
        col("base_amount") > postings.AMOUNT_CAP
    )
    capped = postings.cap_amounts(documents)
    return capped.select("document_id", "capped_amount", was_capped.alias("was_capped"))


def convert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source document's amount in local currency and in USD."""
    converted = postings.get_converted_documents(open_ledger(spark, data_dir))
    return converted.select(
        "document_id", "capped_amount", "amount_local", "amount_usd"
    )


def account_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate pools for account determination, with each account's turnover."""
    ledger = open_ledger(spark, data_dir)
    pools = account_rules.account_pools(ledger.accounts)
    return account_rules.with_turnover(pools, ledger.postings)


def control_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement line's control account with its turnover."""
    ledger = open_ledger(spark, data_dir)
    controls = account_rules.control_accounts(ledger.accounts)
    return account_rules.with_turnover(controls, ledger.postings)


def determine_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine the debit and credit accounts for each source document."""
    ledger = open_ledger(spark, data_dir)
    return (
        postings.get_latest_revisions(ledger.source_documents)
        .transform(postings.resolve_dimension_keys, ledger, (DOCUMENT_TYPES,))
        .transform(account_rules.determine_accounts, ledger.accounts)
        .select(
            "document_id",
            "category",
            col("debit.gl_account").alias("debit_account"),
            col("credit.gl_account").alias("credit_account"),
        )
    )


def expand_double_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the double-entry lines for the source documents without writing them (dry run)."""
    lines = postings.build_postings(open_ledger(spark, data_dir))
    return lines.select(*LINE_KEY, "debit_credit", "gl_account_key", "amount_local")
