"""Warehouse load and maintenance jobs.

Jobs that modify a ledger operate on the warehouse in ``output_dir`` and use its surrogate keys.
Missing tables are first bootstrapped from ``data_dir``, which is never modified.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerwright.functions.conditions import holds
from ledgerwright.functions.lines import (
    credit_total,
    debit_total,
    document_count,
    line_count,
)
from ledgerwright.ledger import Ledger, open_ledger
from ledgerwright.operators import cleaning, dimensions, master_data, pages, postings
from ledgerwright.sources.store import DraftVersion, Store
from ledgerwright.tables import (
    COST_CENTERS,
    JOURNAL_MESSAGES,
    LINE_KEY,
    MASTER_DATA,
    POSTINGS,
    SOURCE_DOCUMENTS,
)
from ledgerwright.warehouse import deliveries, feeds, loading, maintenance

_LEDGER_TABLES = (*MASTER_DATA, POSTINGS)
_OPEN_PERIODS = 3


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_rejected: int | None = None,
) -> DataFrame:
    """Reload all seven tables from master data and source documents; report counts and balance."""
    source = open_ledger(spark, data_dir)
    store = Store(spark, output_dir)
    return loading.refresh_warehouse(source, store, max_rejected).read(
        loading.REFRESH_REPORT
    )


def documents_to_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the warehouse and compute the overview page metrics from the stored tables."""
    warehouse = loading.refresh_warehouse(
        open_ledger(spark, data_dir), Store(spark, output_dir)
    )
    return pages.financial_overview_page(warehouse)


def load_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five master data dimensions with new surrogate keys and return their members."""
    store = Store(spark, output_dir)
    with store.new_version() as draft:
        if draft.has(POSTINGS):
            raise ValueError(
                "fresh keys would orphan the stored postings; refresh the warehouse"
            )
        loading.write_dimensions(open_ledger(spark, data_dir), draft)
    return dimensions.dimension_members(open_ledger(spark, store.root))


def build_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cost center dimension as a full refresh would, without writing it."""
    return dimensions.build_dimension(
        open_ledger(spark, data_dir).cost_centers, COST_CENTERS
    )


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cost center's current surrogate key and the one a full refresh would assign."""
    cost_centers = open_ledger(spark, data_dir).cost_centers
    current_keys = cost_centers.select(
        "cost_center", col("cost_center_key").alias("present_key")
    )
    return dimensions.assign_surrogate_keys(current_keys, COST_CENTERS)


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source documents normalized for storage, with NaN replaced by null."""
    return cleaning.normalize_nulls(open_ledger(spark, data_dir).source_documents)


def append_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the posting lines to a stored ledger and return the updated totals per period."""
    store = Store(spark, output_dir)
    store.append_table(POSTINGS, open_ledger(spark, data_dir).postings)
    return _period_totals(store)


def replace_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite a stored ledger's lines with those built from the source documents."""
    source = open_ledger(spark, data_dir)
    store = Store(spark, output_dir)
    maintenance.bootstrap_store(store, source, MASTER_DATA)
    with store.new_version() as draft:
        draft.replace_table(POSTINGS, _build_posting_lines(source, draft))
    return _period_totals(store)


def upsert_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected documents into a stored ledger; return each line with its origin."""
    source = open_ledger(spark, data_dir)
    store = Store(spark, output_dir)
    maintenance.bootstrap_store(store, source, _LEDGER_TABLES, distinct=True)
    with store.new_version() as draft:
        merged = maintenance.upsert_documents(
            draft, _build_posting_lines(source, draft)
        )
    return merged.select(
        *LINE_KEY,
        "gl_account_key",
        "fiscal_period_key",
        "amount_local",
        "debit_credit",
        "origin",
    )


def replace_fiscal_periods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Collection[int] | None = None,
) -> DataFrame:
    """Reload the given periods (default: the last quarter) and return totals for all periods."""
    source = open_ledger(spark, data_dir)
    store = Store(spark, output_dir)
    maintenance.bootstrap_store(store, source, _LEDGER_TABLES)
    if periods is None:
        last_period = open_ledger(spark, store.root).calendar.last_period
        periods = range(last_period - _OPEN_PERIODS + 1, last_period + 1)
    with store.new_version() as draft:
        maintenance.replace_periods(draft, _build_posting_lines(source, draft), periods)
    return _period_totals(
        store, holds(col("fiscal_period_key").isin(*periods)).alias("replaced")
    )


def compact_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the ledger, rewrite it partitioned by period and report what was removed."""
    source = open_ledger(spark, data_dir)
    store = Store(spark, output_dir)
    maintenance.bootstrap_store(store, source, MASTER_DATA)
    with store.new_version() as draft:
        postings_source = draft if draft.has(POSTINGS) else source
        return maintenance.compact(draft, postings_source.read(POSTINGS))


def merge_cost_center_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply master data changes to the stored cost centers, preserving their surrogate keys."""
    source = open_ledger(spark, data_dir)
    store = Store(spark, output_dir)
    maintenance.bootstrap_store(store, source, [COST_CENTERS])
    with store.new_version() as draft:
        return maintenance.merge_cost_centers(draft, source.cost_center_changes)


def cost_center_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each cost center with its validity interval (SCD Type 2)."""
    ledger = open_ledger(spark, data_dir)
    history = master_data.cost_center_history(
        ledger.cost_centers, ledger.cost_center_changes
    )
    return Store(spark, output_dir).replace_table(
        master_data.COST_CENTER_HISTORY, history
    )


def ingest_journal_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accept or reject each journal message as a whole, and write the accepted lines."""
    ledger = open_ledger(spark, data_dir)
    store = Store(spark, output_dir)
    return deliveries.ingest_journal_messages(
        store, ledger.read(JOURNAL_MESSAGES), ledger
    )


def load_extract_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a directory of text extracts to a stored ledger and return each line's status."""
    return deliveries.append_posting_extracts(Store(spark, output_dir), data_dir).lines


def load_all_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load documents, messages, extracts and existing lines into one ledger; return outcomes."""
    loaded = feeds.load_all_feeds(
        open_ledger(spark, data_dir), Store(spark, output_dir)
    )
    return feeds.line_outcomes(loaded).select(
        "feed",
        *LINE_KEY,
        "outcome",
        "company_code_key",
        "gl_account_key",
        "cost_center_key",
        "fiscal_period_key",
        "posting_date",
        "debit_credit",
        "amount_local",
    )


def _build_posting_lines(source: Ledger, draft: DraftVersion) -> DataFrame:
    """Build posting lines from the source documents, using the stored dimensions' keys."""
    warehouse = open_ledger(draft.spark, draft.root)
    input_ledger = warehouse.with_table(SOURCE_DOCUMENTS, source.source_documents)
    return postings.expand_double_entry(
        loading.validate_and_quarantine(input_ledger, draft)
    )


def _period_totals(store: Store, *group_columns: Column) -> DataFrame:
    return (
        store.snapshot()
        .read(POSTINGS)
        .groupBy("fiscal_period_key", *group_columns)
        .agg(
            line_count().alias("lines"),
            document_count().alias("documents"),
            debit_total().alias("debit_total"),
            credit_total().alias("credit_total"),
        )
    )
