"""Totals maintained by streaming aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, window
from pyspark.sql.streaming import DataStreamWriter

from ledgerwright.functions.lines import credit_total, debit_total, line_count
from ledgerwright.functions.money import TOTAL_TYPE
from ledgerwright.ledger import Ledger
from ledgerwright.operators.reports import profit_and_loss_lines
from ledgerwright.session import with_settings
from ledgerwright.sources.store import DraftVersion, Store
from ledgerwright.streaming.sinks import KeyedTable, day_range, build_store_writer
from ledgerwright.tables import Table

MONTHLY_PNL = KeyedTable(
    Table(
        "monthly_company_pnl",
        {
            "company_code": "string",
            "fiscal_period_key": "bigint",
            "revenue": TOTAL_TYPE,
            "expenses": TOTAL_TYPE,
            "lines": "bigint",
        },
    ),
    ["company_code", "fiscal_period_key"],
)
POSTING_VOLUME = KeyedTable(
    Table(
        "posting_volume",
        {
            "span_start": "timestamp_ntz",
            "category": "string",
            "lines": "bigint",
            "debit_total": TOTAL_TYPE,
        },
    ),
    ["span_start", "category"],
    day_range("span_start"),
)


def track_monthly_pnl(ledger: Ledger, store: Store) -> DataStreamWriter:
    """Maintain monthly revenue and expenses per company. Late lines update their own period."""
    totals = (
        profit_and_loss_lines(ledger)
        .join(ledger.companies, "company_code_key")
        .groupBy(*MONTHLY_PNL.key)
        .agg(
            credit_total().alias("revenue"),
            debit_total().alias("expenses"),
            line_count().alias("lines"),
        )
    )
    return build_store_writer(totals, store, MONTHLY_PNL.upsert)


def track_posting_volume(ledger: Ledger, store: Store) -> DataStreamWriter:
    """Maintain line counts and debit totals per document category.

    Uses one-hour windows that slide every 15 minutes.
    """
    totals = (
        ledger.postings.join(ledger.document_types, "doc_type_key", "left")
        .groupBy(window("entered_at", "1 hour", "15 minutes"), "category")
        .agg(line_count().alias("lines"), debit_total().alias("debit_total"))
        .withColumn("span_start", col("window.start"))
    )

    def process_batch(draft: DraftVersion, batch_df: DataFrame) -> None:
        # Spark disables AQE for stateful streams, which also disables the store's rebalance hint,
        # so every state partition would write a tiny file to every range. The batch is already
        # planned at this point, so enabling AQE affects only the write.
        with with_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            POSTING_VOLUME.upsert(draft, batch_df)

    return build_store_writer(totals, store, process_batch)
