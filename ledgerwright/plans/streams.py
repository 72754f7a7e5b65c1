"""Streaming jobs that read a table in place and stop once all available data is processed.

Each job returns the table it maintains. When rerun with the same ``output_dir``, it resumes from
its checkpoint and processes newly arrived files. The source table is read from ``feed_dir`` if
provided, and ``batch_bytes`` limits the total size of the files in a micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ledgerwright.ledger import Ledger, open_ledger
from ledgerwright.sources.store import Snapshot, Store
from ledgerwright.streaming import matching, postings, sessions, totals
from ledgerwright.streaming.feeds import (
    BATCH_BYTES,
    run_available_now,
    read_table_stream,
)
from ledgerwright.tables import (
    LINE_KEY,
    POSTING_COLUMNS,
    POSTINGS,
    SOURCE_DOCUMENTS,
    Table,
)


def _posting_feed_with(*columns: str) -> Table:
    """Project the posting feed to the debit/credit indicator, amount and the given columns."""
    return POSTINGS.narrowed(POSTINGS.name, "debit_credit", "amount_local", *columns)


PNL_FEED = _posting_feed_with("company_code_key", "gl_account_key", "fiscal_period_key")
VOLUME_FEED = _posting_feed_with("doc_type_key", "entered_at")
SESSION_FEED = _posting_feed_with("created_by", "entered_at")
BALANCE_FEED = _posting_feed_with(*LINE_KEY)
RECEIPT_FEED = _posting_feed_with(
    *LINE_KEY, "company_code_key", "gl_account_key", "reference", "entered_at"
)


def _run_streaming_job(
    job: Callable[[Ledger, Store], DataStreamWriter],
    feed: Table,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    feed_dir: str | None,
    batch_bytes: int,
) -> Snapshot:
    ledger = open_ledger(spark, data_dir)
    store = Store(spark, output_dir)
    source = (open_ledger(spark, feed_dir) if feed_dir else ledger).source
    run_available_now(
        job(
            ledger.with_table(
                feed, read_table_stream(source, feed, store, batch_bytes)
            ),
            store,
        )
    )
    return store.snapshot()


def stream_build_postings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Post source documents as they arrive, with later revisions replacing earlier ones."""
    job = postings.post_documents
    snapshot = _run_streaming_job(
        job, SOURCE_DOCUMENTS, spark, data_dir, output_dir, feed_dir, batch_bytes
    )
    return postings.BUILT_POSTINGS.read(snapshot).select(*POSTING_COLUMNS)


def stream_ledger_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append incoming lines to the ledger exactly once, and quarantine invalid ones."""
    job = postings.append_lines
    snapshot = _run_streaming_job(
        job, POSTINGS, spark, data_dir, output_dir, feed_dir, batch_bytes
    )
    return postings.received_lines(snapshot).select(
        *LINE_KEY, "status", "amount_local", "entered_at"
    )


def stream_monthly_pnl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally update monthly revenue and expenses per company."""
    job = totals.track_monthly_pnl
    snapshot = _run_streaming_job(
        job, PNL_FEED, spark, data_dir, output_dir, feed_dir, batch_bytes
    )
    return totals.MONTHLY_PNL.read(snapshot)


def stream_posting_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Track posting volume per document category over sliding one-hour windows."""
    job = totals.track_posting_volume
    snapshot = _run_streaming_job(
        job, VOLUME_FEED, spark, data_dir, output_dir, feed_dir, batch_bytes
    )
    return totals.POSTING_VOLUME.read(snapshot)


def stream_entry_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Sessionize each user's posting activity."""
    job = sessions.track_sessions
    snapshot = _run_streaming_job(
        job, SESSION_FEED, spark, data_dir, output_dir, feed_dir, batch_bytes
    )
    return sessions.SESSIONS.read(snapshot)


def stream_unbalanced_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Track documents that are currently unbalanced."""
    job = matching.track_unbalanced_documents
    snapshot = _run_streaming_job(
        job, BALANCE_FEED, spark, data_dir, output_dir, feed_dir, batch_bytes
    )
    return matching.UNBALANCED_DOCUMENTS.read(snapshot)


def stream_receipt_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Match each customer invoice to the receipt that settled it in full."""
    job = matching.track_receipts
    snapshot = _run_streaming_job(
        job, RECEIPT_FEED, spark, data_dir, output_dir, feed_dir, batch_bytes
    )
    return matching.RECEIPT_MATCHES.read(snapshot)
