"""Streaming balance checks and receipt matching for lines that may arrive far apart in time.

Both jobs store only the required columns of every line. Each micro-batch recomputes the affected
documents or references, using the same operators as the batch jobs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from ledgerwright.distributed.joins import join_back
from ledgerwright.functions.lines import is_credit, is_positive
from ledgerwright.functions.money import AMOUNT_TYPE, TOTAL_TYPE
from ledgerwright.ledger import Ledger
from ledgerwright.operators.checks import balance_aggregates
from ledgerwright.operators.cleaning import aggregate_by_document, union_all
from ledgerwright.operators.receivables import (
    SETTLEMENT_KEY,
    SETTLEMENT_WINDOW,
    match_receipts,
    receivable_lines,
)
from ledgerwright.sources.scratch import materialize
from ledgerwright.sources.store import DraftVersion, Store
from ledgerwright.streaming.sinks import (
    DAYS_PER_RANGE,
    DOCUMENT_RANGE,
    KeyedTable,
    RangePartitionedTable,
    day_range,
    build_store_writer,
)
from ledgerwright.tables import LINE_KEY, POSTINGS, Table

_DOCUMENT_LINES = RangePartitionedTable(
    POSTINGS.narrowed("document_lines", *LINE_KEY, "debit_credit", "amount_local"),
    DOCUMENT_RANGE,
)
UNBALANCED_DOCUMENTS = KeyedTable(
    Table(
        "unbalanced_documents",
        {
            "document_number": "string",
            "lines": "bigint",
            "debits": TOTAL_TYPE,
            "credits": TOTAL_TYPE,
            "variance": TOTAL_TYPE,
        },
    ),
    ["document_number"],
    DOCUMENT_RANGE,
)

_RECEIVABLE_LINES = RangePartitionedTable(
    POSTINGS.narrowed(
        "receivable_lines", *LINE_KEY, *SETTLEMENT_KEY, "debit_credit", "entered_at"
    ),
    day_range("entered_at"),
)
RECEIPT_MATCHES = KeyedTable(
    Table(
        "receipt_matches",
        {
            "document_number": "string",
            "line_item": "int",
            "amount_local": AMOUNT_TYPE,
            "receipt_document": "string",
            "settled_at": "timestamp_ntz",
        },
    ),
    LINE_KEY,
    DOCUMENT_RANGE,
)


def track_unbalanced_documents(ledger: Ledger, store: Store) -> DataStreamWriter:
    """Maintain a table of documents whose lines received so far do not balance."""

    def process_batch(draft: DraftVersion, batch_df: DataFrame) -> None:
        new_lines = materialize(batch_df)
        ranges = _DOCUMENT_LINES.append(draft, new_lines)
        batch_keys = new_lines.select("document_number").distinct()
        # The committed snapshot excludes this batch, so the new lines can bypass the join.
        stored_lines = _DOCUMENT_LINES.read(store.snapshot(), ranges)
        prior_lines = materialize(
            join_back(stored_lines, batch_keys, batch_keys.columns, "left_semi")
        )
        balances = aggregate_by_document(
            union_all([new_lines, prior_lines]),
            ["debit_credit", "amount_local"],
            *balance_aggregates(),
        )
        existing_keys = prior_lines.select("document_number").distinct()
        stale_rows = UNBALANCED_DOCUMENTS.read(draft, ranges).join(
            existing_keys, "document_number"
        )
        UNBALANCED_DOCUMENTS.upsert(
            draft, balances.filter(col("variance") != 0), removed=stale_rows
        )

    return build_store_writer(
        ledger.postings.select(*_DOCUMENT_LINES.table.columns), store, process_batch
    )


def track_receipts(ledger: Ledger, store: Store) -> DataStreamWriter:
    """Match each customer invoice to the receipt that settled it, regardless of arrival order."""

    def process_batch(draft: DraftVersion, batch_df: DataFrame) -> None:
        new_lines = materialize(batch_df)
        # Look back for invoices a new line can affect, then ahead for all their candidate receipts.
        offsets = range(math.ceil(SETTLEMENT_WINDOW.days / DAYS_PER_RANGE) + 1)
        invoice_ranges = {
            r - n for r in _RECEIVABLE_LINES.append(draft, new_lines) for n in offsets
        }
        receipt_ranges = {r + n for r in invoice_ranges for n in offsets}
        batch_keys = new_lines.select(*SETTLEMENT_KEY).distinct()
        affected_lines = (
            _RECEIVABLE_LINES.read(draft, receipt_ranges)
            .filter(is_credit() | col("key_range").isin(*invoice_ranges))
            .transform(join_back, batch_keys, SETTLEMENT_KEY, "left_semi")
        )
        RECEIPT_MATCHES.upsert(draft, match_receipts(affected_lines.distinct()))

    receivables = receivable_lines(ledger).filter(is_positive())
    return build_store_writer(
        receivables.select(*_RECEIVABLE_LINES.table.columns), store, process_batch
    )
