"""Streaming ingestion of source documents and posting lines into the ledger."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.streaming import DataStreamWriter

from ledgerwright.functions.conditions import are_present, first_failure
from ledgerwright.functions.lines import is_debit_or_credit
from ledgerwright.ledger import Ledger
from ledgerwright.operators.cleaning import union_all
from ledgerwright.operators.postings import (
    DOUBLE_ENTRY,
    expand_double_entry,
    validate_documents,
)
from ledgerwright.sources.scratch import materialize
from ledgerwright.sources.store import DraftVersion, Snapshot, Store
from ledgerwright.streaming.sinks import (
    DOCUMENT_RANGE,
    KeyedTable,
    RangePartitionedTable,
    build_store_writer,
)
from ledgerwright.tables import LINE_KEY, LOADED, POSTINGS, REJECTED_DOCUMENTS

BUILT_POSTINGS = KeyedTable(
    POSTINGS.extended("built_postings"), LINE_KEY, DOCUMENT_RANGE
)
REJECTED_REVISIONS = KeyedTable(
    REJECTED_DOCUMENTS.extended("rejected_revisions"),
    ["document_id", "revision"],
    "document_id div 1000000",
)

# Incoming lines are stored unpartitioned in arrival order, a few files per batch, until compaction.
ARRIVED_POSTINGS = replace(POSTINGS, partition_by=None)
QUARANTINED_POSTINGS = POSTINGS.extended("quarantined_postings", status="string")
_RECEIVED_KEYS = RangePartitionedTable(
    POSTINGS.narrowed("received_keys", *LINE_KEY), DOCUMENT_RANGE
)


def post_documents(ledger: Ledger, store: Store) -> DataStreamWriter:
    """Post source documents as they arrive.

    The highest revision determines a document's lines, regardless of arrival order. A rejected
    revision is quarantined and deletes the lines of earlier revisions.
    """

    def process_batch(draft: DraftVersion, batch_df: DataFrame) -> None:
        validated = materialize(batch_df)
        rejected = validated.dropna(subset="reason")
        tombstones = rejected.select(
            "document_number",
            "revision",
            explode(lit(list(DOUBLE_ENTRY))).alias("line_item"),
        )
        lines = expand_double_entry(validated, "revision")
        BUILT_POSTINGS.upsert(draft, lines, removed=tombstones, sequence="revision")
        REJECTED_REVISIONS.upsert(draft, rejected)

    return build_store_writer(
        validate_documents(ledger.source_documents, ledger), store, process_batch
    )


def validate_lines(lines: DataFrame, ledger: Ledger) -> DataFrame:
    """Add a ``status`` column to posting lines: ``loaded``, or the first failed check."""
    status = first_failure(
        side=is_debit_or_credit(),
        amount=col("amount_local") >= 0,
        company=are_present("company_code"),
        account=are_present("gl_account"),
        period=ledger.calendar.has_period(),
        otherwise=LOADED,
    )
    return (
        lines.join(ledger.companies, "company_code_key", "left")
        .join(ledger.accounts, "gl_account_key", "left")
        .select(*lines.columns, status.alias("status"))
    )


def received_lines(snapshot: Snapshot) -> DataFrame:
    """Return the union of loaded and quarantined lines, each with its ``status``."""
    loaded = snapshot.read(ARRIVED_POSTINGS).withColumn("status", lit(LOADED))
    return union_all([loaded, snapshot.read(QUARANTINED_POSTINGS)])


def append_lines(ledger: Ledger, store: Store) -> DataStreamWriter:
    """Deduplicate incoming lines, append valid ones to the ledger and quarantine the rest.

    However late a duplicate arrives, it is checked only against the keys already seen in its
    document number range. The stored postings are never scanned.
    """

    def process_batch(draft: DraftVersion, batch_df: DataFrame) -> None:
        seen_keys = _RECEIVED_KEYS.read(draft, _RECEIVED_KEYS.ranges_of(batch_df))
        new_lines = materialize(
            batch_df.dropDuplicates(LINE_KEY).join(seen_keys, LINE_KEY, "left_anti")
        )
        is_loaded = col("status") == LOADED
        draft.append_table(ARRIVED_POSTINGS, new_lines.filter(is_loaded))
        draft.append_table(QUARANTINED_POSTINGS, new_lines.filter(~is_loaded))
        _RECEIVED_KEYS.append(draft, new_lines)

    return build_store_writer(
        validate_lines(ledger.postings, ledger), store, process_batch
    )
