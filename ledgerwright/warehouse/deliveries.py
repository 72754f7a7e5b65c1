"""Batch ingestion of text extracts and journal messages from upstream systems."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgerwright.ledger import Ledger
from ledgerwright.operators.cleaning import union_all
from ledgerwright.sources import extracts, messages
from ledgerwright.sources.scratch import materialize, scratch_scope
from ledgerwright.sources.store import Snapshot, Store
from ledgerwright.tables import LOADED, POSTINGS

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractLoadResult:
    """The result of a load: the appended row count and every parsed line with its status."""

    appended: int
    lines: DataFrame


def append_posting_extracts(store: Store, folder: str) -> ExtractLoadResult:
    """Append valid lines from a folder's extract files to the ledger and quarantine the rest.

    Already loaded files are skipped and may stay in the folder. A redelivered file is loaded again.
    """
    load_history = extracts.LOADED_EXTRACTS
    is_loaded = col("status") == LOADED
    with store.new_version() as draft:
        raw_lines = extracts.read_extract_lines(store.spark, folder)
        new_lines = raw_lines.join(
            draft.read(load_history), load_history.columns, "left_anti"
        )
        parsed_lines = materialize(extracts.parse_extract_lines(new_lines))
        appended_count = draft.append_table(
            POSTINGS, parsed_lines.filter(is_loaded)
        ).count()
        draft.append_table(
            extracts.REJECTED_EXTRACT_LINES, parsed_lines.filter(~is_loaded)
        )
        draft.append_table(
            load_history, parsed_lines.select(*load_history.columns).distinct()
        )
    logger.info("Appended %d lines from %s", appended_count, folder)
    return ExtractLoadResult(appended_count, parsed_lines)


def ingest_journal_messages(
    store: Store, raw_messages: DataFrame, ledger: Ledger
) -> DataFrame:
    """Store the lines of valid messages and quarantine rejected messages with their payload.

    Messages processed by an earlier run are skipped. Returns all stored lines, plus one row with
    ``line_item`` 0 for each rejected message.
    """
    is_loaded = col("status") == LOADED
    with scratch_scope(), store.new_version() as draft:
        new_messages = raw_messages.join(
            _message_outcomes(draft), "message_id", "left_anti"
        )
        validated = materialize(messages.validate_messages(new_messages, ledger))
        draft.append_table(messages.JOURNAL_LINES, validated.filter(is_loaded))
        draft.append_table(messages.REFUSED_MESSAGES, validated.filter(~is_loaded))
    return _message_outcomes(draft)


def _message_outcomes(snapshot: Snapshot) -> DataFrame:
    rejected = snapshot.read(messages.REFUSED_MESSAGES).select(
        "message_id", lit(0).alias("line_item"), "status"
    )
    return union_all([snapshot.read(messages.JOURNAL_LINES), rejected])
