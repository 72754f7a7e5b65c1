"""Load a balanced ledger from source documents, journal messages, extracts and existing lines."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, greatest, lit, when

from ledgerwright.distributed.hot_keys import apply_per_key
from ledgerwright.distributed.joins import first_per_key, join_back, split_by_keys
from ledgerwright.functions.lines import line_count
from ledgerwright.functions.money import zero_if_null, sum_amount
from ledgerwright.ledger import CALENDAR_METADATA_KEY, Ledger
from ledgerwright.operators.checks import double_entry_violation, ledger_balance_check
from ledgerwright.operators.cleaning import conform_to_schema, union_all
from ledgerwright.operators.postings import expand_double_entry
from ledgerwright.session import run_concurrently
from ledgerwright.sources import extracts, messages
from ledgerwright.sources.scratch import materialize, scratch_scope
from ledgerwright.sources.store import DraftVersion, Snapshot, Store
from ledgerwright.tables import (
    JOURNAL_MESSAGES,
    LINE_KEY,
    LOADED,
    MASTER_DATA,
    POSTING_EXTRACTS,
    POSTINGS,
    Table,
)
from ledgerwright.warehouse.loading import validate_and_quarantine
from ledgerwright.warehouse.verification import require_none, require_same

# In order of precedence.
FEEDS = ["source", "message", "extract", "ledger"]

# The postings table, with an extra column recording each line's source feed.
LOADED_LINES = Table(
    POSTINGS.name, {**POSTINGS.types, "feed": "string"}, POSTINGS.partition_by
)
EXCLUDED_LINES = LOADED_LINES.extended("lines_set_aside", outcome="string")


def load_all_feeds(source: Ledger, store: Store) -> Snapshot:
    """Overwrite the ledger in ``store`` with the highest-precedence valid version of each document.

    A feed's version of a document is ``faulty`` if it violates double entry. Among valid versions,
    the first by precedence is loaded in full and the rest are ``superseded``. Faulty and superseded
    versions are stored separately, and unreadable records go to their feed's quarantine table. All
    tables, including master data, are published atomically once the per-feed counts and the balance
    are verified. The load is idempotent.
    """
    spark = source.spark
    is_loaded = col("outcome") == LOADED
    with scratch_scope(), store.new_version() as draft:
        readers = (
            _source_lines,
            _message_lines,
            _extract_lines,
            _existing_ledger_lines,
        )
        feed_dfs = run_concurrently(
            spark, [partial(read, source, draft) for read in readers]
        )
        suspect_lines, clean_lines, expected_counts = _split_suspect_lines(
            union_all(
                conform_to_schema(df.withColumn("feed", lit(feed)), LOADED_LINES)
                for feed, df in zip(FEEDS, feed_dfs)
            )
        )
        excluded = materialize(
            apply_per_key(suspect_lines, "document_number", _find_excluded_versions)
        )
        classified = materialize(
            join_back(suspect_lines, excluded, ["feed", "document_number"], "left")
        )
        classified = classified.fillna({"outcome": LOADED})
        writes = [
            (LOADED_LINES, union_all([clean_lines, classified.filter(is_loaded)])),
            (EXCLUDED_LINES, classified.filter(~is_loaded)),
            *[(dimension, source.read(dimension)) for dimension in MASTER_DATA],
        ]
        run_concurrently(
            spark, [partial(draft.replace_table, *write) for write in writes]
        )
        draft.notes[CALENDAR_METADATA_KEY] = asdict(source.calendar)
        _verify_load(draft, expected_counts)
    return draft


def line_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return every line stored by the latest load, with its ``feed`` and ``outcome``."""
    loaded = snapshot.read(LOADED_LINES).withColumn("outcome", lit(LOADED))
    return loaded.unionByName(snapshot.read(EXCLUDED_LINES))


def _verify_load(draft: DraftVersion, expected_counts: dict[str, int]) -> None:
    """Verify per-feed line counts and the ledger balance in a single scan of the stored lines."""
    totals = materialize(
        line_outcomes(draft)
        .groupBy("feed", "outcome", "debit_credit")
        .agg(line_count().alias("lines"), sum_amount().alias("amount_local"))
    )
    expected = draft.spark.range(1).select(
        *[lit(expected_counts[feed]).alias(feed) for feed in FEEDS]
    )
    require_same(
        expected, totals.agg(*_lines_per_feed()), "a feed's lines were lost or doubled"
    )
    loaded = Ledger(draft.spark).with_postings(totals.filter(col("outcome") == LOADED))
    balance = ledger_balance_check(loaded)
    require_none(balance.filter(~col("balanced")), "the loaded lines must balance")


def _split_suspect_lines(
    lines: DataFrame,
) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Return the lines that need further validation, the clean lines, and per-feed line counts.

    A narrow projection identifies documents that are valid, have no duplicate lines and come from
    a single feed. These are loaded as is, so their full rows are shuffled only for the write. The
    remaining lines are materialized. Exact duplicates in the ledger feed are dropped and excluded
    from the counts.
    """
    # Observe both metrics after the final shuffle, where task retries are not double-counted.
    feed_metrics = Observation()
    duplicate_metrics = Observation()
    suspect_documents = materialize(
        apply_per_key(lines, "document_number", _summarize_documents)
        .observe(
            feed_metrics, *[zero_if_null(F.sum(feed)).alias(feed) for feed in FEEDS]
        )
        .filter(~col("is_plain"))
        .select("document_number")
    )
    suspect_lines, clean_lines = split_by_keys(
        lines, suspect_documents, ["document_number"]
    )
    is_ledger_feed = col("feed") == "ledger"
    deduplicated = materialize(
        suspect_lines.filter(is_ledger_feed)
        .groupBy(*lines.columns)
        .agg(line_count().alias("lines"))
        .observe(
            duplicate_metrics, zero_if_null(F.sum(col("lines") - 1)).alias("copies")
        )
        .drop("lines")
        .unionByName(suspect_lines.filter(~is_ledger_feed))
    )
    counts = feed_metrics.get
    return (
        deduplicated,
        clean_lines,
        counts | {"ledger": counts["ledger"] - duplicate_metrics.get["copies"]},
    )


def _summarize_documents(lines: DataFrame) -> DataFrame:
    """Return per-feed line counts for each document, with ``is_plain`` marking clean documents."""
    grouped = lines.groupBy("feed", *LINE_KEY, "debit_credit", "amount_local")
    is_clean = (
        double_entry_violation().isNull()
        & (F.sum("lines") == line_count())
        & (F.sum("lines") == greatest(*map(_feed_line_count, FEEDS)))
    )
    return (
        grouped.agg(line_count().alias("lines"))
        .groupBy("document_number")
        .agg(is_clean.alias("is_plain"), *_lines_per_feed())
    )


def _feed_line_count(feed: str) -> Column:
    """Return an aggregate expression that sums ``lines`` for one feed."""
    return zero_if_null(F.sum(when(col("feed") == feed, col("lines"))))


def _lines_per_feed() -> list[Column]:
    return [_feed_line_count(feed).alias(feed) for feed in FEEDS]


def _feed_precedence() -> Column:
    return array_position(lit(FEEDS), col("feed"))


def _find_excluded_versions(lines: DataFrame) -> DataFrame:
    """Return the document versions excluded from the load, with their ``outcome``."""
    is_valid = col("fault").isNull()
    precedence = _feed_precedence()
    # Each window partition has at most one row per feed.
    best_precedence = F.min(when(is_valid, precedence)).over(
        Window.partitionBy("document_number")
    )
    outcome = when(~is_valid, "faulty").when(precedence > best_precedence, "superseded")
    return (
        lines.groupBy("feed", "document_number")
        .agg(double_entry_violation().alias("fault"))
        .select("feed", "document_number", outcome.alias("outcome"))
        .dropna(subset="outcome")
    )


def _source_lines(source: Ledger, draft: DraftVersion) -> DataFrame:
    return expand_double_entry(validate_and_quarantine(source, draft))


def _message_lines(source: Ledger, draft: DraftVersion) -> DataFrame:
    """Return the lines of the latest accepted message for each document."""
    validated = messages.validate_messages(source.read(JOURNAL_MESSAGES), source)
    accepted = _quarantine_rejected(validated, draft, messages.REFUSED_MESSAGES)
    latest = accepted.groupBy("document_number").agg(
        F.max("message_id").alias("message_id")
    )
    return materialize(
        accepted.join(latest, latest.columns, "left_semi")
        .join(
            source.cost_centers.select("cost_center", "cost_center_key"),
            "cost_center",
            "left",
        )
        .withColumn("fiscal_period_key", source.calendar.period_of("posting_date"))
        .withColumnsRenamed(
            {"header_text": "document_header_text", "sent_at": "entered_at"}
        )
    )


def _extract_lines(source: Ledger, draft: DraftVersion) -> DataFrame:
    """Return the latest version of each extract line; a document may span multiple files."""
    parsed = extracts.parse_extract_lines(
        extracts.split_extracts(source.read(POSTING_EXTRACTS))
    )
    accepted = _quarantine_rejected(parsed, draft, extracts.REJECTED_EXTRACT_LINES)
    latest = first_per_key(accepted, LINE_KEY, desc("file_id"), desc("line_no"))
    return materialize(conform_to_schema(latest, POSTINGS))


def _existing_ledger_lines(source: Ledger, draft: DraftVersion) -> DataFrame:
    return source.postings


def _quarantine_rejected(
    validated: DataFrame, draft: DraftVersion, quarantine: Table
) -> DataFrame:
    validated = materialize(validated)
    is_accepted = col("status") == LOADED
    draft.replace_table(quarantine, validated.filter(~is_accepted))
    return validated.filter(is_accepted)
