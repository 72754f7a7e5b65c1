"""Incremental updates to a stored ledger. Only the affected files are rewritten."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, input_file_name, lit

from ledgerwright.distributed.hot_keys import deduplicate_and_sort
from ledgerwright.distributed.joins import join_back
from ledgerwright.functions.lines import line_count
from ledgerwright.functions.money import sum_amount
from ledgerwright.ledger import CALENDAR_METADATA_KEY, Ledger
from ledgerwright.operators import master_data
from ledgerwright.operators.cleaning import union_all
from ledgerwright.session import run_concurrently, with_settings
from ledgerwright.sources.scratch import materialize
from ledgerwright.sources.store import DraftVersion, Store
from ledgerwright.tables import COST_CENTERS, LINE_KEY, POSTINGS, Table
from ledgerwright.warehouse.verification import require_none, require_unique_members

# The postings table, with an extra column that is populated for upserted lines.
_MERGED_LINES = Table(
    POSTINGS.name, {**POSTINGS.types, "origin": "string"}, POSTINGS.partition_by
)
# Each task writes one large period or a few small ones, so it can keep a writer open per period
# instead of buffering and sorting its rows. Beyond this limit, Spark falls back to sorting.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def bootstrap_store(
    store: Store, source: Ledger, tables: Collection[Table], distinct: bool = False
) -> None:
    """Initialize a store by copying any missing ``tables`` from ``source``, preserving their keys.

    If ``distinct`` is set, posting lines are deduplicated.
    """
    snapshot = store.snapshot()
    missing = [
        table for table in tables if source.has(table) and not snapshot.has(table)
    ]
    if not missing:
        return

    def copy_table(table: Table) -> None:
        if table is POSTINGS and distinct:
            _write_deduplicated(draft, source.postings)
        else:
            draft.replace_table(table, source.read(table))

    with store.new_version() as draft:
        draft.notes.setdefault(CALENDAR_METADATA_KEY, asdict(source.calendar))
        run_concurrently(store.spark, [partial(copy_table, table) for table in missing])


def upsert_documents(draft: DraftVersion, lines: DataFrame) -> DataFrame:
    """Upsert whole documents, replacing all their existing lines with those in ``lines``.

    Only files that contain replaced lines are rewritten, so new documents are simply appended.
    Reads back and returns all stored lines with their ``origin``: replaced, inserted or kept.
    """
    min_number, max_number = lines.agg(
        F.min("document_number"), F.max("document_number")
    ).first()
    matched = materialize(
        draft.read(POSTINGS)
        .filter(col("document_number").between(min_number, max_number))
        .select("document_number", input_file_name().alias("file"))
        .distinct()
        .join(lines, "document_number", "left_semi")
    )
    # Safe to collect: at most one value per table file, and Spark already listed them for the scan.
    files = [file for (file,) in matched.select("file").distinct().collect()]
    retained = draft.read_files(POSTINGS, files).join(
        matched, "document_number", "left_anti"
    )
    replaced = (
        matched.select("document_number")
        .distinct()
        .withColumn("origin", lit("replaced"))
    )
    upserts = join_back(lines, replaced, ["document_number"], "left").fillna(
        {"origin": "inserted"}
    )

    # Read without ``origin``, since any value in these files comes from a previous upsert.
    untouched = draft.read_other_files(POSTINGS, files)
    with with_settings(draft.spark, _UNSORTED_WRITE_CONF):
        written = draft.replace_files(
            _MERGED_LINES, union_all([retained, upserts]), files
        )
    return union_all([untouched, written]).fillna({"origin": "kept"})


def replace_periods(
    draft: DraftVersion, lines: DataFrame, periods: Collection[int]
) -> None:
    """Overwrite the given period partitions from ``lines``, clearing periods that have no rows."""
    period_lines = lines.filter(col("fiscal_period_key").isin(*periods))
    draft.replace_partitions(POSTINGS, period_lines, periods)


def _write_deduplicated(draft: DraftVersion, postings: DataFrame) -> DataFrame:
    """Deduplicate and write ``postings``, sorted by document within each period."""
    lines = deduplicate_and_sort(postings, LINE_KEY, [POSTINGS.partition_by])
    return draft.replace_table(POSTINGS, lines, is_sorted=True)


def compact(draft: DraftVersion, postings: DataFrame) -> DataFrame:
    """Write the deduplicated ledger, verify it, and report the duplicates removed per period."""
    written = _write_deduplicated(draft, postings)
    line_counts = postings.groupBy(*LINE_KEY, "fiscal_period_key", "amount_local").agg(
        line_count().alias("copies")
    )
    copies = col("copies")
    report = materialize(
        line_counts.unionByName(
            written.select("fiscal_period_key"), allowMissingColumns=True
        )
        .groupBy("fiscal_period_key")
        .agg(
            F.sum(copies).alias("rows_before"),
            count_if(copies.isNull()).alias("rows_after"),
            count_if(copies > 1).alias("repeated_lines"),
            sum_amount(col("amount_local") * (copies - 1), where=copies > 1).alias(
                "removed_amount"
            ),
            count(copies).alias("rows_due"),
        )
    )
    require_none(
        report.filter(col("rows_after") != col("rows_due")),
        "lines were lost or doubled",
    )
    return report.drop("rows_due")


def merge_cost_centers(draft: DraftVersion, changes: DataFrame) -> DataFrame:
    """Merge changes into the stored cost centers and return every member with its ``outcome``."""
    merged = materialize(
        master_data.merge_cost_center_changes(draft.read(COST_CENTERS), changes)
    )
    draft.replace_table(COST_CENTERS, merged)
    require_unique_members(draft, COST_CENTERS)
    return merged
