"""Full refresh of all seven warehouse tables from master data and source documents."""

from __future__ import annotations

import logging
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from ledgerwright.functions.lines import line_count
from ledgerwright.functions.money import TOTAL_TYPE
from ledgerwright.ledger import CALENDAR_METADATA_KEY, Ledger
from ledgerwright.operators import checks, postings
from ledgerwright.operators.dimensions import build_dimension
from ledgerwright.session import run_concurrently
from ledgerwright.sources.scratch import materialize, scratch_scope
from ledgerwright.sources.store import DraftVersion, Store
from ledgerwright.tables import (
    FISCAL_PERIODS,
    MASTER_DATA,
    POSTINGS,
    REJECTED_DOCUMENTS,
    SOURCE_DOCUMENTS,
    Dimension,
    Table,
)
from ledgerwright.warehouse.verification import require, require_unique_members

logger = logging.getLogger(__name__)

# Audit metrics for the tables written by the latest refresh, published together with them.
REFRESH_REPORT = Table(
    "refresh_report",
    {
        "table_name": "string",
        "row_count": "bigint",
        "debit_total": TOTAL_TYPE,
        "credit_total": TOTAL_TYPE,
        "balanced": "boolean",
    },
)


def refresh_warehouse(
    source: Ledger, store: Store, max_rejected: int | None = None
) -> Ledger:
    """Rebuild the warehouse in ``store`` and return the published version.

    A new member can change a dimension's surrogate keys, so postings and dimensions must stay in
    sync. They are written, read back for verification, and then published atomically. A broken feed
    still passes the balance check, so use ``max_rejected`` to stop it from overwriting good data.
    """
    with scratch_scope(), store.new_version() as draft:
        expected_counts = write_dimensions(source, draft)
        draft.notes[CALENDAR_METADATA_KEY] = asdict(source.calendar)
        warehouse = Ledger(source.spark, draft, source.calendar)
        rekeyed_source = warehouse.with_table(SOURCE_DOCUMENTS, source.source_documents)

        validated, counts = _validate_and_count(rekeyed_source)
        n_rejected = counts["rejected"]
        require(
            max_rejected is None or n_rejected <= max_rejected,
            f"{n_rejected} documents were rejected",
        )
        writes = [
            (FISCAL_PERIODS, source.calendar.periods(source.spark)),
            (REJECTED_DOCUMENTS, postings.rejected_documents(validated)),
            (POSTINGS, postings.expand_double_entry(validated)),
        ]
        run_concurrently(
            source.spark, [partial(draft.replace_table, *write) for write in writes]
        )

        expected_counts[FISCAL_PERIODS.name] = source.calendar.last_period
        expected_counts[POSTINGS.name] = (counts["documents"] - n_rejected) * len(
            postings.DOUBLE_ENTRY
        )
        _verify_load_report(
            draft.replace_table(REFRESH_REPORT, _load_report(warehouse)),
            expected_counts,
        )
    return warehouse


def write_dimensions(source: Ledger, draft: DraftVersion) -> dict[str, int]:
    """Rebuild the five master-data dimensions with new surrogate keys and return row counts."""

    def write_dimension(dimension: Dimension) -> tuple[str, int]:
        metrics = Observation()
        members = build_dimension(source.read(dimension), dimension)
        draft.replace_table(
            dimension, members.observe(metrics, line_count().alias("rows"))
        )
        return dimension.name, metrics.get["rows"]

    counts = run_concurrently(
        source.spark, [partial(write_dimension, dimension) for dimension in MASTER_DATA]
    )
    require_unique_members(draft, *MASTER_DATA)
    return dict(counts)


def validate_and_quarantine(source: Ledger, draft: DraftVersion) -> DataFrame:
    """Validate the source documents once and quarantine the rejected ones with their reasons."""
    validated, _ = _validate_and_count(source)
    draft.replace_table(REJECTED_DOCUMENTS, postings.rejected_documents(validated))
    return validated


def _validate_and_count(source: Ledger) -> tuple[DataFrame, dict[str, int]]:
    """Return the validated documents along with the total and rejected counts.

    Only the fields needed for posting lines or rejection records are materialized.
    """
    validated = postings.validate_current_documents(source)
    metrics = Observation()
    is_rejected = col("reason").isNotNull()
    common_columns = [
        "document_id",
        "revision",
        *[c for c in validated.columns if c in POSTINGS.columns],
    ]
    projected = validated.select(
        *common_columns,
        *[struct(f"{side}.gl_account_key").alias(side) for side in ("debit", "credit")],
        *[
            when(is_rejected, col(name)).alias(name)
            for name in REJECTED_DOCUMENTS.columns
            if name not in common_columns
        ],
    )
    count_exprs = line_count().alias("documents"), count("reason").alias("rejected")
    return materialize(projected.observe(metrics, *count_exprs)), metrics.get


def _load_report(warehouse: Ledger) -> DataFrame:
    """Return each table's row count, plus the debit-credit balance of the postings table."""
    balance = checks.ledger_balance_check(warehouse).withColumn(
        "table_name", lit(POSTINGS.name)
    )
    counts = checks.table_stats(warehouse).select("table_name", "row_count")
    metrics = counts.unionByName(balance, allowMissingColumns=True)
    return metrics.groupBy("table_name").agg(
        *[F.max(name).alias(name) for name in metrics.drop("table_name").columns]
    )


def _verify_load_report(report: DataFrame, expected_counts: dict[str, int]) -> None:
    """Collect the seven-row report and verify the balance and the expected row counts."""
    for row in report.collect():
        logger.info("%s holds %d rows", row.table_name, row.row_count)
        require(
            row.balanced is not False,
            f"debits of {row.debit_total} differ from credits of {row.credit_total}",
        )
        require(
            row.row_count == expected_counts[row.table_name],
            f"{row.table_name} holds {row.row_count} rows instead of {expected_counts[row.table_name]}",
        )
