"""Streaming reads of a table's Parquet files in place."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgerwright.ledger import TableSource
from ledgerwright.sources.store import Store
from ledgerwright.tables import Table

BATCH_BYTES = 8 * 2**30

_FOLLOWED_FILES = Table(
    "followed_files", {"path": "string", "length": "bigint", "modified_at": "timestamp"}
)


def read_table_stream(
    source: TableSource, table: Table, store: Store, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a table in batches of whole files, up to ``batch_bytes`` but at least one file each.

    A job that resumes from ``store`` picks up newly added files. Processed rows cannot be
    retracted, so this raises ``ValueError`` if any file present at the previous start has been
    modified or deleted.
    """
    _require_append_only(source.read(table), store)
    # By default Spark would ignore a file that lands with a timestamp more than a week old.
    return source.stream(table, maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data in micro-batches, then stop the query."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _require_append_only(df: DataFrame, store: Store) -> None:
    listing = store.spark.read.format("binaryFile").load(
        list(map(unquote, df.inputFiles()))
    )
    files = listing.select("path", "length", "modificationTime").toDF(
        *_FOLLOWED_FILES.columns
    )
    with store.new_version() as draft:
        if draft.has(_FOLLOWED_FILES):
            if changed := draft.read(_FOLLOWED_FILES).subtract(files).first():
                raise ValueError(
                    f"{changed.path} has changed since it was streamed; use a new store"
                )
        draft.replace_table(_FOLLOWED_FILES, files)
