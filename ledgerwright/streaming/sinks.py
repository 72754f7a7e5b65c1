"""Sinks that write micro-batches to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from ledgerwright.distributed.joins import first_per_key
from ledgerwright.operators.cleaning import union_all
from ledgerwright.sources.scratch import scratch_scope
from ledgerwright.sources.store import DraftVersion, Snapshot, Store
from ledgerwright.tables import Table

DAYS_PER_RANGE = 30
# Dropping the last six digits groups a million consecutive document numbers into one range.
DOCUMENT_RANGE = "xxhash64(left(document_number, length(document_number) - 6))"

_LAST_BATCH_KEY = "last_stream_batch"
_LOADS_BEFORE_COMPACTION = 8


def build_store_writer(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[DraftVersion, DataFrame], None],
) -> DataStreamWriter:
    """Build an unstarted writer that commits one version of ``store`` per micro-batch.

    The batch ID is committed atomically with the tables. Spark replays the last batch if the job
    stopped before checkpointing it, and the stored ID makes that replay idempotent.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.snapshot().notes.get(_LAST_BATCH_KEY, -1):
            # A replayed batch must still run so that Spark updates its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(), store.new_version() as draft:
            process_batch(draft, batch_df)
            draft.notes[_LAST_BATCH_KEY] = batch_id

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    return writer.option("checkpointLocation", f"{store.root}/_checkpoint")


def day_range(column: str) -> str:
    """Return a SQL expression that buckets a date or timestamp by ``DAYS_PER_RANGE`` days."""
    return f"floor(unix_date(CAST({column} AS date)) / {DAYS_PER_RANGE})"


@dataclass(frozen=True)
class RangePartitionedTable:
    """A table partitioned by ``key_range``, a SQL expression over its columns.

    A batch reads, and occasionally compacts, only the affected ranges, so its cost does not grow
    with the table's history.
    """

    table: Table
    key_range: str

    @property
    def _stored(self) -> Table:
        return replace(
            self.table.extended(self.table.name, key_range="bigint"),
            partition_by="key_range",
        )

    def ranges_of(self, rows: DataFrame) -> set[int]:
        return {
            value for (value,) in rows.selectExpr(self.key_range).distinct().collect()
        }

    def append(
        self,
        draft: DraftVersion,
        rows: DataFrame,
        compact: Callable[[DataFrame], DataFrame] = lambda df: df.distinct(),
    ) -> set[int]:
        """Append rows and return their ranges. ``compact`` selects the rows compaction retains."""
        prior_counts = draft.loads_per_partition(self._stored)
        draft.append_table(
            self._stored, rows.withColumn("key_range", expr(self.key_range))
        )
        load_counts = draft.loads_per_partition(self._stored)
        if to_compact := [
            r for r in load_counts if load_counts[r] > _LOADS_BEFORE_COMPACTION
        ]:
            draft.replace_partitions(
                self._stored, compact(self.read(draft, to_compact)), to_compact
            )
        return set(load_counts - prior_counts)

    def read(
        self, snapshot: Snapshot, ranges: Collection[int] | None = None
    ) -> DataFrame:
        """Read the given ranges (all by default), including the ``key_range`` column."""
        if ranges is None:
            return snapshot.read(self._stored)
        return snapshot.read_partitions(self._stored, ranges)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table whose upsert cost scales with the change size, not the table size.

    Changes are appended with a ``sequence`` number and readers take the highest per range and key.
    Compacting a range drops superseded rows. A row that moves to another range must be explicitly
    deleted from its old one.
    """

    table: Table
    key: Sequence[str]
    key_range: str = "0"

    @property
    def _changes(self) -> RangePartitionedTable:
        changelog = self.table.extended(
            self.table.name, sequence="bigint", is_removed="boolean"
        )
        return RangePartitionedTable(changelog, self.key_range)

    def upsert(
        self,
        draft: DraftVersion,
        rows: DataFrame,
        removed: DataFrame | None = None,
        sequence: str | None = None,
    ) -> None:
        """Upsert ``rows`` and delete the keys that appear only in ``removed``.

        Changes are ordered by the ``sequence`` column if given, otherwise by store version.
        """
        changes = rows.withColumn("is_removed", lit(False))
        if removed is not None:
            changes = union_all([changes, removed.withColumn("is_removed", lit(True))])
        sequence_col = col(sequence) if sequence else lit(draft.version)
        self._changes.append(
            draft, changes.withColumn("sequence", sequence_col), self._latest
        )

    def read(
        self, snapshot: Snapshot, ranges: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current rows of the given ranges (all by default)."""
        latest = self._latest(self._changes.read(snapshot, ranges))
        return latest.filter(~col("is_removed")).select(*self.table.columns)

    def _latest(self, changes: DataFrame) -> DataFrame:
        return first_per_key(
            changes, [*self.key, "key_range"], desc("sequence"), "is_removed"
        )
