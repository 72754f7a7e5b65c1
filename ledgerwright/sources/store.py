"""Versioned Parquet storage with atomic multi-table commits.

Spark writes every load to a new folder, ``<table>/load=<id>``. A JSON manifest in ``_versions``
lists each table's folders, or individual files where only part of a folder is still active. Readers
use the latest manifest. A job that fails before committing publishes nothing, so readers still see
the last committed snapshot and a restart needs no cleanup. Files are never overwritten or deleted.
The store assumes a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgerwright.operators.cleaning import conform_to_schema, union_all
from ledgerwright.sources.files import Location
from ledgerwright.sources.scratch import output_folder
from ledgerwright.tables import Table

# The folder name that Spark gives to a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DATA_SUFFIX = ".parquet"


@dataclass
class Snapshot:
    """A view of the tables at one committed version. Version 0 is an empty store."""

    spark: SparkSession
    root: str
    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    _opened: dict[tuple[str, ...], DataFrame] = field(
        default_factory=dict, init=False, repr=False
    )

    def has(self, table: Table) -> bool:
        return table.name in self.folders

    def read(self, table: Table) -> DataFrame:
        """Read a table, returning an empty DataFrame if it has not been written."""
        return self._read(table, self.folders.get(table.name, []))

    def read_partitions(
        self, table: Table, values: Collection[int | None]
    ) -> DataFrame:
        """Read the given partitions, pruning the others before any files are listed."""
        partitions = _partition_names(table, values)
        entries = self.folders.get(table.name, [])
        return self._read(
            table, [entry for entry in entries if _entry_partition(entry) in partitions]
        )

    def read_files(self, table: Table, files: Collection[str]) -> DataFrame:
        """Read specific files of a table, given their paths from ``input_file_name``."""
        return self._read(table, sorted(map(_table_relative_path, files)))

    def read_other_files(self, table: Table, files: Collection[str]) -> DataFrame:
        """Read all of a table's files except ``files``."""
        return self._read(table, self._without(table, files))

    def loads_per_partition(self, table: Table) -> Counter[int | None]:
        folders = set(map(_entry_folder, self.folders.get(table.name, [])))
        values = (folder.rpartition("=")[2] for folder in sorted(folders))
        return Counter(
            None if value == _NULL_PARTITION else int(value) for value in values
        )

    def stream(self, table: Table, **options: Any) -> DataFrame:
        """Read a table as a file stream. Checkpoints stay valid for versions that add files."""
        base_path = f"{self.root}/{table.name}"
        return union_all(
            self.spark.readStream.schema(table.schema)
            .options(basePath=base_path, **options)
            .parquet(f"{base_path}/{{{','.join(group or ['none'])}}}")
            .select(*table.columns)
            for group in _group_by_layout(self.folders.get(table.name, []))
        )

    def _without(self, table: Table, files: Collection[str]) -> list[str]:
        """Return manifest entries excluding ``files``, expanding affected folders into files."""
        excluded_files = set(map(_table_relative_path, files))
        affected_folders = set(map(_entry_folder, excluded_files))
        entries = []
        for entry in self.folders.get(table.name, []):
            if entry in affected_folders:
                names = Location(
                    self.spark, f"{self.root}/{table.name}/{entry}"
                ).names()
                entries += [
                    f"{entry}/{name}" for name in names if name.endswith(_DATA_SUFFIX)
                ]
            else:
                entries.append(entry)
        return [entry for entry in entries if entry not in excluded_files]

    def _read(self, table: Table, entries: list[str]) -> DataFrame:
        # Loads are immutable, so reuse the DataFrame to avoid listing their files again.
        cache_key = (table.name, table.schema, *entries)
        if cache_key not in self._opened:
            layout_groups = [group for group in _group_by_layout(entries) if group]
            scans = [self._scan(table, group) for group in layout_groups or [[]]]
            self._opened[cache_key] = union_all(scans)
        return self._opened[cache_key]

    def _scan(self, table: Table, entries: list[str]) -> DataFrame:
        base_path = f"{self.root}/{table.name}"
        reader = self.spark.read.schema(table.schema)
        if entries:
            reader = reader.option("basePath", base_path)
        return reader.parquet(*[f"{base_path}/{entry}" for entry in entries]).select(
            *table.columns
        )


class DraftVersion(Snapshot):
    """An uncommitted version, visible only to its writer.

    Each write method returns the newly written rows, read back from storage.
    """

    def append_table(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to a table, matching columns by name."""
        return self._put(
            table, self._write(table, df), kept=self.folders.get(table.name, [])
        )

    def replace_table(
        self, table: Table, df: DataFrame, is_sorted: bool = False
    ) -> DataFrame:
        """Overwrite a table. ``is_sorted`` skips the shuffle for rows sorted by partition."""
        return self._put(table, self._write(table, df, is_sorted), kept=[])

    def replace_partitions(
        self, table: Table, df: DataFrame, values: Collection[int | None]
    ) -> DataFrame:
        """Overwrite the given partitions, leaving the files of other partitions unchanged.

        A target partition with no rows in ``df`` becomes empty.
        """
        entries = self.folders.get(table.name, [])
        if not all(map(_entry_depth, entries)):
            raise ValueError(
                f"{table.name} has loads that are not divided; compact it first"
            )
        partitions = _partition_names(table, values)
        new_entries = self._write(table, df)
        if unexpected := sorted(
            {_entry_partition(entry) for entry in new_entries} - partitions
        ):
            raise ValueError(f"rows fall outside the replaced partitions: {unexpected}")
        retained_entries = [
            entry for entry in entries if _entry_partition(entry) not in partitions
        ]
        return self._put(table, new_entries, retained_entries)

    def replace_files(
        self, table: Table, df: DataFrame, files: Collection[str]
    ) -> DataFrame:
        """Replace the rows in ``files`` with ``df``, whose rows may belong to any partition."""
        retained_entries = self._without(table, files)
        return self._put(table, self._write(table, df), retained_entries)

    def _put(self, table: Table, new_entries: list[str], kept: list[str]) -> DataFrame:
        self.folders[table.name] = kept + new_entries
        return self._read(table, new_entries)

    def _write(self, table: Table, df: DataFrame, is_sorted: bool = False) -> list[str]:
        load_dir = _load_prefix(self.version) + uuid.uuid4().hex[:12]
        path = f"{self.root}/{table.name}/{load_dir}"
        df = conform_to_schema(df, table)
        if not table.partition_by:
            df.write.parquet(path)
            return [load_dir]
        if not is_sorted:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            df = df.hint("rebalance", table.partition_by)
        df.write.parquet(path, partitionBy=table.partition_by)
        names = Location(self.spark, path).names()
        return [
            f"{load_dir}/{name}"
            for name in names
            if name.startswith(f"{table.partition_by}=")
        ]


def _load_prefix(version: int) -> str:
    return f"load={version:06d}-"


def _table_relative_path(file: str) -> str:
    return file[file.rindex("/load=") + 1 :]


def _entry_folder(entry: str) -> str:
    return entry.rpartition("/")[0] if entry.endswith(_DATA_SUFFIX) else entry


def _entry_depth(entry: str) -> int:
    return _entry_folder(entry).count("/")


def _entry_partition(entry: str) -> str:
    return _entry_folder(entry).rpartition("/")[2]


def _partition_names(table: Table, values: Collection[int | None]) -> set[str]:
    return {
        f"{table.partition_by}={_NULL_PARTITION if value is None else value}"
        for value in values
    }


def _group_by_layout(entries: list[str]) -> list[list[str]]:
    """Separate unpartitioned and partitioned loads, which Spark cannot scan together."""
    return [
        [entry for entry in entries if _entry_depth(entry) == depth] for depth in (0, 1)
    ]


class Store:
    """A versioned table store. ``root`` defaults to a new path in the cluster's shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = output_folder(spark, root)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, defaulting to the latest."""
        if version is None:
            version = self._newest_version()
        manifest = (
            json.loads(self._version_file(version).read_text()) if version else {}
        )
        return Snapshot(self.spark, self.root, version, **manifest)

    @contextmanager
    def new_version(self) -> Iterator[DraftVersion]:
        """Yield a draft of the next version and commit it if the block exits without an error."""
        current = self.snapshot()
        draft = DraftVersion(
            self.spark, self.root, current.version + 1, current.folders, current.notes
        )
        yield draft
        manifest = {"folders": draft.folders, "notes": draft.notes}
        self._version_file(draft.version).publish_text(json.dumps(manifest, indent=1))

    def append_table(self, table: Table, df: DataFrame) -> int:
        """Append rows to a table in a single commit and return the number appended."""
        with self.new_version() as draft:
            return draft.append_table(table, df).count()

    def replace_table(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table in a single commit and return the stored rows."""
        with self.new_version() as draft:
            return draft.replace_table(table, df)

    def unused_loads(self, table: Table, versions_kept: int = 2) -> list[str]:
        """List a table's load folders that no retained version references, for the caller to expire.

        Folders of the next version are excluded because its write may still be in progress.
        """
        latest_version = self._newest_version()
        referenced = {
            entry.partition("/")[0]
            for version in range(latest_version, 0, -1)[: max(1, versions_kept)]
            for entry in self.snapshot(version).folders.get(table.name, [])
        }
        base_path = f"{self.root}/{table.name}"
        return [
            f"{base_path}/{load_dir}"
            for load_dir in Location(self.spark, base_path).names()
            if load_dir not in referenced
            and not load_dir.startswith(_load_prefix(latest_version + 1))
        ]

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, relying on contiguous version numbers.

        This avoids listing the thousands of manifests that a streaming job can create.
        """

        def is_missing(version: int) -> bool:
            return not self._version_file(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _version_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/_versions/{version:06d}.json")
