"""Plain Parquet inputs, read with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgerwright.sources.files import Location
from ledgerwright.tables import Table


@dataclass(frozen=True)
class ParquetFolder:
    """A directory in which each table is a file or subdirectory named ``<table>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        return Location(self.spark, self.path(table)).exists()

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def stream(self, table: Table, **options: Any) -> DataFrame:
        """Read a table's existing and newly arriving files as a stream."""
        # Spark can only stream a single file through a glob pattern, which also matches directories.
        pattern = f"{self.root}/{{{table.name}.parquet}}"
        return (
            self.spark.readStream.schema(table.schema)
            .options(**options)
            .parquet(pattern)
        )
