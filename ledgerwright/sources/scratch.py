"""Working space that outlives any executor: the shared folder named in ``spark.checkpoint.dir``."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pmod, spark_partition_id

from ledgerwright.session import shuffle_partitions, with_settings
from ledgerwright.sources.files import TemporaryFolder

logger = logging.getLogger(__name__)

# Delete shuffle files as soon as a write finishes instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerwright-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new path under the checkpoint directory."""
    if output_dir:
        return output_dir
    default_dir = f"{shared_folder(spark)}/output-{uuid.uuid4().hex}"
    logger.info("No output folder given; writing to %s", default_dir)
    return default_dir


def scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a shared directory, deleted on scope exit or, if unscoped, on application exit."""
    folder = TemporaryFolder(spark, shared_folder(spark))
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


def materialize(df: DataFrame, bucket_by: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet in a scratch directory and read it back.

    This truncates the lineage, freezes partition-dependent values and enables column pruning in
    downstream steps. Unlike a cache, it survives executor loss. With ``bucket_by``, a later join
    on that column does not need to shuffle these rows.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark)
    writer = df.write.format("parquet").mode("append").option("compression", "zstd")
    with with_settings(spark, _SHUFFLE_CLEANUP_CONF):
        if bucket_by is None:
            writer.save(str(folder))
            materialized_df = spark.read.schema(df.schema).parquet(str(folder))
        else:
            # Bucketing requires a catalog entry, but only until the table has been resolved.
            table_name = f"scratch_{uuid.uuid4().hex}"
            buckets = shuffle_partitions(spark)
            writer.bucketBy(buckets, bucket_by).saveAsTable(
                table_name, path=str(folder)
            )
            materialized_df = spark.table(table_name)
            spark.sql(f"DROP TABLE {table_name}")
    _folders[materialized_df] = folder
    return materialized_df


def partition_bucket_value(spark: SparkSession) -> Column:
    """Return a ``bucket_by`` value that maps each shuffle partition to its own bucket.

    Values increase with the partition ID. Using the IDs directly would cause hash collisions in
    some buckets and leave others empty.
    """
    values = _one_value_per_bucket(spark, shuffle_partitions(spark))
    return expr(f"array({values})")[spark_partition_id()]


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from ``materialize``. They must not be read again."""
    for df in materialized_dfs:
        _folders[df].remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all scratch data created in the block on exit. Required for long-running jobs."""
    tracked_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


@lru_cache(maxsize=16)
def _one_value_per_bucket(spark: SparkSession, buckets: int) -> str:
    # With 64 candidates per bucket, the probability that a given bucket is empty is about e**-64.
    candidates = spark.range(64 * buckets, numPartitions=1)
    min_per_bucket = candidates.groupBy(pmod(F.hash("id"), buckets)).min("id").collect()
    return ", ".join(
        f"{value}L" for value in sorted(value for _, value in min_per_bucket)
    )
