import math
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, input_file_name

from ledgerwright.sources.scratch import materialize, scratch_scope, shared_folder
from ledgerwright.tables import Table
from tests.support.comparison import rows

READINGS = Table(
    "readings", {"period": "bigint", "value": "double", "note": "string"}, "period"
)
NOTES = Table("notes", {"note": "string"})


@pytest.fixture
def readings(spark):
    return lambda *data: spark.createDataFrame(list(data), "period long, value double")


def find_files_with_value(snapshot, value):
    files_df = (
        snapshot.read(READINGS).filter(col("value") == value).select(input_file_name())
    )
    return [file for (file,) in files_df.collect()]


def test_append_resolves_columns_by_name_and_nulls_nan_and_missing_columns(
    spark, store, readings
):
    assert store.append_table(READINGS, readings((1, 1.5))) == 1
    reordered_df = spark.createDataFrame(
        [(math.nan, "x", 2), (2.5, "y", None)], "VALUE double, extra string, Period int"
    )
    assert store.append_table(READINGS, reordered_df) == 2
    assert rows(store.snapshot().read(READINGS)) == [
        (None, 2.5, None),
        (1, 1.5, None),
        (2, None, None),
    ]


def test_empty_overwrite_clears_table_and_keeps_earlier_versions_readable(
    store, readings
):
    store.replace_table(READINGS, readings((1, 1.5)))
    store.replace_table(READINGS, readings())
    assert rows(store.snapshot().read(READINGS)) == []
    assert rows(store.snapshot(1).read(READINGS)) == [(1, 1.5, None)]


def test_snapshot_defaults_to_latest_version(store):
    for version in range(1, 20):
        with store.new_version() as txn:
            txn.notes["written"] = version
        assert (store.snapshot().version, store.snapshot().notes) == (
            version,
            {"written": version},
        )


def test_replace_partitions_does_not_rewrite_other_partitions(store, readings):
    store.replace_table(READINGS, readings((1, 1.0), (11, 11.0), (2, 2.0), (None, 0.0)))
    untouched_files = [
        path
        for path in store.snapshot().read(READINGS).inputFiles()
        if "period=11" in path
    ]
    with store.new_version() as txn:
        txn.replace_partitions(READINGS, readings((1, 9.0)), [1, 2, None])
    stored_df = store.snapshot().read(READINGS)
    assert rows(stored_df, "period", "value") == [(1, 9.0), (11, 11.0)]
    assert untouched_files and set(untouched_files) < set(stored_df.inputFiles())


@pytest.mark.parametrize("layout", [READINGS, replace(READINGS, partition_by=None)])
def test_replace_files_preserves_other_files(store, readings, configure, layout):
    configure({"spark.sql.files.maxRecordsPerFile": "1"})
    store.replace_table(layout, readings((1, 1.0), (1, 2.0), (1, 3.0), (None, 4.0)))
    for value in (1.0, 2.0):
        with store.new_version() as txn:
            files = find_files_with_value(txn, value)
            assert rows(txn.read_files(READINGS, files)) == [(1, value, None)]
            txn.replace_files(READINGS, readings((2, -value)), files)
    stored_df = store.snapshot().read(READINGS)
    assert rows(stored_df, "period", "value") == [
        (None, 4.0),
        (1, 3.0),
        (2, -2.0),
        (2, -1.0),
    ]
    assert store.snapshot(1).read(READINGS).count() == 4
    assert store.unused_loads(READINGS, versions_kept=1) == []


def test_partition_can_be_streamed_and_replaced_after_file_removal(
    store, readings, configure
):
    configure({"spark.sql.files.maxRecordsPerFile": "1"})
    store.replace_table(READINGS, readings((1, 1.0), (1, 2.0), (1, 3.0), (2, 4.0)))
    with store.new_version() as txn:
        txn.replace_files(READINGS, readings(), find_files_with_value(txn, 1.0))
    snapshot, streamed = store.snapshot(), []
    assert rows(snapshot.read_partitions(READINGS, [1]), "value") == [(2.0,), (3.0,)]
    assert snapshot.loads_per_partition(READINGS) == {1: 1, 2: 1}

    writer = snapshot.stream(READINGS).writeStream.trigger(availableNow=True)
    writer.foreachBatch(
        lambda batch, _: streamed.extend(rows(batch))
    ).start().awaitTermination()
    assert streamed == [(1, 2.0, None), (1, 3.0, None), (2, 4.0, None)]

    with store.new_version() as txn:
        txn.replace_partitions(READINGS, readings((1, 9.0)), [1])
    assert rows(store.snapshot().read(READINGS), "value") == [(4.0,), (9.0,)]


def test_replace_partitions_rejects_rows_outside_target_partitions(store, readings):
    with pytest.raises(ValueError, match="period=3"), store.new_version() as txn:
        txn.replace_partitions(READINGS, readings((3, 1.0)), [1])


def test_unpartitioned_loads_can_be_read_but_not_replaced_by_partition(store, readings):
    store.append_table(READINGS, readings((1, 1.0)))
    store.append_table(replace(READINGS, partition_by=None), readings((1, 2.0)))
    assert rows(store.snapshot().read(READINGS), "period", "value") == [
        (1, 1.0),
        (1, 2.0),
    ]
    with pytest.raises(ValueError, match="compact"), store.new_version() as txn:
        txn.replace_partitions(READINGS, readings(), [1])


def test_only_unreferenced_loads_are_eligible_for_expiry(store, readings):
    store.replace_table(READINGS, readings((1, 1.0)))
    store.replace_table(READINGS, readings((1, 2.0)))
    with store.new_version() as txn:
        txn.append_table(READINGS, readings((1, 3.0)))
        assert store.unused_loads(READINGS) == []
    [unused_load] = store.unused_loads(READINGS)
    assert all(
        unused_load in path for path in store.snapshot(1).read(READINGS).inputFiles()
    )


def test_failed_transaction_commits_no_tables(spark, store, readings):
    store.replace_table(READINGS, readings((1, 1.5)))
    with pytest.raises(KeyboardInterrupt), store.new_version() as txn:
        txn.replace_table(READINGS, readings((2, 2.5)))
        txn.replace_table(NOTES, spark.createDataFrame([("new",)], "note string"))
        assert rows(txn.read(READINGS), "period") == [(2,)]
        raise KeyboardInterrupt
    assert rows(store.snapshot().read(READINGS), "period") == [(1,)]
    assert not store.snapshot().has(NOTES)


def test_concurrent_write_conflict_fails_instead_of_losing_rows(store, readings):
    with pytest.raises(FileExistsError), store.new_version() as stale_txn:
        stale_txn.append_table(READINGS, readings((1, 1.0)))
        store.append_table(READINGS, readings((2, 2.0)))
    assert rows(store.snapshot().read(READINGS), "period") == [(2,)]


def test_materialize_writes_to_configured_directory(spark):
    scratch_uri = Path(shared_folder(spark).removeprefix("file:")).as_uri()
    assert all(
        path.startswith(scratch_uri)
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_releases_only_its_own_intermediate_results(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_files = materialize(outer_df).inputFiles()
    assert inner_files and not any(
        Path(path.removeprefix("file:")).exists() for path in inner_files
    )
    assert outer_df.count() == 3


def test_cluster_never_falls_back_to_local_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
