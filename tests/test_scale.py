"""Test that partition sizes, broadcasts and shuffles stay bounded as data grows."""

import re

import pyarrow.dataset
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from ledgerwright.distributed import hot_keys, joins
from ledgerwright.operators import (
    allocation,
    checks,
    corrections,
    postings,
    reconciliation,
    spend,
)
from ledgerwright.plans import loading
from ledgerwright.tables import POSTINGS
from ledgerwright.warehouse import feeds
from tests.support.comparison import rows
from tests.support.ledgers import CASH, RENT, document, entry, line


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_partition_counts(column: str, plan: str) -> set[int]:
    """Return the partition counts of the shuffles whose first key is ``column``."""
    return set(
        map(int, re.findall(rf"hashpartitioning\({column}#[^)]*, (\d+)\)", plan))
    )


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(hot_keys, "ROWS_PER_TASK", 100, raising=False)


def test_documents_per_partition_stay_bounded_as_ledger_grows(make, small_tasks):
    for size in (800, 2_400):
        ledger = make.ledger(line(n, 1, RENT, "D", "1.00") for n in range(size))
        result_df = checks.unbalanced_documents(ledger)
        row_counts = [
            count for _, count in rows(result_df.groupBy(spark_partition_id()).count())
        ]
        assert sum(row_counts) == size and max(row_counts) < 150


def test_key_exceeding_rows_per_task_is_hot_regardless_of_share(spark, small_tasks):
    keys_df = spark.range(3_000).selectExpr("IF(id < 200, 0, id) AS key")
    splits = []
    hot_keys.apply_per_key(keys_df, "key", lambda df: splits.append(df) or df)
    assert [df.filter("key = 0").count() for df in splits] == [0, 200]


@pytest.fixture
def steps(spark, monkeypatch):
    """Record the plan, columns and row count of each intermediate result a job writes."""
    writes, original_save = [], DataFrameWriter.save

    def recording_save(writer, path):
        original_save(writer, path)
        row_count = pyarrow.dataset.dataset(path.removeprefix("file:")).count_rows()
        writes.append((get_physical_plan(writer._df), writer._df.columns, row_count))

    monkeypatch.setattr(DataFrameWriter, "save", recording_save)
    return writes


def test_cycle_detection_iterations_never_broadcast_the_graph(make, steps):
    ledger = make.ledger(allocation_rules=[(1, 2, 5), (2, 1, 1), (2, 3, 3)])
    assert rows(allocation.allocation_loops(ledger), "cost_center") == [
        ("K2",),
        ("K3",),
    ]
    iteration_plans = [plan for plan, _, _ in steps if "cost_center" not in plan]
    assert len(iteration_plans) > 5 and not any(
        "Broadcast" in plan for plan in iteration_plans
    )


@pytest.fixture
def transfers(make):
    """Return a ledger of 999 documents with distinct amounts, plus a reversal of the first."""
    lines = [row for n in range(1, 1_000) for row in entry(n, RENT, CASH, f"{n}.00")]
    return make.ledger(lines + entry(1_000, CASH, RENT, "1.00"))


def test_reversal_pairs_partition_count_scales_with_row_count(
    transfers, small_tasks, steps
):
    pairs_df = corrections.reversal_pairs(transfers)
    assert rows(pairs_df, "first_document", "second_document") == [
        ("0000000001", "0000001000")
    ]
    plans = "".join(plan for plan, _, _ in steps)
    assert get_shuffle_partition_counts("document_number", plans) == {20}
    assert get_shuffle_partition_counts("company_code_key", plans) == {10}


def test_split_by_keys_preserves_all_rows_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(joins, "_BITMAP_WORDS", 4)
    keys_df = spark.range(2_000).selectExpr("nullif(id, 0) AS key")
    lookup_df = keys_df.filter("key IS NULL OR key % 20 = 0")
    candidates, unmatched = (
        rows(df) for df in joins.split_by_keys(keys_df, lookup_df, ["key"])
    )
    assert set(rows(lookup_df)) < set(candidates) and len(candidates) < 1_000
    assert len(candidates + unmatched) == len(set(candidates + unmatched)) == 2_000


def test_load_materializes_only_lines_of_suspect_documents(make, store, steps):
    valid_lines = [row for n in range(200) for row in entry(n, RENT, CASH, "1.00")]
    # The last document would balance if its duplicate line were counted twice.
    unbalanced = [
        line(200, 1, RENT, "D", "2.00"),
        *[line(200, 2, CASH, "C", "1.00")] * 2,
    ]
    loaded = feeds.load_all_feeds(
        make.ledger(valid_lines + valid_lines[:2] + unbalanced), store
    )
    outcomes_df = feeds.line_outcomes(loaded).groupBy("outcome").count()
    assert rows(outcomes_df) == [("faulty", 2), ("loaded", 400)]
    assert (
        max(row_count for _, columns, row_count in steps if "line_item" in columns) == 4
    )


@pytest.fixture
def actions(spark, monkeypatch, configure):
    """Record the physical plan of each DataFrame a job writes or collects."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plans, df_class = [], type(spark.range(0))

    def patch_action(cls, method_name, get_df):
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(get_physical_plan(get_df(self)))
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    patch_action(df_class, "collect", lambda df: df)
    for method_name in ("save", "parquet"):
        patch_action(DataFrameWriter, method_name, lambda writer: writer._df)
    return plans


def count_parquet_scans(path: str, plans: list[str]) -> int:
    return len(re.findall(rf"FileScan parquet .*{re.escape(path)}", "\n".join(plans)))


def test_load_verification_scans_output_once(make, store, actions):
    lines = [row for n in range(2_000) for row in entry(n, RENT, CASH, "1.00")]
    feeds.load_all_feeds(make.ledger(lines), store)
    # Two column-pruned scans find suspect documents; a third reads their lines, a fourth the rest.
    assert count_parquet_scans("/fact_gl_posting.parquet", actions) == 4
    assert count_parquet_scans("/fact_gl_posting/load=", actions) == 1


def test_upsert_result_reads_directly_from_stored_ledger(spark, make, store):
    lines = [row for n in range(3) for row in entry(n, RENT, CASH, "1.00")]
    data_dir = make.folder(lines, source_documents=[document(2), document(3)])
    merged_df = loading.upsert_postings(spark, data_dir, store.root)
    assert "Join" not in get_physical_plan(
        merged_df
    ) and "Exchange" not in get_physical_plan(merged_df)
    assert set(merged_df.inputFiles()) == set(
        store.snapshot().read(POSTINGS).inputFiles()
    )
    assert rows(merged_df.groupBy("origin").count()) == [
        ("inserted", 2),
        ("kept", 4),
        ("replaced", 2),
    ]


def test_reconciliation_partitions_both_join_sides_by_row_count(transfers, small_tasks):
    result_df = reconciliation.source_ledger_reconciliation(transfers)
    assert get_shuffle_partition_counts(
        "document_number", get_physical_plan(result_df)
    ) == {20}
    assert rows(result_df.groupBy("status").count()) == [("ledger_only", 1_000)]


def test_revisions_per_partition_stay_bounded_as_source_grows(make, small_tasks):
    for size in (1_000, 2_000):
        revisions = [
            document(n, revision=revision) for n in range(size) for revision in (1, 2)
        ]
        latest_df = postings.get_latest_revisions(
            make.ledger(source_documents=revisions).source_documents
        )
        row_counts = [
            count for _, count in rows(latest_df.groupBy(spark_partition_id()).count())
        ]
        assert rows(latest_df.groupBy("revision").count()) == [(2, size)]
        assert max(row_counts) < 75


def test_join_partition_count_scales_with_source_when_larger_than_ledger(
    make, small_tasks
):
    lines = [row for n in range(100) for row in entry(n, RENT, CASH, "100.00")]
    ledger = make.ledger(lines, source_documents=[document(n) for n in range(2_000)])
    result_df = reconciliation.source_ledger_reconciliation(ledger)
    assert (
        max(count for _, count in rows(result_df.groupBy(spark_partition_id()).count()))
        < 150
    )
    assert rows(result_df.groupBy("status").count()) == [
        ("matched", 100),
        ("source_only", 1_900),
    ]


def test_skewed_document_does_not_reduce_parallelism_for_other_documents(
    make, small_tasks
):
    lines = [line(n, 1, RENT, "D", "1.00") for n in range(1, 2_000)]
    skewed_lines = [line(0, item, RENT, "D", "0.25") for item in range(400)]
    ledger = make.ledger(lines + skewed_lines, source_documents=[document(0)])
    result_df = reconciliation.source_ledger_reconciliation(ledger)
    assert (
        max(count for _, count in rows(result_df.groupBy(spark_partition_id()).count()))
        < 150
    )
    assert rows(result_df.groupBy("status").count()) == [
        ("ledger_only", 1_999),
        ("matched", 1),
    ]


def test_flow_matrix_partition_count_scales_with_row_count(transfers, small_tasks):
    flows_df = spend.account_flow_matrix(transfers)
    assert get_shuffle_partition_counts(
        "document_number", get_physical_plan(flows_df)
    ) == {20}
    assert rows(flows_df) == [
        ("1000", "6000", 499_500.0, 999),
        ("6000", "1000", 1.0, 1),
    ]


def test_flow_matrix_scans_shuffles_and_sorts_lines_once(transfers, small_tasks):
    plan = get_physical_plan(spend.account_flow_matrix(transfers))
    assert plan.count("FileScan parquet [document_number") == 1
    assert plan.count("Exchange hashpartitioning(document_number") == 1
    assert plan.count("Sort [document_number") == 1
