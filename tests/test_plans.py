"""Test physical plan properties that matter at scale but would go unnoticed on small data."""

import re

import pytest

from ledgerwright import open_ledger
from ledgerwright.distributed.joins import join_back
from ledgerwright.operators import pages, postings, reports, spend, statements
from ledgerwright.sources.files import Location
from ledgerwright.sources.scratch import materialize, release
from ledgerwright.tables import POSTINGS


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def ledger(spark, large_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return open_ledger(spark, large_dir)


def test_monthly_pnl_prunes_columns_and_pushes_down_filters(ledger):
    plan = get_physical_plan(reports.monthly_pnl(ledger))
    [scan] = [node for node in plan.splitlines() if POSTINGS.name in node]
    columns = re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    assert columns == [
        "gl_account_key",
        "fiscal_period_key",
        "amount_local",
        "debit_credit",
    ]
    assert "LessThanOrEqual(fiscal_period_key,48)" in scan
    assert plan.count("Exchange hashpartitioning") == 1


def test_build_postings_shuffles_documents_once_and_avoids_python_udfs(ledger):
    plan = get_physical_plan(postings.build_postings(ledger))
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "document_id",
        "_rule",
    ]
    assert not re.search("SortMergeJoin|NestedLoop|Cartesian|Python", plan)


def test_top_postings_apply_window_group_limit_before_shuffle(ledger):
    assert re.search(
        r"WindowGroupLimit.*3, Partial",
        get_physical_plan(spend.top_postings_per_cost_center(ledger)),
    )


def test_dimension_joins_respect_broadcast_threshold(ledger, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for report in (
        reports.cost_center_spend,
        reports.company_pnl,
        postings.build_postings,
    ):
        assert "Broadcast" not in get_physical_plan(report(ledger))


def test_join_back_uses_skew_join_for_hot_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 2 = 0, 0, id) AS key"
    )
    joined_df = join_back(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_running_balance_needs_no_shuffle_after_bucketing(ledger):
    plan = get_physical_plan(statements.account_running_balance(ledger))
    downstream_plan, _, _ = plan.partition("Bucketed: true")
    assert "Window" in downstream_plan and "Exchange" not in downstream_plan


def test_overview_page_scans_amounts_once_without_materializing(ledger):
    plan = get_physical_plan(pages.financial_overview_page(ledger))
    scans = [node for node in plan.splitlines() if "FileScan" in node]
    assert sum("amount_local" in scan for scan in scans) == 1
    assert not any("/step-" in scan for scan in scans)


def test_released_table_leaves_no_files_or_catalog_entry(spark):
    materialized_df = materialize(spark.range(100), bucket_by="id")
    files = materialized_df.inputFiles()
    assert materialized_df.count() == 100
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
    release(materialized_df)
    assert not any(Location(spark, path).exists() for path in files)
