from datetime import date, datetime

import pytest

from ledgerwright import FiscalCalendar, open_ledger, tables
from ledgerwright.operators import checks, postings, reports
from ledgerwright.plans import loading as jobs
from ledgerwright.warehouse import feeds, loading, maintenance, totals
from tests.support.comparison import rows
from tests.support.ledgers import CASH, MASTER_DATA, RENT, document, entry, line


def read_warehouse_tables(spark, store):
    warehouse = open_ledger(spark, store.root)
    return {
        table.name: rows(warehouse.read(table)) for table in tables.WAREHOUSE_TABLES
    }


def test_refresh_reassigns_surrogate_keys_stores_rejects_and_is_idempotent(
    spark, make, store
):
    source = make.ledger(
        source_documents=[document(1), document(2, cost_center="nowhere")]
    )
    warehouse = loading.refresh_warehouse(source, store)
    assert rows(warehouse.cost_centers, "cost_center_key", "cost_center") == [
        (1, "K1"),
        (2, "K2"),
        (3, "K3"),
    ]
    assert rows(reports.cost_center_spend(warehouse), "cost_center", "total_spend") == [
        ("K3", "100.00")
    ]
    assert rows(checks.orphan_keys(warehouse)) == []
    rejected_df = warehouse.read(tables.REJECTED_DOCUMENTS)
    assert rows(rejected_df, "document_id", "cost_center", "reason") == [
        (2, "nowhere", "cost_center")
    ]

    initial_tables = read_warehouse_tables(spark, store)
    loading.refresh_warehouse(source, store)
    assert read_warehouse_tables(spark, store) == initial_tables


def test_warehouse_persists_fiscal_calendar(spark, make, store):
    source_dir = make.folder(
        source_documents=[document(1, posting_date=date(2031, 5, 5))]
    )
    loading.refresh_warehouse(
        open_ledger(spark, source_dir, FiscalCalendar(2030, 2031)), store
    )
    assert rows(reports.monthly_trend(open_ledger(spark, store.root))) == [
        ("2031-05", "100.00", "0.00")
    ]


def test_load_all_feeds_drops_only_exact_duplicates(make, store):
    lines = [
        *entry(1, RENT, CASH, "1.00") * 3,
        *entry(2, RENT, CASH, "2.00"),
        *entry(2, RENT, CASH, "2.50"),
        *entry(3, RENT, CASH, "3.00"),
        line(3, 1, RENT, "D", "3.00", reference="not a copy"),
        *entry(4, RENT, CASH, "4.00", document_number=None) * 2,
        *entry(5, RENT, CASH, "5.00", line_item=None),
        *[line(6, 1, RENT, None, None)] * 2,
    ]
    outcomes_df = feeds.line_outcomes(feeds.load_all_feeds(make.ledger(lines), store))
    assert rows(outcomes_df.groupBy("document_number", "outcome").count()) == [
        (None, "loaded", 2),
        ("0000000001", "loaded", 2),
        ("0000000002", "loaded", 4),
        ("0000000003", "faulty", 3),
        ("0000000005", "loaded", 2),
        ("0000000006", "faulty", 1),
    ]


def test_upsert_replaces_whole_documents_across_periods(spark, make, store):
    source_dir = make.folder(
        [
            *entry(1, RENT, CASH, "5.00", "2022-01-10"),
            line(1, 3, RENT, "D", "1.00", fiscal_period_key=None),
            *entry(2, RENT, CASH, "7.00", "2023-06-01"),
        ],
        source_documents=[document(1), document(2, base_amount=None), document(3)],
    )
    columns = ["document_number", "fiscal_period_key", "amount_local"]
    merged_rows = rows(
        jobs.upsert_postings(spark, source_dir, store.root), *columns, "origin"
    )
    assert (
        merged_rows[::2]
        == merged_rows[1::2]
        == [
            ("0000000001", 26, "100.00", "replaced"),
            ("0000000002", 18, "7.00", "kept"),
            ("0000000003", 26, "100.00", "inserted"),
        ]
    )
    assert rows(jobs.upsert_postings(spark, source_dir, store.root), *columns) == [
        row[:3] for row in merged_rows
    ]


def test_upsert_rewrites_only_files_containing_replaced_documents(
    make, store, configure
):
    def upsert(*lines):
        files_before = set(store.snapshot().read(tables.POSTINGS).inputFiles())
        with store.new_version() as draft:
            maintenance.upsert_documents(draft, make.ledger(list(lines)).postings)
        files_after = set(store.snapshot().read(tables.POSTINGS).inputFiles())
        return {
            "dropped": len(files_before - files_after),
            "written": len(files_after - files_before),
        }

    configure({"spark.sql.files.maxRecordsPerFile": "2"})
    assert upsert(*[line(n, 1, RENT, "D", "1.00") for n in range(8)])["written"] == 4
    assert upsert(line(8, 1, RENT, "D", "1.00")) == {"dropped": 0, "written": 1}
    assert upsert(line(3, 1, RENT, "D", "2.00")) == {"dropped": 1, "written": 1}
    assert upsert() == {"dropped": 0, "written": 0}
    assert rows(
        store.snapshot().read(tables.POSTINGS), "document_number", "amount_local"
    ) == [(f"{n:010d}", "2.00" if n == 3 else "1.00") for n in range(9)]


def test_line_origin_reflects_latest_upsert(spark, make, store):
    existing_lines = [
        *entry(1, RENT, CASH, "1.00") * 2,
        line(1, 3, RENT, "D", None, fiscal_period_key=None),
        *entry(9, RENT, CASH, "9.00", document_number=None),
    ]

    def upsert_and_get_origins(*documents):
        source_dir = make.folder(existing_lines, source_documents=list(documents))
        merged_df = jobs.upsert_postings(spark, source_dir, store.root)
        origin_counts = rows(merged_df.groupBy("document_number", "origin").count())
        return {
            number and int(number): (origin, line_count)
            for number, origin, line_count in origin_counts
        }

    kept, replaced, inserted = [
        (origin, 2) for origin in ("kept", "replaced", "inserted")
    ]
    assert upsert_and_get_origins(document(1), *[document(2)] * 2) == {
        None: kept,
        1: replaced,
        2: inserted,
    }
    assert upsert_and_get_origins(document(3)) == {
        None: kept,
        1: kept,
        2: kept,
        3: inserted,
    }
    assert upsert_and_get_origins(document(2)) == {
        None: kept,
        1: kept,
        2: replaced,
        3: kept,
    }
    assert upsert_and_get_origins() == {None: kept, 1: kept, 2: kept, 3: kept}


def test_upsert_after_refresh_uses_warehouse_surrogate_keys(spark, make, store):
    jobs.refresh_warehouse(
        spark, make.folder(source_documents=[document(1)]), store.root
    )
    incremental_dir = make.folder(source_documents=[document(2)])
    jobs.upsert_postings(spark, incremental_dir, store.root)
    pnl_df = reports.company_pnl(open_ledger(spark, store.root))
    assert rows(pnl_df, "company_code", "revenue", "documents") == [
        ("0200", "200.00", 2)
    ]
    with pytest.raises(ValueError, match="orphan"):
        jobs.load_dimensions(spark, incremental_dir, store.root)


def test_reloading_period_without_documents_clears_it(spark, make, store):
    source_dir = make.folder(
        [
            *entry(1, RENT, CASH, "5.00", "2024-01-10"),
            *entry(2, RENT, CASH, "7.00", "2024-03-01"),
        ],
        source_documents=[document(1)],
    )
    for _ in range(2):
        result_df = jobs.replace_fiscal_periods(
            spark, source_dir, store.root, periods=[26, 27]
        )
        assert rows(result_df, "fiscal_period_key", "replaced", "debit_total") == [
            (25, False, "5.00"),
            (26, True, "100.00"),
        ]


def test_compaction_is_idempotent_and_leaves_warehouse_queryable(spark, make, store):
    source_dir = make.folder(entry(1, RENT, CASH, "5.00") * 3)
    assert rows(jobs.compact_ledger(spark, source_dir, store.root)) == [
        (25, 6, 2, 2, "20.00")
    ]
    assert rows(jobs.compact_ledger(spark, source_dir, store.root)) == [
        (25, 2, 2, 0, "0.00")
    ]
    assert rows(reports.kpi_summary(open_ledger(spark, store.root)), "net_income") == [
        ("-5.00",)
    ]


def test_repeated_merge_preserves_surrogate_keys(spark, make, store):
    changed_at = datetime(2024, 1, 1, 12)
    changes = [
        (1, "NEW", "U", changed_at, "New", None, None, None),
        (2, "K1", "U", changed_at, "Overruled", None, None, None),
        (3, "K1", "D", changed_at, None, None, None, None),
        (4, "K2", "U", changed_at, "Renamed", None, None, None),
        (5, "NEVER", "D", changed_at, None, None, None, None),
    ]
    source_dir = make.folder(cost_center_changes=changes)
    for new_row_outcome in ("inserted", "updated"):
        merged_df = jobs.merge_cost_center_changes(spark, source_dir, store.root)
        assert rows(merged_df, "cost_center_key", "cost_center_name", "outcome") == [
            (1, "Shop", "kept"),
            (2, "Renamed", "updated"),
            (3, "Workshop", "closed"),
            (4, "New", new_row_outcome),
        ]


def test_account_totals_include_late_lines_and_skip_replayed_batches(make, store):
    initial_df = make.ledger(
        [line(1, 1, RENT, "D", "5.00"), line(1, 2, None, "C", "5.00")]
    ).postings
    late_df = make.ledger([line(2, 1, RENT, "C", "2.00")]).postings
    batches = [(1, initial_df), (2, late_df), (2, late_df), (1, initial_df)]
    assert [totals.apply_batch(store, *batch) for batch in batches] == [
        True,
        True,
        False,
        False,
    ]
    assert rows(store.snapshot().read(totals.ACCOUNT_TOTALS)) == [
        (1, None, 25, 1, "0.00", "5.00", 1),
        (1, RENT, 25, 2, "5.00", "2.00", 2),
    ]
