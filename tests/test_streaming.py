"""Streaming jobs must not care where batches end, in what order rows come, or when they stop."""

import os
from collections import Counter
from datetime import datetime, timedelta

import pyarrow.dataset
import pytest
from pyspark.errors import StreamingQueryException

from ledgerwright import Store
from ledgerwright.plans import loading, reference_sql, streams
from ledgerwright.sources.files import Location
from ledgerwright.sources.parquet import ParquetFolder
from ledgerwright.sources.store import Snapshot
from ledgerwright.streaming import matching, postings, sessions, sinks
from ledgerwright.streaming.feeds import run_available_now, read_table_stream
from ledgerwright.tables import POSTINGS, SOURCE_DOCUMENTS, Table
from tests.support import awkward
from tests.support.comparison import assert_same_table, rows, run_sql
from tests.support.ledgers import (
    CASH,
    DEBTORS,
    RENT,
    SALES,
    document,
    line,
    write_table,
)

BASE_TIMESTAMP = datetime(2024, 1, 15, 9)


def write_input_files(folder, table, *files):
    """Add one file per list of rows to a table's folder, each newer than the one before."""
    landing = folder / f"{table.name}.parquet"
    landing.mkdir(exist_ok=True)
    for number, batch in enumerate(files, start=len(list(landing.iterdir()))):
        write_table(landing / f"{number}.parquet", table, batch)
        os.utime(
            landing / f"{number}.parquet", (number, BASE_TIMESTAMP.timestamp() + number)
        )
    return str(folder)


@pytest.fixture(scope="module")
def awkward_feeds(tmp_path_factory):
    """The awkward postings and source documents, in three files each."""
    folder = tmp_path_factory.mktemp("feeds")
    tables = awkward.tables(seed=1)
    for table in (POSTINGS, SOURCE_DOCUMENTS):
        write_input_files(
            folder, table, *[tables[table.name][start::3] for start in range(3)]
        )
    return str(folder)


@pytest.fixture
def feed(spark, make, store, tmp_path):
    """Land one file, run a job until it has caught up, and return what it has stored."""

    def deliver(job, batch, table=POSTINGS, **master_data):
        ledger = make.ledger(**master_data)
        landing = tmp_path / f"{table.name}.parquet"
        landing.mkdir(exist_ok=True)
        number = len(list(landing.iterdir()))
        path = landing / f"{number}.parquet"
        write_table(path, table, batch)
        # Each file looks a month older than the one before, as a delayed copy can.
        written = (BASE_TIMESTAMP - timedelta(days=30 * number)).timestamp()
        os.utime(path, (written, written))
        stream = read_table_stream(ParquetFolder(spark, str(tmp_path)), table, store)
        run_available_now(job(ledger.with_table(table, stream), store))
        return store.snapshot()

    return deliver


def test_the_highest_revision_decides_whenever_it_arrives(feed):
    def amounts_after(*documents):
        stored = feed(postings.post_documents, documents, SOURCE_DOCUMENTS)
        lines = postings.BUILT_POSTINGS.read(stored)
        return [amount for (amount,) in rows(lines, "amount_local")], stored

    rejected = document(1, revision=3, base_amount=None)
    assert amounts_after(document(1, revision=2, base_amount=2.0))[0] == ["2.00"] * 2
    assert amounts_after(document(1, revision=1, base_amount=1.0))[0] == ["2.00"] * 2
    assert amounts_after(rejected)[0] == []
    amounts, stored = amounts_after(rejected, document(1, revision=2, base_amount=2.0))
    assert amounts == []
    assert rows(postings.REJECTED_REVISIONS.read(stored), "revision", "reason") == [
        (3, "amount")
    ]


def test_a_copy_in_a_later_batch_is_not_appended_again(feed):
    good = line(1, 1, RENT, "D", "5.00")
    bad = line(1, 2, CASH, "c", "5.00")
    feed(postings.append_lines, [good, bad])
    stored = feed(
        postings.append_lines, [good, bad, line(2, 1, RENT, "D", "1.00", "2025-06-01")]
    )
    assert rows(stored.read(postings.ARRIVED_POSTINGS), "amount_local") == [
        ("1.00",),
        ("5.00",),
    ]
    assert rows(stored.read(postings.QUARANTINED_POSTINGS), "line_item", "status") == [
        (2, "side")
    ]


def test_a_quarantined_line_is_not_also_loaded_once_its_company_is_known(feed):
    batch = [line(1, 1, RENT, "D", "5.00")]
    feed(postings.append_lines, batch, dim_company_code=[])
    stored = feed(postings.append_lines, batch)
    assert rows(postings.received_lines(stored), "status") == [("company",)]


def test_a_late_line_joins_two_sessions(feed):
    def sessions_after(*minutes):
        batch = [
            line(
                m,
                1,
                RENT,
                "D",
                "1.00",
                entered_at=BASE_TIMESTAMP + timedelta(minutes=m),
            )
            for m in minutes
        ]
        stored = sessions.SESSIONS.read(feed(sessions.track_sessions, batch))
        return [
            (f"{start:%H:%M}", lines)
            for start, lines in rows(stored, "session_start", "lines")
        ]

    assert sessions_after(10, 70, 101) == [("09:10", 1), ("10:10", 1), ("10:41", 1)]
    assert sessions_after(40) == [("09:10", 3), ("10:41", 1)]
    assert sessions_after(0) == [("09:00", 4), ("10:41", 1)]
    assert sessions_after(100) == [("09:00", 6)]


def test_a_document_leaves_the_list_when_a_later_line_evens_it(feed):
    debit = line(1, 1, RENT, "D", "5.00")
    credit = line(1, 2, CASH, "C", "5.00")
    for batch, expected in [
        ([debit], [("5.00",)]),
        ([debit], [("5.00",)]),
        ([credit], []),
    ]:
        stored = feed(matching.track_unbalanced_documents, batch)
        assert rows(matching.UNBALANCED_DOCUMENTS.read(stored), "variance") == expected


def test_an_earlier_receipt_that_arrives_last_takes_over_the_match(feed):
    def matches_after(number, side, days):
        entered = BASE_TIMESTAMP + timedelta(days=days)
        batch = [
            line(number, 1, DEBTORS, side, "5.00", reference="R", entered_at=entered)
        ]
        return rows(
            matching.RECEIPT_MATCHES.read(feed(matching.track_receipts, batch)),
            "receipt_document",
        )

    assert matches_after(1, "D", 0) == [(None,)]
    assert matches_after(2, "C", 90) == [("0000000002",)]
    assert matches_after(3, "C", 0) == [("0000000003",)]


@pytest.mark.parametrize(
    "job, published",
    [
        (streams.stream_monthly_pnl, False),
        (streams.stream_monthly_pnl, True),
        (streams.stream_entry_sessions, True),
        (streams.stream_ledger_append, False),
        (streams.stream_build_postings, True),
        (streams.stream_posting_volume, False),
        (streams.stream_unbalanced_documents, True),
        (streams.stream_receipt_matching, False),
    ],
)
def test_a_job_that_stops_around_publishing_a_batch_resumes_exactly(
    spark, awkward_dir, awkward_feeds, store, monkeypatch, job, published
):
    publish = Location.publish_text

    def stop_at_second_batch(self, text):
        is_second = '"last_stream_batch": 1' in text
        if published or not is_second:
            publish(self, text)
        if is_second:
            raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Location, "publish_text", stop_at_second_batch)
        job(spark, awkward_dir, store.root, awkward_feeds, batch_bytes=1)
    resumed = job(spark, awkward_dir, store.root, awkward_feeds, batch_bytes=1)
    assert_same_table(
        resumed.toArrow(), run_sql(reference_sql(job.__name__), awkward_dir)
    )


def test_a_one_file_source_resumes_with_a_second_file_but_not_with_a_changed_one(
    spark, store, tmp_path
):
    def variances():
        found = streams.stream_unbalanced_documents(spark, str(tmp_path), store.root)
        return rows(found, "variance")

    write_input_files(tmp_path, POSTINGS, [line(1, 1, RENT, "D", "1.00")])
    assert variances() == [("1.00",)]
    write_input_files(tmp_path, POSTINGS, [line(2, 1, RENT, "D", "2.00")])
    assert variances() == [("1.00",), ("2.00",)]
    write_table(
        next(tmp_path.glob("*/0.parquet")), POSTINGS, [line(3, 1, RENT, "D", "777.00")]
    )
    with pytest.raises(ValueError, match="0.parquet has changed"):
        variances()


def test_a_published_warehouse_is_streamed_with_later_appends(
    spark, make, store, tmp_path
):
    warehouse = str(tmp_path / "warehouse")
    loading.refresh_warehouse(
        spark, make.folder(source_documents=[document(1)]), warehouse
    )

    def revenue():
        found = streams.stream_monthly_pnl(spark, warehouse, store.root)
        return rows(found, "fiscal_period_key", "revenue")

    assert revenue() == [(26, "100.00")]
    published = Store(spark, warehouse)
    lines = published.snapshot().read(POSTINGS)
    for layout in (POSTINGS, postings.ARRIVED_POSTINGS):
        published.append_table(layout, lines)
    assert revenue() == [(26, "300.00")]


def test_the_rows_a_batch_reads_do_not_grow_with_history(
    spark, store, tmp_path, monkeypatch
):
    """Every batch has ten new documents, and a copy of a line of the very first."""
    oldest = line(0, 1, SALES, "C", "1.00")
    files = [
        [
            oldest,
            *[line(500_000 * batch + n, 1, RENT, "D", "1.00") for n in range(1, 11)],
        ]
        for batch in range(40)
    ]
    rows_read, scan = Counter(), Snapshot._scan

    def counting_scan(snapshot, table, folders):
        for folder in folders:
            stored = pyarrow.dataset.dataset(f"{snapshot.root}/{table.name}/{folder}")
            rows_read[snapshot.version] += stored.count_rows()
        return scan(snapshot, table, folders)

    monkeypatch.setattr(Snapshot, "_scan", counting_scan)
    source = write_input_files(tmp_path, POSTINGS, *files)
    unbalanced = streams.stream_unbalanced_documents(
        spark, source, store.root, batch_bytes=1
    )
    assert unbalanced.count() == 401
    per_batch = [rows_read[version] for version in range(2, 41)]
    assert max(per_batch[20:]) <= 1.1 * max(per_batch[:20]) < 400


def test_a_batch_of_volumes_adds_one_file_to_each_range_it_touches(
    spark, make, store, tmp_path
):
    lines = [
        line(
            n,
            1,
            RENT,
            "D",
            "1.00",
            entered_at=BASE_TIMESTAMP + timedelta(days=days, minutes=20 * n),
        )
        for days in (0, 60)
        for n in range(20)
    ]
    odd = [
        *[line(20, 1, RENT, "D", "2.00", entered_at=BASE_TIMESTAMP, doc_type_key=None)]
        * 2,
        line(21, 1, RENT, "D", None, entered_at=BASE_TIMESTAMP, doc_type_key=99),
        line(22, 1, RENT, None, "3.00", entered_at=BASE_TIMESTAMP),
    ]
    feed = write_input_files(tmp_path, POSTINGS, lines, odd)
    found = streams.stream_posting_volume(
        spark, make.folder(), store.root, feed, batch_bytes=1
    )
    assert len(found.inputFiles()) == 3
    expected = run_sql(reference_sql("stream_posting_volume"), make.folder(lines + odd))
    assert_same_table(found.toArrow(), expected)


def test_compaction_keeps_the_current_rows_and_the_removals(spark, store, monkeypatch):
    monkeypatch.setattr(sinks, "_LOADS_BEFORE_COMPACTION", 2)
    keyed = sinks.KeyedTable(
        Table("prices", {"item": "string", "edition": "int"}), ["item"]
    )

    def frame(*data):
        return spark.createDataFrame(list(data), keyed.table.schema)

    with store.new_version() as draft:
        keyed.upsert(draft, frame(("a", 1), ("b", 1)), sequence="edition")
        keyed.upsert(draft, frame(), removed=frame(("a", 3)), sequence="edition")
        keyed.upsert(draft, frame(("b", 2)), sequence="edition")
        keyed.upsert(draft, frame(("a", 2)), sequence="edition")
    assert len(store.snapshot().folders["prices"]) == 2
    assert rows(keyed.read(store.snapshot())) == [("b", 2)]
