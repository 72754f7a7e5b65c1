"""Test text extract and journal message ingestion. All inputs, valid or not, are synthetic."""

import json
from datetime import datetime

import pytest

from ledgerwright.sources import extracts, messages
from ledgerwright.tables import JOURNAL_MESSAGES, POSTINGS
from ledgerwright.warehouse import deliveries
from tests.support.comparison import rows
from tests.support.ledgers import CASH, RENT, entry


@pytest.fixture
def inbox(tmp_path):
    def write_files(**files):
        inbox_dir = tmp_path / "inbox"
        inbox_dir.mkdir(exist_ok=True)
        for name, text in files.items():
            (inbox_dir / f"{name}.txt").write_bytes(text.encode())
        return str(inbox_dir)

    return write_files


def test_every_extract_line_gets_a_status(store, inbox):
    lines = [
        " LINE_ITEM |extra|Document_Number|amount_local|line_item|reference",
        "1|x| 007 |NaN|9|a\rb",
        "",
        "1|x|008|1,50|9|",
        "1|x|009|1.5|9|a|b",
        "|x|010|1.5|9|",
        " ",
    ]
    load_result = deliveries.append_posting_extracts(
        store, inbox(a="\r\n".join(lines), empty="")
    )
    assert rows(
        load_result.lines,
        "line_no",
        "status",
        "document_number",
        "line_item",
        "reference",
    ) == [
        (2, "loaded", "007", 1, "a\rb"),
        (4, "bad_value", None, None, None),
        (5, "field_count", None, None, None),
        (6, "no_key", None, None, None),
        (7, "field_count", None, None, None),
    ]


def test_appends_valid_lines_and_quarantines_invalid_lines(make, store, inbox):
    store.append_table(POSTINGS, make.ledger(entry(1, RENT, CASH, "5.00")).postings)
    text = "document_number|line_item\n2|1\n3|one\n"
    load_result = deliveries.append_posting_extracts(
        store, inbox(first=text, resent=text)
    )
    snapshot = store.snapshot()
    assert load_result.appended == 2
    assert (
        rows(snapshot.read(POSTINGS), "document_number")
        == [("0000000001",)] * 2 + [("2",)] * 2
    )
    quarantine_df = snapshot.read(extracts.REJECTED_EXTRACT_LINES)
    assert (
        rows(quarantine_df, "line_no", "raw_text", "status")
        == [(3, "3|one", "bad_value")] * 2
    )


def test_skips_previously_loaded_files(store, inbox):
    text = "document_number|line_item\n2|1\n"
    assert deliveries.append_posting_extracts(store, inbox(first=text)).appended == 1
    assert deliveries.append_posting_extracts(store, inbox(resent=text)).appended == 1
    assert deliveries.append_posting_extracts(store, inbox()).appended == 0


def test_preserves_header_and_line_numbers_across_file_splits(spark, configure, inbox):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    line_numbers = range(2, 1_000)
    text = "\n".join(
        [
            "line_item|document_number",
            *[f"{n}|x" if n % 7 else "" for n in line_numbers],
        ]
    )
    lines_df = extracts.parse_extract_lines(
        extracts.read_extract_lines(spark, inbox(large=text))
    )
    assert rows(lines_df, "line_no", "line_item") == [
        (n, n) for n in line_numbers if n % 7
    ]


def test_empty_inbox_appends_nothing(store, inbox):
    assert deliveries.append_posting_extracts(store, inbox()).appended == 0


def test_each_message_is_loaded_or_rejected_atomically_and_only_once(make, store):
    def build_payload(credit="10.50", **overrides):
        lines = [
            {"gl_account": "6000", "debit_credit": "D", "amount": "10.50"},
            {"gl_account": "1000", "debit_credit": "C", "amount": credit},
        ]
        header = {
            "document_number": "1",
            "company_code": "0200",
            "posting_date": "2024-02-29",
        }
        return json.dumps({**header, "lines": lines, **overrides})

    payloads = [
        build_payload().replace('"10.50"', "10.50"),
        build_payload()[:-1],
        build_payload(company_code="200", lines=[]),
        build_payload(credit="10.5"),
        build_payload(
            lines={"gl_account": "6000", "debit_credit": "D", "amount": "0.00"}
        ),
        build_payload(credit="10.51"),
    ]
    message_rows = [(n, datetime(2024, 3, 1), text) for n, text in enumerate(payloads)]
    ledger = make.ledger(journal_messages=message_rows * 2)
    deliveries.ingest_journal_messages(
        store, ledger.read(JOURNAL_MESSAGES).filter("message_id < 3"), ledger
    )
    result_df = deliveries.ingest_journal_messages(
        store, ledger.read(JOURNAL_MESSAGES), ledger
    )
    assert rows(
        result_df, "message_id", "line_item", "status", "gl_account_key", "amount_local"
    ) == [
        (0, 1, "loaded", RENT, "10.50"),
        (0, 2, "loaded", CASH, "10.50"),
        (1, 0, "malformed", None, None),
        (2, 0, "header", None, None),
        (3, 0, "line", None, None),
        (4, 0, "line", None, None),
        (5, 0, "unbalanced", None, None),
    ]
    rejected_df = store.snapshot().read(messages.REFUSED_MESSAGES)
    assert rows(rejected_df, *JOURNAL_MESSAGES.columns) == message_rows[1:]
