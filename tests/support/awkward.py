"""Generate schema-valid edge-case tables. All text is synthetic or deliberately malformed.
Values are drawn from small sets, so ties, boundary values, nulls and hot keys are common.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import ledgers
from tests.support.ledgers import MASTER_DATA

_TEXTS = [
    None,
    "",
    "  ",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "windows\r\nline",
    "lone\rreturn",
    "back\\slash\\",
    "\\N",
    '""',
    "#hash",
    "NULL",
    "Café CAFÉ café, ab",
    "İzin ΟΔΟΣ Straße \U0001f4ce",
    "long " * 2000,
]
_REFERENCES = [
    None,
    "",
    " ",
    "-",
    "INV-1",
    "inv 1",
    " INV-1",
    "INV-2",
    "INV-12",
    "NV1",
    "é",
    "É",
    "A",
]
_AMOUNTS = [
    None,
    "0.00",
    "-100.00",
    "0.07",
    "100.00",
    "100.00",
    "100.00",
    "100.01",
    "150.00",
    "50000.00",
    "4999999.99",
]
_DATES = [
    None,
    date(1999, 12, 31),
    date(2022, 1, 1),
    date(2024, 2, 29),
    date(2024, 3, 10),
    date(2024, 3, 30),
    date(2024, 3, 31),
    date(2025, 10, 2),
    date(2025, 12, 1),
    date(2025, 12, 31),
    date(2026, 1, 1),
]
# The second timestamp falls in a DST gap in the test session's time zone.
_TIMESTAMPS = [
    datetime(2024, 3, 6),
    datetime(2024, 3, 10, 2, 15),
    datetime(2024, 12, 31, 23, 30),
]
_TIME_GAPS = [
    timedelta(0),
    timedelta(microseconds=-1),
    timedelta(minutes=30),
    timedelta(minutes=60, microseconds=1),
    timedelta(days=90),
    timedelta(days=90, microseconds=1),
]
_COST_CENTERS = [f"K{n}" for n in range(4, 14)] + ["", "k1", "Ａ", "\U0001f600"]
_NUM_DOCUMENTS = 400


def tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    master_data = {
        **MASTER_DATA,
        "dim_company_code": [
            *MASTER_DATA["dim_company_code"],
            (3, "", "North", None, None, None),
            (4, "a/b=c", None, "Norland", "CHF", "Hills"),
        ],
        "dim_gl_account": [
            *MASTER_DATA["dim_gl_account"],
            (30, "0900", None, "Expense", None, None),
            (31, "9000", "Unclassed", None, None, None),
            (32, "4200", "Rent received", "Revenue", "Overheads", "Premises"),
        ],
        "dim_cost_center": [
            *MASTER_DATA["dim_cost_center"],
            *[
                (key, code, None, None, None, None)
                for key, code in enumerate(_COST_CENTERS, start=4)
            ],
        ],
        "dim_profit_center": [
            *MASTER_DATA["dim_profit_center"],
            (3, "P3", None, None, None),
        ],
        "dim_document_type": [*MASTER_DATA["dim_document_type"], (5, "ZZ", None, None)],
    }
    feeds = {
        "fact_gl_posting": _generate_postings(
            rng, [row[0] for row in master_data["dim_gl_account"]]
        ),
        "source_documents": _generate_source_documents(rng),
        "journal_messages": _generate_messages(rng),
        "cost_center_changes": _changes(rng),
        "allocation_rules": [
            (
                rng.randint(0, 17),
                rng.randint(0, 17),
                rng.choice([None, -1, 0, 1, 1, 2, 7]),
            )
            for _ in range(45)
        ],
    }
    _add_duplicates_and_shuffle(feeds, rng)
    detail_tables = {
        "posting_extracts": _generate_extracts(rng, feeds["fact_gl_posting"]),
        "subledger_lines": _generate_subledger(rng, feeds["fact_gl_posting"]),
        "closing_rates": _generate_exchange_rates(rng),
        "budgets": _generate_budgets(rng, feeds["fact_gl_posting"]),
    }
    _add_duplicates_and_shuffle(detail_tables, rng)
    detail_tables["posting_extracts"] = list(
        dict.fromkeys(detail_tables["posting_extracts"])
    )
    return master_data | feeds | detail_tables


def _add_duplicates_and_shuffle(
    rows_by_table: dict[str, list], rng: random.Random
) -> None:
    for rows in rows_by_table.values():
        rows += rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)


def _generate_extracts(rng: random.Random, postings: list[dict]) -> list[tuple]:
    files = [
        (0, "lost.txt", datetime(2024, 1, 1), None),
        (1, "empty.txt", datetime(2024, 1, 1), ""),
    ]
    for file_id in range(2, 14):
        lines = [" Line_Item|DOCUMENT_NUMBER|debit_credit|amount_local|extra"]
        for posting in rng.sample(postings[:40], 5):
            for item, side in enumerate("DC", start=1):
                amount = _maybe_inject_edge_case(
                    rng, "12.50", ["NaN", "1,5", "12.51", "1|2"]
                )
                lines.append(f"{item}|{posting['document_number']}|{side}|{amount}|")
        text = rng.choice(["\n", "\r\n", "\n\n"]).join(lines)
        files.append((file_id, "lines.txt", datetime(2024, 2, 15 - file_id), text))
    return files


def _generate_subledger(rng: random.Random, postings: list[dict]) -> list[tuple]:
    keys = sorted(
        {(posting["document_number"], posting["line_item"]) for posting in postings}
    )
    return [
        (
            *key,
            rng.choice([None, 1]),
            _maybe_inject_edge_case(
                rng, rng.choice(["USD", "CHF"]), [None, "EUR", "usd", "XXX"]
            ),
            _to_decimal(
                _maybe_inject_edge_case(
                    rng, "10.00", [None, "0.00", "-0.01", "9999999999999999.99"]
                )
            ),
        )
        for key in [*rng.sample(keys, len(keys) // 2), ("no such line", 1)]
    ]


def _generate_exchange_rates(rng: random.Random) -> list[tuple]:
    dates = [
        None,
        date(2021, 5, 1),
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2026, 1, 1),
    ]
    rates = [None, "0", "-1", "0.5", "1.0005", "0.900499"]
    return [
        (rate_id, currency, rng.choice(dates[start:]), _to_decimal(rng.choice(rates)))
        for rate_id, (currency, start) in enumerate(
            [("USD", 0), ("CHF", 2), (None, 0)] * 20
        )
    ]


def _generate_budgets(rng: random.Random, postings: list[dict]) -> list[tuple]:
    return [
        (
            budget_id,
            _maybe_inject_edge_case(rng, posting["cost_center_key"], [None, 3, 99]),
            posting["gl_account_key"],
            posting["fiscal_period_key"],
            rng.randint(1, 2),
            _maybe_inject_edge_case(rng, "approved", [None, "draft", "APPROVED"]),
            _to_decimal(rng.choice([None, "0.00", "-5.00", "30.00", "100.00"])),
        )
        for budget_id, posting in enumerate(postings[: len(postings) // 2] * 3)
    ]


def _maybe_inject_edge_case(rng: random.Random, default, edge_cases: list):
    return rng.choice(edge_cases) if rng.random() < 0.12 else default


def _generate_postings(rng: random.Random, accounts: list[int]) -> list[dict]:
    document_numbers = [
        f"{n:010d}" for n in rng.sample(range(9_700, 10_300), _NUM_DOCUMENTS)
    ]
    document_numbers += [
        "7",
        "007",
        "9" * 18,
        "9" * 19,
        "12 ",
        "-5",
        "A1",
        "٣",
        "8\n",
        "5" + "0" * 12,
    ]
    hot_accounts = [ledgers.DEBTORS, ledgers.CREDITORS, ledgers.RENT] * 6
    lines = []
    for document_number in document_numbers:
        posting_date = rng.choice(_DATES)
        document_fields = {
            "company_code_key": rng.choice([1, 1, 1, 1, 1, 2, 3, 4, 99, None]),
            "cost_center_key": rng.choice([1, 1, 2, rng.randint(0, 17), None]),
            "profit_center_key": rng.choice([1, 1, 2, 3, -1, None]),
            "doc_type_key": rng.choice([1, 2, 3, 4, 5, 6, None]),
            "fiscal_period_key": posting_date
            and (posting_date.year - 2022) * 12 + posting_date.month,
            "posting_date": posting_date,
            "amount_local": _to_decimal(rng.choice(_AMOUNTS)),
            "amount_usd": _to_decimal(rng.choice(_AMOUNTS)),
            "tax_code": rng.choice([None, "T1", "t1", "T2"]),
            "reference": rng.choice(
                [rng.choice(document_numbers), "INV-1", rng.choice(_REFERENCES)]
            ),
            "document_header_text": rng.choice(_TEXTS),
            "created_by": rng.choice([None, "feed", "feed", "Feed", "clerk"]),
            "entered_at": rng.choice(_TIMESTAMPS) + rng.choice(_TIME_GAPS),
        }
        for item in range(1, rng.choice([1, 2, 2, 2, 2, 2, 3, 9]) + 1):
            side = _maybe_inject_edge_case(
                rng, "CD"[item % 2], [None, "d", "C ", "C", "D"]
            )
            line_fields = {
                "gl_account_key": rng.choice([*accounts, *hot_accounts, 0, None])
            }
            if lines and rng.random() < 0.3:
                column = rng.choice(list(document_fields))
                line_fields[column] = rng.choice(lines)[column]
            lines.append(
                {
                    **document_fields,
                    **line_fields,
                    "document_number": document_number,
                    "line_item": item,
                    "debit_credit": side,
                }
            )
    return lines


def _to_decimal(text: str | None) -> Decimal | None:
    return text and Decimal(text)


def _generate_source_documents(rng: random.Random) -> list[dict]:
    edge_case_numbers = [None, math.nan, math.inf, -math.inf, -0.001, -0.0, 0.0, 1e300]
    edge_case_rates = [*edge_case_numbers, 0.000001, 0.00000099, 100000.0, 100000.01]
    document_ids = [0, -5, -1234567890, 12345678901, 2**63 - 1, *range(9_950, 10_250)]
    return [
        ledgers.document(
            document_id,
            revision=revision,
            company_code=_maybe_inject_edge_case(
                rng, rng.choice(["0100", "0200", "a/b=c"]), [None, "", "200"]
            ),
            cost_center=_maybe_inject_edge_case(
                rng, "K1", [None, "K1 ", "k1", "\U0001f600"]
            ),
            profit_center=_maybe_inject_edge_case(rng, "P1", [None, "p1", "P3"]),
            doc_type=_maybe_inject_edge_case(
                rng, rng.choice(["CI", "SI", "FA", "JE", "ZZ"]), [None, "XX"]
            ),
            posting_date=rng.choice(_DATES),
            base_amount=_maybe_inject_edge_case(
                rng, rng.choice([0.1, 1.005, 2.675, 100.0, 6e6]), edge_case_numbers
            ),
            fx_rate=rng.choice(
                [1.15, 0.9999995, 1.0000004, rng.choice(edge_case_rates)]
            ),
            usd_rate=_maybe_inject_edge_case(rng, 1.05, edge_case_rates),
            account_selector=_maybe_inject_edge_case(
                rng, rng.randint(-9, 9), [None, -(2**63), 2**63 - 1]
            ),
            reference=rng.choice(_REFERENCES),
            document_header_text=rng.choice(_TEXTS),
            entered_at=rng.choice(_TIMESTAMPS) + rng.choice(_TIME_GAPS),
        )
        for document_id in document_ids
        for revision in rng.sample([-1, 1, 2, 10], rng.choice([1, 1, 2, 3]))
    ]


def _generate_messages(rng: random.Random) -> list[tuple]:
    def generate_payload() -> str | None:
        body = {
            "document_number": _maybe_inject_edge_case(
                rng, "0000000001", [None, "", 17]
            ),
            "company_code": _maybe_inject_edge_case(rng, "0200", [None, "200"]),
            "posting_date": _maybe_inject_edge_case(
                rng, "2024-02-29", [None, "2023-02-29", "2024-2-9"]
            ),
            "header_text": rng.choice(_TEXTS),
            "lines": [
                {
                    "gl_account": _maybe_inject_edge_case(
                        rng, "1000", [None, "1000 ", 1000]
                    ),
                    "cost_center": rng.choice([None, "anything"]),
                    "debit_credit": _maybe_inject_edge_case(
                        rng, side, [None, "d", "D"]
                    ),
                    "amount": _maybe_inject_edge_case(
                        rng, "10.25", [None, "10.2", "-10.25", "10.25\n", 10.25]
                    ),
                }
                for side in "DC"
            ],
        }
        body["lines"] = _maybe_inject_edge_case(
            rng, body["lines"], [None, [], [None], [1], "none", {}]
        )
        text = json.dumps(body)
        return _maybe_inject_edge_case(
            rng, text, [None, "", "[]", "null", text[:-3], f"[{text}]", f"{text} x"]
        )

    return [
        (message_id, _TIMESTAMPS[0], generate_payload()) for message_id in range(300)
    ]


def _changes(rng: random.Random) -> list[tuple]:
    return [
        (
            change_id,
            rng.choice(
                ["K3", "K3", "K2", "K1 ", "NEW1", "NEW2", rng.choice(_COST_CENTERS)]
            ),
            rng.choice(["U", "U", "U", "D", "u", None]),
            rng.choice(_TIMESTAMPS) + rng.choice(_TIME_GAPS),
            None,
            rng.choice([None, "Retail", "retail"]),
            None,
            None,
        )
        for change_id in rng.sample(range(1_000), 120)
    ]
