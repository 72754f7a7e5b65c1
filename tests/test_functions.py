from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from ledgerwright import FiscalCalendar
from ledgerwright.functions.money import AMOUNT_TYPE, percent
from ledgerwright.functions.parsing import is_json_object, parse_json, parse_value
from ledgerwright.functions.text import match_reference, normalize_reference, words
from tests.support.comparison import collect_ordered_rows, rows


def applied(spark, expression, texts):
    df = spark.createDataFrame([(text,) for text in texts], "reference string")
    return dict(collect_ordered_rows(df, "reference", expression.alias("result")))


def test_percent_rounds_half_away_from_zero_and_handles_near_ties(spark):
    cases = {
        ("1.00", "2000.00"): "0.1",
        ("-1.00", "2000.00"): "-0.1",
        ("1.00", "-2000.00"): "-0.1",
        ("-1.00", "-3.00"): "33.3",
        ("499999999999.99", "1000000000000000.00"): "0.0",
        ("1.00", "0.00"): None,
    }
    df = spark.createDataFrame(
        [tuple(map(Decimal, case)) for case in cases],
        "part decimal(28,2), whole decimal(28,2)",
    )
    percentages = collect_ordered_rows(
        df, percent(col("part"), col("whole")).alias("share")
    )
    assert [percentage for (percentage,) in percentages] == list(cases.values())


def test_calendar_supports_custom_year_range_and_leap_days(spark):
    periods = rows(FiscalCalendar(1999, 2000).periods(spark))
    assert len(periods) == 24
    start, end = date(2000, 2, 1), date(2000, 2, 29)
    assert periods[13] == (14, "2000", "002", start, 2000, 2, 1, "February", start, end)


def test_calendar_rejects_end_year_before_start_year():
    with pytest.raises(ValueError):
        FiscalCalendar(2025, 2024)


def test_match_reference_trims_spaces_and_uppercases_only_ascii(spark):
    expected = {
        " ab-1 ": "AB-1",
        "straße é": "STRAßE é",
        "\ta": "\tA",
        "  ": None,
        None: None,
    }
    assert applied(spark, match_reference(), expected) == expected


def test_normalize_reference_keeps_only_ascii_alphanumerics(spark):
    expected = {"ab/ 0_7": "AB07", "é٣ß": "", None: None}
    assert applied(spark, normalize_reference(), expected) == expected


def test_words_are_unicode_normalized_before_length_filter_and_lowercasing(spark):
    expected = {
        "Café, CAFÉ; café!": ["café"],
        "éa ab1cd": [],
        "İZ İZİN ΟΔΟΣ": ["i̇zi̇n", "οδος"],
        None: None,
    }
    assert applied(spark, words(col("reference")), expected) == expected


@pytest.mark.parametrize(
    "sql_type, expected",
    [
        (
            "int",
            {
                "-007": -7,
                "2147483648": None,
                "+1": None,
                "1.0": None,
                "1\n": None,
                "٣": None,
            },
        ),
        ("bigint", {"-9223372036854775808": -(2**63), "9223372036854775808": None}),
        (
            AMOUNT_TYPE,
            {"-1.5": "-1.50", "1,50": None, "1.505": None, ".5": None, "1" * 17: None},
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024-2-9": None},
        ),
    ],
)
def test_parse_value_enforces_format_and_range(spark, sql_type, expected):
    assert applied(spark, parse_value(col("reference"), sql_type), expected) == expected


def test_is_json_object_accepts_only_a_single_valid_object(spark):
    # The malformed inputs are synthetic test data.
    valid_inputs = ["{}", ' {"marker": [1, {"a": null}]}\n']
    invalid_inputs = [
        None,
        "",
        "[]",
        "[{}]",
        "null",
        "{} x",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a":',
    ]
    actual = applied(
        spark, is_json_object(col("reference")), valid_inputs + invalid_inputs
    )
    assert [text for text, is_object in actual.items() if is_object] == valid_inputs


def test_parse_json_preserves_number_formatting(spark):
    long_text = "a1 " * 20_000
    expected = {
        '{"a": 10.50}': "10.50",
        '{"x": "say \\"5\\" \\\\", "a": -1E+2}': "-1E+2",
        f'{{"a": "{long_text}", "b": 1}}': long_text,
    }
    assert (
        applied(spark, parse_json(col("reference"), "a string")["a"], expected)
        == expected
    )
