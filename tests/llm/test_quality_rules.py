"""Tests that quality rules filter lines first, then documents by the fraction of text removed."""

import re
from collections import Counter

from pyspark.sql.functions import col, lit

from ledgerwright.llm.quality_rules import QualityRules, apply_quality_rules
from tests.llm.corpora import (
    ODD_TEXTS,
    assert_clashing_columns_preserved,
    corpus,
    generate_text,
    add_clashing_columns,
)
from tests.support.comparison import rows

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_base_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_metrics_match_python_reference(spark):
    texts = [
        *ODD_TEXTS,
        "a a a",
        "a a a a",
        "x\n \nx\n \nx \n<#>",
        "A b c a b c",
        generate_text(1, 30_000, 40),
    ]
    texts += [generate_text(seed, 45 + seed, vocabulary=4) for seed in range(20)]
    result_df = apply_quality_rules(corpus(spark, texts))
    assert rows(result_df, "doc_id", *BASE_METRIC_COLUMNS) == [
        (doc_id, *compute_base_metrics(text or "")) for doc_id, text in enumerate(texts)
    ]


def test_each_line_is_counted_under_first_failing_rule(spark):
    # Synthetic web page.
    valid_lines = [
        'She said: "It rains."',
        "",
        "Prices rose 5% | costs fell. Ann Lee",
        "これはペンです。",
    ]
    navigation = ["Home | About us | Shop.", "  Read more… "]
    boilerplate = ["Copyright © Example. All Rights Reserved."]
    punctuation = [
        "a heading without an end",
        "BUY!! NOW!! CHEAP!!",
        "win$$$ big### today.",
    ]
    policy_mention = f"{generate_text(1, 45)} They changed the privacy policy."
    text = "\n".join(
        [*navigation, *valid_lines, *punctuation, policy_mention, *boilerplate]
    )
    row = apply_quality_rules(corpus(spark, [text])).first()
    assert row.clean_text == "\n".join([*valid_lines, policy_mention])
    counts = row.n_navigation_lines, row.n_boilerplate_lines, row.n_punctuation_lines
    assert counts == (2, 1, 3)


def test_rejects_document_when_over_half_its_text_is_removed(spark):
    text = generate_text(1, 60)
    texts = [
        text,
        f"{text}\n{'x' * len(text)}",
        f"{text}\n{'x' * (len(text) + 1)}",
        generate_text(1, 49),
    ]
    docs = corpus(spark, texts)
    assert [kept for _, kept in rows(apply_quality_rules(docs), "doc_id", "kept")] == [
        1,
        1,
        0,
        0,
    ]
    lenient_rules = QualityRules(
        navigation_phrases=(), boilerplate_phrases=(), max_lost_percent=60, min_words=5
    )
    assert rows(apply_quality_rules(docs, lenient_rules), "kept") == [(True,)] * 4


def test_handles_edge_case_rows_and_columns_without_python_udfs_or_shuffle(spark):
    docs = add_clashing_columns(corpus(spark, [None, "", ""], [None, 1, 1]))
    result_df = apply_quality_rules(docs.withColumn("kept", lit("replaced")))
    assert rows(result_df, "doc_id", "clean_text", "lost_share", "kept") == [
        (doc_id, "", 0.0, False) for doc_id in (None, 1, 1)
    ]
    assert_clashing_columns_preserved(result_df)
    minimal_df = apply_quality_rules(
        spark.range(1).select(col("id").cast("string").alias("text"))
    )
    assert not re.search(
        "Python|Arrow|Exchange",
        minimal_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(apply_quality_rules(corpus(spark, []))) == []
