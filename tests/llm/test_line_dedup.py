"""Tests that line deduplication removes exactly the lines that match an earlier line."""

import random

import pytest

from ledgerwright.llm.line_dedup import drop_duplicate_lines, remove_duplicate_lines
from tests.llm.corpora import (
    ODD_TEXTS,
    are_similar,
    assert_clashing_columns_preserved,
    corpus,
    apply_random_edits,
    generate_text,
    add_clashing_columns,
    words_of,
)
from tests.support.comparison import rows


def brute_force_line_dedup(texts, threshold):
    seen_word_sets, expected = [], []
    for doc_id, text in enumerate(texts):
        lines = [] if text is None else text.split("\n")
        kept_lines = []
        for line in lines:
            words = set(words_of(line))
            if not any(
                are_similar(words, other, threshold) for other in seen_word_sets
            ):
                kept_lines.append(line)
            seen_word_sets.append(words)
        expected.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return expected


def make_near_duplicate_corpus():
    """Generate line clusters near the similarity threshold, sized to trigger set partitioning."""
    rng, lines = random.Random(5), []
    for n_words, n_variants in [
        (5, 30),
        (12, 150),
        (40, 30),
        (62, 40),
        (130, 40),
        (260, 20),
        (5000, 3),
    ]:
        lines += [
            apply_random_edits(
                generate_text(n_words, n_words), rng.randint(0, n_words // 6 + 1), rng
            )
            for _ in range(n_variants)
        ]
    lines += [
        generate_text(seed, rng.randint(1, 12), vocabulary=12) for seed in range(200)
    ]
    rng.shuffle(lines)
    return [
        *ODD_TEXTS,
        *["\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)],
        *ODD_TEXTS,
    ]


@pytest.mark.parametrize(
    "threshold, postings_per_cell", [(0.8, 1024), (0.8, 5), (0.45, 30)]
)
def test_removed_lines_match_brute_force(spark, threshold, postings_per_cell):
    texts = make_near_duplicate_corpus()
    result_df = remove_duplicate_lines(
        corpus(spark, texts), threshold, postings_per_cell
    )
    assert rows(result_df) == brute_force_line_dedup(texts, threshold)


def test_handles_ties_duplicate_rows_and_emptied_documents(spark):
    texts = [
        *["a b c d e\n\nx\nX"] * 2,
        "D C B A\nnew",
        "x\n \nnew",
        "first",
        "first",
        None,
        " ",
    ]
    docs = add_clashing_columns(corpus(spark, texts, [1, 1, 2, 3, 0, None, 5, 6]))
    deduped_df = drop_duplicate_lines(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id", "text") == [
        (None, "first"),
        (1, "a b c d e\n\nx"),
        (1, "a b c d e\n\nx"),
        (2, "new"),
        (5, None),
        (6, " "),
    ]
    assert_clashing_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    result_df = remove_duplicate_lines(corpus(spark, []))
    assert (result_df.columns, rows(result_df)) == (
        ["doc_id", "text", "n_lines", "n_removed"],
        [],
    )
