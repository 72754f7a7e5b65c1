"""Tests that the Jaccard join finds the same links as a brute-force pairwise comparison."""

import random

import pytest

from ledgerwright.llm import jaccard_join
from ledgerwright.llm.jaccard_join import drop_near_duplicates, find_similar_documents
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


def brute_force_jaccard_clusters(texts, width, threshold):
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    adjacency = [
        [
            j
            for j, other in enumerate(shingle_sets)
            if j != i and are_similar(shingles, other, threshold)
        ]
        for i, shingles in enumerate(shingle_sets)
    ]
    labels = list(range(len(texts)))
    while labels != (
        next_labels := [
            min(labels[j] for j in [i, *neighbors])
            for i, neighbors in enumerate(adjacency)
        ]
    ):
        labels = next_labels
    return [
        (i, len(shingle_sets[i]), labels[i], len(adjacency[i]))
        for i in range(len(texts))
    ]


def make_near_duplicate_corpus():
    """Generate edge cases, near duplicates, an edit chain, a shared passage and very long texts."""
    rng = random.Random(3)
    texts = [*ODD_TEXTS, *ODD_TEXTS, "TWO words", "É", "é"]
    texts += [
        apply_random_edits(generate_text(1, 90), rng.randrange(4), rng)
        for _ in range(120)
    ]
    texts.append(generate_text(2, 120))
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], 1, rng))
    texts += [
        f"{generate_text(3, 80)}\n{generate_text(100 + n, 1 + n // 2)}"
        for n in range(40)
    ]
    texts += [
        generate_text(seed, rng.randint(1, 14), vocabulary=2) for seed in range(60)
    ]
    texts += [
        generate_text(4, 20_000),
        apply_random_edits(generate_text(4, 20_000), 100, rng),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width, threshold, group_size", [(3, 0.9, 8), (5, 0.8, 128)])
def test_components_and_links_match_brute_force(spark, width, threshold, group_size):
    texts = make_near_duplicate_corpus()
    result_df = find_similar_documents(
        corpus(spark, texts), width, threshold, group_size
    )
    assert rows(result_df) == brute_force_jaccard_clusters(texts, width, threshold)


def test_large_near_duplicate_cluster_has_bounded_group_count_and_size(
    spark, monkeypatch
):
    original_links = jaccard_join._links
    group_sizes = []

    def links_spy(groups, jaccard):
        group_sizes.extend(len(nodes) for (nodes,) in rows(groups, "nodes"))
        return original_links(groups, jaccard)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    text = generate_text(1, 200)
    near_duplicates = [f"{text} copy{n} of this text" for n in range(3000)]
    result_df = find_similar_documents(corpus(spark, near_duplicates)).select(
        "component_id", "n_links"
    )
    assert rows(result_df.distinct()) == [(0, 2999)]
    assert len(group_sizes) < 30 and max(group_sizes) < 200


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_preserved(spark):
    letters = "a b c d e f g h i j".split()
    texts = [
        " ".join(letters),
        " ".join(letters[1:]),
        " ".join(letters[:8]),
        "x",
        "x",
        "x",
        None,
    ]
    docs = add_clashing_columns(corpus(spark, texts, [5, 3, 1, None, 8, 8, None]))
    assert rows(find_similar_documents(docs, shingle_words=1, threshold=0.9)) == [
        (None, 0, None, 0),
        (None, 1, 8, 2),
        (1, 8, 1, 0),
        (3, 9, 3, 1),
        (5, 10, 3, 1),
        (8, 1, 8, 2),
        (8, 1, 8, 2),
    ]


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = generate_text(1, 200)
    texts = [text + " more", text, text, text.upper(), generate_text(2, 200), None, ""]
    docs = add_clashing_columns(corpus(spark, texts, [9, 4, 4, 6, 7, 1, 2]))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id") == [(1,), (2,), (4,), (7,)]
    assert_clashing_columns_preserved(deduped_df)


def test_empty_input_returns_no_components(spark):
    result_df = find_similar_documents(corpus(spark, []))
    assert (result_df.columns, rows(result_df)) == (
        ["doc_id", "n_shingles", "component_id", "n_links"],
        [],
    )
