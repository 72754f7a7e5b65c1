"""Tests that a fingerprint depends only on the lexicon terms in the text."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from ledgerwright.llm import fingerprints
from ledgerwright.llm.fingerprints import (
    build_lexicon,
    fingerprint,
    signature_similarity,
)
from tests.llm.corpora import (
    ODD_TEXTS,
    assert_clashing_columns_preserved,
    corpus,
    apply_random_edits,
    generate_text,
    add_clashing_columns,
)
from tests.support.comparison import rows

BACKGROUND_TEXTS = [f"the {generate_text(seed, 150)}" for seed in range(200)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(corpus(spark, BACKGROUND_TEXTS))


def compute_similarity_to_first(spark, lexicon, texts):
    signatures = [
        value for _, value in rows(fingerprint(corpus(spark, texts), lexicon))
    ]
    similarity_cols = [
        signature_similarity(lit(signatures[0]), lit(other)) for other in signatures[1:]
    ]
    return list(spark.range(1).select(*similarity_cols).first())


def test_lexicon_contains_terms_within_idf_range(spark):
    doc_freq = Counter(
        term for text in BACKGROUND_TEXTS for term in set(re.findall(r"\w+", text))
    )
    terms = [(term,) for term, n in doc_freq.items() if 3 <= math.log(200 / n) <= 4]
    expected_df = spark.createDataFrame(terms, "term string").select(xxhash64("term"))
    assert rows(build_lexicon(corpus(spark, BACKGROUND_TEXTS), 3, 4)) == rows(
        expected_df
    )


def test_fingerprint_ignores_word_order_case_stopwords_and_typos(spark, lexicon):
    text = generate_text(1, 150)
    variants = [
        " ".join(reversed(text.split())),
        text.upper(),
        f"the {text} xqzzy {text}",
    ]
    assert compute_similarity_to_first(spark, lexicon, [text, *variants]) == [1.0] * 3


@pytest.mark.parametrize("n_words", [60, 1500])
def test_similarity_decreases_with_more_edits(spark, lexicon, n_words):
    text = generate_text(500, n_words)
    rng = random.Random(1)
    candidates = [
        apply_random_edits(text, 2, rng),
        apply_random_edits(text, n_words // 3, rng),
        generate_text(501, 150),
    ]
    light_edit_sim, heavy_edit_sim, unrelated_sim = compute_similarity_to_first(
        spark, lexicon, [text, *candidates]
    )
    assert 1 > light_edit_sim > 0.7 > heavy_edit_sim > 0.05 > unrelated_sim


@pytest.mark.parametrize("n_others", [200, 10, 0])
def test_near_duplicates_stay_similar_when_at_least_a_third_of_corpus(spark, n_others):
    text = f"the {generate_text(500, 150)}"
    rng = random.Random(1)
    near_duplicates = [apply_random_edits(text, 1, rng) for _ in range(80)]
    lexicon = build_lexicon(
        corpus(spark, [*BACKGROUND_TEXTS[:n_others], *near_duplicates, *[text] * 20])
    )
    reformatted = text.upper().replace(" ", "  ")
    new_ending = " ".join([*text.split()[:100], generate_text(1, 50)])
    reformatted_sim, heavy_edit_sim, unrelated_sim, *light_edit_sims = (
        compute_similarity_to_first(
            spark,
            lexicon,
            [text, reformatted, new_ending, BACKGROUND_TEXTS[0], *near_duplicates[:10]],
        )
    )
    assert reformatted_sim == 1
    assert min(light_edit_sims) > 0.7 > heavy_edit_sim > 0.05 > unrelated_sim


def test_lexicon_keeps_terms_of_duplicated_texts_but_excludes_stopwords(spark):
    duplicated_texts = [generate_text(500, 150), generate_text(501, 40)]
    texts = [*BACKGROUND_TEXTS, *[f"the {text}" for text in duplicated_texts] * 200]
    lexicon_rows = set(rows(build_lexicon(corpus(spark, texts))))
    terms = [
        (term,)
        for term in set(re.findall(r"\w+", " ".join(["the", *duplicated_texts])))
    ]
    hashes_df = spark.createDataFrame(terms, "term string").select(
        "term", xxhash64("term")
    )
    assert [
        term for term, term_hash in rows(hashes_df) if (term_hash,) not in lexicon_rows
    ] == ["the"]


def test_near_duplicates_of_stopword_only_text_are_similar(spark):
    stopword_text = " ".join(f"filler{n}" for n in range(40))
    lexicon = build_lexicon(
        corpus(spark, [f"{stopword_text} {text}" for text in BACKGROUND_TEXTS])
    )
    candidates = [
        f" {stopword_text.upper()}",
        f"{stopword_text} {generate_text(1, 1)}",
        BACKGROUND_TEXTS[0],
    ]
    reformatted_sim, light_edit_sim, unrelated_sim = compute_similarity_to_first(
        spark, lexicon, [stopword_text, *candidates]
    )
    assert reformatted_sim == 1 > light_edit_sim > 0.7 > 0.05 > unrelated_sim


def test_text_without_lexicon_terms_matches_only_equivalent_texts(spark, lexicon):
    assert compute_similarity_to_first(spark, lexicon, [None, "", "the", " "]) == [
        1.0,
        0.0,
        0.0,
    ]


def test_broadcast_and_shuffle_joins_agree_on_edge_case_rows(
    spark, lexicon, configure, monkeypatch
):
    texts = [
        *ODD_TEXTS,
        generate_text(1, 30_000),
        generate_text(2, 9),
        generate_text(2, 9),
        generate_text(3, 9),
    ]
    docs = add_clashing_columns(
        corpus(spark, texts, [*range(len(ODD_TEXTS)), None, 77, 77, 77])
    )
    result_df = fingerprint(docs, lexicon)
    broadcast_rows = rows(result_df, "doc_id", "fingerprint")
    assert len(broadcast_rows) == len(texts) - 1
    assert_clashing_columns_preserved(result_df)
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )

    monkeypatch.setattr(fingerprints, "_BROADCAST_TERMS", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert rows(fingerprint(docs, lexicon), "doc_id", "fingerprint") == broadcast_rows


def test_empty_input_returns_no_fingerprints(spark):
    docs = corpus(spark, [])
    assert rows(fingerprint(docs, build_lexicon(docs))) == []
