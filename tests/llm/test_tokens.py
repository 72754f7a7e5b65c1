"""Tests that encoding, decoding and token counts match tiktoken and Hugging Face tokenizers."""

import sys

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerwright.llm import bpe, pretokens
from ledgerwright.llm.token_counts import count_tokens
from ledgerwright.llm.vocabularies import (
    SPLIT_PATTERN,
    read_ranks,
    resolve_vocabulary_path,
)
from tests.llm.corpora import (
    ODD_TEXTS,
    assert_clashing_columns_preserved,
    corpus,
    generate_text,
    add_clashing_columns,
)
from tests.support.comparison import rows

TEXTS = [*ODD_TEXTS, generate_text(1, 30_000), "same", "same"]
IDS = [*range(len(TEXTS) - 3), None, 7, 7]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def sort_rows(records):
    return sorted(records, key=repr)


def test_token_ids_match_tiktoken_and_round_trip(spark, ranks, library):
    docs = add_clashing_columns(corpus(spark, TEXTS, IDS))
    encoded_df = bpe.encode(docs, ranks, block_bytes=2000)
    texts = [text or "" for text in TEXTS]
    expected = zip(IDS, map(library.encode_ordinary, texts))
    assert sort_rows(rows(encoded_df)) == sort_rows(expected)

    decoded_df = bpe.decode(add_clashing_columns(encoded_df), ranks)
    assert sort_rows(rows(decoded_df, "doc_id", "decoded")) == sort_rows(
        zip(IDS, map(str.encode, texts))
    )
    assert_clashing_columns_preserved(decoded_df)


def test_pretokenization_matches_reference_for_all_unicode_letters_and_digits(
    spark, ranks, library
):
    # After a letter or digit, "'s" is a pre-token; other characters are grouped with the apostrophe.
    characters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = ["'s ".join(characters[start::40]) for start in range(40)]
    docs = corpus(spark, texts)
    token_ids_by_doc = dict(rows(bpe.encode(docs, ranks)))
    assert [
        doc_id
        for doc_id, text in enumerate(texts)
        if token_ids_by_doc[doc_id] != library.encode_ordinary(text)
    ] == []

    path = resolve_vocabulary_path("byte_bpe_50k.json")
    expected = map(len, Tokenizer.from_file(str(path)).encode_batch(texts))
    assert rows(count_tokens(docs, path), "doc_id", "n_tokens") == list(
        enumerate(expected)
    )


def test_split_pattern_with_capture_groups_uses_full_matches(spark, ranks):
    pattern = r"'(s|ll)| ?(\p{L})+|(?s:.)"
    text = "it's what they'll do"
    tokenizer = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    encoded_df = bpe.encode(corpus(spark, [text]), ranks, pattern)
    assert rows(encoded_df) == [(0, tokenizer.encode_ordinary(text))]


@settings(max_examples=300, deadline=None, database=None)
@given(word=st.text("aenthé日", min_size=1, max_size=40))
def test_encode_word_matches_tiktoken(ranks, library, word):
    assert bpe.encode_word(word.encode(), ranks) == library.encode_ordinary(word)


def test_decode_handles_unknown_and_null_token_ids(spark, ranks):
    token_id = ranks[b"a"]
    encoded_df = spark.createDataFrame(
        [(1, None), (2, []), (3, [token_id, 99_999, None, token_id])],
        "doc_id long, ids array<int>",
    )
    assert rows(bpe.decode(encoded_df, ranks)) == [
        (1, b""),
        (2, b""),
        (3, "a��a".encode()),
    ]


def test_distinct_words_are_encoded_once_across_blocks_and_join_is_bucketed(spark):
    call_count = spark.sparkContext.accumulator(0)

    def encoder_spy(word):
        call_count.add(1)
        return [len(word)]

    docs = corpus(spark, ["to be or not to be"] * 30)
    blocks = pretokens.pretokenize_into_blocks(
        docs, str.split, lambda *arrays: arrays, block_bytes=40
    )
    joined_df = pretokens.join_encodings(
        blocks, pretokens.encode_distinct_words(blocks, lambda: encoder_spy)
    )
    assert len(joined_df.collect()) > 10
    assert call_count.value == 4
    assert "Bucketed: true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_token_counts_match_huggingface_tokenizer(spark):
    path = resolve_vocabulary_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(str(path))
    result_df = count_tokens(
        add_clashing_columns(corpus(spark, TEXTS, IDS)), path, block_bytes=2000
    )
    expected = [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "").ids))
        for doc_id, text in zip(IDS, TEXTS)
    ]
    assert sort_rows(rows(result_df)) == sort_rows(expected)


def test_rank_file_counts_special_tokens_as_plain_text(spark, library):
    result_df = count_tokens(
        corpus(spark, ODD_TEXTS), resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken")
    )
    expected = [len(library.encode_ordinary(text or "")) for text in ODD_TEXTS]
    assert rows(result_df, "doc_id", "n_tokens") == list(enumerate(expected))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_rejects_non_byte_level_tokenizers(spark, name):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(corpus(spark, ["text"]), resolve_vocabulary_path(name))


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_or_null_input_returns_no_tokens(spark, ranks, texts):
    docs = corpus(spark, texts)
    doc_ids = range(len(texts))
    assert rows(bpe.decode(bpe.encode(docs, ranks), ranks)) == [
        (doc_id, b"") for doc_id in doc_ids
    ]
    assert rows(count_tokens(docs, resolve_vocabulary_path("byte_bpe_50k.json"))) == [
        (doc_id, 0, 0) for doc_id in doc_ids
    ]
