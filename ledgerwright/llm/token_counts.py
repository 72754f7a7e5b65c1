"""Count the tokens in each document without materializing its token ids."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerwright.llm.arrays import count_pairs, offsets, run_indices, reduce_runs
from ledgerwright.llm.bpe import encode_word
from ledgerwright.llm.pretokens import (
    BLOCK_BYTES,
    WordEncoder,
    pretokenize_into_blocks,
    join_encodings,
    encode_distinct_words,
    iter_encoded_blocks,
)
from ledgerwright.llm.splitting import Splitter, make_pattern_splitter
from ledgerwright.llm.vocabularies import SPLIT_PATTERN, read_ranks


def count_tokens(
    docs: DataFrame, vocabulary: str | Path, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, including duplicates and null ids.

    The token count of each distinct pre-token is computed once for the corpus, joined to the
    per-document pre-token frequencies and summed. Null or empty text has 0 bytes and 0 tokens.

    ``vocabulary`` is the path to a byte-level tokenizer: a ``.tiktoken`` rank file, or a ``.json``
    file from the ``tokenizers`` library, whose special tokens count as one token each. No special
    tokens are inserted, and no padding or truncation is applied. Tokenizers with different
    pre-tokenization are rejected.
    """
    path = Path(vocabulary)
    if path.suffix == ".tiktoken":
        special_tokens = []
        make_counter = partial(_make_rank_counter, read_ranks(path))
    elif path.suffix == ".json":
        definition = path.read_text(encoding="utf-8")
        special_tokens = _get_special_tokens(definition)
        make_counter = partial(_make_json_counter, definition)
    else:
        raise ValueError(f"{path} is not a byte-level .json or .tiktoken vocabulary")
    blocks = pretokenize_into_blocks(
        docs, _make_splitter(special_tokens), _frequency_layout, block_bytes
    )
    token_counts = encode_distinct_words(blocks, make_counter)
    joined = join_encodings(blocks, token_counts)
    return joined.mapInArrow(
        _sum_token_counts, "doc_id long, n_bytes long, n_tokens long"
    )


def _make_rank_counter(ranks: dict[bytes, int]) -> WordEncoder:
    return lambda word: [len(encode_word(word, ranks))]


def _make_json_counter(definition: str) -> WordEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return lambda word: [len(tokenizer.encode(word.decode(), add_special_tokens=False))]


def _get_special_tokens(definition: str) -> list[str]:
    """Validate that the tokenizer splits text by ``SPLIT_PATTERN`` and return its added tokens."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "only byte-level tokenizers that leave the text unchanged are supported"
        )
    return [token["content"] for token in added_tokens]


def _make_splitter(special_tokens: list[str]) -> Splitter:
    base_splitter = make_pattern_splitter(SPLIT_PATTERN)
    if not special_tokens:
        return base_splitter
    longest_first = sorted(special_tokens, key=len, reverse=True)
    special_pattern = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})")

    def split(text: str) -> list[str]:
        parts = special_pattern.split(text)
        pretokens = parts[1::2]
        for segment in parts[0::2]:
            pretokens += base_splitter(segment)
        return pretokens

    return split


def _frequency_layout(
    words: np.ndarray, per_document: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each document's delta-encoded distinct word ids, their frequencies and their count."""
    doc_indices, word_ids, frequencies = count_pairs(run_indices(per_document), words)
    deltas = np.where(
        np.diff(doc_indices, prepend=-1), word_ids, np.diff(word_ids, prepend=0)
    )
    return deltas, frequencies, np.bincount(doc_indices, minlength=len(per_document))


def _sum_token_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_encoded_blocks(batches):
        deltas, frequencies, distinct_counts = block.layout
        prefix_sums = offsets(deltas)
        word_ids = prefix_sums[1:] - np.repeat(
            prefix_sums[offsets(distinct_counts)[:-1]], distinct_counts
        )
        tokens_per_word = block.answers.flatten().to_numpy().astype(np.int64)
        n_tokens = reduce_runs(
            np.add, tokens_per_word[word_ids] * frequencies, distinct_counts
        )
        yield pa.record_batch(
            {"doc_id": block.doc_ids, "n_bytes": block.n_bytes, "n_tokens": n_tokens}
        )
