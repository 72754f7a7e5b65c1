"""Byte-level BPE: encode text to token ids by shuffling distinct words, and decode ids to bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

from ledgerwright.llm.arrays import to_list_array, offsets
from ledgerwright.llm.pretokens import (
    BLOCK_BYTES,
    pretokenize_into_blocks,
    join_encodings,
    encode_distinct_words,
    iter_encoded_blocks,
)
from ledgerwright.llm.splitting import make_pattern_splitter
from ledgerwright.llm.vocabularies import SPLIT_PATTERN

_UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()
_DOCUMENTS_PER_BATCH = 256


def encode(
    docs_df: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, including duplicates and null doc ids.

    Each match of ``pattern`` is encoded independently. Distinct matches are encoded once per
    corpus, then joined back and reassembled by position. There are no special tokens. Null or empty
    text produces no ids. Letter and digit classes match those of the tokenizer libraries.
    """
    blocks = pretokenize_into_blocks(
        docs_df, make_pattern_splitter(pattern), _positional_layout, block_bytes
    )
    encoded_words = encode_distinct_words(
        blocks, lambda: partial(encode_word, ranks=ranks)
    )
    joined_df = join_encodings(blocks, encoded_words)
    return joined_df.mapInArrow(_reassemble_documents, "doc_id long, ids array<int>")


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Replace the ``ids`` column with a ``decoded`` column of the corresponding bytes.

    Each task hash-joins the ids to a lookup table of token bytes. The table is bounded by the
    vocabulary size, so it is broadcast to avoid a shuffle. Null or empty ``ids`` decode to empty
    bytes; a null or unknown id decodes to U+FFFD.
    """
    vocab_broadcast = encoded_df.sparkSession.sparkContext.broadcast(
        pa.record_batch(
            {"id": pa.array(ranks.values(), pa.int64()), "piece": list(ranks)}
        )
    )

    @arrow_udf(BinaryType())
    def to_bytes(id_lists: pa.Array) -> pa.Array:
        starts = range(0, max(len(id_lists), 1), _DOCUMENTS_PER_BATCH)
        slices = (id_lists.slice(start, _DOCUMENTS_PER_BATCH) for start in starts)
        return pa.concat_arrays(
            [_concat_token_bytes(ids, vocab_broadcast.value) for ids in slices]
        )

    return encoded_df.withColumn("decoded", to_bytes("ids")).drop("ids")


def encode_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties.

    A heap of candidate merges keeps this efficient for long words.
    """
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Indexed by a token's start offset: its end offset (0 once merged) and its predecessor's start.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size - 1))
    merge_heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapify(merge_heap)
    while merge_heap:
        _, start, stop = heappop(merge_heap)
        middle = ends[start]
        if not 0 < middle < size or ends[middle] != stop:
            continue
        ends[start], ends[middle] = stop, 0
        if start and (rank := get_rank(word[prev_starts[start] : stop])) is not None:
            heappush(merge_heap, (rank, prev_starts[start], stop))
        if stop < size:
            prev_starts[stop] = start
            if (rank := get_rank(word[start : ends[stop]])) is not None:
                heappush(merge_heap, (rank, start, ends[stop]))
    return [ranks[word[start:stop]] for start, stop in enumerate(ends) if stop]


def _positional_layout(
    words: np.ndarray, per_document: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return words, per_document


def _reassemble_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_encoded_blocks(batches):
        documents = to_list_array(*block.layout)
        for start in range(0, len(documents), _DOCUMENTS_PER_BATCH):
            words = documents.slice(start, _DOCUMENTS_PER_BATCH)
            word_token_ids = block.answers.take(words.flatten())
            doc_offsets = word_token_ids.offsets.take(offsets(words.value_lengths()))
            ids = pa.ListArray.from_arrays(doc_offsets, word_token_ids.values)
            yield pa.record_batch(
                {"doc_id": block.doc_ids.slice(start, len(ids)), "ids": ids}
            )


def _concat_token_bytes(ids: pa.ListArray, vocab: pa.RecordBatch) -> pa.BinaryArray:
    vocab_indices = pc.index_in(ids.flatten().cast(pa.int64()), vocab["id"])
    pieces = vocab["piece"].take(vocab_indices).fill_null(_UNKNOWN_TOKEN)
    return pc.binary_join(to_list_array(pieces, ids.value_lengths().fill_null(0)), b"")
