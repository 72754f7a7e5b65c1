"""Deduplicate pre-tokens across a corpus so that each is encoded only once.

Documents are grouped into blocks of a few megabytes. Each block assigns ids to its distinct
pre-tokens (*words*) and stores a *layout* recording where each id occurs in its documents. Only the
words are shuffled: they are hash-partitioned into shards, encoded once there, and the encodings are
joined back to the block. A block emits each word once, which limits skew to one record per block
even for the most frequent word. Layouts, the bulk of the data, are bucketed and never shuffled.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, inline, sort_array, struct

from ledgerwright.llm.arrays import (
    to_list_array,
    slice_batches,
    pack_arrays,
    unpack_arrays,
)
from ledgerwright.llm.columns import utf8_text
from ledgerwright.llm.splitting import Splitter
from ledgerwright.session import shuffle_partitions
from ledgerwright.sources.scratch import materialize

LayoutBuilder = Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]]
WordEncoder = Callable[[bytes], Sequence[int]]

BLOCK_BYTES = 8 * 2**20
# More shards than this would leave too few words in each block's per-shard packets.
_MAX_SHARDS = 4096
# A shard with more distinct words than this may evict and re-encode some rare words.
_WORD_CACHE_SIZE = 2**20
# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"

_PACKETS_TYPE = pa.list_(pa.struct([("shard", pa.int32()), ("words", pa.binary())]))
_BLOCKS_SCHEMA = """block long, doc_ids array<long>, n_bytes array<long>, layout binary, shards binary,
    packets array<struct<shard: int, words: binary>>"""


class EncodedBlock(NamedTuple):
    doc_ids: pa.Array
    n_bytes: pa.Array
    layout: list[np.ndarray]
    answers: pa.ListArray


def pretokenize_into_blocks(
    docs: DataFrame, split: Splitter, layout: LayoutBuilder, block_bytes: int
) -> DataFrame:
    """Split each text into pre-tokens and materialize them with one row per block.

    ``layout`` receives the block's sequence of word ids and the number of pre-tokens in each
    document, and returns the arrays to store.
    """
    build_blocks = partial(
        _build_blocks,
        split=split,
        layout=layout,
        block_bytes=block_bytes,
        shards=_num_shards(docs),
    )
    texts = docs.select(col("doc_id").cast("long"), utf8_text())
    return materialize(
        texts.mapInArrow(build_blocks, _BLOCKS_SCHEMA), bucket_by="block"
    )


def encode_distinct_words(
    blocks: DataFrame, make_solver: Callable[[], WordEncoder]
) -> DataFrame:
    """Encode each block's distinct words, shuffling identical words to the same shard."""
    return (
        blocks.select("block", inline("packets"))
        .repartitionById(_num_shards(blocks), "shard")
        .mapInArrow(
            partial(_encode_batches, make_solver=make_solver),
            "block long, shard int, ids binary",
        )
    )


def join_encodings(blocks: DataFrame, encodings: DataFrame) -> DataFrame:
    """Join encodings to their blocks, returning one row per block for ``iter_encoded_blocks``."""
    block_encodings = encodings.groupBy("block").agg(
        sort_array(collect_list(struct("shard", "ids")))["ids"].alias("answers")
    )
    return blocks.drop("packets").join(block_encodings.hint("merge"), "block", "left")


def iter_encoded_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBlock]:
    """Deserialize joined blocks, ordering each block's encodings by word id."""
    for batch in batches:
        for row in range(batch.num_rows):
            packets = [
                unpack_arrays(packet)
                for packet in batch["answers"][row].as_py() or [pack_arrays([], [])]
            ]
            sizes, values = (np.concatenate(parts) for parts in zip(*packets))
            (shards,) = unpack_arrays(batch["shards"][row].as_py())
            encoding_indices = np.argsort(np.argsort(shards, kind="stable"))
            yield EncodedBlock(
                batch["doc_ids"][row].values,
                batch["n_bytes"][row].values,
                unpack_arrays(batch["layout"][row].as_py()),
                to_list_array(values.astype(np.int32), sizes).take(encoding_indices),
            )


def _num_shards(df: DataFrame) -> int:
    return min(shuffle_partitions(df.sparkSession), _MAX_SHARDS)


def _build_blocks(
    batches: Iterable[pa.RecordBatch],
    split: Splitter,
    layout: LayoutBuilder,
    block_bytes: int,
    shards: int,
) -> Iterator[pa.RecordBatch]:
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, docs in enumerate(
        slice_batches(batches, block_bytes), first_block_id
    ):
        word_to_id = defaultdict(count().__next__)
        word_ids, doc_ends, n_bytes = array("I"), [], []
        for text in docs["text"].to_pylist():
            word_ids.extend(
                map(word_to_id.__getitem__, split(text.decode(errors="replace")))
            )
            doc_ends.append(len(word_ids))
            n_bytes.append(len(text))

        word_shards, words_by_shard = [], defaultdict(list)
        for word in map(str.encode, word_to_id):
            word_shards.append(shard := xxhash.xxh3_64_intdigest(word) % shards)
            words_by_shard[shard].append(word)
        packets = [
            (shard, zstandard.compress(_SEPARATOR.join(words)))
            for shard, words in words_by_shard.items()
        ]
        yield pa.record_batch(
            {
                "block": [block_id],
                "doc_ids": to_list_array(docs["doc_id"], [docs.num_rows]),
                "n_bytes": [n_bytes],
                "layout": [
                    pack_arrays(
                        *layout(np.asarray(word_ids), np.diff(doc_ends, prepend=0))
                    )
                ],
                "shards": [pack_arrays(word_shards)],
                "packets": pa.array([packets], _PACKETS_TYPE),
            }
        )


def _encode_batches(
    batches: Iterable[pa.RecordBatch], make_solver: Callable[[], WordEncoder]
) -> Iterator[pa.RecordBatch]:
    encoder = make_solver()

    @lru_cache(_WORD_CACHE_SIZE)
    def encode_cached(word: bytes) -> bytes:
        return array("I", encoder(word)).tobytes()

    def encode_packet(packet: bytes) -> bytes:
        encoded = list(
            map(encode_cached, zstandard.decompress(packet).split(_SEPARATOR))
        )
        return pack_arrays(
            [len(ids) // 4 for ids in encoded],
            np.frombuffer(b"".join(encoded), np.uint32),
        )

    for batch in batches:
        encodings = pa.array(
            map(encode_packet, batch["words"].to_pylist()), pa.binary()
        )
        yield batch.drop_columns("words").append_column("ids", encodings)
