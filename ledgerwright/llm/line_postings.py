"""What a task of the line join does: choosing a line's postings, and filtering those of a word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast

from ledgerwright.llm.arrays import (
    to_list_array,
    count_pairs,
    slice_batches,
    offsets,
    run_indices,
    positions_in_runs,
    reduce_runs,
    run_length_encode,
)
from ledgerwright.llm.columns import DOCUMENT_KEY_TYPE
from ledgerwright.llm.hashed_words import HashedWords, set_digests
from ledgerwright.llm.rarity import may_exceed_count, argsort_by_rarity
from ledgerwright.llm.thresholds import JaccardThreshold

# A word in a prefix is 31 bits of its hash, made negative if the word may be a crowded one.
LINES_SCHEMA = f"""document {DOCUMENT_KEY_TYPE}, line_no int, digest binary,
    parts array<struct<size: long, bitmap: long, prefix: array<int>>>"""

# Up to this many words, a bitmap of 64 bits still tells unrelated sets apart.
_WORDS_PER_PART = 64
_PAIRS_PER_STEP = 2**18


def passes_filters(
    jaccard: JaccardThreshold,
    size,
    position,
    other_size,
    other_position,
    differing_bits,
):
    """Whether two postings of a word can be the first that two similar sets share.

    These are the length, positional and bitmap filters, for arrays and columns alike. Each word
    flips one bit of a bitmap, so every bit that differs stands for a word that one set lacks.
    """
    return (
        jaccard.could_cover(size, other_size)
        & jaccard.could_cover(other_size, size)
        & jaccard.is_reached(size - position, size, other_size)
        & jaccard.is_reached(other_size - other_position, size, other_size)
        & jaccard.is_reached(
            size + other_size - differing_bits, 2 * size, 2 * other_size
        )
    )


def keep_partnered(
    batches: Iterable[pa.RecordBatch], jaccard: JaccardThreshold
) -> Iterator[pa.RecordBatch]:
    """Of postings sorted by word, those that pass the filters with another of their word.

    In order of size, the only partners that length and position allow directly follow a posting,
    so most pairs of a word are never looked at. A pair that also shares the word ``before`` is left
    to that word.
    """
    for postings in _rebatch_by_word(batches):
        key = (
            postings["word"].to_numpy().astype(np.int64) << 32
            | postings["size"].to_numpy()
        )
        order = np.argsort(key)
        key, postings = key[order], postings.take(order)
        size = postings["size"].to_numpy()
        position = postings["position"].to_numpy()
        bitmap = postings["bitmap"].to_numpy().view(np.uint64)
        before = postings["before"].to_numpy()

        last_key = key - size + jaccard.largest_partner(size - position, size)
        place = np.arange(len(key))
        reach = np.maximum(np.searchsorted(key, last_key, side="right") - place - 1, 0)
        has_partner = np.zeros(len(key), bool)
        for some in np.array_split(place, reach.sum() // _PAIRS_PER_STEP + 1):
            own = np.repeat(some, reach[some])
            other = own + 1 + positions_in_runs(reach[some])
            differing = np.bitwise_count(bitmap[own] ^ bitmap[other])
            passing = passes_filters(
                jaccard,
                size[own],
                position[own],
                size[other],
                position[other],
                differing,
            )
            own, other = own[passing], other[passing]
            is_first = (before[own] != before[other]) | (
                position[own] * position[other] == 0
            )
            has_partner[own[is_first]] = has_partner[other[is_first]] = True
        yield postings.filter(has_partner)


def describe_lines(
    batches: Iterable[pa.RecordBatch],
    jaccard: JaccardThreshold,
    levels: Broadcast,
    crowd: int,
) -> Iterator[pa.RecordBatch]:
    """One row per line with a word: where it stands, a digest of its set, and what it posts."""
    for docs in slice_batches(batches):
        words = HashedWords(docs["text"])
        lines_per_text, words_per_line = words.lines()
        number, vocabulary = pd.factorize(words.hashes)
        order = argsort_by_rarity(vocabulary, levels.value)
        vocabulary = vocabulary[order]
        line, rank, _ = count_pairs(
            run_indices(words_per_line), np.argsort(order)[number]
        )
        line, sizes = run_length_encode(line)
        codes = (vocabulary >> 33).astype(np.int32)
        codes = np.where(
            may_exceed_count(vocabulary, levels.value, crowd), ~codes, codes
        )
        yield pa.record_batch(
            {
                "document": docs["document"].take(run_indices(lines_per_text)[line]),
                "line_no": positions_in_runs(lines_per_text)[line].astype(np.int32),
                "digest": set_digests(vocabulary[rank], sizes),
                "parts": _partition_sets(vocabulary, codes, rank, sizes, jaccard),
            }
        )


def _partition_sets(
    vocabulary: np.ndarray,
    codes: np.ndarray,
    rank: np.ndarray,
    sizes: np.ndarray,
    jaccard: JaccardThreshold,
) -> pa.ListArray:
    """For each set, the size, bitmap and prefix of its parts. Most sets are a single part.

    A large set is divided by the hash of its words. If two sets are similar, then so is at least
    one pair of their like parts, so the filters hold for parts and a posting has a fixed size
    however long its line is. A set is also divided the way its smaller partners would be.
    """
    finest, coarsest = (
        np.ceil(np.log2(np.maximum(size / _WORDS_PER_PART, 1))).astype(np.int64)
        for size in (sizes, jaccard.least_overlap(sizes))
    )
    # The parts of a set are numbered like the nodes of a binary tree, from 1.
    first_part = offsets(2 << finest)
    owner = run_indices(sizes)
    low_bits = vocabulary.view(np.int64)[rank]
    numbers, ranks = [], []
    for step in range((finest - coarsest).max(initial=0) + 1):
        chosen = np.flatnonzero((finest - step >= coarsest)[owner])
        count = 1 << finest[owner[chosen]] - step
        numbers.append(
            first_part[owner[chosen]] + count + (low_bits[chosen] & count - 1)
        )
        ranks.append(rank[chosen])
    part, rank, _ = count_pairs(np.concatenate(numbers), np.concatenate(ranks))
    part, part_sizes = run_length_encode(part)

    bitmaps = reduce_runs(
        np.bitwise_xor, (1 << (vocabulary >> 26 & 63))[rank], part_sizes
    )
    lengths = jaccard.prefix_length(part_sizes)
    prefixes = codes[
        rank[np.repeat(offsets(part_sizes)[:-1], lengths) + positions_in_runs(lengths)]
    ]
    described = pa.StructArray.from_arrays(
        [part_sizes, bitmaps.view(np.int64), to_list_array(prefixes, lengths)],
        names=["size", "bitmap", "prefix"],
    )
    return to_list_array(described, np.diff(np.searchsorted(part, first_part)))


def _rebatch_by_word(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same postings, in batches that never end in the middle of a word."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        words = batch["word"].to_numpy()
        complete = np.searchsorted(words, words[-1])
        yield batch.slice(0, complete)
        pending = [batch.slice(complete)]
    yield from pending
