"""Approximate corpus word frequencies in a fixed-size table that fits in each task's memory.

Every word occurrence increments a counter selected by its hash. Hash collisions overestimate
frequencies, but this only affects performance: prefix filtering is exact under any word ordering.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerwright.llm.arrays import slice_batches
from ledgerwright.llm.columns import utf8_text
from ledgerwright.llm.hashed_words import HashedWords

_COUNTER_BITS = 22
# Counters are partitioned into ranges for aggregation, so no single task receives them all.
_RANGES = 1024


def frequency_levels(docs: DataFrame) -> np.ndarray:
    """Return log-quantized word counts, one byte per counter (4 MB in total)."""
    range_levels = (
        docs.select(utf8_text())
        .mapInArrow(_count_words, "range int, counts binary")
        .repartition("range")
        .mapInArrow(_merge_counts, "range int, levels binary")
    )
    levels = np.zeros(2**_COUNTER_BITS, np.uint8)
    for row in range_levels.collect():
        levels.reshape(_RANGES, -1)[row.range] = np.frombuffer(row.levels, np.uint8)
    return levels


def argsort_by_rarity(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Return the indices that sort word hashes by corpus frequency level, rarest first."""
    hash_order = np.argsort(hashes)
    return hash_order[
        np.argsort(levels[_counter_index(hashes[hash_order])], kind="stable")
    ]


def may_exceed_count(hashes: np.ndarray, levels: np.ndarray, count: int) -> np.ndarray:
    """Return a mask that is False for words guaranteed to occur at most ``count`` times."""
    return levels[_counter_index(hashes)] >= _quantize_counts(count)


def _quantize_counts(counts) -> np.ndarray:
    return (5 * np.log2(1 + counts)).astype(np.uint8)


def _counter_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _COUNTER_BITS).view(np.int64)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2**_COUNTER_BITS, np.uint32)
    for docs in slice_batches(batches):
        np.add.at(
            counts, _counter_index(HashedWords(docs["text"]).hashes), np.uint32(1)
        )
    non_empty = {
        range_id: part
        for range_id, part in enumerate(counts.reshape(_RANGES, -1))
        if part.any()
    }
    yield _ranges_to_batch(non_empty, "counts")


def _merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(int)
    for batch in batches:
        for range_id, counts in zip(batch["range"].to_pylist(), batch["counts"]):
            totals[range_id] += np.frombuffer(counts.as_buffer(), np.uint32).astype(
                np.int64
            )
    yield _ranges_to_batch(
        {range_id: _quantize_counts(total) for range_id, total in totals.items()},
        "levels",
    )


def _ranges_to_batch(ranges: dict[int, np.ndarray], value_col: str) -> pa.RecordBatch:
    values = pa.array([part.tobytes() for part in ranges.values()], pa.binary())
    return pa.record_batch(
        {"range": pa.array(list(ranges), pa.int32()), value_col: values}
    )
