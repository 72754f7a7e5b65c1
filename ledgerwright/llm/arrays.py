"""Numpy and Arrow helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2**20, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches into even slices of about ``max_bytes`` of text. A longer text stays whole."""
    for batch in filter(len, batches):
        ends = np.cumsum(pc.binary_length(batch[column]).to_numpy() + 1, dtype=np.int64)
        marks = np.linspace(0, ends[-1], -(-ends[-1] // max_bytes) + 1)
        for start, stop in pairwise(
            np.unique(np.searchsorted(ends, marks, side="right"))
        ):
            yield batch.slice(start, stop - start)


def offsets(sizes) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_indices(sizes) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_runs(sizes) -> np.ndarray:
    """For each element of consecutive runs, its place within its run."""
    starts = offsets(sizes)
    return np.arange(starts[-1]) - np.repeat(starts[:-1], sizes)


def run_length_encode(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of a sorted array, and how often each occurs."""
    is_first = np.ones(len(ordered), bool)
    is_first[1:] = ordered[1:] != ordered[:-1]
    starts = np.flatnonzero(is_first)
    return ordered[starts], np.diff(starts, append=len(ordered))


def count_pairs(
    owner: np.ndarray, value: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of two arrays of numbers below 2**31, in order, with their frequencies."""
    pairs, frequency = run_length_encode(np.sort(owner << 32 | value))
    return pairs >> 32, pairs & 0xFFFFFFFF, frequency


def reduce_runs(combine: np.ufunc, values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each run's values combined into one; 0 for an empty run."""
    combined = np.zeros(len(sizes), values.dtype)
    combined[sizes > 0] = combine.reduceat(values, offsets(sizes)[:-1][sizes > 0])
    return combined


def to_list_array(values, sizes) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets(sizes), pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit integers; the constants are those of SplitMix64."""
    values = values ^ values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def pack_arrays(*arrays) -> bytes:
    """Arrays of unsigned 32-bit integers, compressed byte plane by byte plane."""
    parts = [[len(arrays)], [len(values) for values in arrays], *arrays]
    numbers = np.concatenate([np.asarray(part, "<u4") for part in parts])
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    numbers = np.ascontiguousarray(planes.T).view("<u4").ravel()
    start = 1 + int(numbers[0])
    return np.split(numbers[start:], offsets(numbers[1:start])[1:-1])
