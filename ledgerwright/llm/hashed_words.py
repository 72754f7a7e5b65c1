"""Vectorized tokenization of a batch of texts into arrays of 64-bit word hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from ledgerwright.llm.arrays import offsets, positions_in_runs, reduce_runs, mix64

_LINE_FEED = ord("\n")
_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
# Words up to this length are hashed in vectorized 8-byte chunks; the few longer ones individually.
_LONG_WORD_BYTES = 64
# 2**64 divided by the golden ratio: an odd multiplier with well-distributed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class HashedWords:
    """Word hashes for a batch of texts, split on ASCII whitespace with A to Z lowercased."""

    def __init__(self, texts: pa.BinaryArray):
        raw_texts = texts.to_pylist()
        # End every text with a line feed, and pad so that an 8-byte read never goes out of bounds.
        buffer = b"\n".join([*raw_texts, b" " * 8])
        self.text_starts = offsets([len(text) + 1 for text in raw_texts])
        self.bytes = np.frombuffer(buffer, np.uint8)[:-8]
        in_word = (self.bytes != 0x20) & ((self.bytes < 0x09) | (self.bytes > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = np.ascontiguousarray(boundaries[0::2])
        self.lengths = boundaries[1::2] - self.starts
        self.hashes = _hash_spans(buffer.lower(), self.starts, self.lengths)
        self.per_text = np.diff(np.searchsorted(self.starts, self.text_starts))

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of lines per text and the number of words per line."""
        line_ends = np.flatnonzero(self.bytes == _LINE_FEED)
        lines_per_text = np.diff(np.searchsorted(line_ends, self.text_starts))
        return lines_per_text, np.diff(
            np.searchsorted(self.starts, line_ends), prepend=0
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each ``width``-word shingle and the number of shingles per text.

        A text with at least one but fewer than ``width`` words yields one shingle of all its words.
        """
        shingle_counts = np.maximum(
            self.per_text - width + 1, np.minimum(self.per_text, 1)
        )
        first_word = np.repeat(
            offsets(self.per_text)[:-1], shingle_counts
        ) + positions_in_runs(shingle_counts)
        word_counts = np.repeat(self.per_text, shingle_counts)
        hashes = np.zeros(len(first_word), np.uint64)
        for offset in range(width):
            word_hashes = self.hashes.take(first_word + offset, mode="clip") * (
                offset < word_counts
            )
            hashes = mix64(hashes * _HASH_MULTIPLIER + word_hashes)
        return hashes, shingle_counts


def set_digests(hashes: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Return an order-independent 16-byte digest for each run of distinct hashes."""
    halves = [reduce_runs(np.add, values, sizes) for values in (hashes, mix64(hashes))]
    digests = pa.py_buffer(np.column_stack(halves))
    return pa.Array.from_buffers(pa.binary(16), len(sizes), [None, digests]).cast(
        pa.binary()
    )


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = lengths.astype(np.uint64) * _HASH_MULTIPLIER
    hashes = mix64(
        hashes ^ uint64_view[starts] & _BYTE_MASKS.take(lengths, mode="clip")
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = uint64_view[starts[pending] + offset] & _BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    for idx in pending:
        hashes[idx] = xxhash.xxh3_64_intdigest(
            data[starts[idx] : starts[idx] + lengths[idx]]
        )
    return hashes
