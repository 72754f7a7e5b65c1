"""Document-level features that distinguish prose from noise in any space-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa

from ledgerwright.llm.arrays import (
    count_pairs,
    slice_batches,
    offsets,
    run_indices,
    positions_in_runs,
    reduce_runs,
)
from ledgerwright.llm.hashed_words import HashedWords

# The fraction of a text's bytes in each class is a feature. Unlisted bytes form an "other" class.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "non_ascii": bytes(range(128, 256)),
    "white_space": string.whitespace.encode(),
    "full_stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "separator": b"|/\\",
    "symbol": b"#$%&*+=@^_~",
    "bracket": b"()<>[]{}",
}
_CLASS_OF_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_BYTE_CLASSES.values(), 1)
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_SENTENCE_ENDS = list(b".!?\"'")
_SHORT_WORD_BYTES = 3

FEATURE_NAMES = (
    "other_share",
    *[f"{name}_share" for name in _BYTE_CLASSES],
    "n_words",
    "mean_word_bytes",
    "longest_word_bytes",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
    "top_trigram_share",
    "words_per_line",
    "finished_line_share",
    "distinct_line_share",
    "top_line_share",
)


def text_statistics(texts: pa.BinaryArray) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per entry in ``FEATURE_NAMES``.

    Ratios with a zero denominator are 0.
    """
    batches = slice_batches([pa.record_batch({"text": texts})])
    features = [_statistics(HashedWords(docs["text"])) for docs in batches]
    return np.concatenate([np.empty((0, len(FEATURE_NAMES))), *features]).astype(
        np.float32
    )


def _statistics(words: HashedWords) -> np.ndarray:
    return np.column_stack(
        [
            _byte_shares(words),
            words.per_text,
            _mean(words.lengths, words.per_text),
            reduce_runs(np.maximum, words.lengths, words.per_text),
            _mean(words.lengths <= _SHORT_WORD_BYTES, words.per_text),
            *_diversity_statistics(words.hashes, words.per_text),
            *_diversity_statistics(*words.shingles(3)),
            *_line_statistics(words),
        ]
    )


def _byte_shares(words: HashedWords) -> np.ndarray:
    sizes = np.diff(words.text_starts)
    n_classes = len(_BYTE_CLASSES) + 1
    bins = (
        np.repeat(np.arange(len(sizes)) * n_classes, sizes)
        + _CLASS_OF_BYTE[words.bytes]
    )
    return (
        np.bincount(bins, minlength=len(sizes) * n_classes).reshape(-1, n_classes)
        / sizes[:, None]
    )


def _line_statistics(words: HashedWords) -> list[np.ndarray]:
    """Compute line-level features, ignoring lines with no words."""
    raw_line_counts, words_per_line = words.lines()
    lines_per_text = reduce_runs(
        np.add, (words_per_line > 0).astype(np.int64), raw_line_counts
    )
    words_per_line = words_per_line[words_per_line > 0]
    last_word = offsets(words_per_line)[1:] - 1
    last_byte = words.bytes[words.starts[last_word] + words.lengths[last_word] - 1]
    positional_hashes = words.hashes * (2 * positions_in_runs(words_per_line) + 1).view(
        np.uint64
    )
    return [
        _mean(words_per_line, lines_per_text),
        _mean(np.isin(last_byte, _SENTENCE_ENDS), lines_per_text),
        *_diversity_statistics(
            reduce_runs(np.add, positional_hashes, words_per_line), lines_per_text
        ),
    ]


def _diversity_statistics(
    hashes: np.ndarray, items_per_text: np.ndarray
) -> list[np.ndarray]:
    """Return each text's distinct-item ratio and the relative frequency of its most common item."""
    text_indices, _, frequencies = count_pairs(
        run_indices(items_per_text), pd.factorize(hashes)[0]
    )
    n_distinct = np.bincount(text_indices, minlength=len(items_per_text))
    max_frequency = reduce_runs(np.maximum, frequencies, n_distinct)
    return [
        count / np.maximum(items_per_text, 1) for count in (n_distinct, max_frequency)
    ]


def _mean(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return reduce_runs(np.add, values.astype(np.int64), sizes) / np.maximum(sizes, 1)
