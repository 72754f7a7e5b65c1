"""Task-level Jaccard join functions for batches of documents, groups and group pairs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from ledgerwright.llm.arrays import (
    to_list_array,
    count_pairs,
    slice_batches,
    run_indices,
    pack_arrays,
    positions_in_runs,
    reduce_runs,
    mix64,
    unpack_arrays,
)
from ledgerwright.llm.columns import DOCUMENT_KEY_TYPE
from ledgerwright.llm.hashed_words import HashedWords, set_digests
from ledgerwright.llm.thresholds import JaccardThreshold

SET_SUMMARY_SCHEMA = f"""document {DOCUMENT_KEY_TYPE}, size long, digest binary, short_digest long,
    lowest array<long>"""
# ``members`` packs each member's size and its shingles, as indices into the sorted ``union``.
GROUPS_SCHEMA = "group long, nodes array<long>, copies array<long>, union array<long>, members binary"
RARE_COLUMNS_SCHEMA = "shingle long, group long, smallest long, largest long"
LINKS_SCHEMA = "node long, joined_to long, n_links long"

_NUM_MIN_HASHES = 8
_GROUPS_PER_BATCH = 64
_COLUMNS_PER_PRODUCT = 8192

Batches = Iterable[pa.RecordBatch]


def describe(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    """Yield the size, digests and bottom-k hashes of each document's shingle set."""
    for docs in slice_batches(batches):
        shingles, sizes = _shingle_sets(docs["text"], width)
        yield pa.record_batch(
            {
                "document": docs["document"],
                "size": sizes,
                "digest": set_digests(shingles, sizes),
                "short_digest": _short_digests(shingles, sizes),
                "lowest": _bottom_k_hashes(shingles, sizes),
            }
        )


def shingles_in_range(
    batches: Batches, width: int, share: float
) -> Iterator[pa.RecordBatch]:
    """Sample the shingles in the lowest ``share`` of the hash range, each with its set's digest."""
    for docs in slice_batches(batches):
        shingles, sizes = _shingle_sets(docs["text"], width)
        in_range = shingles >> 32 < int(share * 2**32)
        digests = np.repeat(_short_digests(shingles, sizes), sizes)
        yield pa.record_batch(
            {
                "shingle": shingles[in_range].view(np.int64),
                "short_digest": digests[in_range],
            }
        )


def build(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    """Build each group's shingle union and encode its members as indices into that union."""
    for groups in _slice_group_batches(batches):
        unions, packed = [], []
        for members in groups["members"]:
            shingles, shingle_counts = HashedWords(
                members.values.field("text")
            ).shingles(width)
            union, col_idx = np.unique(shingles.view(np.int64), return_inverse=True)
            member_idx, col_idx, _ = count_pairs(run_indices(shingle_counts), col_idx)
            unions.append(union)
            packed.append(pack_arrays(np.bincount(member_idx), col_idx))
        members = groups["members"].flatten()
        group_sizes = groups["members"].value_lengths()
        yield pa.record_batch(
            {
                "group": groups["group"],
                "nodes": to_list_array(members.field("node"), group_sizes),
                "copies": to_list_array(members.field("copies"), group_sizes),
                "union": unions,
                "members": packed,
            }
        )


def rare_columns(
    batches: Batches, jaccard: JaccardThreshold
) -> Iterator[pa.RecordBatch]:
    """Yield the shingles in any member's rarest-first prefix that also occur in other groups."""

    def prefix_filter(
        union: pa.Scalar, members: pa.Scalar, shared: pa.Scalar, group: pa.Scalar
    ):
        union = union.values.to_numpy()
        shared = shared.values
        sizes, col_idx = _unpack_members(members)
        frequencies = np.ones(len(union), np.int64)
        frequencies[shared.field("column").to_numpy()] = shared.field(
            "count"
        ).to_numpy()
        rarity_order = np.argsort(frequencies, kind="stable")
        member_idx, rank, _ = count_pairs(
            run_indices(sizes), np.argsort(rarity_order)[col_idx]
        )
        in_prefix = positions_in_runs(sizes) < jaccard.prefix_length(sizes)[member_idx]
        prefix_cols = rarity_order[np.unique(rank[in_prefix])]
        shingles = union[prefix_cols[frequencies[prefix_cols] > 1]]
        return np.broadcast_arrays(shingles, group.as_py(), sizes.min(), sizes.max())

    for groups in _slice_group_batches(batches):
        results = map(
            prefix_filter,
            *groups.select(["union", "members", "shared", "group"]).columns,
        )
        yield _concat_results(results, ["shingle", "group", "smallest", "largest"])


def link(batches: Batches, jaccard: JaccardThreshold) -> Iterator[pa.RecordBatch]:
    """Yield the link count and connected component label of each linked set in a group pair.

    If ``opened`` is null, the query group is compared with itself.
    """
    for pairs in _slice_group_batches(batches):
        results = [
            (
                _link_across_groups(_Group(queries), _Group(candidates), jaccard)
                if candidates.is_valid
                else _link_within_group(_Group(queries), jaccard)
            )
            for queries, candidates in zip(pairs["queries"], pairs["opened"])
        ]
        yield _concat_results(results, ["node", "joined_to", "n_links"])


class _Group:
    def __init__(self, record: pa.StructScalar):
        self.nodes = record["nodes"].values.to_numpy()
        self.copies = record["copies"].values.to_numpy()
        self.union = record["union"].values.to_numpy()
        self.members = record["members"]


def _link_within_group(group: _Group, jaccard: JaccardThreshold) -> list[np.ndarray]:
    adjacency = _similarity_mask(group, group, jaccard)
    labels, _ = _min_reachable_nodes(adjacency, group.nodes, group.nodes)
    n_links = adjacency @ group.copies - group.copies
    return [values[n_links > 0] for values in (group.nodes, labels, n_links)]


def _link_across_groups(
    queries: _Group, group: _Group, jaccard: JaccardThreshold
) -> list[np.ndarray]:
    adjacency = _similarity_mask(queries, group, jaccard)
    nodes = np.concatenate([queries.nodes, group.nodes])
    labels = np.concatenate(_min_reachable_nodes(adjacency, queries.nodes, group.nodes))
    n_links = np.concatenate([adjacency @ group.copies, queries.copies @ adjacency])
    return [values[n_links > 0] for values in (nodes, labels, n_links)]


def _similarity_mask(
    queries: _Group, group: _Group, jaccard: JaccardThreshold
) -> np.ndarray:
    """Return a mask of similar query-member pairs, unpacking the group only if one is possible."""
    mask = np.zeros((len(queries.nodes), len(group.nodes)), bool)
    sizes, query_cols = _unpack_members(queries.members)
    union_idx = np.searchsorted(group.union, queries.union)
    in_union = (group.union.take(union_idx, mode="clip") == queries.union)[query_cols]
    query_idx = run_indices(sizes)
    can_match = jaccard.could_cover(
        np.bincount(query_idx[in_union], minlength=len(sizes)), sizes
    )
    if not can_match.any():
        return mask

    keep = in_union & can_match[query_idx]
    query_coo = (
        (np.cumsum(can_match) - 1)[query_idx[keep]],
        union_idx[query_cols[keep]],
        can_match.sum(),
    )
    member_sizes, member_cols = _unpack_members(group.members)
    member_coo = run_indices(member_sizes), member_cols, len(member_sizes)
    overlap = 0
    for start in range(0, len(group.union), _COLUMNS_PER_PRODUCT):
        span = range(start, min(start + _COLUMNS_PER_PRODUCT, len(group.union)))
        overlap += (
            _to_dense_block(*query_coo, span) @ _to_dense_block(*member_coo, span).T
        ).astype(np.int64)
    mask[can_match] = jaccard.is_reached(overlap, sizes[can_match, None], member_sizes)
    return mask


def _to_dense_block(
    rows: np.ndarray, cols: np.ndarray, n_rows: int, span: range
) -> np.ndarray:
    """Densify the ``span`` columns of a sparse binary matrix given in coordinate (COO) format."""
    in_span = (cols >= span.start) & (cols < span.stop)
    matrix = np.zeros((n_rows, len(span)), np.float32)
    matrix[rows[in_span], cols[in_span] - span.start] = 1
    return matrix


def _min_reachable_nodes(
    adjacency: np.ndarray, row_labels: np.ndarray, col_labels: np.ndarray
):
    """Label each node of a bipartite graph with the minimum node ID in its connected component."""
    sentinel = np.iinfo(np.int64).max
    while True:
        col_labels = np.minimum(
            col_labels, np.where(adjacency, row_labels[:, None], sentinel).min(axis=0)
        )
        updated = np.minimum(
            row_labels, np.where(adjacency, col_labels, sentinel).min(axis=1)
        )
        if np.array_equal(updated, row_labels):
            return row_labels, col_labels
        row_labels = updated


def _shingle_sets(texts: pa.BinaryArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    shingles, shingle_counts = HashedWords(texts).shingles(width)
    codes, uniques = pd.factorize(shingles)
    text_idx, codes, _ = count_pairs(run_indices(shingle_counts), codes)
    return uniques[codes], np.bincount(text_idx, minlength=len(shingle_counts))


def _short_digests(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return reduce_runs(np.add, mix64(shingles), sizes).view(np.int64)


def _bottom_k_hashes(shingles: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Return up to k smallest hashes per set, sorting only the low range expected to hold 4k."""
    set_idx = run_indices(sizes)
    low_idx = np.flatnonzero(
        (shingles >> 32).view(np.int64) * sizes[set_idx] < 4 * _NUM_MIN_HASHES << 32
    )
    low_idx = low_idx[np.lexsort((shingles[low_idx], set_idx[low_idx]))]
    counts = np.bincount(set_idx[low_idx], minlength=len(sizes))
    min_hashes = shingles[low_idx[positions_in_runs(counts) < _NUM_MIN_HASHES]] >> 1
    return to_list_array(min_hashes.view(np.int64), np.minimum(counts, _NUM_MIN_HASHES))


def _unpack_members(packed: pa.BinaryScalar) -> list[np.ndarray]:
    return [values.astype(np.int64) for values in unpack_arrays(packed.as_py())]


def _slice_group_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _GROUPS_PER_BATCH):
            yield batch.slice(start, _GROUPS_PER_BATCH)


def _concat_results(
    results: Iterable[Iterable[np.ndarray]], names: list[str]
) -> pa.RecordBatch:
    return pa.record_batch(
        [np.concatenate(column) for column in zip(*results)], names=names
    )
