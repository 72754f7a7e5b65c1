"""Exact Jaccard self-join of documents on their word shingles, using a token-group matrix.

Identical shingle sets are deduplicated first, and sets that provably have no match are pruned.
The rest are partitioned into small groups of similar sets. Each group stores the union of its
members' shingles as one row of the matrix. A set's overlap with that union is an upper bound on its
overlap with any member, so members are compared only with sets whose bound reaches the threshold.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from ledgerwright.distributed.graphs import connected_components
from ledgerwright.distributed.joins import first_per_key, join_back, join_many_to_many
from ledgerwright.llm import columns, token_groups
from ledgerwright.llm.thresholds import JaccardThreshold
from ledgerwright.sources.scratch import materialize, release

_SHINGLES_PER_GROUP = 100_000
_HASHES_PER_FAMILY = 4


def find_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    group_size: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every row.

    Each document is represented by its set of ``shingle_words``-word shingles, with A to Z
    lowercased; a shorter text yields one shingle of all its words. Shingles are compared by 64-bit
    hash. Two rows are linked if their Jaccard similarity is at least ``threshold``, so duplicate
    rows link to each other. A text that is null or has no words has an empty set and no links.

    ``component_id`` is the smallest non-null ``doc_id`` in the row's connected component, including
    its own. Links are counted but never enumerated: a cluster of near duplicates costs one matrix
    product per pair of groups, distributed across tasks. ``group_size`` does not affect the result.
    """
    return _assign_components(docs, shingle_words, threshold, group_size).select(
        "document.doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "document.doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    group_size: int = 128,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``find_similar_documents`` component.

    Rows with the same ``doc_id`` and ``text`` are kept at most once, and other ties are broken by a
    hash of the text. Documents without words have no links, so they are kept.
    """
    key_col = columns.temp_column_name(docs)
    retained_keys = (
        _assign_components(docs, shingle_words, threshold, group_size)
        .filter(col("document") == coalesce("first_document", "document"))
        .select(col("document").alias(key_col))
        .distinct()
    )
    unique_docs = first_per_key(
        docs.withColumn(key_col, columns.document_key()), [key_col], "text"
    )
    return unique_docs.join(retained_keys, key_col, "left_semi").drop(key_col)


def _assign_components(
    docs: DataFrame, width: int, threshold: float, group_size: int
) -> DataFrame:
    """Return each row's ``document`` key, set ``size`` and, for non-empty sets, its component."""
    if width < 1:
        raise ValueError("a shingle must have at least one word")
    jaccard = JaccardThreshold(threshold)
    texts = docs.select(columns.document_key().alias("document"), columns.utf8_text())
    summaries = materialize(
        texts.mapInArrow(
            partial(token_groups.describe, width=width), token_groups.SET_SUMMARY_SCHEMA
        )
    )
    sets = materialize(
        summaries.filter(col("size") > 0)
        .groupBy("digest", "short_digest", "size", "lowest")
        .agg(
            F.min("document").alias("document"),
            F.min("document.doc_id").alias("doc_id"),
            count("*").alias("copies"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    candidate_sets = materialize(_filter_candidate_sets(sets, texts, width, threshold))
    families = materialize(_with_families(candidate_sets))
    groups = materialize(_build_groups(families, texts, width, group_size))
    links = materialize(_links(groups, jaccard))
    components = materialize(_resolve_set_components(sets, links))
    release(sets, candidate_sets, families, groups, links)
    return summaries.join(components, "digest", "left")


def _filter_candidate_sets(
    sets: DataFrame, texts: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Prune sets that have too many unshared shingles to be similar to any other set.

    Counting only the shingles in part of the hash range prunes most unmatched sets at a fraction of
    the cost. This can only undercount, and sets not ruled out are kept, so no link is lost.
    """
    sample_shingles = partial(
        token_groups.shingles_in_range, width=width, share=2 * (1 - threshold)
    )
    unshared_counts = (
        texts.select("text")
        .mapInArrow(sample_shingles, "shingle long, short_digest long")
        .groupBy("shingle")
        .agg(
            F.min("short_digest").alias("short_digest"),
            F.max("short_digest").alias("highest"),
        )
        .filter(col("short_digest") == col("highest"))
        .groupBy("short_digest")
        .agg(count("*").alias("private"))
    )
    max_overlap = col("size") - coalesce("private", lit(0))
    return (
        sets.join(unshared_counts, "short_digest", "left")
        .filter(JaccardThreshold(threshold).could_cover(max_overlap, col("size")))
        .select("node", "document", "size", "lowest", "copies")
    )


def _with_families(sets: DataFrame) -> DataFrame:
    """Add a ``family`` key, built from the lowest shared hashes, that similar sets tend to share.

    Skipping unshared hashes keeps a near duplicate in its family regardless of how its edits hash.
    Using several hashes excludes texts that merely quote the same passage.
    """
    min_hashes = sets.select("node", explode("lowest").alias("hash"))
    shared_hashes = min_hashes.groupBy("hash").count().filter(col("count") > 1)
    family_hashes = F.slice(sort_array(collect_list("hash")), 1, _HASHES_PER_FAMILY)
    families = (
        join_back(min_hashes, shared_hashes, ["hash"], "left_semi")
        .groupBy("node")
        .agg(xxhash64(family_hashes).alias("family"))
    )
    return sets.join(families, "node", "left").withColumn(
        "family", coalesce("family", "node")
    )


def _build_groups(
    sets: DataFrame, texts: DataFrame, width: int, group_size: int
) -> DataFrame:
    """Build the matrix rows by hash-partitioning each family into groups of bounded size."""
    n_groups = greatest(count("*") / group_size, F.sum("size") / _SHINGLES_PER_GROUP)
    splits = sets.groupBy("family").agg(ceil(n_groups).alias("splits"))
    group_id = xxhash64("family", pmod(xxhash64("document"), "splits"))
    return (
        join_back(sets, splits, ["family"])
        .select(group_id.alias("group"), "node", "copies", "document")
        .join(texts, "document")
        .select("group", "node", "copies", "text")
        .distinct()
        .groupBy("group")
        .agg(collect_list(struct("node", "copies", "text")).alias("members"))
        .mapInArrow(
            partial(token_groups.build, width=width), token_groups.GROUPS_SCHEMA
        )
    )


def _links(groups: DataFrame, jaccard: JaccardThreshold) -> DataFrame:
    """Find links between sets within each group and across candidate group pairs."""
    group_data = struct("nodes", "copies", "union", "members")
    within_group = groups.filter(size("nodes") > 1).select(group_data.alias("queries"))
    cross_group = (
        _find_candidate_group_pairs(groups, jaccard)
        .join(groups.select("group", group_data.alias("queries")), "group")
        .join(
            groups.select(col("group").alias("other"), group_data.alias("opened")),
            "other",
        )
        .repartition("group", "other")
        .select("queries", "opened")
    )
    return cross_group.unionByName(within_group, allowMissingColumns=True).mapInArrow(
        partial(token_groups.link, jaccard=jaccard), token_groups.LINKS_SCHEMA
    )


def _find_candidate_group_pairs(
    groups: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    """Return group pairs sharing a shingle (matrix column) that is rare for a member of each.

    Similar sets share one of their rarest shingles, so no other pair of groups can contain a link,
    and a passage quoted by many documents does not generate candidate pairs.
    """
    entries = groups.select("group", posexplode("union").alias("column", "shingle"))
    group_counts = entries.groupBy("shingle").count().filter(col("count") > 1)
    shared_shingles = (
        join_back(entries, group_counts, ["shingle"])
        .groupBy("group")
        .agg(collect_list(struct("column", "count")).alias("shared"))
    )
    probes = materialize(
        groups.select("group", "union", "members")
        .join(shared_shingles, "group")
        .mapInArrow(
            partial(token_groups.rare_columns, jaccard=jaccard),
            token_groups.RARE_COLUMNS_SCHEMA,
        )
    )
    other_probes = probes.toDF("shingle", "other", "other_smallest", "other_largest")
    return (
        join_many_to_many(probes, other_probes, ["shingle"])
        .filter(col("group") < col("other"))
        .filter(jaccard.could_cover(col("largest"), col("other_smallest")))
        .filter(jaccard.could_cover(col("other_largest"), col("smallest")))
        .select("group", "other")
        .distinct()
    )


def _resolve_set_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return the connected component and per-document link count for each distinct set."""
    edges = (
        links.filter(col("node") != col("joined_to"))
        .select("node", "joined_to")
        .distinct()
    )
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labelled_sets = materialize(
        sets.join(connected_components(edges.toDF("source", "target")), "node", "left")
        .join(degrees, "node", "left")
        .select(
            "digest",
            "document",
            "doc_id",
            coalesce("component", "node").alias("component"),
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    representatives = labelled_sets.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.min("document").alias("first_document")
    )
    return join_back(labelled_sets, representatives, ["component"]).select(
        "digest", "component_id", "first_document", "n_links"
    )
