"""I-Match fingerprints implemented with built-in Spark functions only.

The lexicon holds the terms that are neither very common nor very rare in the corpus. A text's
signature is a hash of its sorted, distinct lexicon terms, so it ignores word order, stop words
and typos. Changing a single lexicon term changes the signature, so the fingerprint also includes
signatures for many random subsets of the lexicon, some of which an edit leaves unchanged. The
subsets come in several sizes, because the longer the text and the larger the edit, the smaller a
subset must be to remain unaffected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    explode_outer,
    first,
    lit,
    log,
    lower,
    lpad,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledgerwright.llm.columns import bind, temp_column_name, text_or_empty
from ledgerwright.sources.scratch import materialize, release

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# A lexicon of up to this many 8-byte hashes is broadcast; a larger one uses a shuffle join.
_BROADCAST_TERMS = 2_000_000
# A text above this ratio of common terms may be one of the duplicates that made them common.
_COMMON_TERM_RATIO = 0.75
# Fewer lexicon terms than this give an unreliable signature: one edit could have added them all.
_MIN_TERMS = 4


@dataclass(frozen=True)
class SubsetConfig:
    """Each tier has ``per_tier`` random subsets that partition ``1 / 4**tier`` of the lexicon."""

    tiers: int = 5
    per_tier: int = 12
    seed: int = 0


def build_lexicon(
    docs: DataFrame, min_idf: float = 2.3, max_idf: float = 10.0
) -> DataFrame:
    """Return the hash of each ``term`` whose inverse document frequency (IDF) is within range.

    Terms are lowercased runs of letters and digits. IDF is ln(rows / rows with the term), computed
    over all rows, including duplicate and empty ones. The default range keeps terms found in at
    most a tenth and at least one in 22,000 of the rows, which bounds the size of the lexicon.

    A large cluster of duplicates or near duplicates makes all of its terms common. Common terms are
    therefore recounted without the texts that consist mostly of them. Those that are no longer
    common are added to the lexicon, regardless of the cluster's share of the rows.
    """
    n_rows = docs.count()
    idf = log(lit(n_rows) / col("count"))
    term_counts = materialize(
        docs.select(explode(_distinct_terms()).alias("term"))
        .groupBy(xxhash64("term").alias("term"))
        .count()
        .filter(idf <= max_idf)
    )
    common_terms = term_counts.filter(idf < min_idf)
    common_term_texts = materialize(
        _find_common_term_texts(docs, common_terms.select("term"))
    )
    n_other_rows = n_rows - (common_term_texts.agg(F.sum("copies")).first()[0] or 0)
    recovered_terms = (
        common_term_texts.select(explode("terms").alias("term"), "copies")
        .groupBy("term")
        .agg(F.sum("copies").alias("copies"))
        .join(common_terms, "term")
        .filter(col("count") - col("copies") <= n_other_rows * math.exp(-min_idf))
    )
    in_range_terms = term_counts.filter(idf >= min_idf)
    lexicon = materialize(
        in_range_terms.select("term").union(recovered_terms.select("term"))
    )
    release(term_counts, common_term_texts)
    return lexicon


def fingerprint(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    subset_config: SubsetConfig = SubsetConfig(),
) -> DataFrame:
    """Replace each document's ``text`` with a ``fingerprint`` column.

    Identical texts have identical fingerprints. A text with too few lexicon terms, such as one with
    only stop words, falls back to all of its terms. A text with no terms, such as a null or empty
    one, is hashed as is, so it matches only identical texts. Rows are deduplicated on ``keys`` and
    ``text``, taking the other columns from an arbitrary duplicate. Documents already partitioned by
    a key are not shuffled, as long as the lexicon is small enough to broadcast.
    """
    lexicon = _broadcast_if_small(lexicon)
    prefix = temp_column_name(docs)
    text_hash, payload, position, term, lexicon_term, all_terms = (
        f"{prefix}_{suffix}" for suffix in "hoptka"
    )
    passthrough_cols = docs.drop(*keys, "text", "fingerprint").columns
    # Always keep a document's first exploded row: only it carries the payload and full term list.
    is_first = coalesce(position, lit(0)) == 0
    signature_terms = when(size(term) >= _MIN_TERMS, col(term)).otherwise(
        col(all_terms)
    )
    return (
        docs.select(
            *keys,
            _term_hashes().alias(all_terms),
            xxhash64(text_or_empty()).alias(text_hash),
            struct(*[f"`{name}`" for name in passthrough_cols]).alias(payload),
        )
        .select("*", posexplode_outer(all_terms).alias(position, term))
        .withColumn(all_terms, when(is_first, col(all_terms)))
        .join(
            lexicon.select(col("term").alias(lexicon_term)),
            col(term) == col(lexicon_term),
            "left",
        )
        .filter(col(lexicon_term).isNotNull() | is_first)
        .withColumn(payload, when(is_first, col(payload)))
        .groupBy(text_hash, *keys)
        .agg(
            first(payload, ignorenulls=True).alias(payload),
            first(all_terms, ignorenulls=True).alias(all_terms),
            collect_set(lexicon_term).alias(term),
        )
        .withColumn(term, sort_array(signature_terms))
        .select(
            *keys,
            f"{payload}.*",
            _signatures(col(term), col(text_hash), subset_config).alias("fingerprint"),
        )
    )


def signature_similarity(left_fingerprint: Column, right_fingerprint: Column) -> Column:
    """Return the fraction of matching signatures (0 to 1), ignoring subsets empty in both texts."""
    matches = zip_with(
        split(left_fingerprint, "-"),
        split(right_fingerprint, "-"),
        lambda left, right: when((left != "") | (right != ""), left == right),
    )
    return bind(
        array_compact(matches),
        lambda flags: array_size(array_remove(flags, False)) / array_size(flags),
    )


def _distinct_terms() -> Column:
    return array_distinct(
        regexp_extract_all(lower(text_or_empty()), lit(_TERM_PATTERN), 0)
    )


def _term_hashes() -> Column:
    return transform(_distinct_terms(), lambda term: xxhash64(term))


def _broadcast_if_small(terms: DataFrame) -> DataFrame:
    return broadcast(terms) if terms.count() <= _BROADCAST_TERMS else terms


def _find_common_term_texts(docs: DataFrame, common_terms: DataFrame) -> DataFrame:
    """Return the common ``terms`` and number of ``copies`` of texts with mostly common terms."""
    return (
        docs.select(
            xxhash64(text_or_empty()).alias("text"), _term_hashes().alias("terms")
        )
        .withColumn("n_terms", size("terms"))
        # A plain explode would make Spark tokenize each text again just to filter out empty ones.
        .select("text", "n_terms", explode_outer("terms").alias("term"))
        .join(_broadcast_if_small(common_terms), "term")
        .groupBy("text", "n_terms")
        .agg(collect_set("term").alias("terms"), count("*").alias("count"))
        .filter(size("terms") > col("n_terms") * _COMMON_TERM_RATIO)
        .select("terms", (col("count") / size("terms")).cast("long").alias("copies"))
    )


def _signatures(
    terms: Column, text_hash: Column, subset_config: SubsetConfig
) -> Column:
    """Build dash-separated hex signatures: 64 bits for the lexicon, 32 (or none) per subset."""
    full_signature = when(size(terms) > 0, xxhash64(terms)).otherwise(text_hash)
    tiers = [
        _tier_signatures(terms, tier, subset_config)
        for tier in range(subset_config.tiers)
    ]
    return lower(concat_ws("-", lpad(F.hex(full_signature), 16, "0"), *tiers))


def _tier_signatures(terms: Column, tier: int, subset_config: SubsetConfig) -> Column:
    def assign_subset(term: Column) -> Column:
        seeded_hash = xxhash64(
            term, lit(subset_config.seed * subset_config.tiers + tier)
        )
        subset = pmod(seeded_hash, lit(subset_config.per_tier * 4**tier))
        return struct(term.alias("term"), subset.alias("subset"))

    def hash_subset(subset_terms: Column) -> Column:
        hex_digest = lpad(F.hex(shiftrightunsigned(xxhash64(subset_terms), 32)), 8, "0")
        return when(size(subset_terms) > 0, hex_digest).otherwise("")

    def build_signatures(sampled_terms: Column) -> Column:
        terms_by_subset = (
            F.filter(sampled_terms, lambda x: x.subset == subset).term
            for subset in range(subset_config.per_tier)
        )
        return transform(array(*terms_by_subset), hash_subset)

    assignments = transform(terms, assign_subset)
    return bind(
        F.filter(assignments, lambda x: x.subset < subset_config.per_tier),
        build_signatures,
    )
