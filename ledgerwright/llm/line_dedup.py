"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

This is an exact set-similarity join with prefix filtering. Each line's words are sorted from rare
to common and only the first few are indexed, because similar lines must share one of them. Length,
positional and bitmap filters prune nearly all candidate pairs; the rest are verified against their
full word sets.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerwright.distributed.joins import first_per_key
from ledgerwright.llm import columns, rarity
from ledgerwright.llm.line_postings import (
    LINES_SCHEMA,
    describe_lines,
    keep_partnered,
    passes_filters,
)
from ledgerwright.llm.thresholds import JaccardThreshold
from ledgerwright.operators.cleaning import union_all
from ledgerwright.session import with_settings
from ledgerwright.sources.scratch import materialize, release

# Compare each line with this many of the earliest lines in its cell (salt bucket), then with all
# candidates if still unmatched. One match is enough, so a large cluster of near duplicates is
# never compared pairwise.
_CANDIDATE_LIMITS = (4, None)
# Postings are small and uniform, so the row count bounds a batch and Spark need not size each row.
_POSTING_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "100000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
}


def remove_duplicate_lines(
    docs: DataFrame, threshold: float = 0.8, postings_per_cell: int = 1024
) -> DataFrame:
    """Remove duplicate lines from each row's ``text``, and add ``n_lines`` and ``n_removed``.

    A line is removed if the Jaccard similarity between its word set (A to Z lowercased) and that of
    any earlier line is at least ``threshold``, whether or not the earlier line is kept. Lines are
    ordered by ``doc_id`` and then line number, so duplicates within a document are removed too.

    Blank lines are kept, and a null text stays null. Rows with the same ``doc_id`` and ``text`` are
    treated as one document and get the same result; other rows sharing an ID are ordered by a hash
    of the text. ``postings_per_cell`` bounds the lines per join key and does not affect the result.
    """
    result_col = columns.temp_column_name(docs)
    cleaned = _with_cleaned_text(
        docs, result_col, JaccardThreshold(threshold), postings_per_cell
    )
    return columns.with_struct_fields(cleaned, col(result_col)).drop(result_col)


def drop_duplicate_lines(
    docs: DataFrame, threshold: float = 0.8, postings_per_cell: int = 1024
) -> DataFrame:
    """Like ``remove_duplicate_lines``, but add no columns and drop rows that lose every word."""
    result_col = columns.temp_column_name(docs)
    cleaned = col(result_col)
    return (
        _with_cleaned_text(
            docs,
            result_col,
            JaccardThreshold(threshold),
            postings_per_cell,
            keep_emptied=False,
        )
        .withColumn("text", cleaned.text)
        .drop(result_col)
    )


def _with_cleaned_text(
    docs: DataFrame,
    result_col: str,
    jaccard: JaccardThreshold,
    postings_per_cell: int,
    keep_emptied: bool = True,
) -> DataFrame:
    """Add a ``result_col`` struct: the text rebuilt from retained and blank lines, plus counts."""
    retained = col(result_col)
    retained_lines = _find_retained_lines(docs, jaccard, postings_per_cell).select(
        struct("*").alias(result_col)
    )
    joined = docs.join(
        _with_hash_join_hint(retained_lines),
        columns.document_key() == retained.document,
        "left",
    )
    if not keep_emptied:
        joined = joined.filter(
            retained.isNotNull() | ~columns.text_or_empty().rlike(columns.WORD_PATTERN)
        )
    rebuild = partial(_rebuild_text, staying=coalesce(retained.line_nos, array()))
    return joined.withColumn(
        result_col, columns.bind(columns.lines(col("text")), rebuild)
    )


def _with_hash_join_hint(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join built on this side (one small row per key) to avoid sorting."""
    return df.hint("shuffle_hash")


def _rebuild_text(lines: Column, staying: Column) -> Column:
    blank_line_nos = transform(
        lines, lambda line, line_no: when(~line.rlike(columns.WORD_PATTERN), line_no)
    )
    return columns.bind(
        sort_array(concat(staying, array_compact(blank_line_nos))),
        lambda line_nos: struct(
            array_join(transform(line_nos, lambda line_no: lines[line_no]), "\n").alias(
                "text"
            ),
            coalesce(array_size(lines), lit(0)).alias("n_lines"),
            coalesce(array_size(lines) - F.size(line_nos), lit(0)).alias("n_removed"),
        ),
    )


def _find_retained_lines(
    docs: DataFrame, jaccard: JaccardThreshold, postings_per_cell: int
) -> DataFrame:
    """Return, per ``document``, the non-blank ``line_nos`` that duplicate no earlier line."""
    texts = docs.select(columns.document_key().alias("document"), columns.utf8_text())
    levels = docs.sparkSession.sparkContext.broadcast(rarity.frequency_levels(docs))
    describe = partial(
        describe_lines, jaccard=jaccard, levels=levels, crowd=postings_per_cell
    )
    all_lines = texts.mapInArrow(describe, LINES_SCHEMA)
    unique_lines = materialize(
        first_per_key(all_lines, ["digest"], "document", "line_no").select(
            monotonically_increasing_id().alias("line"), "document", "line_no", "parts"
        )
    )
    near_duplicates = _find_near_duplicates(
        unique_lines, texts, jaccard, postings_per_cell
    )
    retained_lines = materialize(
        unique_lines.join(_with_hash_join_hint(near_duplicates), "line", "left_anti")
        .groupBy("document")
        .agg(collect_list("line_no").alias("line_nos"))
    )
    release(unique_lines)
    return retained_lines


def _find_near_duplicates(
    unique_lines: DataFrame,
    texts: DataFrame,
    jaccard: JaccardThreshold,
    postings_per_cell: int,
) -> DataFrame:
    """Given lines with distinct word sets, return those that are similar to an earlier line."""
    with with_settings(unique_lines.sparkSession, _POSTING_BATCH_CONF):
        postings = _build_candidate_postings(unique_lines, jaccard, postings_per_cell)
    word_sets = materialize(_build_word_sets(postings, texts))
    matches, unmatched = [], postings
    for candidate_limit in _CANDIDATE_LIMITS:
        pairs = _generate_candidate_pairs(unmatched, postings, jaccard, candidate_limit)
        matches.append(materialize(_verify_pairs(pairs, word_sets, jaccard)))
        unmatched = unmatched.join(matches[-1], "line", "left_anti")
    release(postings, word_sets)
    return union_all(matches)


def _build_candidate_postings(
    unique_lines: DataFrame, jaccard: JaccardThreshold, postings_per_cell: int
) -> DataFrame:
    """Return prefix postings that may match another line, ranked in corpus order within each cell.

    Postings for a hot key (a very frequent word) are salted across several cells and never pruned.
    """
    previous_word = col("prefix")[greatest(col("position") - 1, lit(0))]
    postings = (
        unique_lines.select("line", inline("parts"))
        .select("*", posexplode("prefix").alias("position", "word"))
        .select(
            "word", "line", "size", "bitmap", "position", previous_word.alias("before")
        )
    )
    hot_keys = materialize(
        postings.filter(col("word") < 0)
        .groupBy("word")
        .agg(ceil(count("*") / postings_per_cell).alias("cells"))
        .filter(col("cells") > 1)
    )
    unskewed_postings = postings.join(hot_keys, "word", "left_anti")
    candidates = (
        unskewed_postings.repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(partial(keep_partnered, jaccard=jaccard), unskewed_postings.schema)
    )
    cell_window = Window.partitionBy("word", "cell").orderBy("place")
    return materialize(
        candidates.withColumn("cells", lit(1))
        .unionByName(postings.join(hot_keys, "word"))
        .join(
            unique_lines.select("line", struct("document", "line_no").alias("place")),
            "line",
        )
        .withColumn("cell", pmod(xxhash64("line"), "cells"))
        .withColumn("age", row_number().over(cell_window))
        .drop("before")
    )


def _generate_candidate_pairs(
    probes: DataFrame,
    postings: DataFrame,
    jaccard: JaccardThreshold,
    candidate_limit: int | None,
) -> DataFrame:
    """Pair each ``line`` with the ``earlier`` lines that pass the filters.

    Search the first ``candidate_limit`` postings in its cell, or all cells if the limit is None.
    """
    if candidate_limit is None:
        probes = probes.withColumn("cell", explode(sequence(lit(0), col("cells") - 1)))
    else:
        postings = postings.filter(col("age") <= candidate_limit)
    filter_cols = [
        col(f"{side}.{name}")
        for side in ("own", "other")
        for name in ("size", "position")
    ]
    differing_bits = bit_count(col("own.bitmap").bitwiseXOR(col("other.bitmap")))
    return (
        probes.alias("own")
        .join(postings.alias("other"), ["word", "cell"])
        .filter(passes_filters(jaccard, *filter_cols, differing_bits))
        .filter(col("other.place") < col("own.place"))
        .select("own.line", col("other.line").alias("earlier"))
        .distinct()
    )


def _build_word_sets(postings: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one word set per line that has a posting, even if its source row is duplicated."""
    candidate_lines = postings.groupBy("place.document").agg(
        collect_set(struct("line", "place.line_no")).alias("wanted")
    )

    def select_lines(lines: Column) -> Column:
        return transform(
            "wanted",
            lambda x: struct(x.line.alias("line"), lines[x.line_no].alias("text")),
        )

    selected_lines = columns.bind(
        columns.lines(col("text").cast("string")), select_lines
    )
    words = array_distinct(columns.words(columns.lower_ascii(col("text"))))
    return (
        texts.join(_with_hash_join_hint(candidate_lines), "document")
        .select(inline(selected_lines))
        .distinct()
        .select("line", words.alias("set"))
    )


def _verify_pairs(
    pairs: DataFrame, word_sets: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    overlap, size, other_size = (
        F.size(word_set).cast("long")
        for word_set in (array_intersect("set", "earlier_set"), "set", "earlier_set")
    )
    return (
        pairs.join(word_sets, "line")
        .join(word_sets.toDF("earlier", "earlier_set"), "earlier")
        .filter(jaccard.is_reached(overlap, size, other_size))
        .select("line")
        .distinct()
    )
