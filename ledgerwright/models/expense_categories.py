"""Predict an expense's financial statement line item from its text, magnitude and department."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    exp,
    explode,
    get,
    lit,
    log,
    log1p,
    map_from_entries,
    nvl,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from ledgerwright.distributed.joins import join_back
from ledgerwright.functions.lines import line_count
from ledgerwright.functions.money import magnitude
from ledgerwright.functions.text import words
from ledgerwright.ledger import Ledger
from ledgerwright.operators.cleaning import distinct_lines
from ledgerwright.operators.reports import expense_lines
from ledgerwright.tables import LINE_KEY, Table

# Term counts per label. Rows with a null term hold the label's number of training examples.
CATEGORY_MODEL = Table(
    "category_model", {"term": "string", "label": "string", "uses": "bigint"}
)


def expense_examples(ledger: Ledger) -> DataFrame:
    """Return dated expense debits with their line item label (``actual``) and feature ``terms``."""
    lines = distinct_lines(
        expense_lines(ledger).dropna(subset=["posting_date", "fs_line_item"]),
        "posting_date",
        "cost_center_key",
        "document_header_text",
        magnitude("amount_local").alias("magnitude"),
        col("fs_line_item").alias("actual"),
    )
    categoricals = [
        concat_ws("=", lit(name), name) for name in ("department", "magnitude")
    ]
    terms = concat(
        array(*categoricals), coalesce(words(col("document_header_text")), array())
    )
    return lines.join(ledger.cost_centers, "cost_center_key", "left").select(
        *LINE_KEY, "posting_date", "actual", terms.alias("terms")
    )


def train_category_model(examples: DataFrame) -> DataFrame:
    """Train a multinomial naive Bayes model as a table of counts, without pruning rare terms."""
    terms = explode(array_append("terms", lit(None).cast("string")))
    return (
        examples.select(terms.alias("term"), col("actual").alias("label"))
        .groupBy("term", "label")
        .agg(line_count().alias("uses"))
    )


def suggest_categories(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Predict the most likely line item and its probability; both are null if the model is empty.

    Uses Laplace (add-one) smoothing and ignores out-of-vocabulary terms. Labels are statement line
    items, so every collected list of labels is bounded by the chart of accounts.
    """
    is_term = col("term").isNotNull()
    term_counts = (
        model.filter(is_term)
        .groupBy("term")
        .agg(map_from_entries(collect_list(struct("label", "uses"))).alias("uses"))
    )
    # All examples have terms, so every label has both an example count and a term count.
    label_counts = model.groupBy("label").agg(
        F.sum(when(~is_term, col("uses"))).alias("examples"),
        F.sum(when(is_term, col("uses"))).alias("terms"),
    )
    all_labels = label_counts.agg(
        sort_array(collect_list(struct(*label_counts.columns)))
    ).scalar()

    def joint_log_likelihood(label: Column) -> Column:
        base_score = log(label.examples) - size("seen") * log(
            label.terms + col("vocabulary")
        )
        return aggregate(
            "seen.uses",
            base_score,
            lambda acc, counts: acc + log1p(nvl(counts[label.label], lit(0))),
        )

    known_terms = array_sort(
        collect_list(when(col("uses").isNotNull(), struct("nth", "uses"))),
        lambda left, right: left.nth - right.nth,
    )
    max_score = array_max("odds")
    normalizer = aggregate(
        "odds", lit(0.0), lambda acc, score: acc + exp(score - max_score)
    )
    return (
        examples.select(*LINE_KEY, "actual", posexplode("terms").alias("nth", "term"))
        .transform(join_back, term_counts, ["term"], "left")
        .groupBy(*LINE_KEY, "actual")
        .agg(known_terms.alias("seen"))
        .withColumns(
            {"labels": all_labels, "vocabulary": term_counts.agg(line_count()).scalar()}
        )
        .withColumn("odds", transform("labels", joint_log_likelihood))
        .select(
            *LINE_KEY,
            "actual",
            get(
                "labels.label", array_position("odds", max_score).cast("int") - 1
            ).alias("suggested"),
            try_divide(lit(1), normalizer).alias("confidence"),
        )
    )
