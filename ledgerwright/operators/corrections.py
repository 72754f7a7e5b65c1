"""Detection of document reversals and correction chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, when

from ledgerwright.distributed.graphs import connected_components
from ledgerwright.distributed.hot_keys import apply_per_key
from ledgerwright.distributed.joins import join_back, split_by_keys
from ledgerwright.distributed.ordered import with_window_measures, row_number
from ledgerwright.functions.lines import is_credit, is_debit, line_count
from ledgerwright.ledger import Ledger
from ledgerwright.operators.cleaning import aggregate_by_document
from ledgerwright.sources.scratch import materialize


def reversal_pairs(ledger: Ledger) -> DataFrame:
    """Match two-line documents one-to-one with their reversals.

    For each company, amount and account pair, documents are ordered by number, and the nth in
    one direction is paired with the nth in the opposite direction.
    """
    debit_account = col("debit_account")
    credit_account = col("credit_account")
    transfer_key = ["company_code_key", "amount", "lower_account", "higher_account"]
    transfers = materialize(
        _simple_transfers(ledger.postings).select(
            "document_number",
            "company_code_key",
            "amount",
            least(debit_account, credit_account).alias("lower_account"),
            greatest(debit_account, credit_account).alias("higher_account"),
            (debit_account < credit_account).alias("direction"),
        )
    )
    # Few keys have transfers in both directions, so filter to those before sorting.
    is_two_way = (F.min("direction") != F.max("direction")).alias("is_two_way")
    direction_flags = apply_per_key(
        transfers,
        transfer_key,
        lambda subset: subset.groupBy(*transfer_key).agg(is_two_way),
    )
    two_way_keys = materialize(direction_flags.filter("is_two_way"))
    prefiltered, _ = split_by_keys(transfers, two_way_keys, transfer_key)
    candidates = join_back(prefiltered, two_way_keys, transfer_key, "left_semi")
    return (
        with_window_measures(
            candidates,
            [*transfer_key, "direction"],
            ["document_number"],
            turn=row_number(),
        )
        .groupBy(*transfer_key, "turn")
        .agg(
            F.min("document_number").alias("first_document"),
            F.max("document_number").alias("second_document"),
        )
        .filter(col("first_document") != col("second_document"))
        .select("first_document", "second_document", "company_code_key", "amount")
    )


def _simple_transfers(postings: DataFrame) -> DataFrame:
    """Return two-line documents that transfer an amount between two accounts of one company."""
    fields = {
        "company": "company_code_key",
        "account": "gl_account_key",
        "amount": "amount_local",
    }
    documents = aggregate_by_document(
        postings,
        ["debit_credit", *fields.values()],
        line_count().alias("lines"),
        *[
            F.max(when(side_condition, col(column))).alias(f"{side}_{name}")
            for side, side_condition in [("debit", is_debit()), ("credit", is_credit())]
            for name, column in fields.items()
        ],
    )
    return documents.filter(
        (col("lines") == 2)
        & (col("debit_company") == col("credit_company"))
        & (col("debit_account") != col("credit_account"))
        & (col("debit_amount") == col("credit_amount"))
        & (col("debit_amount") > 0)
    ).withColumnsRenamed(
        {"debit_company": "company_code_key", "debit_amount": "amount"}
    )


def correction_chains(ledger: Ledger) -> DataFrame:
    """Return amending and amended documents with their chain's size and first and last document.

    An amendment's reference is the number of the document it amends. A chain is a connected
    component of these links, treated as undirected, and may have any depth, branches and cycles.
    """
    members = materialize(connected_components(_amendment_links(ledger.postings)))
    chains = members.groupBy("component").agg(
        F.min("node").alias("first_document"),
        F.max("node").alias("last_document"),
        line_count().alias("chain_size"),
    )
    linked_documents = join_back(members, chains, ["component"]).drop("component")
    return linked_documents.withColumnRenamed("node", "document_number")


def _amendment_links(postings: DataFrame) -> DataFrame:
    document_numbers = postings.select(
        col("document_number").alias("target")
    ).distinct()
    references = postings.select("document_number", "reference").toDF(
        "source", "target"
    )
    # Most references are not document numbers, so prefilter by range to avoid shuffling them.
    min_number, max_number = (
        postings.agg(agg_fn("document_number")).scalar() for agg_fn in (F.min, F.max)
    )
    target = col("target")
    candidate_links = references.filter(
        target.between(min_number, max_number) & (target != col("source"))
    )
    return join_back(
        candidate_links, document_numbers, ["target"], "left_semi"
    ).distinct()
