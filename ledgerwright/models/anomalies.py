"""Score and rank journal documents by their deviation from the ledger's usual posting patterns."""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    datediff,
    desc,
    element_at,
    floor,
    greatest,
    hour,
    inline,
    lit,
    log,
    log2,
    sign,
    stddev_pop,
    struct,
    try_divide,
    weekday,
    when,
    xxhash64,
)

from ledgerwright.distributed.joins import join_back
from ledgerwright.distributed.ordered import with_window_measures, row_number
from ledgerwright.functions.conditions import holds
from ledgerwright.functions.lines import is_positive
from ledgerwright.functions.money import cents, magnitude
from ledgerwright.ledger import Ledger
from ledgerwright.sources.scratch import materialize

# Log amounts up to this many standard deviations above the mean are not outliers.
_BASELINE_STDDEVS = 2
# A context with fewer lines than this is itself anomalous and too sparse for a reliable baseline.
_MIN_SUPPORT = 20
_SATURDAY = 5
_HOURS_PER_BAND = 3
_WHOLE_THOUSANDS_IN_CENTS = 100_000

# A feature of a line: the context columns it is conditioned on, and the observed columns.
Aspect = tuple[list[Column | str], list[Column | str]]


def _aspects() -> dict[str, Aspect]:
    entry_delay = datediff(col("entered_at").cast("date"), "posting_date")
    is_round_amount = cents("amount_local") % _WHOLE_THOUSANDS_IN_CENTS == 0
    return {
        "account": (["doc_type_key", "debit_credit"], ["account_type", "fs_line_item"]),
        "amount": (
            ["gl_account_key"],
            [magnitude("amount_local"), sign("amount_local")],
        ),
        "even_amount": (["category"], [holds(is_positive() & is_round_amount)]),
        "user": (["created_by"], ["category"]),
        "entry_time": (
            ["created_by"],
            [
                floor(hour("entered_at") / _HOURS_PER_BAND),
                weekday("entered_at") >= _SATURDAY,
            ],
        ),
        "entry_delay": (["category"], [magnitude(entry_delay), sign(entry_delay)]),
    }


def journal_anomaly_scores(ledger: Ledger) -> DataFrame:
    """Return each document's anomaly ``score``, review rank (``place``) and ``main_reason``.

    For each aspect, observations are counted within their context: accounts per document type,
    amount magnitudes per account, entry times per user, and so on. An observation's surprisal is
    the log2 ratio of the context's highest frequency to its own. A low-support context, such as a
    new user, is penalized and smoothed toward the ledger-wide distribution. Frequency alone cannot
    distinguish a large amount from an extreme one, so ``size`` is scored as well.

    A document's score is the sum, over all reasons, of the maximum surprisal among its lines.
    """
    aspects = _aspects()
    reasons = [*aspects, "size"]
    surprisal_cols = [f"{name}_surprise" for name in reasons]
    observations = materialize(_extract_observations(ledger, aspects))
    surprisal_lookup = materialize(_compute_surprisal(observations, list(aspects)))
    observations = _with_amount_surprisal(observations)
    for aspect in aspects:
        join_keys = [f"{aspect}_context", aspect]
        observations = observations.join(
            surprisal_lookup.toDF(*join_keys, f"{aspect}_surprise"), join_keys
        )

    surprisals = array(*surprisal_cols)
    max_position = array_position(surprisals, array_max(surprisals)).cast("int")
    main_reason = when(col("score") > 0, element_at(lit(reasons), max_position))
    documents = (
        observations.groupBy("document_number")
        .agg(*[F.max(name).alias(name) for name in surprisal_cols])
        .withColumn("score", reduce(add, map(col, surprisal_cols)))
    )
    ranked = with_window_measures(
        documents, [], [desc("score"), "document_number"], place=row_number()
    )
    return ranked.select(
        "document_number",
        "place",
        "score",
        main_reason.alias("main_reason"),
        *surprisal_cols,
    )


def _extract_observations(ledger: Ledger, aspects: dict[str, Aspect]) -> DataFrame:
    """Return each document's distinct feature rows, hashing observations to keep rows narrow."""
    hashes = {}
    for name, (context_cols, observed_cols) in aspects.items():
        hashes[f"{name}_context"] = xxhash64(lit(name), *context_cols)
        hashes[name] = xxhash64(lit(name), *observed_cols)
    return (
        ledger.postings.join(ledger.accounts, "gl_account_key", "left")
        .join(ledger.document_types, "doc_type_key", "left")
        .select(
            "document_number",
            "gl_account_key",
            log(F.abs("amount_local")).alias("size"),
            *[value.alias(name) for name, value in hashes.items()],
        )
        .distinct()
    )


def _compute_surprisal(observations: DataFrame, aspects: list[str]) -> DataFrame:
    """Compute the ``surprise`` score of each observed (``context``, ``observation``) pair."""
    aspect_structs = [
        struct(
            lit(name).alias("aspect"),
            col(f"{name}_context").alias("context"),
            col(name).alias("observation"),
        )
        for name in aspects
    ]
    unpivoted = observations.select(inline(array(*aspect_structs)))
    counts = unpivoted.groupBy(*unpivoted.columns).count()
    # Each aspect's observations have low cardinality, which bounds both windows' partitions.
    aspect_window = Window.partitionBy("aspect")
    context_window = Window.partitionBy("context")
    priors = (
        counts.groupBy("aspect", "observation")
        .agg(F.sum("count").alias("lines"))
        .withColumn("share", col("lines") / F.sum("lines").over(aspect_window))
        .select(
            "observation",
            "share",
            F.max("share").over(aspect_window).alias("top_share"),
        )
    )
    # Pad sparse contexts to the minimum support with pseudocounts from the ledger-wide prior.
    pseudocount = greatest(_MIN_SUPPORT - col("lines"), lit(0))
    smoothed_count = col("count") + pseudocount * col("share")
    max_count = greatest(
        F.max(smoothed_count).over(context_window), pseudocount * col("top_share")
    )
    surprisal = log2(max_count / smoothed_count) + log2(1 + pseudocount / col("lines"))
    return (
        join_back(counts, priors, ["observation"])
        .withColumn("lines", F.sum("count").over(context_window))
        .select("context", "observation", surprisal.alias("surprise"))
    )


def _with_amount_surprisal(observations: DataFrame) -> DataFrame:
    """Add ``size_surprise`` for unusually large amounts, assuming each account's are log-normal."""
    # Round so that floating-point summation order cannot change a rank.
    account_stats = observations.groupBy("gl_account_key").agg(
        F.round(avg("size"), 6).alias("mean"),
        F.round(stddev_pop("size"), 6).alias("spread"),
    )
    z_score = try_divide(col("size") - col("mean"), col("spread"))
    excess = greatest(z_score, lit(_BASELINE_STDDEVS)) ** 2 - _BASELINE_STDDEVS**2
    with_stats = observations.join(materialize(account_stats), "gl_account_key", "left")
    return with_stats.withColumn("size_surprise", excess / (2 * math.log(2)))
