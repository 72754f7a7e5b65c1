"""Posting rules that define which accounts a document may be posted to.

The same rules are used to assign accounts to new documents and to validate existing lines.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    explode,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from ledgerwright.functions.conditions import are_present, holds
from ledgerwright.functions.lines import (
    ASSET,
    CASH,
    EXPENSE,
    FIXED_ASSETS,
    LIABILITY,
    PAYABLES,
    RECEIVABLES,
    REVENUE,
    credit_total,
    debit_total,
    is_debit,
    line_count,
    has_account_type,
    has_fs_line_item,
)
from ledgerwright.functions.money import zero_if_null


def _accounts_by_code(condition: Column) -> Column:
    """Aggregate matching accounts into an array of (code, key) structs, sorted by code."""
    return sort_array(
        collect_list(when(condition, struct("gl_account", "gl_account_key")))
    )


@dataclass(frozen=True)
class AccountPool:
    """All accounts of the given types, ordered by type as listed and then by account code."""

    account_types: tuple[str, ...]

    def allows(self) -> Column:
        return has_account_type(*self.account_types)

    def candidates(self) -> Column:
        return concat(
            *[_accounts_by_code(has_account_type(name)) for name in self.account_types]
        )


@dataclass(frozen=True)
class ControlAccount:
    """The accounts of one financial statement line item. New documents use the lowest code."""

    fs_line_item: str

    def allows(self) -> Column:
        return has_fs_line_item(self.fs_line_item)

    def candidates(self) -> Column:
        return F.slice(_accounts_by_code(self.allows()), 1, 1)


@dataclass(frozen=True)
class PostingRule:
    debit: AccountPool | ControlAccount
    credit: AccountPool | ControlAccount


# Standard posting rules by document category. Other categories fall back to DEFAULT_RULE.
POSTING_RULES = {
    "AR": PostingRule(
        debit=ControlAccount(RECEIVABLES), credit=AccountPool((REVENUE,))
    ),
    "AP": PostingRule(debit=AccountPool((EXPENSE,)), credit=ControlAccount(PAYABLES)),
    "Asset": PostingRule(
        debit=ControlAccount(FIXED_ASSETS), credit=ControlAccount(CASH)
    ),
}
DEFAULT_RULE = PostingRule(
    debit=AccountPool((EXPENSE, ASSET)), credit=AccountPool((REVENUE, LIABILITY))
)


def _rule_expr_by_category(
    build_expr: Callable[[PostingRule], Column], category_col: str = "category"
) -> Column:
    expr = build_expr(DEFAULT_RULE)
    for category, rule in POSTING_RULES.items():
        expr = when(col(category_col) == category, build_expr(rule)).otherwise(expr)
    return expr


def matches_posting_rule() -> Column:
    """Check whether a line's account is allowed for its side and its document's ``category``."""
    return holds(
        _rule_expr_by_category(
            lambda rule: when(is_debit(), rule.debit.allows()).otherwise(
                rule.credit.allows()
            )
        )
    )


def account_pools(accounts: DataFrame) -> DataFrame:
    """Return the accounts of each type with the zero-based ``position`` used to select them."""
    pools = accounts.groupBy("account_type").agg(
        _accounts_by_code(are_present("account_type")).alias("pool")
    )
    members = pools.select(
        "account_type", posexplode("pool").alias("position", "account")
    )
    return members.select("account_type", "position", "account.*")


def control_accounts(accounts: DataFrame) -> DataFrame:
    """Return the account with the lowest code for each financial statement line item."""
    line_items = accounts.groupBy("fs_line_item").agg(
        _accounts_by_code(are_present("fs_line_item")).alias("accounts")
    )
    return line_items.select("fs_line_item", inline(F.slice("accounts", 1, 1)))


def with_turnover(accounts: DataFrame, postings: DataFrame) -> DataFrame:
    """Add each account's line count, debit total and credit total, or 0 if it has no postings."""
    metrics = {
        "lines": line_count(),
        "debits": debit_total(),
        "credits": credit_total(),
    }
    turnover = postings.groupBy("gl_account_key").agg(
        *[v.alias(k) for k, v in metrics.items()]
    )
    return accounts.join(turnover, "gl_account_key", "left").select(
        *accounts.columns, *[zero_if_null(name).alias(name) for name in metrics]
    )


def determine_accounts(documents: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add each document's ``debit`` and ``credit`` account as (code, key) structs.

    The rule for the document's category lists the candidates and ``account_selector`` picks one.
    A side is null if the document type or selector is missing, or if there are no candidates.
    """
    default_rule_key = ""
    # One row per rule, with array sizes bounded by the chart of accounts.
    candidates = (
        accounts.withColumn("_rule", explode(lit([*POSTING_RULES, default_rule_key])))
        .groupBy("_rule")
        .agg(
            _rule_expr_by_category(lambda rule: rule.debit.candidates(), "_rule").alias(
                "debit"
            ),
            _rule_expr_by_category(
                lambda rule: rule.credit.candidates(), "_rule"
            ).alias("credit"),
        )
    )
    category = col("category")
    rule_key = when(category.isin(*POSTING_RULES), category).when(
        col("doc_type_key").isNotNull(), default_rule_key
    )
    return (
        documents.withColumn("_rule", rule_key)
        .join(candidates, "_rule", "left")
        .withColumns({side: _select_account(side) for side in ("debit", "credit")})
        .drop("_rule")
    )


def _select_account(candidates_col: str) -> Column:
    count = size(candidates_col)
    return when(
        count > 0, get(candidates_col, pmod("account_selector", count).cast("int"))
    )
