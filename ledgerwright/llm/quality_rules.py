"""Rule-based filtering of lines, then documents, using only Spark built-ins and no shuffle."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    btrim,
    concat_ws,
    exists,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ledgerwright.llm import columns
from ledgerwright.llm.columns import WORD_PATTERN, bind

# Link text found in menus and pagination controls.
NAVIGATION_PHRASES = (
    "back to top",
    "contact us",
    "home",
    "log in",
    "log out",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases found in legal footers, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "copyright (c)",
    "copyright ©",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "spdx-license-identifier",
    "terms of service",
    "terms of use",
    "use of cookies",
    "uses cookies",
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NOISE_PATTERN = r"[#*$%&|<>{}~^]|[!?](?=[!?])"
_MENU_SEPARATOR_PATTERN = r"[|»›•·]| [>/] "
# Terminal punctuation, optionally followed by a few words such as a name or a link.
_SENTENCE_END_PATTERN = r"""[.!?…。！？؟।]["'”’»)\]]*+(?:\s++\S++){0,3}\s*+$"""
# Lines with more words than this are treated as prose even if they contain a boilerplate phrase.
_BOILERPLATE_WORDS = 40
_RULE_NAMES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Configuration for line-level and document-level quality checks. Phrases must be lowercase."""

    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_words_per_menu_item: int = 3
    max_noise_per_word: float = 0.5
    max_lost_percent: int = 50
    min_words: int = 50
    max_repeat_percent: int = 50


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``clean_text``, quality metrics and a ``kept`` flag to every row, including duplicates.

    A line is removed, and counted under the first rule it fails, if it is a menu
    (``n_navigation_lines``), is short and contains a boilerplate phrase (``n_boilerplate_lines``),
    or lacks terminal punctuation or has too many symbols (``n_punctuation_lines``). Lines with no
    words are retained. ``lost_share`` is the fraction of line characters removed.

    Base metrics are computed on the raw text: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    in a repeated trigram). ``base_failed`` flags too few words or too many repeated words. A
    document is ``kept`` unless it fails these checks or too much of its text is removed; values
    exactly at a threshold pass. Null or empty text gets zero metrics and an empty ``clean_text``,
    and is too short to keep.
    """
    text = columns.text_or_empty()
    labelled_lines = transform(
        columns.lines(text),
        lambda line: struct(
            line.alias("line"), _first_failed_rule(line, rules).alias("rule")
        ),
    )
    return columns.with_struct_fields(
        docs,
        bind(
            struct(
                bind(columns.words(text), _word_metrics).alias("words"),
                bind(labelled_lines, _line_metrics).alias("lines"),
            ),
            lambda metrics: _evaluate_document(
                text, metrics.words, metrics.lines, rules
            ),
        ),
    )


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line fails, or null if it passes."""

    def classify_line(n_words: Column) -> Column:
        n_separators = regexp_count(line, lit(_MENU_SEPARATOR_PATTERN))
        is_menu = bind(
            n_separators,
            lambda n: (n > 1)
            & (n_words - n <= (n + 1) * rules.max_words_per_menu_item),
        )
        link_text = btrim(lower(line), lit(" \t\r.!…»›>"))
        is_link = (n_words <= rules.max_words_per_menu_item + 1) & link_text.isin(
            *rules.navigation_phrases
        )
        phrases = lit(list(rules.boilerplate_phrases)).cast("array<string>")
        is_boilerplate = (n_words <= _BOILERPLATE_WORDS) & bind(
            lower(line),
            lambda lowered: exists(phrases, lambda phrase: lowered.contains(phrase)),
        )
        is_noisy = (
            regexp_count(line, lit(_NOISE_PATTERN)) > n_words * rules.max_noise_per_word
        )
        return (
            when(n_words == 0, lit(None))
            .when(is_menu | is_link, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(is_noisy | ~line.rlike(_SENTENCE_END_PATTERN), "punctuation")
        )

    return bind(columns.word_count(line), classify_line)


def _line_metrics(judged: Column) -> Column:
    valid_lines = F.filter(judged, lambda entry: entry.rule.isNull()).line
    non_blank_lines = F.filter(judged.line, lambda line: line.rlike(WORD_PATTERN))
    n_duplicates = bind(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )

    def count_failures(rule: str) -> Column:
        return size(F.filter(judged.rule, lambda failed_rule: failed_rule == rule))

    return struct(
        array_join(valid_lines, "\n").alias("clean_text"),
        length(array_join(judged.line, "")).alias("chars"),
        length(array_join(valid_lines, "")).alias("clean_chars"),
        n_duplicates.alias("repeats"),
        *[count_failures(rule).alias(rule) for rule in _RULE_NAMES],
    )


def _word_metrics(words: Column) -> Column:
    return struct(
        size(words).alias("count"),
        length(array_join(words, "")).alias("chars"),
        when(size(words) > 3, _count_repeated_words(words))
        .otherwise(0)
        .alias("repeated"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Sorting makes duplicate trigrams adjacent, which keeps this fast on long documents.
    """
    trigrams = transform(
        sequence(lit(0), size(words) - 3),
        lambda start: struct(
            concat_ws(" ", words[start], words[start + 1], words[start + 2]).alias(
                "window"
            ),
            start.alias("start"),
        ),
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        duplicates = F.filter(
            sorted_trigrams,
            lambda trigram, i: (trigram.window == get(sorted_trigrams, i - 1).window)
            | (trigram.window == get(sorted_trigrams, i + 1).window),
        )
        positions = transform(
            duplicates.start, lambda start: array(start, start + 1, start + 2)
        )
        return size(array_distinct(flatten(positions)))

    return bind(sort_array(trigrams), count_covered_words)


def _evaluate_document(
    text: Column, words: Column, lines: Column, rules: QualityRules
) -> Column:
    n_words = words["count"].cast("long")
    n_repeated = words.repeated.cast("long")
    total_chars = lines.chars.cast("long")
    removed_chars = total_chars - lines.clean_chars
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )
    return struct(
        n_words.alias("n_words"),
        words.chars.cast("long").alias("word_chars"),
        regexp_count(text, lit(_SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        lines.repeats.cast("long").alias("n_dup_lines"),
        n_repeated.alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (
            ~base_failed & (100 * removed_chars <= rules.max_lost_percent * total_chars)
        ).alias("kept"),
        *[lines[rule].cast("long").alias(f"n_{rule}_lines") for rule in _RULE_NAMES],
        (removed_chars / greatest(total_chars, lit(1))).alias("lost_share"),
        lines.clean_text.alias("clean_text"),
    )
