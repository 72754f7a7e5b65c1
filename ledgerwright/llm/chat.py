"""Format tool-use conversations as canonical JSON, linking each tool result to its call.

Messages are rows of ``conv_id``, ``turn``, ``role`` and ``text``. An assistant calls a tool with
``<tool_call>{"id": ..., "name": ..., "arguments": {...}}</tool_call>``, where ``{"$result": id}``
references another call's result. A message with role ``tool`` is ``{"id": ..., "content": ...}``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    floor,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerwright.distributed import ordered
from ledgerwright.distributed.joins import join_back
from ledgerwright.functions.conditions import holds
from ledgerwright.llm.chat_messages import PARSED_MESSAGE_SCHEMA, parse_messages
from ledgerwright.llm.tool_schemas import ToolSchema
from ledgerwright.operators.cleaning import union_all
from ledgerwright.sources.scratch import materialize

_CALL_KEY = ["conv_id", "call_id"]


def format_conversations(
    messages_df: DataFrame, tools: Mapping[str, Mapping], messages_per_part: int = 2000
) -> DataFrame:
    """Return ``conv_id``, ``part``, counts, ``problems``, ``valid`` and ``json`` per conversation.

    ``tools`` maps each tool name to the JSON Schema of its arguments. A message's calls are sorted
    topologically, and their results directly follow it in the same order. Invalid content is kept
    in its original position and reported in ``problems`` as ``unknown_role``,
    ``malformed_call``, ``unknown_tool``, ``invalid_arguments``, ``circular_calls``,
    ``unknown_dependency``, ``duplicate_call``, ``missing_result``, ``malformed_result``,
    ``orphan_result`` or ``duplicate_result``.

    Rows are deduplicated, null text is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Null turns sort first; ties on turn are broken by role and a hash of the text.
    Conversations with more than ``messages_per_part`` messages are split into parts, numbered from
    0, so no conversation has to fit in one task. Each result is placed in the part of its call.
    """
    schemas = {name: ToolSchema(schema) for name, schema in tools.items()}
    parsed_df = materialize(_parse_message_rows(messages_df, schemas))
    exploded_calls = posexplode("calls").alias("step", "call")
    calls_df = parsed_df.select("*", exploded_calls).select(
        "conv_id", "position", "step", "call.*"
    )
    results_df = parsed_df.where(col("answers").isNotNull()).withColumnRenamed(
        "answers", "call_id"
    )
    links_df = materialize(_link_calls_to_results(calls_df, results_df))
    entries_df = union_all(
        [
            parsed_df.where(col("answers").isNull()).select(
                "conv_id",
                "position",
                "json",
                "problems",
                array_size("calls").alias("n_calls"),
            ),
            _assign_result_positions(results_df, links_df),
            *_find_call_problems(calls_df, links_df),
        ]
    )
    return _assemble_conversations(entries_df, messages_per_part)


def _parse_message_rows(
    messages_df: DataFrame, tools: Mapping[str, ToolSchema]
) -> DataFrame:
    deduped_df = messages_df.select(
        col("conv_id").cast("long"), "turn", "role", "text"
    ).distinct()
    order_by = ["turn", "role", xxhash64("text")]
    numbered_df = ordered.with_window_measures(
        deduped_df, ["conv_id"], order_by, position=ordered.row_number()
    )
    schema = StructType.fromDDL(PARSED_MESSAGE_SCHEMA)
    parse = partial(parse_messages, tools=tools, schema=to_arrow_schema(schema))
    return numbered_df.mapInArrow(parse, schema)


def _link_calls_to_results(calls_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Locate each call id's first call (``called``) and first subsequent result (``answered``)."""
    first_calls_df = calls_df.groupBy(*_CALL_KEY).agg(
        F.min(struct("position", "step")).alias("called")
    )
    first_results_df = (
        _hash_join(results_df.select(*_CALL_KEY, "position"), first_calls_df)
        .where(col("position") > col("called.position"))
        .groupBy(*_CALL_KEY)
        .agg(F.min("position").alias("answered"))
    )
    return _hash_join(first_calls_df, first_results_df)


def _hash_join(df: DataFrame, per_call_df: DataFrame) -> DataFrame:
    """Left join on the call key using a shuffle hash join.

    The build side has one row per key, so skewed call ids cannot inflate the hash table.
    """
    return join_back(df, per_call_df.hint("shuffle_hash"), _CALL_KEY, "left")


def _assign_result_positions(results_df: DataFrame, links_df: DataFrame) -> DataFrame:
    is_linked = holds(col("position") == col("answered"))
    is_duplicate = holds(col("position") > col("answered"))
    return _hash_join(results_df, links_df).select(
        "conv_id",
        when(is_linked, col("called.position"))
        .otherwise(col("position"))
        .alias("position"),
        when(is_linked, col("called.step")).alias("step"),
        "json",
        _build_problems_array(
            duplicate_result=is_duplicate, orphan_result=~is_linked & ~is_duplicate
        ),
    )


def _find_call_problems(calls_df: DataFrame, links_df: DataFrame) -> list[DataFrame]:
    """Run cross-message checks for duplicate calls, missing results and unknown dependencies."""
    link_checks_df = _hash_join(calls_df, links_df).select(
        "conv_id",
        "position",
        _build_problems_array(
            duplicate_call=struct("position", "step") != col("called"),
            missing_result=col("answered").isNull(),
        ),
    )
    dependencies_df = calls_df.select(
        "conv_id", "position", explode("needs").alias("call_id")
    )
    dependency_checks_df = _hash_join(dependencies_df, links_df).select(
        "conv_id",
        "position",
        _build_problems_array(
            unknown_dependency=~holds(col("called.position") < col("position"))
        ),
    )
    return [
        df.where(size("problems") > 0) for df in (link_checks_df, dependency_checks_df)
    ]


def _build_problems_array(**conditions: Column) -> Column:
    problems = [when(condition, name) for name, condition in conditions.items()]
    return array_compact(array(*problems)).alias("problems")


def _assemble_conversations(entries_df: DataFrame, messages_per_part: int) -> DataFrame:
    part = floor((col("position") - 1) / messages_per_part).alias("part")
    sorted_json = sort_array(collect_list(struct("position", "step", "json")))["json"]
    problems = sort_array(array_distinct(flatten(collect_set("problems"))))
    return entries_df.groupBy("conv_id", part).agg(
        count("json").alias("n_messages"),
        coalesce(F.sum("n_calls"), lit(0)).alias("n_calls"),
        count("step").alias("n_linked"),
        problems.alias("problems"),
        (size(problems) == 0).alias("valid"),
        concat(lit('{"messages":['), array_join(sorted_json, ","), lit("]}")).alias(
            "json"
        ),
    )
