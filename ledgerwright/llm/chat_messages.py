"""Parse individual chat messages, extracting tool results and dependency-ordered tool calls."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter
from typing import Any

import pyarrow as pa

from ledgerwright.llm.json_values import canonical, is_reference, parse, walk
from ledgerwright.llm.tool_schemas import ToolSchema

# ``json`` is the full canonical message; ``needs`` lists dependencies on calls in other messages.
PARSED_MESSAGE_SCHEMA = """conv_id long, position long, json string, answers string, problems array<string>,
    calls array<struct<call_id: string, needs: array<string>>>"""

_TOOL_CALL_PATTERN = re.compile(r"<tool_call>(.*?)(?:</tool_call>|\Z)", re.DOTALL)


def parse_messages(
    batches: Iterable[pa.RecordBatch],
    tools: Mapping[str, ToolSchema],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parsed = [
            row | _parse(row["role"], row["text"] or "", tools)
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(parsed, schema)


def _parse(role: str | None, text: str, tools: Mapping[str, ToolSchema]) -> dict:
    if role == "assistant":
        return _parse_calls(text, tools)
    result = _parse_json_object(text, "id") if role == "tool" else None
    if result is not None and "content" in result:
        message = {
            "role": role,
            "tool_call_id": result["id"],
            "content": result["content"],
        }
        return {"json": canonical(message), "answers": result["id"], "problems": []}
    problems = {"system": [], "user": [], "tool": ["malformed_result"]}.get(
        role, ["unknown_role"]
    )
    return {"json": canonical({"role": role, "content": text}), "problems": problems}


def _parse_calls(text: str, tools: Mapping[str, ToolSchema]) -> dict:
    """Extract and validate tool calls. Malformed calls stay in the content so no text is lost."""
    calls, problems = [], []

    def extract_call(match: re.Match) -> str:
        call = _parse_json_object(match[1], "id", "name")
        if call is None:
            problems.append("malformed_call")
            return match[0]
        arguments = call.get("arguments", {})
        if isinstance(arguments, str):
            with suppress(ValueError):
                arguments = parse(arguments)
        if call["name"] not in tools:
            problems.append("unknown_tool")
        elif not tools[call["name"]].accepts(arguments):
            problems.append("invalid_arguments")
        calls.append({"id": call["id"], "name": call["name"], "arguments": arguments})
        return ""

    message = {
        "role": "assistant",
        "content": _TOOL_CALL_PATTERN.sub(extract_call, text),
    }
    sorted_calls, circular_calls = _topological_sort(calls)
    if calls:
        message |= {
            "content": message["content"].strip(),
            "tool_calls": sorted_calls + circular_calls,
        }
    local_ids = {call["id"] for call in calls}
    return {
        "json": canonical(message),
        "problems": problems + ["circular_calls"] * bool(circular_calls),
        "calls": [
            (call["id"], sorted(_get_dependencies(call) - local_ids))
            for call in sorted_calls + circular_calls
        ],
    }


def _topological_sort(calls: list[dict]) -> tuple[list[dict], list[dict]]:
    """Return the calls in dependency order (ties in input order) and those blocked by a cycle."""
    index_by_id = {call["id"]: i for i, call in reversed(list(enumerate(calls)))}
    sorter = TopologicalSorter(
        {
            i: [
                index_by_id[dep]
                for dep in _get_dependencies(call)
                if dep in index_by_id
            ]
            for i, call in enumerate(calls)
        }
    )
    with suppress(CycleError):
        sorter.prepare()
    order = []
    while ready := sorted(sorter.get_ready()):
        order += ready
        sorter.done(*ready)
    blocked = sorted(set(range(len(calls))) - set(order))
    return [calls[i] for i in order], [calls[i] for i in blocked]


def _get_dependencies(call: dict) -> set[str]:
    return {
        value["$result"] for value, _ in walk(call["arguments"]) if is_reference(value)
    }


def _parse_json_object(text: str, *string_keys: str) -> dict | None:
    try:
        value = parse(text)
    except ValueError:
        return None
    is_valid = isinstance(value, dict) and all(
        type(value.get(key)) is str for key in string_keys
    )
    return value if is_valid else None
