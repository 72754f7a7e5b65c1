"""Tests that tool calls and results are linked, ordered, validated and serialized canonically."""

import json

import pytest

from ledgerwright.llm import json_values
from ledgerwright.llm.chat import format_conversations
from tests.llm.corpora import add_clashing_columns
from tests.support.comparison import rows

# All tools and chat turns in this module are synthetic.
TOOLS = {
    "add": {
        "type": "object",
        "properties": {
            "terms": {"type": "array", "items": {"type": "number"}, "minItems": 1}
        },
        "required": ["terms"],
        "additionalProperties": False,
    }
}


def call(call_id, *terms, name="add"):
    payload = json.dumps(
        {"name": name, "id": call_id, "arguments": {"terms": terms}}, indent=1
    )
    return f"<tool_call>{payload}</tool_call>"


def result(call_id, content=0):
    return "tool", json.dumps({"id": call_id, "content": content})


def uses(call_id):
    return {"$result": call_id}


def messages(spark, turns):
    df = spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string"
    )
    return add_clashing_columns(df)


def make_conversations_df(spark, *conversations):
    turns = [
        (n, turn, *message)
        for n, conv in enumerate(conversations)
        for turn, message in enumerate(conv)
    ]
    return messages(spark, turns)


def test_orders_calls_by_dependency_and_results_after_calls(spark):
    turns = [
        ("user", "Süm?"),
        ("assistant", f"Adding. {call('b', uses('a'), 3.0)}\n{call('a', 1, 2.5)}"),
        result("b", {"z": 6.5, "a": None}),
        ("user", "Well?"),
        result("a", 3.5),
    ]
    actual = format_conversations(make_conversations_df(spark, turns), TOOLS).first()
    assert (actual.n_messages, actual.n_calls, actual.n_linked, actual.valid) == (
        5,
        2,
        2,
        True,
    )
    assert actual.json == (
        '{"messages":[{"content":"Süm?","role":"user"},'
        '{"content":"Adding.","role":"assistant","tool_calls":['
        '{"arguments":{"terms":[1,2.5]},"id":"a","name":"add"},'
        '{"arguments":{"terms":[{"$result":"a"},3]},"id":"b","name":"add"}]},'
        '{"content":3.5,"role":"tool","tool_call_id":"a"},'
        '{"content":{"a":null,"z":6.5},"role":"tool","tool_call_id":"b"},'
        '{"content":"Well?","role":"user"}]}'
    )


def test_reports_validation_errors_without_dropping_messages(spark):
    def make_assistant_turn(*calls):
        return "assistant", "".join(calls)

    completed_call = [make_assistant_turn(call("a", 1)), result("a")]
    cyclic_calls = make_assistant_turn(call("a", uses("b")), call("b", uses("a")))
    cases = [
        ([], [*completed_call, make_assistant_turn(call("b", uses("a"))), result("b")]),
        (["unknown_role"], [(None, "hello")]),
        (["malformed_call"], [make_assistant_turn('<tool_call>{"id": "a", "name"')]),
        (
            ["unknown_tool"],
            [make_assistant_turn(call("a", 1, name="sub")), result("a")],
        ),
        (["invalid_arguments"], [make_assistant_turn(call("a", True)), result("a")]),
        (["circular_calls"], [cyclic_calls, result("a"), result("b")]),
        (
            ["unknown_dependency"],
            [make_assistant_turn(call("b", uses("a"))), result("b"), *completed_call],
        ),
        (["duplicate_call"], [*completed_call, make_assistant_turn(call("a", 2))]),
        (["duplicate_result"], [*completed_call, result("a", 2)]),
        (["malformed_result", "missing_result"], [completed_call[0], ("tool", "NaN")]),
        (["missing_result", "orphan_result"], completed_call[::-1]),
        (["orphan_result"], [result("a")]),
    ]
    actual = format_conversations(
        make_conversations_df(spark, *[turns for _, turns in cases]), TOOLS
    )
    assert rows(actual, "conv_id", "problems", "valid", "n_messages") == [
        (n, problems, not problems, len(turns))
        for n, (problems, turns) in enumerate(cases)
    ]


def test_handles_edge_case_rows_and_splits_long_conversations(spark, many_partitions):
    long_text = "word " * 200_000
    turns = [
        (None, None, "user", None),
        *[(None, 1, "user", long_text)] * 2,
        (None, 1, "system", ""),
    ]
    turns += [(1, n, "assistant", call(f"c{n}", n)) for n in range(30)]
    turns += [(1, 99 - n, *result(f"c{n}", n)) for n in range(30)]
    actual = format_conversations(messages(spark, turns), TOOLS, messages_per_part=20)
    assert rows(actual, "conv_id", "part", "n_messages", "n_linked", "valid") == [
        (None, 0, 3, 0, True),
        (1, 0, 40, 20, True),
        (1, 1, 20, 10, True),
    ]
    parsed_messages = json.loads(rows(actual, "conv_id", "json")[0][1])["messages"]
    assert [(message["role"], message["content"]) for message in parsed_messages] == [
        ("user", ""),
        ("system", ""),
        ("user", long_text),
    ]


def test_empty_input_produces_no_conversations(spark):
    assert rows(format_conversations(messages(spark, []), TOOLS)) == []


@pytest.mark.parametrize(
    "text", ["NaN", "[1e999]", '"\\ud800"', "[" * 500 + "]" * 500, "{", ""]
)
def test_rejects_values_without_a_canonical_form(text):
    with pytest.raises(ValueError):
        json_values.parse(text)


def test_schema_with_refs_is_applied_on_executors(spark):
    tools = {"add": {"$ref": "#/$defs/sum", "$defs": {"sum": TOOLS["add"]}}}
    turns = [(n, 0, "assistant", call("a", term)) for n, term in enumerate([1, "one"])]
    actual = format_conversations(messages(spark, turns), tools)
    assert rows(actual, "conv_id", "problems") == [
        (0, ["missing_result"]),
        (1, ["invalid_arguments", "missing_result"]),
    ]
