"""Tests that every keyword in a tool's JSON Schema is either applied or rejected."""

import pytest

from ledgerwright.llm.tool_schemas import ToolSchema

# All schemas and arguments in this module are synthetic.
SUM_SCHEMA = {
    "type": "object",
    "properties": {
        "terms": {"type": "array", "items": {"type": "number"}, "minItems": 1}
    },
    "required": ["terms"],
    "additionalProperties": False,
}
TREE_SCHEMA = {
    "$ref": "#/$defs/node",
    "$defs": {
        "node": {"type": ["integer", "array"], "items": {"$ref": "#/$defs/node"}}
    },
}
PENDING_RESULT_REF = {"$result": "other"}


@pytest.mark.parametrize(
    "schema, fitting, unfitting",
    [
        ({"type": ["integer", "null"], "minimum": 1}, [1, None], [0, 1.5, True, "1"]),
        ({"enum": [1, "a"]}, [1, "a"], [True, "A"]),
        ({"const": 1.0}, [1], [True, 2]),
        ({"type": "string", "maxLength": 2}, ["", "éé"], ["abc", []]),
        (
            {"properties": {"code": {"pattern": "[A-Z]+"}}},
            [{"code": "aB"}, {}],
            [{"code": "ab"}],
        ),
        ({"type": "string", "format": "date"}, ["any text"], [1]),
        ({"exclusiveMinimum": 0, "exclusiveMaximum": 1}, [0.5, "text"], [0, 1]),
        ({"multipleOf": 0.01}, [0.07, 19.99, -3, 1e300], [0.001]),
        (
            {"uniqueItems": True},
            [[], [1, True]],
            [[{"a": 1, "b": 2}, {"b": 2, "a": 1}]],
        ),
        (
            {"prefixItems": [{"type": "string"}], "items": False},
            [[], ["a"]],
            [[1], ["a", "b"]],
        ),
        ({"minProperties": 1}, [{"a": None}], [{}]),
        ({"anyOf": [{"type": "string"}, {"type": "null"}]}, ["a", None], [1]),
        ({"allOf": [{"minimum": 1}, {"maximum": 2}]}, [1, 2], [0, 3]),
        ({"oneOf": [{"multipleOf": 2}, {"multipleOf": 3}]}, [2, 3], [5, 6]),
        (
            {"oneOf": [{"items": {"const": 1}}, {"items": {"const": 2}}]},
            [[PENDING_RESULT_REF]],
            [[], [1, 2]],
        ),
        (
            SUM_SCHEMA,
            [{"terms": [1]}],
            [{}, {"terms": []}, {"terms": [1], "more": 0}, []],
        ),
        (
            SUM_SCHEMA,
            [{"terms": [PENDING_RESULT_REF]}, {"terms": PENDING_RESULT_REF}],
            [{"terms": [1], "more": PENDING_RESULT_REF}],
        ),
        (TREE_SCHEMA, [1, [1, [[2], 3]]], [[1, [["2"]]]]),
        ({"$ref": "#"}, [], [1]),
    ],
)
def test_schema_keywords(schema, fitting, unfitting):
    results = list(map(ToolSchema(schema).accepts, fitting + unfitting))
    assert results == [True] * len(fitting) + [False] * len(unfitting)


@pytest.mark.parametrize(
    "part, named",
    [
        ({"patternProperties": {}}, "patternProperties"),
        ({"anyOf": [{"not": {}}]}, "not"),
        ({"type": "text"}, "text"),
        ({"items": [{}]}, "not a schema"),
        ({"pattern": "("}, "pattern"),
        ({"multipleOf": 0}, "positive"),
        ({"$ref": "#/$defs/absent"}, "absent"),
        ({"$ref": "https://tools.example/schema"}, "tools.example"),
    ],
)
def test_rejects_unsupported_or_invalid_keywords(part, named):
    with pytest.raises(ValueError, match=named):
        ToolSchema({"properties": {"code": part}})
