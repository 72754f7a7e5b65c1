"""Validate tool call arguments against the tool's JSON Schema."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import chain, repeat
from typing import Any

from ledgerwright.llm.json_values import canonical, is_reference, parse, walk

Schema = Mapping | bool

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Lower and upper bound keywords for each type, applied to the value or its length.
_BOUNDS = {
    int: ("minimum", "maximum"),
    float: ("minimum", "maximum"),
    str: ("minLength", "maxLength"),
    list: ("minItems", "maxItems"),
    dict: ("minProperties", "maxProperties"),
}
# Annotation keywords, which per the specification do not affect validation.
_ANNOTATIONS = (
    "$comment",
    "$schema",
    "default",
    "deprecated",
    "description",
    "examples",
    "format",
    "title",
)
_KEYWORDS = {
    "type",
    "enum",
    "const",
    "allOf",
    "anyOf",
    "oneOf",
    "$ref",
    "$defs",
    "definitions",
    "exclusiveMinimum",
    "exclusiveMaximum",
    "multipleOf",
    "pattern",
    "items",
    "prefixItems",
    "uniqueItems",
    "required",
    "properties",
    "additionalProperties",
    *chain(*_BOUNDS.values()),
    *_ANNOTATIONS,
}


class ToolSchema:
    """Argument validator. Raises ``ValueError`` for an unsupported schema before any job runs."""

    def __init__(self, schema: Schema):
        self._root = parse(json.dumps(schema, default=dict))
        self._check(self._root)

    def accepts(self, arguments: Any) -> bool:
        """Return whether the arguments are valid against the schema.

        A reference to another call's result is not yet resolved, so it is valid wherever a value
        is allowed. Arguments that exceed the recursion limit during validation are rejected.
        """
        try:
            return self._fits(arguments, self._root)
        except RecursionError:
            return False

    def _check(self, schema: Schema) -> None:
        if isinstance(schema, bool):
            return
        if not isinstance(schema, dict):
            raise ValueError(f"{schema!r} is not a schema")
        if unsupported := (schema.keys() - _KEYWORDS) | (
            set(_type_names(schema)) - _TYPES.keys()
        ):
            raise ValueError(
                f"unsupported schema keywords or types: {sorted(unsupported)}"
            )
        if schema.get("multipleOf", 1) <= 0:
            raise ValueError("multipleOf must be positive")
        try:
            re.compile(schema.get("pattern", ""))
        except re.error as error:
            raise ValueError(f"unsupported pattern: {schema['pattern']}") from error
        if "$ref" in schema:
            self._resolve(schema["$ref"])
        for subschema in _iter_subschemas(schema):
            self._check(subschema)

    def _resolve(self, pointer: str) -> Schema:
        match pointer.split("/"):
            case ["#"]:
                return self._root
            case [
                "#",
                "$defs" | "definitions" as section,
                name,
            ] if name in self._root.get(section, {}):
                return self._root[section][name]
        raise ValueError(
            f"{pointer} names neither the schema nor one of its definitions"
        )

    def _fits(self, value: Any, schema: Schema) -> bool:
        if isinstance(schema, bool):
            return schema
        return is_reference(value) or (
            _satisfies_local_keywords(value, schema)
            and all(
                self._fits(child, subschema)
                for child, subschema in _iter_children(value, schema)
            )
            and self._fits_branches(value, schema)
        )

    def _fits_branches(self, value: Any, schema: Mapping) -> bool:
        ref_schema = self._resolve(schema["$ref"]) if "$ref" in schema else True
        n_matches = sum(
            self._fits(value, branch) for branch in schema.get("oneOf", [True])
        )
        return (
            (
                n_matches == 1
                or (
                    n_matches > 1 and any(is_reference(node) for node, _ in walk(value))
                )
            )
            and all(
                self._fits(value, branch)
                for branch in [ref_schema, *schema.get("allOf", [])]
            )
            and any(self._fits(value, branch) for branch in schema.get("anyOf", [True]))
        )


def _type_names(schema: Mapping) -> list[str]:
    names = schema.get("type", list(_TYPES))
    return [names] if isinstance(names, str) else names


def _iter_subschemas(schema: Mapping) -> Iterator[Schema]:
    for keyword in ("items", "additionalProperties"):
        yield schema.get(keyword, True)
    for keyword in ("prefixItems", "allOf", "anyOf", "oneOf"):
        yield from schema.get(keyword, [])
    for keyword in ("properties", "$defs", "definitions"):
        yield from schema.get(keyword, {}).values()


def _iter_children(value: Any, schema: Mapping) -> Iterator[tuple[Any, Schema]]:
    """Yield each array item or object property value with the subschema that applies to it."""
    if isinstance(value, list):
        prefix_items, fallback = schema.get("prefixItems", []), schema.get(
            "items", True
        )
        yield from zip(value, chain(prefix_items, repeat(fallback)))
    elif isinstance(value, dict):
        properties, fallback = schema.get("properties", {}), schema.get(
            "additionalProperties", True
        )
        yield from (
            (child, properties.get(key, fallback)) for key, child in value.items()
        )


def _satisfies_local_keywords(value: Any, schema: Mapping) -> bool:
    """Return whether a value satisfies the keywords that do not involve subschemas."""
    if not any(type(value) in _TYPES[name] for name in _type_names(schema)):
        return False
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        return False
    if "const" in schema and canonical(value) != canonical(schema["const"]):
        return False
    if type(value) not in _BOUNDS:
        return True
    min_keyword, max_keyword = _BOUNDS[type(value)]
    measure = value if isinstance(value, (int, float)) else len(value)
    if (
        not schema.get(min_keyword, -math.inf)
        <= measure
        <= schema.get(max_keyword, math.inf)
    ):
        return False
    if isinstance(value, str):
        return bool(re.search(schema.get("pattern", ""), value))
    if isinstance(value, list):
        return not schema.get("uniqueItems") or len(set(map(canonical, value))) == len(
            value
        )
    if isinstance(value, dict):
        return value.keys() >= set(schema.get("required", ()))
    if "multipleOf" in schema and Fraction(str(value)) % Fraction(
        str(schema["multipleOf"])
    ):
        return False
    exclusive_min = schema.get("exclusiveMinimum", -math.inf)
    return exclusive_min < value < schema.get("exclusiveMaximum", math.inf)
