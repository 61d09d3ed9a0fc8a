"""Validate JSON values against a JSON Schema using built-in expressions on Spark's variant type."""

import json
import operator
from collections.abc import Iterator, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

JsonSchema = Mapping[str, Any]

# Regex matching the Spark variant type names for each JSON type.
_TYPE_NAMES = {
    "null": "VOID",
    "boolean": "BOOLEAN",
    "number": "BIGINT|DECIMAL|DOUBLE",
    "string": "STRING",
    "array": "ARRAY",
    "object": "OBJECT",
}

# Maps each min/max keyword to the type it applies to and the comparison that detects a violation.
_BOUNDS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
}
_STRUCTURAL_KEYWORDS = (
    "type",
    "enum",
    "pattern",
    "required",
    "properties",
    "additionalProperties",
    "items",
)
_ANNOTATION_KEYWORDS = (
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
)


def find_violations(value: Column, schema: JsonSchema, path: str = "$") -> Column:
    """Return a variant's schema violations as an array of messages like ``$.limit: maximum``.

    A missing value has no violations. Unsupported schema keywords raise ``ValueError`` so that
    invalid values are not silently accepted.
    """
    if unsupported := schema.keys() - {
        *_BOUNDS,
        *_STRUCTURAL_KEYWORDS,
        *_ANNOTATION_KEYWORDS,
    }:
        raise ValueError(f"Unsupported keywords at {path}: {sorted(unsupported)}")
    messages = (
        F.when(is_violated, f"{path}{suffix}")
        for suffix, is_violated in _build_checks(value, schema)
    )
    violations = [F.array_compact(F.array(*messages).cast("array<string>"))]
    for name, subschema in schema.get("properties", {}).items():
        violations.append(
            find_violations(_as_map(value)[name], subschema, f"{path}.{name}")
        )
    if "items" in schema:
        item_violations = F.transform(
            _as_array(value), lambda v: find_violations(v, schema["items"], f"{path}[]")
        )
        violations.append(
            F.nvl(F.array_distinct(F.flatten(item_violations)), F.array())
        )
    return F.concat(*violations)


def _build_checks(value: Column, schema: JsonSchema) -> Iterator[tuple[str, Column]]:
    if "type" in schema:
        json_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield ": type", ~reduce(
            operator.or_, (_is_type(value, json_type) for json_type in json_types)
        )
    if "enum" in schema:
        allowed_values = (
            F.to_json(F.parse_json(F.lit(json.dumps(option))))
            for option in schema["enum"]
        )
        yield ": enum", ~F.to_json(value).isin(*allowed_values)
    if "pattern" in schema:
        yield ": pattern", _is_type(value, "string") & ~value.try_cast("string").rlike(
            schema["pattern"]
        )
    operands = {
        "number": value.try_cast("double"),
        "string": F.length(value.try_cast("string")),
        "array": F.array_size(_as_array(value)),
    }
    for keyword, (json_type, violates) in _BOUNDS.items():
        if keyword in schema:
            yield f": {keyword}", _is_type(value, json_type) & violates(
                operands[json_type], schema[keyword]
            )
    for name in schema.get("required", ()):
        yield f".{name}: required", ~F.map_contains_key(_as_map(value), name)
    allow_additional = schema.get("additionalProperties", True)
    if not isinstance(allow_additional, bool):
        raise ValueError("additionalProperties must be true or false.")
    if not allow_additional:
        declared_keys = list(schema.get("properties", ()))
        actual_keys = F.map_keys(_as_map(value))
        yield ": additionalProperties", F.exists(
            actual_keys, lambda key: ~key.isin(declared_keys)
        )


def _is_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _is_type(value, "number") & (value.try_cast("double") % 1 == 0)
    return F.schema_of_variant(value).rlike(f"^({_TYPE_NAMES[json_type]})")


def _as_map(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def _as_array(value: Column) -> Column:
    return value.try_cast("array<variant>")
