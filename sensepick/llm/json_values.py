"""Strict parsing, canonical serialization and schema validation of the JSON in tool calls."""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from typing import Any

# Values nested deeper than this are rejected to prevent stack overflow.
MAX_DEPTH = 64

_SURROGATE = re.compile(r"[\ud800-\udfff]")
_JSON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Maps each constraint keyword to the JSON type it applies to and a (value, limit) predicate.
_LIMIT_CHECKS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
}
_SUPPORTED_KEYWORDS = {
    *_LIMIT_CHECKS,
    "type",
    "enum",
    "anyOf",
    "items",
    "properties",
    "required",
}
_SUPPORTED_KEYWORDS |= {
    "additionalProperties",
    "$schema",
    "title",
    "description",
    "default",
    "examples",
}


def parse_json(text: str) -> Any:
    """Parse a JSON string, converting whole-number floats to integers.

    Raises `ValueError` for invalid syntax, non-finite numbers, lone surrogates or excessive nesting.
    """
    try:
        value = _normalize_value(json.loads(text), MAX_DEPTH)
    except RecursionError:
        raise ValueError("nested too deeply") from None
    if _SURROGATE.search(canonical(value)):
        raise ValueError("not valid Unicode")
    return value


def canonical(value: Any) -> str:
    """Serialize a value to canonical JSON: sorted keys, no whitespace and minimal escaping."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def iter_references(value: Any) -> Iterator[str]:
    """Yield the id of each {"$result": id} object, a placeholder for that tool call's result."""
    if _is_reference(value):
        yield value["$result"]
    elif isinstance(value, (dict, list)):
        for child in value.values() if isinstance(value, dict) else value:
            yield from iter_references(child)


def check_schema(schema: Mapping | bool) -> None:
    """Raise `ValueError` if a JSON Schema has a keyword or type `iter_violations` cannot enforce."""
    if isinstance(schema, bool):
        return
    if unsupported := (schema.keys() - _SUPPORTED_KEYWORDS) | (
        set(_get_type_names(schema)) - _JSON_TYPES.keys()
    ):
        raise ValueError(f"unsupported in a schema: {sorted(unsupported)}")
    nested = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in [
        *nested,
        *schema.get("anyOf", ()),
        *schema.get("properties", {}).values(),
    ]:
        check_schema(subschema)


def iter_violations(
    value: Any, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield JSON Schema violations as "path keyword" strings. A reference matches any type."""
    if schema is False:
        yield f"{path} not allowed"
    if isinstance(schema, bool) or _is_reference(value):
        return
    if not any(type(value) in _JSON_TYPES[name] for name in _get_type_names(schema)):
        yield f"{path} type"
        return
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        yield f"{path} enum"
    if all(
        any(iter_violations(value, subschema))
        for subschema in schema.get("anyOf", [True])
    ):
        yield f"{path} anyOf"
    for keyword, (json_type, is_valid) in _LIMIT_CHECKS.items():
        if (
            keyword in schema
            and type(value) in _JSON_TYPES[json_type]
            and not is_valid(value, schema[keyword])
        ):
            yield f"{path} {keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    elif isinstance(value, dict):
        missing = [key for key in schema.get("required", ()) if key not in value]
        yield from (f"{path}.{key} required" for key in missing)
        properties = schema.get("properties", {})
        additional_schema = schema.get("additionalProperties", True)
        for key in sorted(value):
            yield from iter_violations(
                value[key], properties.get(key, additional_schema), f"{path}.{key}"
            )


def _get_type_names(schema: Mapping) -> list[str]:
    names = schema.get("type", list(_JSON_TYPES))
    return [names] if isinstance(names, str) else names


def _is_reference(value: Any) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get("$result"), str)
    )


def _normalize_value(value: Any, remaining_depth: int) -> Any:
    if remaining_depth < 0:
        raise ValueError("nested too deeply")
    if isinstance(value, dict):
        return {
            key: _normalize_value(child, remaining_depth - 1)
            for key, child in value.items()
        }
    if isinstance(value, list):
        return [_normalize_value(child, remaining_depth - 1) for child in value]
    if isinstance(value, float) and not math.isfinite(value):
        raise ValueError("not a finite number")
    is_integral = isinstance(value, float) and value.is_integer() and abs(value) < 1e21
    return int(value) if is_integral else value
