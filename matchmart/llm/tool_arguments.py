"""Strict parsing, JSON Schema validation and canonical serialisation of tool call arguments."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterator, Mapping
from typing import Any

Schema = Mapping[str, Any]

# An object with only this key is a reference to another call's result. Its value is that call's id.
REFERENCE_KEY = "$result"

_TYPE_NAMES = {
    type(None): {"null"},
    bool: {"boolean"},
    int: {"integer", "number"},
    float: {"number"},
    str: {"string"},
    list: {"array"},
    dict: {"object"},
}
_ALL_TYPES = tuple(_TYPE_NAMES)

# Maps each non-structural keyword to the types it applies to and a predicate of (value, keyword argument).
_KEYWORD_VALIDATORS: dict[str, tuple[tuple[type, ...], Callable[[Any, Any], Any]]] = {
    "type": (_ALL_TYPES, lambda value, type_names: _has_type(value, type_names)),
    "enum": (
        _ALL_TYPES,
        lambda value, options: any(_json_equal(value, option) for option in options),
    ),
    "const": (_ALL_TYPES, lambda value, expected: _json_equal(value, expected)),
    "minimum": ((int, float), lambda value, minimum: value >= minimum),
    "maximum": ((int, float), lambda value, maximum: value <= maximum),
    "exclusiveMinimum": ((int, float), lambda value, bound: value > bound),
    "exclusiveMaximum": ((int, float), lambda value, bound: value < bound),
    "minLength": ((str,), lambda value, min_length: len(value) >= min_length),
    "maxLength": ((str,), lambda value, max_length: len(value) <= max_length),
    "pattern": ((str,), lambda value, pattern: re.search(pattern, value)),
    "minItems": ((list,), lambda value, min_items: len(value) >= min_items),
    "maxItems": ((list,), lambda value, max_items: len(value) <= max_items),
    "uniqueItems": (
        (list,),
        lambda value, enabled: not enabled
        or len(set(map(canonical, value))) == len(value),
    ),
}
_STRUCTURAL_KEYWORDS = (
    "properties",
    "required",
    "additionalProperties",
    "items",
    "anyOf",
    "allOf",
    "$defs",
    "$ref",
)
_ANNOTATION_KEYWORDS = (
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
)


def canonical(value: Any) -> str:
    """Serialise to canonical JSON: keys sorted by code point, no whitespace and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def parse_strict_json(text: str) -> Any:
    """Parse JSON, normalising 1.0 and 1e0 to 1. Raises ValueError for duplicate keys and non-finite numbers."""
    return json.loads(
        text,
        parse_float=_number,
        parse_constant=_number,
        object_pairs_hook=_build_unique_key_dict,
    )


def check_schema(schema: Schema | bool, root: Schema | None = None) -> None:
    """Raise ValueError if a schema has a keyword that `iter_violations` doesn't support, or an unresolvable $ref."""
    if isinstance(schema, bool):
        return
    root = root or schema
    if unsupported := set(schema) - {
        *_KEYWORD_VALIDATORS,
        *_STRUCTURAL_KEYWORDS,
        *_ANNOTATION_KEYWORDS,
    }:
        raise ValueError(
            f"Unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    if "$ref" in schema:
        _resolve_ref(schema["$ref"], root)
    direct_schemas = [
        schema.get("items", True),
        schema.get("additionalProperties", True),
    ]
    named_schemas = [
        *schema.get("properties", {}).values(),
        *schema.get("$defs", {}).values(),
    ]
    for subschema in [
        *direct_schemas,
        *named_schemas,
        *schema.get("anyOf", ()),
        *schema.get("allOf", ()),
    ]:
        check_schema(subschema, root)


def iter_violations(
    value: Any, schema: Schema | bool, path: str = "$", root: Schema | None = None
) -> Iterator[str]:
    """Yield schema violations as "<path>: <keyword>". Result references are skipped, as their values aren't known yet."""
    if schema is False:
        yield f"{path}: not allowed"
    if isinstance(schema, bool) or _is_reference(value):
        return
    for keyword, (types, is_valid) in _KEYWORD_VALIDATORS.items():
        if (
            keyword in schema
            and type(value) in types
            and not is_valid(value, schema[keyword])
        ):
            yield f"{path}: {keyword}"
    root = root or schema
    if "anyOf" in schema and all(
        any(iter_violations(value, option, path, root)) for option in schema["anyOf"]
    ):
        yield f"{path}: anyOf"
    for subschema in schema.get("allOf", ()):
        yield from iter_violations(value, subschema, path, root)
    if "$ref" in schema:
        yield from iter_violations(
            value, _resolve_ref(schema["$ref"], root), path, root
        )
    if isinstance(value, dict):
        yield from (
            f"{path}.{key}: required"
            for key in schema.get("required", ())
            if key not in value
        )
        for key in sorted(value):
            property_schema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from iter_violations(
                value[key], property_schema, f"{path}.{key}", root
            )
    elif isinstance(value, list):
        for index, element in enumerate(value):
            yield from iter_violations(
                element, schema.get("items", True), f"{path}[{index}]", root
            )


def iter_references(value: Any) -> Iterator[str]:
    """Recursively yield the ids of the calls whose results `value` references."""
    if _is_reference(value):
        yield value[REFERENCE_KEY]
    elif isinstance(value, dict | list):
        for child in value.values() if isinstance(value, dict) else value:
            yield from iter_references(child)


def _resolve_ref(pointer: str, root: Schema) -> Schema | bool:
    """Resolve a $ref to the root schema or one of its $defs."""
    targets = {"#": root} | {
        f"#/$defs/{name}": subschema
        for name, subschema in root.get("$defs", {}).items()
    }
    if pointer not in targets:
        raise ValueError(f"The schema doesn't define {pointer}")
    return targets[pointer]


def _is_reference(value: Any) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(REFERENCE_KEY), str)
    )


def _has_type(value: Any, type_names: str | list[str]) -> bool:
    return not _TYPE_NAMES[type(value)].isdisjoint(
        [type_names] if isinstance(type_names, str) else type_names
    )


def _json_equal(value: Any, other: Any) -> bool:
    return canonical(value) == canonical(parse_strict_json(json.dumps(other)))


def _number(spelling: str) -> int | float:
    value = float(spelling)
    if not math.isfinite(value):
        raise ValueError(f"{spelling} isn't finite")
    return int(value) if value.is_integer() and abs(value) <= 2**53 else value


def _build_unique_key_dict(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("An object repeats a key")
    return members
