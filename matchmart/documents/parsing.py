"""Parse only the requested paths of a JSON body, so that an invalid value does not affect other values.

`from_json` reads every value as a string and skips unrequested fields. It has three rare limitations: it discards a
whole array when one element has the wrong shape, it cannot distinguish the array [1] from the string "[1]", and it
reformats 0.0005 to match the string "5.0E-4". Only affected documents are reparsed as a variant, which is exact but
several times slower.
"""

from __future__ import annotations

from collections.abc import Set

from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from matchmart.documents.cursor import RAW_VALUE, WILDCARD, PathSegments
from matchmart.documents.schema import BOOLEAN, MATCH_DOCUMENT, SHORTHAND_FIELDS
from matchmart.functions.sql import bind_sql, literal_sql, quoted, struct_sql
from matchmart.functions.values import SENTINEL_KEY, from_json_sql

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'rejected')"


def build_parse_schema(
    declared_type: DataType, paths: Set[PathSegments], text: DataType
) -> DataType:
    """Prune `declared_type` to `paths`, reading string fields as the `text` type and other scalars as strings.

    Known map keys become struct fields. Nested fields with the same declared type, such as the home and away teams,
    get the same parse schema so that they can be combined into one array.
    """
    if isinstance(declared_type, AtomicType):
        return (
            VariantType()
            if (RAW_VALUE,) in paths
            else text if isinstance(declared_type, StringType) else StringType()
        )
    paths = paths - {(RAW_VALUE,)}
    if isinstance(declared_type, ArrayType):
        return ArrayType(
            build_parse_schema(
                declared_type.elementType, {path[1:] for path in paths}, text
            )
        )
    if isinstance(declared_type, MapType) and any(
        path[:1] in ((), (WILDCARD,)) for path in paths
    ):
        return MapType(
            StringType(),
            build_parse_schema(
                declared_type.valueType, {path[1:] for path in paths}, text
            ),
        )

    keys = declared_type.names if () in paths else sorted({path[0] for path in paths})
    field_types = {
        key: (
            declared_type.valueType
            if isinstance(declared_type, MapType)
            else declared_type[key].dataType
        )
        for key in keys
    }

    def build_field_type(key: str) -> DataType:
        if isinstance(declared_type, StructType) and key in SHORTHAND_FIELDS:
            return VariantType()
        is_nested = not isinstance(field_types[key], AtomicType)
        shared_schema_keys = [
            other
            for other in keys
            if other == key or (is_nested and field_types[other] == field_types[key])
        ]
        return build_parse_schema(
            field_types[key],
            {path[1:] for path in paths if not path or path[0] in shared_schema_keys},
            text,
        )

    return StructType([StructField(key, build_field_type(key)) for key in keys])


def _struct_fields(
    sql: str, variant_schema: StructType, string_schema: StructType
) -> dict[str, tuple[str, DataType, DataType]]:
    return {
        name: (
            f"{sql}.{quoted(name)}",
            variant_schema[name].dataType,
            string_schema[name].dataType,
        )
        for name in string_schema.names
    }


def _has_ambiguous_text_sql(
    sql: str, variant_schema: DataType, string_schema: DataType
) -> str:
    """Build SQL that checks a `string_schema` value for strings resembling an array, object or reformatted number."""
    if variant_schema == string_schema:
        return "false"
    if isinstance(string_schema, ArrayType):
        return f"exists({sql}, item -> {_has_ambiguous_text_sql('item', variant_schema.elementType, string_schema.elementType)})"
    if isinstance(string_schema, MapType):
        return f"exists(map_values({sql}), item -> {_has_ambiguous_text_sql('item', variant_schema.valueType, string_schema.valueType)})"
    if isinstance(string_schema, StructType):
        return " OR ".join(
            _has_ambiguous_text_sql(*field)
            for field in _struct_fields(sql, variant_schema, string_schema).values()
        )
    has_exponent = (
        rf"{sql} < ':' AND contains({sql}, 'E') AND {sql} RLIKE r'\A-?[0-9]\.[0-9]+E'"
    )
    return f"startswith({sql}, '[') OR startswith({sql}, '{{') OR ({has_exponent})"


def _variants_to_strings_sql(
    sql: str, variant_schema: DataType, string_schema: DataType
) -> str:
    """Build SQL that converts a value from `variant_schema`, which holds text as variants, to `string_schema`."""
    if variant_schema == string_schema:
        return sql
    if isinstance(string_schema, ArrayType):
        return f"transform({sql}, item -> {_variants_to_strings_sql('item', variant_schema.elementType, string_schema.elementType)})"
    if isinstance(string_schema, MapType):
        return f"transform_values({sql}, (key, item) -> {_variants_to_strings_sql('item', variant_schema.valueType, string_schema.valueType)})"
    if isinstance(string_schema, StructType):
        fields = {
            name: _variants_to_strings_sql(*field)
            for name, field in _struct_fields(
                sql, variant_schema, string_schema
            ).items()
        }
        return f"CASE WHEN {sql} IS NOT NULL THEN {struct_sql(fields)} END"
    return from_json_sql(sql, "string")


def parse_body_sql(paths: Set[PathSegments]) -> str:
    """Build SQL for an array that starts with the parsed `body`; null unless it is exactly one valid JSON value.

    Spark stops reading after the first value, so the body is wrapped in an array that ends with a sentinel:
    trailing text either invalidates the array or adds elements. No body can spoof the sentinel or the wrapper key.
    """
    string_schema, variant_schema = (
        ArrayType(
            build_parse_schema(MATCH_DOCUMENT, paths, text).add(SENTINEL_KEY, BOOLEAN)
        )
        for text in (StringType(), VariantType())
    )
    wrapped_body = (
        f"""concat('{{"{SENTINEL_KEY}":[', body, ',{{"{SENTINEL_KEY}":true}}]}}')"""
    )
    wrapper_schema = (
        StructType().add(SENTINEL_KEY, string_schema).add("rejected", StringType())
    )
    json_parse = f"from_json({wrapped_body}, {literal_sql(wrapper_schema.json())}, {_STRICT_JSON_OPTIONS})"
    json_values = f"attempt.{SENTINEL_KEY}"

    needs_fallback = f"attempt.rejected IS NOT NULL OR {_has_ambiguous_text_sql(json_values, variant_schema, string_schema)}"
    variant_parse = f"try_variant_get(try_parse_json({wrapped_body}), '$.{SENTINEL_KEY}', {literal_sql(variant_schema.json())})"
    fallback_values = bind_sql(
        "again",
        variant_parse,
        _variants_to_strings_sql("again", variant_schema, string_schema),
    )
    values = bind_sql(
        "attempt", json_parse, f"if({needs_fallback}, {fallback_values}, {json_values})"
    )
    return bind_sql(
        "found",
        values,
        f"CASE WHEN size(found) = 2 AND get(found, 1).{SENTINEL_KEY} THEN found END",
    )
