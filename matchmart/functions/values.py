"""Lenient parsers for a feed with inconsistent types.

Numbers may arrive as strings, booleans as "true" or "false", and timestamps with or without an offset. Values
that can't be parsed as the target type become null; they only fail the job in strict mode.

The `*_sql` functions take and return SQL expression strings, so they can be used inside the lambdas of
higher-order functions, and a document with hundreds of fields needs only one JVM call.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchmart.functions.sql import literal_sql

NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]{1,4})?"
ISO_TIME_PATTERN = (
    r"\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?"
)
SCORE_PATTERN = r"\A([0-9]{1,9}) *- *([0-9]{1,9})\z"
COUNT_WITH_PERCENT_PATTERN = rf"\A({NUMBER_PATTERN}) \(({NUMBER_PATTERN})%\)\z"

# Marks the end of a wrapped JSON value. Randomly generated per process so it can't collide with input data.
SENTINEL_KEY = f"end_{uuid.uuid4().hex}"

# Formats any double without scientific notation; the smallest needs 325 decimal places.
_DECIMAL_FORMAT_SQL = "concat('0.0', repeat('#', 324))"

# Possible source representations of a numeric field.
NUMBER_CLASSES = ("missing", "as_number", "as_text", "unreadable")

# Regex replacements that fill in an ISO timestamp's missing time of day, seconds and UTC offset.
_TIMESTAMP_NORMALIZATION_RULES = (
    (r"\A.{10}\z", "$0T00:00"),
    (r"\A.{16}(?!:)", "$0:00"),
    (r"\A.{19}[.0-9]*\z", "$0Z"),
)


def from_text_sql(text: str, data_type: str) -> str:
    """Build SQL that parses a string as string, int, bigint, double, boolean or timestamp.

    Integer types round half away from zero. NaN, infinities and out-of-range values become null. Timestamps
    are ISO 8601 and default to UTC if they have no offset, regardless of the session time zone.
    """
    is_numeric = rf"{text} RLIKE r'\A\s*{NUMBER_PATTERN}\s*\z'"
    if data_type == "string":
        return text
    if data_type in ("int", "bigint"):
        # Most values are plain digits and need no regex. Failed casts are slow, so skip text starting with a letter.
        direct_cast = f"CASE WHEN {text} < 'A' THEN try_cast({text} AS {data_type}) END"
        rounded_cast = f"try_cast(try_cast({text} AS decimal(38, 0)) AS {data_type})"
        return (
            f"coalesce({direct_cast}, CASE WHEN {is_numeric} THEN {rounded_cast} END)"
        )
    if data_type == "double":
        number = f"try_cast({text} AS double)"
        return f"CASE WHEN {is_numeric} AND abs({number}) < double('infinity') THEN {number} END"
    if data_type == "boolean":
        return f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END"
    if data_type == "timestamp":
        normalized = text
        for pattern, replacement in _TIMESTAMP_NORMALIZATION_RULES:
            normalized = f"regexp_replace({normalized}, r'{pattern}', '{replacement}')"
        normalized = (
            f"if(endswith({text}, 'Z') AND length({text}) > 19, {text}, {normalized})"
        )
        return rf"CASE WHEN {text} RLIKE r'\A{ISO_TIME_PATTERN}\z' THEN try_cast({normalized} AS timestamp) END"
    raise ValueError(f"Can't read values as {data_type!r}")


def from_json_sql(value: str, data_type: str) -> str:
    """Build SQL that parses a variant using the rules of `from_text_sql`.

    Numbers converted to strings never use scientific notation. Objects and arrays become null.
    """
    variant_type = f"schema_of_variant({value})"
    text = f"try_cast({value} AS string)"
    if data_type != "string":
        return from_text_sql(text, data_type)
    # A variant drops the ".0" from 2.0 but still types it as DECIMAL, so restore the suffix.
    # Only object and array type names end in ">".
    return (
        rf"CASE WHEN {variant_type} LIKE 'DECIMAL%' THEN regexp_replace({text}, r'\A-?[0-9]{{1,18}}\z', '$0.0') "
        f"WHEN {variant_type} = 'DOUBLE' THEN format_number(try_cast({value} AS double), {_DECIMAL_FORMAT_SQL}) "
        f"WHEN {variant_type} NOT LIKE '%>' THEN {text} END"
    )


def number_class_sql(value: str) -> str:
    """Build SQL that classifies a variant as one of `NUMBER_CLASSES`."""
    variant_type = f"schema_of_variant({value})"
    number = from_json_sql(value, "double")
    return (
        f"CASE WHEN {value} IS NULL OR is_variant_null({value}) THEN 'missing' "
        f"WHEN {variant_type} = 'BIGINT' OR {variant_type} LIKE 'DECIMAL%' OR {variant_type} = 'DOUBLE' THEN 'as_number' "
        f"WHEN {number} IS NOT NULL THEN 'as_text' ELSE 'unreadable' END"
    )


def from_text(text: str, data_type: str) -> Column:
    """Leniently parse the string column or SQL expression `text` as `data_type`."""
    return F.expr(from_text_sql(text, data_type))


def parse_json_variant(text: str) -> Column:
    """Parse a string column as a variant; null unless it contains exactly one well-formed JSON value.

    Spark stops parsing after the first value, so the text is wrapped in an array that ends with a sentinel.
    Any trailing content then either makes the array invalid or adds elements to it.
    """
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), F.col(text), F.lit(f',{{"{SENTINEL_KEY}":true}}]'))
    )

    def unwrap_single_value(values: Column) -> Column:
        has_sentinel = F.try_variant_get(values, f"$[1].{SENTINEL_KEY}", "boolean")
        has_no_extra_elements = F.try_variant_get(values, "$[2]", "variant").isNull()
        return F.when(
            has_sentinel & has_no_extra_elements,
            F.try_variant_get(values, "$[0]", "variant"),
        )

    return F.transform(F.array(wrapped), unwrap_single_value)[0]


def json_field(
    variant: str, path: str, data_type: str = "string", strict: bool = False
) -> Column:
    """Extract the value at a JSON path such as `$.venue.lat` or `$.colors[0]` from a variant column.

    Missing and null values return null. Unparseable values also return null, or fail the job if `strict` is set.
    """
    value = f"try_variant_get({variant}, {literal_sql(path)})"
    parsed = from_json_sql(value, data_type)
    if not strict:
        return F.expr(parsed)
    error_message = f"concat({literal_sql(f'{path} is not a readable {data_type}: ')}, to_json({value}))"
    is_present = f"{value} IS NOT NULL AND NOT is_variant_null({value})"
    return F.expr(
        f"coalesce({parsed}, CASE WHEN {is_present} THEN raise_error({error_message}) END)"
    )


def split_score(text: Column) -> tuple[Column, Column]:
    """Parse a score such as "2 - 1" into home and away goals; both are null for any other format."""
    is_valid = text.rlike(SCORE_PATTERN)
    home, away = (
        F.when(is_valid, F.regexp_extract(text, SCORE_PATTERN, group).cast("int"))
        for group in (1, 2)
    )
    return home, away


def split_count_and_percent(text: str) -> tuple[Column, Column]:
    """Parse a statistic such as "412 (86%)" into a count and a percentage. A plain number has a null percentage."""
    count, percent = (
        from_text(
            f"regexp_extract({text}, r'{COUNT_WITH_PERCENT_PATTERN}', {group})",
            "double",
        )
        for group in (1, 2)
    )
    return F.coalesce(from_text(text, "double"), count), percent
