"""Build SQL expressions that extract values from a parsed document by path.

Paths use dot notation, as in `header.teams.0.score`. A number is an array index, `*` matches every element,
and a trailing `@` returns the raw value without casting it to its declared type.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from matchmart.documents.schema import SHORTHAND_FIELDS
from matchmart.functions.sql import quoted, struct_sql
from matchmart.functions.values import from_json_sql, from_text_sql

ROOT_PATH = ""
WILDCARD = "*"
RAW_VALUE = "@"

PathSegments = tuple[str, ...]


def split_path(path: str | PathSegments) -> PathSegments:
    """Split a dotted path into segments. Pass a tuple of segments instead if a key may contain a dot."""
    return tuple(filter(None, path.split("."))) if isinstance(path, str) else path


def already_typed(value: str, _data_type: str) -> str:
    """Return `value` unchanged. Used as the converter for documents already stored in their declared schema."""
    return value


@dataclass(frozen=True)
class Cursor:
    """A node in a parsed document, represented by its SQL expression and declared type.

    `convert` casts stored values to their declared type. In a parsed body, an object that the feed may also send
    as a scalar is stored as a variant, and `shorthand` names the field that the scalar maps to.
    """

    sql: str
    declared: DataType
    convert: Callable[[str, str], str] = from_text_sql
    shorthand: str | None = None

    def at(self, path: PathSegments) -> Cursor:
        """Return the cursor at a path of struct fields, map keys and array indexes."""
        return self._child(path[0]).at(path[1:]) if path else self

    def element(self, sql: str) -> Cursor:
        """Return a cursor for the element of this array or map that `sql` refers to."""
        is_array = isinstance(self.declared, ArrayType)
        return Cursor(
            sql,
            self.declared.elementType if is_array else self.declared.valueType,
            self.convert,
        )

    def read(self, path: PathSegments = ()) -> str:
        """Build SQL that reads the value at `path` as its declared type. Only unparseable parts become null."""
        if path == (RAW_VALUE,):
            return self.sql
        if path and path[0] != WILDCARD:
            return self._child(path[0]).read(path[1:])
        if isinstance(self.declared, ArrayType):
            return (
                f"transform({self.sql}, item -> {self.element('item').read(path[1:])})"
            )
        if isinstance(self.declared, MapType):
            return f"transform_values({self.sql}, (key, item) -> {self.element('item').read(path[1:])})"
        if isinstance(self.declared, StructType):
            field_exprs = {
                name: self._child(name).read() for name in self.declared.names
            }
            return (
                f"CASE WHEN {self.sql} IS NOT NULL THEN {struct_sql(field_exprs)} END"
            )
        return self.convert(self.sql, self.declared.simpleString())

    def _child(self, segment: str) -> Cursor:
        if isinstance(self.declared, ArrayType):
            return self.element(f"get({self.sql}, {int(segment)})")
        if isinstance(self.declared, MapType):
            return self.element(f"{self.sql}.{quoted(segment)}")
        field_type = self.declared[segment].dataType
        if self.shorthand is None:
            shorthand = (
                None if self.convert is already_typed else SHORTHAND_FIELDS.get(segment)
            )
            return Cursor(
                f"{self.sql}.{quoted(segment)}", field_type, self.convert, shorthand
            )
        field_sql = f"try_variant_get({self.sql}, '$.{segment}')"
        if segment == self.shorthand:
            type_check = (
                "= 'STRING'"
                if isinstance(field_type, StringType)
                else "NOT LIKE 'OBJECT%'"
            )
            field_sql = f"if(schema_of_variant({self.sql}) {type_check}, {self.sql}, {field_sql})"
        return Cursor(field_sql, field_type, from_json_sql)


@dataclass(frozen=True)
class Field:
    """A column extracted from a document or nested element, defined by its source paths and a SQL builder."""

    paths: frozenset[PathSegments]
    sql: Callable[[Cursor], str]


def combine_paths(combine: Callable[..., str], *paths: str) -> Field:
    """Build a field by applying `combine` to the SQL expressions for the values at `paths`."""
    parsed_paths = [split_path(path) for path in paths]
    return Field(
        frozenset(parsed_paths), lambda cursor: combine(*map(cursor.read, parsed_paths))
    )


def as_field(source: Field | str) -> Field:
    """Convert a path to a field, or return an existing field unchanged."""
    return source if isinstance(source, Field) else combine_paths(str, source)


def coalesce_paths(*paths: str) -> Field:
    """Build a field that returns the first non-null value at `paths`."""
    return combine_paths(lambda *values: f"coalesce({', '.join(values)})", *paths)


def as_number(path: str) -> Field:
    """Build a field that parses a double from a value declared as a string."""
    return combine_paths(lambda text: from_text_sql(text, "double"), path)


def is_true(path: str) -> Field:
    """Build a boolean field that defaults to false when the value is missing or unparseable."""
    return combine_paths("coalesce({}, false)".format, path)
