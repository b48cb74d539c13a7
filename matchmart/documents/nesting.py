"""Describe a document's nested arrays and maps level by level, and flatten them into one array of typed structs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from matchmart.documents.cursor import (
    RAW_VALUE,
    WILDCARD,
    Cursor,
    Field,
    PathSegments,
    as_field,
    split_path,
)
from matchmart.functions.sql import literal_sql, struct_sql


@dataclass(frozen=True)
class Level:
    """The array or map at `path`, relative to the parent level, and the `fields` to extract from each element.

    `place` names the column for an element's 1-based position or map key. A struct whose fields share a type can also
    be a level if `members` maps a label to each field. Malformed elements and those failing `keep` are dropped.
    """

    path: str | PathSegments
    place: str
    fields: Mapping[str, Field | str] = field(default_factory=dict)
    members: Mapping[str, str] = field(default_factory=dict)
    keep: Field | None = None


def _flatten_sql(
    parent: Cursor, levels: tuple[Level, ...], outer_columns: Mapping[str, str]
) -> str:
    """Build SQL that flattens the innermost elements under `parent` into an array with the columns of all levels."""
    level, inner_levels = levels[0], levels[1:]
    container = parent.at(split_path(level.path))
    item = f"{level.place}_item"
    key = level.place
    if level.members:
        members = [container.at((member,)) for member in level.members.values()]
        labels = ", ".join(map(literal_sql, level.members))
        values = ", ".join(member.sql for member in members)
        element, prefix = (
            replace(members[0], sql=item),
            f"zip_with(array({labels}), array({values}), ({key}, {item})",
        )
    elif isinstance(container.declared, ArrayType):
        element, prefix = (
            container.element(item),
            f"transform({container.sql}, ({item}, {key})",
        )
        key += " + 1"
    else:
        element = container.element(item)
        prefix = f"zip_with(map_keys({container.sql}), map_values({container.sql}), ({key}, {item})"

    field_exprs = {
        name: as_field(source).sql(element) for name, source in level.fields.items()
    }
    columns = {**outer_columns, level.place: key, **field_exprs}
    element_sql = (
        _flatten_sql(element, inner_levels, columns)
        if inner_levels
        else struct_sql(columns)
    )
    predicate = f"{item} IS NOT NULL" + (
        f" AND {level.keep.sql(element)}" if level.keep else ""
    )
    array_sql = (
        f"array_compact({prefix} -> CASE WHEN {predicate} THEN {element_sql} END))"
    )
    return f"flatten({array_sql})" if inner_levels else array_sql


class Section:
    """Elements nested one or more levels deep in a document, stored in the array column `name` of a match record."""

    def __init__(self, name: str, *levels: Level) -> None:
        self.name = name
        self.levels = levels

    @property
    def fields(self) -> list[str]:
        """The field names across all levels."""
        return [name for level in self.levels for name in level.fields]

    def only(self, *names: str, **extra_fields: Field | str) -> Section:
        """Return a section with only the named fields, plus `extra_fields` read from the innermost elements."""
        if unknown := set(names) - set(self.fields):
            raise KeyError(f"{self.name} has no field {', '.join(sorted(unknown))}")
        selected = [
            {name: level.fields[name] for name in names if name in level.fields}
            for level in self.levels
        ]
        selected[-1].update(extra_fields)
        return Section(
            self.name,
            *(
                replace(level, fields=fields)
                for level, fields in zip(self.levels, selected)
            ),
        )

    def merged(self, other: Section) -> Section:
        """Return a section that combines these fields with those of another projection of the same section."""
        if self.only().levels != other.only().levels:
            raise ValueError(f"Two different sections are both named {self.name}")
        pairs = zip(self.levels, other.levels)
        return Section(
            self.name,
            *(
                replace(left, fields={**left.fields, **right.fields})
                for left, right in pairs
            ),
        )

    def listed(self) -> Field:
        """Build the flattened array field, with every level's `place` and fields; empty if the section is missing."""
        paths, prefixes = set(), [()]
        for level in self.levels:
            keys = level.members.values() or [WILDCARD]
            prefixes = [
                (*parent, *split_path(level.path), key)
                for parent in prefixes
                for key in keys
            ]
            fields = [
                as_field(source)
                for source in (RAW_VALUE, level.keep, *level.fields.values())
                if source
            ]
            paths.update(
                prefix + path
                for prefix in prefixes
                for level_field in fields
                for path in level_field.paths
            )
        return Field(
            frozenset(paths),
            lambda document: f"coalesce({_flatten_sql(document, self.levels, {})}, array())",
        )

    def count(self) -> Field:
        """Build a field that counts the section's elements in a document without reading their fields."""
        array_field = self.only().listed()
        return Field(
            array_field.paths, lambda document: f"size({array_field.sql(document)})"
        )

    def rows(self, matches_df: DataFrame, *match_columns: str) -> DataFrame:
        """Explode the section into one row per element, with `match_columns` as the leading columns."""
        return matches_df.selectExpr(*match_columns, f"inline({self.name})")
