"""Permissive parsing of team metadata files, which contain JSON arrays of records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions.paths import leading_id
from matchmart.functions.values import json_field, parse_json_variant

# Maps each column name to its JSON path and data type.
TEAM_COLUMNS = {
    "team_id": ("$.id", "bigint"),
    "team_name": ("$.name", "string"),
    "season": ("$.season", "string"),
    "country_code": ("$.countryCode", "string"),
    "venue_name": ("$.venue.name", "string"),
    "venue_lat": ("$.venue.lat", "double"),
    "capacity": ("$.venue.capacity", "int"),
    "first_color": ("$.colors[0]", "string"),
}


def _records() -> Column:
    """Parse `content` as an array of variants, or null if it is not a single well-formed JSON array."""
    return F.try_variant_get(parse_json_variant("content"), "$", "array<variant>")


def count_file_records(files: DataFrame) -> DataFrame:
    """Return each valid file with the id from its name and its array element count."""
    return files.select(
        "file_name",
        leading_id("file_name").alias("file_id"),
        # Use explode to drop unparseable files; a filter would parse every file a second time.
        F.explode(
            F.array_compact(F.array(F.array_size(_records()).cast("bigint")))
        ).alias("record_count"),
    )


def parse_metadata_records(
    files: DataFrame,
    columns: Mapping[str, tuple[str, str]] = TEAM_COLUMNS,
    strict: bool = False,
) -> DataFrame:
    """Return one row per JSON object in each valid file, with a column for each path and type in `columns`.

    Values that can't be cast to their type become null, or fail the job if `strict`.
    """
    return (
        files.select("file_name", F.posexplode(_records()).alias("position", "record"))
        .filter("schema_of_variant(record) LIKE 'OBJECT%'")
        .select(
            "file_name",
            (F.col("position") + 1).alias("record_no"),
            *(
                json_field("record", path, dtype, strict).alias(name)
                for name, (path, dtype) in columns.items()
            ),
        )
    )
