"""Parse league pages, which hold a season's fixture list as raw JSON, into fixture entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions.sql import struct_sql
from matchmart.functions.values import from_json_sql, parse_json_variant

ENTRY_COLUMNS = ("fixture_id", "round_name", "home", "away", "status")


def _fixture_field_sql(path: str, data_type: str = "string") -> str:
    return from_json_sql(f"try_variant_get(fixture, '$.{path}')", data_type)


def _entry_sql() -> str:
    flags = {
        flag: _fixture_field_sql(f"status.{flag}", "boolean")
        for flag in ("started", "finished", "cancelled")
    }
    teams = (
        struct_sql(
            {
                "id": _fixture_field_sql(f"{side}.id"),
                "name": _fixture_field_sql(f"{side}.name"),
            }
        )
        for side in ("home", "away")
    )
    status = struct_sql(
        {
            "utc_time": _fixture_field_sql("status.utcTime"),
            **flags,
            "score_str": _fixture_field_sql("status.scoreStr"),
        }
    )
    values = (_fixture_field_sql("id"), _fixture_field_sql("roundName"), *teams, status)
    return struct_sql({"entry_no": "place + 1", **dict(zip(ENTRY_COLUMNS, values))})


def with_entries(pages_df: DataFrame, text: str = "body") -> DataFrame:
    """Add an `entries` array with the 1-based `entry_no` and ENTRY_COLUMNS of each object in a page's fixture list.

    `entries` is null unless column `text` is exactly one well-formed JSON object with an array at `fixtures.allMatches`.
    """
    fixtures = F.try_variant_get(
        parse_json_variant(text), "$.fixtures.allMatches", "array<variant>"
    )
    is_object = "try_variant_get(fixture, '$', 'struct<id: variant>') IS NOT NULL"
    entries_sql = f"array_compact(transform(listed, (fixture, place) -> CASE WHEN {is_object} THEN {_entry_sql()} END))"
    # Exploding a single-element array blocks predicate pushdown, which would otherwise parse every page twice.
    parsed_df = pages_df.withColumn("listed", F.explode(F.array(fixtures)))
    return parsed_df.withColumn(
        "entries", F.explode(F.array(F.expr(entries_sql)))
    ).drop("listed")
