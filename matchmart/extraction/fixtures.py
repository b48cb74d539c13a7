"""Read the latest state of each fixture from the league fixture lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions.times import TimestampLike, timestamp_literal
from matchmart.functions.values import from_text
from matchmart.operators.latest import get_latest_per_key

# Sort keys for a fixture's entries; greater values are more recent.
ENTRY_ORDER = ("fetched_at", "entry_id")


def parse_kickoff() -> Column:
    """Parse an entry's kick-off time as `kickoff`. Unparseable values, such as "TBC", become null."""
    return from_text("status.utc_time", "timestamp").alias("kickoff")


def is_entry_finished() -> Column:
    """Return an entry's `finished` flag, defaulting to false if the flag or status is missing."""
    return F.expr("coalesce(status.finished, false) AS finished")


def filter_valid_entries(entries_df: DataFrame) -> DataFrame:
    """Keep entries whose `fixture_id` parses as an integer, and add the parsed value as `match_id`."""
    return entries_df.withColumn("match_id", from_text("fixture_id", "bigint")).filter(
        "match_id IS NOT NULL"
    )


def get_latest_entries(entries_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `match_id` and the given columns from the latest entry for each fixture."""
    projected_df = filter_valid_entries(entries_df).select(
        "match_id", *ENTRY_ORDER, *columns
    )
    return get_latest_per_key(projected_df, ["match_id"], ENTRY_ORDER).drop(
        *ENTRY_ORDER
    )


def upcoming_fixtures(entries_df: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Return fixtures at or after `as_of` between two distinct known teams, excluding finished and cancelled ones."""
    return (
        get_latest_entries(
            entries_df,
            "status",
            F.col("home.id").alias("home_id"),
            F.col("away.id").alias("away_id"),
        )
        .filter("status.finished IS NOT TRUE AND status.cancelled IS NOT TRUE")
        .select(
            "match_id",
            parse_kickoff(),
            from_text("home_id", "bigint").alias("home_team_id"),
            from_text("away_id", "bigint").alias("away_team_id"),
        )
        .filter(
            (F.col("kickoff") >= timestamp_literal(as_of))
            & (F.col("home_team_id") != F.col("away_team_id"))
        )
    )
