"""Data profiles for issues masked by permissive parsing: type mismatches, missing values and missing sections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.documents import sections
from matchmart.documents.cursor import RAW_VALUE, Field, combine_paths
from matchmart.documents.fields import MATCH_FIELDS
from matchmart.documents.records import (
    LANDING_ORDER,
    get_latest_records,
    evaluate_on_latest_records,
    read_valid_records,
)
from matchmart.features.games import IS_PLAYED, read_result_records
from matchmart.functions.values import NUMBER_CLASSES, number_class_sql

# Maps each completeness metric to the condition a match must meet to be counted.
_COMPLETENESS_CONDITIONS = {
    "played": IS_PLAYED,
    "with_teams": "home_team_id IS NOT NULL AND away_team_id IS NOT NULL",
    "with_both_lineups": "size(array_distinct(lineup.side)) = 2",
    "with_one_lineup": "size(array_distinct(lineup.side)) = 1",
    "with_ratings": "array_max(lineup.rating) IS NOT NULL",
    "with_stats": "stat_items > 0",
    "with_shots": "shots > 0",
    "with_player_stats": "player_records > 0",
}


def _number_class_field(path: str) -> Field:
    return combine_paths(number_class_sql, f"{path}.{RAW_VALUE}")


def cast_failure_profile(landings: DataFrame) -> DataFrame:
    """Count missing values, numbers, numeric strings and unparseable values per numeric field and season."""
    records = read_valid_records(
        landings,
        "season",
        sections.LINEUP.only(
            age=_number_class_field("age"),
            rating=_number_class_field("performance.rating"),
        ),
        sections.SHOTS.only(expected_goals=_number_class_field("expectedGoals")),
        sections.STAT_ITEMS.only(
            home=_number_class_field("stats.0"), away=_number_class_field("stats.1")
        ),
        **{
            name: _number_class_field(MATCH_FIELDS[name])
            for name in ("home_score", "away_score", "match_round", "attendance")
        },
    )
    number_class_exprs = {
        "score": "array(home_score, away_score)",
        "match_round": "array(match_round)",
        "attendance": "array(attendance)",
        "age": "lineup.age",
        "rating": "filter(lineup, entry -> entry.role != 'unavailable').rating",
        "expected_goals": "shots.expected_goals",
        "stat_value": "concat(stat_items.home, stat_items.away)",
    }
    return (
        evaluate_on_latest_records(
            records, number_class_exprs, "field_name", "classes", "season"
        )
        .selectExpr("field_name", "season", "explode(classes) AS class")
        .groupBy("field_name", "season")
        .agg(
            F.count("*").alias("slots"),
            *(
                F.expr(f"count_if(class = '{name}') AS {name}")
                for name in NUMBER_CLASSES
            ),
        )
    )


def section_completeness(landings: DataFrame) -> DataFrame:
    """Count the matches that contain each section per league and season, regardless of declared coverage level."""
    group_keys = ("parent_league_id", "season")
    records = read_result_records(
        landings,
        *group_keys,
        sections.STARTERS.only("rating"),
        stat_items=sections.STAT_ITEMS.count(),
        shots=sections.SHOTS.count(),
        player_records=sections.PLAYER_RECORDS.count(),
    )
    flags = (
        f"{condition} AS {name}" for name, condition in _COMPLETENESS_CONDITIONS.items()
    )
    return (
        get_latest_records(
            records.selectExpr("match_id", *LANDING_ORDER, *group_keys, *flags)
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("matches"),
            *(F.count_if(name).alias(name) for name in _COMPLETENESS_CONDITIONS),
        )
    )
