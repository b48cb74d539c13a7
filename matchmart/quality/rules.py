"""Validation rules for the latest document of each match.

Each rule applies to a single document, so it is evaluated in the parsing stage. Only the results are shuffled during
deduplication, and all rules share a single pass over the document bodies.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.documents import sections
from matchmart.documents.fields import STATUSES
from matchmart.documents.records import evaluate_on_latest_records, read_valid_records
from matchmart.extraction.fixtures import filter_valid_entries
from matchmart.features.games import played, read_result_records
from matchmart.operators import checks
from matchmart.warehouse.staging import TEAM_IDS

# Maps each rule to an array expression and a predicate that every element, bound to `it`, must satisfy.
RULES = {
    "score_not_negative": ("array(least(home_score, away_score))", "it >= 0"),
    "teams_differ": ("array(home_team_id)", "it != away_team_id"),
    "attendance_not_negative": ("array(attendance)", "it >= 0"),
    "eleven_starters": (
        "array_remove(array(size(home_lineup), size(away_lineup)), 0)",
        "it = 11",
    ),
    "rating_in_range": ("lineup.rating", "it >= 0 AND it <= 10"),
    "xg_in_range": ("shots.expected_goals", "it >= 0 AND it <= 1"),
    "possession_sums_to_100": (
        "transform(filter(stat_items, it -> it.stat_key = 'possession'), it -> it.home_number + it.away_number)",
        "it >= 99 AND it <= 101",
    ),
}

# Maps each categorical field to an array expression for its observed values and a tuple of accepted values.
CODED_FIELDS = {
    "match_status": ("array(match_status)", STATUSES),
    "role": ("lineup.role", sections.ROLES),
    "unavailability_type": (
        "lineup.unavailability_type",
        ("injury", "suspension", "international"),
    ),
    "event_type": (
        "events.event_type",
        ("Goal", "Card", "Substitution", "Half", "AddedTime"),
    ),
    "card": ("events.card", ("Yellow", "Red", "YellowRed")),
    "shot_event_type": ("shots.event_type", ("Goal", "AttemptSaved", "Miss", "Post")),
}

# Maps each relationship to the ids that cannot be resolved within the document. The match id is always included
# because it must be looked up in the fixture lists.
_ORPHAN_ID_EXPRESSIONS = {
    "lineup_team": "filter(lineup.team_id, id -> NOT array_contains(team_ids, id))",
    "shot_team": "filter(shots.team_id, id -> NOT array_contains(team_ids, id))",
    "shot_player": "filter(shots.player_id, id -> NOT array_contains(player_ids, id))",
    "match_fixture": "array(match_id)",
}


def expression_checks(
    landings: DataFrame, rules: Mapping[str, tuple[str, str]] = RULES
) -> DataFrame:
    """Count violations per rule and match. A predicate that evaluates to null is treated as passing."""
    records = read_valid_records(
        landings,
        *TEAM_IDS,
        "home_score",
        "away_score",
        "attendance",
        "home_lineup",
        "away_lineup",
        sections.SQUADS.only("rating"),
        sections.SHOTS.only("expected_goals"),
        sections.STAT_ITEMS.only("stat_key", "home_number", "away_number"),
    )
    violation_count_exprs = {
        name: f"bigint(size(filter({array_sql}, it -> NOT ({predicate}))))"
        for name, (array_sql, predicate) in rules.items()
    }
    results = evaluate_on_latest_records(
        records, violation_count_exprs, "check_name", "failing_rows"
    )
    return results.filter("failing_rows > 0").select(
        "check_name", "match_id", "failing_rows"
    )


def accepted_value_checks(landings: DataFrame) -> DataFrame:
    """Return each categorical field value with its occurrence count, match count and `accepted` flag."""
    records = read_valid_records(
        landings,
        "match_status",
        sections.LINEUP.only("unavailability_type"),
        sections.EVENTS.only("event_type", "card"),
        sections.SHOTS.only("event_type"),
    )
    value_exprs = {
        name: f"array_compact({array_sql})"
        for name, (array_sql, _) in CODED_FIELDS.items()
    }
    is_accepted = [
        F.when(F.col("field_name") == name, F.col("field_value").isin(*accepted_values))
        for name, (_, accepted_values) in CODED_FIELDS.items()
    ]
    return (
        evaluate_on_latest_records(records, value_exprs, "field_name", "field_values")
        .selectExpr("match_id", "field_name", "explode(field_values) AS field_value")
        .groupBy("match_id", "field_name", "field_value")
        .count()
        .groupBy("field_name", "field_value")
        .agg(F.sum("count").alias("occurrences"), F.count("*").alias("matches"))
        .withColumn("accepted", F.coalesce(*is_accepted))
    )


def relationship_checks(
    landings: DataFrame, entries: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Return orphaned ids: teams and players missing from their match, and matches missing from the fixture lists."""
    records = read_valid_records(
        landings,
        *TEAM_IDS,
        sections.LINEUP.only("team_id", "player_id"),
        sections.SHOTS.only("team_id", "player_id"),
    ).selectExpr(
        "*",
        "array_compact(array(home_team_id, away_team_id)) AS team_ids",
        "array_compact(lineup.player_id) AS player_ids",
    )
    fixtures = filter_valid_entries(entries).select("match_id").distinct()
    document_orphans = (
        evaluate_on_latest_records(
            records, _ORPHAN_ID_EXPRESSIONS, "check_name", "missing_ids"
        )
        .selectExpr("check_name", "match_id", "explode(missing_ids) AS missing_id")
        .groupBy("check_name", "match_id", "missing_id")
        .agg(F.count("*").alias("failing_rows"))
        .join(fixtures.withColumn("is_listed", F.lit(True)), "match_id", "left")
        .filter("check_name != 'match_fixture' OR is_listed IS NULL")
        .select("check_name", "match_id", "missing_id", "failing_rows")
    )
    distinct_forecasts = forecasts.select("forecast_id", "match_id").distinct()
    forecast_orphans = checks.relationships(
        distinct_forecasts, "match_id", fixtures, "match_id"
    ).selectExpr(
        "'forecast_fixture' AS check_name",
        "match_id",
        "match_id AS missing_id",
        "occurrences AS failing_rows",
    )
    return document_orphans.unionByName(forecast_orphans)


def score_reconciliation(landings: DataFrame) -> DataFrame:
    """Return played matches whose final score differs from the goal counts in their event list or shot map."""

    def goal_count_sql(array_column: str, side_condition: str) -> str:
        goals_sql = (
            f"filter({array_column}, it -> it.event_type = 'Goal' AND {side_condition})"
        )
        return f"CASE WHEN size({array_column}) > 0 THEN size({goals_sql}) END"

    goal_count_exprs = {
        "event_home_goals": goal_count_sql("events", "it.side = 'home'"),
        "event_away_goals": goal_count_sql("events", "it.side = 'away'"),
        "shot_home_goals": goal_count_sql(
            "shots", "it.team_id = if(it.is_own_goal, away_team_id, home_team_id)"
        ),
        "shot_away_goals": goal_count_sql(
            "shots", "it.team_id = if(it.is_own_goal, home_team_id, away_team_id)"
        ),
    }
    records = read_result_records(
        landings,
        sections.EVENTS.only("side", "event_type"),
        sections.SHOTS.only("team_id", "is_own_goal", "event_type"),
    )
    goal_counts = records.withColumns(
        {name: F.expr(sql) for name, sql in goal_count_exprs.items()}
    ).drop("events", "shots")
    return (
        played(goal_counts)
        .selectExpr(
            "match_id",
            "home_score",
            "away_score",
            *goal_count_exprs,
            "event_home_goals = home_score AND event_away_goals = away_score AS events_agree",
            "shot_home_goals = home_score AND shot_away_goals = away_score AS shots_agree",
        )
        .filter("NOT events_agree OR NOT shots_agree")
    )
