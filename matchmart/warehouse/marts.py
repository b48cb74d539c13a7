"""The three denormalised marts.

Each match fans out to one row per version of its league, so a renamed league shows up in the key tests; join
to `staging.latest_league_names` to avoid this. The league join is the only join in the marts, and it runs
at match grain, before lineups and statistics are exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.documents import sections
from matchmart.functions import outcomes
from matchmart.operators.skew import dimension_join
from matchmart.session import materialize
from matchmart.warehouse.model import Model
from matchmart.warehouse.staging import (
    LEAGUE_FIELDS,
    TEAM_FIELDS,
    TEAM_IDS,
    dim_leagues,
)

_RESULT_FIELDS = (*LEAGUE_FIELDS, "kickoff", "home_score", "away_score")
_MATCH_INFO_FIELDS = (
    "home_formation",
    "away_formation",
    "stadium_name",
    "stadium_city",
    "match_status",
)
_PLAYER_COLUMNS = (
    "player_id",
    "player_name",
    "first_name",
    "last_name",
    "position_id",
    "usual_position_id",
    "country_code",
    "team_id",
    "team_name",
)
_PLAYERS = sections.LINEUP.only(*_PLAYER_COLUMNS, "shirt_number", "rating")
_STATISTICS = sections.STAT_ITEMS.only(
    "stat_key", "stat_name", "home_number", "away_number", "is_highlighted"
)
_MATCH_CONTEXT_COLUMNS = (
    "match_id",
    "kickoff",
    "league_id",
    "league_name",
    "home_score",
    "away_score",
)


def join_league_versions(
    matches: DataFrame, leagues: DataFrame | None = None
) -> DataFrame:
    """Left join league names, returning one row per match and league version, or one row if the match has no league.

    `leagues` is the materialized league dimension. If omitted, the matches are materialized and it is derived from
    them. Either way its size is checked, and the join avoids shuffling the matches when it is small enough.
    """
    if leagues is None:
        matches = materialize(matches)
        leagues = materialize(dim_leagues(matches))
    league_names = leagues.select("league_id", "league_name", "parent_league_name")
    match_facts = matches.drop(*(name for name in LEAGUE_FIELDS if name != "league_id"))
    return dimension_join(
        match_facts, league_names, ["league_id"], spread_by=["match_id"], how="left"
    )


def _explode_team_names(side: str) -> Column:
    """Explode the names of the teams with this side's id, yielding both names if the home and away ids are equal."""
    return F.explode_outer(
        F.when(
            F.col("home_team_id") == F.col("away_team_id"),
            F.array("home_team_name", "away_team_name"),
        ).when(F.col(f"{side}_team_id").isNotNull(), F.array(f"{side}_team_name"))
    )


def match_details(matches: DataFrame, leagues: DataFrame | None = None) -> DataFrame:
    """Return every match with its league, teams, score, result, formations and stadium."""
    return join_league_versions(matches, leagues).select(
        "match_id",
        "match_name",
        "match_round",
        F.col("kickoff").alias("match_datetime"),
        "league_id",
        "league_name",
        "parent_league_name",
        *TEAM_FIELDS,
        "home_score",
        "away_score",
        outcomes.match_result().alias("result"),
        *_MATCH_INFO_FIELDS,
    )


def player_performance(
    matches: DataFrame, leagues: DataFrame | None = None
) -> DataFrame:
    """Return every lineup entry with its match, rating category and the result for the player's side."""
    return _PLAYERS.rows(
        join_league_versions(matches, leagues), *_MATCH_CONTEXT_COLUMNS, "match_name"
    ).select(
        *_PLAYER_COLUMNS,
        "match_id",
        "match_name",
        F.col("kickoff").alias("match_date"),
        "league_id",
        "league_name",
        "side",
        "role",
        "shirt_number",
        "rating",
        outcomes.performance_category("rating").alias("performance_category"),
        "home_score",
        "away_score",
        outcomes.side_result().alias("match_result"),
    )


def team_statistics(matches: DataFrame, leagues: DataFrame | None = None) -> DataFrame:
    """Return every full-match statistic with its home and away values, the leading side and the match result."""
    matches_with_names = (
        join_league_versions(matches, leagues)
        .withColumn("home_team", _explode_team_names("home"))
        .withColumn("away_team", _explode_team_names("away"))
    )
    return _STATISTICS.rows(
        matches_with_names, *_MATCH_CONTEXT_COLUMNS, *TEAM_IDS, "home_team", "away_team"
    ).select(
        "match_id",
        F.col("kickoff").alias("match_date"),
        "league_id",
        "league_name",
        "home_team_id",
        "home_team",
        "away_team_id",
        "away_team",
        "stat_key",
        "stat_name",
        F.col("home_number").alias("home_stat_value"),
        F.col("away_number").alias("away_stat_value"),
        "is_highlighted",
        outcomes.stat_advantage("home_number", "away_number").alias("stat_advantage"),
        "home_score",
        "away_score",
        outcomes.match_result_or_draw().alias("match_result"),
    )


# Each sort order ends with the match id, so the sort can split a skewed player or date across partitions.
MATCH_DETAILS = Model(
    "mart_match_details",
    match_details,
    (*_RESULT_FIELDS, *TEAM_FIELDS, *_MATCH_INFO_FIELDS, "match_name", "match_round"),
    stamps=("inserted_at", "updated_at"),
)
PLAYER_PERFORMANCE = Model(
    "mart_player_performance",
    player_performance,
    (*_RESULT_FIELDS, "match_name", _PLAYERS),
    stored_order={"player_id": True, "match_date": False, "match_id": True},
)
TEAM_STATISTICS = Model(
    "mart_team_statistics",
    team_statistics,
    (*_RESULT_FIELDS, *TEAM_FIELDS, _STATISTICS),
    stored_order={"match_date": False, "stat_key": True, "match_id": True},
)

MODELS = (MATCH_DETAILS, PLAYER_PERFORMANCE, TEAM_STATISTICS)
