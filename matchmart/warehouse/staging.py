"""Staging dimensions and facts derived from the match records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.documents import sections
from matchmart.documents.nesting import Section
from matchmart.documents.records import read_latest_matches
from matchmart.functions.outcomes import explode_sides, own_side_column
from matchmart.operators.latest import get_latest_per_key
from matchmart.warehouse.model import Model

LEAGUE_FIELDS = (
    "league_id",
    "league_name",
    "country_code",
    "parent_league_id",
    "parent_league_name",
)
TEAM_IDS = ("home_team_id", "away_team_id")
TEAM_FIELDS = ("home_team_id", "home_team_name", "away_team_id", "away_team_name")

# Maps each stadium column to its source field. Attendance is the feed's only proxy for capacity.
_STADIUM_COLUMNS = {
    "stadium_name": "stadium_name",
    "stadium_city": "stadium_city",
    "stadium_capacity": "attendance",
    "stadium_lat": "stadium_lat",
    "stadium_lon": "stadium_lon",
}

_MATCH_FACT_FIELDS = (
    "league_id",
    "home_team_id",
    "away_team_id",
    "home_score",
    "away_score",
    "home_formation",
    "away_formation",
    "country_code",
    "match_status",
    "home_lineup",
    "away_lineup",
)


def dim_teams(matches: DataFrame) -> DataFrame:
    """Return a home and an away row per match. Stadium columns are populated only on the home row."""
    return matches.withColumn("side", explode_sides()).select(
        "match_id",
        F.col("side").alias("team_side"),
        own_side_column("team_id").alias("team_id"),
        own_side_column("team_name").alias("team_name"),
        "country_code",
        *(
            F.expr(f"if(side = 'home', {source}, NULL) AS {name}")
            for name, source in _STADIUM_COLUMNS.items()
        ),
    )


def dim_leagues(matches: DataFrame) -> DataFrame:
    """Return the league versions: one row per distinct combination of league id and attributes."""
    return matches.select(*LEAGUE_FIELDS).filter("league_id IS NOT NULL").distinct()


def dim_players(matches: DataFrame, *also: str) -> DataFrame:
    """Return one row per lineup entry, with the sub-out minute for starters and the sub-in minute for substitutes."""
    return sections.LINEUP.rows(matches, "match_id", *also).selectExpr(
        "match_id",
        "team_id",
        "team_name",
        "side",
        "role",
        "player_id",
        "player_name",
        "first_name",
        "last_name",
        "age",
        "country_name",
        "country_code",
        "position_id",
        "usual_position_id",
        "shirt_number",
        "rating",
        "if(role = 'sub', first_sub_in, NULL) AS sub_in_time",
        "if(role = 'starter', first_sub_out, NULL) AS sub_out_time",
        "unavailability_type",
        "expected_return",
        *also,
    )


def fact_matches(matches: DataFrame, *also: str) -> DataFrame:
    """Return one row per match regardless of status, with each side's starter ids in source order."""
    return matches.selectExpr(
        "match_id",
        "match_name",
        "match_round",
        "kickoff AS match_time_utc",
        *_MATCH_FACT_FIELDS,
        *also,
    )


def _get_stat_items_section(period: str) -> Section:
    columns = (
        "stat_category",
        "stat_key",
        "stat_name",
        "home_value",
        "away_value",
        "is_highlighted",
    )
    return sections.stat_items(period).only(*columns)


def fact_stats(
    matches: DataFrame, *also: str, period: str = sections.FULL_MATCH_PERIOD
) -> DataFrame:
    """Return one row per statistic with string values. `matches` must have been read for the same `period`."""
    id_columns = ("match_id", *TEAM_IDS)
    section = _get_stat_items_section(period)
    return section.rows(matches, *id_columns, *also).select(
        *id_columns, F.lit(period).alias("period"), *section.fields, *also
    )


def build_fact_stats_model(period: str) -> Model:
    """Build the statistics fact model for one period, such as All, FirstHalf or SecondHalf."""
    return Model(
        "fact_stats",
        partial(fact_stats, period=period),
        (*TEAM_IDS, _get_stat_items_section(period)),
    )


DIM_TEAMS = Model(
    "dim_teams", dim_teams, (*TEAM_FIELDS, "country_code", *_STADIUM_COLUMNS.values())
)
DIM_LEAGUES = Model("dim_leagues", dim_leagues, LEAGUE_FIELDS)
DIM_PLAYERS = Model("dim_players", dim_players, (sections.LINEUP,))
FACT_MATCHES = Model(
    "fact_matches",
    fact_matches,
    ("match_name", "match_round", "kickoff", *_MATCH_FACT_FIELDS),
    stamps=("inserted_at", "updated_at"),
)
FACT_STATS = build_fact_stats_model(sections.FULL_MATCH_PERIOD)

MODELS = (DIM_TEAMS, DIM_LEAGUES, DIM_PLAYERS, FACT_MATCHES, FACT_STATS)


def latest_league_names(landings: DataFrame) -> DataFrame:
    """Return one row per league id with the attributes from its latest match, to avoid join fan-out."""
    versions_df = (
        read_latest_matches(landings, *LEAGUE_FIELDS, "kickoff")
        .filter("league_id IS NOT NULL")
        .groupBy(*LEAGUE_FIELDS)
        .agg(
            F.count("*").alias("matches"),
            F.min("kickoff").alias("first_kickoff"),
            F.max(F.struct("kickoff", "match_id")).alias("last_match"),
        )
    )
    return get_latest_per_key(
        versions_df,
        ["league_id"],
        ["last_match"],
        versions=F.count("*"),
        matches=F.sum("matches"),
        first_kickoff=F.min("first_kickoff"),
        last_kickoff=F.max("last_match.kickoff"),
    ).drop("last_match")
