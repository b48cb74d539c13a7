"""Build extraction tasks, one per config file and season, and join them to their fixtures.

A fixture belongs to a task if its latest entry matches the task's league and season and has the task's team
as the home or away team. Team ids are compared as strings, so "01001" does not match team 1001.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.documents.records import read_latest_matches, read_valid_records
from matchmart.extraction.fixtures import get_latest_entries, is_entry_finished
from matchmart.functions import paths
from matchmart.functions.outcomes import (
    explode_sides,
    opponent_side_column,
    own_side_column,
)
from matchmart.functions.values import from_text, split_score
from matchmart.operators.skew import dimension_join

_TEAM_JOIN_KEY = ["league_id", "season", "listed_team_id"]


def explode_tasks(configs: DataFrame) -> DataFrame:
    """Explode each config into one row per distinct, non-null `season`."""
    return configs.selectExpr(
        "config_file",
        "explode(array_distinct(array_compact(seasons))) AS season",
        "team_id",
        "team_name",
        "league_id",
        "string(team_id) AS listed_team_id",
    )


def filter_configs(
    configs: DataFrame, config_file: str | None = None, season: str | None = None
) -> DataFrame:
    """Filter configs by file, season or both to run a subset of tasks."""
    if config_file is not None:
        configs = configs.filter(F.col("config_file") == config_file)
    if season is not None:
        configs = configs.withColumn(
            "seasons", F.array_intersect("seasons", F.lit([season]))
        )
    return configs


def extraction_plan(configs: DataFrame) -> DataFrame:
    """Return one row per task with its id and target folder."""
    season_token = paths.season_token("season")
    return explode_tasks(configs).select(
        "config_file",
        "season",
        season_token.alias("season_token"),
        F.concat(
            F.lit("extract_"), paths.file_stem("config_file"), F.lit("_"), season_token
        ).alias("task_id"),
        "team_id",
        "team_name",
        "league_id",
        paths.landing_folder("team_name", "season").alias("target_folder"),
    )


def _latest_fixtures(entries: DataFrame, *columns: Column | str) -> DataFrame:
    team_ids = F.expr("home.id AS home_id"), F.expr("away.id AS away_id")
    return get_latest_entries(
        entries, "league_id", "season", *team_ids, is_entry_finished(), *columns
    )


def _explode_teams(fixtures: DataFrame) -> DataFrame:
    """Explode each fixture into one row per distinct team, so matching on "home or away" is an equi-join."""
    sides = fixtures.withColumn("side", explode_sides()).withColumn(
        "listed_team_id", own_side_column("id")
    )
    return sides.filter("side = 'home' OR away_id IS DISTINCT FROM home_id")


def team_fixtures(configs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per task and matching fixture, with opponent, kick-off and finished flag."""
    team_names = F.expr("home.name AS home_name"), F.expr("away.name AS away_name")
    listings = _explode_teams(_latest_fixtures(entries, *team_names, "status.utc_time"))
    return dimension_join(
        listings, explode_tasks(configs), _TEAM_JOIN_KEY, spread_by=["match_id"]
    ).select(
        "config_file",
        "season",
        "match_id",
        "team_id",
        "side",
        from_text("if(side = 'home', away_id, home_id)", "bigint").alias("opponent_id"),
        opponent_side_column("name").alias("opponent_name"),
        from_text("utc_time", "timestamp").alias("kickoff"),
        "finished",
    )


def get_required_documents(configs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per team folder, season and finished fixture required by any task, with its `object_key`."""
    folders = (
        explode_tasks(configs)
        .filter("team_name IS NOT NULL")
        .select("team_name", *_TEAM_JOIN_KEY)
        .distinct()
    )
    listings = _explode_teams(_latest_fixtures(entries).filter("finished"))
    return (
        dimension_join(listings, folders, _TEAM_JOIN_KEY, spread_by=["match_id"])
        .select("team_name", "season", "match_id")
        .distinct()
        .withColumn("object_key", paths.landing_key("team_name", "season", "match_id"))
    )


def extraction_run_report(
    configs: DataFrame, entries: DataFrame, landings: DataFrame
) -> DataFrame:
    """Count each task's listed fixtures, finished fixtures, and finished fixtures with and without a document."""
    landed_ids = (
        read_valid_records(landings)
        .select("match_id")
        .distinct()
        .withColumn("has_document", F.lit(True))
    )
    team_counts = (
        _explode_teams(_latest_fixtures(entries).join(landed_ids, "match_id", "left"))
        .groupBy(*_TEAM_JOIN_KEY)
        .agg(
            F.count("*").alias("fixtures"),
            F.count_if("finished").alias("completed"),
            F.count_if(F.col("finished") & F.col("has_document")).alias("available"),
        )
    )
    count_columns = ["fixtures", "completed", "available"]
    return (
        explode_tasks(configs)
        .join(team_counts, _TEAM_JOIN_KEY, "left")
        .fillna(0, count_columns)
        .selectExpr(
            "config_file",
            "season",
            "team_name",
            *count_columns,
            "completed - available AS missing",
        )
    )


def refetch_backlog(
    configs: DataFrame, entries: DataFrame, landings: DataFrame
) -> DataFrame:
    """Return the tasks' finished fixtures whose document is missing, incomplete or differs from the listed score."""
    listings = _explode_teams(
        _latest_fixtures(entries, F.expr("status.score_str AS listed_score")).filter(
            "finished"
        )
    )
    tracked_teams = explode_tasks(configs).select(*_TEAM_JOIN_KEY).distinct()
    required = (
        dimension_join(
            listings, tracked_teams, _TEAM_JOIN_KEY, spread_by=["match_id"], how="semi"
        )
        .select("match_id", "league_id", "season", "listed_score")
        .dropDuplicates(["match_id"])
    )
    listed_home, listed_away = split_score(F.col("listed_score"))
    reason = (
        F.when(F.isnull("landing_id"), "no_document")
        .when(F.col("match_status") != "finished", "not_finished")
        .when(F.isnull("home_score") | F.isnull("away_score"), "no_score")
        .when(
            (listed_home != F.col("home_score")) | (listed_away != F.col("away_score")),
            "score_differs",
        )
    )
    return (
        required.join(
            read_latest_matches(landings, "match_status", "home_score", "away_score"),
            "match_id",
            "left",
        )
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .selectExpr(
            "match_id",
            "league_id",
            "season",
            "reason",
            "listed_score",
            "loaded_at AS document_loaded_at",
        )
    )
