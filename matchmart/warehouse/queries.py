"""Warehouse jobs. Each takes a Spark session and the feed's data directory.

Jobs that write tables do so under `root`, which defaults to a new directory in the session's shared directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchmart.documents.sections import FULL_MATCH_PERIOD
from matchmart.session import resolve_output_root
from matchmart.sources import feed
from matchmart.sources.feed import documents, landings
from matchmart.sources.tables import store
from matchmart.warehouse import (
    details,
    history,
    marts,
    raw,
    reports,
    seeds,
    staging,
    team_files,
)
from matchmart.warehouse.model import Model


def _build_view(model: Model, spark: SparkSession, data_dir: str) -> DataFrame:
    return model.publish(model.from_landings(documents(spark, data_dir)))


def _build_mart(
    model: Model, spark: SparkSession, data_dir: str, root: str | None
) -> DataFrame:
    mart_df = model.from_landings(documents(spark, data_dir))
    return model.store(
        mart_df, f"{resolve_output_root(spark, root)}/marts/{model.name}"
    ).drop(*model.stamps)


def load_raw_matches(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write every raw document with its general fields as typed columns, quarantining unreadable documents."""
    outputs = raw.load_raw_matches(
        landings(spark, data_dir), f"{resolve_output_root(spark, root)}/raw/matches"
    )
    return outputs.accepted.drop("has_general", "body")


def current_documents(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the latest valid raw document for each match and return per-match landing counts."""
    landings_df = feed.read_landings_with_origin(spark, data_dir)
    return raw.store_current_documents(
        landings_df, f"{resolve_output_root(spark, root)}/raw/current"
    )


def typed_document_read(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the documents with their declared nested schema and summarise each from the typed table."""
    outputs = raw.store_typed_documents(
        landings(spark, data_dir), f"{resolve_output_root(spark, root)}/raw/typed"
    )
    return raw.summarise_typed_documents(outputs.accepted)


def dim_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the team dimension as a view: a home and an away row per match, with the stadium on the home row."""
    return _build_view(staging.DIM_TEAMS, spark, data_dir)


def dim_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the league dimension as a view: one row per distinct combination of league id and attributes."""
    return _build_view(staging.DIM_LEAGUES, spark, data_dir)


def dim_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the player dimension as a view: both sides' starters, substitutes and unavailable players."""
    return _build_view(staging.DIM_PLAYERS, spark, data_dir)


def fact_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the match facts as a view: time, teams, score, formations, status and starting lineups."""
    return _build_view(staging.FACT_MATCHES, spark, data_dir)


def fact_stats(
    spark: SparkSession, data_dir: str, period: str = FULL_MATCH_PERIOD
) -> DataFrame:
    """Publish one period's statistics as a view: one row per statistic, with raw home and away values."""
    return _build_view(staging.build_fact_stats_model(period), spark, data_dir)


def latest_league_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per league id with the attributes from its latest match, to avoid join fan-out."""
    return staging.latest_league_names(documents(spark, data_dir))


def mart_match_details(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the match mart: every match with league, team names, score, result, formations and stadium."""
    return _build_mart(marts.MATCH_DETAILS, spark, data_dir, root)


def mart_player_performance(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the player mart: every lineup entry with its match, rating category and team result."""
    return _build_mart(marts.PLAYER_PERFORMANCE, spark, data_dir, root)


def mart_team_statistics(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the statistics mart: each statistic's numeric home and away values, leading side and match winner."""
    return _build_mart(marts.TEAM_STATISTICS, spark, data_dir, root)


def report_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all matches with a formatted matchup, score and result, latest first."""
    return reports.match_results(
        marts.MATCH_DETAILS.from_landings(documents(spark, data_dir))
    )


def report_player_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate match count and mean rating by team, player and rating category, highest rating first."""
    return reports.player_ratings_from_landings(documents(spark, data_dir))


def report_team_stat_comparison(
    spark: SparkSession, data_dir: str, stats: Sequence[str] = reports.HEADLINE_STATS
) -> DataFrame:
    """Compare both teams of every match on the selected statistics, latest match first."""
    return reports.team_stat_comparison(
        marts.TEAM_STATISTICS.from_landings(documents(spark, data_dir)), stats
    )


def fact_match_info(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each match's referee, stadium country, goal descriptions, half markers and awarded flag."""
    return store(
        details.fact_match_info(documents(spark, data_dir)),
        f"{resolve_output_root(spark, root)}/facts/match_info",
    )


def fact_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the shot maps into one typed row per shot."""
    return details.FACT_SHOTS.from_landings(documents(spark, data_dir))


def fact_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the per-player statistics into one row per match, player and statistic."""
    return details.fact_player_stats(documents(spark, data_dir))


def fact_match_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the event lists into a typed timeline of goals, cards, substitutions and other events."""
    return details.fact_match_events(documents(spark, data_dir))


def goal_and_red_card_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the header's goals and red cards, which are keyed by player name, into one row per event."""
    return details.goal_and_red_card_events(documents(spark, data_dir))


def team_form_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the recent results that the feed lists for both teams of a match."""
    return details.team_form_entries(documents(spark, data_dir))


def head_to_head_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each match's head-to-head history, parsing the scores as numbers."""
    return details.head_to_head_entries(documents(spark, data_dir))


def round_matches_discovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the other matches referenced in documents, recovering results that were never ingested."""
    return details.round_matches_discovered(documents(spark, data_dir))


def team_stats_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each side's statistics for every period as numbers, including counts with a percentage."""
    return details.team_stats_by_period(documents(spark, data_dir))


def player_club_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each player's club spells and their date ranges from lineup entries."""
    return history.player_club_spells(documents(spark, data_dir))


def fixture_snapshot_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update the stored fixture history, adding a version whenever kick-off, status or score changes."""
    fixture_history = history.FixtureHistory(
        spark, f"{resolve_output_root(spark, root)}/snapshots/fixtures"
    )
    fixture_history.apply(feed.fixture_entries(spark, data_dir))
    return fixture_history.read()


def team_file_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each valid team metadata file and extract the id from its file name."""
    return team_files.count_file_records(feed.team_files(spark, data_dir))


def team_metadata_records(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse team metadata files into typed rows. Invalid values become null, or fail the job if `strict`."""
    return team_files.parse_metadata_records(
        feed.team_files(spark, data_dir), strict=strict
    )


def load_country_reference(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the country seed CSV into a typed table, quarantining malformed lines."""
    path = f"{resolve_output_root(spark, root)}/seeds/countries"
    return seeds.load_seed(
        feed.country_lines(spark, data_dir), seeds.COUNTRY_COLUMNS, path
    ).accepted
