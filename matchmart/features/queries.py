"""Feature jobs. Each takes a SparkSession and the feed's data directory.

`games` is the rolling window size. Pre-match features never use data from that match or later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchmart.features import (
    adjusted_ratings,
    elo,
    exploration,
    feature_table,
    form,
    players,
    standings,
    xg,
)
from matchmart.features.games import FORM_GAMES
from matchmart.session import resolve_output_root
from matchmart.sources.feed import documents, fixture_entries
from matchmart.sources.tables import store


def rolling_team_form(
    spark: SparkSession, data_dir: str, games: int = FORM_GAMES
) -> DataFrame:
    """Compute each team's pre-match rolling averages of goals scored, goals conceded and points."""
    return form.rolling_team_form(documents(spark, data_dir), games)


def rolling_team_stats(
    spark: SparkSession, data_dir: str, games: int = FORM_GAMES
) -> DataFrame:
    """Return each team's possession, shots and passes per match, with their pre-match rolling averages."""
    return form.rolling_team_stats(documents(spark, data_dir), size=games)


def rest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pre-match rest days for each team and its opponent, plus the team's recent game count."""
    return form.rest_days(documents(spark, data_dir))


def opponent_strength(
    spark: SparkSession, data_dir: str, games: int = FORM_GAMES
) -> DataFrame:
    """Compute the pre-match form of each team's current and recent opponents."""
    return form.opponent_strength(documents(spark, data_dir), games)


def home_away_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's home and away results by season."""
    return form.home_away_splits(documents(spark, data_dir))


def head_to_head_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each match's head-to-head record from all previous meetings of its two teams."""
    return form.head_to_head_features(documents(spark, data_dir))


def match_xg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shot-level expected goals per team and match, alongside actual goals."""
    return xg.match_xg(documents(spark, data_dir))


def rolling_xg(
    spark: SparkSession, data_dir: str, games: int = FORM_GAMES
) -> DataFrame:
    """Compute each team's pre-match rolling average xG, skipping matches without shot data."""
    return xg.rolling_xg(documents(spark, data_dir), games)


def expected_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact outcome probabilities and expected points from each match's shots."""
    return xg.expected_points(documents(spark, data_dir))


def match_feature_table(
    spark: SparkSession, data_dir: str, root: str | None = None, games: int = FORM_GAMES
) -> DataFrame:
    """Write one row per played match with the result and both teams' form, xG, rest and opponent strength."""
    features = feature_table.match_feature_table(documents(spark, data_dir), games)
    return store(features, f"{resolve_output_root(spark, root)}/features/matches")


def upcoming_fixture_features(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2025-05-01",
    games: int = FORM_GAMES,
) -> DataFrame:
    """Return both teams' latest form, xG and rest features for each unplayed fixture on or after `as_of`."""
    entries = fixture_entries(spark, data_dir)
    return feature_table.upcoming_fixture_features(
        entries, documents(spark, data_dir), as_of, games
    )


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standings for each league and season."""
    return standings.league_standings(documents(spark, data_dir))


def table_position_before_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's points, rank and opponent's rank as of the start of each match day."""
    return standings.table_position_before_match(documents(spark, data_dir))


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's pre-match and post-match Elo ratings within each league."""
    return elo.elo_ratings(documents(spark, data_dir))


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute points-based team ratings per season, recursively adjusted for opponent strength."""
    return adjusted_ratings.opponent_adjusted_ratings(documents(spark, data_dir))


def lineup_strength(
    spark: SparkSession, data_dir: str, games: int = FORM_GAMES
) -> DataFrame:
    """Score each starting lineup from its players' previous ratings and count unavailable players."""
    return players.lineup_strength(documents(spark, data_dir), games)


def lineup_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each team's retained, added and dropped starters, and whether its formation changed."""
    return players.lineup_continuity(documents(spark, data_dir))


def player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's starts, substitute appearances, absences, minutes and rating by team and season."""
    return players.player_season_totals(documents(spark, data_dir))


def top_rated_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated regular players per league and season."""
    return players.top_rated_players(documents(spark, data_dir))


def stat_advantage_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate of the side that led each statistic, to guide feature selection."""
    return exploration.stat_advantage_outcomes(documents(spark, data_dir))


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of listed players per league and season, per season and overall."""
    return exploration.approx_distinct_players(documents(spark, data_dir))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rating quantiles per season and position, to validate the rating categories against the data."""
    return exploration.approx_rating_quantiles(documents(spark, data_dir))
