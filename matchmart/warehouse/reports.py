"""Reports over the marts, whether stored or built on the fly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.documents import sections
from matchmart.documents.records import read_latest_matches
from matchmart.functions.outcomes import performance_category
from matchmart.warehouse.marts import join_league_versions
from matchmart.warehouse.staging import LEAGUE_FIELDS

HEADLINE_STATS = ("Possession", "Shots", "Passes")


def match_results(match_mart: DataFrame) -> DataFrame:
    """Return every match as "Home vs Away" with its score and result, latest first."""
    return match_mart.selectExpr(
        "match_id",
        "match_datetime",
        "league_name",
        "home_team_name || ' vs ' || away_team_name AS matchup",
        "string(home_score) || '-' || string(away_score) AS score",
        "result",
    ).orderBy(F.desc_nulls_last("match_datetime"), "match_id")


def player_ratings(player_mart: DataFrame) -> DataFrame:
    """Aggregate match count and mean rating by team name, player name and rating category, highest rating first."""
    group_keys = ("team_name", "player_name", "performance_category")
    summary_df = player_mart.groupBy(*group_keys).agg(
        F.count("*").alias("matches_played"), F.avg("rating").alias("avg_rating")
    )
    return summary_df.orderBy(F.desc_nulls_last("avg_rating"), *group_keys)


def player_ratings_from_landings(landings: DataFrame) -> DataFrame:
    """Compute `player_ratings` without a stored mart, reading only the three required lineup columns."""
    lineup = sections.LINEUP.only("team_name", "player_name", "rating")
    lineup_df = lineup.rows(
        join_league_versions(read_latest_matches(landings, *LEAGUE_FIELDS, lineup))
    )
    return player_ratings(
        lineup_df.withColumn("performance_category", performance_category("rating"))
    )


def team_stat_comparison(
    statistics_mart: DataFrame, stats: Sequence[str] = HEADLINE_STATS
) -> DataFrame:
    """Return both teams' values for the statistics whose key or name is in `stats`, latest match first."""
    return (
        statistics_mart.filter(
            F.col("stat_key").isin(*stats) | F.col("stat_name").isin(*stats)
        )
        .select(
            "match_id",
            "match_date",
            "home_team",
            "away_team",
            "stat_name",
            "home_stat_value",
            "away_stat_value",
            "stat_advantage",
            "match_result",
        )
        .orderBy(F.desc_nulls_last("match_date"), "match_id")
    )
