"""League standings at the end of a season and at the start of each match day.

A team's rank is 1 plus the number of teams with a better record (points, goal difference, goals scored). Ranking
sorts distinct records with their team counts instead of teams, so the sort stays small even in very large leagues.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.features.games import games, opponent_value, played_matches
from matchmart.functions.outcomes import DRAW_POINTS, WIN_POINTS, own_side_column
from matchmart.functions.times import utc_epoch_day
from matchmart.operators.skew import dimension_join, hot_key_join
from matchmart.session import materialize

STANDINGS_KEY = ("parent_league_id", "season")
# Ranking criteria in priority order; higher is better.
RANKING_COLUMNS = ("points", "goal_diff", "goals_for")


def _league_games(documents: DataFrame, *fields: str) -> DataFrame:
    league_matches = played_matches(documents, *STANDINGS_KEY, *fields).dropna(
        subset=STANDINGS_KEY
    )
    return games(league_matches).withColumn(
        "goal_diff", F.col("goals_for") - F.col("goals_against")
    )


def _rank_records(
    record_counts: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Rank records within each partition, replacing the `teams` count with `table_rank`."""
    higher_ranked_window = (
        Window.partitionBy(*partition_columns)
        .orderBy(*map(F.desc, RANKING_COLUMNS))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = F.coalesce(F.sum("teams").over(higher_ranked_window), F.lit(0)) + 1
    return record_counts.select(
        *partition_columns, *RANKING_COLUMNS, rank.cast("int").alias("table_rank")
    )


def league_standings(documents: DataFrame) -> DataFrame:
    """Compute the standings for each league and season. Teams tied on all ranking columns share a rank."""
    totals = materialize(
        _league_games(documents, "home_team_name", "away_team_name")
        .groupBy(*STANDINGS_KEY, "team_id")
        .agg(
            F.max(own_side_column("team_name")).alias("team_name"),
            F.count("*").alias("played"),
            F.count_if(F.col("points") == WIN_POINTS).alias("wins"),
            F.count_if(F.col("points") == DRAW_POINTS).alias("draws"),
            F.count_if(F.col("points") == 0).alias("losses"),
            *(
                F.sum(name).alias(name)
                for name in ("goals_for", "goals_against", "goal_diff", "points")
            ),
        )
    )
    ranks = _rank_records(
        totals.groupBy(*STANDINGS_KEY, *RANKING_COLUMNS).agg(
            F.count("*").alias("teams")
        ),
        STANDINGS_KEY,
    )
    return hot_key_join(
        totals, ranks, [*STANDINGS_KEY, *RANKING_COLUMNS], ["team_id"]
    ).select(*totals.columns, "table_rank")


def _match_days(team_games: DataFrame) -> DataFrame:
    """Return the match dates per league and season, with a 1-based index (`day_no`) and total count (`days`)."""
    season_window = Window.partitionBy(*STANDINGS_KEY)
    return (
        team_games.select(*STANDINGS_KEY, "day")
        .distinct()
        .withColumns(
            {
                "day_no": F.row_number().over(season_window.orderBy("day")),
                "days": F.count("*").over(season_window),
            }
        )
    )


def _daily_team_totals(team_games: DataFrame) -> DataFrame:
    """Compute each team's running totals at the start and end (`<total>_after`) of each day it played."""
    total_columns = ("played", *RANKING_COLUMNS)
    daily_totals = team_games.groupBy(*STANDINGS_KEY, "team_id", "day").agg(
        F.count("*").alias("played"),
        *(F.sum(name).alias(name) for name in RANKING_COLUMNS),
    )
    cumulative_window = (
        Window.partitionBy(*STANDINGS_KEY, "team_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        dimension_join(
            daily_totals,
            materialize(_match_days(team_games)),
            [*STANDINGS_KEY, "day"],
            spread_by=["team_id"],
        )
        .withColumns(
            {
                f"{name}_after": F.sum(name).over(cumulative_window)
                for name in total_columns
            }
        )
        .withColumns(
            {name: F.col(f"{name}_after") - F.col(name) for name in total_columns}
        )
    )


def _start_of_day_record_counts(team_days: DataFrame) -> DataFrame:
    """Count the `teams` with each record at the start of each `day_no`, per league and season.

    A day's games emit +1 for a team's new record and -1 for its previous one, if any. These deltas are aggregated
    per record before the counts are exploded over the days on which they apply.
    """
    after_sql = ", ".join(f"{name}_after" for name in RANKING_COLUMNS)
    before_sql = ", ".join(RANKING_COLUMNS)
    deltas = (
        team_days.selectExpr(
            *STANDINGS_KEY,
            "day_no",
            "days",
            f"stack(2, {after_sql}, 1, {before_sql}, -int(played > 0)) AS ({before_sql}, teams)",
        )
        .groupBy(*STANDINGS_KEY, *RANKING_COLUMNS, "day_no", "days")
        .agg(F.sum("teams").alias("teams"))
    )
    record_window = Window.partitionBy(*STANDINGS_KEY, *RANKING_COLUMNS).orderBy(
        "day_no"
    )
    intervals = deltas.withColumns(
        {
            "teams": F.sum("teams").over(record_window),
            "until": F.coalesce(
                F.lead("day_no").over(record_window), F.col("days").cast("int")
            ),
        }
    )
    active_intervals = intervals.filter("teams > 0 AND until > day_no")
    return active_intervals.selectExpr(
        *STANDINGS_KEY,
        *RANKING_COLUMNS,
        "teams",
        "explode(sequence(day_no + 1, until)) AS day_no",
    )


def table_position_before_match(documents: DataFrame) -> DataFrame:
    """Return the team's totals and both teams' ranks per game, using only results from earlier UTC dates."""
    team_games = materialize(
        _league_games(documents).select(
            *STANDINGS_KEY,
            "match_id",
            "team_id",
            utc_epoch_day("kickoff").alias("day"),
            *RANKING_COLUMNS,
        )
    )
    team_days = materialize(_daily_team_totals(team_games))
    day_key = [*STANDINGS_KEY, "day_no"]
    prior_days_window = (
        Window.partitionBy(*STANDINGS_KEY)
        .orderBy("day_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    team_counts = (
        team_days.groupBy(*day_key)
        .agg(F.count_if(F.col("played") == 0).alias("newcomers"))
        .select(
            *day_key,
            F.coalesce(F.sum("newcomers").over(prior_days_window), F.lit(0)).alias(
                "teams_in_table"
            ),
        )
    )
    ranks = _rank_records(_start_of_day_record_counts(team_days), day_key)
    with_team_counts = dimension_join(
        team_days, materialize(team_counts), day_key, spread_by=["team_id"]
    )
    ranked = hot_key_join(
        with_team_counts,
        ranks,
        [*day_key, *RANKING_COLUMNS],
        spread_by=["team_id"],
        how="left",
    )
    positions = ranked.withColumn(
        "table_rank", F.when(F.col("played") > 0, F.col("table_rank"))
    )
    return hot_key_join(
        team_games.drop(*RANKING_COLUMNS),
        positions,
        [*STANDINGS_KEY, "team_id", "day"],
        ["match_id"],
    ).select(
        "match_id",
        "team_id",
        "played",
        "points",
        "goal_diff",
        "table_rank",
        opponent_value("table_rank").alias("opponent_rank"),
        F.col("teams_in_table").cast("int"),
    )
