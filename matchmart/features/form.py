"""Pre-match form, rest and opponent features. Only earlier matches are used, to avoid data leakage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.documents import sections
from matchmart.features.games import (
    FORM_GAMES,
    GAME_ORDER,
    games,
    opponent_value,
    played,
    played_matches,
    read_result_records,
    team_timeline,
)
from matchmart.functions.outcomes import DRAW_POINTS, SIDES, WIN_POINTS, own_side_column
from matchmart.functions.sql import literal_sql
from matchmart.functions.times import utc_epoch_day
from matchmart.operators.timeline import Timeline

WORKLOAD_DAYS = 14
ROLLING_STATS = ("possession", "total_shots", "shots_on_target", "passes")


def avg_aggregates(*columns: str) -> dict[str, Column]:
    """Return an average expression for each column, keyed by `avg_<column>`."""
    return {f"avg_{name}": F.avg(name) for name in columns}


def rolling_team_form(landings: DataFrame, size: int = FORM_GAMES) -> DataFrame:
    """Compute each team's rolling mean goals and points over its previous `size` games."""
    measures = ("goals_for", "goals_against", "points")
    timeline = team_timeline(games(played_matches(landings)), "side", *measures)
    form = timeline.trailing(
        size, {"prior_games": F.count("*"), **avg_aggregates(*measures)}
    )
    return form.rows.selectExpr(
        "match_id",
        "team_id",
        "side",
        "kickoff",
        "int(prior_games) AS prior_games",
        *avg_aggregates(*measures),
    )


def rest_days(landings: DataFrame, lookback_days: int = WORKLOAD_DAYS) -> DataFrame:
    """For each game, compute both teams' UTC calendar days since their last game and the team's recent game count.

    Each game emits a +1 event on its team's timeline and a -1 event at the start of the day it leaves the lookback
    window, so the count is a running total regardless of how many games fall within `lookback_days`.
    """
    deltas = F.expr(
        f"stack(2, day, 1, day + {lookback_days + 1}, -1) AS (step_day, step)"
    )
    team_games = games(played_matches(landings)).withColumn(
        "day", utc_epoch_day("kickoff")
    )
    events = team_games.select("team_id", "opponent_id", *GAME_ORDER, deltas)
    games_with_rest = (
        Timeline.of(events, ["team_id"], ["step_day", "step", *GAME_ORDER])
        .totals(load=F.col("step"))
        .transform(lambda df: df.filter("step = 1"))
        .previous(previous_match_id=F.col("match_id"), previous_day=F.col("step_day"))
        .rows.withColumn("rest_days", F.col("step_day") - F.col("previous_day"))
    )
    return games_with_rest.select(
        "match_id",
        "team_id",
        "opponent_id",
        "kickoff",
        "previous_match_id",
        "rest_days",
        opponent_value("rest_days").alias("opponent_rest_days"),
        F.col("load").cast("int").alias(f"games_last_{lookback_days}_days"),
    )


def opponent_strength(landings: DataFrame, size: int = FORM_GAMES) -> DataFrame:
    """Compute opponent form and strength of schedule (previous opponents' mean pre-match form) for each game."""
    goal_diff = F.expr("goals_for - goals_against AS goal_diff")
    form_aggregates = {"games": F.count("*"), **avg_aggregates("points", "goal_diff")}
    return (
        team_timeline(
            games(played_matches(landings)), "opponent_id", "points", goal_diff
        )
        .trailing(size, form_aggregates)
        .across_keys(
            **{f"opponent_{name}": opponent_value(name) for name in form_aggregates}
        )
        .trailing(size, {"schedule_strength": F.avg("opponent_avg_points")})
        .rows.selectExpr(
            "match_id",
            "team_id",
            "opponent_id",
            "int(opponent_games) AS opponent_games",
            "opponent_avg_points",
            "opponent_avg_goal_diff",
            "schedule_strength",
        )
    )


def rolling_team_stats(
    landings: DataFrame, stats: Sequence[str] = ROLLING_STATS, size: int = FORM_GAMES
) -> DataFrame:
    """Return each statistic's value per game and its rolling mean over the team's previous `size` games."""

    def get_first_stat_value(key: str, side: str) -> Column:
        position = f"array_position(stat_items.stat_key, {literal_sql(key)})"
        return F.expr(f"get(stat_items, int({position}) - 1).{side}_number")

    records = read_result_records(
        landings, sections.STAT_ITEMS.only("stat_key", "home_number", "away_number")
    )
    stat_columns = {
        f"{side}_{key}": get_first_stat_value(key, side)
        for side in SIDES
        for key in stats
    }
    matches = played(records.withColumns(stat_columns).drop("stat_items"))
    timeline = team_timeline(
        games(matches), *(own_side_column(key).alias(key) for key in stats)
    )
    return timeline.trailing(size, avg_aggregates(*stats)).rows.select(
        "match_id", "team_id", *stats, *avg_aggregates(*stats)
    )


def home_away_splits(landings: DataFrame) -> DataFrame:
    """Compute home and away win/draw/loss counts and averages per team and season."""

    def build_side_aggregates(side: str) -> list[Column]:
        aggregates = {
            "games": "count(*)",
            "wins": f"count_if(points = {WIN_POINTS})",
            "draws": f"count_if(points = {DRAW_POINTS})",
            "losses": "count_if(points = 0)",
            "avg_goals_for": "avg(goals_for)",
            "avg_goals_against": "avg(goals_against)",
            "avg_points": "avg(points)",
        }
        return [
            F.expr(f"{sql} FILTER (WHERE side = '{side}') AS {side}_{name}")
            for name, sql in aggregates.items()
        ]

    by_team_season = games(played_matches(landings, "season")).groupBy(
        "team_id", "season"
    )
    return by_team_season.agg(
        *(column for side in SIDES for column in build_side_aggregates(side))
    )


def head_to_head_features(landings: DataFrame) -> DataFrame:
    """Compute the head-to-head record before each match, relative to its home and away teams."""
    # Key each pair by (lower team id, higher team id) so totals accumulate regardless of which team was at home.
    meetings = played_matches(landings).selectExpr(
        *GAME_ORDER,
        "home_team_id < away_team_id AS low_at_home",
        "least(home_team_id, away_team_id) AS low_id",
        "greatest(home_team_id, away_team_id) AS high_id",
        "if(home_team_id < away_team_id, home_score, away_score) AS low_score",
        "if(home_team_id < away_team_id, away_score, home_score) AS high_score",
    )
    head_to_head = (
        Timeline.of(meetings, ["low_id", "high_id"], GAME_ORDER)
        .totals(
            meetings=F.lit(1),
            low_wins=F.expr("int(low_score > high_score)"),
            high_wins=F.expr("int(low_score < high_score)"),
            low_goals=F.col("low_score"),
            high_goals=F.col("high_score"),
        )
        .previous(last_meeting_id=F.col("match_id"))
    )
    return head_to_head.rows.selectExpr(
        "match_id",
        "if(low_at_home, low_id, high_id) AS home_team_id",
        "if(low_at_home, high_id, low_id) AS away_team_id",
        "meetings",
        "if(low_at_home, low_wins, high_wins) AS home_team_wins",
        "meetings - low_wins - high_wins AS draws",
        "if(low_at_home, high_wins, low_wins) AS away_team_wins",
        "if(low_at_home, low_goals, high_goals) AS home_team_goals",
        "if(low_at_home, high_goals, low_goals) AS away_team_goals",
        "last_meeting_id",
    )
