"""Expected goals (xG) features, which measure shot quality independently of the score.

Shots are attributed by team id, excluding own goals. A match with no shots has null xG rather than zero.
Shots are aggregated within each document's array, so they are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.documents import sections
from matchmart.features.form import avg_aggregates
from matchmart.features.games import (
    FORM_GAMES,
    games,
    played,
    read_result_records,
    team_timeline,
)
from matchmart.functions.outcomes import (
    DRAW_POINTS,
    SIDES,
    WIN_POINTS,
    opponent_side_column,
    own_side_column,
    points,
)


def _shot_records(documents: DataFrame, *columns: str) -> DataFrame:
    return read_result_records(
        documents,
        sections.SHOTS.only("team_id", "is_own_goal", "expected_goals", *columns),
    )


def _side_shots_sql(side: str) -> str:
    return f"filter(shots, shot -> shot.team_id = {side}_team_id AND shot.is_own_goal IS NOT TRUE)"


def _with_shot_sums(records: DataFrame, shot_exprs: Mapping[str, str]) -> DataFrame:
    """Replace `shots` with `<side>_<name>` columns that sum each per-`shot` SQL expression over that side's shots."""
    sums = {
        f"{side}_{name}": F.expr(
            f"CASE WHEN size(shots) > 0 THEN "
            f"aggregate({_side_shots_sql(side)}, 0D, (total, shot) -> total + coalesce({expr}, 0)) END"
        )
        for side in SIDES
        for name, expr in shot_exprs.items()
    }
    return records.withColumns(sums).drop("shots")


def played_matches_with_xg(documents: DataFrame) -> DataFrame:
    """Return played matches with `home_xg` and `away_xg` columns."""
    return played(
        _with_shot_sums(_shot_records(documents), {"xg": "shot.expected_goals"})
    )


def games_with_xg(matches: DataFrame) -> DataFrame:
    """Return one row per team and match, deriving `xg_for` and `xg_against` from `home_xg` and `away_xg`."""
    return games(matches).withColumns(
        {"xg_for": own_side_column("xg"), "xg_against": opponent_side_column("xg")}
    )


def match_xg(documents: DataFrame) -> DataFrame:
    """Return shot counts, xG and actual goals per team and match."""
    shot_exprs = {
        "shots": "1",
        "on_target": "int(shot.is_on_target)",
        "xg": "shot.expected_goals",
        "non_penalty_xg": "if(shot.situation = 'Penalty', 0, shot.expected_goals)",
    }
    matches = played(
        _with_shot_sums(
            _shot_records(documents, "is_on_target", "situation"), shot_exprs
        )
    )
    return games_with_xg(matches).select(
        "match_id",
        "team_id",
        "side",
        "goals_for",
        "goals_against",
        own_side_column("shots").cast("int").alias("shots"),
        own_side_column("on_target").cast("int").alias("shots_on_target"),
        "xg_for",
        own_side_column("non_penalty_xg").alias("non_penalty_xg_for"),
        "xg_against",
    )


def rolling_xg(documents: DataFrame, size: int = FORM_GAMES) -> DataFrame:
    """Compute rolling averages over each team's previous `size` games with xG, with no lookback time limit."""
    measures = ("xg_for", "xg_against", "goals_for", "goals_against")
    aggregates = {
        "xg_games": F.count("*"),
        **avg_aggregates(*measures),
        "last_xg_kickoff": F.max("kickoff"),
    }
    timeline = team_timeline(
        games_with_xg(played_matches_with_xg(documents)), *measures
    )
    return timeline.trailing(
        size, aggregates, where=F.isnotnull("xg_for")
    ).rows.selectExpr(
        "match_id",
        "team_id",
        "int(coalesce(xg_games, 0)) AS xg_games",
        *avg_aggregates(*measures),
        "last_xg_kickoff",
    )


def _poisson_binomial_pmf(probabilities: Column) -> Column:
    """Compute the exact PMF of the number of successes in independent trials with the given probabilities."""
    zero = F.array(F.lit(0.0))

    def add_trial(pmf: Column, p: Column) -> Column:
        return F.zip_with(
            F.concat(pmf, zero),
            F.concat(zero, pmf),
            lambda pmf_k, pmf_k_minus_1: pmf_k * (1 - p) + pmf_k_minus_1 * p,
        )

    return F.aggregate(probabilities, F.array(F.lit(1.0)), add_trial)


def expected_points(documents: DataFrame) -> DataFrame:
    """Compute exact outcome probabilities and expected points for each match with shots.

    Each shot's xG is its scoring probability. Home goals plus away misses equal the away shot count only in a draw
    and exceed it only in a home win, so one distribution over all shots gives all three outcome probabilities.
    """

    def get_scoring_probabilities(side: str) -> Column:
        non_null_xg_sql = f"array_compact({_side_shots_sql(side)}.expected_goals)"
        return F.expr(
            f"sort_array(transform({non_null_xg_sql}, xg -> least(greatest(xg, 0D), 1D)))"
        )

    def sum_pmf_slice_sql(start: str, length: str) -> str:
        return f"aggregate(slice(counts, {start}, {length}), 0D, (total, chance) -> total + chance)"

    records = _shot_records(documents).withColumns(
        {
            "has_shots": F.size("shots") > 0,
            **{f"{side}_chances": get_scoring_probabilities(side) for side in SIDES},
        }
    )
    trial_probabilities = F.concat(
        "home_chances", F.transform("away_chances", lambda p: 1 - p)
    )
    outcome_probabilities = (
        played(records.drop("shots"))
        .filter("has_shots")
        .withColumns(
            {
                "counts": _poisson_binomial_pmf(trial_probabilities),
                "level": F.size("away_chances"),
            }
        )
        .selectExpr(
            "*",
            f"{sum_pmf_slice_sql('level + 2', 'size(counts)')} AS p_home",
            "counts[level] AS p_draw",
            f"{sum_pmf_slice_sql('1', 'level')} AS p_away",
        )
    )
    return outcome_probabilities.select(
        "match_id",
        "p_home",
        "p_draw",
        "p_away",
        *(
            F.expr(
                f"{WIN_POINTS} * p_{side} + {DRAW_POINTS} * p_draw AS {side}_expected_points"
            )
            for side in SIDES
        ),
        points("home_score", "away_score").alias("home_points"),
        points("away_score", "home_score").alias("away_points"),
    )
