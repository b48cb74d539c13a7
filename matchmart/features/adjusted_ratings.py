"""Team ratings per season, adjusted for opponent strength.

Solves the linear system `strength = (avg_points + mean opponent strength) / 2` for all teams. Games are first
aggregated by team and opponent. The solver then iterates over that table with one shuffle per step, so a season
does not have to fit in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.features.games import games, played_matches
from matchmart.operators.skew import SALT_COLUMN, HotKeys
from matchmart.session import materialize

TOLERANCE = 1e-10

_TEAM_KEY = ["season", "team_id"]
_OPPONENT_KEY = ["season", "opponent_id"]

# Every game counts for both teams, so the system's eigenvalues are real and lie in [1/2, 3/2]. Chebyshev step sizes
# for that interval converge in half as many steps as plain fixed-point iteration.
_STEPS_PER_CYCLE = 10
_STEP_SIZES = [
    1 / (1 + math.cos(math.pi * (step + 0.5) / _STEPS_PER_CYCLE) / 2)
    for step in range(_STEPS_PER_CYCLE)
]
# Each cycle reduces the error about 250,000-fold, so this reaches the limit of double precision at any input size.
_MAX_CYCLES = 6


def _aggregate_pairings(landings: DataFrame) -> DataFrame:
    """Sum games and points per season, team and opponent, adding a zero-game self-pairing for each team.

    The self-pairing lets a single join look up both a team's own strength and its opponents'.
    """
    return (
        games(played_matches(landings, "season").dropna(subset=["season"]))
        .selectExpr(
            *_TEAM_KEY,
            "stack(2, opponent_id, 1, points, team_id, 0, 0) AS (opponent_id, games, points)",
        )
        .groupBy(*_TEAM_KEY, "opponent_id")
        .agg(F.sum("games").alias("games"), F.sum("points").alias("points"))
    )


def _make_opponent_aggregator(pairings: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function mapping team strengths to each team's game count, mean points and mean opponent strength."""
    hot_keys = HotKeys.find(pairings, _OPPONENT_KEY)
    if hot_keys:
        pairings = hot_keys.scatter(pairings, by=["team_id"])

    def aggregate_opponents(strengths: DataFrame) -> DataFrame:
        opponents = strengths.selectExpr("season", "team_id AS opponent_id", "strength")
        # The strengths are already partitioned by the join key, and every step reuses the pairings' shuffle output.
        lookup, join_key = (
            (hot_keys.replicate(opponents), [*_OPPONENT_KEY, SALT_COLUMN])
            if hot_keys
            else (opponents, _OPPONENT_KEY)
        )
        joined = pairings.join(lookup.hint("shuffle_hash"), join_key)
        return joined.groupBy(*_TEAM_KEY).agg(
            F.expr("sum(games) AS games"),
            F.expr("sum(points) / sum(games) AS avg_points"),
            F.expr("sum(games * strength) / sum(games) AS opponent_strength"),
            F.expr("max(strength) FILTER (WHERE opponent_id = team_id) AS strength"),
        )

    return aggregate_opponents


def opponent_adjusted_ratings(landings: DataFrame) -> DataFrame:
    """Compute team and opponent strength per season and team, to within `TOLERANCE` of the exact solution."""
    pairings = materialize(_aggregate_pairings(landings))
    aggregate_opponents = _make_opponent_aggregator(pairings)
    residual = "((avg_points + opponent_strength) / 2 - strength)"

    teams = aggregate_opponents(
        pairings.groupBy(*_TEAM_KEY).agg(F.expr("sum(points) / sum(games) AS strength"))
    )
    for _ in range(_MAX_CYCLES):
        for step_size in _STEP_SIZES:
            teams = aggregate_opponents(
                teams.selectExpr(
                    *_TEAM_KEY, f"strength + {step_size}D * {residual} AS strength"
                )
            )
        teams = materialize(teams)
        # The error in each strength is bounded by twice the maximum absolute residual.
        if (
            teams.selectExpr(f"coalesce(2 * max(abs({residual})), 0)").first()[0]
            <= TOLERANCE
        ):
            return teams
    raise ArithmeticError(f"The ratings can't be computed to within {TOLERANCE}")
