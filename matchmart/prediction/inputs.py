"""Features for the outcome model: home-minus-away differences in pre-match form.

Played matches and upcoming fixtures go through the same function to prevent training-serving skew.
To avoid leakage, nothing here is fitted to the data, and no feature uses in-match data or later matches.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.features.games import GAME_ORDER, opponent_value, team_timeline
from matchmart.features.xg import games_with_xg
from matchmart.functions.outcomes import match_result
from matchmart.functions.times import utc_epoch_day
from matchmart.warehouse.staging import TEAM_IDS

# Rolling window sizes, in games. Tuning showed no benefit from a shorter window.
DEFAULT_WINDOWS = (30,)

# A team's typical per-game value, for both points and goals.
PRIOR_MEAN = 1.35
# Prior weight, in games. Shrinks each mean towards the prior when history is short or missing.
PRIOR_GAMES = 3

_MAX_POINTS = 3
_RESULT_MEASURES = ("points", "goals_for", "goals_against")
_XG_MEASURES = ("xg_for", "xg_against")
_MATCH_COLUMNS = (*GAME_ORDER, *TEAM_IDS, "actual")


class FeatureCaps(NamedTuple):
    """Upper bounds for clipping goals, expected goals and rest days, above which values add no signal.

    Clipping stops a single outlier from dominating a team's rolling window, without dropping the match.
    """

    goals: int = 6
    rest_days: int = 10


DEFAULT_FEATURE_CAPS = FeatureCaps()


def get_feature_names(
    windows: Sequence[int] = DEFAULT_WINDOWS, with_xg: bool = True
) -> list[str]:
    """Return the `build_features` feature columns for `windows`. Without xG, they use only results and dates."""
    measures = (
        *_RESULT_MEASURES,
        *(_XG_MEASURES if with_xg else ()),
        "venue_points",
        "opponent_points",
    )
    return [
        *(f"{measure}_{size}" for size in windows for measure in measures),
        "rest_days",
    ]


def get_required_windows(feature_names: Sequence[str]) -> list[int]:
    """Return the window sizes that `build_features` needs to produce the given features."""
    return sorted(
        {
            int(suffix)
            for name in feature_names
            if (suffix := name.rpartition("_")[2]).isdigit()
        }
    )


def _clip_and_centre(measure: str, upper_bound: int) -> Column:
    return F.expr(
        f"CASE WHEN {measure} IS NOT NULL THEN least(greatest({measure}, 0), {upper_bound}) - {PRIOR_MEAN}D END"
    )


def _sums(size: int, **measures: str) -> dict[str, Column]:
    """Build the sum and count aggregates that `_smoothed_mean_sql` needs for each `<name>_<size>` feature."""
    agg_funcs = {"sum": F.sum, "count": F.count}
    return {
        f"{name}_{size}_{agg_name}": agg_funcs[agg_name](column)
        for name, column in measures.items()
        for agg_name in agg_funcs
    }


def _smoothed_mean_sql(feature: str) -> str:
    return f"coalesce({feature}_sum / ({feature}_count + {PRIOR_GAMES}), 0)"


def build_features(
    matches: DataFrame,
    fixtures: DataFrame | None = None,
    windows: Sequence[int] = DEFAULT_WINDOWS,
    ceilings: FeatureCaps = DEFAULT_FEATURE_CAPS,
) -> DataFrame:
    """Build one feature row per played match and per fixture. `matches` must include the xG columns.

    Fixtures must kick off after all of the matches. They have a null `actual` and are excluded from team history.
    """
    all_matches = (
        matches
        if fixtures is None
        else matches.unionByName(fixtures, allowMissingColumns=True)
    )
    is_played = None if fixtures is None else F.isnotnull("actual")
    measures = {name: name for name in (*_RESULT_MEASURES, *_XG_MEASURES)}
    timeline = team_timeline(
        games_with_xg(all_matches),
        *TEAM_IDS,
        "side",
        match_result().alias("actual"),
        *(
            _clip_and_centre(
                name, _MAX_POINTS if name == "points" else ceilings.goals
            ).alias(name)
            for name in measures
        ),
    ).previous(last_kickoff=F.expr("nvl2(actual, kickoff, NULL)"))
    for size in windows:
        timeline = timeline.trailing(size, _sums(size, **measures), is_played)
    for size in windows:
        timeline = timeline.trailing(
            size, _sums(size, venue_points="points"), is_played, within=["side"]
        )
    opponent_form = {
        f"opposing_{size}": opponent_value(
            F.expr(_smoothed_mean_sql(f"points_{size}")), GAME_ORDER
        )
        for size in windows
    }
    timeline = timeline.across_keys(**opponent_form)
    for size in windows:
        timeline = timeline.trailing(
            size, _sums(size, opponent_points=f"opposing_{size}"), is_played
        )

    team_games = timeline.rows.withColumn(
        "days_off", utc_epoch_day("kickoff") - utc_epoch_day("last_kickoff")
    )
    feature_exprs = {
        name: _smoothed_mean_sql(name) for name in get_feature_names(windows)
    }
    feature_exprs["rest_days"] = f"double(least(days_off, {ceilings.rest_days}))"
    home_away_diffs = (
        F.expr(f"sum(if(side = 'home', 1, -1) * {sql}) AS {name}")
        for name, sql in feature_exprs.items()
    )
    return team_games.groupBy(*_MATCH_COLUMNS).agg(*home_away_diffs)
