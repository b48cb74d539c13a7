"""Team form feature tables for training (played matches) and inference (upcoming fixtures)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.extraction.fixtures import upcoming_fixtures
from matchmart.features.form import avg_aggregates
from matchmart.features.games import (
    FORM_GAMES,
    GAME_ORDER,
    opponent_value,
    team_timeline,
)
from matchmart.features.xg import games_with_xg, played_matches_with_xg
from matchmart.functions.outcomes import (
    SIDES,
    explode_sides,
    match_result,
    opponent_side_column,
    own_side_column,
)
from matchmart.functions.times import TimestampLike, utc_epoch_day
from matchmart.operators.timeline import Timeline

MEASURES = ("points", "goals_for", "goals_against", "xg_for", "xg_against")


def pivot_home_away(
    team_rows: DataFrame, match_columns: Sequence[str], team_columns: Sequence[str]
) -> DataFrame:
    """Pivot each match's two team rows into one, with each of `team_columns` as `home_<name>` and `away_<name>`."""
    return team_rows.groupBy(*match_columns).agg(
        *(
            F.expr(f"max({name}) FILTER (WHERE side = '{side}') AS {side}_{name}")
            for side in SIDES
            for name in team_columns
        )
    )


def match_feature_table(landings: DataFrame, size: int = FORM_GAMES) -> DataFrame:
    """Build one row per played match, with each team's form from previous games only and the result as `label`."""
    team_games = games_with_xg(played_matches_with_xg(landings))
    form = (
        team_timeline(team_games, "side", *MEASURES, match_result().alias("label"))
        .trailing(
            size,
            {
                "games": F.count("*"),
                **avg_aggregates(*MEASURES),
                "last_kickoff": F.max("kickoff"),
            },
        )
        .trailing(size, {"venue_points": F.avg("points")}, within=["side"])
        .across_keys(opposing_form=opponent_value("avg_points"))
        .trailing(size, {"opponent_points": F.avg("opposing_form")})
        .rows.withColumns(
            {
                "games": F.col("games").cast("int"),
                **{name: F.col(f"avg_{name}") for name in MEASURES},
                "rest_days": utc_epoch_day("kickoff") - utc_epoch_day("last_kickoff"),
            }
        )
    )
    feature_columns = (
        "games",
        *MEASURES,
        "opponent_points",
        "venue_points",
        "rest_days",
    )
    return pivot_home_away(
        form, ["match_id", "kickoff", "label"], ["team_id", *feature_columns]
    ).select(
        "match_id",
        "kickoff",
        "home_team_id",
        "away_team_id",
        *(f"{side}_{name}" for side in SIDES for name in feature_columns),
        "label",
    )


def upcoming_fixture_features(
    entries: DataFrame,
    landings: DataFrame,
    as_of: TimestampLike,
    size: int = FORM_GAMES,
) -> DataFrame:
    """Build one row per upcoming fixture and team, with the team's form over its last `size` games before kick-off.

    Fixtures are unioned with played games and a trailing window collects the preceding games, which avoids
    joining each fixture to a team's full history.
    """

    def build_avg_sql(name: str) -> str:
        non_null = f"array_compact(frame.{name})"
        return f"try_divide(aggregate({non_null}, 0D, (total, value) -> total + value), size({non_null})) AS avg_{name}"

    history = games_with_xg(played_matches_with_xg(landings)).select(
        "team_id",
        *GAME_ORDER,
        F.lit(True).alias("is_game"),
        F.struct(*GAME_ORDER, *MEASURES).alias("game"),
    )
    fixtures = (
        upcoming_fixtures(entries, as_of)
        .withColumn("side", explode_sides())
        .select(
            own_side_column("team_id").alias("team_id"),
            *GAME_ORDER,
            F.lit(False).alias("is_game"),
            "side",
            opponent_side_column("team_id").alias("opponent_id"),
        )
    )
    combined = history.unionByName(fixtures, allowMissingColumns=True)
    # Collect one extra game in case the fixture itself is in the history with an earlier kick-off and is filtered out.
    prior_games_desc = (
        "reverse(filter(coalesce(recent, array()), game -> game.match_id != match_id))"
    )
    return (
        Timeline.of(combined, ["team_id"], ["kickoff", "is_game", "match_id"])
        .trailing(size + 1, {"recent": F.collect_list("game")}, where=F.col("is_game"))
        .rows.filter("NOT is_game")
        .withColumn("frame", F.expr(f"slice({prior_games_desc}, 1, {size})"))
        .withColumn(
            "rest_days",
            utc_epoch_day("kickoff") - utc_epoch_day(F.expr("get(frame, 0).kickoff")),
        )
        .selectExpr(
            "match_id",
            "side",
            "team_id",
            "opponent_id",
            "kickoff",
            "size(frame) AS prior_games",
            *map(build_avg_sql, MEASURES),
            "rest_days",
        )
    )
