"""Elo ratings, computed per parent league and carried across seasons.

Each match depends on earlier results, so matches within a league are processed sequentially while leagues run in
parallel. Matches are rated in bounded batches so that no task has to hold an entire league. Between batches, the
ratings of leagues with remaining matches are materialized, which also provides a checkpoint for recovering from
executor loss.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.features.games import GAME_ORDER, played_matches
from matchmart.functions.outcomes import SIDES, explode_sides, compare, own_side_column
from matchmart.operators.latest import get_latest_per_key
from matchmart.operators.skew import hot_key_join
from matchmart.operators.timeline import Timeline
from matchmart.session import materialize, materialize_as_parquet, scratch_folder

STARTING_RATING = 1500.0
K_FACTOR = 20.0
RATING_SCALE = 400.0
MATCHES_PER_BATCH = 1_000_000

_LEAGUE_KEY = "parent_league_id"
_MATCH_COLUMNS = ("match_id", _LEAGUE_KEY, "home_team_id", "away_team_id")
_RATING_COLUMNS = (
    "home_rating",
    "away_rating",
    "home_expectation",
    "home_rating_after",
    "away_rating_after",
)


def _rate_batch(stretch: DataFrame) -> DataFrame:
    """Rate each league's matches in order, starting from the pre-batch ratings in `home_start` and `away_start`."""
    passthrough = [*_MATCH_COLUMNS, "earlier_matches"]

    def rate_league(matches: pa.Table) -> pa.Table:
        matches = matches.sort_by("earlier_matches")
        inputs = (
            "home_team_id",
            "away_team_id",
            "home_start",
            "away_start",
            "home_share",
        )
        ratings, rows = {}, []
        for home, away, home_start, away_start, actual in zip(
            *(matches[name].to_numpy().tolist() for name in inputs)
        ):
            home_rating = ratings.get(home, home_start)
            away_rating = ratings.get(away, away_start)
            expected = 1 / (1 + 10 ** ((away_rating - home_rating) / RATING_SCALE))
            delta = K_FACTOR * (actual - expected)
            ratings[home], ratings[away] = home_rating + delta, away_rating - delta
            rows.append(
                (home_rating, away_rating, expected, ratings[home], ratings[away])
            )
        return pa.table(
            [*matches.select(passthrough).columns, *map(pa.array, zip(*rows))],
            [*passthrough, *_RATING_COLUMNS],
        )

    schema = ", ".join(
        [
            *(f"{name} bigint" for name in passthrough),
            *(f"{name} double" for name in _RATING_COLUMNS),
        ]
    )
    return stretch.groupBy(_LEAGUE_KEY).applyInArrow(rate_league, schema)


def _with_start_ratings(stretch: DataFrame, ratings: DataFrame | None) -> DataFrame:
    start_columns = [f"{side}_start" for side in SIDES]
    if ratings is None:
        return stretch.withColumns(dict.fromkeys(start_columns, F.lit(STARTING_RATING)))
    for side in SIDES:
        lookup = ratings.selectExpr(
            _LEAGUE_KEY, f"team_id AS {side}_team_id", f"rating AS {side}_start"
        )
        stretch = hot_key_join(
            stretch,
            lookup,
            [_LEAGUE_KEY, f"{side}_team_id"],
            spread_by=["match_id"],
            how="left",
        )
    return stretch.fillna(STARTING_RATING, start_columns)


def _carry_forward_ratings(
    rated_batch: DataFrame, before: DataFrame | None, next_batch: DataFrame
) -> DataFrame:
    """Return each team's latest rating after a batch, only for leagues present in the next batch."""
    updates = rated_batch.withColumn("side", explode_sides()).select(
        _LEAGUE_KEY,
        own_side_column("team_id").alias("team_id"),
        "earlier_matches",
        own_side_column("rating_after").alias("rating"),
    )
    combined = updates if before is None else updates.unionByName(before)
    active = hot_key_join(
        combined,
        next_batch.select(_LEAGUE_KEY).distinct(),
        [_LEAGUE_KEY],
        ["earlier_matches"],
        "semi",
    )
    return get_latest_per_key(active, [_LEAGUE_KEY, "team_id"], ["earlier_matches"])


def elo_ratings(
    landings: DataFrame, stretch_matches: int = MATCHES_PER_BATCH
) -> DataFrame:
    """Compute both teams' ratings before and after each played match in a parent league, with no home advantage."""
    matches = played_matches(landings, _LEAGUE_KEY).dropna(subset=[_LEAGUE_KEY])
    home_share = compare("home_score", "away_score", 1.0, 0.5, 0.0).alias("home_share")
    timeline = Timeline.of(
        matches.select(*_MATCH_COLUMNS, "kickoff", home_share),
        [_LEAGUE_KEY],
        GAME_ORDER,
    )
    numbered = timeline.totals(earlier_matches=F.lit(1)).rows.drop("kickoff")
    numbered = numbered.withColumn(
        "stretch", F.expr(f"earlier_matches div {stretch_matches}")
    )

    ratings, rated_batches = None, []
    with scratch_folder(landings.sparkSession) as scratch_dir:
        batches = materialize_as_parquet(numbered, scratch_dir, partition_by="stretch")
        for batch_id in range(
            batches.selectExpr("coalesce(max(stretch), 0) + 1").first()[0]
        ):
            batch = batches.filter(F.col("stretch") == batch_id)
            if rated_batches:
                ratings = materialize(
                    _carry_forward_ratings(rated_batches[-1], ratings, batch)
                )
            rated_batches.append(
                materialize(_rate_batch(_with_start_ratings(batch, ratings)))
            )
    return reduce(DataFrame.unionByName, rated_batches).select(
        *_MATCH_COLUMNS, *_RATING_COLUMNS
    )
