"""Lineup and player features from the lineups of played matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.documents import sections
from matchmart.features.games import (
    FORM_GAMES,
    GAME_ORDER,
    games,
    played_matches,
    team_timeline,
)
from matchmart.features.standings import STANDINGS_KEY
from matchmart.functions.outcomes import SIDES, explode_sides, own_side_column
from matchmart.operators.timeline import Timeline

FULL_TIME_MINUTES = 90


def lineup_strength(landings: DataFrame, size: int = FORM_GAMES) -> DataFrame:
    """Compute the starters' mean prior rating and the number of unavailable players for each game.

    A player's prior rating is the mean over their previous `size` rated matches, for any team.
    """
    match_columns = ("match_id", "home_team_id", "away_team_id")
    role_flags = [
        F.expr(f"bool_or(side = '{side}' AND role = '{role}') AS {side}_{role}")
        for side in SIDES
        for role in ("starter", "unavailable")
    ]
    lineup = sections.LINEUP.only("player_id", "rating")
    appearances = (
        lineup.rows(played_matches(landings, lineup), *match_columns, "kickoff")
        .filter("player_id IS NOT NULL")
        .groupBy(*match_columns, "kickoff", "player_id")
        .agg(F.avg("rating").alias("rating"), *role_flags)
    )
    prior_ratings = Timeline.of(appearances, ["player_id"], GAME_ORDER).trailing(
        size, {"prior_rating": F.avg("rating")}, where=F.isnotnull("rating")
    )
    side_aggregates = [
        F.expr(aggregate)
        for side in SIDES
        for aggregate in (
            f"int(count_if({side}_starter)) AS {side}_starters",
            f"int(count(prior_rating) FILTER (WHERE {side}_starter)) AS {side}_rated_starters",
            f"avg(prior_rating) FILTER (WHERE {side}_starter) AS {side}_avg_prior_rating",
            f"int(count_if({side}_unavailable)) AS {side}_unavailable_players",
        )
    ]
    columns = ("starters", "rated_starters", "avg_prior_rating", "unavailable_players")
    return (
        prior_ratings.rows.groupBy(*match_columns)
        .agg(*side_aggregates)
        .withColumn("side", explode_sides())
        .select(
            "match_id",
            own_side_column("team_id").alias("team_id"),
            "side",
            *(own_side_column(name).alias(name) for name in columns),
        )
        .filter("starters > 0")
    )


def lineup_continuity(landings: DataFrame) -> DataFrame:
    """Compare each known lineup with the team's previous known one, reporting retained, added and dropped starters."""
    matches = played_matches(
        landings, "home_formation", "away_formation", "home_lineup", "away_lineup"
    )
    players = F.sort_array(F.array_distinct(F.array_compact(own_side_column("lineup"))))
    lineups = games(matches).withColumn("players", players).filter("size(players) > 0")
    return (
        team_timeline(
            lineups, "players", own_side_column("formation").alias("formation")
        )
        .previous(before=F.struct("match_id", "players", "formation"))
        .rows.selectExpr(
            "match_id",
            "team_id",
            "before.match_id AS previous_match_id",
            "array_size(players) AS starters",
            "array_size(array_intersect(players, before.players)) AS kept",
            "array_except(players, before.players) AS players_in",
            "array_except(before.players, players) AS players_out",
            "formation",
            "formation != before.formation AS formation_changed",
        )
    )


def player_season_totals(landings: DataFrame) -> DataFrame:
    """Aggregate starts, substitute appearances, absences, minutes and mean rating per player, team and season.

    Entries are deduplicated by match, team and player, keeping the first.
    """

    def clamp_minute(minute: str) -> str:
        return f"least(greatest({minute}, 0), {FULL_TIME_MINUTES})"

    lineup = sections.LINEUP.only(
        "player_id", "team_id", "rating", "first_sub_in", "first_sub_out"
    )
    dedup_window = Window.partitionBy("match_id", "team_id", "player_id").orderBy(
        F.array_position(F.lit(list(sections.ROLES)), F.col("role")),
        F.col("side") == "away",
        "entry_no",
    )
    is_subbed_in = "role = 'sub' AND first_sub_in IS NOT NULL"
    end_minute = clamp_minute(f"coalesce(first_sub_out, {FULL_TIME_MINUTES})")
    minutes = (
        f"CASE WHEN role = 'starter' THEN {end_minute} "
        f"WHEN {is_subbed_in} THEN greatest({end_minute} - {clamp_minute('first_sub_in')}, 0) ELSE 0 END"
    )
    return (
        lineup.rows(played_matches(landings, "season", lineup), "match_id", "season")
        .dropna(subset=["player_id", "team_id"])
        .withColumn("listing_no", F.row_number().over(dedup_window))
        .filter("listing_no = 1")
        .groupBy("player_id", "team_id", "season")
        .agg(
            F.expr("count_if(role = 'starter') AS starts"),
            F.expr(f"count_if({is_subbed_in}) AS sub_appearances"),
            F.expr("count_if(role = 'sub' AND first_sub_in IS NULL) AS unused_sub"),
            F.expr("count_if(role = 'unavailable') AS unavailable"),
            F.expr(f"sum({minutes}) AS minutes"),
            F.avg("rating").alias("avg_rating"),
        )
    )


def top_rated_players(
    landings: DataFrame, top_n: int = 10, min_matches: int = 5
) -> DataFrame:
    """Return the `top_n` players by mean rating per league and season, requiring at least `min_matches` rated matches.

    Means are compared exactly so that floating-point error does not break ties. No decimal type can hold every
    rating, so integer and fractional parts are summed separately and each mean is represented as those two parts.
    """
    lineup = sections.SQUADS.only("player_id", "player_name", "rating")
    rank_window = Window.partitionBy(*STANDINGS_KEY).orderBy(
        F.desc("mean_whole"),
        F.desc("mean_fraction"),
        F.desc("rated_matches"),
        "player_id",
    )
    return (
        lineup.rows(
            played_matches(landings, *STANDINGS_KEY, lineup), "match_id", *STANDINGS_KEY
        )
        .dropna(subset=[*STANDINGS_KEY, "player_id", "rating"])
        .groupBy("match_id", *STANDINGS_KEY, "player_id")
        .agg(F.max("rating").alias("rating"), F.max("player_name").alias("player_name"))
        .groupBy(*STANDINGS_KEY, "player_id")
        .agg(
            F.max("player_name").alias("player_name"),
            F.count("*").alias("rated_matches"),
            F.expr("sum(rating - rating % 1) AS wholes"),
            F.expr(
                "sum(cast(coalesce(try_cast(rating AS decimal(38, 20)) % 1, 0) AS decimal(21, 20))) AS fractions"
            ),
        )
        .filter(F.col("rated_matches") >= min_matches)
        .withColumn("left_over", F.expr("try_cast(wholes % rated_matches AS int)"))
        .withColumn("rest", F.expr("(left_over + fractions) / int(rated_matches)"))
        .withColumn(
            "mean_whole",
            F.expr(
                "(wholes - nvl(left_over, 0)) / rated_matches + nvl(floor(rest), 0)"
            ),
        )
        .withColumn("mean_fraction", F.expr("coalesce(rest - floor(rest), 0)"))
        .withColumn("avg_rating", F.expr("mean_whole + double(mean_fraction)"))
        # Spark pushes this limit down to each task, so large leagues are pruned before the shuffle.
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            *STANDINGS_KEY,
            "place",
            "player_id",
            "player_name",
            "rated_matches",
            "avg_rating",
        )
    )
