"""Incrementally update each team's form, handling late results, corrections and retractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.documents.records import LANDING_ORDER, get_latest_records
from matchmart.features.games import (
    FORM_GAMES,
    GAME_ORDER,
    IS_PLAYED,
    read_result_records,
)
from matchmart.functions.outcomes import (
    compare,
    opponent_side_column,
    own_side_column,
    points,
)
from matchmart.operators.skew import materialize_distinct_keys
from matchmart.session import materialize
from matchmart.sources.keyed import KeyedTable
from matchmart.streaming.runs import for_each_batch


def _compute_team_form(results: DataFrame, num_games: int) -> DataFrame:
    """Return each team's total game count and its form over the last `num_games` games."""
    team_games = results.filter(IS_PLAYED).filter(
        "team_id IN (home_team_id, away_team_id)"
    )
    recency_window = Window.partitionBy("team_id").orderBy(*map(F.desc, GAME_ORDER))
    outcome = compare("goals_for", "goals_against", "W", "D", "L").alias("letter")
    recent_form = (
        # Spark applies this limit in every task before the shuffle, which reduces skew from teams with many games.
        team_games.withColumn("age", F.row_number().over(recency_window))
        .filter(F.col("age") <= num_games)
        .withColumn("side", F.expr("if(team_id = home_team_id, 'home', 'away')"))
        .withColumns(
            {
                "goals_for": own_side_column("score"),
                "goals_against": opponent_side_column("score"),
            }
        )
        .groupBy("team_id")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("age", outcome)), asc=False)[
                    "letter"
                ],
                "",
            ).alias("form"),
            F.sum(points("goals_for", "goals_against")).alias("points"),
            F.sum("goals_for").alias("goals_for"),
            F.sum("goals_against").alias("goals_against"),
            F.min_by("match_id", "age").alias("last_match_id"),
            F.max("kickoff").alias("last_kickoff"),
        )
    )
    return (
        team_games.groupBy("team_id")
        .agg(F.count("*").alias("games"))
        .join(recent_form, "team_id")
    )


def update_team_form(
    landings: DataFrame, root: str, num_games: int = FORM_GAMES
) -> DataFrame:
    """Maintain one row per team with its last `num_games` results. Each batch recomputes only the affected teams.

    A match's latest record is stored under every team ever stored for that match. When a correction changes the
    teams, the previous ones are therefore updated too, even if the batch is retried after a restart. The records are
    stored twice, partitioned by match and by team, since a batch looks them up by both keys.
    """
    spark = landings.sparkSession
    match_table = KeyedTable(
        spark, f"{root}/match_teams", ["match_id", "team_id"], LANDING_ORDER
    )
    team_table = KeyedTable(
        spark, f"{root}/team_results", ["team_id", "match_id"], LANDING_ORDER
    )
    form_table = KeyedTable(spark, f"{root}/team_form", ["team_id"])

    def process_batch(batch_df: DataFrame) -> None:
        updates_df = get_latest_records(batch_df).selectExpr(
            "*", "explode(array(home_team_id, away_team_id)) AS team_id"
        )
        if match_table.exists():
            updates_df = materialize(updates_df)
            combined_df = materialize(
                updates_df.unionByName(
                    match_table.read(materialize_distinct_keys(updates_df, "match_id"))
                )
            )
            updates_df = combined_df.select("match_id", "team_id").join(
                get_latest_records(combined_df.drop("team_id")), "match_id"
            )
        changes = team_table.upsert(match_table.upsert(updates_df))
        form_table.recompute(
            lambda teams: _compute_team_form(team_table.read(teams), num_games),
            changes,
            ["team_id"],
        )

    for_each_batch(read_result_records(landings), root, "team_form", process_batch)
    return form_table.read()
