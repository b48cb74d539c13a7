"""Season projections per league: each team's expected final points and probability of finishing first.

Expected points are computed exactly. First-place probabilities come from a Monte Carlo simulation of the remaining
fixtures. Each outcome is sampled from a hash of the match id and run number, so both teams get the same outcome
without a join and task retries are deterministic. Work is partitioned by team and run, which distributes even a
single very large league across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.extraction.fixtures import get_latest_entries
from matchmart.functions.outcomes import (
    PROBABILITY_COLUMNS,
    SIDES,
    explode_sides,
    opponent_side_column,
    own_side_column,
    points,
)
from matchmart.functions.values import from_text, split_score
from matchmart.operators.latest import get_latest_per_key
from matchmart.operators.skew import dimension_join, get_shuffle_partitions
from matchmart.prediction.forecasts import well_formed
from matchmart.session import materialize

# With this many simulations, the standard error of an estimated probability is at most 0.005.
DEFAULT_SIMULATIONS = 10_000
_SIMULATIONS_PER_BLOCK = 250

_LEAGUE_SEASON_KEY = ["league_id", "season"]
_TEAM_KEY = [*_LEAGUE_SEASON_KEY, "team_id"]


def simulate_season(
    entries: DataFrame, forecasts: DataFrame, num_simulations: int = DEFAULT_SIMULATIONS
) -> DataFrame:
    """Return points, remaining fixtures, expected_points and p_first per league, season and team in the fixture lists.

    Each remaining fixture uses its latest well-formed forecast, normalised to sum to 1, or uniform probabilities if
    it has none. Teams tied on points share first place equally.
    """
    if num_simulations < 1:
        raise ValueError("At least one run is needed")
    team_fixtures = materialize(_build_team_fixtures(entries, forecasts))
    # Sum as decimals so the result does not depend on row order.
    expected_remaining_points = F.expr(
        "sum(cast(if(is_open, 3 * p_win + p_draw, 0) AS decimal(20, 18)))"
    )
    current_points = F.coalesce(F.sum("points"), F.lit(0))
    standings = materialize(
        team_fixtures.groupBy(*_TEAM_KEY).agg(
            current_points.alias("points"),
            F.count_if("is_open").alias("remaining"),
            (current_points + expected_remaining_points.cast("double")).alias(
                "expected_points"
            ),
        )
    )
    return standings.join(
        _chances(
            team_fixtures.filter("is_open"),
            _select_contenders(standings, num_simulations),
        ),
        _TEAM_KEY,
        "left",
    ).fillna({"p_first": 0})


def _build_team_fixtures(entries: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return one row per fixture and team, with points earned, an `is_open` flag and win and draw probabilities."""
    team_ids = (
        from_text(f"{side}.id", "bigint").alias(f"{side}_team_id") for side in SIDES
    )
    fixtures = get_latest_entries(
        entries, *_LEAGUE_SEASON_KEY, "status", *team_ids
    ).filter("home_team_id != away_team_id")
    home_score, away_score = split_score(
        F.when(F.col("status.finished"), F.col("status.score_str"))
    )
    latest_forecasts = get_latest_per_key(
        well_formed(forecasts), ["match_id"], ["issued_at", "forecast_id"]
    )
    probabilities = {
        name: F.expr(f"coalesce({name} / (p_home + p_draw + p_away), 1D / 3)")
        for name in PROBABILITY_COLUMNS.values()
    }
    return (
        fixtures.join(latest_forecasts, "match_id", "left")
        .withColumns(
            probabilities | {"home_score": home_score, "away_score": away_score}
        )
        .withColumn("side", explode_sides())
        .withColumns(
            {
                "team_id": own_side_column("team_id"),
                "goals_for": own_side_column("score"),
                "goals_against": opponent_side_column("score"),
            }
        )
        .select(
            *(*_TEAM_KEY, "match_id", "side", "p_draw"),
            F.expr("if(side = 'home', p_home, p_away) AS p_win"),
            F.expr(
                "status.finished IS NOT TRUE AND status.cancelled IS NOT TRUE AS is_open"
            ),
            points("goals_for", "goals_against").alias("points"),
        )
    )


def _select_contenders(standings: DataFrame, num_simulations: int) -> DataFrame:
    """Return the teams that can still catch the leader, with their season's simulation count (1 if already decided)."""
    leader_points = standings.groupBy(*_LEAGUE_SEASON_KEY).agg(
        F.max("points").alias("lead")
    )
    contenders = dimension_join(
        standings, leader_points, _LEAGUE_SEASON_KEY, spread_by=["team_id"]
    ).filter("points + 3 * remaining >= lead")
    required_runs = F.expr(
        f"if(count(*) > 1 AND max(remaining) > 0, {num_simulations}, 1) AS runs"
    )
    runs_per_season = materialize(
        contenders.groupBy(*_LEAGUE_SEASON_KEY).agg(required_runs)
    )
    return materialize(
        dimension_join(
            contenders.select(*_TEAM_KEY, "points"),
            runs_per_season,
            _LEAGUE_SEASON_KEY,
            spread_by=["team_id"],
        )
    )


def _chances(remaining_fixtures: DataFrame, contenders: DataFrame) -> DataFrame:
    contender_fixtures = dimension_join(
        remaining_fixtures.drop("points"),
        contenders.drop("points"),
        _TEAM_KEY,
        spread_by=["match_id"],
    )
    blocks = (
        contender_fixtures.unionByName(contenders, allowMissingColumns=True)
        .withColumn(
            "first_run",
            F.expr(f"explode(sequence(0, runs - 1, {_SIMULATIONS_PER_BLOCK}))"),
        )
        .repartition(
            get_shuffle_partitions(contenders.sparkSession), *_TEAM_KEY, "first_run"
        )
    )
    # Low sample values map to a home win and high values to an away win.
    uniform_sample_sql = f"shiftrightunsigned(xxhash64(match_id, run), 11) / {2**53}D"
    simulated_totals = (
        blocks.selectExpr(
            "*",
            f"explode(sequence(first_run, least(first_run + {_SIMULATIONS_PER_BLOCK}, runs) - 1)) AS run",
        )
        .withColumn(
            "luck",
            F.expr(
                f"if(side = 'home', {uniform_sample_sql}, 1 - {uniform_sample_sql})"
            ),
        )
        .groupBy(*_TEAM_KEY, "first_run", "run", "runs")
        .agg(
            F.expr(
                "sum(coalesce(points, if(luck < p_win, 3, int(luck < p_win + p_draw)))) AS total"
            )
        )
    )
    run_window = Window.partitionBy(*_LEAGUE_SEASON_KEY, "run")
    winners = simulated_totals.withColumn(
        "place", F.rank().over(run_window.orderBy(F.desc("total")))
    ).filter("place = 1")
    first_place_counts = (
        winners.withColumn("level", F.count("*").over(run_window))
        .groupBy(*_TEAM_KEY, "runs", "level")
        .count()
    )
    return first_place_counts.groupBy(*_TEAM_KEY).agg(
        F.expr("double(sum(cast(count / runs / level AS decimal(25, 24)))) AS p_first")
    )
