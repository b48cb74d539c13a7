"""Exploratory summaries for selecting features and validating fixed thresholds against the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.documents import sections
from matchmart.features.games import played_matches
from matchmart.features.standings import STANDINGS_KEY
from matchmart.functions.outcomes import compare
from matchmart.session import materialize
from matchmart.warehouse.details import deduplicate_by_stat_key, explode_section

# A HyperLogLog (HLL) sketch with 2^14 buckets has a standard error of 0.8%.
SKETCH_BITS = 14
# The maximum relative rank error of an approximate quantile is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def stat_advantage_outcomes(landings: DataFrame) -> DataFrame:
    """Summarize results for the side leading in each statistic, over played matches where both values are numeric."""
    items = sections.STAT_ITEMS.only("stat_key", "home_number", "away_number")
    stat_rows = items.rows(
        played_matches(landings, items), "match_id", "home_score", "away_score"
    )
    comparisons = deduplicate_by_stat_key(stat_rows).select(
        "stat_key",
        compare("home_number", "away_number", 1, 0, -1).alias("leader"),
        compare("home_score", "away_score", 1, 0, -1).alias("winner"),
    )
    return (
        comparisons.groupBy("stat_key")
        .agg(
            F.expr("count(leader) AS matches"),
            F.expr("count_if(leader = 0) AS level"),
            F.expr("count_if(leader * winner = 1) AS leader_wins"),
            F.expr("count_if(leader != 0 AND winner = 0) AS leader_draws"),
            F.expr("count_if(leader * winner = -1) AS leader_losses"),
        )
        .filter("matches > 0")
        .selectExpr("*", "try_divide(leader_wins, matches - level) AS leader_win_rate")
    )


def approx_distinct_players(landings: DataFrame) -> DataFrame:
    """Estimate the distinct count of listed players per league and season, per season and overall.

    HLL sketches are built once per league and season, then merged for the coarser aggregation levels.
    """
    entries = explode_section(
        landings, sections.LINEUP.only("player_id"), *STANDINGS_KEY
    ).dropna(subset=[*STANDINGS_KEY, "player_id"])
    sketches = materialize(
        entries.groupBy(*STANDINGS_KEY).agg(
            F.count("*").alias("entries"),
            F.hll_sketch_agg("player_id", SKETCH_BITS).alias("sketch"),
        )
    )

    def merge_sketches(scope: str, *group_columns: str) -> DataFrame:
        return sketches.groupBy(*group_columns).agg(
            F.lit(scope).alias("scope"),
            F.expr("coalesce(sum(entries), 0) AS entries"),
            F.expr(
                "coalesce(hll_sketch_estimate(hll_union_agg(sketch)), 0) AS players"
            ),
        )

    return (
        merge_sketches("league_season", *STANDINGS_KEY)
        .unionByName(merge_sketches("season", "season"), allowMissingColumns=True)
        .unionByName(merge_sketches("all"), allowMissingColumns=True)
        .select("scope", *STANDINGS_KEY, "entries", "players")
    )


def approx_rating_quantiles(landings: DataFrame) -> DataFrame:
    """Compute the exact range and approximate quantiles of player ratings per season and usual position."""
    entries = explode_section(
        landings, sections.SQUADS.only("usual_position_id", "rating"), "season"
    )
    estimates = F.percentile_approx(
        "rating", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        entries.groupBy("season", "usual_position_id")
        .agg(
            F.count("rating").alias("ratings"),
            F.min("rating").alias("min_rating"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("rating").alias("max_rating"),
        )
        .filter("ratings > 0")
    )
