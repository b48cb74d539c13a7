"""The processed zones: matches, players, shots and statistics as Parquet, partitioned by season."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.documents.records import read_latest_matches
from matchmart.functions.sql import literal_sql
from matchmart.session import run_concurrently, materialize
from matchmart.sources.tables import Table
from matchmart.warehouse.details import FACT_SHOTS
from matchmart.warehouse.staging import DIM_PLAYERS, FACT_MATCHES, FACT_STATS

ZONES = {
    "matches": FACT_MATCHES,
    "players": DIM_PLAYERS,
    "shots": FACT_SHOTS,
    "stats": FACT_STATS,
}


def get_zone_table(spark: SparkSession, root: str, zone: str) -> Table:
    """Return a zone's season-partitioned table."""
    return Table(spark, f"{root}/processed/{zone}", partition_by=["season"])


def export_zones(landings: DataFrame, root: str, seasons: Sequence[str] = ()) -> None:
    """Write the four zones, or overwrite only the given season partitions. "" selects matches without a season.

    Rows stay distributed by match id, with no repartition by season, so all tasks write each season in parallel.
    """
    spark = landings.sparkSession
    season_predicate = (
        f"coalesce(season, '') IN ({', '.join(map(literal_sql, sorted(seasons)))})"
        if seasons
        else "true"
    )
    records = read_latest_matches(
        landings,
        "season",
        *(field for model in ZONES.values() for field in model.needs),
    )
    matches = materialize(records.filter(season_predicate))

    def export_zone(zone: str) -> None:
        get_zone_table(spark, root, zone).replace_where(
            season_predicate, ZONES[zone].build(matches, "season")
        )

    run_concurrently(spark, export_zone, ZONES)


def count_zone_rows(spark: SparkSession, root: str) -> DataFrame:
    """Count the exported rows and distinct matches per zone and season."""
    zone_dfs = {zone: get_zone_table(spark, root, zone).read() for zone in ZONES}
    key_dfs = [
        df.select(F.lit(zone).alias("zone"), "season", "match_id")
        for zone, df in zone_dfs.items()
    ]
    partitions = reduce(DataFrame.unionByName, key_dfs).groupBy("zone", "season")
    return partitions.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("match_id").alias("match_count"),
    )
