"""Register stored tables as external catalog tables so that later sessions can query them with plain SQL."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.functions.sql import literal_sql, quoted
from matchmart.sources.folders import Folder
from matchmart.sources.tables import Table


def register_table(table: Table, schema: str, name: str) -> None:
    """Point `schema.name` at the current version of a table that is always fully overwritten. No data is modified.

    If the columns are unchanged, readers switch to the new version atomically.
    """
    spark = table.spark
    identifier = f"{quoted(schema)}.{quoted(name)}"
    columns = table.read().schema
    (folder,) = table.folders()
    location = literal_sql(Folder(spark, folder).qualified())
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)}")
    if spark.catalog.tableExists(identifier):
        if spark.catalog.getTable(identifier).tableType != "EXTERNAL":
            raise ValueError(
                f"{schema}.{name} isn't an external table; replacing it could delete its data"
            )
        existing_columns = [
            (column.name, column.dataType)
            for column in spark.catalog.listColumns(identifier)
        ]
        if existing_columns == [
            (column.name, column.dataType.simpleString()) for column in columns
        ]:
            spark.sql(f"ALTER TABLE {identifier} SET LOCATION {location}")
            spark.catalog.refreshTable(identifier)
            return
        spark.sql(f"DROP TABLE {identifier}")
    spark.sql(
        f"CREATE TABLE {identifier} ({columns.toDDL()}) USING parquet LOCATION {location}"
    )


def summarise_marts_by_league(
    spark: SparkSession, schema: str, marts: Iterable[str]
) -> DataFrame:
    """Return row count, match count and first and last kick-off per mart and league, reading via the catalog."""

    def summarise_mart(name: str) -> DataFrame:
        mart_df = spark.table(f"{quoted(schema)}.{quoted(name)}")
        kickoff_column = (
            "match_datetime" if "match_datetime" in mart_df.columns else "match_date"
        )
        return mart_df.groupBy(
            F.lit(f"{schema}.{name}").alias("table_name"), "league_id"
        ).agg(
            F.count("*").alias("row_count"),
            F.count_distinct("match_id").alias("match_count"),
            F.min(kickoff_column).alias("first_kickoff"),
            F.max(kickoff_column).alias("last_kickoff"),
        )

    return reduce(DataFrame.unionByName, map(summarise_mart, marts))
