"""Read directories of raw files into the feed's table schemas, so any job can consume them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from matchmart.functions.values import from_text
from matchmart.session import materialize
from matchmart.sources.objects import list_files, with_file_content
from matchmart.sources.pages import ENTRY_COLUMNS, with_entries
from matchmart.sources.tables import Table

TEAM_CONFIG_SCHEMA = "team_id string, team_name string, league_id string, league_name string, seasons array<string>"

_FILE_VERSION_KEY = ["path", "modified_at", "size"]
_WHOLE_FILE_SCHEMA = "path string, modified_at timestamp, size bigint, text string"


@dataclass(frozen=True)
class FileSource:
    """A table source backed by the files matching `pattern` at any depth under `folder`.

    `to_table` builds the table from each file's `path` (relative to the root), `modified_at`, `size` and `text`.
    """

    folder: str
    to_table: Callable[[DataFrame], DataFrame]
    pattern: str = "*.json"

    def listed(self, spark: SparkSession, root: str) -> DataFrame:
        """List the matching files under `root` without reading their content."""
        return list_files(spark, root, self.folder, self.pattern)

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """Read the matching files under `root` as a table."""
        return self.to_table(
            with_file_content(self.listed(spark, root), root, F.col("path"), "text")
        )

    def stream(
        self, reader: DataStreamReader, root: str, arrival_log: Table
    ) -> DataFrame:
        """Stream the matching files, re-ingesting any that have been overwritten.

        A file stream processes each path only once, so new file versions are first appended to `arrival_log`,
        which is streamed instead.
        """
        new_files_df = self.listed(arrival_log.spark, root)
        if arrival_log.exists():
            logged_df = arrival_log.spark.read.schema(_WHOLE_FILE_SCHEMA).parquet(
                arrival_log.pattern()
            )
            new_files_df = materialize(
                new_files_df.join(logged_df, _FILE_VERSION_KEY, "anti")
            )
        if not arrival_log.exists() or not new_files_df.isEmpty():
            arrival_log.append(
                with_file_content(new_files_df, root, F.col("path"), "text")
            )
        return self.to_table(
            reader.schema(_WHOLE_FILE_SCHEMA).parquet(arrival_log.pattern())
        )


def build_landing_metadata_columns() -> list[Column]:
    """Build a match file's `landing_id` and `loaded_at` columns, using its modification time as the load time."""
    return [
        F.xxhash64(*_FILE_VERSION_KEY).alias("landing_id"),
        F.col("modified_at").alias("loaded_at"),
    ]


def as_landings(files: DataFrame) -> DataFrame:
    """Convert match files to landings. `source_league_id` is taken from the document and defaults to 0."""
    landing_id, loaded_at = build_landing_metadata_columns()
    league_id = F.coalesce(from_text("named_league", "bigint"), F.lit(0)).alias(
        "source_league_id"
    )
    df = files.withColumn(
        "named_league", F.get_json_object("text", "$.general.leagueId")
    )
    return df.select(
        landing_id,
        league_id,
        F.col("path").alias("source_file"),
        loaded_at,
        F.col("text").alias("body"),
    )


def as_team_configs(files: DataFrame) -> DataFrame:
    """Parse team configuration files. Ids may be quoted; a malformed file fails the job."""
    config = F.from_json("text", TEAM_CONFIG_SCHEMA, {"mode": "FAILFAST"})
    return files.select("path", config.alias("config")).select(
        F.col("path").alias("config_file"),
        from_text("config.team_id", "bigint").alias("team_id"),
        "config.team_name",
        from_text("config.league_id", "bigint").alias("league_id"),
        "config.league_name",
        "config.seasons",
    )


def as_team_files(files: DataFrame) -> DataFrame:
    """Convert team metadata files to the `team_files` schema."""
    return files.selectExpr("path AS file_name", "text AS content")


def as_fixture_entries(files: DataFrame) -> DataFrame:
    """Parse fixture entries from league pages saved as `{league id}/{season with _}/{any name}.json`.

    Fixtures are read from `fixtures.allMatches`, and the file's modification time is used as `fetched_at`.
    """
    entries_df = with_entries(files, "text").select(
        *_FILE_VERSION_KEY, F.inline("entries")
    )
    return entries_df.select(
        F.xxhash64(*_FILE_VERSION_KEY, "entry_no").alias("entry_id"),
        from_text("split_part(path, '/', -3)", "bigint").alias("league_id"),
        F.expr("translate(split_part(path, '/', -2), '_', '/')").alias("season"),
        F.col("modified_at").alias("fetched_at"),
        *ENTRY_COLUMNS,
    )


def as_csv_lines(file: DataFrame) -> DataFrame:
    """Split a single small, static CSV file into numbered lines."""
    lines_df = file.select(
        F.posexplode(F.split("text", r"\r?\n")).alias("position", "csv_line")
    )
    return lines_df.selectExpr("bigint(position + 1) AS line_no", "csv_line")
