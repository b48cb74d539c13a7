"""Read the feed's raw tables from a data directory, each with an explicit schema.

A table is read from `<name>.parquet`, which may be a file or a directory. If that is missing, the reader falls back
to the table `<name>` written by one of this library's jobs, then to the raw files, so every job also runs on raw JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.session import apply_default_settings
from matchmart.sources import files
from matchmart.sources.bodies import ORIGIN_COLUMNS
from matchmart.sources.folders import Folder
from matchmart.sources.tables import Table, read_split_outputs

# Config key for the path of a typed documents table, which lets a series of jobs parse the JSON only once.
TYPED_DOCUMENTS_SETTING = "spark.matchmart.typedDocuments"

_FIXTURE_TEAM_TYPE = "struct<id: string, name: string>"

SCHEMAS = {
    "match_documents": (
        "landing_id bigint, source_league_id bigint, source_file string, loaded_at timestamp, body string"
    ),
    "fixture_entries": (
        "entry_id bigint, league_id bigint, season string, fetched_at timestamp, fixture_id string, "
        f"round_name string, home {_FIXTURE_TEAM_TYPE}, away {_FIXTURE_TEAM_TYPE}, status struct<"
        "utc_time: string, started: boolean, finished: boolean, cancelled: boolean, score_str: string>"
    ),
    "team_configs": (
        "config_file string, team_id bigint, team_name string, league_id bigint, league_name string, "
        "seasons array<string>"
    ),
    "team_files": "file_name string, content string",
    "forecast_log": (
        "forecast_id bigint, match_id bigint, model_name string, issued_at timestamp, "
        "p_home double, p_draw double, p_away double"
    ),
    "country_lines": "line_no bigint, csv_line string",
    "league_pages": "fetch_id bigint, league_id bigint, season string, fetched_at timestamp, body string",
}

# The location of each table's raw files within the data directory, and the function that parses them.
FILE_SOURCES = {
    "match_documents": files.FileSource("raw/json", files.as_landings),
    "fixture_entries": files.FileSource("fixtures", files.as_fixture_entries),
    "team_configs": files.FileSource("config", files.as_team_configs),
    "team_files": files.FileSource("teams", files.as_team_files),
    "country_lines": files.FileSource(
        "seeds", files.as_csv_lines, pattern="countries.csv"
    ),
}

# A backlog is processed in micro-batches of at most this many files, each committed separately.
FILES_PER_BATCH = 10_000

# By default Spark ignores new files more than a week older than the latest. Late files must never be dropped here.
_NO_FILE_EXPIRY_OPTIONS = {"maxFileAge": "10000000d"}


def _find_parquet_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the path or glob of a table's Parquet files, or None if it has none."""
    if Folder(spark, data_dir).has(f"{name}.parquet"):
        return f"{data_dir}/{name}.parquet"
    table = Table(spark, f"{data_dir}/{name}")
    return table.pattern() if table.exists() else None


def _has_file_source(spark: SparkSession, data_dir: str, name: str) -> bool:
    return name in FILE_SOURCES and Folder(spark, data_dir).has(
        FILE_SOURCES[name].folder
    )


def _get_file_source(spark: SparkSession, data_dir: str, name: str) -> files.FileSource:
    if not _has_file_source(spark, data_dir, name):
        raise FileNotFoundError(f"{data_dir} has no table {name}")
    return FILE_SOURCES[name]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed table as a batch DataFrame."""
    if path := _find_parquet_path(apply_default_settings(spark), data_dir, name):
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    return _get_file_source(spark, data_dir, name).read(spark, data_dir)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    root: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a feed table as a file stream. Raw files are staged in the arrival log at `root/arrivals/<name>`."""
    reader = apply_default_settings(spark).readStream.options(
        maxFilesPerTrigger=files_per_batch, **_NO_FILE_EXPIRY_OPTIONS
    )
    if path := _find_parquet_path(spark, data_dir, name):
        # A file stream requires a literal path to be a directory, whereas a glob can also match a single file.
        parent_dir, _, basename = path.rpartition("/")
        return reader.schema(SCHEMAS[name]).parquet(f"{parent_dir}/{{{basename}}}")
    return _get_file_source(spark, data_dir, name).stream(
        reader, data_dir, Table(spark, f"{root}/arrivals/{name}")
    )


def register_source_views(spark: SparkSession, data_dir: str) -> None:
    """Register each available feed table as a temporary view of the same name."""
    for name in SCHEMAS:
        if _find_parquet_path(spark, data_dir, name) or _has_file_source(
            spark, data_dir, name
        ):
            read_table(spark, data_dir, name).createOrReplaceTempView(name)


def landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per landed version of a match file, with its JSON text."""
    return read_table(spark, data_dir, "match_documents")


def read_landings_with_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landings with ORIGIN_COLUMNS, for jobs that select landings first and fetch their bodies later."""
    if _find_parquet_path(spark, data_dir, "match_documents"):
        origin_exprs = F.expr(
            "url_decode(replace(_metadata.file_path, '+', '%2B'))"
        ), F.col("_metadata.row_index")
    else:
        origin_exprs = F.concat(
            F.lit(f"{Folder(spark, data_dir).qualified()}/"), "source_file"
        ), F.expr("bigint(NULL)")
    return landings(spark, data_dir).withColumns(
        dict(zip(ORIGIN_COLUMNS, origin_exprs))
    )


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed documents if configured, otherwise the landings, for jobs that only use valid documents' values.

    Raises ValueError if the typed table wasn't built from exactly the current landings. The check reads no bodies.
    """
    typed_path = spark.conf.get(TYPED_DOCUMENTS_SETTING, None)
    if not typed_path:
        return landings(spark, data_dir)
    if _find_parquet_path(spark, data_dir, "match_documents"):
        landings_df = landings(spark, data_dir)
    else:
        listing_df = _get_file_source(spark, data_dir, "match_documents").listed(
            spark, data_dir
        )
        landings_df = listing_df.select(files.build_landing_metadata_columns())
    fingerprint = ("count(*)", "bit_xor(xxhash64(landing_id, loaded_at))")
    if (
        Table(spark, typed_path).read().selectExpr(*fingerprint).first()
        != landings_df.selectExpr(*fingerprint).first()
    ):
        raise ValueError(
            f"The typed documents in {typed_path} aren't those of {data_dir}; run typed_document_read again"
        )
    return read_split_outputs(spark, typed_path).accepted


def league_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per fetched league page, with its JSON text."""
    return read_table(spark, data_dir, "league_pages")


def fixture_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per occurrence of a fixture in a league's fetched fixture lists."""
    return read_table(spark, data_dir, "fixture_entries")


def team_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per configuration file: a tracked team, its league and its seasons."""
    return read_table(spark, data_dir, "team_configs")


def team_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team metadata file, with its JSON text."""
    return read_table(spark, data_dir, "team_files")


def forecast_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per forecast issued by an external model."""
    return read_table(spark, data_dir, "forecast_log")


def country_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per line of the static countries CSV file."""
    return read_table(spark, data_dir, "country_lines")
