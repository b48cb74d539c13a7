"""Streaming job entry points, each taking a Spark session and the feed's data directory.

A job processes the files added since its last run with the same `root`, stops, and returns its output table.
Without a `root`, it starts from scratch in a new directory under the session's shared directory.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.session import resolve_output_root
from matchmart.sources.feed import stream_table
from matchmart.streaming import documents, fixtures, forecasts, match_days, team_form

_RESULT_COLUMNS = (
    "league_id",
    "home_team_id",
    "away_team_id",
    "home_score",
    "away_score",
)


def _open_stream(
    spark: SparkSession,
    data_dir: str,
    root: str | None,
    table_name: str = "match_documents",
) -> tuple[DataFrame, str]:
    """Return a feed table as a streaming DataFrame, along with the job's output directory."""
    output_dir = f"{resolve_output_root(spark, root)}/streams"
    return stream_table(spark, data_dir, table_name, output_dir), output_dir


def stream_raw_matches(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append each newly landed file exactly once to the raw table or the quarantine."""
    return documents.append_raw_matches(*_open_stream(spark, data_dir, root)).select(
        "landing_id",
        "destination",
        "source_file",
        "load_date",
        "match_id",
        "kickoff",
        "match_status",
        "body_bytes",
    )


def stream_upsert_match_facts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the match facts from each match's latest document."""
    facts = documents.upsert_match_facts(*_open_stream(spark, data_dir, root))
    return facts.select(
        "match_id",
        "landing_id",
        "loaded_at",
        "kickoff",
        *_RESULT_COLUMNS,
        "match_status",
        "result",
    )


def stream_replace_lineups(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update the lineup entries. A newer document replaces or deletes all of its match's entries."""
    return documents.replace_lineups(*_open_stream(spark, data_dir, root))


def stream_daily_match_counts(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    lateness_days: int = match_days.ALLOWED_LATENESS.days,
) -> DataFrame:
    """Count finished landings and matches per league and kick-off day, separating late from on-time arrivals."""
    return match_days.count_matches(
        *_open_stream(spark, data_dir, root), timedelta(lateness_days)
    )


def stream_watermark_cutoff(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    lateness_days: int = match_days.ALLOWED_LATENESS.days,
) -> DataFrame:
    """Publish each match day's results once, when the watermark closes it, and queue later ones for reprocessing.

    The `disposition` column marks each row as a "published" result, a "queued" landing with its `reason`, or the
    provisional result of a match whose day is still "open".
    """
    outputs = match_days.close_match_days(
        *_open_stream(spark, data_dir, root), timedelta(lateness_days)
    )
    columns = (
        "window_start",
        "match_id",
        "landing_id",
        "loaded_at",
        "kickoff",
        *_RESULT_COLUMNS,
        "result",
        "reason",
    )
    labelled_dfs = (
        df.withColumn("disposition", F.lit(name))
        for name, df in outputs._asdict().items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs).select(
        "disposition", *columns, "match_status"
    )


def stream_fixture_completions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream the fixture lists and record, once per fixture, when it changed from pending to finished."""
    return fixtures.record_completions(
        *_open_stream(spark, data_dir, root, "fixture_entries")
    )


def stream_team_form(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update each team's five-match form, handling late results and corrections."""
    return team_form.update_team_form(*_open_stream(spark, data_dir, root))


def stream_forecast_outcomes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Evaluate each forecast against its match result, regardless of which arrives first."""
    landings, output_dir = _open_stream(spark, data_dir, root)
    return forecasts.upsert_forecast_outcomes(
        stream_table(spark, data_dir, "forecast_log", output_dir), landings, output_dir
    )
