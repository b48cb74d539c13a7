"""Extraction job entry points. Each takes a SparkSession and the feed's data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchmart.extraction import lists, tasks
from matchmart.session import resolve_output_root
from matchmart.sources.feed import (
    documents,
    fixture_entries,
    league_pages,
    team_configs,
)


def load_fixture_lists(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write fetched league pages as fixture entries under `root`, quarantining pages without a fixture list."""
    outputs = lists.load_fixture_lists(
        league_pages(spark, data_dir), resolve_output_root(spark, root)
    )
    return lists.flatten_entries(outputs.accepted)


def delisted_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fixtures removed from a league's list, so they can be excluded from fetching and prediction."""
    return lists.delisted_fixtures(league_pages(spark, data_dir))


def extraction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the extraction tasks, one per config file and season, with their target folders."""
    return tasks.extraction_plan(team_configs(spark, data_dir))


def team_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each task's fixtures from the league lists, with opponent, kick-off and finished flag."""
    return tasks.team_fixtures(
        team_configs(spark, data_dir), fixture_entries(spark, data_dir)
    )


def extraction_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each task's listed and finished fixtures and its available and missing documents."""
    return tasks.extraction_run_report(
        team_configs(spark, data_dir),
        fixture_entries(spark, data_dir),
        documents(spark, data_dir),
    )


def refetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find finished fixtures whose document is missing or stale, so a retry fetches only those."""
    return tasks.refetch_backlog(
        team_configs(spark, data_dir),
        fixture_entries(spark, data_dir),
        documents(spark, data_dir),
    )
