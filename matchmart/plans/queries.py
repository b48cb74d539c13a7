"""Entry points for multi-step pipelines, each taking a Spark session and the feed's data directory.

They write their outputs under `root`, by default a new folder in the session's shared folder, and return rows
read back from there. Dates are ISO strings, in UTC unless they include an offset.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from matchmart.extraction.tasks import filter_configs
from matchmart.features.games import RESULT_FIELDS
from matchmart.plans import landing, zones
from matchmart.plans.build import MARTS_SCHEMA, Warehouse, select_models, select_tests
from matchmart.plans.daily import DailyRun
from matchmart.plans.incremental import (
    MergedMatchFacts,
    ReprocessedMatchFacts,
    filter_by_load_time,
)
from matchmart.quality.model_tests import CONTENT_TESTS, KEY_TESTS, ColumnTest
from matchmart.session import resolve_output_root
from matchmart.sources.feed import (
    documents,
    fixture_entries,
    landings,
    read_landings_with_origin,
    team_configs,
)
from matchmart.warehouse.raw import RAW_MATCHES


def land_finished_matches(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    config_file: str | None = None,
    season: str | None = None,
) -> DataFrame:
    """Write each finished fixture's document to its team's season folder, optionally filtered by config or season."""
    configs = filter_configs(team_configs(spark, data_dir), config_file, season)
    entries = fixture_entries(spark, data_dir)
    source = read_landings_with_origin(spark, data_dir)
    return landing.land_finished_matches(
        configs, entries, source, resolve_output_root(spark, root)
    ).drop("loaded_at")


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    select: Sequence[str] = (),
) -> DataFrame:
    """Build and store the selected layers and models (all by default), and return their row and match counts."""
    warehouse = Warehouse(spark, resolve_output_root(spark, root))
    read_source = landings if RAW_MATCHES in select_models(select) else documents
    warehouse.build(read_source(spark, data_dir), select)
    return warehouse.sizes(select)


def publish_marts_catalog(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    schema: str = MARTS_SCHEMA,
    as_stored: bool = False,
) -> DataFrame:
    """Build the marts unless `as_stored` is set, register them in the catalog, and summarise the registered tables."""
    warehouse = Warehouse(spark, resolve_output_root(spark, root))
    if not as_stored:
        warehouse.build(documents(spark, data_dir), ["marts"])
    return warehouse.register_marts(schema)


def _run_warehouse_tests(
    spark: SparkSession, data_dir: str, root: str | None, tests: Sequence[ColumnTest]
) -> DataFrame:
    warehouse = Warehouse(spark, resolve_output_root(spark, root))
    if missing_models := sorted(
        {name for test in tests for name in test.models if not warehouse.has(name)}
    ):
        warehouse.build(documents(spark, data_dir), missing_models)
    return warehouse.test(tests).summary


def warehouse_key_tests(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    select: Sequence[str] = (),
) -> DataFrame:
    """Test that match ids are non-null and unique in the stored models, building any missing models first."""
    return _run_warehouse_tests(spark, data_dir, root, select_tests(KEY_TESTS, select))


def warehouse_content_tests(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    select: Sequence[str] = (),
) -> DataFrame:
    """Test the stored models' accepted values, ranges and referential integrity, building any missing models first."""
    return _run_warehouse_tests(
        spark, data_dir, root, select_tests(CONTENT_TESTS, select)
    )


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run or resume the land, build and test stages. `run_id` defaults to today's UTC date."""
    daily_run = DailyRun(
        spark,
        resolve_output_root(spark, root),
        run_id or datetime.now(timezone.utc).date().isoformat(),
    )
    daily_run.run(
        team_configs(spark, data_dir),
        fixture_entries(spark, data_dir),
        read_landings_with_origin(spark, data_dir),
    )
    return daily_run.landed_matches()


def export_processed_zones(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    seasons: Sequence[str] = (),
) -> DataFrame:
    """Export matches, players, shots and statistics for `seasons` (all by default), and return counts per partition."""
    root = resolve_output_root(spark, root)
    zones.export_zones(documents(spark, data_dir), root, seasons)
    return zones.count_zone_rows(spark, root)


def merge_match_facts(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    since: str | None = None,
    cutoffs: Sequence[str] = ("2024-01-01", "2025-01-01"),
    first_run: int = 1,
    full_refresh: bool = False,
) -> DataFrame:
    """Merge the landings loaded at or after `since` into the match facts, starting a new run at each of `cutoffs`.

    With `full_refresh`, the first run overwrites the existing table.
    """
    facts = MergedMatchFacts(
        spark, f"{resolve_output_root(spark, root)}/incremental/merged_match_facts"
    )
    source = filter_by_load_time(documents(spark, data_dir), since)
    for run_number, bounds in enumerate(pairwise([None, *cutoffs, None]), first_run):
        load_batch = (
            facts.full_refresh
            if full_refresh and run_number == first_run
            else facts.merge
        )
        load_batch(filter_by_load_time(source, *bounds), run_number)
    return facts.read().select(
        "match_id", "landing_id", *RESULT_FIELDS, "inserted_run", "updated_run"
    )


def reprocess_date_window(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    start: str = "2024-05-01",
    first_built_at: str = "2024-06-01",
) -> DataFrame:
    """Reprocess the matches that kick off at or after `start`, leaving older ones unchanged.

    If the table does not exist, it is first built from the landings loaded before `first_built_at`.
    """
    facts = ReprocessedMatchFacts(
        spark, f"{resolve_output_root(spark, root)}/incremental/reprocessed_match_facts"
    )
    if not facts.exists():
        facts.build(
            filter_by_load_time(documents(spark, data_dir), before=first_built_at)
        )
    facts.reprocess(documents(spark, data_dir), start)
    return facts.read().select(
        "match_id",
        "landing_id",
        "kickoff",
        "home_score",
        "away_score",
        "match_status",
        "reprocessed",
    )
