"""Data quality jobs. Each takes a Spark session and the feed's data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchmart.quality import intake, lateness, profiles, rules
from matchmart.session import resolve_output_root
from matchmart.sources.feed import documents, fixture_entries, forecast_log, landings


def document_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Split landings into clean and quarantine tables under `root` and return the quarantined rows."""
    outputs = intake.quarantine(
        landings(spark, data_dir), f"{resolve_output_root(spark, root)}/raw/validated"
    )
    return outputs.rejected.select(
        "landing_id", "source_file", "loaded_at", "match_id", "reason"
    )


def source_path_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the team, season and match id from each file's path and flag paths that do not match the content."""
    return intake.source_path_audit(landings(spark, data_dir))


def expression_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the matches that fail a validation rule for scores, teams, lineups, ratings, shots or possession."""
    return rules.expression_checks(documents(spark, data_dir))


def accepted_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of the feed's categorical fields and flag any outside the accepted values."""
    return rules.accepted_value_checks(documents(spark, data_dir))


def relationship_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity and return orphaned team, player and match ids."""
    return rules.relationship_checks(
        documents(spark, data_dir),
        fixture_entries(spark, data_dir),
        forecast_log(spark, data_dir),
    )


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find played matches whose final score is inconsistent with their goal events or shots."""
    return rules.score_reconciliation(documents(spark, data_dir))


def cast_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, string-encoded and unparseable values per numeric field and season."""
    return profiles.cast_failure_profile(landings(spark, data_dir))


def section_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches that contain each section required for features, per league and season."""
    return profiles.section_completeness(documents(spark, data_dir))


def source_freshness(
    spark: SparkSession, data_dir: str, checked_at: str = "2025-05-01T18:15:00"
) -> DataFrame:
    """Report each league's data freshness at `checked_at`: warn after 12 hours, error after 24."""
    return lateness.source_freshness(
        landings(spark, data_dir), fixture_entries(spark, data_dir), checked_at
    )


def relanding_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List status, score and kick-off corrections from re-ingested documents."""
    return lateness.relanding_changes(documents(spark, data_dir))


def kickoff_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each change to a fixture's kick-off, with the time shift and advance notice."""
    return lateness.kickoff_changes(fixture_entries(spark, data_dir))


def result_publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long after kick-off each result appeared in the fixture list and as a document."""
    return lateness.result_publication_lag(
        fixture_entries(spark, data_dir), documents(spark, data_dir)
    )


def reprocessing_window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of final results that each candidate watermark or reprocessing window would have captured."""
    return lateness.reprocessing_window_coverage(documents(spark, data_dir))
