"""Feed latency and change frequency metrics, used to choose a watermark or reprocessing window."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.documents.records import LANDING_ORDER, read_valid_records
from matchmart.extraction.fixtures import (
    ENTRY_ORDER,
    filter_valid_entries,
    parse_kickoff,
)
from matchmart.features.games import IS_PLAYED, read_result_records
from matchmart.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    TimestampLike,
    timestamp_literal,
    seconds_between,
)
from matchmart.operators.latest import get_latest_per_key
from matchmart.operators.timeline import Timeline

WARN_AFTER = timedelta(hours=12)
ERROR_AFTER = timedelta(hours=24)
WINDOW_DAYS = (1, 2, 3, 7, 14, 30)


def source_freshness(
    landings: DataFrame,
    entries: DataFrame,
    checked_at: TimestampLike,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return the latest row's age at `checked_at` per source and league, with a pass, warn or error status."""
    arrival_times = landings.selectExpr(
        "'match_documents' AS source_name",
        "source_league_id AS league_id",
        "loaded_at AS seen_at",
    ).unionByName(
        entries.selectExpr(
            "'fixture_entries' AS source_name", "league_id", "fetched_at AS seen_at"
        )
    )
    age = F.col("age_seconds")
    status = F.when(age > error_after.total_seconds(), "error").when(
        age > warn_after.total_seconds(), "warn"
    )
    return (
        arrival_times.filter(F.col("seen_at") <= timestamp_literal(checked_at))
        .groupBy("source_name", "league_id")
        .agg(F.max("seen_at").alias("last_seen_at"))
        .withColumn(
            "age_seconds",
            seconds_between("last_seen_at", timestamp_literal(checked_at)),
        )
        .withColumn("freshness", status.otherwise("pass"))
    )


def relanding_changes(landings: DataFrame) -> DataFrame:
    """Return landings that changed a match's status, score or kick-off, with the old and new values."""
    tracked_fields = {
        "status": "match_status",
        "home_score": "home_score",
        "away_score": "away_score",
        "kickoff": "kickoff",
    }
    state = F.struct(*tracked_fields.values())
    timeline = Timeline.of(
        read_valid_records(landings, *tracked_fields.values()),
        ["match_id"],
        LANDING_ORDER,
    )
    change_exprs = [
        (f"old.{field} AS old_{name}", f"{field} AS new_{name}")
        for name, field in tracked_fields.items()
    ]
    return (
        timeline.previous(old=state, previous_landing_id=F.col("landing_id"))
        .rows.filter(F.col("old") != state)
        .selectExpr(
            "landing_id",
            "match_id",
            "previous_landing_id",
            "loaded_at",
            *chain(*change_exprs),
        )
    )


def kickoff_changes(entries: DataFrame) -> DataFrame:
    """Return each change to a fixture's listed kick-off, with the time shift and advance notice in seconds."""
    kickoffs = filter_valid_entries(entries).select(
        "match_id", *ENTRY_ORDER, "league_id", parse_kickoff()
    )
    changes = (
        Timeline.of(kickoffs, ["match_id"], ENTRY_ORDER)
        .previous(old_kickoff=F.col("kickoff"))
        .transform(lambda df: df.filter("kickoff != old_kickoff"))
        .totals(earlier_changes=F.lit(1))
    )
    return changes.rows.select(
        "match_id",
        F.expr("int(earlier_changes + 1) AS change_no"),
        "league_id",
        F.col("fetched_at").alias("noticed_at"),
        "old_kickoff",
        F.col("kickoff").alias("new_kickoff"),
        seconds_between("old_kickoff", "kickoff").alias("shift_seconds"),
        seconds_between("fetched_at", F.least("old_kickoff", "kickoff")).alias(
            "notice_seconds"
        ),
    )


def result_publication_lag(entries: DataFrame, landings: DataFrame) -> DataFrame:
    """Return the lag from kick-off to the first fixture entry and the first landing that report a match as finished.

    Includes every fixture that was ever listed as finished.
    """
    order_key = f"struct({', '.join(ENTRY_ORDER)})"
    finished_fixtures = (
        filter_valid_entries(entries)
        .select(
            "match_id", *ENTRY_ORDER, "league_id", "status.finished", parse_kickoff()
        )
        .groupBy("match_id")
        .agg(
            F.expr(f"max_by(league_id, {order_key}) AS league_id"),
            F.expr(
                f"max_by(kickoff, {order_key}) FILTER (WHERE kickoff IS NOT NULL) AS kickoff"
            ),
            F.expr("min(fetched_at) FILTER (WHERE finished) AS listed_at"),
        )
        .filter("listed_at IS NOT NULL")
    )
    first_result_landings = (
        read_valid_records(landings, "match_status")
        .filter("match_status = 'finished'")
        .groupBy("match_id")
        .agg(F.min("loaded_at").alias("landed_at"))
    )
    lag_columns = {
        f"{stage}_lag_seconds": seconds_between("kickoff", f"{stage}_at")
        for stage in ("listed", "landed")
    }
    return finished_fixtures.join(
        first_result_landings, "match_id", "left"
    ).withColumns(lag_columns)


def reprocessing_window_coverage(
    landings: DataFrame, window_days: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Return the fraction of played matches finalised within each window, per league.

    Windows are measured in days from kick-off. A match is finalised by the last landing that changes its status or
    score.
    """
    state = F.struct("match_status", "home_score", "away_score")
    timeline = Timeline.of(
        read_result_records(landings, "parent_league_id"), ["match_id"], LANDING_ORDER
    )
    changed_at = F.when(~state.eqNullSafe(F.col("before")), F.col("loaded_at"))
    changes = (
        timeline.previous(before=state)
        .rows.withColumn("settled_at", changed_at)
        .drop("before")
    )
    matches = get_latest_per_key(
        changes, ["match_id"], LANDING_ORDER, settled_at=F.max("settled_at")
    ).filter(IS_PLAYED)
    lag_micros_sql = "unix_micros(settled_at) - unix_micros(kickoff)"
    window_counts_sql = ", ".join(
        f"{days}, count_if({lag_micros_sql} <= {days * SECONDS_PER_DAY * MICROS_PER_SECOND})"
        for days in window_days
    )
    return (
        matches.groupBy("parent_league_id")
        .agg(
            F.count("*").alias("matches"),
            F.expr(f"map({window_counts_sql}) AS by_window"),
        )
        .selectExpr("*", "explode(by_window) AS (window_days, settled)")
        .selectExpr(
            "parent_league_id",
            "window_days",
            "matches",
            "settled",
            "settled / matches AS settled_share",
        )
    )
