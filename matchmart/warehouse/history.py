"""Slowly changing dimension (SCD Type 2) history for fixtures and players' clubs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.documents import sections
from matchmart.documents.records import read_latest_matches
from matchmart.extraction.fixtures import filter_valid_entries
from matchmart.operators.timeline import Timeline
from matchmart.sources.keyed import KeyedTable

TRACKED_COLUMNS = ("utc_time", "started", "finished", "cancelled", "score_str")


def build_fixture_versions(snapshots: DataFrame) -> DataFrame:
    """Return one row per interval in which a fixture's tracked columns were unchanged.

    `snapshots` must have at most one row per `match_id` and `fetched_at`.
    """
    tracked_values = F.struct(*TRACKED_COLUMNS)
    change_timeline = (
        Timeline.of(
            snapshots.select("match_id", "fetched_at", *TRACKED_COLUMNS),
            ["match_id"],
            ["fetched_at"],
        )
        .previous(before=tracked_values)
        .transform(
            lambda df: df.filter(~tracked_values.eqNullSafe(F.col("before"))).drop(
                "before"
            )
        )
        .totals(earlier_versions=F.lit(1))
        .following(valid_to=F.col("fetched_at"))
    )
    return change_timeline.rows.selectExpr(
        "match_id",
        "int(earlier_versions + 1) AS version_no",
        *TRACKED_COLUMNS,
        "fetched_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


class FixtureHistory:
    """The SCD Type 2 history of every fixture, updated incrementally with each fetch.

    Snapshots are stored alongside the versions, because a late-arriving fetch can split or merge versions that
    are already closed. Only the fixtures present in a batch are recomputed.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._sightings = KeyedTable(
            spark, f"{root}/sightings", ["match_id", "fetched_at"], ["entry_id"]
        )
        self._versions = KeyedTable(
            spark, f"{root}/versions", ["match_id", "version_no"]
        )

    def apply(self, entries: DataFrame) -> None:
        """Merge fixture entries into the history, however late they arrive. This operation is idempotent."""
        snapshots = filter_valid_entries(entries).select(
            "match_id",
            "fetched_at",
            "entry_id",
            *(f"status.{name}" for name in TRACKED_COLUMNS),
        )
        changes = self._sightings.upsert(snapshots)
        self._versions.recompute(
            lambda keys: build_fixture_versions(self._sightings.read(keys)),
            changes,
            ["match_id"],
        )

    def read(self) -> DataFrame:
        """Return all versions of all fixtures."""
        return self._versions.read()


def player_club_spells(landings: DataFrame) -> DataFrame:
    """Group each player's consecutive lineup entries for one team into spells. Rejoining a team starts a new spell."""
    lineup_section = sections.LINEUP.only("player_id", "team_id")
    lineup_entries = (
        lineup_section.rows(
            read_latest_matches(landings, "kickoff", lineup_section),
            "match_id",
            "kickoff",
        )
        .select("player_id", "kickoff", "match_id", "team_id")
        .dropna()
        .distinct()
    )
    next_team_differs = F.col("next.team_id") != F.col("team_id")
    player_timeline = (
        Timeline.of(lineup_entries, ["player_id"], ["kickoff", "match_id", "team_id"])
        .following(next=F.struct("team_id", "kickoff"))
        .totals(earlier_moves=next_team_differs.cast("int"))
    )
    return player_timeline.rows.groupBy(
        "player_id", F.expr("int(earlier_moves + 1) AS spell_no"), "team_id"
    ).agg(
        F.min("kickoff").alias("valid_from"),
        F.max("kickoff").alias("last_listed_at"),
        F.max(F.when(next_team_differs, F.col("next.kickoff"))).alias("valid_to"),
        F.count("*").alias("listings"),
    )
