"""Incremental load strategies for match facts: merging new landings and reprocessing a date window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.documents.records import LANDING_ORDER, get_latest_records
from matchmart.features.games import read_result_records
from matchmart.functions.times import TimestampLike, timestamp_literal
from matchmart.sources.keyed import KeyedTable


def filter_by_load_time(
    landings: DataFrame,
    since: TimestampLike | None = None,
    before: TimestampLike | None = None,
) -> DataFrame:
    """Return the landings loaded at or after `since` and before `before`. Both bounds are optional."""
    if since is not None:
        landings = landings.filter(F.col("loaded_at") >= timestamp_literal(since))
    if before is not None:
        landings = landings.filter(F.col("loaded_at") < timestamp_literal(before))
    return landings


class MergedMatchFacts:
    """A fact table with one row per match, into which each run upserts only its own landings.

    Only a newer document replaces a row, so runs are idempotent and safe to interrupt. `inserted_run`
    is the first run that loaded the match and `updated_run` is the run that loaded its latest document.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            spark, path, ["match_id"], LANDING_ORDER, keep_least=["inserted_run"]
        )

    def merge(self, landings: DataFrame, run_number: int) -> None:
        """Upsert `landings`: insert new matches and update existing ones that have a newer document."""
        self._table.upsert(self._records(landings, run_number))

    def full_refresh(self, landings: DataFrame, run_number: int) -> None:
        """Rebuild the table from `landings` alone."""
        self._table.replace(self._records(landings, run_number))

    def read(self) -> DataFrame:
        """Read the fact table."""
        return self._table.read()

    @staticmethod
    def _records(landings: DataFrame, run_number: int) -> DataFrame:
        return read_result_records(landings).withColumns(
            dict.fromkeys(("inserted_run", "updated_run"), F.lit(run_number))
        )


class ReprocessedMatchFacts:
    """A fact table with one row per match that handles late-arriving data by reprocessing only recent matches."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, ["match_id"])

    def exists(self) -> bool:
        """Return whether the table has been built."""
        return self._table.exists()

    def build(self, landings: DataFrame) -> None:
        """Build the table from `landings`, with no row marked as `reprocessed`."""
        self._table.replace(
            get_latest_records(read_result_records(landings)).withColumn(
                "reprocessed", F.lit(False)
            )
        )

    def reprocess(self, landings: DataFrame, start: TimestampLike) -> None:
        """Upsert the latest record of each match whose stored or latest kick-off is at or after `start`.

        The stored kick-off is checked too, because a correction may move a match out of the window.
        """
        is_recent = F.col("kickoff") >= timestamp_literal(start)
        stored_recent_matches = (
            self._table.read()
            .filter(is_recent)
            .select("match_id", F.lit(True).alias("reprocessed"))
        )
        self._table.upsert(
            get_latest_records(read_result_records(landings))
            .join(stored_recent_matches, "match_id", "left")
            .withColumn("reprocessed", F.col("reprocessed") | is_recent)
            .filter("reprocessed")
        )

    def read(self) -> DataFrame:
        """Read the fact table."""
        return self._table.read()
