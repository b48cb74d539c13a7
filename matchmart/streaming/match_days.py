"""Finished matches windowed by UTC kick-off day, with two policies for late data.

`count_matches` keeps every window open and flags late arrivals. `close_match_days` closes each window with a
watermark and queues later documents for reprocessing. A landing is on time if it was loaded before its window's
end plus `lateness`.
"""

from __future__ import annotations

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.documents.records import LANDING_ORDER, read_valid_records
from matchmart.functions.outcomes import match_result
from matchmart.functions.sql import case_when_sql
from matchmart.functions.times import shift_timestamp, utc_epoch_day, utc_midnight
from matchmart.operators.skew import materialize_distinct_keys, hot_key_join
from matchmart.session import run_concurrently, materialize
from matchmart.sources.folders import VersionedFolder
from matchmart.sources.keyed import DAYS_PER_PARTITION, KeyedTable, by_time
from matchmart.streaming.runs import for_each_batch
from matchmart.warehouse.staging import TEAM_IDS

ALLOWED_LATENESS = timedelta(days=3)
_DAY = timedelta(days=1)
_MATCH_DAY_KEY = ["window_start", "match_id"]
_IS_RESULT = "match_status = 'finished' AND kickoff IS NOT NULL"

# Sentinel bounds, in days since the Unix epoch, outside the range of any kick-off.
_FIRST_DAY, _LAST_DAY = -(2**30), 2**30


def _assign_daily_windows(
    landings: DataFrame, lateness: timedelta, *fields: str
) -> DataFrame:
    return (
        read_valid_records(landings, "match_status", "kickoff", *fields)
        .withColumn("window_start", utc_midnight("kickoff"))
        .withColumn(
            "on_time",
            F.col("loaded_at") < shift_timestamp("window_start", _DAY + lateness),
        )
    )


def count_matches(
    landings: DataFrame, root: str, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Maintain landing and distinct match counts per league and day, in total and by lateness.

    Streaming doesn't support distinct counts, so the state counts landings per match, which also pre-aggregates
    hot keys before the shuffle. Each batch upserts the changed matches and re-aggregates only their days.
    """
    day_key = ["window_start", "source_league_id"]
    match_table = KeyedTable(
        landings.sparkSession,
        f"{root}/daily_matches",
        [*day_key, "match_id"],
        partitioning=by_time,
    )
    daily_table = KeyedTable(
        landings.sparkSession, f"{root}/daily_counts", day_key, partitioning=by_time
    )

    def aggregate_daily_counts(days: DataFrame | None) -> DataFrame:
        grouped_matches = match_table.read(days).groupBy(
            "source_league_id", "window_start"
        )
        return grouped_matches.agg(
            shift_timestamp("window_start", _DAY).alias("window_end"),
            F.sum("landings").alias("landings"),
            F.sum("late_landings").alias("late_landings"),
            F.count("*").alias("matches"),
            F.expr("count_if(late_landings < landings) AS on_time_matches"),
        )

    def process_batch(batch_df: DataFrame) -> None:
        daily_table.recompute(
            aggregate_daily_counts, match_table.upsert(batch_df), day_key
        )

    landing_counts = (
        _assign_daily_windows(landings, lateness, "source_league_id")
        .filter(_IS_RESULT)
        .groupBy(*match_table.key)
        .agg(
            F.count("*").alias("landings"),
            F.expr("count_if(NOT on_time) AS late_landings"),
        )
    )
    for_each_batch(landing_counts, root, "daily_counts", process_batch)
    return daily_table.read()


class MatchDayOutputs(NamedTuple):
    """Results by disposition: `published` as final, `queued` for reprocessing, or in a window that is still `open`."""

    published: DataFrame
    queued: DataFrame
    open: DataFrame


class _MatchDayState:
    """State of `close_match_days`: the watermark, each match's latest accepted document, and the two output tables.

    No updates are accepted for a match whose result is on a closed day, so that result is the published one. The
    watermark advances last and the queue keeps a landing's first reason, so a batch can be retried after any step.
    """

    def __init__(self, spark: SparkSession, root: str, lateness: timedelta) -> None:
        self.published = KeyedTable(
            spark, f"{root}/published", _MATCH_DAY_KEY, partitioning=by_time
        )
        self.queue = KeyedTable(
            spark, f"{root}/queue", ["match_id", "landing_id"], ["loaded_at"]
        )
        self._matches = KeyedTable(
            spark, f"{root}/admitted", ["match_id"], LANDING_ORDER
        )
        self._calendar = KeyedTable(
            spark, f"{root}/calendar", _MATCH_DAY_KEY, partitioning=by_time
        )
        self._watermarks = VersionedFolder(spark, f"{root}/watermark")
        self._lateness = lateness

    def first_open_day(self) -> int:
        """Return the epoch day containing the watermark. All earlier days are closed."""
        return next(
            (commit["day"] for _, commit in self._watermarks.committed()), _FIRST_DAY
        )

    def results(self, start_day: int, end_day: int) -> DataFrame:
        """Return the matches whose latest accepted document is a result in the range [`start_day`, `end_day`)."""
        in_range = (utc_epoch_day("window_start") >= start_day) & (
            utc_epoch_day("window_start") < end_day
        )
        days = self._calendar.read(
            partitions=range(
                start_day // DAYS_PER_PARTITION, end_day // DAYS_PER_PARTITION + 1
            )
        )
        return (
            self._matches.read(
                materialize_distinct_keys(days.filter(in_range), "match_id")
            )
            .filter(_IS_RESULT)
            .filter(in_range)
        )

    def take_in(self, records: DataFrame) -> None:
        """Accept or queue each record, publish any newly closed days, and advance the watermark."""
        watermark_day = self.first_open_day()
        classified_df = self._judged(records, watermark_day)
        accepted_df = classified_df.filter("reason IS NULL")
        results = accepted_df.filter(_IS_RESULT)
        updates_by_table = {
            self.queue: classified_df.filter("reason IS NOT NULL"),
            self._matches: accepted_df,
            self._calendar: results.select(*_MATCH_DAY_KEY).distinct(),
        }
        run_concurrently(
            records.sparkSession,
            lambda table: table.upsert(updates_by_table[table]),
            updates_by_table,
        )
        watermark_df = results.select(
            F.greatest(
                utc_epoch_day(shift_timestamp(F.max("kickoff"), -self._lateness)),
                F.lit(watermark_day),
            )
        )
        new_watermark_day = watermark_df.first()[0]
        if new_watermark_day > watermark_day or not self.published.exists():
            self.published.upsert(self.results(watermark_day, new_watermark_day))
            latest_version, _ = next(self._watermarks.committed(), (0, None))
            self._watermarks.commit(latest_version + 1, day=new_watermark_day)

    def _judged(self, records: DataFrame, watermark_day: int) -> DataFrame:
        """Materialize the records with a `reason` for queueing each, or null if it is accepted.

        Stale and duplicate records are no-ops, so they skip the watermark and already-published checks.
        """
        is_closed = F.expr(_IS_RESULT) & (utc_epoch_day("window_start") < watermark_day)
        version = F.struct(*LANDING_ORDER)
        if self._matches.exists():
            records = materialize(records)
            existing_df = self._matches.read(
                materialize_distinct_keys(records, "match_id")
            )
            existing_df = existing_df.select(
                "match_id",
                version.alias("known_version"),
                is_closed.alias("is_published"),
            )
            flagged_df = hot_key_join(
                records, existing_df, ["match_id"], spread_by=["landing_id"], how="left"
            )
            flagged_df = flagged_df.withColumn(
                "is_news", F.coalesce(version > F.col("known_version"), F.lit(True))
            )
        else:
            flagged_df = records.withColumns(
                {"is_news": F.lit(True), "is_published": F.lit(False)}
            )
        reasons = {
            "landed_late": "NOT on_time",
            "dated_ahead": f"{_IS_RESULT} AND loaded_at < window_start",
            "behind_watermark": "is_news AND is_closed",
            "already_published": "is_news AND is_published",
        }
        columns = [
            *records.drop("on_time").columns,
            f"{case_when_sql(reasons)} AS reason",
        ]
        return materialize(
            flagged_df.withColumn("is_closed", is_closed).selectExpr(*columns)
        )


def close_match_days(
    landings: DataFrame, root: str, lateness: timedelta = ALLOWED_LATENESS
) -> MatchDayOutputs:
    """Publish each match's result once, when the watermark passes its day, and queue later arrivals.

    The watermark trails the latest result's kick-off by `lateness`. While a day is open, a match's latest document
    wins, so a cancellation retracts the result and a new kick-off moves it. Spark's built-in watermark would silently
    drop late rows, so this job stores its own and queues such landings, of any status, with the first matching reason:

    - landed_late: it was loaded after its own day's end plus `lateness`;
    - dated_ahead: it is a result dated after its own landing day, which would close days prematurely;
    - behind_watermark: it is a new result on a closed day;
    - already_published: it is any other change to a published match.
    """
    state = _MatchDayState(landings.sparkSession, root, lateness)
    records = _assign_daily_windows(
        landings, lateness, "league_id", *TEAM_IDS, "home_score", "away_score"
    )
    for_each_batch(
        records.withColumn("result", match_result()), root, "match_days", state.take_in
    )
    return MatchDayOutputs(
        state.published.read(),
        state.queue.read(),
        state.results(state.first_open_day(), _LAST_DAY),
    )
