"""Track fixture completions from a stream of fixture list entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.extraction.fixtures import (
    ENTRY_ORDER,
    filter_valid_entries,
    is_entry_finished,
)
from matchmart.sources.keyed import KeyedTable
from matchmart.streaming.runs import for_each_batch


def record_completions(entries: DataFrame, root: str) -> DataFrame:
    """Record each fixture's first finished entry and whether that status has since been withdrawn.

    The state is two minima and a maximum per fixture, so duplicates and arrival order don't affect it.
    """
    completions_table = KeyedTable(
        entries.sparkSession, f"{root}/completions", ["match_id"]
    )
    entry_struct = F.struct(*ENTRY_ORDER, "league_id", "season", "status.score_str")
    updates_df = (
        filter_valid_entries(entries)
        .select("*", is_entry_finished())
        .groupBy("match_id")
        .agg(
            F.min(F.when(F.col("finished"), entry_struct)).alias("completing"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max(F.struct(*ENTRY_ORDER, "finished")).alias("latest"),
        )
        .filter("completing IS NOT NULL")
        .selectExpr(
            "match_id",
            "completing.entry_id",
            "completing.league_id",
            "completing.season",
            "first_seen_at",
            "completing.fetched_at AS completed_at",
            "completing.score_str",
            "NOT latest.finished AS withdrawn",
        )
    )
    for_each_batch(updates_df, root, "completions", completions_table.upsert)
    return completions_table.read()
