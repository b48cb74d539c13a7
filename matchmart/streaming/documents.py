"""Tables updated incrementally from a stream of landings.

Each job takes the stream and a `root` for its tables and checkpoints, processes all available data, and returns
the output table. Results are independent of batch size, batch order and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchmart.documents.records import (
    LANDING_ORDER,
    read_documents,
    read_valid_records,
)
from matchmart.documents.sections import LINEUP
from matchmart.features.games import read_result_records
from matchmart.functions.outcomes import match_result
from matchmart.functions.times import utc_date
from matchmart.sources.keyed import KeyedTable
from matchmart.streaming.runs import append_to_files, for_each_batch


def append_raw_matches(landings: DataFrame, root: str) -> DataFrame:
    """Append each landing, body unchanged, to the "raw" `destination` if it is valid, otherwise to "quarantine".

    Both destinations are partitions of one sink, so each batch commits to them atomically.
    """
    routed_df = read_documents(landings, "kickoff", "match_status").selectExpr(
        *landings.columns,
        "nvl2(match_id, 'raw', 'quarantine') AS destination",
        "match_id",
        "nvl2(match_id, kickoff, NULL) AS kickoff",
        "nvl2(match_id, match_status, NULL) AS match_status",
        "bigint(octet_length(body)) AS body_bytes",
    )
    return append_to_files(
        routed_df.withColumn("load_date", utc_date("loaded_at")),
        root,
        "landings",
        "destination",
    )


def upsert_match_facts(landings: DataFrame, root: str) -> DataFrame:
    """Upsert one row per match from its latest document. Older documents that arrive out of order are ignored."""
    facts_table = KeyedTable(
        landings.sparkSession, f"{root}/match_facts", ["match_id"], LANDING_ORDER
    )
    records = read_result_records(landings, "league_id").withColumn(
        "result", match_result()
    )
    for_each_batch(records, root, "match_facts", facts_table.upsert)
    return facts_table.read()


def replace_lineups(landings: DataFrame, root: str) -> DataFrame:
    """Replace each match's lineup entries with those from its latest document.

    A match's entries are stored as one array, so a single upsert replaces them all. An empty array is
    retained as a tombstone, which prevents an older document from restoring deleted entries.
    """
    lineups_table = KeyedTable(
        landings.sparkSession, f"{root}/lineups", ["match_id"], LANDING_ORDER
    )
    lineup_section = LINEUP.only("team_id", "player_id", "player_name", "rating")
    for_each_batch(
        read_valid_records(landings, lineup_section),
        root,
        "lineups",
        lineups_table.upsert,
    )
    entries = lineup_section.rows(lineups_table.read(), "match_id", "landing_id")
    return entries.select(
        "match_id", "side", "role", "entry_no", "landing_id", *lineup_section.fields
    )
