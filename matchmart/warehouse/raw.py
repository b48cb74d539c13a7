"""Raw-layer tables of full documents: all landings, the latest landing per match, and a typed copy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.documents.cursor import ROOT_PATH
from matchmart.documents.records import (
    LANDING_ORDER,
    read_documents,
    read_valid_records,
)
from matchmart.documents.sections import ROLE_LISTS
from matchmart.functions.outcomes import SIDES
from matchmart.functions.paths import trailing_id
from matchmart.functions.values import from_text
from matchmart.session import materialize
from matchmart.sources.bodies import with_bodies
from matchmart.sources.tables import SplitOutputs, Table, write_split_outputs
from matchmart.warehouse.model import Model

_IDENTITY_FIELDS = ("match_id", "match_name", "match_round")
_DESCRIPTION_FIELDS = (
    *(
        f"{part}_color_{mode}_{side}"
        for part in ("team", "font")
        for mode in ("dark", "light")
        for side in SIDES
    ),
    "league_id",
    "league_name",
    "league_round_name",
    "parent_league_id",
    "parent_league_name",
    "country_code",
    "home_team_id",
    "home_team_name",
    "away_team_id",
    "away_team_name",
    "coverage_level",
    "match_time_utc",
    "kickoff",
    "started",
    "finished",
)


def _select_raw_columns(documents: DataFrame, *extra_columns: str) -> DataFrame:
    return documents.select(
        "landing_id",
        "source_file",
        "loaded_at",
        trailing_id("source_file").alias("file_match_id"),
        *_IDENTITY_FIELDS,
        from_text("match_round", "int").alias("round_number"),
        *_DESCRIPTION_FIELDS,
        *extra_columns,
    )


def raw_matches(documents: DataFrame) -> DataFrame:
    """Return the extracted columns for every landing with a `general` object, including superseded landings."""
    return _select_raw_columns(documents.filter("has_general"))


RAW_MATCHES = Model(
    "raw_matches", raw_matches, ("has_general", *_IDENTITY_FIELDS, *_DESCRIPTION_FIELDS)
)


def load_raw_matches(landings: DataFrame, path: str) -> SplitOutputs:
    """Write each landing's `body` and extracted columns, quarantining landings without `general`."""
    raw_df = _select_raw_columns(
        read_documents(landings, *RAW_MATCHES.needs), "has_general", "body"
    )
    return write_split_outputs(raw_df, "has_general", path)


def store_current_documents(landings: DataFrame, path: str) -> DataFrame:
    """Write each match's latest landing in full and return counts of its landings, paths and distinct bodies.

    To avoid shuffling bodies, they are compared by SHA-256 hash and fetched only for the selected landings.
    """
    metadata_columns = [
        name for name in landings.columns if name not in (*LANDING_ORDER, "body")
    ]
    hashed_df = landings.withColumn("body_hash", F.unhex(F.sha2("body", 256)))
    history_aggs = {
        "first_loaded_at": F.min("loaded_at"),
        "landings": F.count("*"),
        "source_files": F.count_distinct("source_file"),
        "distinct_bodies": F.count_distinct("body_hash"),
    }
    latest_landing = F.max(F.struct(*LANDING_ORDER, *metadata_columns)).alias("newest")
    by_match = read_valid_records(hashed_df, *metadata_columns, "body_hash").groupBy(
        "match_id"
    )
    summary_df = materialize(
        by_match.agg(
            latest_landing, *(agg.alias(name) for name, agg in history_aggs.items())
        )
    )
    Table(landings.sparkSession, path).replace(
        with_bodies(summary_df.select("match_id", "newest.*"), landings)
    )
    return summary_df.select(
        "match_id",
        "newest.landing_id",
        "newest.source_file",
        "newest.loaded_at",
        *history_aggs,
    )


def store_typed_documents(landings: DataFrame, path: str) -> SplitOutputs:
    """Write each valid landing as a nested `document` in the declared schema. Rejected rows keep their `body`."""
    parsed_df = read_documents(landings, "kickoff", document=ROOT_PATH).selectExpr(
        "landing_id",
        "source_file",
        "loaded_at",
        "match_id",
        "kickoff",
        "document",
        "if(match_id IS NULL, body, NULL) AS body",
    )
    typed_df, rejected_df = write_split_outputs(parsed_df, "match_id IS NOT NULL", path)
    return SplitOutputs(
        typed_df.drop("body"),
        rejected_df.select("landing_id", "source_file", "loaded_at", "body"),
    )


def summarise_typed_documents(typed_df: DataFrame) -> DataFrame:
    """Summarise each typed document using only plain column paths, as an analyst's query would."""

    def non_null_count_sql(*array_exprs: str) -> str:
        return " + ".join(
            f"bigint(coalesce(array_size(array_compact({expr})), 0))"
            for expr in array_exprs
        )

    content = "document.content"
    facts = "document.content.matchFacts"
    lineup_paths = [
        f"{content}.lineup.{side}Team.{field}"
        for side in SIDES
        for field in ROLE_LISTS.values()
    ]
    return typed_df.selectExpr(
        "landing_id",
        "match_id",
        "kickoff",
        f"{facts}.infoBox.Stadium.name AS stadium_name",
        f"{facts}.infoBox.Attendance.number AS attendance",
        "coalesce(document.header.teams.id, array()) AS header_team_ids",
        "coalesce(document.header.teams.score, array()) AS header_scores",
        f"{non_null_count_sql(*lineup_paths)} AS lineup_entries",
        f"{non_null_count_sql(f'{content}.shotmap.shots')} AS shots",
        f"{non_null_count_sql(f'{facts}.events.events')} AS events",
        f"{non_null_count_sql(f'map_values({content}.playerStats)')} AS player_stat_records",
        f"{non_null_count_sql(f'flatten(array_compact({facts}.teamForm))')} AS form_entries",
    )
