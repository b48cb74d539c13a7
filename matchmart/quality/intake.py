"""Validation of each landed file's body and source path, including superseded files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.documents.records import read_documents
from matchmart.features.games import RESULT_FIELDS
from matchmart.functions.paths import team_and_season_folders, trailing_id
from matchmart.functions.sql import case_when_sql
from matchmart.sources.tables import SplitOutputs, write_split_outputs

# Maps each quarantine reason to its SQL condition. The first matching reason is reported.
QUARANTINE_REASONS = {
    "empty": r"NOT well_formed AND coalesce(body, '') NOT RLIKE r'[^ \t\r\n]'",
    "malformed": "NOT well_formed",
    "not_object": "NOT is_object",
    "no_general": "NOT has_general",
    "no_match_id": "match_id IS NULL",
    "no_kickoff": "kickoff IS NULL",
    "bad_teams": "(home_team_id != away_team_id) IS NOT TRUE",
    "bad_score": "match_status = 'finished' AND (home_score >= 0 AND away_score >= 0) IS NOT TRUE",
}

# Conditions under which a file's path fails validation against its content. The first match sets `verdict`.
PATH_ERROR_CONDITIONS = {
    "unusable": "match_id IS NULL",
    "no_file_id": "file_match_id IS NULL",
    "id_mismatch": "file_match_id != match_id",
    "bad_layout": "team_folder IS NULL",
    "season_mismatch": "season != folder_season",
}


def quarantine(landings: DataFrame, path: str) -> SplitOutputs:
    """Write valid landings to the clean table and quarantine the rest with a `reason`, leaving bodies unchanged."""
    documents = read_documents(landings, "is_object", "has_general", *RESULT_FIELDS)
    classified_landings = documents.selectExpr(
        *landings.columns, "match_id", f"{case_when_sql(QUARANTINE_REASONS)} AS reason"
    )
    valid, rejected = write_split_outputs(classified_landings, "reason IS NULL", path)
    return SplitOutputs(valid.drop("reason"), rejected)


def source_path_audit(landings: DataFrame) -> DataFrame:
    """Parse the team, season and match id from each landing's path and validate the path against its content."""
    team, season = team_and_season_folders("source_file")
    path_columns = {
        "file_match_id": trailing_id("source_file"),
        "team_folder": team,
        "folder_season": season,
    }
    verdict = F.expr(case_when_sql({**PATH_ERROR_CONDITIONS, "ok": "true"})).alias(
        "verdict"
    )
    return (
        read_documents(landings, "season")
        .withColumns(path_columns)
        .select("landing_id", *path_columns, "match_id", verdict)
    )
