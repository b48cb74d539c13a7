"""Helpers for the landing layout `raw/json/{team}/{season with _}/{match id}.json` and other file name conventions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchmart.functions.values import from_text

LANDING_PREFIX = "raw/json/"
_LANDING_PATH_PATTERN = rf"\A{LANDING_PREFIX}([^/]+)/([^/]+)/[^/]+\z"


def season_token(season: str) -> Column:
    """Format a season as a folder name: 2024/2025 becomes 2024_2025."""
    return F.translate(season, "/", "_")


def landing_folder(team_name: str, season: str) -> Column:
    """Build the landing folder path for a team and season; null if the team name is null."""
    return F.concat(F.lit(LANDING_PREFIX), team_name, F.lit("/"), season_token(season))


def landing_key(team_name: str, season: str, match_id: str) -> Column:
    """Build the landing path for a match document."""
    file_name = F.concat(F.col(match_id).cast("string"), F.lit(".json"))
    return F.concat(landing_folder(team_name, season), F.lit("/"), file_name)


def team_and_season_folders(path: str) -> tuple[Column, Column]:
    """Extract the team and season from a landing path; both are null if it doesn't match the layout."""
    is_landing_path = F.col(path).rlike(_LANDING_PATH_PATTERN)
    team, season = (
        F.when(is_landing_path, F.regexp_extract(path, _LANDING_PATH_PATTERN, group))
        for group in (1, 2)
    )
    return team, F.translate(season, "_", "/")


def trailing_id(path: str) -> Column:
    """Extract the numeric id directly before the ".json" suffix; null if it is missing or overflows a bigint."""
    return from_text(
        rf"regexp_extract({path}, r'(?<![0-9])([0-9]+)\.json\z', 1)", "bigint"
    )


def leading_id(path: str) -> Column:
    """Extract the numeric id between a path's first "/" (or its start) and the next "_", as in teams/12_name.json."""
    relative_path = f"substr({path}, instr({path}, '/') + 1)"
    return from_text(rf"regexp_extract({relative_path}, r'\A([^_]*)_', 1)", "bigint")


def file_stem(path: str) -> Column:
    """Return the last path segment with every ".json" removed."""
    return F.replace(F.substring_index(path, "/", -1), F.lit(".json"), F.lit(""))
