"""Builders for small test feeds. All teams, players and matches are synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SEASON = "2024/2025"

_ID = pa.int64()
_TEXT = pa.string()
_FLAG = pa.bool_()
_TIME = pa.timestamp("us", "UTC")
_TEAM_TYPE = pa.struct({"id": _TEXT, "name": _TEXT})
_STATUS_TYPE = pa.struct(
    {
        "utc_time": _TEXT,
        "started": _FLAG,
        "finished": _FLAG,
        "cancelled": _FLAG,
        "score_str": _TEXT,
    }
)
_TABLE_SCHEMAS = {
    "match_documents": dict(
        landing_id=_ID,
        source_league_id=_ID,
        source_file=_TEXT,
        loaded_at=_TIME,
        body=_TEXT,
    ),
    "fixture_entries": dict(
        entry_id=_ID,
        league_id=_ID,
        season=_TEXT,
        fetched_at=_TIME,
        fixture_id=_TEXT,
        round_name=_TEXT,
        home=_TEAM_TYPE,
        away=_TEAM_TYPE,
        status=_STATUS_TYPE,
    ),
    "team_configs": dict(
        config_file=_TEXT,
        team_id=_ID,
        team_name=_TEXT,
        league_id=_ID,
        league_name=_TEXT,
        seasons=pa.list_(_TEXT),
    ),
    "team_files": dict(file_name=_TEXT, content=_TEXT),
    "forecast_log": dict(
        forecast_id=_ID, match_id=_ID, model_name=_TEXT, issued_at=_TIME
    )
    | dict.fromkeys(("p_home", "p_draw", "p_away"), pa.float64()),
    "country_lines": dict(line_no=_ID, csv_line=_TEXT),
    "league_pages": dict(
        fetch_id=_ID, league_id=_ID, season=_TEXT, fetched_at=_TIME, body=_TEXT
    ),
}


def day(offset: float) -> datetime:
    """Return the timestamp `offset` days after 2024-08-01 00:00 UTC."""
    return datetime(2024, 8, 1, tzinfo=timezone.utc) + timedelta(days=offset)


def document(
    match_id: object,
    teams: Sequence[object] = (1, 2),
    score: Sequence[object] = (1, 0),
    on_day: float = 0,
    status: str = "finished",
    content: dict | None = None,
    **general: object,
) -> dict:
    """Build a match document. Extra keyword arguments add or override fields in its `general` section."""
    home, away = ({"id": team, "name": f"Team {team}"} for team in teams)
    defaults = {
        "matchId": match_id,
        "leagueId": 7,
        "leagueName": "Test League",
        "parentLeagueId": 7,
        "parentLeagueSeason": SEASON,
        "homeTeam": home,
        "awayTeam": away,
        "matchTimeUTCDate": day(on_day).isoformat(),
    }
    header = {
        "teams": [{**team, "score": goals} for team, goals in zip((home, away), score)],
        "status": {status: True},
    }
    return {"general": defaults | general, "header": header, "content": content or {}}


def starters(*players: object) -> dict:
    """Build a document's `content` section with only the home team's starters."""
    return {
        "lineup": {"homeTeam": {"id": 1, "name": "Team 1", "starters": list(players)}}
    }


def landing(
    landing_id: int,
    body: dict | str | None,
    on_day: float | None = None,
    **overrides: object,
) -> dict:
    """Build a match_documents row. `loaded_at` defaults to `day(landing_id)`."""
    return {
        "landing_id": landing_id,
        "source_league_id": 7,
        "source_file": f"raw/json/team/2024_2025/{landing_id}.json",
        "loaded_at": day(landing_id if on_day is None else on_day),
        "body": json.dumps(body) if isinstance(body, dict) else body,
    } | overrides


def entry(
    entry_id: int,
    fixture_id: object,
    teams: Sequence[object] = (1, 2),
    **status: object,
) -> dict:
    """Build a fixture_entries row with `fetched_at` set to `day(entry_id)`."""
    home, away = ({"id": str(team), "name": f"Team {team}"} for team in teams)
    return {
        "entry_id": entry_id,
        "league_id": 7,
        "season": SEASON,
        "fetched_at": day(entry_id),
        "fixture_id": str(fixture_id),
        "home": home,
        "away": away,
        "status": status,
    }


def make_league_page(
    fetch_id: int,
    payload: list | str | None,
    on_day: float | None = None,
    season: str = SEASON,
) -> dict:
    """Build a league_pages row from a fixture list or a raw body. `fetched_at` defaults to `day(fetch_id)`."""
    body = (
        json.dumps({"fixtures": {"allMatches": payload}})
        if isinstance(payload, list)
        else payload
    )
    fetched_at = day(fetch_id if on_day is None else on_day)
    return {
        "fetch_id": fetch_id,
        "league_id": 7,
        "season": season,
        "fetched_at": fetched_at,
        "body": body,
    }


def make_forecast(
    forecast_id: int,
    match_id: int | None,
    *probabilities: float | None,
    on_day: float = -1,
) -> dict:
    """Build a forecast_log row for model "m"."""
    metadata = {
        "forecast_id": forecast_id,
        "match_id": match_id,
        "model_name": "m",
        "issued_at": day(on_day),
    }
    return metadata | dict(zip(("p_home", "p_draw", "p_away"), probabilities))


def config(team_id: int, team_name: str | None, *seasons: str | None) -> dict:
    """Build a team_configs row."""
    return {
        "config_file": f"config/{team_name}.json",
        "team_id": team_id,
        "team_name": team_name,
        "league_id": 7,
        "seasons": list(seasons or [SEASON]),
    }


def _to_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(_TABLE_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame from `rows` using the schema of the named feed table."""
    return spark.createDataFrame(_to_arrow_table(name, rows))


def landed(spark: SparkSession, *bodies: dict | str | None) -> DataFrame:
    """Create a match_documents DataFrame with landing IDs 1, 2, ..., loaded on consecutive days."""
    return table(
        spark,
        "match_documents",
        [landing(landing_id, body) for landing_id, body in enumerate(bodies, 1)],
    )


def write_feed(feed_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Append one Parquet file to each feed table in `feed_dir`. Tables not in `tables` get a file with no rows."""
    for name in _TABLE_SCHEMAS:
        (feed_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])),
            feed_dir / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet",
        )
    return str(feed_dir)
