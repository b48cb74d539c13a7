"""Match-level fields and their source paths in the match document."""

from __future__ import annotations

from matchmart.documents.cursor import Field, combine_paths, coalesce_paths
from matchmart.functions.sql import case_when_sql
from matchmart.functions.values import from_text_sql

# Status flags in order of precedence. A match with none of them set is scheduled.
STATUS_FLAGS = ("finished", "started", "cancelled")
STATUSES = (*STATUS_FLAGS, "scheduled")

_STADIUM = "content.matchFacts.infoBox.Stadium"
_REFEREE = "content.matchFacts.infoBox.Referee"
_SEO_EVENT = "seo.eventJSONLD"


def _kickoff_sql(time: str, display_text: str) -> str:
    return f"coalesce({time}, {from_text_sql(display_text, 'timestamp')})"


def _match_status_sql(*flags: str) -> str:
    return case_when_sql(dict(zip(STATUSES, (*flags, "true"))))


def _starter_ids(team: str) -> Field:
    return combine_paths(
        lambda entries, ids: f"coalesce(filter({ids}, (id, index) -> {entries}[index] IS NOT NULL), array())",
        f"content.lineup.{team}.starters.@",
        f"content.lineup.{team}.starters.*.id",
    )


MATCH_FIELDS: dict[str, Field | str] = {
    "is_object": combine_paths("{} IS NOT NULL".format, "@"),
    "has_general": combine_paths("{} IS NOT NULL".format, "general.@"),
    "match_id": "general.matchId",
    "match_name": "general.matchName",
    "match_round": "general.matchRound",
    "coverage_level": "general.coverageLevel",
    "league_id": "general.leagueId",
    "league_name": "general.leagueName",
    "league_round_name": "general.leagueRoundName",
    "country_code": "general.countryCode",
    "parent_league_id": "general.parentLeagueId",
    "parent_league_name": "general.parentLeagueName",
    "season": "general.parentLeagueSeason",
    "home_team_id": "general.homeTeam.id",
    "home_team_name": "general.homeTeam.name",
    "away_team_id": "general.awayTeam.id",
    "away_team_name": "general.awayTeam.name",
    "match_time_utc": "general.matchTimeUTC",
    "kickoff": combine_paths(
        _kickoff_sql, "general.matchTimeUTCDate", "general.matchTimeUTC"
    ),
    "started": "general.started",
    "finished": "general.finished",
    "team_color_dark_home": "general.teamColors.darkMode.home",
    "team_color_dark_away": "general.teamColors.darkMode.away",
    "team_color_light_home": "general.teamColors.lightMode.home",
    "team_color_light_away": "general.teamColors.lightMode.away",
    "font_color_dark_home": "general.teamColors.fontDarkMode.home",
    "font_color_dark_away": "general.teamColors.fontDarkMode.away",
    "font_color_light_home": "general.teamColors.fontLightMode.home",
    "font_color_light_away": "general.teamColors.fontLightMode.away",
    "home_score": "header.teams.0.score",
    "away_score": "header.teams.1.score",
    "match_status": combine_paths(
        _match_status_sql, *(f"header.status.{flag}" for flag in STATUS_FLAGS)
    ),
    "awarded": "header.status.awarded",
    "referee": coalesce_paths(f"{_REFEREE}.text", f"{_REFEREE}.name"),
    "home_formation": "content.lineup.homeTeam.formation",
    "away_formation": "content.lineup.awayTeam.formation",
    "home_lineup": _starter_ids("homeTeam"),
    "away_lineup": _starter_ids("awayTeam"),
    "stadium_name": f"{_STADIUM}.name",
    "stadium_city": coalesce_paths(
        f"{_SEO_EVENT}.location.address.addressLocality", f"{_STADIUM}.city"
    ),
    "stadium_country": f"{_STADIUM}.country",
    "stadium_lat": coalesce_paths(
        f"{_SEO_EVENT}.location.latitude", f"{_SEO_EVENT}.latitude", f"{_STADIUM}.lat"
    ),
    "stadium_lon": coalesce_paths(
        f"{_SEO_EVENT}.location.longitude",
        f"{_SEO_EVENT}.longitude",
        f"{_STADIUM}.long",
    ),
    "attendance": "content.matchFacts.infoBox.Attendance.number",
}
