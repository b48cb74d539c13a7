"""Repeated sections of a match document and the source paths of their fields.

Jobs select a section's fields with `only`, so that unused fields are neither parsed nor shuffled.
"""

from __future__ import annotations

from matchmart.documents.cursor import Field, as_number, combine_paths, is_true
from matchmart.documents.nesting import Level, Section

FULL_MATCH_PERIOD = "All"

# Maps each role to its lineup array.
ROLE_LISTS = {"starter": "starters", "sub": "subs", "unavailable": "unavailable"}
ROLES = tuple(ROLE_LISTS)
SQUAD_ROLES = ("starter", "sub")


def _role_specific_field(path: str, *roles: str) -> Field:
    """Build a field that reads `path` for the given roles and is null for all others."""
    role_condition = " OR ".join(f"role = '{role}'" for role in roles)
    return combine_paths(
        lambda value: f"CASE WHEN {role_condition} THEN {value} END", path
    )


def _first_substitution_minute(event_type: str) -> Field:
    return combine_paths(
        lambda types, minutes: f"try_element_at({minutes}, int(nullif(array_position({types}, '{event_type}'), 0)))",
        "performance.substitutionEvents.*.type",
        "performance.substitutionEvents.*.time",
    )


def _lineup_section(*roles: str) -> Section:
    player_fields = {
        "player_id": "id",
        "player_name": "name",
        "first_name": "firstName",
        "last_name": "lastName",
        "age": "age",
        "country_name": "countryName",
        "country_code": "countryCode",
        "position_id": _role_specific_field("positionId", "starter"),
        "usual_position_id": _role_specific_field(
            "usualPlayingPositionId", *SQUAD_ROLES
        ),
        "shirt_number": _role_specific_field("shirtNumber", *SQUAD_ROLES),
        "rating": _role_specific_field("performance.rating", *SQUAD_ROLES),
        "first_sub_in": _first_substitution_minute("subIn"),
        "first_sub_out": _first_substitution_minute("subOut"),
        "unavailability_type": _role_specific_field(
            "unavailability.type", "unavailable"
        ),
        "expected_return": _role_specific_field(
            "unavailability.expectedReturn", "unavailable"
        ),
    }
    team_fields = {"team_id": "id", "team_name": "name"}
    return Section(
        "lineup",
        Level(
            "content.lineup",
            "side",
            team_fields,
            members={"home": "homeTeam", "away": "awayTeam"},
        ),
        Level("", "role", members={role: ROLE_LISTS[role] for role in roles}),
        Level("", "entry_no", player_fields),
    )


LINEUP = _lineup_section(*ROLES)
SQUADS = _lineup_section(*SQUAD_ROLES)
STARTERS = _lineup_section("starter")

_STAT_CATEGORY = {"stat_category": "title"}
_STAT_ITEM = Level(
    "stats",
    "item_no",
    {
        "stat_key": "key",
        "stat_name": "title",
        "home_value": "stats.0",
        "away_value": "stats.1",
        "is_highlighted": "highlighted",
        "home_number": as_number("stats.0"),
        "away_number": as_number("stats.1"),
    },
    # Exclude items of type "title", which are headings.
    keep=combine_paths("{} IS DISTINCT FROM 'title'".format, "type"),
)


def stat_items(period: str) -> Section:
    """Build the team statistics section for one period, such as All, FirstHalf or SecondHalf."""
    category_level = Level(
        ("content", "stats", "Periods", period, "stats"), "category_no", _STAT_CATEGORY
    )
    return Section("stat_items", category_level, _STAT_ITEM)


STAT_ITEMS = stat_items(FULL_MATCH_PERIOD)
STATS_OF_ALL_PERIODS = Section(
    "periods",
    Level("content.stats.Periods", "period"),
    Level("stats", "category_no", _STAT_CATEGORY),
    _STAT_ITEM,
)

_SHOT = {
    "shot_id": "id",
    "team_id": "teamId",
    "player_id": "playerId",
    "player_name": "playerName",
    "event_type": "eventType",
    "minute": "min",
    "minute_added": "minAdded",
    "x": "x",
    "y": "y",
    "is_blocked": "isBlocked",
    "is_on_target": "isOnTarget",
    "is_own_goal": "isOwnGoal",
    "expected_goals": "expectedGoals",
    "expected_goals_on_target": "expectedGoalsOnTarget",
    "shot_type": "shotType",
    "situation": "situation",
    "period": "period",
    "keeper_id": "keeperId",
}
SHOTS = Section("shots", Level("content.shotmap.shots", "shot_no", _SHOT))

_EVENT = {
    "event_type": "type",
    "event_id": "eventId",
    "minute": "time",
    "minute_added": "overloadTime",
    "minute_label": "timeStr",
    "side": combine_paths(
        "CASE {} WHEN true THEN 'home' WHEN false THEN 'away' END".format, "isHome"
    ),
    "player_id": "player.id",
    "player_name": "player.name",
    "assist_player_id": "assistPlayerId",
    "card": "card",
    "player_on_id": "swap.0.id",
    "player_off_id": "swap.1.id",
    "new_home_score": "newScore.0",
    "new_away_score": "newScore.1",
    "announced_minutes": "minutesAddedInput",
    "own_goal": is_true("ownGoal"),
}
EVENTS = Section(
    "events", Level("content.matchFacts.events.events", "event_no", _EVENT)
)

# Header fields that map a player's last name to events, labelled by side and event type.
_HEADER_MAPS = {
    "home goal": "homeTeamGoals",
    "away goal": "awayTeamGoals",
    "home red_card": "homeTeamRedCards",
    "away red_card": "awayTeamRedCards",
}
HEADER_EVENTS = Section(
    "header_events",
    Level("header.events", "side_and_kind", members=_HEADER_MAPS),
    Level("", "player_label"),
    Level("", "event_no", _EVENT),
)

PLAYER_RECORDS = Section(
    "player_stats",
    Level(
        "content.playerStats",
        "player_key",
        {
            "player_id": "id",
            "player_name": "name",
            "team_id": "teamId",
            "is_goalkeeper": "isGoalkeeper",
        },
    ),
)
PLAYER_STATS = Section(
    "player_stats",
    *PLAYER_RECORDS.levels,
    Level("stats", "group_no", {"group_title": "title"}),
    Level(
        "stats",
        "stat_name",
        {
            "stat_key": "key",
            "stat_value": "stat.value",
            "stat_total": "stat.total",
            "stat_type": "stat.type",
        },
    ),
)

_FORM_ENTRY = {
    "played_at": "date.utcTime",
    "result": "result",
    "result_string": "resultString",
    "score": "score",
    "home_id": "home.id",
    "away_id": "away.id",
    "at_home": "home.isOurTeam",
    "at_away": "away.isOurTeam",
}
TEAM_FORM = Section(
    "team_form",
    Level("content.matchFacts.teamForm", "list_no"),
    Level("", "entry_no", _FORM_ENTRY),
)

_MEETING = {
    "played_at": "time.utcTime",
    "meeting_league_id": "league.id",
    "meeting_home_id": "home.id",
    "meeting_away_id": "away.id",
    "finished": is_true("status.finished"),
    "score_text": "status.scoreStr",
}
HEAD_TO_HEAD = Section("meetings", Level("content.h2h.matches", "entry_no", _MEETING))

_MENTION = {
    "mentioned_id": "id",
    "kickoff": "utcTime",
    "round_name": "roundName",
    "home_team_id": "home.id",
    "away_team_id": "away.id",
    "home_score": "homeScore",
    "away_score": "awayScore",
    "finished": is_true("status.finished"),
}
ROUND_MATCHES = Section(
    "round_matches", Level("content.matchFacts.matchesInRound", "entry_no", _MENTION)
)
