"""A small synthetic feed containing every kind of corrupt data that the jobs are expected to handle.

Any document field may be missing or have the wrong type. The data is skewed, with one hot key each for team,
player, league and match, and many matches and landings have tied timestamps.
"""

from __future__ import annotations

import json
from random import Random

from tests.feeds import config, day, document, entry, landing, make_league_page

NUM_MATCHES = 90
HOT_KEY_ID = 1

INVALID_VALUES = (
    *(
        None,
        True,
        False,
        0,
        -1,
        2.5,
        -2.5,
        7.0,
        2**40,
        "",
        "n/a",
        "07",
        " 6.9 ",
        "1,200",
        "12 (54%)",
        "NaN",
        "true",
    ),
    *(
        "[1]",
        "{}",
        "Ünï",
        "2024-08-03T01:00:00+02:00",
        [],
        [None],
        [1, "x"],
        {},
        {"number": 5},
    ),
)
MALFORMED_BODIES = (
    *(
        None,
        "",
        " \n\t",
        "<html></html>",
        "null",
        "7",
        "[]",
        '{"error": "gone"}',
        '{"general": 3}',
        '{"general": {}}',
    ),
    *(
        '{"general": {"matchId": 2}',
        '{"general": {"matchId": 2}} x',
        '{"general": {"matchId": 2}}{}',
    ),
    *(
        '[{"general": {"matchId": 2}}]',
        "{'general': {'matchId': 2}}",
        '{"General": {"matchId": 2}}',
    ),
)
COUNTRY_LINES = (
    *(
        "country_code,country_name,confederation,member_since",
        "XA,Aland,North,1901",
        "",
        'XB,"B, ""the"" land",,07',
    ),
    *(
        "XC,Short",
        "XD,Long,West,1950,more",
        'XE,"Unclosed,West,1950',
        "XA, Aland ,North,unknown",
    ),
    *(",,,", 'XF,"",x"y,1.5'),
)
SEASONS = ("2022/2023", "2023/2024", "2024/2025")
STAT_TITLES = {
    "possession": "Possession",
    "total_shots": "Shots",
    "shots_on_target": "On target",
    "passes": "Passes",
}


def _random_timestamp(rng: Random, first_day: int = -5, days: int = 10) -> str:
    timestamp = day(first_day + rng.randrange(days))
    return timestamp.strftime(
        rng.choice(
            ["%Y-%m-%dT%H:%M:%S.000Z", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%dT02:00:00+02:00"]
        )
    )


def _random_player_id(rng: Random, team_id: int) -> int:
    return HOT_KEY_ID if rng.random() < 0.3 else team_id * 4 + rng.randrange(7)


def _make_lineup(rng: Random, team_id: int) -> dict:
    def make_player() -> dict:
        substitutions = [
            {"type": rng.choice(["subIn", "subOut"]), "time": rng.randrange(-5, 100)}
            for _ in range(rng.randrange(3))
        ]
        player_id = _random_player_id(rng, team_id)
        return {
            "id": player_id,
            **dict.fromkeys(
                ("name", "firstName", "lastName", "countryName", "countryCode"),
                f"P{player_id}",
            ),
            **dict.fromkeys(
                ("age", "positionId", "usualPlayingPositionId", "shirtNumber"),
                rng.randrange(3),
            ),
            "performance": {
                "rating": rng.randrange(50, 105) / 10,
                "substitutionEvents": substitutions,
            },
            "unavailability": {
                "type": rng.choice(["injury", "holiday"]),
                "expectedReturn": "Soon",
            },
        }

    role_counts = {
        "starters": rng.choice([0, 3, 11]),
        "subs": rng.randrange(3),
        "unavailable": rng.randrange(2),
    }
    players_by_role = {
        role: [make_player() for _ in range(count)]
        for role, count in role_counts.items()
    }
    return {
        "id": team_id,
        "name": f"Team {team_id}",
        "formation": rng.choice(["4-4-2", "4-3-3"]),
        **players_by_role,
    }


def _make_period_stats(rng: Random) -> dict:
    def make_stat() -> dict:
        key = rng.choice([*STAT_TITLES, f"rare_{rng.randrange(60)}"])
        values = [rng.choice([50, 49.5, "51", "412 (86%)", 3]) for _ in range(2)]
        stat_type = rng.choice(["text", "text", "graph", "title"])
        return {
            "key": key,
            "title": STAT_TITLES.get(key),
            "type": stat_type,
            "stats": values,
            "highlighted": "home",
        }

    return {
        "stats": [
            {"title": title, "stats": [make_stat() for _ in range(3)]}
            for title in ("Top", "More")
        ]
    }


def _make_shot(rng: Random, teams: tuple[int, int]) -> dict:
    team_id = rng.choice([*teams, *teams, 99])
    return {
        "teamId": team_id,
        "playerId": _random_player_id(rng, team_id),
        "eventType": rng.choice(["Goal", "Miss", "goal"]),
        "situation": rng.choice(["Penalty", "RegularPlay"]),
        **dict.fromkeys(("id", "min", "minAdded", "keeperId"), rng.randrange(90)),
        **dict.fromkeys(
            ("x", "y", "expectedGoals", "expectedGoalsOnTarget"),
            rng.randrange(-5, 110) / 100,
        ),
        **dict.fromkeys(("playerName", "shotType", "period"), "Text"),
        **{
            flag: rng.random() < 0.2
            for flag in ("isBlocked", "isOnTarget", "isOwnGoal")
        },
    }


def _make_event(rng: Random) -> dict:
    return {
        "type": rng.choice(["Goal", "Card", "VAR"]),
        **dict.fromkeys(
            ("time", "timeStr", "overloadTime", "eventId", "assistPlayerId"),
            rng.randrange(90),
        ),
        **{flag: rng.random() < 0.5 for flag in ("isHome", "ownGoal")},
        "player": {"id": 5, "name": "P5"},
        "newScore": [1, 0],
        "card": rng.choice([None, "Red", "red "]),
        "swap": [{"id": 5}, {"id": 6}],
        "goalDescription": "Header",
    }


def _make_related_match(rng: Random) -> dict:
    """Build a record usable as a form entry, a head-to-head entry or a match in the same league round."""
    return {
        "id": str(rng.choice([HOT_KEY_ID, rng.randrange(NUM_MATCHES + 20)])),
        "utcTime": _random_timestamp(rng),
        **dict.fromkeys(("date", "time"), {"utcTime": _random_timestamp(rng)}),
        **{
            side: {"id": rng.randrange(5), "isOurTeam": rng.random() < 0.5}
            for side in ("home", "away")
        },
        **{
            name: rng.randrange(4)
            for name in ("homeScore", "awayScore", "result", "resultString", "score")
        },
        "league": {"id": 7},
        "roundName": "Final",
        "status": {
            "finished": rng.random() < 0.7,
            "scoreStr": rng.choice(["2 - 1", "0-3", "1 -1", " 2-1", "?"]),
        },
    }


def _make_full_document(
    rng: Random,
    match_id: int,
    teams: tuple[int, int],
    season_index: int,
    match_day: float,
) -> dict:
    stat = {"key": "rating", "stat": {"value": 7.5, "total": 10, "type": "double"}}
    player = {"id": 5, "name": "P5", "teamId": teams[0], "isGoalkeeper": False}
    content = {
        "lineup": {
            "homeTeam": _make_lineup(rng, teams[0]),
            "awayTeam": _make_lineup(rng, teams[1]),
        },
        "stats": {
            "Periods": {name: _make_period_stats(rng) for name in ("All", "Extra.Time")}
        },
        "shotmap": {
            "shots": [_make_shot(rng, teams) for _ in range(rng.choice([0, 2, 7]))]
        },
        "playerStats": {
            "5": {
                **player,
                "stats": [
                    {"title": "Top", "stats": {"Rating": stat, "xG + x.A": stat}}
                ],
            }
        },
        "h2h": {"matches": [_make_related_match(rng) for _ in range(2)]},
        "matchFacts": {
            "infoBox": {
                "Stadium": rng.choice(
                    [
                        "Plain Ground",
                        {"name": "Arena", "city": "Town", "lat": 1.5, "long": "2"},
                    ]
                ),
                "Attendance": rng.choice([900, "901", {"number": 902}, -1]),
            },
            "events": {"events": [_make_event(rng) for _ in range(rng.randrange(4))]},
            "teamForm": [
                [_make_related_match(rng) for _ in range(rng.randrange(2))]
                for _ in range(3)
            ],
            "matchesInRound": [_make_related_match(rng) for _ in range(3)],
        },
    }
    score = rng.randrange(3), rng.randrange(3)
    status = rng.choice(["finished"] * 12 + ["started", "cancelled", "postponed"])
    league = rng.choice([7, 7, 8])
    general = {
        "leagueId": league,
        "parentLeagueId": league,
        "parentLeagueSeason": SEASONS[season_index],
        "matchRound": "3",
    }
    general["teamColors"] = {"darkMode": {"home": "#fff"}}
    doc = document(match_id, teams, score, match_day, status, content, **general)
    doc["header"]["events"] = {
        name: {"O'N.": [_make_event(rng)]}
        for name in ("homeTeamGoals", "awayTeamRedCards")
    }
    location = {"latitude": 3.5, "address": {"addressLocality": "City"}}
    return doc | {
        "seo": {
            "eventJSONLD": rng.choice([{}, {"longitude": 4}, {"location": location}])
        }
    }


def _corrupt_values(rng: Random, value: object, rate: float) -> object:
    def maybe_corrupt(child: object) -> object:
        return (
            rng.choice(INVALID_VALUES)
            if rng.random() < rate
            else _corrupt_values(rng, child, rate)
        )

    if isinstance(value, list):
        return [maybe_corrupt(child) for child in value]
    if isinstance(value, dict):
        shuffled_items = rng.sample(list(value.items()), len(value))
        return {
            key: maybe_corrupt(child)
            for key, child in shuffled_items
            if rng.random() >= rate / 4
        }
    return value


def _make_fixture_entry(
    rng: Random, entry_id: int, match_id: int, teams: tuple[int, int], season: str
) -> dict:
    status = {
        "utc_time": rng.choice(
            [
                _random_timestamp(rng, 270, 8),
                _random_timestamp(rng, 273, 2),
                _random_timestamp(rng, 273, 2),
                "TBC",
                None,
            ]
        ),
        "finished": rng.choice([True, True, False, None]),
        "cancelled": rng.choice([True, False, False, False, None]),
        "score_str": rng.choice(["1 - 0", "01-1", "Awarded", None]),
    }
    base_entry = entry(
        entry_id,
        rng.choice([match_id] * 9 + [f"0{match_id}", "pending"]),
        teams,
        **status,
    )
    corruptions = [{}] * 20 + [
        {"status": None},
        {"home": None},
        {"away": {"id": f"0{teams[1]}"}},
        {"fixture_id": None},
    ]
    return (
        base_entry
        | {"season": season, "fetched_at": day(rng.randrange(9) + 1e-6)}
        | rng.choice(corruptions)
    )


def _make_forecast(rng: Random, forecast_id: int) -> dict:
    valid_probs = [
        (0.5, 0.3, 0.2),
        (0.4, 0.2, 0.4),
        (0.2, 0.4, 0.4),
        (0.0, 0.0, 1.0),
        (0.3, 0.1, 0.6),
    ]
    invalid_probs = [
        (50.0, 30.0, 20.0),
        (0.5, None, 0.5),
        (float("nan"), 0.5, 0.5),
        (0.5, 0.3, 0.1),
        (-0.1, 0.6, 0.5),
    ]
    return {
        "forecast_id": forecast_id,
        "match_id": rng.choice(
            [
                HOT_KEY_ID,
                HOT_KEY_ID,
                None,
                *(rng.randrange(NUM_MATCHES + 20) for _ in range(3)),
            ]
        ),
        "model_name": rng.choice(["a", "A"]),
        "issued_at": day(rng.choice([-800, -790, -365, 0, 300])),
        **dict(
            zip(
                ("p_home", "p_draw", "p_away"),
                rng.choice(valid_probs * 3 + invalid_probs),
            )
        ),
    }


def _make_page(rng: Random, fetch_id: int) -> dict:
    fixture_ids = [
        rng.choice([number, str(number), f"0{number}"])
        for number in rng.choices(range(12), k=8)
    ]
    fixtures = [
        _make_related_match(rng) | {"id": fixture_id} for fixture_id in fixture_ids
    ]
    for fixture in fixtures:
        fixture["status"]["utcTime"] = rng.choice([fixture["utcTime"], "TBC"])
    body = rng.choice(
        [*[_corrupt_values(rng, fixtures, 0.1)] * 4, [], rng.choice(MALFORMED_BODIES)]
    )
    return make_league_page(
        fetch_id, body, rng.randrange(9), rng.choice([*SEASONS, SEASONS[0]])
    )


def generate_edge_case_feed(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every feed table, in random order."""
    rng = Random(seed)
    ids = iter(rng.sample(range(10_000), 10_000))
    landings = [landing(next(ids), body, 280) for body in MALFORMED_BODIES]
    entries = []
    for match_id in range(1, NUM_MATCHES + 1):
        teams = tuple(
            rng.sample(
                [rng.choice([HOT_KEY_ID, HOT_KEY_ID, 2, 3]), rng.randrange(2, 7)], 2
            )
        )
        season_index = rng.randrange(len(SEASONS))
        match_day = 365 * (season_index - 2) + rng.choice(
            [0, 0, 0.5, 0.99, 1, 14, 15, 40, 274, 275]
        )
        for _ in range(
            60 if match_id == HOT_KEY_ID else rng.choice([0, 1, 1, 1, 2, 3])
        ):
            doc_teams = teams if rng.random() < 0.9 else (7, 8)
            doc = _make_full_document(
                rng,
                match_id,
                doc_teams,
                season_index,
                match_day + rng.choice([0, 0, 0, -3]),
            )
            body = _corrupt_values(rng, doc, rng.choice([0, 0.01, 0.1]))
            folder = rng.choice(
                [
                    "raw/json/a/2024_2025",
                    "raw/json/b/2023_2024",
                    "raw/json//2024_2025",
                    "old",
                ]
            )
            name = rng.choice(
                [f"{match_id}.json"] * 4 + ["x5.json", "5.JSON", f"{10**20}.json"]
            )
            load_day = match_day + rng.choice([-2, 1, 1, 2, 4, 45])
            landings.append(
                landing(next(ids), body, load_day, source_file=f"{folder}/{name}")
            )
        num_entries = 100 if match_id == HOT_KEY_ID else rng.randrange(5)
        entries += [
            _make_fixture_entry(rng, next(ids), match_id, teams, SEASONS[season_index])
            for _ in range(num_entries)
        ]
    forecasts = [_make_forecast(rng, forecast_id) for forecast_id in range(300)]
    team_record = {
        "id": 1,
        "name": "One",
        "season": "x",
        "colors": ["red"],
        "venue": {"lat": 1.5, "capacity": 100.5},
    }
    file_contents = [
        *MALFORMED_BODIES,
        *(json.dumps(_corrupt_values(rng, [team_record] * 5, 0.3)) for _ in range(9)),
    ]
    path_templates = [
        "teams/{}_a.json",
        "{}_a.json",
        "teams/{}.json",
        "teams/old/{}_a.json",
    ]
    configs = [
        config(1, "one", *SEASONS),
        config(1, "uno", SEASONS[0], None, SEASONS[0]),
        config(2, "two", *SEASONS),
    ]
    configs += [
        config(3, None, *SEASONS),
        config(None, "nobody"),
        config(4, "four") | {"seasons": None},
    ]
    tables = {
        "match_documents": landings,
        "fixture_entries": entries + entries[::7],
        "forecast_log": forecasts + forecasts[::7],
        "team_configs": [*configs, configs[0] | {"config_file": "again.json.json"}],
        "team_files": [
            {
                "file_name": rng.choice(path_templates).format(file_id),
                "content": content,
            }
            for file_id, content in enumerate(file_contents)
        ],
        "country_lines": [
            {"line_no": line_no, "csv_line": line}
            for line_no, line in enumerate(COUNTRY_LINES, 5)
        ],
        "league_pages": [_make_page(rng, next(ids)) for _ in range(40)],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
