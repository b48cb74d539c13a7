"""Tests against hand-computed results for a small synthetic season, covering ties, nulls and boundary values.

match  day  teams  score
  1     0   1 - 2   2-0     with shots, statistics and lineups
  2     0   3 - 1   1-1     same kickoff time as match 1
  3    14   2 - 1   1-0     with a lineup for team 1
  4    15   1 - 2   0-0     null season
  5    16   1 - 3   5-0     not finished
"""

from __future__ import annotations

import math

import pytest

from matchmart.catalog import get_jobs
from tests.comparing import assert_same_rows
from tests.feeds import (
    SEASON,
    config,
    day,
    document,
    entry,
    make_forecast,
    landing,
    starters,
    write_feed,
)


def player(player_id, rating=None, **substitutions):
    events = [
        {"type": event_type, "time": minute}
        for event_type, minute in substitutions.items()
    ]
    return {
        "id": player_id,
        "performance": {"rating": rating, "substitutionEvents": events},
    }


DUPLICATE_PASS_STATS = [
    {"key": "passes", "stats": [400, "n/a"]},
    {"key": "passes", "stats": [1, 1]},
]
FIRST_MATCH_CONTENT = {
    "shotmap": {
        "shots": [
            {"teamId": 1, "expectedGoals": 0.5},
            {"teamId": 1, "expectedGoals": 0.9, "isOwnGoal": True},
        ]
    },
    "stats": {"Periods": {"All": {"stats": [{"stats": DUPLICATE_PASS_STATS}]}}},
    "lineup": {
        "homeTeam": {
            "id": 1,
            "formation": "4-4-2",
            "starters": [player(10, 8.0, subOut=60), player(11), player(None, 9.0)],
            "subs": [player(12, 6.0, subIn=60, subOut=95), player(13), player(10, 6.0)],
        }
    },
}
ROTATED_LINEUP = {
    "id": 1,
    "starters": [player(10, 5.0), player(12), player(13)],
    "unavailable": [player(11)],
}
MATCHES = (
    document(1, (1, 2), (2, 0), content=FIRST_MATCH_CONTENT),
    document(2, (3, 1), (1, 1)),
    document(
        3, (2, 1), (1, 0), on_day=14, content={"lineup": {"awayTeam": ROTATED_LINEUP}}
    ),
    document(4, (1, 2), (0, 0), on_day=15, parentLeagueSeason=None),
    document(5, (1, 3), (5, 0), on_day=16, status="started"),
)
FIXTURE_ENTRIES = (
    entry(1, 1, finished=True, score_str="02-0", utc_time="2024-08-01T00:00:00Z"),
    entry(2, 2, (3, "01"), finished=True, score_str="9 - 9"),
    entry(3, 3, (2, 1), finished=True, score_str="1 - 1", utc_time="TBC"),
    entry(4, 5, (1, 3)),
    entry(5, 5, (1, 3), finished=True),
    entry(6, 6, (1, "x"), finished=True),
    entry(7, 7, (1, 9), utc_time="2025-05-01T00:00:00Z"),
    entry(8, "pending", finished=True),
)
FORECASTS = (
    make_forecast(1, 1, 0.1, 0.1, 0.8),
    *[make_forecast(2, 1, 0.4, 0.2, 0.4)] * 2,
    make_forecast(3, 1, 0.0, 0.0, 1.0, on_day=0),
    make_forecast(4, 2, 1.0, 0.0, 0.0),
    make_forecast(5, 3, 0.5, 0.3, 0.1),
    make_forecast(6, 5, 0.5, 0.3, 0.2),
)

# Job name -> (filter condition, columns to compare, expected rows).
EXPECTED = {
    "team_fixtures": (
        "true",
        "match_id side opponent_id kickoff finished",
        [
            *[
                (1, "home", 2, day(0), True),
                (3, "away", 2, None, True),
                (5, "home", 3, None, True),
            ],
            *[(6, "home", None, None, True), (7, "home", 9, day(273), False)],
        ],
    ),
    "extraction_run_report": (
        "true",
        "season fixtures completed available missing",
        [(SEASON, 5, 4, 3, 1), ("unplayed", 0, 0, 0, 0)],
    ),
    "refetch_backlog": (
        "true",
        "match_id reason document_loaded_at",
        [
            (3, "score_differs", day(3)),
            (5, "not_finished", day(5)),
            (6, "no_document", None),
        ],
    ),
    "forecast_validation": (
        "true",
        "season forecasts correct accuracy log_loss brier",
        [
            (
                SEASON,
                2,
                1,
                0.5,
                -(math.log(0.4) + math.log(1e-15)) / 2,
                (0.36 + 0.04 + 0.16 + 2) / 2,
            )
        ],
    ),
    "forecast_confusion": (
        "predicted != 'away_win'",
        "predicted actual forecasts share_of_predicted share_of_actual",
        [
            *[("home_win", "home_win", 1, 0.5, 1.0), ("home_win", "draw", 1, 0.5, 1.0)],
            ("home_win", "away_win", 0, 0.0, None),
            *[
                ("draw", "home_win", 0, None, 0.0),
                ("draw", "draw", 0, None, 0.0),
                ("draw", "away_win", 0, None, None),
            ],
        ],
    ),
    "forecast_calibration": (
        "outcome != 'away_win'",
        "outcome band forecasts occurred avg_chance",
        [
            ("home_win", 4, 1, 1, 0.4),
            ("home_win", 9, 1, 0, 1.0),
            ("draw", 2, 1, 0, 0.2),
            ("draw", 0, 1, 1, 0.0),
        ],
    ),
    "rolling_team_form": (
        "team_id = 1",
        "match_id prior_games avg_goals_for avg_goals_against avg_points",
        [
            (1, 0, None, None, None),
            (2, 1, 2.0, 0.0, 3.0),
            (3, 2, 1.5, 0.5, 2.0),
            (4, 3, 1.0, 2 / 3, 4 / 3),
        ],
    ),
    "rolling_team_stats": (
        "match_id IN (1, 3)",
        "match_id team_id passes avg_passes",
        [
            (1, 1, 400.0, None),
            (1, 2, None, None),
            (3, 1, None, 400.0),
            (3, 2, None, None),
        ],
    ),
    "rest_days": (
        "team_id = 1",
        "match_id previous_match_id rest_days opponent_rest_days games_last_14_days",
        [
            (1, None, None, None, 0),
            (2, 1, 0, None, 1),
            (3, 2, 14, 14, 2),
            (4, 3, 1, 1, 1),
        ],
    ),
    "opponent_strength": (
        "team_id = 1",
        "match_id opponent_games opponent_avg_points opponent_avg_goal_diff schedule_strength",
        [
            (1, 0, None, None, None),
            (2, 0, None, None, None),
            (3, 1, 0.0, -2.0, None),
            (4, 2, 1.5, -0.5, 0.0),
        ],
    ),
    "home_away_splits": (
        "team_id = 1",
        "season home_games home_wins home_avg_points away_games away_draws away_losses away_avg_goals_for",
        [(SEASON, 1, 1, 3.0, 2, 1, 1, 0.5), (None, 1, 0, 1.0, 0, 0, 0, None)],
    ),
    "head_to_head_features": (
        "true",
        "match_id meetings home_team_wins away_team_wins home_team_goals away_team_goals last_meeting_id",
        [
            (1, 0, 0, 0, 0, 0, None),
            (2, 0, 0, 0, 0, 0, None),
            (3, 1, 0, 1, 0, 2, 1),
            (4, 2, 1, 1, 2, 1, 3),
        ],
    ),
    "league_standings": (
        "true",
        "team_id played wins draws losses goal_diff points table_rank",
        [(1, 3, 1, 1, 1, 1, 4, 1), (2, 2, 1, 0, 1, -1, 3, 2), (3, 1, 0, 1, 0, 0, 1, 3)],
    ),
    "table_position_before_match": (
        "team_id = 1",
        "match_id played points goal_diff table_rank opponent_rank teams_in_table",
        [
            (1, 0, 0, 0, None, None, 0),
            (2, 0, 0, 0, None, None, 0),
            (3, 2, 4, 2, 1, 3, 3),
        ],
    ),
    "lineup_strength": (
        "true",
        "match_id starters rated_starters avg_prior_rating unavailable_players",
        [(1, 2, 0, None, 0), (3, 3, 2, 6.5, 1)],
    ),
    "lineup_continuity": (
        "true",
        "match_id previous_match_id kept players_in players_out formation formation_changed",
        [
            (1, None, None, None, None, "4-4-2", None),
            (3, 1, 1, [12, 13], [11], None, None),
        ],
    ),
    "player_season_totals": (
        "true",
        "player_id starts sub_appearances unused_sub unavailable minutes avg_rating",
        [
            (10, 2, 0, 0, 0, 150, 6.5),
            (11, 1, 0, 0, 1, 90, None),
            (12, 1, 1, 0, 0, 120, 6.0),
            (13, 1, 0, 1, 0, 90, None),
        ],
    ),
    "match_feature_table": (
        "match_id IN (1, 3)",
        "match_id home_xg_for away_games away_points away_xg_for away_opponent_points away_venue_points away_rest_days",
        [
            (1, None, 0, None, None, None, None, None),
            (3, 0.0, 2, 2.0, 0.5, None, 1.0, 14),
        ],
    ),
    "upcoming_fixture_features": (
        "true",
        "team_id prior_games avg_points avg_xg_for rest_days",
        [(1, 4, 1.25, 0.5, 258), (9, 0, None, None, None)],
    ),
}


@pytest.fixture(scope="module")
def season_dir(tmp_path_factory):
    tables = {
        "match_documents": [
            landing(landing_id, match) for landing_id, match in enumerate(MATCHES, 1)
        ],
        "fixture_entries": FIXTURE_ENTRIES,
        "forecast_log": FORECASTS,
        "team_configs": [config(1, "one", SEASON, SEASON, None, "unplayed")],
    }
    return write_feed(tmp_path_factory.mktemp("season"), tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, season_dir, name):
    condition, columns, expected = EXPECTED[name]
    assert_same_rows(
        get_jobs()[name](spark, season_dir).filter(condition).select(columns.split()),
        expected,
    )


def test_mean_ratings_are_compared_exactly_across_magnitudes(spark, tmp_path):
    ratings = {
        1: [7.1, 7.1, 7.1, 7.1, 7.1],
        2: [7.3, 6.9, 7.2, 7.0, 7.1],
        3: [1e9 + 0.1, -1e9, 35.4, 0, 0],
        4: [7.1] * 6,
        5: [1e30] * 5,
        6: [9.9] * 4,
        7: [7.1] * 4 + [7.1000000000001],
    }
    lineups = [
        [
            player(player_id, values[i])
            for player_id, values in ratings.items()
            if i < len(values)
        ]
        for i in range(6)
    ]
    landings = [
        landing(i, document(i, content=starters(*lineup)))
        for i, lineup in enumerate(lineups)
    ]
    top_players_df = get_jobs()["top_rated_players"](
        spark, write_feed(tmp_path, {"match_documents": landings})
    )
    expected = [
        (1, 5, 1e30),
        *((rank, player_id, 7.1) for rank, player_id in enumerate([7, 4, 1, 2, 3], 2)),
    ]
    assert_same_rows(top_players_df["place", "player_id", "avg_rating"], expected)
