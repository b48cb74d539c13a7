"""Tests for league page ingestion and season forecasts. The malformed pages are synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import product
from math import prod

import pytest

from matchmart.extraction.queries import delisted_fixtures, load_fixture_lists
from matchmart.prediction.queries import forecast_season_tables
from matchmart.sources import feed
from matchmart.sources.tables import read_split_outputs
from matchmart.streaming.queries import stream_fixture_completions
from tests.comparing import assert_same_rows, to_dicts, to_tuples
from tests.feeds import SEASON, day, entry, make_forecast, make_league_page, write_feed


def test_loads_fixture_entries_and_quarantines_malformed_pages(spark, tmp_path):
    malformed_bodies = [
        None,
        "<html>",
        '{"fixtures": {"allMatches": {}}}',
        '{"fixtures": {"allMatches": []}} x',
    ]
    fixtures = [
        {"id": 7, "status": {"finished": "true"}},
        None,
        [{"id": 1}],
        {"id": "07", "home": 3},
        {},
    ]
    pages = [
        make_league_page(9, fixtures),
        make_league_page(5, [{"id": 8}]),
        make_league_page(6, []),
        *(make_league_page(*pair) for pair in enumerate(malformed_bodies)),
    ]
    data_dir = write_feed(tmp_path, {"league_pages": pages})
    output_dir = f"{tmp_path}/out"
    for _ in range(2):
        loaded_df = load_fixture_lists(spark, data_dir, output_dir)[
            "fetch_id", "entry_no", "fixture_id", "finished"
        ]
    assert_same_rows(
        loaded_df,
        [(5, 1, "8", None), (9, 1, "7", True), (9, 4, "07", None), (9, 5, None, None)],
    )
    rejected_df = read_split_outputs(spark, f"{output_dir}/raw/league_pages").rejected
    assert_same_rows(
        rejected_df.select("fetch_id", "body"), enumerate(malformed_bodies)
    )
    assert_same_rows(
        feed.fixture_entries(spark, output_dir)["entry_id", "fixture_id"],
        enumerate(["8", "7", "07", None], 1),
    )
    assert to_tuples(
        stream_fixture_completions(spark, output_dir)["match_id", "withdrawn"]
    ) == [(7, True)]


def test_fixture_is_delisted_at_first_valid_snapshot_after_last_seen(spark, tmp_path):
    finished_fixture = {
        "id": "02",
        "status": {"utcTime": "2024-08-01T02:00:00+02:00", "finished": True},
    }
    pages = [
        make_league_page(1, [{"id": 1}, {"id": 2}, {"id": 3}]),
        make_league_page(2, [{"id": 2}, finished_fixture]),
        make_league_page(3, [{"id": "pending"}]),
        make_league_page(4, [{"id": 4}], on_day=5),
        make_league_page(5, [{"id": 1}]),
        make_league_page(6, "<html>"),
        make_league_page(7, [{"id": 9}], season="other"),
    ]
    assert_same_rows(
        delisted_fixtures(spark, write_feed(tmp_path, {"league_pages": pages})),
        [
            (7, SEASON, 2, day(1), day(2), day(5), day(0), True),
            (7, SEASON, 3, day(1), day(1), day(2), None, False),
            (7, SEASON, 4, day(5), day(5), day(5), None, False),
        ],
    )


def test_season_forecast_matches_brute_force_enumeration(spark, strained, tmp_path):
    remaining_fixtures = {
        (1, 2): (0.5, 0.3, 0.2),
        (2, 3): (0.6 / 0.995, 0.295 / 0.995, 0.1 / 0.995),
        (3, 1): (1 / 3,) * 3,
    }
    entries = [
        *(
            entry(index, index, teams)
            for index, teams in enumerate(remaining_fixtures, 1)
        ),
        entry(4, 4, (1, 4), finished=True, score_str="2-1"),
        entry(5, 5, (2, 4), finished=True, score_str="Awarded"),
        entry(6, 6, (3, 4), cancelled=True, score_str="3 - 0"),
        entry(7, 7, (5, "05")),
        entry(8, 8, (8, 9), finished=True, score_str="0 - 0") | {"season": "decided"},
    ]
    outdated = make_forecast(9, 1, 0.0, 0.0, 1.0, on_day=-2)
    invalid = make_forecast(8, 1, 50.0, 30.0, 20.0, on_day=0)
    forecasts = [
        outdated,
        invalid,
        make_forecast(1, 1, 0.5, 0.3, 0.2),
        make_forecast(2, 2, 0.6, 0.295, 0.1),
    ]
    data_dir = write_feed(
        tmp_path, {"fixture_entries": entries, "forecast_log": forecasts}
    )

    expected_points = Counter({8: 1, 9: 1})
    p_first = Counter({8: 0.5, 9: 0.5})
    for outcomes in product(range(3), repeat=3):
        scenario_prob = prod(
            probs[outcome]
            for probs, outcome in zip(remaining_fixtures.values(), outcomes)
        )
        totals = Counter({1: 3})
        for (home, away), outcome in zip(remaining_fixtures, outcomes):
            totals.update({home: (3, 1, 0)[outcome], away: (0, 1, 3)[outcome]})
        leaders = [team for team in totals if totals[team] == max(totals.values())]
        expected_points.update(
            {team: scenario_prob * total for team, total in totals.items()}
        )
        p_first.update(dict.fromkeys(leaders, scenario_prob / len(leaders)))

    rows = sorted(
        to_dicts(forecast_season_tables(spark, data_dir)),
        key=lambda row: row["team_id"],
    )
    expected_standings = [
        (1, 3, 2),
        (2, 0, 2),
        (3, 0, 2),
        (4, 0, 0),
        (8, 1, 0),
        (9, 1, 0),
    ]
    assert [
        (row["team_id"], row["points"], row["remaining"]) for row in rows
    ] == expected_standings
    for row in rows:
        assert row["expected_points"] == pytest.approx(
            expected_points[row["team_id"]], abs=1e-12
        )
        assert row["p_first"] == pytest.approx(
            p_first[row["team_id"]], abs=0.02 if row["remaining"] else 0
        )
    assert sum(row["p_first"] for row in rows) == pytest.approx(2, abs=1e-12)
    assert (
        sorted(
            to_dicts(forecast_season_tables(strained, data_dir)),
            key=lambda row: row["team_id"],
        )
        == rows
    )
