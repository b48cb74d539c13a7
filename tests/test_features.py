"""Tests for features that cannot be expressed in SQL, checked against brute force on the corrupted feed."""

from __future__ import annotations

from collections import defaultdict
from itertools import product
from math import prod

import numpy as np
import pytest

from matchmart.features import adjusted_ratings, elo, queries
from matchmart.sources import feed
from tests.comparing import assert_same_rows, to_dicts, terms, to_tuples
from tests.feeds import document, landed


@pytest.mark.parametrize(
    ("session", "stretch"), [("spark", elo.MATCHES_PER_BATCH), ("strained", 12)]
)
def test_elo_ratings_match_sequential_reference(request, awkward_dir, session, stretch):
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for match_id, league, home, away, result in terms(
        "SELECT match_id, parent_league_id, home_team_id, away_team_id, result FROM played "
        "WHERE parent_league_id IS NOT NULL ORDER BY kickoff, match_id",
        awkward_dir,
    ):
        before = ratings[league, home], ratings[league, away]
        expected_score = 1 / (1 + 10 ** ((before[1] - before[0]) / 400))
        delta = 20 * (
            {"home_win": 1, "draw": 0.5, "away_win": 0}[result] - expected_score
        )
        after = ratings[league, home], ratings[league, away] = (
            before[0] + delta,
            before[1] - delta,
        )
        expected.append((match_id, league, home, away, *before, expected_score, *after))
    assert_same_rows(
        elo.elo_ratings(
            feed.landings(request.getfixturevalue(session), awkward_dir), stretch
        ),
        expected,
    )


def test_elo_retains_state_only_for_leagues_with_remaining_matches(spark, monkeypatch):
    retained_leagues = []
    with_start_ratings = elo._with_start_ratings

    def spy_with_start_ratings(batch_df, ratings_df):
        retained_leagues.append(
            ratings_df and set(to_tuples(ratings_df.select("parent_league_id")))
        )
        return with_start_ratings(batch_df, ratings_df)

    monkeypatch.setattr(elo, "_with_start_ratings", spy_with_start_ratings)
    matches = [
        document(match_id, parentLeagueId=league)
        for match_id, league in enumerate([7, 7, 7, 8, 8, 9])
    ]
    assert elo.elo_ratings(landed(spark, *matches), stretch_matches=1).count() == 6
    assert retained_leagues == [None, {(7,), (8,)}, {(7,)}]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_adjusted_ratings_match_linear_system_solution(request, awkward_dir, session):
    games = terms(
        "SELECT season, team_id, opponent_id, points FROM games WHERE season IS NOT NULL",
        awkward_dir,
    )
    teams = sorted({game[:2] for game in games})
    matchup_counts = np.zeros((len(teams), len(teams)))
    points = np.zeros(len(teams))
    for season, team, opponent, game_points in games:
        matchup_counts[
            teams.index((season, team)), teams.index((season, opponent))
        ] += 1
        points[teams.index((season, team))] += game_points
    games_played = matchup_counts.sum(axis=1)
    opponent_weights = matchup_counts / games_played[:, None]
    strength = np.linalg.solve(
        np.eye(len(teams)) - opponent_weights / 2, points / games_played / 2
    )
    columns = (
        games_played.astype(int),
        points / games_played,
        opponent_weights @ strength,
        strength,
    )
    expected = [
        (*team, *values)
        for team, *values in zip(teams, *(column.tolist() for column in columns))
    ]
    raw_df = feed.landings(request.getfixturevalue(session), awkward_dir)
    assert_same_rows(
        adjusted_ratings.opponent_adjusted_ratings(raw_df), expected, 1e-10
    )


def test_expected_points_match_brute_force_over_shot_outcomes(spark, awkward_dir):
    expected = []
    for match_id, result, shots in terms(
        "SELECT match_id, result, list((team_id = home_team_id, expected_goals)) FILTER (NOT own_goal "
        "AND expected_goals IS NOT NULL AND team_id IN (home_team_id, away_team_id))::STRUCT(home BOOL, xg DOUBLE)[] "
        "FROM played JOIN shots USING (match_id) GROUP BY ALL",
        awkward_dir,
    ):
        trials = [
            (1 if shot["home"] else -1, min(max(shot["xg"], 0), 1))
            for shot in shots or []
        ]
        outcome_probs = {1: 0.0, 0: 0.0, -1: 0.0}
        for scenario in product(*([(sign, xg), (0, 1 - xg)] for sign, xg in trials)):
            outcome_probs[np.sign(sum(goal for goal, _ in scenario))] += prod(
                prob for _, prob in scenario
            )
        p_home, p_draw, p_away = outcome_probs.values()
        points = {"home_win": (3, 0), "draw": (1, 1), "away_win": (0, 3)}[result]
        expected.append(
            (
                match_id,
                p_home,
                p_draw,
                p_away,
                3 * p_home + p_draw,
                3 * p_away + p_draw,
                *points,
            )
        )
    assert_same_rows(queries.expected_points(spark, awkward_dir), expected)


@pytest.mark.parametrize("folder", ["awkward_dir", "large_dir", "empty_dir"])
def test_approx_distinct_players_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts = terms(
        "SELECT parent_league_id, season, count(*), count(DISTINCT player_id) FROM lineup_entries JOIN matches "
        "USING (match_id) WHERE player_id IS NOT NULL AND parent_league_id IS NOT NULL AND season IS NOT NULL "
        "GROUP BY ROLLUP (season, parent_league_id)",
        data_dir,
    )
    estimates = {
        row[1:4]: row[4]
        for row in to_tuples(queries.approx_distinct_players(spark, data_dir))
    }
    assert estimates == {
        row[:3]: pytest.approx(row[3], rel=0.05) for row in exact_counts
    }


@pytest.mark.parametrize("folder", ["awkward_dir", "large_dir"])
def test_approx_rating_quantiles_are_within_one_percent_rank_error(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    groups = terms(
        "SELECT season, usual_position_id, list(rating) FROM lineup_entries JOIN matches USING (match_id) "
        "WHERE rating IS NOT NULL GROUP BY ALL",
        data_dir,
    )
    estimates = to_dicts(queries.approx_rating_quantiles(spark, data_dir))
    estimates_by_group = {
        (row["season"], row["usual_position_id"]): row for row in estimates
    }
    assert len(estimates_by_group) == len(groups)
    for season, position, values in groups:
        row, ratings = estimates_by_group[season, position], np.array(values)
        assert (row["ratings"], row["min_rating"], row["max_rating"]) == (
            len(values),
            min(values),
            max(values),
        )
        for name, quantile in {"p10": 0.1, "p50": 0.5, "p90": 0.9}.items():
            assert row[name] in values
            assert (ratings < row[name]).mean() <= quantile + 0.01
            assert (ratings <= row[name]).mean() >= quantile - 0.01
