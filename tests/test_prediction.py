"""Tests for the outcome model: holdout performance and no data leakage from the predicted match or later ones."""

from __future__ import annotations

import math
from random import Random

import pytest

from matchmart.features.xg import played_matches_with_xg
from matchmart.prediction import experiments, queries
from matchmart.prediction.inputs import FeatureCaps, get_feature_names, build_features
from matchmart.prediction.model import OutcomeModel
from matchmart.sources import feed
from tests.comparing import assert_same_rows, to_dicts, terms, to_tuples
from tests.feeds import config, day, document, entry, landed, landing, write_feed

PROBABILITY_COLUMNS = {"home_win": "p_home", "draw": "p_draw", "away_win": "p_away"}


def seasons(with_shots: bool = True) -> list[dict]:
    """Generate three seasons of synthetic matches in which teams with higher IDs tend to score more."""
    rng, matches = Random(5), []
    for match_id in range(200):
        teams = rng.sample(range(1, 7), 2)
        shots = [
            {"teamId": team, "expectedGoals": team / 10 + rng.random() / 3}
            for team in teams
        ]
        score = [rng.randrange(team + 1) for team in teams]
        content = {"shotmap": {"shots": shots}} if with_shots else None
        matches.append(
            document(match_id, teams, score, on_day=5 * match_id - 730, content=content)
        )
    return matches


def assert_valid_distribution(probabilities):
    assert all(0 < probability < 1 for probability in probabilities)
    assert sum(probabilities) == pytest.approx(1, abs=1e-6)


def test_model_beats_class_prior_baseline_on_holdout_season(spark, large_dir, tmp_path):
    predictions, report = experiments.hold_out(
        feed.landings(spark, large_dir), "2024-07-01", str(tmp_path)
    )
    results = terms(
        "SELECT match_id, result, kickoff >= '2024-07-01 00:00:00+00' FROM played",
        large_dir,
    )
    train_labels = [result for _, result, is_holdout in results if not is_holdout]
    rows = to_dicts(predictions)
    assert_same_rows(
        predictions.select("match_id", "actual"),
        [match[:2] for match in results if match[2]],
    )
    for row in rows:
        assert_valid_distribution(
            [row[column] for column in PROBABILITY_COLUMNS.values()]
        )
        assert row["predicted"] == max(
            PROBABILITY_COLUMNS,
            key=lambda outcome, row=row: row[PROBABILITY_COLUMNS[outcome]],
        )
    log_loss = -sum(
        math.log(row[PROBABILITY_COLUMNS[row["actual"]]]) for row in rows
    ) / len(rows)
    baseline_log_loss = -sum(
        math.log(train_labels.count(row["actual"]) / len(train_labels)) for row in rows
    ) / len(rows)
    assert log_loss < 0.99 * baseline_log_loss
    assert to_tuples(report.select("log_loss", "baseline_log_loss")) == [
        pytest.approx((log_loss, baseline_log_loss))
    ]
    assert OutcomeModel.load(spark, f"{tmp_path}/model").features == get_feature_names()


def test_both_feature_sets_and_large_folds_beat_class_prior_baseline(spark, large_dir):
    results = terms(
        "SELECT result, year(timezone('UTC', kickoff) - INTERVAL 6 MONTH) FROM played",
        large_dir,
    )

    def compute_log_likelihood_gain(rows, year):
        train_labels = [result for result, season_year in results if season_year < year]
        priors = {
            result: train_labels.count(result) / len(train_labels)
            for result in PROBABILITY_COLUMNS
        }
        return sum(
            math.log(row[PROBABILITY_COLUMNS[row["actual"]]] / priors[row["actual"]])
            for row in rows
        )

    comparison_rows = to_dicts(queries.compare_xg_feature_sets(spark, large_dir))
    for name in ("results_only", "with_xg"):
        assert (
            compute_log_likelihood_gain(
                [row for row in comparison_rows if row["feature_set"] == name], 2024
            )
            > 0
        )
    backtest_rows = [
        row
        for row in to_dicts(queries.walk_forward_backtest(spark, large_dir))
        if row["training_matches"] >= 800
    ]
    folds = {
        year: [row for row in backtest_rows if row["fold_year"] == year]
        for year in {row["fold_year"] for row in backtest_rows}
    }
    assert (
        sum(
            compute_log_likelihood_gain(rows, year)
            for year, rows in folds.items()
            if len(rows) >= 800
        )
        > 0
    )


def test_feature_caps_clip_values_and_are_configurable(spark):
    matches = played_matches_with_xg(
        landed(spark, document(1, score=(8, 0)), document(2, on_day=1))
    )
    for caps, expected in {FeatureCaps(): 6 / 4, FeatureCaps(goals=100): 8 / 4}.items():
        assert_same_rows(
            build_features(matches, ceilings=caps)["match_id", "goals_for_30"],
            [(1, 0.0), (2, expected)],
        )


def test_result_does_not_leak_into_own_or_earlier_predictions(spark, tmp_path):
    matches, changed_id = seasons(), 100
    before = experiments.walk_forward(landed(spark, *matches), str(tmp_path))
    matches[changed_id]["header"]["teams"] = [{"score": 0}, {"score": 9}]
    matches[changed_id]["content"] = {}
    after = experiments.walk_forward(landed(spark, *matches), str(tmp_path))

    def get_probabilities(evaluation, condition):
        return sorted(
            to_tuples(
                evaluation.predictions.filter(condition).select(
                    "match_id", *PROBABILITY_COLUMNS.values()
                )
            )
        )

    assert_same_rows(
        get_probabilities(after, f"match_id <= {changed_id}"),
        get_probabilities(before, f"match_id <= {changed_id}"),
        1e-7,
    )
    assert get_probabilities(after, f"match_id > {changed_id}") != get_probabilities(
        before, f"match_id > {changed_id}"
    )
    folds = before.report.selectExpr(
        "fold_year", "training_matches", "matches", "log_loss < baseline_log_loss"
    )
    assert_same_rows(folds, [(2023, 67, 73, True), (2024, 140, 60, True)])


def test_results_only_model_ignores_shots(spark, tmp_path):
    with_shots, without_shots = (
        experiments.compare_feature_sets(
            landed(spark, *seasons(include_shots)), day(0), str(tmp_path)
        ).predictions
        for include_shots in (True, False)
    )
    assert dict(to_tuples(with_shots.groupBy("feature_set").count())) == {
        "results_only": 54,
        "with_xg": 54,
    }
    results_only_filter = "feature_set = 'results_only'"
    xg_filter = "feature_set = 'with_xg'"
    assert_same_rows(
        with_shots.filter(results_only_filter),
        to_tuples(without_shots.filter(results_only_filter)),
        1e-7,
    )
    assert sorted(to_tuples(with_shots.filter(xg_filter))) != sorted(
        to_tuples(without_shots.filter(xg_filter))
    )


def test_fixture_features_equal_played_match_features(spark, strained):
    played_features = build_features(played_matches_with_xg(landed(spark, *seasons())))
    matches = played_matches_with_xg(landed(strained, *seasons()))
    fixture = matches.filter("match_id = 199").select(
        "match_id", "kickoff", "home_team_id", "away_team_id"
    )
    fixture_features = build_features(matches.filter("match_id < 199"), fixture)
    assert_same_rows(
        fixture_features.drop("actual"), to_tuples(played_features.drop("actual"))
    )


def test_upcoming_fixtures_are_predicted_for_configured_teams(spark, tmp_path):
    kickoff = day(300).isoformat()
    fixtures = [
        entry(1, 901, (6, 1), utc_time=kickoff),
        entry(2, 902, (77, 2), utc_time=kickoff),
    ]
    excluded_fixtures = [
        entry(3, 903, (6, 1), utc_time=kickoff, cancelled=True),
        entry(4, 904, (6, 6), utc_time=kickoff),
    ]
    tables = {
        "match_documents": [
            landing(landing_id, match) for landing_id, match in enumerate(seasons())
        ],
        "fixture_entries": [
            *fixtures,
            *excluded_fixtures,
            entry(5, 905, utc_time="TBC"),
        ],
        "team_configs": [
            config(6, "six"),
            config(1, "one"),
            config(1, "uno"),
            config(77, "new"),
        ],
    }
    data_dir = write_feed(tmp_path, tables)
    root = str(tmp_path / "out")
    predictions = queries.predict_upcoming_fixtures(spark, data_dir, root)
    probabilities_df = predictions.select(
        "match_id", "team_id", "p_win", "p_draw", "p_loss"
    )
    probabilities = {row[:2]: row[2:] for row in to_tuples(probabilities_df)}
    assert set(probabilities) == {(901, 6), (901, 1), (902, 77)}
    assert_valid_distribution(probabilities[902, 77])
    assert probabilities[901, 6] == probabilities[901, 1][::-1]
    assert probabilities[901, 6][0] > 0.5
    saved_model_predictions = queries.predict_upcoming_fixtures(
        spark, data_dir, root, model=f"{root}/upcoming/model"
    )
    assert_same_rows(saved_model_predictions, to_tuples(predictions))


def test_tuning_selects_candidate_with_lowest_validation_loss(spark, tmp_path):
    tuning = experiments.tune_hyperparameters(
        landed(spark, *seasons()),
        day(-300),
        day(0),
        str(tmp_path),
        [(1,), (20,)],
        [0.1, 100],
    )
    best = min(to_dicts(tuning.candidates), key=lambda row: row["log_loss"])
    assert tuning.candidates.count() == 4
    assert (
        to_tuples(tuning.winner.select("windows", "regularisation"))
        == [(best["windows"], 0.1)]
        == [("20", 0.1)]
    )
    assert OutcomeModel.load(spark, f"{tmp_path}/model").features == get_feature_names(
        [20]
    )
    assert dict(to_tuples(tuning.effects.select("feature", "effect")))["xg_for_20"] > 0


def test_probabilities_are_valid_with_empty_training_set_and_corrupted_data(
    spark, awkward_dir
):
    rows = to_dicts(
        queries.predict_match_outcome(spark, awkward_dir, held_out_from="2000-01-01")
    )
    assert len(rows) == terms("SELECT count(*) FROM played", awkward_dir)[0][0]
    for row in rows:
        assert_valid_distribution(
            [row[column] for column in PROBABILITY_COLUMNS.values()]
        )
