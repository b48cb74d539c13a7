"""Prediction jobs. Each takes a Spark session and the feed's data directory.

Models, predictions and reports are written under `root`, which defaults to a new directory in the session's shared
directory. In model features, goals and expected goals are capped at `max_goals`, and rest days at `max_rest_days`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.prediction import experiments, forecasts, outlook, upcoming
from matchmart.prediction.inputs import DEFAULT_FEATURE_CAPS, FeatureCaps
from matchmart.session import resolve_output_root
from matchmart.sources.feed import (
    documents,
    fixture_entries,
    forecast_log,
    team_configs,
)

DEFAULT_HOLDOUT_START = "2024-07-01"

_PROBABILITY_COLUMN_NAMES = ("p_home", "p_draw", "p_away")


def predict_match_outcome(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    held_out_from: str = DEFAULT_HOLDOUT_START,
    max_goals: int = DEFAULT_FEATURE_CAPS.goals,
    max_rest_days: int = DEFAULT_FEATURE_CAPS.rest_days,
) -> DataFrame:
    """Train the outcome model on matches before `held_out_from`, save it and predict the holdout set."""
    path = f"{resolve_output_root(spark, root)}/hold_out"
    feature_caps = FeatureCaps(max_goals, max_rest_days)
    evaluation = experiments.hold_out(
        documents(spark, data_dir), held_out_from, path, feature_caps
    )
    return evaluation.predictions.select(
        "match_id",
        "kickoff",
        "home_team_id",
        "away_team_id",
        *_PROBABILITY_COLUMN_NAMES,
        "predicted",
        "actual",
    )


def predict_upcoming_fixtures(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: str = "2025-05-01",
    model: str | None = None,
    max_goals: int = DEFAULT_FEATURE_CAPS.goals,
    max_rest_days: int = DEFAULT_FEATURE_CAPS.rest_days,
) -> DataFrame:
    """Predict the configured teams' fixtures from `as_of` onwards, using the saved `model` or training a new one."""
    sources = (
        team_configs(spark, data_dir),
        fixture_entries(spark, data_dir),
        documents(spark, data_dir),
    )
    path = f"{resolve_output_root(spark, root)}/upcoming"
    feature_caps = FeatureCaps(max_goals, max_rest_days)
    return upcoming.predict_upcoming(*sources, as_of, path, model, feature_caps)


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    max_goals: int = DEFAULT_FEATURE_CAPS.goals,
    max_rest_days: int = DEFAULT_FEATURE_CAPS.rest_days,
) -> DataFrame:
    """Predict each year with a model trained on all earlier years to measure out-of-sample performance."""
    path = f"{resolve_output_root(spark, root)}/backtest"
    feature_caps = FeatureCaps(max_goals, max_rest_days)
    evaluation = experiments.walk_forward(
        documents(spark, data_dir), path, feature_caps
    )
    return evaluation.predictions.select(
        "match_id",
        "fold_year",
        "training_matches",
        *_PROBABILITY_COLUMN_NAMES,
        "predicted",
        "actual",
    )


def compare_xg_feature_sets(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    held_out_from: str = DEFAULT_HOLDOUT_START,
    max_goals: int = DEFAULT_FEATURE_CAPS.goals,
    max_rest_days: int = DEFAULT_FEATURE_CAPS.rest_days,
) -> DataFrame:
    """Train the same model with and without expected goals (xG) features to test whether they improve predictions."""
    path = f"{resolve_output_root(spark, root)}/feature_sets"
    feature_caps = FeatureCaps(max_goals, max_rest_days)
    evaluation = experiments.compare_feature_sets(
        documents(spark, data_dir), held_out_from, path, feature_caps
    )
    return evaluation.predictions.select(
        "feature_set", "match_id", *_PROBABILITY_COLUMN_NAMES, "actual"
    )


def tune_outcome_model(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    validation_from: str = "2023-07-01",
    held_out_from: str = DEFAULT_HOLDOUT_START,
    max_goals: int = DEFAULT_FEATURE_CAPS.goals,
    max_rest_days: int = DEFAULT_FEATURE_CAPS.rest_days,
) -> DataFrame:
    """Tune rolling windows and regularisation on a time-based split, save the best model and report feature effects.

    The `section` column identifies the row type: "validation" for each candidate's validation metrics, "held_out" for
    the best model's holdout metrics and "effect" for its feature effects.
    """
    path = f"{resolve_output_root(spark, root)}/tuning"
    feature_caps = FeatureCaps(max_goals, max_rest_days)
    tuning = experiments.tune_hyperparameters(
        documents(spark, data_dir),
        validation_from,
        held_out_from,
        path,
        ceilings=feature_caps,
    )
    sections = {
        "validation": tuning.candidates,
        "held_out": tuning.winner,
        "effect": tuning.effects,
    }
    validation_metrics, holdout_metrics, feature_effects = (
        df.select(F.lit(name).alias("section"), "*") for name, df in sections.items()
    )
    return validation_metrics.unionByName(holdout_metrics).unionByName(
        feature_effects, allowMissingColumns=True
    )


def forecast_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate external models' forecasts against actual results: accuracy, log loss and Brier score per season."""
    return forecasts.forecast_validation(
        forecast_log(spark, data_dir), documents(spark, data_dir)
    )


def forecast_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each external model's confusion matrix, with precision and recall."""
    return forecasts.forecast_confusion(
        forecast_log(spark, data_dir), documents(spark, data_dir)
    )


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each external model's predicted probabilities with observed outcome frequencies."""
    return forecasts.forecast_calibration(
        forecast_log(spark, data_dir), documents(spark, data_dir)
    )


def forecast_season_tables(
    spark: SparkSession,
    data_dir: str,
    num_simulations: int = outlook.DEFAULT_SIMULATIONS,
) -> DataFrame:
    """Compute each team's expected final points and probability of finishing first from match forecasts."""
    return outlook.simulate_season(
        fixture_entries(spark, data_dir), forecast_log(spark, data_dir), num_simulations
    )
