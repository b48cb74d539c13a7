"""Out-of-time evaluation of the outcome model.

Each experiment writes its `predictions` under `root`, along with a `report` comparing their accuracy and log loss
to a baseline that always predicts the training set's outcome frequencies.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.features.xg import played_matches_with_xg
from matchmart.functions.outcomes import PROBABILITY_COLUMNS, most_likely_label
from matchmart.functions.times import (
    TimestampLike,
    season_start_year,
    timestamp_literal,
)
from matchmart.prediction import scores
from matchmart.prediction.inputs import (
    DEFAULT_FEATURE_CAPS,
    DEFAULT_WINDOWS,
    FeatureCaps,
    get_feature_names,
    build_features,
)
from matchmart.prediction.model import OutcomeModel
from matchmart.session import run_concurrently, materialize
from matchmart.sources.tables import store
from matchmart.warehouse.staging import TEAM_IDS

WINDOW_GRID = ((5,), (10,), (30,), (5, 30))
REGULARISATION_GRID = (0.01, 0.1, 1.0)

_PREDICTION_COLUMNS = (
    "match_id",
    "kickoff",
    *TEAM_IDS,
    *PROBABILITY_COLUMNS.values(),
    "predicted",
    "actual",
)
_BASELINE_PROBABILITY_COLUMNS = {
    outcome: f"baseline_{column}" for outcome, column in PROBABILITY_COLUMNS.items()
}


class Evaluation(NamedTuple):
    """An experiment's stored predictions and metrics report."""

    predictions: DataFrame
    report: DataFrame


@dataclass(frozen=True)
class TrainTestSplit:
    """A training set, a holdout set of later matches, and the training set's match count per outcome."""

    training: DataFrame
    held_out: DataFrame
    outcomes: Mapping[str, int]

    @classmethod
    def of(
        cls, features_df: DataFrame, train_condition: Column, holdout_condition: Column
    ) -> TrainTestSplit:
        """Split materialized features into training and holdout sets using the two conditions."""
        train_df = features_df.filter(train_condition)
        return cls(
            train_df,
            features_df.filter(holdout_condition),
            dict(train_df.groupBy("actual").count().collect()),
        )

    def predictions(self, model: OutcomeModel, **tags: object) -> DataFrame:
        """Return model and baseline probabilities for the holdout set, with `tags` as literal columns."""
        train_count = sum(self.outcomes.values())
        class_priors = {
            column: self.outcomes.get(outcome, 0) / (train_count or 1)
            for outcome, column in _BASELINE_PROBABILITY_COLUMNS.items()
        }
        literal_columns = [
            F.lit(value).alias(name) for name, value in {**tags, **class_priors}.items()
        ]
        training_matches = F.lit(train_count).cast("bigint").alias("training_matches")
        return model.predict(self.held_out).select(
            *_PREDICTION_COLUMNS, training_matches, *literal_columns
        )


def _materialize_features(
    landings: DataFrame, ceilings: FeatureCaps, windows: Sequence[int] = DEFAULT_WINDOWS
) -> DataFrame:
    features_df = build_features(
        played_matches_with_xg(landings), windows=windows, ceilings=ceilings
    )
    return materialize(features_df.withColumn("year", season_start_year("kickoff")))


def _split_by_time(features_df: DataFrame, cutoff: TimestampLike) -> TrainTestSplit:
    is_before_cutoff = F.col("kickoff") < timestamp_literal(cutoff)
    return TrainTestSplit.of(features_df, is_before_cutoff, ~is_before_cutoff)


def _evaluate(
    prediction_dfs: Sequence[DataFrame], root: str, *group_columns: str
) -> Evaluation:
    predictions = store(
        reduce(DataFrame.unionByName, prediction_dfs), f"{root}/predictions"
    )
    report = (
        predictions.withColumn(
            "baseline_predicted", most_likely_label(_BASELINE_PROBABILITY_COLUMNS)
        )
        .groupBy(*group_columns, "training_matches")
        .agg(
            F.count("*").alias("matches"),
            scores.accuracy().alias("accuracy"),
            scores.accuracy("baseline_predicted").alias("baseline_accuracy"),
            scores.log_loss().alias("log_loss"),
            scores.log_loss("baseline_").alias("baseline_log_loss"),
        )
    )
    return Evaluation(predictions, store(report, f"{root}/report"))


def hold_out(
    landings: DataFrame,
    held_out_from: TimestampLike,
    root: str,
    ceilings: FeatureCaps = DEFAULT_FEATURE_CAPS,
) -> Evaluation:
    """Train on the matches before `held_out_from`, save the model to `root/model` and evaluate on the rest."""
    split = _split_by_time(_materialize_features(landings, ceilings), held_out_from)
    model = OutcomeModel.fit(split.training, get_feature_names())
    replace(model, ceilings=ceilings).save(landings.sparkSession, f"{root}/model")
    return _evaluate([split.predictions(model)], root)


def compare_feature_sets(
    landings: DataFrame,
    held_out_from: TimestampLike,
    root: str,
    ceilings: FeatureCaps = DEFAULT_FEATURE_CAPS,
) -> Evaluation:
    """Train and evaluate the model on the same split with the "results_only" and "with_xg" feature sets."""
    split = _split_by_time(_materialize_features(landings, ceilings), held_out_from)
    feature_sets = {
        "results_only": get_feature_names(with_xg=False),
        "with_xg": get_feature_names(),
    }

    def fit_and_predict(name: str) -> DataFrame:
        return split.predictions(
            OutcomeModel.fit(split.training, feature_sets[name]), feature_set=name
        )

    return _evaluate(
        run_concurrently(landings.sparkSession, fit_and_predict, feature_sets),
        root,
        "feature_set",
    )


def walk_forward(
    landings: DataFrame, root: str, ceilings: FeatureCaps = DEFAULT_FEATURE_CAPS
) -> Evaluation:
    """Evaluate each season year (starting 1 July) after the first, using a model trained on all earlier years."""
    features_df = _materialize_features(landings, ceilings)
    years = sorted(year for (year,) in features_df.select("year").distinct().collect())
    # With fewer than two years there is nothing to predict, so use the next, empty year to get an empty result.
    fold_years = years[1:] or [max(years, default=0) + 1]

    def fit_and_predict(year: int) -> DataFrame:
        split = TrainTestSplit.of(
            features_df, F.col("year") < year, F.col("year") == year
        )
        return split.predictions(
            OutcomeModel.fit(split.training, get_feature_names()), fold_year=year
        )

    return _evaluate(
        run_concurrently(landings.sparkSession, fit_and_predict, fold_years),
        root,
        "fold_year",
    )


class TuningResult(NamedTuple):
    """The validation report for all candidates, and the best model's holdout report and feature effects."""

    candidates: DataFrame
    winner: DataFrame
    effects: DataFrame


def tune_hyperparameters(
    landings: DataFrame,
    validation_from: TimestampLike,
    held_out_from: TimestampLike,
    root: str,
    window_grid: Sequence[Sequence[int]] = WINDOW_GRID,
    regularisation_grid: Sequence[float] = REGULARISATION_GRID,
    ceilings: FeatureCaps = DEFAULT_FEATURE_CAPS,
) -> TuningResult:
    """Grid search windows and regularisation by log loss between the two dates, training on earlier matches.

    The best model is refitted on all matches before `held_out_from`, saved to `root/model` and evaluated on the
    holdout set, which is not used for model selection. Features for all windows are computed in one pass.
    """
    spark = landings.sparkSession
    features_df = _materialize_features(
        landings,
        ceilings,
        sorted({size for windows in window_grid for size in windows}),
    )
    holdout_split = _split_by_time(features_df, held_out_from)
    validation_split = _split_by_time(holdout_split.training, validation_from)
    windows_by_name = {"+".join(map(str, windows)): windows for windows in window_grid}
    param_names = ("windows", "regularisation")
    param_grid = list(product(windows_by_name, map(float, regularisation_grid)))

    def run_trial(
        split: TrainTestSplit, windows: str, regularisation: float
    ) -> tuple[OutcomeModel, DataFrame]:
        model = OutcomeModel.fit(
            split.training, get_feature_names(windows_by_name[windows]), regularisation
        )
        return model, split.predictions(
            model, windows=windows, regularisation=regularisation
        )

    validation_predictions = run_concurrently(
        spark, lambda params: run_trial(validation_split, *params)[1], param_grid
    )
    validation_report = _evaluate(
        validation_predictions, f"{root}/validation", *param_names
    ).report
    best_params = (
        validation_report.orderBy(F.round("log_loss", 9), *param_names)
        .select(*param_names)
        .first()
        or param_grid[0]
    )
    model, predictions = run_trial(holdout_split, *best_params)
    replace(model, ceilings=ceilings).save(spark, f"{root}/model")
    effects = model.effects(holdout_split.training).withColumns(
        {name: F.lit(value) for name, value in zip(param_names, best_params)}
    )
    return TuningResult(
        validation_report,
        _evaluate([predictions], root, *param_names).report,
        store(effects, f"{root}/effects"),
    )
