"""The match outcome model (win, draw or loss): multinomial logistic regression on `inputs.build_features`."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.functions.outcomes import (
    PROBABILITY_COLUMNS,
    OUTCOMES,
    most_likely_label,
)
from matchmart.prediction.inputs import DEFAULT_FEATURE_CAPS, FeatureCaps
from matchmart.sources.folders import VersionedFolder

DEFAULT_REGULARISATION = 0.1

# Probability floor, so that no outcome is assigned zero probability.
_MIN_PROBABILITY = 1e-6
# Task completion order is nondeterministic, so a fit's last digits vary between runs. Round probabilities to drop them.
_DECIMALS = 9


def _with_feature_vector(
    features_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    return features_df.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(feature_names)})"))
    )


@dataclass(frozen=True)
class OutcomeModel:
    """A fitted logistic regression with its ordered feature columns and the caps used to build them."""

    regression: LogisticRegressionModel
    features: Sequence[str]
    ceilings: FeatureCaps = DEFAULT_FEATURE_CAPS

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        feature_names: Sequence[str],
        regularisation: float = DEFAULT_REGULARISATION,
    ) -> OutcomeModel:
        """Fit a model that predicts `actual` from the given features.

        Add-one smoothing appends one all-zero row (two evenly matched teams) per outcome. This keeps the fit
        well defined when the training set is empty or does not contain all three outcomes.
        """
        outcomes_sql = ", ".join(f"'{outcome}'" for outcome in OUTCOMES)
        labelled_df = train_df.selectExpr(
            f"array_position(array({outcomes_sql}), actual) - 1 AS label",
            *feature_names,
        )
        smoothing_df = train_df.sparkSession.range(0, len(OUTCOMES), numPartitions=1)
        examples = _with_feature_vector(
            labelled_df.union(
                smoothing_df.selectExpr("id", *["0D"] * len(feature_names))
            ),
            feature_names,
        )
        return cls(
            LogisticRegression(family="multinomial", regParam=regularisation).fit(
                examples
            ),
            list(feature_names),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OutcomeModel:
        """Load the latest committed model version from `path`."""
        versions = VersionedFolder(spark, path)
        for version, metadata in versions.committed():
            regression = LogisticRegressionModel.load(versions.folder(version))
            return cls(
                regression,
                metadata["features"],
                FeatureCaps(*metadata.get("ceilings", ())),
            )
        raise FileNotFoundError(f"No model has been saved to {path}")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this model as the latest version at `path`, keeping earlier versions."""
        versions = VersionedFolder(spark, path)
        version = versions.next_number()
        self.regression.save(versions.folder(version))
        versions.commit(version, features=self.features, ceilings=self.ceilings)

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add the `p_home`, `p_draw` and `p_away` probabilities and the most likely outcome as `predicted`."""
        scale = 1 - len(OUTCOMES) * _MIN_PROBABILITY
        probability_exprs = [
            f"round(chances[{index}] * {scale}D + {_MIN_PROBABILITY}, {_DECIMALS}) AS {column}"
            for index, column in enumerate(PROBABILITY_COLUMNS.values())
        ]
        return (
            self.regression.transform(_with_feature_vector(features_df, self.features))
            .withColumn("chances", vector_to_array(F.col("probability")))
            .selectExpr(*features_df.columns, *probability_exprs)
            .withColumn("predicted", most_likely_label())
        )

    def effects(self, train_df: DataFrame) -> DataFrame:
        """Return each feature's effect on the log odds of a home versus away win, per standard deviation increase."""
        coefficients = self.regression.coefficientMatrix.toArray()
        coefficient_diffs = (
            coefficients[OUTCOMES.index("home_win")]
            - coefficients[OUTCOMES.index("away_win")]
        )
        effect_columns = [
            (F.stddev_pop(name) * float(diff)).alias(name)
            for name, diff in zip(self.features, coefficient_diffs)
        ]
        return train_df.agg(*effect_columns).unpivot(
            [], list(self.features), "feature", "effect"
        )
