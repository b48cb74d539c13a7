"""Predictions for the configured teams' upcoming fixtures."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.extraction.fixtures import upcoming_fixtures
from matchmart.features.xg import played_matches_with_xg
from matchmart.functions.outcomes import (
    explode_sides,
    most_likely_label,
    opponent_side_column,
    own_side_column,
)
from matchmart.functions.times import TimestampLike, timestamp_literal
from matchmart.operators.skew import dimension_join
from matchmart.prediction.inputs import (
    DEFAULT_FEATURE_CAPS,
    FeatureCaps,
    get_feature_names,
    build_features,
    get_required_windows,
)
from matchmart.prediction.model import OutcomeModel
from matchmart.session import materialize
from matchmart.sources.tables import store

# Maps each team result to its probability column, in tie-breaking order.
_TEAM_PROBABILITY_COLUMNS = {"win": "p_win", "draw": "p_draw", "loss": "p_loss"}


def predict_upcoming(
    configs: DataFrame,
    entries: DataFrame,
    landings: DataFrame,
    as_of: TimestampLike,
    root: str,
    model_path: str | None = None,
    feature_caps: FeatureCaps = DEFAULT_FEATURE_CAPS,
) -> DataFrame:
    """Write win, draw and loss probabilities for each configured team in each upcoming fixture.

    If `model_path` is given, the saved model is used with its own feature caps. Otherwise, a model is trained on
    matches before `as_of` and saved to `root/model`. Rerunning overwrites the predictions.
    """
    spark = landings.sparkSession
    model = OutcomeModel.load(spark, model_path) if model_path else None
    feature_names, feature_caps = (
        (model.features, model.ceilings)
        if model
        else (get_feature_names(), feature_caps)
    )
    history = played_matches_with_xg(landings).filter(
        F.col("kickoff") < timestamp_literal(as_of)
    )
    features = materialize(
        build_features(
            history,
            upcoming_fixtures(entries, as_of),
            get_required_windows(feature_names),
            feature_caps,
        )
    )
    if model is None:
        trained_model = OutcomeModel.fit(
            features.filter("actual IS NOT NULL"), feature_names
        )
        replace(trained_model, ceilings=feature_caps).save(spark, f"{root}/model")
        model = OutcomeModel.load(spark, f"{root}/model")
    team_predictions = (
        model.predict(features.filter("actual IS NULL"))
        .withColumn("side", explode_sides())
        .select(
            "match_id",
            own_side_column("team_id").alias("team_id"),
            opponent_side_column("team_id").alias("opponent_id"),
            "side",
            "kickoff",
            F.expr("if(side = 'home', p_home, p_away) AS p_win"),
            "p_draw",
            F.expr("if(side = 'home', p_away, p_home) AS p_loss"),
        )
        .withColumn("predicted", most_likely_label(_TEAM_PROBABILITY_COLUMNS))
    )
    configured_team_predictions = dimension_join(
        team_predictions,
        configs.select("team_id").distinct(),
        ["team_id"],
        ["match_id"],
        "semi",
    )
    return store(
        configured_team_predictions.select(*team_predictions.columns),
        f"{root}/predictions",
    )
