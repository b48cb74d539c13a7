"""Evaluate forecasts from external models against match results.

A forecast is valid if its three probabilities are in [0, 1] and sum to about 1, and it was issued before the
kick-off of a match that has since been played. Reports use the latest valid forecast per model and match.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.features.games import played_matches
from matchmart.functions.outcomes import (
    PROBABILITY_COLUMNS,
    OUTCOMES,
    most_likely_label,
    match_result,
)
from matchmart.operators.latest import get_latest_per_key
from matchmart.operators.skew import hot_key_join
from matchmart.prediction import scores

LEAST_TOTAL, GREATEST_TOTAL = 0.99, 1.01
CALIBRATION_BANDS = 10

_PROBABILITY_COLUMN_NAMES = tuple(PROBABILITY_COLUMNS.values())


def well_formed(forecasts: DataFrame) -> DataFrame:
    """Return the forecasts with a non-null match id and probabilities in [0, 1] that sum to about 1."""
    in_range = " AND ".join(
        f"{column} >= 0 AND {column} <= 1" for column in _PROBABILITY_COLUMN_NAMES
    )
    sums_to_one = F.expr(" + ".join(_PROBABILITY_COLUMN_NAMES)).between(
        LEAST_TOTAL, GREATEST_TOTAL
    )
    return forecasts.filter(f"match_id IS NOT NULL AND {in_range}").filter(sums_to_one)


def join_forecasts_to_outcomes(
    forecasts: DataFrame, matches: DataFrame, *fields: str
) -> DataFrame:
    """Join well-formed `forecasts` issued before kick-off to played `matches`, adding `predicted` and `actual`."""
    results = matches.select(
        "match_id", "kickoff", match_result().alias("actual"), *fields
    )
    joined_df = hot_key_join(
        forecasts, results, ["match_id"], spread_by=["forecast_id"]
    )
    return joined_df.filter("issued_at < kickoff").withColumn(
        "predicted", most_likely_label()
    )


def _get_latest_forecasts(
    forecasts: DataFrame, landings: DataFrame, *fields: str
) -> DataFrame:
    valid_df = join_forecasts_to_outcomes(
        well_formed(forecasts).distinct(), played_matches(landings, *fields), *fields
    )
    return get_latest_per_key(
        valid_df, ["model_name", "match_id"], ["issued_at", "forecast_id"]
    )


def forecast_validation(forecasts: DataFrame, landings: DataFrame) -> DataFrame:
    """Compute accuracy, log loss and Brier score per model and season."""
    return (
        _get_latest_forecasts(forecasts, landings, "season")
        .groupBy("model_name", "season")
        .agg(
            F.count("*").alias("forecasts"),
            F.expr("count_if(predicted = actual) AS correct"),
            scores.accuracy().alias("accuracy"),
            scores.log_loss().alias("log_loss"),
            scores.brier().alias("brier"),
        )
    )


def forecast_confusion(forecasts: DataFrame, landings: DataFrame) -> DataFrame:
    """Compute the full 3x3 confusion matrix per model. The shares on the diagonal are precision and recall."""
    cells_sql = ", ".join(
        f"struct('{predicted}', '{actual}', count_if(predicted = '{predicted}' AND actual = '{actual}'))"
        for predicted, actual in product(OUTCOMES, OUTCOMES)
    )
    share_columns = {
        f"share_of_{axis}": F.try_divide(
            "forecasts", F.sum("forecasts").over(Window.partitionBy("model_name", axis))
        )
        for axis in ("predicted", "actual")
    }
    return (
        _get_latest_forecasts(forecasts, landings)
        .groupBy("model_name")
        .agg(F.expr(f"array({cells_sql}) AS cells"))
        .selectExpr("model_name", "inline(cells) AS (predicted, actual, forecasts)")
        .withColumns(share_columns)
    )


def forecast_calibration(
    forecasts: DataFrame, landings: DataFrame, num_bins: int = CALIBRATION_BANDS
) -> DataFrame:
    """Compare mean predicted probability with observed frequency per model, outcome and probability bin."""
    stack_args = ", ".join(
        f"'{outcome}', {column}" for outcome, column in PROBABILITY_COLUMNS.items()
    )
    return (
        _get_latest_forecasts(forecasts, landings)
        .selectExpr(
            "model_name",
            "actual",
            f"stack({len(OUTCOMES)}, {stack_args}) AS (outcome, chance)",
        )
        .groupBy(
            "model_name",
            "outcome",
            F.expr(f"least(int(chance * {num_bins}), {num_bins - 1}) AS band"),
        )
        .agg(
            F.count("*").alias("forecasts"),
            F.expr("count_if(outcome = actual) AS occurred"),
            F.avg("chance").alias("avg_chance"),
            scores.accuracy("outcome").alias("observed_rate"),
        )
    )
