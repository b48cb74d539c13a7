"""Evaluate forecasts incrementally as match results arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchmart.documents.records import LANDING_ORDER
from matchmart.features.games import IS_PLAYED, read_result_records
from matchmart.prediction.forecasts import join_forecasts_to_outcomes, well_formed
from matchmart.session import run_concurrently, materialize
from matchmart.sources.keyed import KeyedTable
from matchmart.streaming.runs import for_each_batch

_OUTCOME_COLUMNS = (
    "forecast_id",
    "match_id",
    "model_name",
    "issued_at",
    "kickoff",
    "predicted",
    "actual",
)


def upsert_forecast_outcomes(
    forecasts: DataFrame, landings: DataFrame, root: str
) -> DataFrame:
    """Maintain one row per valid forecast of a played match, with a `correct` flag.

    A stream-stream join can't retract rows, but a corrected document must update or delete its match's
    outcomes. Both inputs are therefore stored, and each batch re-evaluates the matches that appear in either.
    """
    spark = landings.sparkSession
    forecast_key = ["match_id", "forecast_id"]
    forecasts_table = KeyedTable(
        spark, f"{root}/forecasts", forecast_key, ["issued_at"]
    )
    results_table = KeyedTable(
        spark, f"{root}/forecast_results", ["match_id"], LANDING_ORDER
    )
    outcomes_table = KeyedTable(spark, f"{root}/forecast_outcomes", forecast_key)
    new_forecasts = well_formed(forecasts)
    new_results = read_result_records(landings)

    def evaluate_forecasts(keys: DataFrame | None) -> DataFrame:
        joined_df = join_forecasts_to_outcomes(
            forecasts_table.read(keys), results_table.read(keys).filter(IS_PLAYED)
        )
        return joined_df.selectExpr(*_OUTCOME_COLUMNS, "predicted = actual AS correct")

    def process_batch(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        updates_by_table = {
            forecasts_table: batch_df.filter("forecast_id IS NOT NULL").select(
                *new_forecasts.columns
            ),
            results_table: batch_df.filter("forecast_id IS NULL").select(
                *new_results.columns
            ),
        }
        run_concurrently(
            spark, lambda table: table.upsert(updates_by_table[table]), updates_by_table
        )
        outcomes_table.recompute(evaluate_forecasts, batch_df, ["match_id"])

    for_each_batch(
        new_forecasts.unionByName(new_results, allowMissingColumns=True),
        root,
        "forecast_outcomes",
        process_batch,
    )
    return outcomes_table.read()
