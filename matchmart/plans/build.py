"""Build the staging models and then the marts from a single parse of the documents."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.documents.records import (
    LANDING_ORDER,
    column_name,
    get_latest_records,
    read_documents,
)
from matchmart.functions.times import TimestampLike
from matchmart.quality.model_tests import KEY_TESTS, ColumnTest, Verdict, run_tests
from matchmart.session import run_concurrently, materialize_as_parquet, scratch_folder
from matchmart.sources.tables import Table
from matchmart.warehouse import marts, publishing, staging
from matchmart.warehouse.model import Model
from matchmart.warehouse.raw import RAW_MATCHES

SOURCE_VIEW = "match_documents"
MARTS_SCHEMA = "marts"

LAYERS = {"staging": (RAW_MATCHES, *staging.MODELS), "marts": marts.MODELS}
LAYER_BY_MODEL = {
    model.name: layer for layer, models in LAYERS.items() for model in models
}


def select_models(select: Sequence[str] = ()) -> list[Model]:
    """Return the models matching the model or layer names in `select`, or all models if it is empty."""
    if unknown := set(select) - {*LAYERS, *LAYER_BY_MODEL}:
        raise ValueError(f"No such model or layer: {', '.join(sorted(unknown))}")
    selectors = set(select or LAYERS)
    return [
        model
        for layer, models in LAYERS.items()
        for model in models
        if selectors & {layer, model.name}
    ]


def select_tests(
    tests: Sequence[ColumnTest], select: Sequence[str] = ()
) -> list[ColumnTest]:
    """Filter `tests` to those declared on the selected models."""
    model_names = {model.name for model in select_models(select)}
    selected_tests = [test for test in tests if test.model in model_names]
    if not selected_tests:
        raise ValueError(
            f"No such test is declared on {', '.join(sorted(model_names))}"
        )
    return selected_tests


class Warehouse:
    """Builds, reads and tests the models stored under `root` as `<layer>/<model>`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def has(self, name: str) -> bool:
        """Return whether a model has been built."""
        return Table(self.spark, self._path(name)).exists()

    def read(self, name: str) -> DataFrame:
        """Read the latest build of a model."""
        return Table(self.spark, self._path(name)).read()

    def build(
        self,
        landings: DataFrame,
        select: Sequence[str] = (),
        run_at: TimestampLike | None = None,
    ) -> None:
        """Rebuild the selected models with the `run_at` timestamp and register each as a temp view under its name.

        Marts run after the staging layer because they join its league dimension. Models within a layer run concurrently.
        """
        models, run_at = select_models(select), run_at or datetime.now(timezone.utc)
        if RAW_MATCHES in models:
            landings.createOrReplaceTempView(SOURCE_VIEW)

        def build_model(model: Model, *dimensions: DataFrame) -> None:
            model_df = model.build(
                documents if model is RAW_MATCHES else matches, *dimensions
            )
            model.store(
                model_df, self._path(model.name), run_at
            ).createOrReplaceTempView(model.name)

        with scratch_folder(self.spark) as scratch_dir:
            documents, matches = self._parse(landings, models, scratch_dir)
            run_concurrently(
                self.spark,
                build_model,
                [model for model in models if model not in marts.MODELS],
            )
            selected_marts = [model for model in models if model in marts.MODELS]
            leagues = (
                self.read(staging.DIM_LEAGUES.name)
                if staging.DIM_LEAGUES in models
                else None
            )
            if leagues is None and selected_marts and len(models) > 1:
                leagues = materialize_as_parquet(
                    staging.dim_leagues(matches), scratch_dir
                )
            run_concurrently(
                self.spark, lambda mart: build_model(mart, leagues), selected_marts
            )

    def register_marts(self, schema: str = MARTS_SCHEMA) -> DataFrame:
        """Register the stored marts as tables in the session's catalog, without building them.

        Returns a per-league summary, queried by table name from a new session. Register them again after each build.
        """
        mart_names = [model.name for model in marts.MODELS]
        for name in mart_names:
            publishing.register_table(Table(self.spark, self._path(name)), schema, name)
        new_session = self.spark.newSession()
        path = f"{self.root}/catalog/overview"
        Table(new_session, path).replace(
            publishing.summarise_marts_by_league(new_session, schema, mart_names)
        )
        return Table(self.spark, path).read()

    def publish(self) -> None:
        """Register every built model as a temp view under its name, including those built in other sessions."""
        for name in filter(self.has, LAYER_BY_MODEL):
            self.read(name).createOrReplaceTempView(name)

    def sizes(self, select: Sequence[str] = ()) -> DataFrame:
        """Return each selected model's row count and, if it has a `match_id` column, its distinct match count."""

        def count_rows(model: Model) -> DataFrame:
            model_df = self.read(model.name)
            match_count = (
                F.count_distinct("match_id")
                if "match_id" in model_df.columns
                else F.expr("bigint(NULL)")
            )
            label_columns = F.lit(model.name).alias("model"), F.lit(
                LAYER_BY_MODEL[model.name]
            ).alias("layer")
            return model_df.agg(
                *label_columns,
                F.count("*").alias("row_count"),
                match_count.alias("match_count"),
            )

        return reduce(DataFrame.unionByName, map(count_rows, select_models(select)))

    def test(self, tests: Sequence[ColumnTest] = KEY_TESTS) -> Verdict:
        """Run tests on the stored models, overwriting only those tests' results in the tables under `root/tests`."""
        model_dfs = {
            name: self.read(name)
            for name in {name for test in tests for name in test.models}
        }
        return run_tests(model_dfs, tests, f"{self.root}/tests")

    def _path(self, name: str) -> str:
        return f"{self.root}/{LAYER_BY_MODEL[name]}/{name}"

    @staticmethod
    def _parse(
        landings: DataFrame, models: Sequence[Model], scratch_dir: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return all parsed records and the latest record per match, with the columns the models require.

        Records shared by several models are materialized as Parquet, so each model benefits from column pruning.
        """
        documents = read_documents(
            landings, *(field for model in models for field in model.needs)
        ).drop("body")
        is_shared = len(models) > 1
        if is_shared and RAW_MATCHES in models:
            documents = materialize_as_parquet(documents, scratch_dir)
        required_columns = [
            column_name(field)
            for model in models
            if model is not RAW_MATCHES
            for field in model.needs
        ]
        columns = dict.fromkeys(("match_id", *LANDING_ORDER, *required_columns))
        records = documents.filter("match_id IS NOT NULL").selectExpr(*columns)
        return documents, (
            materialize_as_parquet(get_latest_records(records), scratch_dir)
            if is_shared
            else get_latest_records(records)
        )
