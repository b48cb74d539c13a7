"""The end-to-end daily pipeline: land, build and test."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.functions.outcomes import match_result
from matchmart.plans.build import Warehouse
from matchmart.plans.landing import land_finished_matches, read_landed_documents
from matchmart.sources.folders import Folder
from matchmart.sources.tables import Table


class DailyRun:
    """A resumable daily refresh of the landed files and the warehouse under `root`.

    Each completed stage checkpoints its counts in `runs/<run_id>`, alongside the run's manifest. Rerunning the same
    `run_id` skips the checkpointed stages and reruns the rest, each of which overwrites its own output.
    """

    def __init__(self, spark: SparkSession, root: str, run_id: str) -> None:
        self.root = root
        self.warehouse = Warehouse(spark, root)
        self._manifest = Table(spark, f"{root}/runs/{run_id}/manifest")
        self._log = Folder(spark, f"{root}/runs/{run_id}")

    def run(
        self, configs: DataFrame, entries: DataFrame, source: DataFrame
    ) -> dict[str, dict[str, int]]:
        """Run or resume all stages. Returns counts of files per outcome, rows per model and failures per key test."""
        stages = {
            "land": lambda: self._land(configs, entries, source),
            "build": self._build,
            "test": self._test,
        }
        return {name: self._once(name, stage) for name, stage in stages.items()}

    def landed_matches(self) -> DataFrame:
        """Summarise each landed match from the run's outputs: its folder count, result and staging row counts."""
        folder_counts = (
            self._manifest.read()
            .groupBy("match_id")
            .agg(F.count_distinct("team_name").alias("folders"))
        )
        matches = self.warehouse.read("fact_matches").join(folder_counts, "match_id")
        model_by_count_column = {
            "lineup_entries": "dim_players",
            "stat_items": "fact_stats",
        }
        for column, model in model_by_count_column.items():
            counts = (
                self.warehouse.read(model)
                .groupBy("match_id")
                .agg(F.count("*").alias(column))
            )
            matches = matches.join(counts, "match_id", "left")
        return matches.fillna(0, list(model_by_count_column)).select(
            "match_id",
            "folders",
            F.col("match_time_utc").alias("kickoff"),
            "match_status",
            "home_score",
            "away_score",
            match_result().alias("result"),
            *model_by_count_column,
        )

    def _once(self, name: str, stage: Callable[[], DataFrame]) -> dict[str, int]:
        """Run `stage` unless checkpointed. It returns only a few (label, count) rows: one per outcome, model or test."""
        if not self._log.has(f"{name}.json"):
            self._log.publish(f"{name}.json", json.dumps(dict(stage().collect())))
        return json.loads(self._log.read_text(f"{name}.json"))

    def _land(
        self, configs: DataFrame, entries: DataFrame, source: DataFrame
    ) -> DataFrame:
        manifest = land_finished_matches(
            configs, entries, source, self.root, self._manifest.versions.path
        )
        return manifest.groupBy("outcome").count()

    def _build(self) -> DataFrame:
        self.warehouse.build(read_landed_documents(self._manifest.read(), self.root))
        return self.warehouse.sizes().select("model", "row_count")

    def _test(self) -> DataFrame:
        return self.warehouse.test().summary.select(
            F.concat_ws(".", "model", "column_name", "test_name"), "failures"
        )
