"""Declarative data tests that run against the built warehouse models."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.documents.fields import STATUSES
from matchmart.documents.sections import ROLES
from matchmart.functions.outcomes import OUTCOMES, RATING_CATEGORIES, SIDES
from matchmart.operators import checks
from matchmart.sources.tables import Table

_TEST_KEY = ("model", "test_name", "column_name")


@dataclass(frozen=True)
class ColumnTest:
    """A data test for one column.

    `check` takes the model's DataFrame, the column name and, if set, the `parent` model's DataFrame, and returns the
    failures.
    """

    model: str
    column: str
    name: str
    check: Callable[..., DataFrame]
    parent: str | None = None

    @property
    def models(self) -> list[str]:
        """The names of the models this test depends on."""
        return [self.model, self.parent] if self.parent else [self.model]

    def label(self) -> list[str]:
        """Return SQL expressions for the columns that identify this test."""
        return [
            f"'{value}' AS {name}"
            for name, value in zip(_TEST_KEY, (self.model, self.name, self.column))
        ]

    def failures(self, built_models: Mapping[str, DataFrame]) -> DataFrame:
        """Return one row per failure, with the column value cast to a string."""
        df, *parent_dfs = (built_models[model] for model in self.models)
        return self.check(df, self.column, *parent_dfs).selectExpr(
            *self.label(), f"string({self.column}) AS value"
        )


def accepted_values_test(model: str, column: str, *values: str) -> ColumnTest:
    """Create a test that a column contains only the given values or null."""
    return ColumnTest(
        model,
        column,
        "accepted_values",
        partial(checks.accepted_values, accepted=values),
    )


def relationship_test(model: str, column: str, parent: str) -> ColumnTest:
    """Create a referential integrity test against the column of the same name in the `parent` model."""
    return ColumnTest(
        model,
        column,
        "relationships",
        partial(checks.relationships, target_column=column),
        parent,
    )


def expression_test(model: str, column: str, predicate: str) -> ColumnTest:
    """Create a test that an SQL predicate on a column never evaluates to false."""
    return ColumnTest(
        model,
        column,
        "expression_is_true",
        lambda df, _: checks.expression_is_true(df, predicate),
    )


KEY_TESTS = tuple(
    ColumnTest(model, "match_id", check.__name__, check)
    for model in ("fact_matches", "mart_match_details")
    for check in (checks.not_null, checks.unique)
)

CONTENT_TESTS = (
    accepted_values_test("dim_teams", "team_side", *SIDES),
    accepted_values_test("dim_players", "role", *ROLES),
    accepted_values_test("fact_matches", "match_status", *STATUSES),
    accepted_values_test("fact_stats", "is_highlighted", *SIDES, "equal"),
    accepted_values_test("mart_match_details", "result", *OUTCOMES),
    accepted_values_test(
        "mart_player_performance", "performance_category", *RATING_CATEGORIES, "poor"
    ),
    accepted_values_test(
        "mart_player_performance", "match_result", "win", "draw", "loss"
    ),
    accepted_values_test(
        "mart_team_statistics",
        "stat_advantage",
        "home_advantage",
        "away_advantage",
        "tied",
    ),
    relationship_test("fact_matches", "league_id", "dim_leagues"),
    relationship_test("fact_stats", "match_id", "fact_matches"),
    relationship_test("dim_players", "team_id", "dim_teams"),
    expression_test("fact_matches", "home_score", "home_score >= 0"),
    expression_test("fact_matches", "away_score", "away_score >= 0"),
    expression_test("dim_players", "rating", "rating >= 0 AND rating <= 10"),
)


class Verdict(NamedTuple):
    """Test results: `summary` has one row per test and `failures` has one row per failing key or value."""

    summary: DataFrame
    failures: DataFrame

    def passed(self) -> bool:
        """Return whether all tests passed."""
        return self.failures.isEmpty()


def run_tests(
    built_models: Mapping[str, DataFrame], tests: Sequence[ColumnTest], path: str
) -> Verdict:
    """Run all `tests`, even if some fail, and write their failures and summary under `path`.

    Existing results from other tests are preserved.
    """
    test_ids = sorted(f"'{test.model}.{test.name}.{test.column}'" for test in tests)
    test_filter = f"concat_ws('.', {', '.join(_TEST_KEY)}) IN ({', '.join(test_ids)})"

    def write_results(df: DataFrame, table_path: str) -> DataFrame:
        table = Table(df.sparkSession, table_path)
        table.replace_where(test_filter, df)
        return table.read().filter(test_filter)

    def count_checked_rows(model: str) -> DataFrame:
        labels = ", ".join(
            f"struct({', '.join(test.label())})"
            for test in tests
            if test.model == model
        )
        return (
            built_models[model]
            .selectExpr("count(*) AS rows_checked")
            .selectExpr(f"inline(array({labels}))", "*")
        )

    failures = write_results(
        reduce(DataFrame.unionByName, (test.failures(built_models) for test in tests)),
        f"{path}/failures",
    )
    summary = (
        reduce(
            DataFrame.unionByName,
            map(count_checked_rows, {test.model for test in tests}),
        )
        .join(failures.groupBy(*_TEST_KEY).count(), list(_TEST_KEY), "left")
        .select(
            *_TEST_KEY,
            "rows_checked",
            F.expr("coalesce(count, 0) AS failures"),
            F.isnull("count").alias("passed"),
        )
    )
    return Verdict(write_results(summary, f"{path}/summary"), failures)
