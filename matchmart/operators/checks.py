"""Declarative data quality checks for any table. Each returns its failures, so an empty result is a pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _count_occurrences(rows: DataFrame, column: str) -> DataFrame:
    return (
        rows.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("occurrences"))
    )


def not_null(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is null."""
    return rows.filter(F.col(column).isNull())


def unique(rows: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values, with their `occurrences`."""
    return _count_occurrences(rows, column).filter("occurrences > 1")


def accepted_values(
    rows: DataFrame, column: str, accepted: Sequence[object]
) -> DataFrame:
    """Return non-null values that are not in `accepted`, with their `occurrences`."""
    return _count_occurrences(rows.filter(~F.col(column).isin(*accepted)), column)


def relationships(
    rows: DataFrame, column: str, targets: DataFrame, target_column: str
) -> DataFrame:
    """Check referential integrity: return non-null values missing from `targets`, with their `occurrences`.

    Both sides are reduced to distinct values first, so frequent values don't skew the join.
    """
    target_keys = targets.select(F.col(target_column).alias(column)).distinct()
    return _count_occurrences(rows, column).join(target_keys, column, "anti")


def expression_is_true(rows: DataFrame, condition: Column | str) -> DataFrame:
    """Return the rows where `condition` is false. Rows where it evaluates to null pass."""
    return rows.filter(
        ~(F.expr(condition) if isinstance(condition, str) else condition)
    )
