"""Last-write-wins deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions.sql import quoted


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row for each key by the `order` columns, with nulls sorting lowest.

    Keyword arguments are aggregates over all of the key's rows; each adds or replaces a column.

    This uses an aggregation rather than a window, so each task shuffles one row per key regardless of
    how many versions it read, and all consumers of the result reuse that shuffle.
    """
    payload = ", ".join(
        quoted(name)
        for name in rows.columns
        if name not in key and name not in aggregates
    )
    latest_row = F.expr(
        f"max_by(struct({payload}), struct({', '.join(order)})) AS _newest"
    )
    agg_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        rows.groupBy(*key)
        .agg(latest_row, *agg_columns)
        .select(*key, "_newest.*", *aggregates)
    )
