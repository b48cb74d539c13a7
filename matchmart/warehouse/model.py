"""The model definition shared by staging models and marts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.documents.records import Projection, read_latest_matches
from matchmart.functions.times import TimestampLike, timestamp_literal
from matchmart.sources.tables import store


@dataclass(frozen=True, eq=False)
class Model:
    """A table derived from the latest record of each match.

    `needs` lists the projections that `build` reads. A record embeds its own lineups and statistics, so no model
    joins on the match id. `stored_order` maps each sort column to True for ascending or False for descending.
    """

    name: str
    build: Callable[..., DataFrame]
    needs: Sequence[Projection]
    stamps: Sequence[str] = ("inserted_at",)
    stored_order: Mapping[str, bool] = field(default_factory=dict)

    def from_landings(self, landings: DataFrame) -> DataFrame:
        """Build the model from `landings`, parsing only the required document fields."""
        return self.build(read_latest_matches(landings, *self.needs))

    def stamped(self, df: DataFrame, run_at: TimestampLike | None = None) -> DataFrame:
        """Return `df` with the model's audit columns set to `run_at`, which defaults to the current time."""
        return df.withColumns(
            dict.fromkeys(
                self.stamps, timestamp_literal(run_at or datetime.now(timezone.utc))
            )
        )

    def publish(self, df: DataFrame, run_at: TimestampLike | None = None) -> DataFrame:
        """Register `df` with audit columns as a temp view named after the model, and return the original `df`."""
        self.stamped(df, run_at).createOrReplaceTempView(self.name)
        return df

    def store(
        self, df: DataFrame, path: str, run_at: TimestampLike | None = None
    ) -> DataFrame:
        """Sort `df` by `stored_order`, add audit columns, overwrite the table at `path`, and return that table."""
        sort_cols = [
            F.asc_nulls_last(name) if ascending else F.desc_nulls_last(name)
            for name, ascending in self.stored_order.items()
        ]
        return store(
            self.stamped(df.orderBy(*sort_cols) if sort_cols else df, run_at), path
        )
