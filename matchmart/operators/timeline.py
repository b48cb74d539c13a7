"""Skew-tolerant window functions over each key's rows in time order.

An ordinary key is a single window partition. A hot key is range-partitioned into blocks of consecutive rows, which
splits it evenly even when many rows share a timestamp. Each block is then its own window partition and receives only
the state it needs from preceding blocks: their totals, their last value or their last few rows.
The results match those of a plain window.

Ordinary and hot-key rows are kept separate between steps, so all windows over ordinary keys can share one shuffle,
and only the blocks, which a step reads twice, are materialized in between.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchmart.operators.skew import HotKeys
from matchmart.session import materialize

_BLOCK_COLUMN = "_block"
_UNSPLIT_BLOCK_ID = -1


@dataclass(frozen=True)
class Timeline:
    """Rows with a non-null `key` and an `order` that is unique within each key."""

    ordinary: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]
    blocks: DataFrame | None = None
    blocks_stored: bool = True

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> Timeline:
        """Materialize `rows`, detect hot keys and split them into blocks. Pass only the columns you need."""
        rows = materialize(rows)
        hot_keys = HotKeys.find(rows, key)
        if hot_keys is None:
            return cls(rows, tuple(key), tuple(order))
        hot_rows = rows.join(hot_keys.keys, list(key), "semi").repartitionByRange(
            hot_keys.parts, *key, *order
        )
        # Range boundaries are sampled, so materialize the blocks to keep them stable across reads.
        blocks = materialize(hot_rows.withColumn(_BLOCK_COLUMN, F.spark_partition_id()))
        return cls(
            rows.join(hot_keys.keys, list(key), "anti"),
            tuple(key),
            tuple(order),
            blocks,
        )

    @property
    def split(self) -> bool:
        """Whether any hot key was split into blocks."""
        return self.blocks is not None

    @property
    def rows(self) -> DataFrame:
        """All rows, with every column added so far."""
        return (
            self.ordinary.unionByName(self.blocks.drop(_BLOCK_COLUMN))
            if self.split
            else self.ordinary
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Timeline:
        """Apply a row-wise transformation that adds columns or filters rows. `func` must preserve unknown columns."""
        return self._with(
            func(self.ordinary), func(self.blocks) if self.split else None
        )

    def across_keys(self, **columns: Column) -> Timeline:
        """Add columns that depend on rows of other keys, such as a window over the two teams of a match."""
        if not self.split:
            return self._with(self.ordinary.withColumns(columns))
        combined = self.ordinary.withColumn(
            _BLOCK_COLUMN, F.lit(_UNSPLIT_BLOCK_ID)
        ).unionByName(self.blocks)
        rows = materialize(combined.withColumns(columns))
        is_ordinary = F.col(_BLOCK_COLUMN) == _UNSPLIT_BLOCK_ID
        ordinary = rows.filter(is_ordinary).drop(_BLOCK_COLUMN)
        blocks = rows.filter(~is_ordinary)
        return replace(self, ordinary=ordinary, blocks=blocks, blocks_stored=True)

    def previous(self, **values: Column) -> Timeline:
        """Add each expression's last non-null value from preceding rows. Wrap it in a struct for a plain lag."""
        return self._nearest(values, backwards=False)

    def following(self, **values: Column) -> Timeline:
        """Add each expression's next non-null value from following rows."""
        return self._nearest(values, backwards=True)

    def totals(self, **values: Column) -> Timeline:
        """Add each expression's running total over all preceding rows, or 0 if there are none."""

        def null_safe_add(*terms: Column) -> Column:
            return sum(
                (F.coalesce(term, F.lit(0)) for term in terms[1:]),
                F.coalesce(terms[0], F.lit(0)),
            )

        return self._accumulate(values, F.sum, F.sum, null_safe_add, backwards=False)

    def trailing(
        self,
        size: int,
        aggregates: Mapping[str, Column],
        where: Column | None = None,
        within: Sequence[str] = (),
    ) -> Timeline:
        """Add rolling aggregates over up to `size` preceding rows.

        `within` adds columns to the window's partition key. With `where`, the frame holds the last `size`
        matching rows, however far back they are, and every aggregate over an empty frame is null,
        including counts.
        """
        if size < 1:
            raise ValueError("A frame must hold at least one row")
        if where is None:
            return self._framed(aggregates, within, -size, -1)

        def unpack_frame(rows: DataFrame) -> DataFrame:
            return (
                rows.drop(*aggregates, "_counts").select("*", "_frame.*").drop("_frame")
            )

        flagged = self.transform(
            lambda rows: rows.withColumn("_counts", F.coalesce(where, F.lit(False)))
        )
        # Repartition by key so that both windows below share one shuffle.
        flagged = replace(flagged, ordinary=flagged.ordinary.repartition(*self.key))
        aggregated = flagged._framed(aggregates, (*within, "_counts"), 1 - size, 0)
        frame = {"_frame": F.when(F.col("_counts"), F.struct(*aggregates))}
        forward_filled = replace(aggregated, key=(*self.key, *within)).previous(**frame)
        return replace(forward_filled, key=self.key).transform(unpack_frame)

    def _nearest(self, values: Mapping[str, Column], backwards: bool) -> Timeline:
        def last_non_null(value: Column) -> Column:
            return F.last(value, ignorenulls=True)

        def last_non_null_in_block(value: Column) -> Column:
            agg_func = F.min_by if backwards else F.max_by
            return agg_func(value, F.when(value.isNotNull(), F.struct(*self.order)))

        return self._accumulate(
            values, last_non_null, last_non_null_in_block, F.coalesce, backwards
        )

    def _accumulate(
        self,
        values: Mapping[str, Column],
        running_agg: Callable[[Column], Column],
        block_agg: Callable[[Column], Column],
        combine: Callable[..., Column],
        backwards: bool,
    ) -> Timeline:
        """Compute a running aggregate over preceding rows, combining the in-block result with earlier blocks'."""

        def build_window(partition: Sequence[str], order: Sequence[str]) -> WindowSpec:
            ordering = [F.desc(name) for name in order] if backwards else order
            return (
                Window.partitionBy(*partition)
                .orderBy(*ordering)
                .rowsBetween(Window.unboundedPreceding, -1)
            )

        key_window = build_window(self.key, self.order)
        block_key = [*self.key, _BLOCK_COLUMN]
        ordinary = self.ordinary.withColumns(
            {
                name: combine(running_agg(expr).over(key_window))
                for name, expr in values.items()
            }
        )
        if not self.split:
            return self._with(ordinary)

        rows = self._reusable_blocks()
        carry_names = {name: f"_carried_{name}" for name in values}
        summaries = rows.groupBy(*block_key).agg(
            *(
                block_agg(value).alias(carry_names[name])
                for name, value in values.items()
            )
        )
        carry_window = build_window(self.key, [_BLOCK_COLUMN])
        block_window = build_window(block_key, self.order)
        carry = summaries.withColumns(
            {
                name: running_agg(F.col(name)).over(carry_window)
                for name in carry_names.values()
            }
        )
        # Safe to broadcast: `carry` has one row per hot-key block, a small multiple of the shuffle partition count.
        joined = rows.join(F.broadcast(carry), block_key, "left")
        columns = {
            name: combine(
                running_agg(expr).over(block_window), F.col(carry_names[name])
            )
            for name, expr in values.items()
        }
        return self._with(
            ordinary, joined.withColumns(columns).drop(*carry_names.values())
        )

    def _framed(
        self,
        aggregates: Mapping[str, Column],
        within: Sequence[str],
        start: int,
        end: int,
    ) -> Timeline:
        def apply_window(rows: DataFrame, *partition: str) -> DataFrame:
            window = (
                Window.partitionBy(*partition, *within)
                .orderBy(*self.order)
                .rowsBetween(start, end)
            )
            return rows.withColumns(
                {name: aggregate.over(window) for name, aggregate in aggregates.items()}
            )

        ordinary = apply_window(self.ordinary, *self.key)
        if not self.split:
            return self._with(ordinary)
        if start == 0:
            return self._with(
                ordinary, apply_window(self.blocks, *self.key, _BLOCK_COLUMN)
            )
        rows = self._reusable_blocks()
        lookback_rows = self._rows_before_blocks(rows, (*self.key, *within), -start)
        padded = rows.withColumn("_own", F.lit(True)).unionByName(
            lookback_rows.withColumn("_own", F.lit(False))
        )
        return self._with(
            ordinary,
            apply_window(padded, *self.key, _BLOCK_COLUMN).filter("_own").drop("_own"),
        )

    def _rows_before_blocks(
        self, rows: DataFrame, key: Sequence[str], count: int
    ) -> DataFrame:
        """Return copies of the `count` rows that precede each block, tagged with that block's id."""
        newest_first = Window.partitionBy(*key, _BLOCK_COLUMN).orderBy(
            *map(F.desc, self.order)
        )
        tails = rows.withColumn("_from_end", F.row_number().over(newest_first)).filter(
            F.col("_from_end") <= count
        )
        key_window = Window.partitionBy(*key).orderBy(*self.order)
        row_struct = F.struct(*(name for name in rows.columns if name != _BLOCK_COLUMN))
        lookbacks = tails.select(
            "_from_end",
            F.lead(_BLOCK_COLUMN).over(key_window).alias(_BLOCK_COLUMN),
            F.collect_list(row_struct)
            .over(key_window.rowsBetween(1 - count, 0))
            .alias("_tail"),
        )
        return lookbacks.filter(
            f"_from_end = 1 AND {_BLOCK_COLUMN} IS NOT NULL"
        ).select(_BLOCK_COLUMN, F.inline("_tail"))

    def _with(self, ordinary: DataFrame, blocks: DataFrame | None = None) -> Timeline:
        return replace(self, ordinary=ordinary, blocks=blocks, blocks_stored=False)

    def _reusable_blocks(self) -> DataFrame:
        return self.blocks if self.blocks_stored else materialize(self.blocks)
