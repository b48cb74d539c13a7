"""Broadcast and salted joins for data that is skewed towards one league, team or match."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.functions.sql import quoted
from matchmart.session import materialize

# A key with at most this many rows is never worth splitting.
HOT_KEY_ROWS_SETTING = "spark.matchmart.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Broadcast threshold: the maximum measured size of a broadcast table, in bytes.
BROADCAST_BYTES_SETTING = "spark.matchmart.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

SALT_COLUMN = "_salt"

_VARIABLE_LENGTH_TYPES = ("string", "binary")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(rows: DataFrame, fraction: float = 1.0) -> bool:
    """Return whether the measured size of `rows` is at most `fraction` of the broadcast threshold.

    `rows` should be materialized and have no nested columns.
    """
    fixed_bytes = str(8 * (len(rows.columns) + 1))
    length_exprs = [
        f"coalesce(octet_length({quoted(name)}), 0)"
        for name, dtype in rows.dtypes
        if dtype in _VARIABLE_LENGTH_TYPES
    ]
    size_bytes = rows.selectExpr(
        f"coalesce(sum({' + '.join([fixed_bytes, *length_exprs])}), 0)"
    ).first()[0]
    return size_bytes <= fraction * int(
        rows.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )


def broadcast_if_small(rows: DataFrame, fraction: float = 1.0) -> DataFrame:
    """Hint a broadcast join if the materialized `rows` are small enough, otherwise a sort-merge join."""
    return rows.hint("broadcast" if fits_broadcast(rows, fraction) else "merge")


def materialize_distinct_keys(rows: DataFrame, *columns: str) -> DataFrame:
    """Materialize the distinct values of `columns` with a size-based join hint, for filtering a larger table."""
    return broadcast_if_small(materialize(rows.select(*columns).distinct()))


@dataclass(frozen=True)
class HotKeys:
    """The keys that each have more rows than an average shuffle partition.

    There are always fewer hot keys than partitions, regardless of data size, so `keys` is safe to broadcast.
    """

    keys: DataFrame
    parts: int

    @classmethod
    def find(cls, rows: DataFrame, key: Sequence[str]) -> HotKeys | None:
        """Detect hot keys, or return None if there are none. `rows` should be materialized, as it is read again."""
        return cls.among(rows.groupBy(*key).count(), key)

    @classmethod
    def among(cls, key_counts: DataFrame, key: Sequence[str]) -> HotKeys | None:
        """Like `find`, but use a table with a precomputed `count` per key."""
        spark = key_counts.sparkSession
        num_partitions = get_shuffle_partitions(spark)
        total, max_count = key_counts.selectExpr(
            "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
        ).first()
        threshold = max(
            int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))),
            total // num_partitions,
        )
        if max_count <= threshold:
            return None
        return cls(
            F.broadcast(
                materialize(key_counts.filter(F.col("count") > threshold).select(*key))
            ),
            num_partitions,
        )

    def scatter(self, rows: DataFrame, by: Sequence[str]) -> DataFrame:
        """Add a salt column that distributes each hot key's rows by a hash of the `by` columns."""
        salt = F.when(F.col("_hot"), F.pmod(F.hash(*by), F.lit(self.parts))).otherwise(
            0
        )
        return self._flagged(rows).withColumn(SALT_COLUMN, salt).drop("_hot")

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each hot key's rows once for every salt value that `scatter` can assign."""
        max_salt = F.when(F.col("_hot"), self.parts - 1).otherwise(0)
        return (
            self._flagged(lookup)
            .withColumn(SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt)))
            .drop("_hot")
        )

    def _flagged(self, rows: DataFrame) -> DataFrame:
        """Flag the rows that have a hot key. Keys are compared as structs to make the join null-safe."""
        key = F.struct(*self.keys.columns)
        hot_keys = self.keys.select(key.alias("_hot_key"), F.lit(True).alias("_hot"))
        return rows.join(hot_keys, key == F.col("_hot_key"), "left").drop("_hot_key")


def hot_key_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join materialized `rows` to a lookup table of any size, salting only the keys that are hot in `rows`.

    `spread_by` names columns that vary within a key. `how` may be any left-driven join (inner, left, semi or anti).
    """
    hot_keys = HotKeys.find(rows, on)
    if hot_keys is None:
        return rows.join(lookup, list(on), how)
    return (
        hot_keys.scatter(rows, spread_by)
        .join(hot_keys.replicate(lookup), [*on, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def dimension_join(
    rows: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a materialized dimension: broadcast it if it fits, otherwise sort-merge join with hot keys salted."""
    if fits_broadcast(dimension):
        return rows.join(F.broadcast(dimension), list(on), how)
    return hot_key_join(rows, dimension.hint("merge"), on, spread_by, how)
