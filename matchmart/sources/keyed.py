"""Primary-key tables whose update cost scales with the affected partitions rather than the whole table."""

from __future__ import annotations

from collections.abc import Callable, Collection, Container, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchmart.functions.times import SECONDS_PER_DAY
from matchmart.operators.latest import get_latest_per_key
from matchmart.operators.skew import materialize_distinct_keys
from matchmart.sources.folders import Folder, VersionedFolder

# Ids are assigned sequentially, so a few days' matches, or a league's teams, fall into only a few id ranges.
IDS_PER_RANGE = 65_536
ID_PARTITIONS = 1024
DAYS_PER_PARTITION = 64

_PARTITION_COLUMN = "part"
_WRITE_SEQUENCE_COLUMN = "_write_no"
_TOMBSTONE_COLUMN = "_removed"


def by_id(column: str) -> str:
    """Return a SQL partition expression that assigns id ranges round-robin to at most ID_PARTITIONS partitions."""
    return f"pmod(coalesce({column} div {IDS_PER_RANGE}, 0), {ID_PARTITIONS})"


def by_time(column: str) -> str:
    """Return a SQL partition expression for a timestamp: UTC days since the epoch, divided by DAYS_PER_PARTITION."""
    return f"floor(unix_seconds({column}) / {SECONDS_PER_DAY * DAYS_PER_PARTITION})"


class KeyedTable:
    """A merge-on-read table with one row per key, maintained by upserts and partitioned by the first key column.

    An upsert writes only its own rows, and reads deduplicate by key. Key lookups scan only the relevant partitions,
    and each partition is compacted independently after `compact_after` upserts. Files are never deleted.

    With `sequence_by`, a stored row is replaced only by one that is greater in those columns, so late, duplicate
    and out-of-order upserts all converge to the same table. Without it, the last upsert wins. Columns listed in
    `keep_least` hold the minimum value across all versions of the row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        sequence_by: Sequence[str] = (),
        keep_least: Sequence[str] = (),
        partitioning: Callable[[str], str] = by_id,
        compact_after: int = 16,
    ) -> None:
        self.spark = spark
        self.key = list(key)
        self._versions = VersionedFolder(spark, path)
        self._part = F.expr(partitioning(key[0])).alias(_PARTITION_COLUMN)
        self._order = (
            [*sequence_by, f"-{_WRITE_SEQUENCE_COLUMN}"]
            if sequence_by
            else [_WRITE_SEQUENCE_COLUMN]
        )
        self._compares_versions = bool(sequence_by)
        self._keep_least = keep_least
        self._compact_after = compact_after

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return any(self._versions.committed())

    def read(
        self, keys_df: DataFrame | None = None, partitions: Container[int] | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered to `partitions` or to the keys in `keys_df`.

        `keys_df` should come from `materialize_distinct_keys` and must include the first key column.
        """
        if keys_df is not None:
            partitions = {
                part for (part,) in keys_df.select(self._part).distinct().collect()
            }
        return self._current(partitions, keys_df).drop(
            _WRITE_SEQUENCE_COLUMN, _TOMBSTONE_COLUMN
        )

    def replace(self, df: DataFrame) -> None:
        """Replace the entire contents of the table with `df`."""
        self._write(
            self._stamped(df.withColumn(_TOMBSTONE_COLUMN, F.lit(False))),
            replacing=self._writes(),
        )

    def upsert(self, df: DataFrame) -> DataFrame:
        """Insert new keys and update existing ones. Without `sequence_by`, `df` must not contain duplicate keys.

        Returns the written rows, one per key, so derived tables can be updated incrementally.
        """
        return self._merge(df.withColumn(_TOMBSTONE_COLUMN, F.lit(False))).drop(
            _WRITE_SEQUENCE_COLUMN, _TOMBSTONE_COLUMN
        )

    def recompute(
        self,
        compute_rows: Callable[[DataFrame | None], DataFrame],
        changes_df: DataFrame,
        group_by: Sequence[str],
    ) -> None:
        """Incrementally refresh a derived table from upstream `changes_df`. The table must not use `sequence_by`.

        Each affected `group_by` group is fully replaced by its rows from `compute_rows(groups_df)`, even if there
        are none. The first call does a full load with `compute_rows(None)`, which returns the rows of all groups.
        """
        if not self.exists():
            self.replace(compute_rows(None))
            return
        groups_df = materialize_distinct_keys(changes_df, *group_by)
        new_df = compute_rows(groups_df).withColumn(_TOMBSTONE_COLUMN, F.lit(False))
        old_keys_df = self.read(groups_df).select(*self.key)
        self._merge(
            new_df.join(old_keys_df, self.key, "full")
            .fillna({_TOMBSTONE_COLUMN: True})
            .select(*new_df.columns)
        )

    def superseded(self) -> list[str]:
        """Return the directories the table no longer reads: compacted versions and output of interrupted runs."""
        active = {
            version for versions in self._writes().values() for version in versions
        }
        stale = [
            version
            for version in self._versions.begun()
            if version < max(active, default=0) and version not in active
        ]
        return [self._versions.folder(version) for version in stale]

    def _writes(self) -> dict[int, list[int]]:
        """Return the current manifest, which maps each partition to the versions that hold its rows."""
        _, metadata = next(self._versions.committed(), (0, {"partitions": []}))
        return dict(metadata["partitions"])

    def _scan(self, manifest: dict[int, list[int]]) -> DataFrame:
        _, metadata = next(self._versions.committed(), (0, None))
        if metadata is None:
            raise FileNotFoundError(
                f"No table has been written to {self._versions.path}"
            )
        paths = [
            f"{self._versions.folder(version)}/{_PARTITION_COLUMN}={part}"
            for part in manifest
            for version in manifest[part]
        ]
        return self.spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            *paths
        )

    def _current(
        self, partitions: Container[int] | None, keys_df: DataFrame | None = None
    ) -> DataFrame:
        manifest = {
            part: versions
            for part, versions in self._writes().items()
            if partitions is None or part in partitions
        }
        df = self._scan(manifest)
        if keys_df is not None:
            df = df.join(keys_df, keys_df.columns, "semi").select(*df.columns)
        if any(len(versions) > 1 for versions in manifest.values()):
            df = self._resolve(df)
        return df.filter(f"NOT {_TOMBSTONE_COLUMN}")

    def _merge(self, changes_df: DataFrame) -> DataFrame:
        if to_compact := {
            part
            for part, versions in self._writes().items()
            if len(versions) >= self._compact_after
        }:
            self._write(self._current(to_compact), replacing=to_compact)
        return self._scan(self._write(self._stamped(changes_df), replacing=()))

    def _write(self, df: DataFrame, replacing: Collection[int]) -> dict[int, list[int]]:
        """Commit `df` as a new version that overwrites the partitions in `replacing`; return the partitions written."""
        version = self._versions.next_number()
        version_dir = self._versions.folder(version)
        rebalanced_df = df.select("*", self._part).hint("rebalance", _PARTITION_COLUMN)
        rebalanced_df.write.parquet(
            version_dir, partitionBy=_PARTITION_COLUMN, compression="zstd"
        )
        split_names = (
            name.partition("=") for name in Folder(self.spark, version_dir).names()
        )
        written_partitions = {
            int(part): [version]
            for column, _, part in split_names
            if column == _PARTITION_COLUMN
        }
        manifest = {
            part: versions
            for part, versions in self._writes().items()
            if part not in replacing
        }
        manifest |= {
            part: [*manifest.get(part, ()), version] for part in written_partitions
        }
        self._versions.commit(
            version, schema=df.schema.jsonValue(), partitions=list(manifest.items())
        )
        return written_partitions

    def _stamped(self, changes_df: DataFrame) -> DataFrame:
        versioned_df = changes_df.withColumn(
            _WRITE_SEQUENCE_COLUMN, F.lit(self._versions.next_number())
        )
        return self._resolve(versioned_df) if self._compares_versions else versioned_df

    def _resolve(self, versioned_df: DataFrame) -> DataFrame:
        min_aggs = {name: F.min(name) for name in self._keep_least}
        return get_latest_per_key(
            versioned_df, self.key, self._order, **min_aggs
        ).selectExpr(*versioned_df.columns)
