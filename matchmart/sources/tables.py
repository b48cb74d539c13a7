"""Versioned Parquet tables with atomic writes.

Every write creates a new version directory. Nothing is ever deleted: `superseded` lists the directories that
a retention policy may remove.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchmart.functions.sql import quoted
from matchmart.sources.folders import VersionedFolder

_ALL_ROWS_PREDICATE = "true"
_NO_ROWS_PREDICATE = "false"


class Table:
    """A versioned Parquet table that supports overwrite, append and overwrite by predicate."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.versions = VersionedFolder(spark, path)
        self._partition_by = list(partition_by)

    def exists(self) -> bool:
        """Return whether the table has at least one committed write."""
        return any(self.versions.committed())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        self._write(df, _ALL_ROWS_PREDICATE)

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        self._write(df, _NO_ROWS_PREDICATE)

    def replace_where(self, condition: str, df: DataFrame) -> None:
        """Overwrite the rows matching a SQL condition with the matching rows of `df`, even if `df` has none."""
        self._write(df.filter(condition), condition)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        commits = self.live_writes()
        if not commits:
            raise FileNotFoundError(
                f"No table has been written to {self.versions.path}"
            )
        schema = StructType.fromJson(commits[max(commits)]["schema"])
        dfs, delete_predicate = [], _NO_ROWS_PREDICATE
        for version, commit in commits.items():
            df = self.spark.read.schema(schema).parquet(self.versions.folder(version))
            dfs.append(
                df
                if delete_predicate == _NO_ROWS_PREDICATE
                else df.filter(f"({delete_predicate}) IS NOT TRUE")
            )
            if commit["replaces"] != _NO_ROWS_PREDICATE:
                delete_predicate += f" OR ({commit['replaces']})"
        return reduce(DataFrame.unionByName, dfs).selectExpr(*map(quoted, schema.names))

    def folders(self) -> list[str]:
        """Return the `live_writes` directories. Their files match the table exactly unless `replace_where` was used."""
        return [self.versions.folder(version) for version in self.live_writes()]

    def pattern(self) -> str:
        """Return `folders` as a single glob pattern for use with a file stream source."""
        return f"{self.versions.path}/{{{','.join(folder.rpartition('/')[2] for folder in self.folders())}}}"

    def live_writes(self) -> dict[int, dict]:
        """Return the commits that may still contain live rows, keyed by version, newest first."""
        commits, seen_predicates = {}, set()
        for version, commit in self.versions.committed():
            if commit["replaces"] not in seen_predicates:
                commits[version] = commit
            if commit["replaces"] == _ALL_ROWS_PREDICATE:
                break
            seen_predicates |= {commit["replaces"]} - {_NO_ROWS_PREDICATE}
        return commits

    def superseded(self) -> list[str]:
        """Return the directories no longer read: overwritten versions and uncommitted output of interrupted runs."""
        live = self.live_writes()
        stale = [
            version
            for version in self.versions.begun()
            if version < max(live, default=0) and version not in live
        ]
        return [self.versions.folder(version) for version in stale]

    def _write(self, df: DataFrame, replace_predicate: str) -> None:
        version = self.versions.next_number()
        folder = self.versions.folder(version)
        df.write.parquet(
            folder, partitionBy=self._partition_by or None, compression="zstd"
        )
        self.versions.commit(
            version, schema=df.schema.jsonValue(), replaces=replace_predicate
        )


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    table = Table(df.sparkSession, path)
    table.replace(df)
    return table.read()


class SplitOutputs(NamedTuple):
    """The accepted and rejected rows of a job."""

    accepted: DataFrame
    rejected: DataFrame


def read_split_outputs(spark: SparkSession, path: str) -> SplitOutputs:
    """Read the accepted and rejected rows that `write_split_outputs` last wrote to `path`."""
    df = Table(spark, path).read()
    return SplitOutputs(
        *(
            df.filter(F.col("output") == name).drop("output")
            for name in SplitOutputs._fields
        )
    )


def write_split_outputs(df: DataFrame, accepted: str, path: str) -> SplitOutputs:
    """Write the rows matching the SQL condition `accepted` to one partition and all other rows to another.

    Both are written in one pass and replace the previous pair atomically, so no row is lost or duplicated.
    """
    labelled_df = df.withColumn(
        "output", F.expr(f"if({accepted}, 'accepted', 'rejected')")
    )
    Table(df.sparkSession, path, partition_by=["output"]).replace(labelled_df)
    return read_split_outputs(df.sparkSession, path)
