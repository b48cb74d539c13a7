"""Spark utilities for the corpus operators: shipping code to executors, materialization and skew-safe lookups."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart import session
from matchmart.operators.skew import broadcast_if_small, fits_broadcast, hot_key_join
from matchmart.sources.folders import Folder

Materializer = Callable[[DataFrame], DataFrame]

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# An operator holds several lookup tables at once, so each gets only a fraction of the session's broadcast limit.
BROADCAST_SHARE = 0.25

# Intermediate tables mostly hold hashes and token ids, whose cardinality is too high for dictionary encoding.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 1024 * 1024),
}

_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the default settings and ship this library to the executors once per SparkContext."""
    session.apply_default_settings(spark)
    if spark.sparkContext not in _contexts_with_library:
        folder = Folder(spark, session.resolve_output_root(spark))
        archive_name = f"matchmart-{uuid.uuid4().hex}.zip"
        folder.publish(archive_name, _build_library_archive())
        spark.sparkContext.addPyFile(f"{folder.qualified()}/{archive_name}")
        _contexts_with_library.add(spark.sparkContext)
    return spark


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`, which can be any location accessible to Spark."""
    return prepare_session(spark).read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `rows` as Parquet, in the shared folder by default, and read them back.

    This truncates the lineage: losing an executor triggers no upstream recomputation, so the upstream shuffle files
    are released immediately.
    """
    spark = rows.sparkSession
    path = path or session.resolve_output_root(spark)
    previous_cleanup = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        rows.write.options(**PARQUET_OPTIONS).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_cleanup)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `store` that writes to a temporary folder, which is deleted on exit."""
    with session.scratch_folder(spark) as folder:
        yield lambda rows: store(rows, f"{folder}/{uuid.uuid4().hex}")


def measured(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized lookup table if its measured size is within the limit."""
    return broadcast_if_small(lookup, BROADCAST_SHARE)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a materialized lookup table: broadcast it if small enough, otherwise shuffle with hot keys salted."""
    if fits_broadcast(lookup, BROADCAST_SHARE):
        return rows.join(F.broadcast(lookup), list(join_keys), how)
    return hot_key_join(rows, lookup.hint("merge"), join_keys, salt_columns, how)


def exclude_ids(documents: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Drop documents whose doc_id is in `excluded_ids` using a null-safe anti join. All columns are preserved."""
    ids = measured(
        store(excluded_ids.select(F.col("doc_id").alias("unwanted")).distinct())
    )
    return documents.join(ids, documents["doc_id"].eqNullSafe(ids["unwanted"]), "anti")


def hash_sample(ids: DataFrame, sample_size: int) -> DataFrame:
    """Deterministically sample up to `sample_size` of the distinct `ids` by taking those with the smallest hashes."""
    (id_column,) = ids.columns
    hash_fraction = F.shiftrightunsigned(F.xxhash64(id_column), 11) / 2**53
    # Prefilter to likely candidates before sorting, so the final task gets few rows however many tasks are upstream.
    return (
        ids.filter(hash_fraction * ids.count() < 2 * sample_size + 100)
        .orderBy(hash_fraction, id_column)
        .limit(sample_size)
    )


def sample_documents(
    documents: DataFrame, ids: DataFrame, sample_size: int
) -> DataFrame:
    """Return doc_id and text for up to `sample_size` documents listed in `ids`. Unsampled texts are never shuffled."""
    existing_ids = (
        ids.select("doc_id")
        .distinct()
        .join(documents.select("doc_id").distinct(), "doc_id")
    )
    sampled_ids = F.broadcast(hash_sample(existing_ids, sample_size))
    return (
        documents.select("doc_id", "text")
        .join(sampled_ids, "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )


def _build_library_archive() -> bytes:
    package_dir = Path(session.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
