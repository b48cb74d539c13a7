"""Spark session configuration, the shared working directory and checkpointing helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_DIR_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 6

DEFAULT_SETTINGS = {
    # An object with duplicate keys is still well-formed JSON.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Documents compress about 10x, so even a small input split needs enough parsing to justify its own task.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    # A small shuffle partition also justifies a task, because each record is exploded into many rows.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(256 * 1024),
    # A body can be 250 KB, so the default batch of 4096 rows could use a gigabyte of memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # A Python worker buffers several Arrow batches, and body or text columns fill the default 64 MiB per batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024),
    # Tables have only a few partitions, and one writer per partition avoids a sort before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Streaming state grows with the number of matches, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session in the UTC time zone. `master` defaults to the one passed to spark-submit."""
    builder = (
        SparkSession.builder.appName("matchmart")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # A multi-job run generates more classes than the default cache of 100 holds; this avoids recompiling them.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config(map=settings or {})
    )
    return apply_default_settings(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_default_settings(spark: SparkSession) -> SparkSession:
    """Apply the library's default settings without overriding any already set on the session."""
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="matchmart-"))
    return sc.getCheckpointDir()


def resolve_output_root(spark: SparkSession, root: str | None = None) -> str:
    """Return `root` if given, otherwise a unique path under the shared directory."""
    return root or f"{get_shared_dir(spark).rstrip('/')}/matchmart/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory so it is not recomputed on reuse or after executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return df.checkpoint()


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path under the shared directory and delete it recursively on exit."""
    scratch_dir = resolve_output_root(spark)
    try:
        yield scratch_dir
    finally:
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize_as_parquet(
    df: DataFrame, scratch_dir: str, partition_by: str | None = None
) -> DataFrame:
    """Materialize `df` as Parquet in a `scratch_folder`, so readers can prune the data they don't need."""
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
