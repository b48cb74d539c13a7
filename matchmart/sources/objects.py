"""List, read and write individual files on the executors, so no single machine has to handle billions of paths.

The root can be on any file system that PyArrow supports.
"""

from __future__ import annotations

import sys
import uuid
import warnings
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from fnmatch import fnmatchcase
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from matchmart.operators.skew import get_shuffle_partitions
from matchmart.session import is_local, materialize
from matchmart.sources.folders import Folder

# Pickle this module's functions by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Per-task limits on concurrent file operations and on the number of files held in memory.
MAX_CONCURRENT_FILES = 8
FILES_PER_BATCH = 256

_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size": pa.int64(),
    }
)


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop URI to a PyArrow file system and a path within it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def resolve_file_system(spark: SparkSession, root: str) -> tuple[fs.FileSystem, str]:
    """Qualify any path that Spark accepts and resolve it with `resolve_uri`."""
    uri = Folder(spark, root).qualified()
    if uri.startswith("file:") and not is_local(spark):
        warnings.warn(
            f"{uri} is a local path: every executor must have the same folder mounted there",
            stacklevel=2,
        )
    return resolve_uri(uri)


def list_files(spark: SparkSession, root: str, folder: str, pattern: str) -> DataFrame:
    """Recursively list files matching `pattern` in `root/folder`: `path` (relative to `root`), `modified_at`, `size`.

    The traversal is breadth-first, with each level distributed across executors. Hidden and empty files are included.
    """
    file_system, base_path = resolve_file_system(spark, root)

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parent in (path for batch in batches for path in batch["path"].to_pylist()):
            entries = [
                (
                    f"{parent}/{child.base_name}",
                    not child.is_file,
                    (child.mtime_ns or 0) // 1000,
                    child.size,
                )
                for child in file_system.get_file_info(
                    fs.FileSelector(f"{base_path}/{parent}")
                )
                if not child.is_file or fnmatchcase(child.base_name, pattern)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(entries, pa.struct(_LISTING_SCHEMA))
            )

    dirs_df = spark.range(0, 1, numPartitions=1).select(F.lit(folder).alias("path"))
    level_dfs = []
    while True:
        level_dfs.append(
            materialize(
                dirs_df.mapInArrow(list_children, from_arrow_schema(_LISTING_SCHEMA))
            )
        )
        dirs_df = level_dfs[-1].where("is_folder").select("path")
        if not (dir_count := dirs_df.count()):
            return (
                reduce(DataFrame.union, level_dfs)
                .where("NOT is_folder")
                .drop("is_folder")
            )
        dirs_df = dirs_df.repartition(
            min(dir_count, get_shuffle_partitions(spark)), "path"
        )


def with_file_content(rows: DataFrame, root: str, path: Column, text: str) -> DataFrame:
    """Read each row's file at `path` under `root` into the column named by `text`."""

    def read_file(files: fs.FileSystem, source_path: str) -> tuple[bytes]:
        with files.open_input_file(source_path) as stream:
            return (stream.read(),)

    # Paths are tiny compared with the work of reading the files, so Spark would coalesce them into too few tasks.
    repartitioned_df = rows.repartition(get_shuffle_partitions(rows.sparkSession), path)
    return _map_files(
        repartitioned_df, root, path, read_file, {text: pa.binary()}
    ).withColumn(text, F.col(text).cast("string"))


def with_object_content(rows: DataFrame, root: str, key: str, text: str) -> DataFrame:
    """Read the object that `writing_objects` stored under each row's key into the column named by `text`."""
    return with_file_content(rows, root, _sanitise_object_key(key), text)


def writing_objects(
    rows: DataFrame, root: str, key: str, text: str, fetch: BatchTransform = iter
) -> DataFrame:
    """Lazily write each row's `text` column to `root/<key>`, replacing the column with `size` and `modified_ns`.

    Each write is atomic and overwrites any existing file with that key, so task retries are idempotent.
    If `rows` has no `text` column, `fetch` supplies it in the same Python worker that writes the files.
    """

    def write_file(
        files: fs.FileSystem, target_path: str, content: pa.BinaryScalar
    ) -> tuple[int, int]:
        # Object stores have no directories and their writes are already atomic.
        is_hierarchical = files.type_name in ("local", "hdfs")
        parent_dir = target_path.rpartition("/")[0]
        write_path = (
            f"{parent_dir}/.{uuid.uuid4().hex}" if is_hierarchical else target_path
        )
        if is_hierarchical:
            files.create_dir(parent_dir)
        with files.open_output_stream(write_path, compression=None) as stream:
            stream.write(content.as_buffer())
        if is_hierarchical:
            files.move(write_path, target_path)
        return _stat_file(files, target_path)

    output_types = {"size": pa.int64(), "modified_ns": pa.int64()}
    return _map_files(
        rows,
        root,
        _sanitise_object_key(key),
        write_file,
        output_types,
        text,
        fetch=fetch,
    )


def filter_unchanged_objects(rows: DataFrame, root: str, key: str) -> DataFrame:
    """Return the rows whose object still has the `size` and `modified_ns` recorded at write time."""
    stats_df = _map_files(
        rows,
        root,
        _sanitise_object_key(key),
        _stat_file,
        {"_size": pa.int64(), "_modified_ns": pa.int64()},
    )
    return stats_df.where("size = _size AND modified_ns = _modified_ns").select(
        *rows.columns
    )


def _stat_file(files: fs.FileSystem, path: str) -> tuple[int | None, int | None]:
    info = files.get_file_info(path)
    return info.size, info.mtime_ns


def _sanitise_object_key(key: str) -> Column:
    """Convert the key to a relative path, percent-escaping empty, "." and ".." segments to prevent path traversal."""
    escaped = F.replace(
        F.replace(key, F.lit("%"), F.lit("%25")), F.lit("\0"), F.lit("%00")
    )
    return F.regexp_replace(escaped, r"(?<![^/])(\.{0,2})(?![^/])", "%2F$1")


def _map_files(
    rows: DataFrame,
    root: str,
    path: Column,
    func: Callable[..., tuple],
    output_types: dict[str, pa.DataType],
    *input_columns: str,
    fetch: BatchTransform = iter,
) -> DataFrame:
    """Call `func` per row with the file system, file path and `input_columns`; its results replace those columns."""
    file_system, base_path = resolve_file_system(rows.sparkSession, root)
    result_schema = pa.schema(output_types)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(MAX_CONCURRENT_FILES) as pool:
            for batch in fetch(batches):
                for offset in range(0, len(batch), FILES_PER_BATCH):
                    chunk = batch.slice(offset, FILES_PER_BATCH)
                    paths = [
                        f"{base_path}/{name}" for name in chunk["_path"].to_pylist()
                    ]
                    results = pool.map(
                        func,
                        [file_system] * len(chunk),
                        paths,
                        *(chunk[name] for name in input_columns),
                    )
                    passthrough = chunk.drop_columns(["_path", *input_columns])
                    columns = [
                        *passthrough.columns,
                        *pa.array(list(results), pa.struct(result_schema)).flatten(),
                    ]
                    yield pa.record_batch(
                        columns, names=[*passthrough.column_names, *output_types]
                    )

    schema = StructType(
        [*rows.drop(*input_columns).schema, *from_arrow_schema(result_schema)]
    )
    return rows.withColumn("_path", path).mapInArrow(process_batches, schema)
