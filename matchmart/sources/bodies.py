"""Fetch the bodies of selected landings, broadcasting or shuffling only their ids."""

from __future__ import annotations

import sys
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from matchmart.documents.records import LANDING_ORDER
from matchmart.operators.skew import fits_broadcast, get_shuffle_partitions
from matchmart.sources.objects import FILES_PER_BATCH, resolve_uri

# Pickle this module's functions by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A landing's storage location: a Parquet file and row index, or a raw file and null.
ORIGIN_COLUMNS = ("origin_file", "origin_row")

# Large files are split across tasks in ranges of this many rows.
_ROWS_PER_RANGE = 16_384


def get_origin_columns(landings_df: DataFrame) -> list[str]:
    """Return the ORIGIN_COLUMNS present in `landings_df`, so callers can pass them through to `with_bodies`."""
    return [name for name in ORIGIN_COLUMNS if name in landings_df.columns]


def with_bodies(
    selected_df: DataFrame,
    landings_df: DataFrame,
    into: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    """Add `body` to the materialized `selected_df`, in which each row references one row of `landings_df`.

    If its measured size allows, `selected_df` is broadcast and joined to the landings. Otherwise it is repartitioned
    by origin and the bodies are read directly from each file. Only landings of unknown origin need a shuffle join.

    If `into` is given (a transform such as `writing_objects`), it is applied to the result. Direct reads are fused
    into it as its `fetch`: separate steps would need two Python workers per task and send every body through the JVM.
    """
    can_broadcast = fits_broadcast(selected_df)
    if can_broadcast or not get_origin_columns(selected_df):
        joined_df = _join_bodies(
            selected_df.hint("broadcast" if can_broadcast else "shuffle_hash"),
            landings_df,
        )
        return into(joined_df) if into else joined_df

    def fetch_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_file = groupby(
                zip(*(batch[name].to_pylist() for name in ORIGIN_COLUMNS)),
                itemgetter(0),
            )
            bodies = (
                body
                for uri, origins in by_file
                for body in _read_bodies(uri, [index for _, index in origins])
            )
            for offset in range(0, len(batch), FILES_PER_BATCH):
                chunk = batch.slice(offset, FILES_PER_BATCH)
                yield chunk.append_column(
                    "body", pa.array(list(islice(bodies, len(chunk))), pa.binary())
                )
                # Otherwise the allocator retains the memory used for Parquet pages, even across the worker's tasks.
                pa.default_memory_pool().release_unused()

    range_id = F.expr(f"origin_row div {_ROWS_PER_RANGE}")
    repartitioned_df = selected_df.repartition(
        get_shuffle_partitions(selected_df.sparkSession), "origin_file", range_id
    )
    sorted_df = repartitioned_df.sortWithinPartitions(*ORIGIN_COLUMNS)
    if into:
        return into(sorted_df, fetch=fetch_bodies).drop(*ORIGIN_COLUMNS)
    schema = StructType([*selected_df.schema, StructField("body", BinaryType())])
    fetched_df = sorted_df.mapInArrow(fetch_bodies, schema)
    return fetched_df.withColumn("body", F.col("body").cast("string")).drop(
        *ORIGIN_COLUMNS
    )


def _join_bodies(selected_df: DataFrame, landings_df: DataFrame) -> DataFrame:
    joined_df = landings_df.select(*LANDING_ORDER, "body").join(
        selected_df, list(LANDING_ORDER)
    )
    return joined_df.select(*selected_df.columns, "body").drop(*ORIGIN_COLUMNS)


def _read_bodies(uri: str, row_indices: list[int | None]) -> Iterator[bytes]:
    file_system, path = resolve_uri(uri)
    with file_system.open_input_file(path) as source:
        if row_indices[0] is None:
            yield from [source.read()] * len(row_indices)
        else:
            yield from _read_parquet_bodies(
                pq.ParquetFile(source, buffer_size=1024 * 1024), row_indices
            )


def _read_parquet_bodies(
    parquet_file: pq.ParquetFile, row_indices: Iterable[int]
) -> Iterator[bytes]:
    """Yield the bodies at `row_indices`, which must be ascending. Row groups with no requested rows are skipped."""
    group_sizes = (
        parquet_file.metadata.row_group(group).num_rows
        for group in range(parquet_file.num_row_groups)
    )
    group_offsets = list(accumulate(group_sizes, initial=0))
    for group, target_indices in groupby(
        row_indices, lambda index: bisect_right(group_offsets, index) - 1
    ):
        batches = parquet_file.iter_batches(
            FILES_PER_BATCH, [group], ["body"], use_threads=False
        )
        indexed_bodies = enumerate(
            (body for batch in batches for body in batch["body"]), group_offsets[group]
        )
        current_index, body = next(indexed_bodies)
        for target_index in target_indices:
            while current_index < target_index:
                current_index, body = next(indexed_bodies)
            yield body.as_buffer().to_pybytes()
