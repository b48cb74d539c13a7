"""Run streams as incremental batch jobs: process all new data since the checkpoint, then stop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def _run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start().awaitTermination()


def append_to_files(
    stream: DataFrame, root: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Append every new row exactly once to the Parquet table `root/name`, and return that table."""
    writer = stream.writeStream.format("parquet").options(
        path=f"{root}/{name}", compression="zstd"
    )
    _run_available_now(
        writer.partitionBy(partition_by) if partition_by else writer,
        f"{root}/checkpoints/{name}",
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{root}/{name}")


def for_each_batch(
    stream: DataFrame,
    root: str,
    name: str,
    process_batch: Callable[[DataFrame], object],
) -> None:
    """Call `process_batch` on each micro-batch of new or updated rows. It must be idempotent to allow restarts."""
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    _run_available_now(writer, f"{root}/checkpoints/{name}")
