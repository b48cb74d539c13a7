"""Write a corpus as token files in doc_id order, and read it back.

A folder contains `tokens-<first token offset>.bin` files (see `token_format`), `ranks.bin` with the token id of each
rank as unsigned 32-bit integers, and the Parquet table `blocks`, which indexes the block locations. That table is
committed last, so its presence marks the folder as complete. Executors read and write the files through PyArrow.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm.runtime import prepare_session, scratch, store
from matchmart.llm.text import lengths_to_offsets, decode_texts, text_bytes
from matchmart.llm.token_format import TokenBlock
from matchmart.llm.tokenization import ID_TYPE, BroadcastTokenizer
from matchmart.operators.skew import get_shuffle_partitions
from matchmart.sources.objects import resolve_file_system

RANKS_FILE = "ranks.bin"
BLOCKS_TABLE = "blocks"
BLOCKS_SCHEMA = (
    "file string, offset long, size long, start long, n_documents long, n_tokens long"
)


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Tokenize each text in full, append `end_id`, write the ids to a new `folder`, and return the blocks table.

    Every row is a document, including duplicates; a null or empty text produces only `end_id`. Null doc_ids sort
    first, and ties on doc_id are broken by a hash of the text. Other columns are ignored, and empty input produces
    a folder with no blocks. Ids of equal frequency are ranked by value. The texts are shuffled and tokenized
    once, and the token ids are never shuffled.
    """
    spark = prepare_session(documents.sparkSession)
    files, base_path = resolve_file_system(spark, folder)
    if files.get_file_info(fs.FileSelector(base_path, allow_not_found=True)):
        raise FileExistsError(f"{folder} isn't empty")
    with scratch(spark) as materialize:
        encoded = materialize(
            _encode_with_offsets(
                documents, BroadcastTokenizer.load(spark, tokenizer_path, end_id)
            )
        )
        ranked_ids = _rank_ids_by_frequency(encoded)
        files.create_dir(base_path)
        with _open_atomic_output(files, f"{base_path}/{RANKS_FILE}") as stream:
            stream.write(ranked_ids.tobytes())
        rank_by_id = np.zeros(int(ranked_ids.max(initial=0)) + 1, ID_TYPE)
        rank_by_id[ranked_ids] = np.arange(len(ranked_ids))
        lookup_tables = spark.sparkContext.broadcast(
            (rank_by_id, _compute_partition_offsets(encoded))
        )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for range_start, blocks in groupby(
                _blocks(batches, *lookup_tables.value), itemgetter(0)
            ):
                yield _write_file(
                    files,
                    base_path,
                    f"tokens-{range_start:019d}.bin",
                    map(itemgetter(1), blocks),
                )

        return store(
            encoded.mapInArrow(write_partition, BLOCKS_SCHEMA),
            f"{folder}/{BLOCKS_TABLE}",
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: doc_id, start (global token offset), n_tokens and ids (little-endian uint32)."""
    files, base_path = resolve_file_system(prepare_session(spark), folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with files.open_input_file(f"{base_path}/{RANKS_FILE}") as stream:
            ranked_ids = np.frombuffer(stream.read(), ID_TYPE)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with files.open_input_file(f"{base_path}/{entry['file']}") as stream:
                block = TokenBlock.from_bytes(
                    stream.read_at(entry["size"], entry["offset"])
                )
            ids, offsets = ranked_ids.take(block.ranks), lengths_to_offsets(
                block.lengths
            )
            ids_per_document = pa.array(
                [ids[start:end].tobytes() for start, end in pairwise(offsets)],
                pa.binary(),
            )
            columns = [
                block.doc_ids,
                block.start + offsets[:-1],
                block.lengths,
                ids_per_document,
            ]
            yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.schema(BLOCKS_SCHEMA).parquet(f"{folder}/{BLOCKS_TABLE}")
    partitioned_blocks = blocks.repartitionByRange(
        get_shuffle_partitions(spark), "start"
    )
    return partitioned_blocks.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _encode_with_offsets(
    documents: DataFrame, tokenizer: BroadcastTokenizer
) -> DataFrame:
    """Return each document's token ids, doc_id range partition (`part`) and token offset within it (`before`)."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in batches:
            ids = tokenizer.encode(decode_texts(batch["text"]))
            offsets = token_offset + lengths_to_offsets(
                [len(id_bytes) // ID_TYPE.itemsize for id_bytes in ids]
            )
            token_offset = offsets[-1]
            columns = [
                batch["doc_id"],
                offsets[:-1],
                np.diff(offsets),
                pa.array(ids, pa.binary()),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "before", "n_tokens", "ids"]
            )

    texts = documents.select(F.col("doc_id").cast("long"), text_bytes()).withColumn(
        "tie", F.xxhash64("text")
    )
    sorted_texts = texts.orderBy("doc_id", "tie").drop("tie")
    encoded = sorted_texts.mapInArrow(
        encode_partition, "doc_id long, before long, n_tokens long, ids binary"
    )
    return encoded.withColumn("part", F.spark_partition_id())


def _concat_token_ids(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), ID_TYPE)


def _rank_ids_by_frequency(encoded: DataFrame) -> np.ndarray:
    """Return the distinct token ids, most frequent first. The result is bounded by the vocabulary size."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.bincount(_concat_token_ids(batch["ids"]))
            yield pa.record_batch(
                {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

    totals = (
        encoded.select("ids")
        .mapInArrow(count_tokens, "id long, count long")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    ids, counts = (column.to_numpy() for column in totals.columns)
    return ids[np.lexsort((ids, -counts))].astype(ID_TYPE)


def _compute_partition_offsets(encoded: DataFrame) -> np.ndarray:
    """Return each partition's global token offset. The result is bounded by the number of shuffle partitions."""
    token_counts = dict(encoded.groupBy("part").sum("n_tokens").collect())
    return lengths_to_offsets(
        [
            token_counts.get(partition, 0)
            for partition in range(max(token_counts, default=0))
        ]
    )


def _blocks(
    batches: Iterator[pa.RecordBatch],
    rank_by_id: np.ndarray,
    partition_offsets: np.ndarray,
) -> Iterator[tuple[int, TokenBlock]]:
    """Group a task's documents into blocks, yielding each with the start offset of its contiguous token range."""
    range_start, expected_start = None, None
    for batch in batches:
        starts = (
            partition_offsets[batch["part"].to_numpy()] + batch["before"].to_numpy()
        )
        lengths = batch["n_tokens"].to_numpy()
        gaps = np.flatnonzero(starts[1:] != (starts + lengths)[:-1]) + 1
        for first, end in pairwise([0, *gaps, len(batch)]):
            ranks = rank_by_id.take(_concat_token_ids(batch["ids"][first:end]))
            block = TokenBlock(
                int(starts[first]),
                batch["doc_id"][first:end],
                lengths[first:end],
                ranks,
            )
            range_start = range_start if block.start == expected_start else block.start
            expected_start = block.start + len(ranks)
            yield range_start, block


def _write_file(
    files: fs.FileSystem, base_path: str, file_name: str, blocks: Iterator[TokenBlock]
) -> pa.RecordBatch:
    entries, offset = [], 0
    with _open_atomic_output(files, f"{base_path}/{file_name}") as stream:
        for block in blocks:
            size = stream.write(block.to_bytes())
            location = {
                "file": file_name,
                "offset": offset,
                "size": size,
                "start": block.start,
            }
            entries.append(
                location
                | {"n_documents": len(block.lengths), "n_tokens": len(block.ranks)}
            )
            offset += size
    return pa.RecordBatch.from_pylist(entries)


@contextmanager
def _open_atomic_output(files: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to `path` on success, so that task retries are idempotent."""
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    with files.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    files.move(temp_path, path)
