"""Pack documents into training sequences using best-fit decreasing, with lower bounds to certify the result.

Document chunks (pieces) are hashed into partitions of bounded size. Each partition is packed and compared with its
own lower bound. Partitions above their bound then exchange the pieces of their underfilled sequences and repack them.
Only piece metadata is shuffled: token ids stay where the tokenizer wrote them until sequences are assembled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.llm.bin_packing import best_fit_decreasing, lower_bound
from matchmart.llm.runtime import prepare_session, scratch, store
from matchmart.llm.text import decode_texts, text_bytes
from matchmart.llm.tokenization import ID_TYPE, BroadcastTokenizer
from matchmart.operators.skew import get_shuffle_partitions

PIECE_COLUMNS = ["piece_id", "doc_id", "piece", "start", "length", "ids_crc32"]
_LAYOUT_COLUMNS = [*PIECE_COLUMNS, "sequence_id", "offset"]
_PACKED_SCHEMA = "sequence_id long, offset long, partition long, n_sequences long, lower_bound long, offered boolean"


@dataclass(frozen=True)
class Packing:
    """The assignment of pieces to sequences, with bounds on its optimality gap.

    `layout` has the PIECE_COLUMNS, sequence_id and offset. `certificates` has round, partition, n_sequences and
    lower_bound; a partition is optimally packed when the last two are equal. The `n_sequences` and `lower_bound`
    fields cover the whole corpus.
    """

    layout: DataFrame
    certificates: DataFrame
    n_sequences: int
    lower_bound: int


def chunk_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split any that exceed `capacity` into full pieces and a remainder.

    Returns a materialised table of the PIECE_COLUMNS and ids (little-endian uint32). Every input row is treated as a
    document, even if its doc_id is null or duplicated, so piece_id is the unique key. A null or empty text produces
    one piece containing only the end id. Other columns are ignored.
    """
    tokenizer = BroadcastTokenizer.load(
        prepare_session(documents.sparkSession), tokenizer_path, end_id
    )
    piece_bytes = capacity * ID_TYPE.itemsize

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, piece_indices, pieces = [], [], []
            for row_index, ids in enumerate(
                tokenizer.encode(decode_texts(batch["text"]))
            ):
                for piece_index, start in enumerate(range(0, len(ids), piece_bytes)):
                    row_indices.append(row_index)
                    piece_indices.append(piece_index)
                    pieces.append(ids[start : start + piece_bytes])
            columns = [
                batch["doc_id"].take(row_indices),
                pa.array(piece_indices, pa.int32()),
                pa.array(pieces, pa.binary()),
            ]
            yield pa.record_batch(columns, names=["doc_id", "piece", "ids"])

    texts = documents.select(F.col("doc_id").cast("long"), text_bytes())
    metadata_columns = {
        "piece_id": F.monotonically_increasing_id(),
        "start": F.col("piece").cast("long") * capacity,
        "length": F.expr(f"length(ids) div {ID_TYPE.itemsize}"),
        "ids_crc32": F.crc32("ids"),
    }
    pieces = texts.mapInArrow(
        tokenize_and_chunk, "doc_id long, piece int, ids binary"
    ).withColumns(metadata_columns)
    return store(pieces.select(*PIECE_COLUMNS, "ids"))


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    pieces_per_partition: int = 25_000,
    max_exchanges: int = 4,
) -> Packing:
    """Pack materialised pieces from `chunk_documents` into as few sequences of `capacity` tokens as can be found.

    In each exchange round, a partition above its lower bound submits all its underfilled sequences for repacking,
    while one at its bound submits only its emptiest. A new packing is accepted unless it uses more sequences.
    Iteration stops when the corpus reaches its lower bound, when an exchange saves no sequences, or after
    `max_exchanges`; every piece stays assigned throughout. Pieces of equal length are ordered by doc_id and piece.
    Empty input produces no sequences.
    """
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in (
        pieces.groupBy(F.least("length", F.lit(capacity + 1))).count().collect()
    ):
        if not 0 < length <= capacity:
            raise ValueError(f"Every piece needs from 1 to {capacity} tokens")
        histogram[length] = count
    bound = lower_bound(histogram)
    n_sequences = int(histogram.sum())

    # Start with one sequence per piece, all of them candidates for repacking.
    candidates = pieces.select(*PIECE_COLUMNS).selectExpr(
        "*", "piece_id AS sequence_id", "0L AS offset"
    )
    n_candidate_pieces = n_candidate_sequences = n_sequences
    rounds = []
    with scratch(prepare_session(pieces.sparkSession)) as materialize:
        for round_index in range(max_exchanges + 1):
            n_partitions = max(1, math.ceil(n_candidate_pieces / pieces_per_partition))
            rounds.append(
                materialize(
                    _repack_sequences(candidates, capacity, n_partitions, round_index)
                )
            )
            candidates = rounds[-1].filter("offered").select(*_LAYOUT_COLUMNS)
            count_exprs = (
                "count_if(offset = 0)",
                "count_if(offered AND offset = 0)",
                "count_if(offered)",
            )
            n_packed, n_next_candidates, n_candidate_pieces = (
                rounds[-1].selectExpr(*count_exprs).first()
            )
            n_saved, n_candidate_sequences = (
                n_candidate_sequences - n_packed,
                n_next_candidates,
            )
            n_sequences -= n_saved
            if n_sequences == bound or (round_index and not n_saved):
                break
        all_rounds = reduce(DataFrame.union, rounds)
        layout = (
            all_rounds.filter("NOT offered").select(*_LAYOUT_COLUMNS).union(candidates)
        )
        certificates = all_rounds.select(
            "round", "partition", "n_sequences", "lower_bound"
        ).distinct()
        return Packing(store(layout), store(certificates), n_sequences, bound)


def assemble_sequences(pieces: DataFrame, layout: DataFrame) -> DataFrame:
    """Return ids and n_tokens per sequence_id, with the doc_ids and offsets of its pieces for attention masking."""
    assigned_pieces = pieces.select("piece_id", "ids").join(layout, "piece_id")
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(parts, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            "n_tokens",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _repack_sequences(
    layout: DataFrame, capacity: int, n_partitions: int, round_index: int
) -> DataFrame:
    """Repartition by sequence, repack each partition, record its lower bound, and flag the next round's candidates."""

    def repack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [(name, "ascending") for name in ("doc_id", "piece", "piece_id")]
        )
        lengths, sequence_ids, offsets = (
            rows[name].to_numpy() for name in ("length", "sequence_id", "offset")
        )
        first_piece_indices, new_offsets = best_fit_decreasing(lengths, capacity)
        if np.count_nonzero(new_offsets == 0) <= np.count_nonzero(offsets == 0):
            sequence_ids = rows["piece_id"].to_numpy()[first_piece_indices]
            offsets = new_offsets
        bins = np.unique(sequence_ids, return_inverse=True)[1]
        bin_loads = np.bincount(bins, lengths)
        bound = lower_bound(np.bincount(lengths, minlength=capacity + 1))
        return pa.table(
            {name: rows[name] for name in PIECE_COLUMNS}
            | {
                "sequence_id": sequence_ids,
                "offset": offsets,
                "partition": rows["partition"],
            }
            | {
                "n_sequences": np.full(len(rows), len(bin_loads)),
                "lower_bound": np.full(len(rows), bound),
            }
            | {
                "offered": (bin_loads[bins] < capacity)
                & ((len(bin_loads) > bound) | (bins == bin_loads.argmin()))
            }
        )

    keyed = layout.withColumn(
        "partition",
        F.pmod(F.xxhash64("sequence_id", F.lit(round_index)), F.lit(n_partitions)),
    )
    # Rows are small but expensive to process, so set the partition count to stop AQE from coalescing by byte size.
    repartitioned = keyed.repartition(
        min(2 * n_partitions, get_shuffle_partitions(layout.sparkSession)), "partition"
    )
    schema = (
        f"{layout.select(*PIECE_COLUMNS).schema.toNullable().toDDL()}, {_PACKED_SCHEMA}"
    )
    return (
        repartitioned.groupBy("partition")
        .applyInArrow(repack, schema)
        .withColumn("round", F.lit(round_index))
    )
