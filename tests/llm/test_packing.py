"""Tests for sequence packing: bounds against the exact optimum, and document round trips."""

from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from matchmart.llm.bin_packing import best_fit_decreasing, lower_bound
from matchmart.llm.packing import (
    PIECE_COLUMNS,
    assemble_sequences,
    chunk_documents,
    pack_pieces,
)
from matchmart.llm.tokenization import ID_TYPE, resolve_tokenizer_path
from tests.comparing import assert_same_rows, to_dicts
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def compute_min_bins(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        tuple(sorted((*loads[:i], load + first, *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
    }
    return min(
        compute_min_bins(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def create_pieces_df(spark, lengths):
    piece_ids = np.arange(len(lengths))
    return spark.createDataFrame(
        pa.table(
            dict.fromkeys(PIECE_COLUMNS, piece_ids) | {"length": np.array(lengths)}
        )
    )


def assert_contiguous(layout: list[dict], capacity: int) -> int:
    sequences = defaultdict(list)
    for row in layout:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0))
        assert sum(lengths) <= capacity
    return len(sequences)


def test_best_fit_assigns_each_item_to_fullest_feasible_bin():
    bin_ids, offsets = best_fit_decreasing(np.array([1, 5, 7, 4, 3]), 10)
    assert (bin_ids.tolist(), offsets.tolist()) == ([1, 1, 2, 1, 2], [9, 0, 0, 5, 7])


def test_optimum_is_between_lower_bound_and_best_fit_bin_count():
    rng = np.random.default_rng(1)
    for capacity in rng.integers(1, 30, 300):
        lengths = rng.integers(1, capacity + 1, rng.integers(8))
        bound = lower_bound(np.bincount(lengths, minlength=capacity + 1))
        packed = best_fit_decreasing(lengths, capacity)
        assert (
            lengths.sum() / capacity
            <= bound
            <= compute_min_bins(lengths.tolist(), capacity)
            <= len(set(packed[0]))
        )


@pytest.mark.parametrize(
    ("lengths", "bins"),
    [([51] * 9, 9), ([34] * 10, 5), ([70] * 4 + [35] * 4, 6), ([], 0)],
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bins):
    assert lower_bound(np.bincount(np.array(lengths, int), minlength=101)) == bins


def test_cross_partition_exchanges_reduce_sequence_count(spark):
    lengths = np.random.default_rng(2).integers(20, 70, 600).tolist()
    baseline, exchanged = (
        pack_pieces(create_pieces_df(spark, lengths), 100, 30, exchanges)
        for exchanges in (0, 3)
    )
    assert (
        sum(lengths) / 100
        <= exchanged.lower_bound
        <= exchanged.n_sequences
        < baseline.n_sequences
    )
    for packing in (baseline, exchanged):
        assert assert_contiguous(to_dicts(packing.layout), 100) == packing.n_sequences
        assert_same_rows(
            packing.layout.select("piece_id", "length"), enumerate(lengths)
        )
    certificates = to_dicts(exchanged.certificates)
    assert {
        np.sign(row["n_sequences"] - row["lower_bound"]) for row in certificates
    } == {0, 1}
    assert (
        sum(row["n_sequences"] for row in certificates if row["round"] == 0)
        == baseline.n_sequences
    )


def test_sequences_preserve_all_document_token_ids(spark):
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    capacity = 64
    boundary_texts = ["a " * count for count in (62, 63, 64, 127)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *boundary_texts, generate_text(1, 2000)]),
        (0, "again"),
        (0, "again"),
        (None, "no id"),
    ]
    tokenizer, expected = Tokenizer.from_file(tokenizer_path), []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], ID_TYPE
        )
        expected += [
            (doc_id, start // capacity, start, ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        ]

    pieces_df = chunk_documents(documents(spark, rows), tokenizer_path, 1, capacity)
    layout_df = pack_pieces(pieces_df, capacity).layout
    assert_contiguous(to_dicts(layout_df), capacity)
    assert_same_rows(
        layout_df.select(*PIECE_COLUMNS[1:]),
        [(*key, len(ids), zlib.crc32(ids)) for *key, ids in expected],
    )
    assembled = [
        (doc_id, np.frombuffer(row["ids"], ID_TYPE)[start:end].tolist())
        for row in to_dicts(assemble_sequences(pieces_df, layout_df))
        for doc_id, (start, end) in zip(
            row["doc_ids"], pairwise([*row["offsets"], row["n_tokens"]])
        )
    ]
    assert_same_rows(assembled, [(piece[0], piece[-1].tolist()) for piece in expected])


def test_empty_input_returns_no_sequences_and_oversized_piece_raises(spark):
    packing = pack_pieces(
        chunk_documents(
            documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json"), 1, 8
        ),
        8,
    )
    assert (packing.layout.count(), packing.n_sequences, packing.lower_bound) == (
        0,
        0,
        0,
    )
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(create_pieces_df(spark, [9]), 8)
