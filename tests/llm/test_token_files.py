"""Tests for token files: byte-level encoding and lossless round trips."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from matchmart.llm import queries
from matchmart.llm.token_files import RANKS_FILE, read_token_files, write_token_files
from matchmart.llm.token_format import TokenBlock, decode_values, encode_values
from matchmart.llm.tokenization import ID_TYPE, resolve_tokenizer_path
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def tokenizer_path():
    return resolve_tokenizer_path("byte_bpe_50k.json")


def test_encodes_values_with_minimal_byte_width():
    control, data = encode_values(np.array([0xFF, 0x100, 0x10000, 0x1000000, 7]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tobytes().hex(" ") == "ff 00 01 00 00 01 00 00 00 01 07 00 00 00"


@pytest.mark.parametrize("count", [0, 1, 3, 4, 5, 10_001])
def test_round_trips_values_of_all_byte_widths(count):
    rng = np.random.default_rng(count)
    values = rng.integers(2**32, size=count) >> rng.integers(33, size=count)
    assert decode_values(*encode_values(values), count).tolist() == values.tolist()


def test_rejects_corrupted_block():
    serialized = TokenBlock(
        9, pa.array([None, 4], pa.int64()), np.array([1, 2]), np.array([0, 300, 0])
    ).to_bytes()
    assert TokenBlock.from_bytes(serialized).doc_ids.to_pylist() == [None, 4]
    for corrupted in (serialized[:-1], serialized[1:], b""):
        with pytest.raises(ValueError):
            TokenBlock.from_bytes(corrupted)


def test_writes_token_ids_in_doc_id_order(spark, tmp_path, tokenizer_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *(generate_text(seed % 40) for seed in range(60)),
    ]
    rows = list(zip(Random(1).sample(range(-(2**40), 2**40), len(texts)), texts))
    documents(session, rows).write.parquet(f"{tmp_path}/documents.parquet")

    tokenizer = Tokenizer.from_file(tokenizer_path)
    token_ids = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in sorted(rows)
    }
    offsets = accumulate(map(len, token_ids.values()), initial=0)
    expected = [
        (
            doc_id,
            offset,
            len(token_ids[doc_id]),
            zlib.crc32(np.array(token_ids[doc_id], ID_TYPE)),
        )
        for doc_id, offset in zip(token_ids, offsets)
    ]
    assert_same_rows(
        queries.token_file_contents(session, str(tmp_path), str(tmp_path)), expected
    )

    counts = Counter(token for doc_tokens in token_ids.values() for token in doc_tokens)
    files = list((tmp_path / "tokens").glob("tokens-*.bin"))
    ranked_ids = np.fromfile(tmp_path / "tokens" / RANKS_FILE, ID_TYPE).tolist()
    assert ranked_ids == sorted(counts, key=lambda token: (-counts[token], token))
    assert len(files) > 1
    assert sum(file.stat().st_size for file in files) < 1.3 * counts.total()


def test_preserves_duplicate_and_null_doc_ids(spark, tmp_path, tokenizer_path):
    write_token_files(
        documents(spark, [(2, "a"), (2, "a"), (None, None)]),
        str(tmp_path),
        tokenizer_path,
        70_000,
    )
    letter, eos = (np.array([token], ID_TYPE).tobytes() for token in (64, 70_000))
    expected = [(None, 0, 1, eos), (2, 1, 2, letter + eos), (2, 3, 2, letter + eos)]
    assert_same_rows(read_token_files(spark, str(tmp_path)), expected)
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), tokenizer_path, 0)


def test_empty_input_writes_no_blocks(spark, tmp_path, tokenizer_path):
    assert (
        write_token_files(
            documents(spark, []), str(tmp_path), tokenizer_path, 0
        ).count()
        == 0
    )
    assert to_tuples(read_token_files(spark, str(tmp_path))) == []
