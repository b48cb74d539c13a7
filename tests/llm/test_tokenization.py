"""Tests that encoding with the piece cache returns the same token IDs as the underlying tokenizer."""

from __future__ import annotations

from pathlib import Path
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from matchmart.llm import tokenization
from matchmart.llm.tokenization import ID_TYPE, Encoder, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

TEXT_FRAGMENTS = (
    *(
        "the",
        "It",
        "'s",
        "'",
        "12",
        ".",
        ",",
        "!?",
        ":",
        "-",
        "é",
        "é",
        "́",
        "Σ",
        "İ",
        "ß",
        "世",
        "😀",
        "\x00",
    ),
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        " ",
        " ",
        " ",
        "　",
        "﻿",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|", "̸", "​"),
)


def assert_matches_tokenizer(
    encoder: Encoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert (
            np.frombuffer(ids, ID_TYPE).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        ), repr(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_matches_tokenizer_when_cache_overflows(monkeypatch, name):
    monkeypatch.setattr(tokenization, "REMEMBERED_PIECES", 500)
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text()
    rng = Random(5)
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.in_pieces
    for _ in range(6):
        random_texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=size % 40)) for size in range(500)
        ]
        assert_matches_tokenizer(encoder, tokenizer, random_texts)
    for texts in (
        [],
        [""],
        [generate_text(1, 3000)],
        [text or "" for text in EDGE_CASE_TEXTS],
    ):
        assert_matches_tokenizer(encoder, tokenizer, texts)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = Encoder(tokenizer.to_str())
    assert not encoder.in_pieces
    assert_matches_tokenizer(encoder, tokenizer, [generate_text(2), ""])


def test_piece_cache_stays_bounded_across_many_small_calls(monkeypatch):
    monkeypatch.setattr(tokenization, "REMEMBERED_PIECES", 200)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    encoder = Encoder(tokenizer.to_str())
    for text in [
        "",
        *(f"the word{number} and word{number // 2}." for number in range(400)),
        "",
    ]:
        expected = np.array(
            tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        ).tobytes()
        assert encoder.encode([text]) == [expected]
        assert len(encoder._known) <= 200


def test_tokenizer_directory_is_required(monkeypatch):
    monkeypatch.delenv(tokenization.TOKENIZER_DIR_ENV_VAR)
    assert resolve_tokenizer_path("a.json", "folder") == "folder/a.json"
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path("a.json")
