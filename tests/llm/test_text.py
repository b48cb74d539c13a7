"""Tests for word splitting and hashing against a pure Python reference."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from matchmart.llm.text import (
    WHITESPACE_DELIMITED,
    ALPHANUMERIC,
    BATCH_CHARACTERS,
    HashedWords,
    batch_slices,
)


@settings(deadline=None, database=None)
@given(st.lists(st.text("abAB é\n\x0b ", max_size=30), max_size=5))
def test_hashes_are_equal_iff_words_are_equal(texts):
    expected = [
        word.lower()
        for text in texts
        for word in re.findall(r"[^\x20\x09-\x0D]+", text)
    ]
    hashes = HashedWords(texts, WHITESPACE_DELIMITED).hashes.tolist()
    assert len(hashes) == len(expected)
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_case_folding_applies_only_to_configured_characters():
    assert len(set(HashedWords(["Été, ÉTÉ-été"], ALPHANUMERIC).hashes)) == 1
    assert len(set(HashedWords(["Été ÉTÉ été éTé"], WHITESPACE_DELIMITED).hashes)) == 3


def test_hash_is_position_independent_in_text_exceeding_batch_size():
    hashes = HashedWords(["word " * BATCH_CHARACTERS], WHITESPACE_DELIMITED).hashes
    assert set(hashes) == set(HashedWords([" word"], WHITESPACE_DELIMITED).hashes)


def test_avoids_polynomial_hash_collision_on_thue_morse_words():
    thue_morse = "".join("ab"[index.bit_count() % 2] for index in range(4096))
    swapped = thue_morse.translate(str.maketrans("ab", "ba"))
    assert (
        len(set(HashedWords([thue_morse, swapped], WHITESPACE_DELIMITED).hashes)) == 2
    )


def test_batches_cover_each_text_once_and_isolate_oversized_texts():
    texts = ["aaa", "", "bbb", "c" * 50, "d"]
    assert [texts[batch] for batch in batch_slices(texts, 10)] == [
        ["aaa", "", "bbb"],
        ["c" * 50],
        ["d"],
    ]
    assert list(batch_slices([])) == []
