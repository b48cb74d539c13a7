"""Tests for benchmark overlap detection, checked against a brute-force comparison of all window pairs."""

from __future__ import annotations

from random import Random

import pytest

from matchmart.llm import decontamination
from matchmart.llm.decontamination import (
    OverlapRule,
    contamination_report,
    decontaminate,
    find_overlaps,
)
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words

OVERLAP_RULE = OverlapRule()


def overlap(document: list[str], item: list[str]) -> bool:
    window = min(len(item), OVERLAP_RULE.window)
    padded = [None] * window + document + [None] * window
    return window >= OVERLAP_RULE.shortest and any(
        sum(a != b for a, b in zip(item[start : start + window], padded[offset:]))
        <= OVERLAP_RULE.tolerated(window)
        for start in range(len(item) - window + 1)
        for offset in range(len(padded) - window + 1)
    )


def test_default_masks_are_lossless_but_contiguous_seed_is_not():
    assert OVERLAP_RULE.is_lossless()
    assert not OverlapRule(masks=("111111",)).is_lossless()


@pytest.mark.parametrize(
    ("session", "filter_bits"),
    [("spark", decontamination.FILTER_INDEX_BITS), ("strained", 1)],
)
def test_overlaps_match_brute_force_even_with_saturated_filter(
    request, monkeypatch, session, filter_bits
):
    monkeypatch.setattr(decontamination, "FILTER_INDEX_BITS", filter_bits)
    spark = request.getfixturevalue(session)
    rng = Random(3)
    items = [words(1000 + length, length) for length in (5, 8, 10, 13, 16, 30)]
    texts = []
    for seed in range(120):
        noise_rate = rng.choice([0, 0.1, 0.2, 0.3])
        passage = [
            "other" if rng.random() < noise_rate else word for word in rng.choice(items)
        ][rng.randrange(3) :]
        texts.append(
            words(seed, rng.choice([0, 20]))
            + passage
            + words(-seed, rng.choice([0, 3]))
        )
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if overlap(text, item)
    }
    benchmark_df = documents(spark, enumerate(map(" ".join, items)), "item_id")
    overlaps_df = find_overlaps(
        documents(spark, enumerate(map(" ".join, texts))), benchmark_df
    )
    assert set(to_tuples(overlaps_df.select("doc_id", "item_id"))) == expected
    assert 20 < len(expected) < 100


def test_report_and_filter_handle_edge_case_rows(spark):
    item = words(7, 20)
    passage = ", ".join([*item[:9], "changed", *item[10:]]).upper()
    prefix = generate_text(8, 40_000) + " 😀 “"
    clean_docs = [(doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS, 10)]
    item_halves = [(2, " ".join(item[:10])), (3, " ".join(item[10:]))]
    docs_df = documents(
        spark,
        [*[(1, f"{prefix}{passage}”")] * 2, (None, passage), *item_halves, *clean_docs],
    )
    benchmark_df = documents(
        spark,
        [(5, " ".join(item)), (5, " ".join(item)), (6, None), (None, "")],
        "item_id",
    )

    def make_spans(start):
        return [
            {
                "start": start,
                "end": start + len(passage),
                "item_id": 5,
                "n_words": 20,
                "n_substituted": 1,
            }
        ]

    expected_contaminated = [(1, True, 1, 20, make_spans(len(prefix)))] * 2 + [
        (None, True, 1, 20, make_spans(0))
    ]
    expected_clean = [
        (doc_id, False, 0, 0, []) for doc_id, _ in item_halves + clean_docs
    ]
    assert_same_rows(
        contamination_report(docs_df, benchmark_df),
        expected_contaminated + expected_clean,
    )
    decontaminated_df = decontaminate(docs_df, benchmark_df)
    assert decontaminated_df.columns == docs_df.columns
    assert_same_rows(
        decontaminated_df.select("doc_id", "text"), item_halves + clean_docs
    )


def test_finds_every_occurrence_of_repeated_passage(spark):
    item = " ".join(words(9, 30))
    overlaps_df = find_overlaps(
        documents(spark, [(1, f"{item} " * 5000)]),
        documents(spark, [(2, item)], "item_id"),
    )
    assert_same_rows(
        overlaps_df.select("start", "n_words"),
        [(i * (len(item) + 1), 30) for i in range(5000)],
    )


def test_handles_empty_benchmark_or_corpus(spark):
    rows = [(1, generate_text(1))]
    assert (
        decontaminate(documents(spark, rows), documents(spark, [], "item_id")).count()
        == 1
    )
    assert (
        contamination_report(
            documents(spark, []), documents(spark, rows, "item_id")
        ).count()
        == 0
    )
