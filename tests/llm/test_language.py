"""Tests for language identification: code lengths against a reference PPM coder, and held-out accuracy."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from matchmart.llm import queries
from matchmart.llm.language import fit_languages, identify_languages
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

MODEL_ORDER = 3
TRAINING_TEXTS = {
    "aa": [generate_text(1, 300), generate_text(2)],
    "bb": ["The quick brown fox jumps over the lazy dog, twice: über."] * 2,
}


def iter_context_byte_pairs(text: str):
    padded = b"\xff" * MODEL_ORDER + text.lower().encode()
    return (
        (padded[i - MODEL_ORDER : i], padded[i])
        for i in range(MODEL_ORDER, len(padded))
    )


def compute_reference_bits(samples: list[str], text: str) -> float:
    counts = defaultdict(Counter)
    for context, byte in (
        pair for sample in samples for pair in iter_context_byte_pairs(sample)
    ):
        for start in range(MODEL_ORDER + 1):
            counts[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in iter_context_byte_pairs(text):
        excluded = set()
        for byte_counts in filter(
            None, (counts[context[start:]] for start in range(MODEL_ORDER + 1))
        ):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits -= math.log2((byte_counts[byte] or len(byte_counts)) / total)
            if byte in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def create_labelled_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "lang string, text string").coalesce(2)
    )


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (language, text) for language, texts in TRAINING_TEXTS.items() for text in texts
    ]
    return create_labelled_df(
        spark, [*rows, (None, "no language"), ("cc", None), ("dd", "")]
    )


def test_code_lengths_match_reference_coder(training):
    texts = [
        generate_text(3),
        "the lazy fox über alles",
        *(text or "" for text in EDGE_CASE_TEXTS),
    ]
    expected = [
        [compute_reference_bits(samples, text) for samples in TRAINING_TEXTS.values()]
        for text in texts
    ]
    assert fit_languages(training, MODEL_ORDER).code_lengths(texts) == pytest.approx(
        np.array(expected)
    )


def test_pruned_model_respects_size_limit_and_probabilities_sum_to_one(training):
    model = fit_languages(training, MODEL_ORDER, model_grams=200)
    assert 50 < sum(len(tree.grams) for tree in model.trees.values()) <= 200
    for tree in model.trees.values():
        for context in (b" ka", b"the", b"???"):
            ngrams = int.from_bytes(b"\1" + context + b"\0") + np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


@pytest.mark.parametrize("model_grams", [190, 400])
def test_model_exceeding_broadcast_limit_returns_exact_code_lengths(
    spark, training, model_grams
):
    rows = [
        (1, generate_text(3)),
        (2, "the lazy fox über alles"),
        (2, "x"),
        (2, "x"),
        (None, "你好，世界。"),
    ]
    expected = [(None, "und", 0.0, None), (3, "und", 0.0, None)]
    for doc_id, text in rows:
        lengths = [
            (compute_reference_bits(samples, text), language)
            for language, samples in TRAINING_TEXTS.items()
        ]
        min_bits, language = min(lengths)
        expected.append(
            (
                doc_id,
                language,
                1 / sum(2 ** (min_bits - bits) for bits, _ in lengths),
                min_bits,
            )
        )
    docs_df = documents(spark, [*rows, (None, None), (3, "12")])
    assert_same_rows(
        identify_languages(docs_df, fit_languages(training, MODEL_ORDER, model_grams)),
        expected,
        1e-10,
    )


def test_edge_case_rows_are_classified_or_marked_undetermined(spark, training):
    rows = [
        (1, generate_text(4, 200_000)),
        (2, "THE LAZY DOG"),
        (2, "THE LAZY DOG"),
        (None, None),
        (3, ""),
        (4, "12 ... 😀"),
    ]
    predictions_df = identify_languages(
        documents(spark, rows), fit_languages(training)
    ).drop("bits")
    expected = [
        (1, "aa", 1.0),
        (2, "bb", 1.0),
        (2, "bb", 1.0),
        (None, "und", 0.0),
        (3, "und", 0.0),
        (4, "und", 0.0),
    ]
    assert_same_rows(predictions_df, expected)


def test_breaks_ties_alphabetically_and_handles_empty_inputs(spark):
    docs_df = documents(spark, [(1, "word")])
    tied_model, empty_model = (
        fit_languages(create_labelled_df(spark, rows))
        for rows in ([("y", "word"), ("x", "word")], [])
    )
    assert to_tuples(identify_languages(docs_df, tied_model).drop("bits")) == [
        (1, "x", 0.5)
    ]
    assert to_tuples(identify_languages(docs_df, empty_model)) == [
        (1, "und", 0.0, None)
    ]
    assert to_tuples(identify_languages(documents(spark, []), tied_model)) == []


def test_held_out_accuracy_exceeds_threshold(spark, sample_dir):
    ground_truth_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out_df = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    agg_exprs = "avg(int(lang = lang_pred))", "collect_set(crc32(string(doc_id)) % 3)"
    accuracy, folds = held_out_df.selectExpr(*agg_exprs).first()
    assert accuracy > 0.98
    assert folds == [1]
