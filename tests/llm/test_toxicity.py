"""Tests for the toxicity tagger: inference against brute force, and held-out accuracy. Toxic examples are synthetic."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from matchmart.llm import crf, queries
from matchmart.llm.toxicity import Example, ToxicityModel, fit_toxicity, score_toxicity
from tests.comparing import to_dicts, to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

LABELS_SCHEMA = "doc_id long, toxic int, marked array<struct<start: int, end: int>>"


def predict_toxicity(model: ToxicityModel, text: str) -> tuple[bool, list[str]]:
    (prediction,) = model.tag([text]).to_pylist()
    return prediction["score"] >= 0.5, [
        text[span["start"] : span["end"]] for span in prediction["spans"]
    ]


@pytest.mark.parametrize("length", [1, 2, 3, 6, 9])
def test_forward_backward_matches_brute_force_marginals(length):
    rng = np.random.default_rng(length)
    unary_scores = rng.normal(size=length) * 3
    pairwise_scores = rng.normal(size=length - 1) * 2
    tag_sequences = np.array(list(product([0, 1], repeat=length)))
    pairs = tag_sequences[:, 1:] * tag_sequences[:, :-1]
    weights = np.exp(tag_sequences @ unary_scores + pairs @ pairwise_scores)
    unary_marginals, pairwise_marginals = crf.marginals(unary_scores, pairwise_scores)
    assert unary_marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert pairwise_marginals == pytest.approx(weights @ pairs / weights.sum())


def test_marginals_are_numerically_stable_on_long_chain_with_extreme_scores():
    scores = np.random.default_rng(1).choice([-1000.0, 1000.0], 300_000)
    assert (
        crf.marginals(scores, np.full(len(scores) - 1, 5.0))[0].round().tolist()
        == (scores > 0).tolist()
    )


def test_learns_word_variants_from_document_labels_without_overfitting_duplicates():
    clean = [Example(generate_text(seed), False) for seed in range(150)]
    toxic = [
        Example(
            f"{generate_text(seed, 40)} grumbl{seed}x {generate_text(-seed, 30)}", True
        )
        for seed in range(200, 230)
    ]
    near_duplicates = [
        Example(f"{generate_text(300)} bystander grumbler {number}", True)
        for number in range(40)
    ]
    model = ToxicityModel.fit([*clean, *toxic, *near_duplicates], 0.2)
    assert predict_toxicity(model, f"{generate_text(400)} 😀 GRUMBLING!") == (
        True,
        ["GRUMBLING"],
    )
    assert predict_toxicity(model, f"{generate_text(401)} bystander") == (False, [])


def test_learns_labelled_spans_and_scores_edge_case_rows(spark):
    phrase = "vile toad"
    texts = {
        doc_id: (
            f"{phrase} {generate_text(doc_id)}"
            if doc_id % 4 == 0
            else generate_text(doc_id)
        )
        for doc_id in range(80)
    }
    labels = [
        (doc_id, 1, [(0, len(phrase))]) if doc_id % 4 == 0 else (doc_id, 0, None)
        for doc_id in texts
    ]
    edge_case_labels = [
        labels[0],
        (1, None, None),
        (None, 1, None),
        (999, 1, None),
        (100, 1, None),
    ]
    train_df = documents(
        spark, [*texts.items(), (100, None), (None, "no id"), (1, texts[1])]
    )
    model = fit_toxicity(
        train_df,
        spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA),
        "marked",
    )

    prefix = f"é😀 {generate_text(500)} "
    rows = [
        (None, prefix + phrase),
        (None, prefix + phrase),
        (1, generate_text(501, 50_000)),
        *enumerate(EDGE_CASE_TEXTS, 2),
    ]
    scored = to_dicts(score_toxicity(documents(spark, rows), model))
    assert len(scored) == len(rows)
    for row in scored:
        spans = [(span["start"], span["end"]) for span in row["spans"]]
        assert spans == (
            [(len(prefix), len(prefix + phrase))] if row["doc_id"] is None else []
        )
        assert 0.5 < row["score"] <= 1 if spans else 0 <= row["score"] < 0.1


def test_model_trained_without_labels_predicts_non_toxic(spark):
    model = fit_toxicity(documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA))
    assert predict_toxicity(model, generate_text(1)) == (False, [])
    assert to_tuples(score_toxicity(documents(spark, []), model)) == []


def test_held_out_precision_and_recall_exceed_thresholds(spark, large_dir):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    held_out_df = (
        queries.toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    true_positives, predicted_positives, actual_positives = held_out_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert true_positives > 0.9 * actual_positives
    assert true_positives > 0.95 * predicted_positives
