"""Tests for the quality classifier: positive-unlabelled learning and held-out accuracy. Low-quality texts are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchmart.llm import quality, queries
from matchmart.llm.quality import (
    FEATURES,
    QualityModel,
    fit_quality,
    filter_by_quality,
    score_quality,
    text_features,
)
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def test_features_are_normalized_by_text_length():
    blank_vector, text_vector = text_features([" ", "Go go GO 12!!"])
    features = dict(zip(FEATURES, text_vector, strict=True))
    assert not blank_vector.any()
    counts = {"letters": 3, "capitals": 3, "digits": 2, "exclamations": 2}
    assert {name: features[name] * 13 for name in counts} == pytest.approx(counts)
    assert [
        features[name] for name in ("doubled_words", "repeated_words", "short_words")
    ] == [0.5, 0.5, 0.75]


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.9])
def test_learns_prior_and_negative_class_without_negative_labels(prior):
    rng = np.random.default_rng(1)
    is_positive = rng.random(4000) < prior
    unlabelled = rng.normal(size=(4000, 3)) + np.outer(~is_positive, [5, 0, -3])
    model = QualityModel.fit(
        rng.normal(size=(2000, 3)), lambda statistic: statistic(unlabelled)
    )
    assert model.prior == pytest.approx(prior, abs=0.05)
    assert np.mean((model.score_features(unlabelled) >= 0.5) == is_positive) > 0.97


def test_filter_drops_low_quality_and_empty_texts_and_preserves_columns(spark):
    clean_docs = [(doc_id, generate_text(doc_id, 30 + doc_id)) for doc_id in range(160)]
    low_quality_docs = [
        (doc_id, generate_text(doc_id).upper().replace(" ", "!! "))
        for doc_id in range(200, 240)
    ]
    edge_case_docs = [
        clean_docs[0],
        (None, generate_text(300)),
        (301, generate_text(301, 60_000)),
    ]
    docs_df = documents(
        spark,
        [*clean_docs, *low_quality_docs, *edge_case_docs, (302, None), (303, " ")],
    )
    trusted_df = spark.createDataFrame(
        [(doc_id,) for doc_id in (None, 999, 302, 0, *range(0, 160, 2))], "doc_id long"
    )
    model = fit_quality(docs_df, trusted_df)
    filtered_df = filter_by_quality(docs_df, model, 0.3)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), clean_docs + edge_case_docs)
    scores = dict(
        to_tuples(score_quality(documents(spark, enumerate(EDGE_CASE_TEXTS)), model))
    )
    assert all(0 <= scores[doc_id] <= 1 for doc_id in range(len(EDGE_CASE_TEXTS)))
    assert scores[0] == scores[1] == scores[2] == 0


def test_each_document_is_assigned_to_exactly_one_shard_of_bounded_size(spark):
    features_df = spark.range(1000).selectExpr(
        "id AS doc_id", f"array_repeat(float(id), {len(FEATURES)}) AS features"
    )
    means = quality._mean_over_shards(
        features_df, 10, lambda shard: np.array([shard[:, 0].sum(), len(shard) > 150])
    )
    assert means.tolist() == [sum(range(1000)) / 10, 0]


def test_sharded_training_fits_full_corpus_from_small_trusted_sample(spark):
    clean_docs = [
        (doc_id, generate_text(doc_id, 40 + doc_id % 90)) for doc_id in range(900)
    ]
    uppercase_docs = [
        (doc_id, generate_text(doc_id).upper().replace(" ", "!! "))
        for doc_id in range(900, 1200)
    ]
    repetitive_docs = [
        (doc_id, f"{generate_text(doc_id, 3)} " * 30) for doc_id in range(1200, 1500)
    ]
    docs_df = documents(spark, [*clean_docs, *uppercase_docs, *repetitive_docs])
    model = fit_quality(
        docs_df, docs_df.filter("doc_id < 900"), sample_size=200, shard_size=300
    )
    assert model.prior == pytest.approx(0.6, abs=0.05)
    assert_same_rows(
        filter_by_quality(docs_df, model, 0.3).select("doc_id", "text"), clean_docs
    )
    with pytest.raises(ValueError, match="shard"):
        fit_quality(docs_df, docs_df, shard_size=1)


def test_score_defaults_to_half_without_trusted_documents(spark):
    empty_df = documents(spark, [])
    model = fit_quality(empty_df, empty_df)
    assert to_tuples(score_quality(documents(spark, [(1, "word")]), model)) == [
        (1, 0.5)
    ]
    assert to_tuples(score_quality(empty_df, model)) == []


def test_predicts_held_out_labels_without_label_leakage(spark, sample_dir, tmp_path):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scores_df = queries.quality_scores(spark, sample_dir)
    positive_rates = dict(
        to_tuples(
            scores_df.filter("held_out")
            .join(labels_df, "doc_id")
            .groupBy("quality")
            .avg("predicted")
        )
    )
    assert positive_rates[1] > 0.98
    assert positive_rates[0] < 0.15

    flipped_label = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), to_tuples(scores_df))
