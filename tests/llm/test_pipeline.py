"""End-to-end tests for the corpus pipeline. All texts, low-quality samples and credentials are synthetic."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from matchmart.llm.tokenization import ID_TYPE, resolve_tokenizer_path
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpus import documents, generate_text

CLEAN_DOCS = {doc_id: generate_text(doc_id, 150 + doc_id) for doc_id in range(150)}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 200).upper().replace(" ", "!! ")
    for doc_id in range(200, 240)
} | {240: None, 241: ""}
DUPLICATE_DOCS = {300: CLEAN_DOCS[1], 301: CLEAN_DOCS[2] + " Kalomi."}
BENCHMARK_ITEM = generate_text(900, 27)
CONTAMINATED_DOCS = {
    400: f"{generate_text(400, 90)} {BENCHMARK_ITEM} {generate_text(401, 90)}"
}
DOCS_WITH_SECRETS = {500: f"{generate_text(500, 250)} password=madeupformytests"}


def write_tables(spark, data_dir, rows) -> str:
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = docs_df.selectExpr(
        "doc_id", "int(doc_id NOT BETWEEN 200 AND 299) AS quality"
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    documents(spark, [(1, BENCHMARK_ITEM)], "item_id").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture
def inputs(monkeypatch):
    """Capture each stage's input schema and rows, keyed by stage name."""
    stage_inputs = {}

    def wrap_stage(name, stage):
        def run(spark, docs_df, sf_dir):
            stage_inputs[name] = docs_df.dtypes, to_tuples(
                docs_df.select("doc_id", "text", "n_chars")
            )
            return stage(spark, docs_df, sf_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    return stage_inputs


def test_pipeline_applies_every_stage_and_keeps_clean_documents(
    spark, tmp_path, inputs
):
    rows = [
        *(
            CLEAN_DOCS
            | LOW_QUALITY_DOCS
            | DUPLICATE_DOCS
            | CONTAMINATED_DOCS
            | DOCS_WITH_SECRETS
        ).items(),
        (3, CLEAN_DOCS[3]),
        (None, generate_text(600, 200)),
    ]
    layout_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows))

    clean_docs = CLEAN_DOCS | {None: generate_text(600, 200)}
    final_docs = clean_docs | {
        500: DOCS_WITH_SECRETS[500].replace("madeupformytests", "[SECRET]")
    }
    expected_inputs = {
        "near_duplicates": [
            *(
                clean_docs | DUPLICATE_DOCS | CONTAMINATED_DOCS | DOCS_WITH_SECRETS
            ).items(),
            (3, CLEAN_DOCS[3]),
        ],
        "decontamination": (clean_docs | CONTAMINATED_DOCS | DOCS_WITH_SECRETS).items(),
        "secrets": (clean_docs | DOCS_WITH_SECRETS).items(),
        "packing": final_docs.items(),
    }
    for stage_name, expected_rows in expected_inputs.items():
        assert inputs[stage_name][0] == inputs["quality"][0]
        assert_same_rows(
            inputs[stage_name][1],
            [(doc_id, text, len(text)) for doc_id, text in expected_rows],
        )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    token_ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in final_docs.items()
    }
    checksums = [
        (doc_id, zlib.crc32(np.array(ids, ID_TYPE)))
        for doc_id, ids in token_ids.items()
    ]
    assert_same_rows(layout_df.select("doc_id", "ids_crc32"), checksums)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        to_tuples(corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))) == []
    )
