"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the documents, labels and
benchmark tables. All stages except the last preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm.decontamination import decontaminate
from matchmart.llm.jaccard import drop_near_duplicates
from matchmart.llm.quality import filter_by_quality
from matchmart.llm.queries import QUALITY_THRESHOLD, quality_model, sequence_layout
from matchmart.llm.runtime import read_table, scratch, store
from matchmart.llm.secret_scan import redact_secrets


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including all with null text or no words."""
    return filter_by_quality(docs, quality_model(docs, sf_dir), QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest doc_id per near-duplicate group. Rows with no words or no ID are always kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage, and any other rows with the same doc_id."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute n_chars if present. No rows are dropped, and nulls are preserved."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Null text yields only the end token ID."""
    return sequence_layout(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run STAGES on the documents table, writing each stage's output as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch(spark) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))
