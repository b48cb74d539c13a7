"""Jobs that run the corpus operators on a directory with the documents, labels, benchmark and embeddings tables.

Jobs that train a model exclude one fold of the documents from training and flag it as `held_out`, so that their
accuracy can be evaluated.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm.decontamination import contamination_report
from matchmart.llm.jaccard import similarity_components
from matchmart.llm.language import fit_languages, identify_languages
from matchmart.llm.neighbours import build_index, nearest_neighbours
from matchmart.llm.packing import chunk_documents, pack_pieces
from matchmart.llm.quality import QualityModel, fit_quality, score_quality
from matchmart.llm.runtime import read_table
from matchmart.llm.secret_scan import PATTERN_KINDS, find_secrets
from matchmart.llm.token_files import read_token_files, write_token_files
from matchmart.llm.tokenization import resolve_tokenizer_path
from matchmart.llm.toxicity import fit_toxicity, score_toxicity
from matchmart.session import resolve_output_root

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
SEQUENCE_TOKENS = 4096


def near_duplicate_components_sql() -> str:
    """Return a brute-force DuckDB query over the documents table that is equivalent to `near_duplicate_components`."""
    return (
        resources.files("matchmart.llm") / "sql" / "near_duplicate_components.sql"
    ).read_text()


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest of the fixed-pattern matches, plus all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        "n_suppressed",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark passages, listing the overlaps as item_id:start:end."""
    report = contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    formatted = F.transform(
        "overlaps",
        lambda span: F.concat_ws(":", span["item_id"], span["start"], span["end"]),
    )
    return report.withColumn("overlaps", F.array_join(formatted, ","))


def embedding_neighbours(
    spark: SparkSession, data_dir: str, every: int = 50, count: int = 5
) -> DataFrame:
    """Index all embeddings and find the `count` nearest neighbours of each one whose id is divisible by `every`."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = build_index(vectors, neighbours=count)
    return nearest_neighbours(
        index, vectors.filter(F.col("vec_id") % every == 0), count
    )


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files under `root`, then read back each document's offset, length and checksum."""
    output_dir = f"{resolve_output_root(spark, root)}/tokens"
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_path, end_id=0
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on 80% of the labels and return each document's score and toxic spans as start:end."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        documents, fit_toxicity(documents, _training_labels(spark, data_dir))
    )
    spans = F.array_join(
        F.transform("spans", lambda span: F.concat_ws(":", span["start"], span["end"])),
        ",",
    )
    return scored.select(*_prediction_columns(TOXICITY_THRESHOLD), spans.alias("spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents and predict the language of every document."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = identify_languages(
        documents, fit_languages(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return each piece's sequence and offset."""
    return sequence_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest doc_id in its connected component of near duplicates."""
    components = similarity_components(read_table(spark, data_dir, "documents"))
    return components.select("doc_id", "n_shingles", "component_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the positive examples in 80% of the labels and score every document."""
    documents = read_table(spark, data_dir, "documents")
    return score_quality(documents, quality_model(documents, data_dir)).select(
        *_prediction_columns(QUALITY_THRESHOLD)
    )


def quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier using only the positive labels outside the held-out fold."""
    return fit_quality(
        documents,
        _training_labels(documents.sparkSession, data_dir).filter("quality = 1"),
    )


def sequence_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Chunk the documents and return each piece with its position in a sequence of SEQUENCE_TOKENS tokens."""
    pieces = chunk_documents(
        documents,
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        1,
        SEQUENCE_TOKENS,
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS).layout.drop("piece_id")


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~_in_fold(0, of=5))


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
