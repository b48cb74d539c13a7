"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = [
    "".join(syllables)
    for syllables in product(*[["ka", "lo", "mi", "ne", "su", "té", "vo", "ri"]] * 3)
]

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r ",
    "...",
    "x",
    "İstanbul ẞ ſ K ΟΔΟΣ",
    "😀 𝔘nicode spaces and é combining\x00nul\x1cfile\x85next",
    "你好，世界。",
    "a" * 5000,
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "found",
    "size",
    "set",
    "count",
    "spans",
    "ids",
    "label",
    "row",
    "unwanted",
    "a.b",
)


def words(seed: int, n_words: int) -> list[str]:
    """Generate random words, deterministic for a given seed."""
    return Random(seed).choices(VOCABULARY, k=n_words)


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate random words formatted as sentences."""
    tokens = words(seed, n_words)
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    key: str = "doc_id",
) -> DataFrame:
    """Create a multi-partition DataFrame from (id, text) pairs, with the conflicting columns added."""
    rows = list(rows)
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    columns = {key: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    return with_conflicting_columns(spark.createDataFrame(pa.table(columns))).coalesce(
        3
    )
