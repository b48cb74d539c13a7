"""Language identification: predict the language whose byte-level model encodes a text in the fewest bits."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.llm.ppm import (
    HIGHEST_ORDER,
    PADDING,
    ContextTree,
    ContextTreeShard,
    byte_grams,
)
from matchmart.llm.runtime import Materializer, prepare_session, scratch, store
from matchmart.llm.text import (
    lengths_to_offsets,
    decode_texts,
    list_array,
    map_text_batches,
    batch_slices,
    struct_array,
    segment_sums,
    text_bytes,
)
from matchmart.session import materialize_as_parquet, resolve_output_root

UNDETERMINED = "und"

# Use large batches because each distinct n-gram is processed once per batch.
_BATCH_CHARACTERS = 1024 * 1024
_LETTER = regex.compile(r"\p{L}")
_PREDICTION_SCHEMA = "lang_pred string, score double, bits double"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language context trees over the UTF-8 bytes of lowercased text.

    `trees` are held in memory. Any remaining trees are materialized in `blocks` (lang, gram, hit, escape), each of
    which holds a `ContextTreeShard` for one or more languages.
    """

    order: int
    trees: Mapping[str, ContextTree | ContextTreeShard]
    blocks: Sequence[DataFrame] = ()

    def code_lengths(self, texts: Sequence[str]) -> np.ndarray:
        """Return the code length in bits of each full text (rows) for each language (columns)."""
        if self.blocks:
            raise ValueError(
                "A model with stored blocks must be applied by identify_languages"
            )
        ngrams, offsets = byte_grams([text.lower() for text in texts], self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        inverse_indices = encoded.indices.to_numpy().astype(np.intp)
        sorted_indices = np.argsort(unique_ngrams)
        sorted_indices = sorted_indices[unique_ngrams[sorted_indices] & 0xFF != PADDING]
        bits = np.zeros((len(texts), len(self.trees)))
        costs = np.zeros(len(unique_ngrams))
        for language_index, tree in enumerate(self.trees.values()):
            costs[sorted_indices] = tree.code_lengths(unique_ngrams[sorted_indices])
            bits[:, language_index] = segment_sums(costs.take(inverse_indices), offsets)
        return bits

    def identify(self, texts: Sequence[str]) -> pa.Array:
        """Return each text's predicted language, posterior probability under a uniform prior, and code length."""
        is_unknown = np.array(
            [not (self.trees and _LETTER.search(text)) for text in texts]
        )
        bits = (
            self.code_lengths(texts)
            if self.trees or self.blocks
            else np.zeros((len(texts), 1))
        )
        return _predict_languages(list(self.trees), bits, is_unknown)


def fit_languages(
    labelled: DataFrame, order: int = 3, model_grams: int = 1_000_000
) -> LanguageModel:
    """Fit a model by counting contexts of up to `order` bytes over the full texts in `labelled` (text, lang).

    No n-grams are pruned. `model_grams` only limits how many are collected and broadcast at once: the smallest trees
    are held in memory up to that total, and the rest are stored in blocks of about that size. Rows with a missing
    language or text are skipped, duplicate rows are counted each time, and other columns are ignored.
    """
    if not 0 <= order <= HIGHEST_ORDER:
        raise ValueError(f"The order must be from 0 to {HIGHEST_ORDER}")
    spark = prepare_session(labelled.sparkSession)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = [
                    text.lower()
                    for text in decode_texts(
                        batch["text"].filter(pc.equal(batch["lang"], language))
                    )
                ]
                for batch_slice in batch_slices(texts, 2 * _BATCH_CHARACTERS):
                    ngrams, counts = (
                        pa.array(byte_grams(texts[batch_slice], order)[0])
                        .value_counts()
                        .flatten()
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("lang", "gram").agg(F.sum("count").alias("count"))

    texts = labelled.select(F.col("lang").cast("string"), text_bytes()).dropna()
    max_order_counts = sum_counts(
        texts.mapInArrow(count_ngrams, "lang string, gram long, count long").filter(
            f"gram & 255 != {PADDING}"
        )
    )
    suffixes = [
        F.expr(f"gram & {(1 << 8 * length) - 1}L | {1 << 8 * length}L")
        for length in range(1, order + 2)
    ]
    with scratch(spark) as materialize:
        ngrams = materialize(
            sum_counts(
                max_order_counts.withColumn("gram", F.explode(F.array(*suffixes)))
            )
        )
        sizes = sorted(
            (size, language)
            for language, size in ngrams.groupBy("lang").count().collect()
        )
        cumulative_sizes = np.cumsum([size for size, _ in sizes])
        spilled_sizes = {
            language: size
            for (size, language), total in zip(sizes, cumulative_sizes)
            if total > model_grams
        }
        is_spilled = F.col("lang").isin(list(spilled_sizes))
        table = ngrams.filter(~is_spilled).toArrow()
        blocks = (
            _blocks(
                _compute_code_length_terms(ngrams.filter(is_spilled), materialize),
                spilled_sizes,
                max(1, model_grams),
            )
            if spilled_sizes
            else ()
        )

    def build_tree(language: str) -> ContextTree:
        language_rows = table.filter(pc.equal(table["lang"], language))
        return ContextTree.of(
            order, language_rows["gram"].to_numpy(), language_rows["count"].to_numpy()
        )

    trees = {
        language: build_tree(language)
        for language in sorted(table["lang"].unique().to_pylist())
    }
    return LanguageModel(order, trees, blocks)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang_pred, score (0 to 1) and bits (the full text's code length in that language) per input row.

    Predictions depend only on the text, so null and duplicate doc_ids get no special handling. If the text is null
    or has no letters, or the model has no languages, the result is "und" with score 0 and null bits. Ties are
    broken by language name in ascending order.
    """
    if model.blocks:
        return _identify_by_blocks(documents, model)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    prediction = map_text_batches(
        documents,
        lambda texts: broadcast_model.value.identify(texts),
        _PREDICTION_SCHEMA,
        _BATCH_CHARACTERS,
    )
    return documents.select("doc_id", prediction.alias("found")).select(
        "doc_id", "found.*"
    )


def _predict_languages(
    languages: Sequence[str], bits: np.ndarray, is_unknown: np.ndarray
) -> pa.Array:
    min_bits = bits.min(axis=1)
    return struct_array(
        lang_pred=pa.array([UNDETERMINED, *languages]).take(
            np.where(is_unknown, 0, 1 + bits.argmin(axis=1))
        ),
        score=np.where(
            is_unknown, 0, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        ),
        bits=pa.array(min_bits, mask=is_unknown),
    )


def _compute_code_length_terms(
    ngrams: DataFrame, materialize: Materializer
) -> DataFrame:
    """Compute the per-n-gram hit and per-context escape terms for `ContextTreeShard` from full-tree counts."""
    context_window = Window.partitionBy("lang", F.shiftright("gram", 8))
    ngrams = ngrams.withColumn("seen", F.count("*").over(context_window))
    ngrams = materialize(
        ngrams.withColumn("mass", F.sum("count").over(context_window) + F.col("seen"))
    )
    lower_order = ngrams.selectExpr(
        "lang", "gram AS shorter", "count AS shorter_count", "mass AS shorter_mass"
    )
    length_marker = "shiftleft(1L, length(bin(gram)) - 9)"
    ngrams = ngrams.withColumn(
        "shorter", F.expr(f"gram % {length_marker} + {length_marker}")
    )
    ngrams = ngrams.join(lower_order.hint("merge"), ["lang", "shorter"], "left")
    # An escape backs off to the lower-order context with PPM exclusion. The empty context backs off to all unseen bytes.
    backoff_factor = F.coalesce(
        1 - F.sum("shorter_count").over(context_window) / F.col("shorter_mass"),
        256 - F.col("seen"),
    )
    ngrams = ngrams.withColumn(
        "escape", F.log2(F.col("mass") / F.col("seen") * backoff_factor)
    )
    hit = F.expr(
        "log2(mass / count) - coalesce(log2(shorter_mass / shorter_count), 0)"
    ) - F.col("escape")
    return ngrams.select("lang", "gram", hit.alias("hit"), "escape")


def _blocks(
    terms: DataFrame, sizes: Mapping[str, int], ngrams_per_block: int
) -> list[DataFrame]:
    """Write the languages to blocks in consecutive ranges, hash-distributing each one's contexts within its range."""

    def lookup_by_language(values: Sequence[int]) -> Column:
        return F.map_from_arrays(F.lit(list(sizes)), F.lit(values).cast("array<long>"))[
            F.col("lang")
        ]

    lengths = list(sizes.values())
    start = lookup_by_language(lengths_to_offsets(lengths)[:-1].tolist())
    position = start + F.pmod(
        F.xxhash64(F.shiftright("gram", 8)), lookup_by_language(lengths)
    )
    terms = terms.withColumn("block", F.floor(position / ngrams_per_block)).repartition(
        "block"
    )
    materialized = materialize_as_parquet(
        terms, resolve_output_root(terms.sparkSession), "block"
    )
    return [
        materialized.filter(F.col("block") == block)
        for (block,) in sorted(materialized.select("block").distinct().collect())
    ]


def _iter_model_shards(model: LanguageModel) -> Iterator[LanguageModel]:
    """Yield model shards that each fit in memory, loading one at a time."""
    if model.trees:
        yield LanguageModel(model.order, model.trees)
    for block in model.blocks:
        table, tree_shards = block.toArrow(), {}
        for language in table["lang"].unique().to_pylist():
            language_rows = table.filter(pc.equal(table["lang"], language))
            tree_shards[language] = ContextTreeShard.of(
                model.order,
                *(language_rows[name].to_numpy() for name in ("gram", "hit", "escape")),
            )
        yield LanguageModel(model.order, tree_shards)


def _score_model_shard(
    texts: DataFrame, shard: LanguageModel, materialize: Materializer
) -> DataFrame:
    """Compute each row's `bits` for every tree in the shard, flagging texts without letters as `unknown`."""
    broadcast_shard = texts.sparkSession.sparkContext.broadcast(shard)

    def score_batch(batch: list[str]) -> pa.Array:
        bits = broadcast_shard.value.code_lengths(batch)
        is_unknown = np.array([not _LETTER.search(text) for text in batch])
        return struct_array(
            unknown=is_unknown,
            bits=list_array(bits.ravel(), np.arange(len(batch) + 1) * bits.shape[1]),
        )

    scores = map_text_batches(
        texts, score_batch, "unknown boolean, bits array<double>", _BATCH_CHARACTERS
    )
    try:
        return materialize(
            texts.select("row", "doc_id", scores.alias("coded")).select(
                "row", "doc_id", "coded.*"
            )
        )
    finally:
        broadcast_shard.destroy()


def _identify_by_blocks(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Identify languages by summing code lengths over one scan per model shard. The texts are never shuffled."""
    with scratch(prepare_session(documents.sparkSession)) as materialize:
        # Materialize so that each row has a stable ID across scans, regardless of its doc_id.
        texts = materialize(
            documents.select(
                F.monotonically_increasing_id().alias("row"), "doc_id", "text"
            )
        )
        shard_languages, shard_scores = [], []
        for shard_index, shard in enumerate(_iter_model_shards(model)):
            shard_languages += shard.trees
            shard_scores.append(
                _score_model_shard(texts, shard, materialize).withColumn(
                    "piece", F.lit(shard_index)
                )
            )
        languages = sorted(set(shard_languages))
        language_indices = [languages.index(language) for language in shard_languages]

        def predict_batch(partial_bits: pa.Array, is_unknown: pa.Array) -> pa.Array:
            bits = np.zeros((len(languages), len(partial_bits)))
            np.add.at(
                bits,
                language_indices,
                partial_bits.flatten().to_numpy().reshape(-1, len(language_indices)).T,
            )
            return _predict_languages(
                languages, bits.T, is_unknown.to_numpy(zero_copy_only=False)
            )

        ordered_bits = F.flatten(
            F.sort_array(F.collect_list(F.struct("piece", "bits")))["bits"]
        )
        scores_by_row = reduce(
            lambda left, right: left.union(right), shard_scores
        ).groupBy("row", "doc_id")
        combined_scores = scores_by_row.agg(
            ordered_bits.alias("parts"), F.max("unknown").alias("unknown")
        )
        prediction = F.arrow_udf(predict_batch, _PREDICTION_SCHEMA)("parts", "unknown")
        return store(
            combined_scores.select("doc_id", prediction.alias("found")).select(
                "doc_id", "found.*"
            )
        )
