"""Detect benchmark passages in training documents using spaced seeds, which tolerate word substitutions.

A seed is a hash of the words at the 1 positions of a mask; the 0 positions are wildcards. Document seeds are joined
to benchmark seeds, and each hit is verified by comparing the surrounding words. The corpus is scanned once and
never shuffled: a size-bounded Bloom filter reduces it to short excerpts around candidate hits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.llm.runtime import (
    lookup_join,
    measured,
    prepare_session,
    scratch,
    store,
    exclude_ids,
)
from matchmart.llm.text import (
    ALPHANUMERIC,
    HashedWords,
    decode_texts,
    list_array,
    hash_multipliers,
    batch_slices,
    struct_array,
    text_bytes,
)

# Cap the Bloom filter at 2**22 64-bit blocks (32 MiB). Saturation adds false positives but never false negatives.
FILTER_INDEX_BITS = 22
_FILTER_SHIFTS = (0, 6, 12, 18, 24, 30)

# Maximum number of buckets for verifying an excerpt's candidate items. The excerpt is replicated once per bucket.
_BUCKETS_PER_EXCERPT = 32

_EXCERPT_SCHEMA = "words binary, starts binary, ends binary, hits array<struct<seed: long, place: int>>"


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria: `window` consecutive words of an item match a document with at most `substitutions` mismatches.

    Words are case-insensitive alphanumeric tokens. Items shorter than the window must match over their full length,
    with fewer substitutions. Items under `shortest` words are ignored because they could match by chance. The default
    masks were found by search so that every overlap contains a seed; use `is_lossless` to check custom masks.
    """

    masks: tuple[str, ...] = ("1111011", "1110111", "10011111", "1110100011")
    window: int = 16
    substitutions: int = 3
    shortest: int = 8

    def tolerated(self, length: int) -> int:
        """Return the number of substitutions allowed in a window of `length` words."""
        return (
            self.substitutions
            * (length - self.shortest + 1)
            // (self.window - self.shortest + 1)
        )

    def is_lossless(self) -> bool:
        """Return whether at least one mask matches for every allowed placement of substitutions in a window."""
        return all(
            any(
                all(
                    mask[pos - offset] == "0"
                    for pos in substituted
                    if 0 <= pos - offset < len(mask)
                )
                for mask in self.masks
                for offset in range(length - len(mask) + 1)
            )
            for length in range(self.shortest, self.window + 1)
            for substituted in combinations(range(length), self.tolerated(length))
        )

    def seeds(self, words: HashedWords) -> Iterator[tuple[np.ndarray, int]]:
        """Yield (seeds by starting word, mask length) for each mask. Some seeds cross text boundaries."""
        max_weight = max(mask.count("1") for mask in self.masks)
        multipliers = hash_multipliers(max_weight + len(self.masks))
        weighted_hashes = [words.hashes * factor for factor in multipliers[:max_weight]]
        for mask, salt in zip(self.masks, multipliers[max_weight:]):
            seeds = np.full(max(len(words) - len(mask) + 1, 0), salt)
            for terms, pos in zip(
                weighted_hashes, (pos for pos, bit in enumerate(mask) if bit == "1")
            ):
                seeds += terms[pos : pos + len(seeds)]
            yield seeds, len(mask)

    def verify(
        self, excerpt: np.ndarray, item: np.ndarray, offset: int
    ) -> Iterator[tuple[int, int, int]]:
        """Align `item` at word `offset` of `excerpt` and yield (first word, last word, match count) per overlap."""
        window = min(self.window, len(item))
        if window < self.shortest:
            return
        positions = np.arange(
            max(offset, 1 - window), min(offset + len(item), len(excerpt) + window - 1)
        )
        is_match = (
            (excerpt.take(positions, mode="clip") == item[positions - offset])
            & (positions >= 0)
            & (positions < len(excerpt))
        )
        prefix_sums = np.concatenate(([0], np.cumsum(is_match)))
        window_starts = np.flatnonzero(
            prefix_sums[window:] - prefix_sums[:-window]
            >= window - self.tolerated(window)
        )
        for run in (
            np.split(window_starts, np.flatnonzero(np.diff(window_starts) > window) + 1)
            if len(window_starts)
            else ()
        ):
            span = slice(run[0], run[-1] + window)
            matches = positions[span][is_match[span]]
            yield matches[0], matches[-1], len(matches)


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find all passages shared by `documents` (doc_id, text) and `benchmark` (item_id, text).

    Returns doc_id, item_id, start and end in the document (code points, end exclusive), n_words and n_substituted.
    Null and empty texts never match, duplicate rows count once, null IDs are preserved, and other columns are
    ignored. Either input may be empty.
    """
    spark = prepare_session(documents.sparkSession)
    with scratch(spark) as materialize:
        items = materialize(
            _extract_excerpts(benchmark, "item_id", rule, None).withColumn(
                "item", F.monotonically_increasing_id()
            )
        )
        item_seeds = items.select("item", F.inline("hits")).withColumnRenamed(
            "place", "item_place"
        )
        excerpts = _extract_excerpts(
            documents, "doc_id", rule, _SeedBloomFilter.of(item_seeds)
        )
        excerpts = materialize(
            excerpts.withColumn("excerpt", F.monotonically_increasing_id())
        )

        hits = lookup_join(
            excerpts.select("excerpt", F.inline("hits")),
            item_seeds,
            ["seed"],
            ["excerpt"],
        )
        offsets = materialize(
            hits.groupBy("excerpt", "item").agg(
                F.expr("collect_set(place - item_place) AS shifts")
            )
        )
        candidates = lookup_join(
            offsets, items.select("item", "item_id", "words"), ["item"], ["excerpt"]
        )
        buckets = candidates.groupBy(
            "excerpt", F.pmod(F.hash("item"), F.lit(_BUCKETS_PER_EXCERPT)).alias("lot")
        )
        buckets = buckets.agg(
            F.collect_list(F.struct("item_id", "words", "shifts")).alias("items")
        )
        return store(
            _verify_candidates(
                buckets.join(excerpts.drop("hits"), "excerpt"), rule
            ).distinct()
        )


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return doc_id, contaminated, n_items, longest_overlap (in words) and overlaps (in text order) per input row.

    Rows with the same doc_id, including null, get the same result. See `find_overlaps` for other edge cases.
    """
    overlaps_by_doc = find_overlaps(documents, benchmark, rule).groupBy(
        F.col("doc_id").alias("found_id")
    )
    overlap = F.struct("start", "end", "item_id", "n_words", "n_substituted")
    summaries = overlaps_by_doc.agg(
        F.size(F.collect_set(F.struct("item_id"))).cast("long").alias("n_items"),
        F.max("n_words").alias("longest_overlap"),
        F.array_sort(F.collect_list(overlap)).alias("overlaps"),
    )
    joined = documents.select("doc_id").join(
        measured(store(summaries)), F.expr("doc_id <=> found_id"), "left"
    )
    return joined.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("longest_overlap", F.lit(0)).alias("longest_overlap"),
        F.coalesce("overlaps", F.array()).alias("overlaps"),
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop every row whose doc_id has an overlap with the benchmark, preserving all columns."""
    return exclude_ids(documents, find_overlaps(documents, benchmark, rule))


@dataclass(frozen=True)
class _SeedBloomFilter:
    """A blocked Bloom filter: a seed's high bits select the block, and its low bits select the bits to set."""

    blocks: np.ndarray

    @classmethod
    def of(cls, seeds: DataFrame) -> _SeedBloomFilter:
        index_bits = min(max(seeds.count().bit_length(), 1), FILTER_INDEX_BITS)
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in _FILTER_SHIFTS
        )
        block_masks = (
            seeds.groupBy(F.shiftrightunsigned("seed", 64 - index_bits))
            .agg(F.bit_or(F.expr(bitmask_sql)))
            .toArrow()
        )
        blocks = np.zeros(1 << index_bits, np.int64)
        blocks[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
        return cls(blocks.view(np.uint64))

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that may be in the filter."""
        blocks = self.blocks.take(
            (seeds >> (65 - len(self.blocks).bit_length())).view(np.int64)
        )
        indices = np.arange(len(seeds))
        for shift in _FILTER_SHIFTS:
            matched = np.flatnonzero((blocks >> ((seeds >> shift) & 63)) & 1 != 0)
            indices = indices[matched]
            seeds = seeds[matched]
            blocks = blocks[matched]
        return indices


def _extract_excerpts(
    texts: DataFrame,
    id_column: str,
    rule: OverlapRule,
    bloom_filter: _SeedBloomFilter | None,
) -> DataFrame:
    """Extract the words within one window of each cluster of seed hits. Without a filter, extract whole texts."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strings = decode_texts(batch["text"])
            for batch_slice in batch_slices(strings):
                words = HashedWords(strings[batch_slice], ALPHANUMERIC)
                positions, seeds = _find_seed_hits(words, rule, broadcast_filter.value)
                if len(positions):
                    text_indices, columns = _merge_hits_into_excerpts(
                        words, positions, seeds, rule.window
                    )
                    yield pa.record_batch(
                        {
                            id_column: batch[id_column][batch_slice].take(text_indices),
                            **columns,
                        }
                    )

    schema = f"{id_column} {texts.schema[id_column].dataType.simpleString()}, {_EXCERPT_SCHEMA}"
    return texts.select(id_column, text_bytes()).mapInArrow(extract_partition, schema)


def _find_seed_hits(
    words: HashedWords, rule: OverlapRule, bloom_filter: _SeedBloomFilter | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word positions and values of the seeds that pass the optional filter, in text order."""
    positions, values = [], []
    for seeds, length in rule.seeds(words):
        candidates = (
            np.arange(len(seeds))
            if bloom_filter is None
            else bloom_filter.passing(seeds)
        )
        positions.append(candidates[words.remaining[candidates] >= length])
        values.append(seeds[positions[-1]])
    order = np.argsort(np.concatenate(positions), kind="stable")
    return np.concatenate(positions)[order], np.concatenate(values)[order].view(
        np.int64
    )


def _merge_hits_into_excerpts(
    words: HashedWords, positions: np.ndarray, seeds: np.ndarray, context_size: int
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Merge nearby hits into excerpts and return their source text indices and excerpt columns."""
    is_boundary = (np.diff(positions) > 2 * context_size) | (
        np.diff(words.owners[positions]) != 0
    )
    hit_offsets = np.concatenate(
        ([0], np.flatnonzero(is_boundary) + 1, [len(positions)])
    )
    text_indices = words.owners[positions[hit_offsets[:-1]]]
    starts = np.maximum(
        positions[hit_offsets[:-1]] - context_size, words.bounds[text_indices]
    )
    ends = np.minimum(
        positions[hit_offsets[1:] - 1] + context_size, words.bounds[text_indices + 1]
    )

    def serialize_slices(values: np.ndarray) -> pa.Array:
        return pa.array(
            [values[start:end].tobytes() for start, end in zip(starts, ends)],
            pa.binary(),
        )

    text_offsets = words.text_bounds[words.owners]
    relative_positions = (positions - np.repeat(starts, np.diff(hit_offsets))).astype(
        np.int32
    )
    return text_indices, {
        "words": serialize_slices(words.hashes),
        "starts": serialize_slices((words.starts - text_offsets).astype(np.int32)),
        "ends": serialize_slices((words.ends - text_offsets).astype(np.int32)),
        "hits": list_array(
            struct_array(seed=seeds, place=relative_positions), hit_offsets
        ),
    }


def _verify_candidates(buckets: DataFrame, rule: OverlapRule) -> DataFrame:
    overlap_columns = ("start", "end", "n_words", "n_substituted")

    def iter_overlaps(batch: pa.RecordBatch) -> Iterator[tuple[int, ...]]:
        """Yield each overlap's bucket row index, index into the batch's flattened items, and column values."""
        items = (
            (row_index, bucket, item)
            for row_index, bucket in enumerate(batch.to_pylist())
            for item in bucket["items"]
        )
        for item_index, (row_index, bucket, item) in enumerate(items):
            words, item_words = (
                np.frombuffer(record["words"], np.uint64) for record in (bucket, item)
            )
            starts, ends = (
                np.frombuffer(bucket[name], np.int32) for name in ("starts", "ends")
            )
            for offset in item["shifts"]:
                for first, last, n_matches in rule.verify(words, item_words, offset):
                    yield row_index, item_index, starts[first], ends[
                        last
                    ], last - first + 1, last - first + 1 - n_matches

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, item_indices, *values = (
                np.array(list(iter_overlaps(batch)), np.int32)
                .reshape(-1, len(overlap_columns) + 2)
                .T
            )
            item_ids = batch["items"].flatten().field("item_id").take(item_indices)
            yield pa.record_batch(
                [batch["doc_id"].take(row_indices), item_ids, *values],
                ["doc_id", "item_id", *overlap_columns],
            )

    ids_schema = buckets.selectExpr(
        "doc_id", "items[0].item_id AS item_id"
    ).schema.toDDL()
    return buckets.mapInArrow(
        verify_partition,
        ", ".join([ids_schema, *(f"{name} int" for name in overlap_columns)]),
    )
