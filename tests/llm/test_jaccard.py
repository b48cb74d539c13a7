"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

import re
import string
from fractions import Fraction
from itertools import combinations
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from matchmart.llm import jaccard, queries
from matchmart.llm.components import connected_components
from matchmart.llm.jaccard import (
    SimilarityRule,
    drop_near_duplicates,
    similar_pairs,
    similarity_components,
)
from matchmart.llm.runtime import store
from matchmart.llm.tiles import Tile
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words


def shingles(text: str | None, size: int) -> frozenset[tuple[str, ...]]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return frozenset(
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    )


def links(sets: dict[int, frozenset], threshold: Fraction) -> list[tuple[int, int]]:
    pairs = combinations(sorted(doc_id for doc_id in sets if sets[doc_id]), 2)
    return [
        (a, b)
        for a, b in pairs
        if (n := len(sets[a] & sets[b]))
        >= threshold * (len(sets[a]) + len(sets[b]) - n)
    ]


def find_connected_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for a, b in edges:
        min_label, max_label = sorted((labels[a], labels[b]))
        labels = {
            node: min_label if label == max_label else label
            for node, label in labels.items()
        }
    return labels


def make_tile(sets: list[np.ndarray]) -> Tile:
    doc_ids = np.arange(len(sets))
    flags = dict.fromkeys(("probe", "target"), doc_ids >= 0)
    table = pa.table(
        {
            "main_label": 0 * doc_ids,
            "doc_id": doc_ids,
            "label": doc_ids,
            "shingles": sets,
        }
        | flags
    )
    return Tile(table, Fraction(4, 5))


@pytest.fixture(scope="module")
def corpus() -> dict[int, str | None]:
    """Build a corpus with a large near-threshold cluster, a chain, shared boilerplate, boundary pairs and edge cases."""
    rng = Random(4)
    base = words(1, 70)
    chain = words(2, 200)
    cropped = [base[rng.randrange(9) :] for _ in range(90)]
    cluster = [
        [f"{word}!" if rng.random() < 0.02 else word for word in tokens]
        for tokens in cropped
    ]
    sliding_windows = [chain[start : start + 60] for start in range(0, 140, 5)]
    templated = [words(3, 60) + words(seed, seed - 98) for seed in range(100, 130)]
    lengths = {5: (8, 9), 6: (84, 104), 7: (83, 104), 9: (4004, 5004)}
    at_threshold = [words(seed, length) for seed in lengths for length in lengths[seed]]
    texts = [
        " ".join(tokens)
        for tokens in (*cluster, *sliding_windows, *templated, *at_threshold)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b\tC",
        "a B\x0cc",
        "É",
        "é",
        "ha " * 9,
        "ha " * 5,
    ]
    texts += [generate_text(8, 25_000), generate_text(8, 24_000)]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_bitmap_bounds_never_underestimate_overlap_and_prune_dissimilar_pairs():
    rng = np.random.default_rng(1)
    hash_pool = rng.integers(-(2**63), 2**63, 400)
    sets = [
        np.sort(rng.choice(hash_pool, size, replace=False))
        for size in rng.integers(150, 250, 50)
    ]
    tile = make_tile(sets)
    exact_overlaps = np.array([len(np.intersect1d(sets[0], other)) for other in sets])
    bounds = tile.overlap_bounds(0, np.arange(50))
    assert [tile.overlap(0, other) for other in range(50)] == exact_overlaps.tolist()
    assert (bounds >= exact_overlaps).all()
    assert (bounds / (tile.sizes + len(sets[0]) - bounds) < 0.8)[1:].all()


def test_near_duplicates_need_one_exact_comparison_each():
    tile = make_tile([np.append(np.arange(100), 100 + i) for i in range(200)])
    compared_pairs = []
    original_overlap = tile.overlap
    tile.overlap = lambda *pair: compared_pairs.append(pair) or original_overlap(*pair)
    assert set(tile.connect()) == {0}
    assert len(compared_pairs) == 199


def test_connected_components_of_path_and_star_graphs(spark):
    path = Random(1).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((150, node) for node in range(100, 200)), (7, 7)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), store
    )
    assert_same_rows(
        components_df, [pair for pair in expected.items() if pair[0] != pair[1]]
    )


def test_components_match_brute_force_with_small_tiles_and_no_broadcasts(
    strained, corpus
):
    sets = {doc_id: shingles(text, 5) for doc_id, text in corpus.items()}
    labels = find_connected_components(sets, links(sets, Fraction(4, 5)))
    components_df = similarity_components(
        documents(strained, corpus.items()), SimilarityRule(block_sets=6)
    )
    expected = [(doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in sets]
    assert_same_rows(
        components_df.select("doc_id", "n_shingles", "component_id"), expected
    )


def test_large_cluster_avoids_pairwise_block_comparison_when_hub_is_dissimilar(
    spark, monkeypatch
):
    original_crossed = jaccard._SimilarityJoin._crossed
    row_counts = []

    def spy_crossed(join, labelled_df):
        row_counts.append(original_crossed(join, labelled_df).count())
        return original_crossed(join, labelled_df)

    monkeypatch.setattr(jaccard._SimilarityJoin, "_crossed", spy_crossed)
    shared_prefix = " ".join(words(1, 104))
    hub_text = " ".join(words(1, 104) + words(2, 24))
    cluster = [
        (doc_id, f"{shared_prefix} copy{doc_id} ends here") for doc_id in range(1, 600)
    ]
    components_df = similarity_components(
        documents(spark, [(0, hub_text), *cluster]), SimilarityRule(block_sets=40)
    )
    assert dict(to_tuples(components_df.groupBy("component_id").count())) == {
        0: 1,
        1: 599,
    }
    assert 0 < sum(row_counts) < 2 * len(cluster)


def test_prefilter_excludes_classes_with_only_exact_duplicates(spark):
    exact_duplicates = [
        (doc_id, generate_text(doc_id % 5, 300)) for doc_id in range(50)
    ]
    near_duplicates = [
        (100, generate_text(9, 300)),
        (101, generate_text(9, 300)),
        (102, f"{generate_text(9, 300)} more"),
    ]
    join = jaccard._SimilarityJoin(
        documents(spark, exact_duplicates + near_duplicates), SimilarityRule(), store
    )
    assert_same_rows(join.sets.select("doc_id"), [(100,), (102,)])


def test_pairs_match_brute_force_with_custom_parameters(spark, corpus):
    sets = {doc_id: shingles(text, 3) for doc_id, text in corpus.items()}
    class_ids = {
        doc_id: (
            min(other for other in sets if sets[other] == shingle_set)
            if shingle_set
            else doc_id
        )
        for doc_id, shingle_set in sets.items()
    }
    edges = links(
        {doc_id: sets[doc_id] for doc_id in class_ids.values()}, Fraction(3, 5)
    )
    pairs_df, members_df = similar_pairs(
        documents(spark, corpus.items()), SimilarityRule(0.6, 3, block_sets=20)
    )
    assert_same_rows(members_df, class_ids.items())
    assert_same_rows(
        pairs_df,
        [
            (a, b, n := len(sets[a] & sets[b]), n / len(sets[a] | sets[b]))
            for a, b in edges
        ],
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(1)
    expected = [
        (1, text),
        (3, generate_text(2)),
        (4, None),
        (5, ""),
        (None, text),
        (None, text),
    ]
    docs_df = documents(
        spark,
        [
            *expected,
            (1, text),
            (2, f"{text} more"),
            (3, "a shorter text"),
            (6, generate_text(2)),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_components(spark):
    assert to_tuples(similarity_components(documents(spark, []))) == []


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.near_duplicate_components_sql()).fetchall()
    assert_same_rows(queries.near_duplicate_components(spark, sample_dir), expected)
