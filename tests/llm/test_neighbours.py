"""Tests for nearest neighbour search, checked against brute-force k-NN."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from matchmart.llm import neighbours, queries
from matchmart.llm.multi_index import MultiIndex, nearest_cells
from matchmart.llm.neighbours import build_index, measure_recall, nearest_neighbours
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpus import with_conflicting_columns


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(
            list(rows), "vec_id long, embedding array<double>"
        ).coalesce(2)
    )


def brute_force_knn(
    vectors: dict[int, np.ndarray], query_ids: list[int]
) -> list[tuple]:
    def cosine(a, b):
        return float(
            vectors[a]
            @ vectors[b]
            / np.linalg.norm(vectors[a])
            / np.linalg.norm(vectors[b])
        )

    return [
        (query_id, rank, vec_id, -score)
        for query_id in query_ids
        for rank, (score, vec_id) in enumerate(
            sorted((-cosine(query_id, i), i) for i in vectors if i != query_id)[:5], 1
        )
    ]


def compute_recall(neighbours_df, points: np.ndarray, query_ids: range) -> float:
    exact_pairs = {
        (row[0], row[2])
        for row in brute_force_knn(dict(enumerate(points)), list(query_ids))
    }
    return len(
        exact_pairs & set(to_tuples(neighbours_df.select("query_id", "vec_id")))
    ) / len(exact_pairs)


@pytest.mark.parametrize("count", [1, 17, 63, 1000])
def test_nearest_cells_have_smallest_summed_distance(count):
    row_dists = np.random.default_rng(1).random(9)
    column_dists = np.random.default_rng(2).random(7)
    visited = {
        row * 7 + column
        for row, columns in nearest_cells(row_dists, column_dists, count)
        for column in columns
    }
    assert visited == set(
        np.argsort(np.add.outer(row_dists, column_dists), axis=None)[:count]
    )


def test_clustered_vectors_need_few_probes():
    rng = np.random.default_rng(3)
    points = (
        rng.normal(size=(40, 16))[rng.integers(40, size=4000)]
        + rng.normal(size=(4000, 16)) / 4
    )
    index = MultiIndex.fit(
        points / np.linalg.norm(points, axis=1, keepdims=True), 32, 5, 0.98
    )
    assert index.probes < 32 * 32 / 20


@pytest.mark.parametrize("spread", [0, 1e-4])
def test_duplicates_at_lowest_ids_do_not_degrade_recall_for_other_queries(
    spark, spread
):
    points = np.random.default_rng(5).normal(size=(6000, 16))
    points[:900] = points[0] + spread * points[:900]
    vectors_df = table(spark, enumerate(points.tolist()))
    index = build_index(vectors_df, centroids=8)
    queries_df = vectors_df.filter("vec_id >= 900 AND vec_id % 100 = 0")
    assert (
        compute_recall(
            nearest_neighbours(index, queries_df), points, range(900, 6000, 100)
        )
        >= 0.9
    )
    assert measure_recall(index, queries_df) >= 0.9


def test_search_increases_probes_when_recall_is_too_low(spark):
    points = np.random.default_rng(6).normal(size=(600, 16))
    vectors_df = table(spark, enumerate(points.tolist()))
    index = build_index(vectors_df, centroids=4)
    single_probe_index = replace(index, grid=replace(index.grid, probes=1))
    assert (
        compute_recall(
            nearest_neighbours(single_probe_index, vectors_df), points, range(600)
        )
        >= 0.9
    )


def test_job_meets_recall_target_with_exact_scores(spark, large_dir):
    rows = pq.read_table(f"{large_dir}/embeddings.parquet").to_pylist()
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in rows}
    expected = {
        (row[0], row[2]): row[3]
        for row in brute_force_knn(
            vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
        )
    }
    actual = {
        (row[0], row[2]): row[3]
        for row in to_tuples(queries.embedding_neighbours(spark, large_dir))
    }
    hits = actual.keys() & expected.keys()
    assert len(actual) == len(expected)
    assert len(hits) >= 0.9 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-14) for pair in hits
    )


def test_exhaustive_search_is_exact_with_small_blocks_and_duplicates(strained):
    points = np.random.default_rng(4).normal(size=(90, 5))
    points[::3] = points[0]
    vectors_df = table(strained, enumerate(points.tolist()))
    index = build_index(vectors_df, centroids=3)
    neighbours_df = nearest_neighbours(
        replace(index, grid=index.grid.exhaustive()),
        vectors_df.filter("vec_id < 30"),
        block_size=12,
    )
    assert_same_rows(
        neighbours_df, brute_force_knn(dict(enumerate(points)), list(range(30))), 1e-14
    )
    assert (
        0.3
        < measure_recall(replace(index, grid=replace(index.grid, probes=1)), vectors_df)
        < 1
    )


def test_entry_is_replicated_only_to_query_blocks_that_probe_its_row(spark):
    entries_df = spark.range(45).selectExpr("id AS vec_id", "id % 3 AS row")
    probes_df = spark.range(35).selectExpr(
        "id AS query_id", "if(id < 30, 0L, 1L) AS row"
    )
    tiled_entries_df, tiled_probes_df = neighbours._assign_tiles(
        entries_df, probes_df, n_rows=3, block_size=10
    )
    assert_same_rows(tiled_entries_df.groupBy("row").count(), [(0, 15 * 3), (1, 15)])
    pairs_df = tiled_entries_df.join(tiled_probes_df, ["row", "shard", "block"]).select(
        "vec_id", "query_id"
    )
    assert_same_rows(
        pairs_df,
        to_tuples(entries_df.join(probes_df, "row").select("vec_id", "query_id")),
    )


def test_skips_invalid_vectors_and_searches_exhaustively_when_too_few_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1e300, 1e300]),
        (2, [-1e-300]),
        (3, [0.0, 0.0, 2.0]),
        (3, [0.0, 0.0, 2.0]),
    ]
    vectors_df = table(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    index = build_index(vectors_df)
    single_probe_index = replace(index, grid=replace(index.grid, probes=1))
    neighbours_df = nearest_neighbours(
        single_probe_index, vectors_df.filter("vec_id NOT IN (1, 2, 3)")
    )
    assert_same_rows(
        neighbours_df, [(0, 1, 1, math.sqrt(0.5)), (0, 2, 3, 0.0), (0, 3, 2, -1.0)]
    )


def test_empty_index_returns_no_neighbours(spark):
    assert (
        to_tuples(
            nearest_neighbours(
                build_index(table(spark, [])), table(spark, [(1, [1.0, 2.0, 3.0])])
            )
        )
        == []
    )
