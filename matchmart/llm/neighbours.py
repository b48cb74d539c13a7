"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index.

Entries are partitioned by grid row. Each query is routed only to the rows it probes, where it is scored exactly
against the entries in the probed cells. Large rows and query sets are split into blocks, which bounds the work per
task even when cell sizes are skewed.

Input tables need vec_id and embedding columns; others are ignored. A row is dropped if its id is null, or if its
vector is null, zero, or contains a null or non-finite component. Duplicate ids keep the lexicographically greatest
vector. Shorter vectors are zero-padded to the longest length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.llm.multi_index import CALIBRATION_QUERIES, MultiIndex, nearest_cells
from matchmart.llm.runtime import (
    Materializer,
    hash_sample,
    prepare_session,
    scratch,
    store,
)
from matchmart.llm.text import lengths_to_offsets, list_array
from matchmart.operators.skew import get_shuffle_partitions

# Maximum scores a task holds in memory, and the allowed rounding error between batched and per-pair cosine scores.
_SCORES_PER_BATCH = 2_000_000
_ROUNDING_TOLERANCE = 1e-9
_QUERIES_PER_BATCH = 128


@dataclass(frozen=True)
class VectorIndex:
    """A multi-index `grid`, its materialised `entries` (vec_id, embedding, row, column), and the target `recall`."""

    grid: MultiIndex
    entries: DataFrame
    recall: float


def build_index(
    vectors: DataFrame,
    centroids: int = 64,
    neighbours: int = 5,
    recall: float = 0.98,
    sample_size: int = 16_000,
) -> VectorIndex:
    """Index all valid vectors in a grid of `centroids` by `centroids` cells.

    The grid is fitted on at most `sample_size` vectors, and the probe count is tuned on that sample to reach the
    target `recall` for each vector's nearest `neighbours`. This is only an initial value: `nearest_neighbours`
    recalibrates it on the actual queries. An empty table produces an index that returns no results.
    """
    with scratch(prepare_session(vectors.sparkSession)) as materialize:
        valid_vectors = materialize(_clean_vectors(vectors))
        width = 2 * math.ceil(
            (valid_vectors.selectExpr("max(size(embedding))").first()[0] or 1) / 2
        )
        sample_ids = F.broadcast(
            hash_sample(valid_vectors.select("vec_id"), sample_size)
        )
        sample = valid_vectors.join(sample_ids, "vec_id").toArrow().sort_by("vec_id")
        grid = MultiIndex.fit(
            _normalise_rows(_to_scaled_matrix(sample["embedding"], width)),
            centroids,
            neighbours,
            recall,
        )

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, columns = grid.cells(
                    _normalise_rows(_to_scaled_matrix(batch["embedding"], width))
                )
                yield batch.append_column("row", pa.array(rows)).append_column(
                    "column", pa.array(columns)
                )

        entries = store(
            valid_vectors.mapInArrow(
                assign_cells, f"{valid_vectors.schema.toDDL()}, row long, column long"
            )
        )
        return VectorIndex(grid, entries, recall)


def nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int = 5, block_size: int = 20_000
) -> DataFrame:
    """Return each query's approximate top `k` neighbours, excluding its own id, as query_id, rank, vec_id, score.

    The score is the double-precision cosine similarity of the original vectors; ties go to the smaller vec_id.
    A query with too few candidates falls back to exhaustive search, so it returns fewer than `k` rows only if the
    index is too small. Each task compares about `block_size` entries with about `block_size` queries.

    A hash sample of the queries is first searched by brute force. If the index would miss its target `recall` on
    that sample, the probe count is raised for all queries until the target is met.
    """
    with scratch(prepare_session(queries.sparkSession)) as materialize:
        valid_queries = materialize(
            _clean_vectors(queries).withColumnRenamed("vec_id", "query_id")
        )
        return _search_with_fallback(
            _calibrate_probes(index, valid_queries, k, block_size, materialize),
            valid_queries,
            k,
            block_size,
            materialize,
        )


def measure_recall(
    index: VectorIndex, queries: DataFrame, k: int = 5, block_size: int = 20_000
) -> float:
    """Return recall@k against brute force, without probe calibration, or 1 if there are no true neighbours."""
    with scratch(prepare_session(queries.sparkSession)) as materialize:
        valid_queries = materialize(
            _clean_vectors(queries).withColumnRenamed("vec_id", "query_id")
        )
        approximate = _search_with_fallback(
            index, valid_queries, k, block_size, materialize
        )
        exact = materialize(
            _search(
                replace(index, grid=index.grid.exhaustive()),
                valid_queries,
                k,
                block_size,
                materialize,
            )
        )
        return 1 - exact.join(
            approximate, ["query_id", "vec_id"], "anti"
        ).count() / max(1, exact.count())


def _calibrate_probes(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    block_size: int,
    materialize: Materializer,
) -> VectorIndex:
    """Return the index with enough probes to reach its target recall on a hash sample of the queries.

    Reranking is exact, so a true neighbour is found whenever its cell is probed. A single brute-force search
    therefore gives the recall for every probe count.
    """
    grid = index.grid
    exhaustive_grid = index.grid.exhaustive()
    if grid.probes >= exhaustive_grid.probes:
        return index
    sample = materialize(
        queries.join(
            F.broadcast(hash_sample(queries.select("query_id"), CALIBRATION_QUERIES)),
            "query_id",
        )
    )
    exact = materialize(
        _search(
            replace(index, grid=exhaustive_grid), sample, k, block_size, materialize
        )
    )
    cells = index.entries.drop("embedding").join(F.broadcast(exact), "vec_id")
    pairs = (
        cells.join(F.broadcast(sample), "query_id")
        .select("embedding", "row", "column")
        .toArrow()
    )
    if not len(pairs):
        return index
    unit_queries = _normalise_rows(_to_scaled_matrix(pairs["embedding"], grid.width))[
        :, : grid.width
    ]
    return replace(
        index,
        grid=grid.deepened(
            unit_queries,
            pairs["row"].to_numpy(),
            pairs["column"].to_numpy(),
            index.recall,
        ),
    )


def _search_with_fallback(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    block_size: int,
    materialize: Materializer,
) -> DataFrame:
    """Search with the index's probe count, falling back to exhaustive search for queries with fewer than `k` results."""
    results = store(_search(index, queries, k, block_size, materialize))
    incomplete_queries = materialize(
        queries.join(results.filter(F.col("rank") == k), "query_id", "anti")
    )
    if incomplete_queries.isEmpty():
        return results
    fallback_results = _search(
        replace(index, grid=index.grid.exhaustive()),
        incomplete_queries,
        k,
        block_size,
        materialize,
    )
    return store(
        results.join(incomplete_queries, "query_id", "anti").union(fallback_results)
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    df = df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _to_scaled_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Build a float64 matrix with at least `width` columns, scaling each row by a power of two so squares don't overflow."""
    embeddings = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(embeddings), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / _norms(matrix)[:, None]


def _search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    block_size: int,
    materialize: Materializer,
) -> DataFrame:
    """Rerank candidates within each tile, then merge them into the top `k` for each query."""
    grid = index.grid

    def rerank(entries: pa.Table, probes: pa.Table) -> pa.Table:
        return _rerank(entries, probes, grid, k)

    partitioned_queries = queries.repartition(
        get_shuffle_partitions(queries.sparkSession), "query_id"
    )
    entries, probes = _assign_tiles(
        index.entries,
        materialize(_plan_probes(partitioned_queries, grid)),
        len(grid.rows),
        block_size,
    )
    tile_keys = ("row", "shard", "block")
    tiles = entries.groupBy(*tile_keys).cogroup(probes.groupBy(*tile_keys))
    candidates = tiles.applyInArrow(rerank, "query_id long, vec_id long, score double")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _assign_tiles(
    entries: DataFrame, probes: DataFrame, n_rows: int, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Salt and replicate both materialised tables to pair every entry shard with every query block in its grid row.

    Each entry is shuffled once per query block in its own row, and not at all if no query probes that row.
    """

    def count_splits(df: DataFrame) -> Column:
        sizes = dict(df.groupBy("row").count().collect())
        splits_per_row = [
            math.ceil(sizes.get(row, 0) / block_size) for row in range(n_rows)
        ]
        return F.get(F.lit(splits_per_row), F.col("row").cast("int")).cast("long")

    def explode_range(limit: Column) -> Column:
        return F.explode(
            F.when(limit > 0, F.sequence(F.lit(0).cast("long"), limit - 1))
        )

    n_shards = count_splits(entries)
    n_blocks = count_splits(probes)
    return (
        entries.withColumn("shard", F.pmod(F.xxhash64("vec_id"), n_shards)).withColumn(
            "block", explode_range(n_blocks)
        ),
        probes.withColumn("shard", explode_range(n_shards)).withColumn(
            "block", F.pmod(F.xxhash64("query_id"), n_blocks)
        ),
    )


def _plan_probes(queries: DataFrame, grid: MultiIndex) -> DataFrame:
    """Return one record per query and probed grid row, listing the grid columns to probe in that row."""

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERIES_PER_BATCH):
                chunk = batch.slice(start, _QUERIES_PER_BATCH)
                distances = zip(
                    *grid.distances(
                        _normalise_rows(
                            _to_scaled_matrix(chunk["embedding"], grid.width)
                        )[:, : grid.width]
                    )
                )
                cells = [
                    (i, *row)
                    for i, dists in enumerate(distances)
                    for row in nearest_cells(*dists, grid.probes)
                ]
                query_indices, rows, columns = zip(*cells)
                probed_columns = list_array(
                    np.concatenate(columns).astype(np.int32),
                    lengths_to_offsets(list(map(len, columns))),
                )
                yield chunk.take(list(query_indices)).append_column(
                    "row", pa.array(rows)
                ).append_column("columns", probed_columns)

    return queries.mapInArrow(
        traverse, f"{queries.schema.toDDL()}, row long, columns array<int>"
    )


def _rerank(entries: pa.Table, probes: pa.Table, grid: MultiIndex, k: int) -> pa.Table:
    """Return the top `k` entries in the probed cells, including ties, for each query in a tile."""
    results = [
        pa.table(
            {
                "query_id": np.zeros(0, np.int64),
                "vec_id": np.zeros(0, np.int64),
                "score": np.zeros(0),
            }
        )
    ]
    if not len(entries) or not len(probes):
        return results[0]
    query_vectors = _to_scaled_matrix(probes["embedding"], grid.width)
    entries = entries.sort_by([("column", "ascending"), ("vec_id", "ascending")])
    vectors = _to_scaled_matrix(entries["embedding"], query_vectors.shape[1])
    # Among duplicate vectors, only the k smallest ids can win ties. Keep one extra in case one is the query's own id.
    keep_mask = _occurrence_numbers(vectors) <= k
    vectors = vectors[keep_mask]
    ids = entries["vec_id"].to_numpy()[keep_mask]
    columns = entries["column"].to_numpy()[keep_mask]
    cell_bounds = np.searchsorted(columns, np.arange(len(grid.columns) + 1))

    probed_columns = probes["columns"].combine_chunks()
    query_ids = probes["query_id"].to_numpy()
    probe_mask = np.zeros((len(probes), len(grid.columns)), bool)
    probe_mask[
        probed_columns.value_parent_indices().to_numpy(),
        probed_columns.flatten().to_numpy(),
    ] = True

    unit_vectors = _normalise_rows(vectors)
    unit_queries = _normalise_rows(query_vectors)
    batch_size = max(1, _SCORES_PER_BATCH // len(ids))
    for start in range(0, len(probes), batch_size):
        batch = slice(start, start + batch_size)
        scores = np.full((len(query_ids[batch]), len(ids)), -np.inf)
        for column in np.flatnonzero(np.diff(cell_bounds)):
            cell_queries = np.flatnonzero(probe_mask[batch, column])
            cell = slice(*cell_bounds[column : column + 2])
            scores[cell_queries, cell] = (
                unit_queries[batch][cell_queries] @ unit_vectors[cell].T
            )
        scores[query_ids[batch, None] == ids] = -np.inf
        kth_index = max(len(ids) - k, 0)
        threshold = (
            np.maximum(np.partition(scores, kth_index, axis=1)[:, [kth_index]], -1)
            - _ROUNDING_TOLERANCE
        )
        query_indices, entry_indices = np.nonzero(scores >= threshold)
        left = query_vectors[batch][query_indices]
        right = vectors[entry_indices]
        exact_scores = (left * right).sum(axis=1) / (_norms(left) * _norms(right))
        results.append(
            pa.table(
                {
                    "query_id": query_ids[batch][query_indices],
                    "vec_id": ids[entry_indices],
                    "score": exact_scores,
                }
            )
        )
    return pa.concat_tables(results)


def _occurrence_numbers(vectors: np.ndarray) -> np.ndarray:
    """Count the earlier duplicates of each row."""
    seen: dict[bytes, int] = {}
    occurrences = np.empty(len(vectors), np.int64)
    for row, key in enumerate(map(np.ndarray.tobytes, vectors)):
        occurrences[row] = seen[key] = seen.get(key, -1) + 1
    return occurrences
