"""Exact Jaccard self-join of documents on word shingles, using size-banded tiles and bitmap signatures.

Comparing all documents in a size band would be quadratic, so three lossless steps prune the candidates:

1. Documents with identical shingle sets form an equivalence class, represented by its smallest doc_id.
2. A prefilter on each set's smallest hashes eliminates most classes, which provably match no other class.
3. The rest are indexed by their rarest shingles, of which similar sets must share one (prefix filtering). Sets in a
   size band that share such a shingle are assigned to a neighbourhood keyed by their smallest doc_id (the hub).

Each neighbourhood is split into tiles of bounded size, which `tiles.Tile` compares. Shingles are compared by
their 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions.sql import quoted
from matchmart.llm.components import connected_components
from matchmart.llm.runtime import (
    Materializer,
    lookup_join,
    measured,
    prepare_session,
    scratch,
    store,
    exclude_ids,
)
from matchmart.llm.text import (
    WHITESPACE_DELIMITED,
    HashedWords,
    lengths_to_offsets,
    list_array,
    map_text_batches,
    struct_array,
)
from matchmart.llm.tiles import Tile
from matchmart.operators.skew import SALT_COLUMN, HotKeys

# A set's bottom-k sketch holds as many shingles as a match may lack, plus this margin and 1/12 of the set size.
# Shared lines and boilerplate fit within the margin, so they alone don't let a set pass the prefilter.
PREFILTER_MARGIN = 24
PREFILTER_MARGIN_DIVISOR = 12

# Replicate one in this many sets to a second block to connect the blocks of a large near-duplicate cluster.
BRIDGE_INTERVAL = 8

_NEIGHBOURHOOD_KEY = ["hub", "band"]
_INITIAL_LABELS = ("doc_id AS label", "hub AS main_label")
_TILE_KEY = [*_NEIGHBOURHOOD_KEY, "probe_block", "target_block"]


@dataclass(frozen=True)
class SimilarityRule:
    """Documents match if their sets of `words`-word shingles have a Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer words yields a single shingle;
    a null or blank text yields none and never matches. A tile holds two blocks of about `block_sets` sets or
    `block_shingles` shingles each. These limits bound task memory and don't affect the result.
    """

    threshold: float = 0.8
    words: int = 5
    block_sets: int = 256
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.words < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and a shingle needs a word"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that comparisons use exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def spare(self, size_column: str) -> Column:
        """Return the maximum number of a set's shingles that can be missing from a matching set."""
        return F.expr(
            f"{size_column} * {self.ratio.denominator - self.ratio.numerator} div {self.ratio.denominator}"
        )


def similarity_components(
    documents: DataFrame, similarity: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Cluster similar documents, returning n_shingles, class_id, component_id and n_rows per doc_id.

    class_id is the smallest ID with an identical shingle set; component_id is the smallest ID in the connected
    component. Rows with the same doc_id are treated as one document with the largest of their sets; n_rows counts them.
    Rows with a null doc_id and columns other than doc_id and text are ignored. Empty input returns no rows.
    """
    with scratch(prepare_session(documents.sparkSession)) as materialize:
        join = _SimilarityJoin(documents, similarity, materialize)
        components = join.components().toDF("class_id", "component")
        members = lookup_join(
            join.members, components, ["class_id"], ["doc_id"], "left"
        )
        component = F.coalesce("component", "class_id").alias("component_id")
        return store(
            members.select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                "class_id",
                component,
                "n_rows",
            )
        )


def similar_pairs(
    documents: DataFrame, similarity: SimilarityRule = SimilarityRule()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar class pairs (class_id < other_id, n_shared, jaccard) and class members (doc_id, class_id).

    The pair count is quadratic in the size of a near-duplicate cluster; `similarity_components` avoids enumerating
    pairs. Both functions handle edge cases the same way.
    """
    with scratch(prepare_session(documents.sparkSession)) as materialize:
        join = _SimilarityJoin(documents, similarity, materialize)
        return store(join.all_links()), store(join.members.select("doc_id", "class_id"))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep one row per component (with its smallest doc_id) and all rows with a null doc_id, preserving all columns."""
    components = similarity_components(documents, similarity)
    unique_rows = exclude_ids(
        documents, components.filter("doc_id != component_id OR n_rows > 1")
    )
    duplicate_ids = components.filter("doc_id = component_id AND n_rows > 1").select(
        "doc_id"
    )
    if duplicate_ids.isEmpty():
        return unique_rows
    duplicate_rows = documents.join(measured(duplicate_ids), "doc_id", "semi")
    row = F.struct(*map(quoted, documents.columns))
    longest_row = F.max_by(row, F.struct(F.length("text"), "text")).alias("row")
    return unique_rows.union(
        duplicate_rows.groupBy("doc_id").agg(longest_row).select("row.*")
    )


class _SimilarityJoin:
    """Materialized join stages: class `members`, prefiltered `sets`, and their neighbourhood assignments (`seats`)."""

    def __init__(
        self, documents: DataFrame, similarity: SimilarityRule, keep: Materializer
    ):
        self.similarity, self.keep = similarity, keep
        texts = documents.select(F.col("doc_id").cast("long"), "text").filter(
            "doc_id IS NOT NULL"
        )
        with scratch(documents.sparkSession) as materialize_temp:
            sketches = materialize_temp(self._shingled(texts, whole=False))
            self.members = self._classes(sketches)
            candidates = measured(keep(self._sieve(sketches)))
        sets = self._shingled(texts.join(candidates, "doc_id"), whole=True).filter(
            "digest = wanted_digest"
        )
        self.sets = keep(
            sets.select("doc_id", "size", "shingles").dropDuplicates(["doc_id"])
        )
        self.seats = keep(self._seats(keep(self._prefixes())))

    def components(self) -> DataFrame:
        """Compute the connected components of all similar pairs, in time linear in near-duplicate cluster size.

        Components are first computed within each block. Only sets that remain outside the largest component of their
        neighbourhood are then compared against its other blocks.
        """
        oversized = self.keep(self._blocks(self.seats, "blocks").filter("blocks > 1"))
        assignments = lookup_join(
            self.seats, oversized, _NEIGHBOURHOOD_KEY, ["doc_id"], "left"
        ).fillna({"blocks": 1})
        bridge_block = F.pmod(
            F.xxhash64("hub", "doc_id"), F.col("blocks").cast("long") * BRIDGE_INTERVAL
        )
        block_ids = F.array(
            _block("blocks"),
            F.when(bridge_block < F.col("blocks"), bridge_block).otherwise(
                _block("blocks")
            ),
        )
        tiles = self._with_sets(assignments).withColumn(
            "target_block", F.explode(F.array_distinct(block_ids))
        )
        tiles = tiles.selectExpr(
            "*", *_INITIAL_LABELS, "0 AS probe_block", "true AS probe", "true AS target"
        )
        components = connected_components(self._merged_labels(tiles), self.keep)

        oversized_assignments = lookup_join(
            self.seats, oversized, _NEIGHBOURHOOD_KEY, ["doc_id"], "semi"
        )
        labelled = self.keep(self._labelled(oversized_assignments, components))
        if labelled.filter("label != main_label").isEmpty():
            return components
        cross_block_edges = self.keep(self._merged_labels(self._crossed(labelled)))
        return (
            components
            if cross_block_edges.isEmpty()
            else connected_components(components.union(cross_block_edges), self.keep)
        )

    def all_links(self) -> DataFrame:
        """Return all distinct pairs of similar classes."""
        ratio = self.similarity.ratio

        def find_tile_pairs(rows: pa.Table) -> pa.Table:
            tile = Tile(rows, ratio)
            probes, targets, n_shared = (
                np.array(list(tile.links()), np.int64).reshape(-1, 3).T
            )
            min_ids, max_ids = np.sort([tile.ids[probes], tile.ids[targets]], axis=0)
            jaccard = n_shared / (tile.sizes[probes] + tile.sizes[targets] - n_shared)
            return pa.table(
                {
                    "class_id": min_ids,
                    "other_id": max_ids,
                    "n_shared": n_shared,
                    "jaccard": jaccard,
                }
            )

        tiles = self._crossed(self.seats.selectExpr("*", *_INITIAL_LABELS)).groupBy(
            *_TILE_KEY
        )
        return tiles.applyInArrow(
            find_tile_pairs,
            "class_id long, other_id long, n_shared long, jaccard double",
        ).distinct()

    def _shingled(self, texts: DataFrame, whole: bool) -> DataFrame:
        """Replace each text with its set size, digest and sorted shingles (all if `whole`, else a bottom-k sketch)."""
        shingle_length = self.similarity.words
        max_distance = 1 - self.similarity.ratio

        def compute_shingles(strings: list[str]) -> pa.Array:
            sets = HashedWords(strings, WHITESPACE_DELIMITED).shingle_sets(
                shingle_length
            )
            sizes = np.array([len(shingles) for shingles in sets], np.int64)
            sketch_sizes = (
                sizes * max_distance.numerator // max_distance.denominator
                + PREFILTER_MARGIN
                + sizes // PREFILTER_MARGIN_DIVISOR
            )
            output_sizes = sizes if whole else np.minimum(sizes, sketch_sizes)
            return struct_array(
                size=sizes,
                digest=pa.array(
                    [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
                ),
                shingles=list_array(
                    np.concatenate(
                        [shingles[:end] for shingles, end in zip(sets, output_sizes)]
                    ),
                    lengths_to_offsets(output_sizes),
                ),
            )

        schema = "size long, digest binary, shingles array<long>"
        shingled = texts.withColumn(
            "set", map_text_batches(texts, compute_shingles, schema)
        )
        return shingled.select("*", "set.*").drop("text", "set")

    def _classes(self, sketches: DataFrame) -> DataFrame:
        largest_set = F.max(F.struct("size", "digest")).alias("set")
        documents = sketches.groupBy("doc_id").agg(
            largest_set, F.count("*").alias("n_rows")
        )
        documents = self.keep(documents.select("doc_id", "set.*", "n_rows"))
        classes = (
            documents.filter("size > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first"), _count())
        )
        duplicate_classes = self.keep(classes.filter("count > 1").drop("count"))
        members = lookup_join(
            documents, duplicate_classes, ["digest"], ["doc_id"], "left"
        )
        return self.keep(
            members.withColumn("class_id", F.coalesce("first", "doc_id")).drop("first")
        )

    def _sieve(self, sketches: DataFrame) -> DataFrame:
        """Return the candidate classes that may match another class.

        The sketches of two similar sets overlap by at least the smaller set's margin. A class can therefore be pruned
        if its sketch shares fewer shingles with all other sketches than the margin of its smallest possible match.
        Only one sketch per class is used, so exact duplicates don't cause a class to pass the prefilter.
        """
        duplicates = measured(
            self.members.filter("doc_id != class_id").select("doc_id")
        )
        postings = sketches.join(duplicates, "doc_id", "anti").select(
            "doc_id", F.explode("shingles").alias("shingle")
        )
        unique_shingles = (
            postings.groupBy("shingle")
            .agg(F.min("doc_id").alias("doc_id"), _count())
            .filter("count = 1")
        )
        unique_counts = unique_shingles.groupBy("doc_id").agg(
            F.count("*").alias("private")
        )
        classes = self.members.filter("doc_id = class_id AND size > 0").join(
            unique_counts, "doc_id", "left"
        )
        max_missing = self.similarity.spare("size")
        max_unique = max_missing + F.ceil(max_missing / PREFILTER_MARGIN_DIVISOR)
        is_candidate = (F.coalesce("private", F.lit(0)) <= max_unique) | (
            F.col("n_rows") > 1
        )
        return classes.filter(is_candidate).selectExpr(
            "doc_id", "digest AS wanted_digest"
        )

    def _prefixes(self) -> DataFrame:
        """Return each set's prefix: its `spare` + 1 rarest shingles, excluding those found in no other set."""
        postings = self.sets.select(
            "doc_id", "size", F.explode("shingles").alias("shingle")
        )
        doc_frequencies = self.keep(
            postings.groupBy("shingle").count().filter("count > 1")
        )
        if hot_keys := HotKeys.among(doc_frequencies, ["shingle"]):
            joined = hot_keys.scatter(postings, ["doc_id"]).join(
                hot_keys.replicate(doc_frequencies), ["shingle", SALT_COLUMN]
            )
        else:
            joined = postings.join(doc_frequencies, "shingle")
        rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
            "shingle"
        ].alias("shared")
        prefix_length = (
            self.similarity.spare("size") + 1 - (F.col("size") - F.size("shared"))
        )
        prefix = F.slice("shared", 1, F.greatest(prefix_length, F.lit(0)).cast("int"))
        return (
            joined.groupBy("doc_id", "size")
            .agg(rarest_first)
            .select("doc_id", "size", prefix.alias("prefix"))
        )

    def _seats(self, prefixes: DataFrame) -> DataFrame:
        """Assign each set to neighbourhoods in every size band from that of its smallest possible match to its own."""
        min_size = F.col("size") - self.similarity.spare("size")
        max_size = F.col("size")
        bands = F.sequence(F.length(F.bin(min_size)), F.length(F.bin(max_size)))
        postings = prefixes.withColumn("band", F.explode(bands)).withColumn(
            "shingle", F.explode("prefix")
        )
        buckets = postings.groupBy("shingle", "band").agg(
            F.min("doc_id").alias("hub"), _count()
        )
        hubs = self.keep(buckets.filter("count > 1").drop("count"))
        assignments = lookup_join(
            postings.drop("prefix"), hubs, ["shingle", "band"], ["doc_id"]
        )
        return assignments.select(*_NEIGHBOURHOOD_KEY, "doc_id", "size").distinct()

    def _labelled(self, assignments: DataFrame, components: DataFrame) -> DataFrame:
        """Add each set's component as `label` and its neighbourhood's most frequent label as `main_label`."""
        labelled = assignments.join(
            components.toDF("doc_id", "label"), "doc_id", "left"
        )
        labelled = self.keep(
            labelled.withColumn("label", F.coalesce("label", "doc_id"))
        )
        label_counts = labelled.groupBy(*_NEIGHBOURHOOD_KEY, "label").count()
        main_labels = label_counts.groupBy(*_NEIGHBOURHOOD_KEY).agg(
            F.max(F.struct("count", "label"))["label"].alias("main_label")
        )
        return lookup_join(
            labelled, self.keep(main_labels), _NEIGHBOURHOOD_KEY, ["doc_id"]
        )

    def _blocks(self, assignments: DataFrame, output_column: str) -> DataFrame:
        """Compute the number of blocks each neighbourhood needs for the given assignments."""
        n_blocks = F.greatest(
            F.count("*") / self.similarity.block_sets,
            F.sum("size") / self.similarity.block_shingles,
        )
        return assignments.groupBy(*_NEIGHBOURHOOD_KEY).agg(
            F.ceil(n_blocks).cast("int").alias(output_column)
        )

    def _crossed(self, assignments: DataFrame) -> DataFrame:
        """Build tiles that pair each set without the main label with every set in its neighbourhood."""
        probes = assignments.filter("label != main_label")
        grids = self._blocks(probes, "rows").join(
            self._blocks(assignments, "columns"), _NEIGHBOURHOOD_KEY
        )
        sets_with_grid = self._with_sets(
            lookup_join(assignments, self.keep(grids), _NEIGHBOURHOOD_KEY, ["doc_id"])
        )

        def make_tile_entry(row: Column, column: Column, is_probe: bool) -> Column:
            flags = F.lit(is_probe).alias("probe"), F.lit(not is_probe).alias("target")
            return F.struct(
                row.alias("probe_block"), column.alias("target_block"), *flags
            )

        probe_entries = F.transform(
            _all_block_ids("columns"),
            lambda column: make_tile_entry(_block("rows"), column, True),
        )
        target_entries = F.transform(
            _all_block_ids("rows"),
            lambda row: make_tile_entry(row, _block("columns"), False),
        )
        return sets_with_grid.select(
            "*", F.inline(F.concat(probe_entries, target_entries))
        ).filter("target OR label != main_label")

    def _with_sets(self, assignments: DataFrame) -> DataFrame:
        return self.sets.drop("size").join(measured(assignments), "doc_id")

    def _merged_labels(self, tiles: DataFrame) -> DataFrame:
        """Map each label to the smallest label connected to it within each tile, omitting unchanged labels."""
        ratio = self.similarity.ratio

        def merge_labels(rows: pa.Table) -> pa.Table:
            labels, first_indices = np.unique(
                rows["label"].to_numpy(), return_index=True
            )
            min_labels = Tile(rows, ratio).connect()[first_indices]
            return pa.table(
                {
                    "label": labels[min_labels < labels],
                    "reached": min_labels[min_labels < labels],
                }
            )

        return tiles.groupBy(*_TILE_KEY).applyInArrow(
            merge_labels, "label long, reached long"
        )


def _count() -> Column:
    return F.count("*").alias("count")


def _block(block_count_column: str) -> Column:
    """Return a set's block ID. The hash includes the hub so overlapping neighbourhoods are partitioned differently."""
    return F.pmod(F.hash("hub", "doc_id"), F.col(block_count_column))


def _all_block_ids(block_count_column: str) -> Column:
    return F.sequence(F.lit(0), F.col(block_count_column) - 1)
