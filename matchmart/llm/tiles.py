"""Compare a bounded number of shingle sets in one task: size filter, then bitmap filter, then exact Jaccard check."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

# Bitmap bits per shingle of a tile's largest set, enough that bit collisions hide few differences.
BITS_PER_SHINGLE = 4


class Tile:
    """Shingle sets from one neighbourhood and size band.

    Input columns are doc_id, label, main_label, probe, target and shingles. Rows that share a label are known to be in
    the same connected component. Probes are compared with targets, and rows with the main label are never probes.
    Any other pair is compared only with the smaller doc_id as the probe.
    """

    def __init__(self, rows: pa.Table, threshold: Fraction):
        shingles = rows["shingles"].combine_chunks()
        self.values = shingles.values.to_numpy()
        self.bounds = shingles.offsets.to_numpy()
        self.sizes = np.diff(self.bounds).astype(np.int64)
        self.ids = rows["doc_id"].to_numpy()
        self.labels = rows["label"].to_numpy().copy()
        self.threshold = threshold
        self._is_main = self.labels == rows["main_label"][0].as_py()
        self._probes = np.flatnonzero(rows["probe"].to_numpy() & ~self._is_main)
        self._is_target = rows["target"].to_numpy()
        self._bitmaps = self._signatures()

    def links(self) -> Iterator[tuple[int, int, int]]:
        """Yield (probe, target, overlap) for pairs that meet the threshold and whose labels differ when visited."""
        for probe in self._probes:
            is_candidate = (self.labels != self.labels[probe]) & (
                self._is_main | (self.ids > self.ids[probe])
            )
            passes_size_filter = self._suffices(
                np.minimum(self.sizes, self.sizes[probe]),
                self.sizes + self.sizes[probe],
            )
            targets = np.flatnonzero(
                is_candidate & passes_size_filter & self._is_target
            )
            total_sizes = self.sizes[targets] + self.sizes[probe]
            for target in targets[
                self._suffices(self.overlap_bounds(probe, targets), total_sizes)
            ]:
                if self.labels[target] != self.labels[probe]:
                    overlap = self.overlap(probe, target)
                    if self._suffices(overlap, self.sizes[probe] + self.sizes[target]):
                        yield probe, target, overlap

    def connect(self) -> np.ndarray:
        """Merge linked components and return each row's smallest reachable label. Connected rows aren't compared."""
        for probe, target, _ in self.links():
            min_label, max_label = sorted((self.labels[probe], self.labels[target]))
            self.labels[self.labels == max_label] = min_label
        return self.labels

    def overlap_bounds(self, probe: int, targets: np.ndarray) -> np.ndarray:
        """Return upper bounds on the overlaps. Each differing bitmap bit implies a shingle found in only one set."""
        hamming_distances = np.bitwise_count(
            self._bitmaps[targets] ^ self._bitmaps[probe]
        ).sum(axis=1, dtype=np.int64)
        return (self.sizes[targets] + self.sizes[probe] - hamming_distances) // 2

    def overlap(self, probe: int, target: int) -> int:
        """Return the exact intersection size of two sorted sets."""
        probe_set, target_set = (
            self.values[self.bounds[index] : self.bounds[index + 1]]
            for index in (probe, target)
        )
        return int(
            np.count_nonzero(
                target_set.take(target_set.searchsorted(probe_set), mode="clip")
                == probe_set
            )
        )

    def _suffices(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        return (
            overlap * self.threshold.denominator
            >= (total_size - overlap) * self.threshold.numerator
        )

    def _signatures(self) -> np.ndarray:
        width = max(64, 1 << int(BITS_PER_SHINGLE * self.sizes.max() - 1).bit_length())
        bits = np.zeros((len(self.sizes), width), bool)
        row_indices = np.repeat(np.arange(len(self.sizes)), self.sizes)
        bits[
            row_indices, self.values[self.bounds[0] : self.bounds[-1]] & (width - 1)
        ] = True
        return np.packbits(bits, axis=1).view(np.uint64)
