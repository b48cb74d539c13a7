"""Byte-level prediction by partial matching (PPM) with static counts, using escape method C with exclusion.

An n-gram (a context plus the next byte) is packed into one integer: a sentinel 1 bit, then its bytes, oldest first.
Dropping the last byte gives its context, and the empty context is 1. A context tree is stored as two sorted arrays
of these keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from matchmart.llm.text import lengths_to_offsets

HIGHEST_ORDER = 6

# Prepended to each text as its initial context. This byte never occurs in UTF-8.
PADDING = 0xFF


def byte_grams(texts: Sequence[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram of the given order ending at each byte, and the offsets of each text's n-grams.

    The result includes n-grams that end in the padding between texts; these are neither counted nor encoded.
    """
    padding = bytes([PADDING]) * order
    encoded = [text.encode() for text in texts]
    offsets = lengths_to_offsets([len(text) + order for text in encoded])
    buffer = padding.join([b"", *encoded, bytes(8)])
    grams = np.ndarray(offsets[-1], ">u8", buffer, strides=(1,)).astype(np.uint64)
    grams >>= 8 * (7 - order)
    grams |= 1 << 8 * (order + 1)
    return grams.view(np.int64), offsets


def last_bytes(keys: np.ndarray, length: int) -> np.ndarray:
    """Truncate each key to its last `length` bytes."""
    return keys & ((1 << 8 * length) - 1) | (1 << 8 * length)


@dataclass(frozen=True)
class ContextTree:
    """A PPM model: n-gram `counts`, with per-context `totals`, `distinct` byte counts and `excluded` counts.

    A byte seen in a context was also seen in all its suffixes. An escape therefore excludes exactly the bytes of the
    current context from the next shorter one, and `excluded` is their total count in that shorter context.
    """

    order: int
    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    distinct: np.ndarray
    excluded: np.ndarray

    @classmethod
    def of(cls, order: int, grams: np.ndarray, counts: np.ndarray) -> ContextTree:
        """Build a tree from n-gram counts. `grams` must be non-empty and include every suffix of each n-gram."""
        sort_indices = np.argsort(grams)
        grams = grams[sort_indices]
        counts = counts[sort_indices]
        suffix_counts = np.zeros(len(grams))
        for length in range(1, order + 1):
            order_mask = grams >> 8 * (length + 1) == 1
            suffix_counts[order_mask] = counts[
                np.searchsorted(grams, last_bytes(grams[order_mask], length))
            ]
        contexts, context_indices, distinct = np.unique(
            grams >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_indices, counts)
        excluded = np.bincount(context_indices, suffix_counts)
        return cls(order, grams, counts, contexts, totals, distinct, excluded)

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the exact code length in bits of each n-gram's last byte, including escapes from longer contexts."""
        probabilities = np.ones(len(grams))
        excluded = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for length in range(self.order + 1, 0, -1):
            keys = last_bytes(grams[pending], length)
            context_indices, has_context = _lookup_keys(self.contexts, keys >> 8)
            gram_indices, has_gram = _lookup_keys(self.grams, keys)
            mass = np.where(
                has_gram, self.counts[gram_indices], self.distinct[context_indices]
            )
            total = (
                self.totals[context_indices]
                - excluded[pending]
                + self.distinct[context_indices]
            )
            probabilities[pending] *= np.where(has_context, mass / total, 1)
            excluded[pending] = self.excluded[context_indices] * has_context
            pending = pending[~has_gram]
        probabilities[pending] /= 256 - self.distinct[0]
        return -np.log2(probabilities)


@dataclass(frozen=True)
class ContextTreeShard:
    """A subset of a tree's contexts, stored so that code lengths summed over all shards equal those of the full tree.

    A byte's code length is the sum of `escapes` for all known contexts preceding it and `hits` for all known n-grams
    ending in it. Each hit cancels its context's escape cost and the cost of the next shorter suffix, so only the
    longest match contributes.
    """

    order: int
    grams: np.ndarray
    hits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray

    @classmethod
    def of(
        cls, order: int, grams: np.ndarray, hits: np.ndarray, escapes: np.ndarray
    ) -> ContextTreeShard:
        """Build a shard from all n-grams of one or more contexts, each paired with its context's escape cost."""
        sort_indices = np.argsort(grams)
        contexts, first_indices = np.unique(grams >> 8, return_index=True)
        return cls(
            order,
            grams[sort_indices],
            hits[sort_indices],
            contexts,
            escapes[first_indices],
        )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return this shard's contribution, in bits, to the code length of each n-gram's last byte."""
        bits = np.zeros(len(grams))
        for length in range(1, self.order + 2):
            keys = last_bytes(grams, length)
            context_indices, has_context = _lookup_keys(self.contexts, keys >> 8)
            gram_indices, has_gram = _lookup_keys(self.grams, keys)
            bits += (
                self.escapes[context_indices] * has_context
                + self.hits[gram_indices] * has_gram
            )
        return bits


def _lookup_keys(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == keys
