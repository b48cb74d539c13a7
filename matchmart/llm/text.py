"""Task-local text processing: size-bounded batching, and vectorized word splitting and hashing.

Texts are never split across batches, so a task's memory is bounded by the batch size or the longest single text.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.runtime import prepare_session

BATCH_CHARACTERS = 128 * 1024

# SplitMix64 constants: the generator's increment and the two multipliers of its finalizer.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB

# Collisions can be constructed for polynomial hashes modulo 2**64 once inputs reach about a thousand characters.
_MAX_POLYNOMIAL_WORD_LENGTH = 256


def text_bytes(column_name: str = "text") -> Column:
    """Cast a text column to binary for `decode_texts`. Unlike strings, bytes can pass invalid UTF-8 to Python."""
    return F.col(column_name).cast("string").cast("binary").alias(column_name)


def decode_texts(column: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode a binary column. Nulls become empty strings, and invalid UTF-8 is replaced with U+FFFD."""
    return [
        value.decode(errors="replace") if value else "" for value in column.to_pylist()
    ]


def batch_slices(
    texts: Sequence[str], max_chars: int = BATCH_CHARACTERS
) -> Iterator[slice]:
    """Yield consecutive slices of `texts` of at most `max_chars` characters. A longer text gets its own slice."""
    start, batch_chars = 0, 0
    for index, text in enumerate(texts):
        if batch_chars and batch_chars + len(text) >= max_chars:
            yield slice(start, index)
            start, batch_chars = index, 0
        batch_chars += len(text) + 1
    if batch_chars:
        yield slice(start, len(texts))


def map_text_batches(
    df: DataFrame,
    batch_fn: Callable[[list[str]], pa.Array],
    return_type: str,
    max_chars: int = BATCH_CHARACTERS,
) -> Column:
    """Return a column of `return_type` computed by applying `batch_fn` to batches of the `text` column of `df`."""
    prepare_session(df.sparkSession)

    def apply_in_batches(column: pa.Array) -> pa.Array:
        texts = decode_texts(column)
        return pa.concat_arrays(
            [
                batch_fn(texts[batch_slice])
                for batch_slice in batch_slices(texts, max_chars)
            ]
        )

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate the call in filters that use its result.
    return F.arrow_udf(apply_in_batches, return_type).asNondeterministic()(text_bytes())


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_FIRST)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_SECOND)
    return values ^ (values >> 31)


def hash_multipliers(count: int) -> np.ndarray:
    """Return deterministic pseudorandom odd multipliers for combining a sequence of hashes as a weighted sum."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * np.uint64(_GOLDEN)
    ) | np.uint64(1)


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of `texts`, with a line feed after each text, and the text offsets."""
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
    return points, lengths_to_offsets([len(text) + 1 for text in texts])


@cache
def character_class(pattern: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by code point, for membership in a regex character class."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    is_member = np.zeros(len(all_chars), bool)
    for match in regex.finditer(f"{pattern}+", all_chars):
        is_member[match.start() : match.end()] = True
    return is_member


@dataclass(frozen=True)
class WordPattern:
    """Defines a word as a run of `characters`, with `capitals` normalized to lowercase."""

    characters: str
    capitals: str


WHITESPACE_DELIMITED = WordPattern(r"[^\x20\x09-\x0D]", "[A-Z]")
ALPHANUMERIC = WordPattern(r"[\p{L}\p{M}\p{N}]", r"[\p{Lu}\p{Lt}]")


class HashedWords:
    """The words of a batch of texts as one flat sequence. Equal words have equal 64-bit hashes on every machine."""

    def __init__(self, texts: Sequence[str], spelling: WordPattern):
        self.points, self.text_bounds = code_points(texts)
        self._values = _build_char_hash_table(spelling).take(self.points)
        self.starts, self.ends = runs(self._values != 0)
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        n_chars = len(self.points)
        powers, self._inverse_powers = (
            _get_batch_hash_powers()
            if n_chars <= BATCH_CHARACTERS
            else _compute_hash_powers(n_chars)
        )
        self._sums = np.zeros(n_chars + 1, np.uint64)
        np.cumsum(self._values * powers[:n_chars], out=self._sums[1:])

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        hashes = self.hashes_between(self.starts, self.ends)
        for index in np.flatnonzero(
            self.ends - self.starts > _MAX_POLYNOMIAL_WORD_LENGTH
        ):
            hashes[index] = xxhash.xxh3_64_intdigest(
                self._values[self.starts[index] : self.ends[index]]
            )
        return hashes

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return self.bounds[1:][self.owners] - np.arange(len(self))

    def hashes_between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hashes of word substrings, such as prefixes."""
        return mix64(
            (self._sums.take(ends) - self._sums.take(starts))
            * self._inverse_powers.take(starts)
        )

    def shingle_sets(self, shingle_size: int) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A text under `shingle_size` words is a single shingle."""
        sums = np.zeros(len(self), np.uint64)
        for shift, weight in enumerate(hash_multipliers(shingle_size)[: len(self)]):
            n_shifted = len(self) - shift
            sums[:n_shifted] += (
                self.hashes[shift:] * weight * (self.remaining[:n_shifted] > shift)
            )
        hashes = mix64(sums).view(np.int64)
        sets = []
        for start, end in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist()):
            shingles = np.sort(
                hashes[start : min(end, max(start + 1, end - shingle_size + 1))]
            )
            is_duplicate = shingles[1:] == shingles[:-1]
            sets.append(
                np.delete(shingles, np.flatnonzero(is_duplicate))
                if is_duplicate.any()
                else shingles
            )
        return sets


@cache
def _build_char_hash_table(spelling: WordPattern) -> np.ndarray:
    """Map each word character to a pseudorandom value, shared by both cases of a letter, and all others to 0."""
    char_hashes = mix64(np.arange(1, sys.maxunicode + 2, dtype=np.uint64))
    uppercase_points = np.flatnonzero(character_class(spelling.capitals))
    char_hashes[uppercase_points] = char_hashes[
        [ord(chr(point).lower()[0]) for point in uppercase_points]
    ]
    char_hashes[~character_class(spelling.characters)] = 0
    return char_hashes


def _compute_hash_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    bases = (_GOLDEN, pow(_GOLDEN, -1, 2**64))
    return tuple(np.cumprod(np.full(size, base, np.uint64)) for base in bases)


@cache
def _get_batch_hash_powers() -> tuple[np.ndarray, np.ndarray]:
    return _compute_hash_powers(BATCH_CHARACTERS)
