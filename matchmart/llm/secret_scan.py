"""Detect and redact credentials using three fixed patterns and high-entropy string detection.

Both operators are a single map over the texts, with no shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.llm.text import (
    character_class,
    code_points,
    map_text_batches,
    runs,
    struct_array,
)

PATTERN_KINDS = ("assign", "access", "hex")

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.ASCII,
)
MIN_ASSIGNED_VALUE_LENGTH = 12
KEY_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{14,}"),
    "hex": re.compile("[0-9a-f]{16,}"),
}

# Every key and high-entropy string lies within a candidate: a run of these characters of at least the minimum length.
CANDIDATE_CHARACTERS = "[A-Za-z0-9+/_=-]"
MIN_CANDIDATE_LENGTH = 16


@dataclass(frozen=True)
class EntropyRule:
    """Flags a run of `characters` if any sliding `window` has a Shannon entropy of at least `bits` per character.

    A shorter run is treated as one window, and the threshold is lowered by the expected entropy loss of a random
    string of that length.
    """

    kind: str
    characters: str
    window: int
    bits: float

    def is_random(self, run: str) -> bool:
        """Return whether a run of the rule's characters meets the length-adjusted entropy threshold."""
        window = min(self.window, len(run))
        entropy_loss = _expected_entropy(
            self.characters, self.window
        ) - _expected_entropy(self.characters, window)
        return any(
            entropy >= self.bits - entropy_loss
            for entropy in window_entropies(run, window)
        )


# Largest alphabet first. Each threshold is about two standard deviations below the mean entropy of a random window.
ENTROPY_RULES = (
    EntropyRule("entropy_base64", "[A-Za-z0-9+/_-]", 24, 4.0),
    EntropyRule("entropy_base32", "[A-Z0-9]", 20, 3.5),
    EntropyRule("entropy_base36", "[a-z0-9]", 20, 3.5),
    EntropyRule("entropy_hex", "[0-9A-Fa-f]", 24, 3.2),
)

# A mix of lowercase letters and digits is gibberish if it has five consonants in a row or two numbers between letters.
_GIBBERISH_PATTERN = r"(?=[a-z]*+[0-9][a-z0-9]*+$).*([b-df-hj-np-tv-xz]{5}|[a-z][0-9]++[a-z]++[0-9]++[a-z])"
_WORD_PATTERN = r"[A-Za-z][a-z]{2,}+|(As|At|By|Id|If|In|Is|Of|On|Or|To|Up)(?![a-z])"

# Known false positives: UUIDs, integrity hashes, placeholders, alphabets, and identifiers or paths made of words.
ALLOW_LIST = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)example|placeholder|changeme",
    r"(?i)abcdefghij|0123456789",
    rf"^(?!{_GIBBERISH_PATTERN})({_WORD_PATTERN}|[0-9]++|[+/_-]|(?<![A-Za-z0-9])([A-Z]++|[a-z]++)(?![A-Za-z0-9]))++$",
)


class Span(NamedTuple):
    """A finding, as code point offsets with an exclusive end. In an assignment, `secret_start` points to the value."""

    kind: str
    start: int
    end: int
    secret_start: int


_SPANS_TYPE = pa.list_(
    pa.struct(
        [("kind", pa.string()), *((name, pa.int32()) for name in Span._fields[1:])]
    )
)


def window_entropies(string: str, window: int) -> Iterator[float]:
    """Yield the entropy of each sliding window, in bits per character. Each step updates only two counts."""
    increments = _entropy_increments(window)
    counts: Counter[str] = Counter()
    total = 0.0
    for index, incoming_char in enumerate(string):
        if index >= window:
            outgoing_char = string[index - window]
            counts[outgoing_char] -= 1
            total -= increments[counts[outgoing_char]]
        total += increments[counts[incoming_char]]
        counts[incoming_char] += 1
        if index >= window - 1:
            yield math.log2(window) - total / window


@dataclass(frozen=True)
class SecretScanner:
    """Configurable secret detector. The allow-list suppresses only entropy findings, never fixed-pattern matches."""

    rules: Sequence[EntropyRule] = ENTROPY_RULES
    allow_list: Sequence[str] = ALLOW_LIST

    def scan(self, texts: Sequence[str]) -> tuple[list[list[Span]], np.ndarray]:
        """Return each text's spans, sorted by start and then kind, and its count of allow-listed findings."""
        spans = [list(_find_assignments(text)) for text in texts]
        suppressed_counts = np.zeros(len(texts), np.int64)
        min_length = min([MIN_CANDIDATE_LENGTH, *(rule.window for rule in self.rules)])
        for text_index, start, end in _find_candidates(texts, min_length):
            for span, is_allowed in self._within(texts[text_index], start, end):
                if is_allowed:
                    suppressed_counts[text_index] += 1
                else:
                    spans[text_index].append(span)
        kinds = [*PATTERN_KINDS, *(rule.kind for rule in self.rules)]
        return [
            sorted(text_spans, key=lambda span: (span.start, kinds.index(span.kind)))
            for text_spans in spans
        ], suppressed_counts

    def _within(self, text: str, start: int, end: int) -> Iterator[tuple[Span, bool]]:
        """Yield (span, is_allowed) for each finding in one candidate. A high-entropy string is reported only once."""
        covered = bytearray(end - start)

        def record_match(kind: str, match: re.Match[str]) -> Span:
            covered[match.start() - start : match.end() - start] = b"\1" * len(match[0])
            return Span(kind, match.start(), match.end(), match.start())

        for kind, pattern in KEY_PATTERNS.items():
            for match in pattern.finditer(text, start, end):
                yield record_match(kind, match), False
        for rule in self.rules:
            for match in _compile_run_pattern(
                rule.characters, min(rule.window, MIN_CANDIDATE_LENGTH)
            ).finditer(text, start, end):
                run, is_new = (
                    match[0],
                    0 in covered[match.start() - start : match.end() - start],
                )
                if is_new and rule.is_random(run):
                    yield record_match(self._kind(run, rule), match), any(
                        re.search(entry, run) for entry in self.allow_list
                    )

    def _kind(self, run: str, rule: EntropyRule) -> str:
        """Return the rule's kind, or that of the smallest matching alphabet if the run is shorter than the window."""
        if len(run) >= rule.window:
            return rule.kind
        return next(
            other.kind
            for other in reversed(self.rules)
            if _compile_run_pattern(other.characters, 1).fullmatch(run)
        )


def find_secrets(
    documents: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Scan each text in full and return doc_id, spans (each a `Span`) and n_suppressed.

    Returns one row per input row, even for null or duplicate doc_ids. A null or empty text has no spans. Columns
    other than doc_id and text are ignored.
    """

    def scan_batch(texts: list[str]) -> pa.Array:
        spans, suppressed_counts = scanner.scan(texts)
        return struct_array(
            spans=pa.array(spans, _SPANS_TYPE), n_suppressed=suppressed_counts
        )

    return_type = "spans array<struct<kind: string, start: int, end: int, secret_start: int>>, n_suppressed long"
    return documents.select(
        "doc_id", map_text_batches(documents, scan_batch, return_type).alias("found")
    ).select("doc_id", "found.*")


def redact_secrets(
    documents: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace every secret in `text` with `mask`, merging overlapping secrets into a single mask.

    All rows and other columns are preserved, as are null texts and the key name in an assignment.
    """

    def redact_batch(texts: list[str]) -> pa.Array:
        spans, _ = scanner.scan(texts)
        return pa.array(
            [
                _mask_spans(text, text_spans, mask) if text_spans else None
                for text, text_spans in zip(texts, spans)
            ],
            pa.string(),
        )

    return documents.withColumn(
        "text", F.coalesce(map_text_batches(documents, redact_batch, "string"), "text")
    )


def _find_assignments(text: str) -> Iterator[Span]:
    if ":" in text or "=" in text:
        for match in ASSIGNMENT.finditer(text):
            if len(match[2]) >= MIN_ASSIGNED_VALUE_LENGTH:
                yield Span("assign", match.start(), match.end(), match.start(2))


def _find_candidates(
    texts: Sequence[str], shortest: int
) -> Iterator[tuple[int, int, int]]:
    """Return (text index, start, end) for every candidate of at least `shortest` characters."""
    points, offsets = code_points(texts)
    starts, ends = runs(character_class(CANDIDATE_CHARACTERS).take(points))
    meets_min_length = ends - starts >= shortest
    starts = starts[meets_min_length]
    ends = ends[meets_min_length]
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    return zip(
        text_indices.tolist(),
        (starts - offsets[text_indices]).tolist(),
        (ends - offsets[text_indices]).tolist(),
    )


def _mask_spans(text: str, spans: Sequence[Span], mask: str) -> str:
    parts, masked_end = [], 0
    for span in sorted(spans, key=lambda span: span.secret_start):
        if span.secret_start > masked_end or not parts:
            parts += [text[masked_end : span.secret_start], mask]
        masked_end = max(masked_end, span.end)
    return "".join([*parts, text[masked_end:]])


@cache
def _compile_run_pattern(characters: str, shortest: int) -> re.Pattern[str]:
    return re.compile(f"{characters}{{{shortest},}}")


@cache
def _expected_entropy(characters: str, length: int) -> float:
    """Return the expected entropy of `length` uniform draws from a character class. Character counts are binomial."""
    alphabet_size = len(re.findall(characters, bytes(range(128)).decode()))
    binomial_pmf = np.ones(1)
    for _ in range(length):
        binomial_pmf = np.convolve(
            binomial_pmf, [1 - 1 / alphabet_size, 1 / alphabet_size]
        )
    frequencies = np.arange(1, length + 1) / length
    return -alphabet_size * float(
        binomial_pmf[1:] @ (frequencies * np.log2(frequencies))
    )


@cache
def _entropy_increments(window: int) -> list[float]:
    """Return the increase in c * log2(c) from c to c + 1, for each count c below `window`."""
    counts = np.arange(window + 1)
    return np.diff(counts * np.log2(np.maximum(counts, 1))).tolist()
