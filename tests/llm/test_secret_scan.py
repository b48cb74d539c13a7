"""Tests for secret scanning. All credentials are synthetic."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pytest

from matchmart.llm import queries
from matchmart.llm.secret_scan import (
    SecretScanner,
    find_secrets,
    redact_secrets,
    window_entropies,
)
from tests.comparing import assert_same_rows, to_dicts, to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

RANDOM_STRING = "q7Zr/K2mXw9+Tb4LpV8nYc3JdH6sG1fE"
ACCESS_KEY = "AKIA" + "MADEUP0123456789"

# Secret kind -> (regex, capture group to measure, minimum length).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def found(text: str, scanner: SecretScanner = SecretScanner()) -> list[tuple[str, str]]:
    return [
        (span.kind, text[span.start : span.end]) for span in scanner.scan([text])[0][0]
    ]


def test_sliding_window_entropy_matches_brute_force():
    text = "".join(Random(1).choices("abcdefgh", k=500))
    windows = [Counter(text[start : start + 20]) for start in range(481)]
    expected = [
        -sum(count / 20 * math.log2(count / 20) for count in window.values())
        for window in windows
    ]
    assert list(window_entropies(text, 20)) == pytest.approx(expected)
    assert list(window_entropies("short", 20)) == []


def test_detects_high_entropy_strings_by_character_class():
    upper_hex = "9F3B7C1E3D8A2F6B4C9E7D1A3B8F"
    padded = "z" * 200 + RANDOM_STRING + "z" * 200
    assert found(f"😀 {RANDOM_STRING}, {upper_hex} and ZK7Q2MXW9TB4LPV8NYC3.") == [
        ("entropy_base64", RANDOM_STRING),
        ("entropy_base32", upper_hex),
        ("entropy_base32", "ZK7Q2MXW9TB4LPV8NYC3"),
    ]
    assert found("9f3B7c1E3d8A9f3B7c1E3d8A") == [
        ("entropy_hex", "9f3B7c1E3d8A9f3B7c1E3d8A")
    ]
    assert found(padded) == [("entropy_base64", padded)]


@pytest.mark.parametrize("length", [16, 19, 23, 24, 32])
@pytest.mark.parametrize(
    "letters",
    [ascii_letters, ascii_lowercase, ascii_uppercase],
    ids=["mixed", "lower", "upper"],
)
def test_detects_full_span_of_short_and_lowercase_tokens(letters, length):
    # The tokens are synthetic.
    rng = Random(3)
    tokens = ["".join(rng.choices(letters + digits, k=length)) for _ in range(1000)]
    assert (
        sum(
            [secret for _, secret in found(f"use {token}.")] == [token]
            for token in tokens
        )
        >= 900
    )


def test_redacts_short_tokens_but_not_long_words_or_identifiers(spark):
    # Both tokens are synthetic.
    harmless = (
        "uncopyrightables convertToJsonMap getElementsByTagName quick_brown_fox_2019"
    )
    df = documents(
        spark, [(1, f"q7ZrK2mXw9Tb4LpV k3x9q2k7vz3m8w2pq5t7xr9b {harmless}")]
    )
    assert to_tuples(redact_secrets(df).select("text")) == [
        (f"[SECRET] [SECRET] {harmless}",)
    ]


@pytest.mark.parametrize(
    "harmless",
    [
        "sha512-" + RANDOM_STRING,
        RANDOM_STRING + "EXAMPLE",
        "TheQuickBrownFoxesJumpOverLazyDogs",
        "docs/quick-brown-fox/2019",
    ],
)
def test_allow_list_suppresses_false_positives(harmless):
    assert found(harmless, SecretScanner(allow_list=()))
    spans, suppressed = SecretScanner().scan([harmless])
    assert (spans, suppressed.tolist()) == ([[]], [1])


def test_allow_list_does_not_suppress_fixed_pattern_matches():
    assert found(ACCESS_KEY, SecretScanner(allow_list=["."])) == [
        ("access", ACCESS_KEY)
    ]


def test_secret_spans_job_matches_reference_regexes(spark, tmp_path):
    keywords = ["Token", "api_KEY", "ſecret", "toKen", "secret="]
    fragments = [
        *keywords,
        "=",
        ": ",
        '"',
        " ",
        "é😀",
        "AKIA",
        "B7C2D9E",
        "0a1b2c3d",
        ".",
    ]
    rng = Random(2)
    texts = ["".join(rng.choices(fragments, k=200)) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, f"{generate_text(1, 60_000)} {ACCESS_KEY}"]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    rows = to_dicts(queries.secret_spans(spark, str(tmp_path)))
    totals = Counter()
    assert len(rows) == len(texts)
    for row in rows:
        matches = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, group, min_length)) in enumerate(
                PATTERNS.items()
            )
            for match in re.finditer(pattern, texts[row["doc_id"]] or "")
            if len(match[group]) >= min_length
        )
        spans = [span for _, _, span in matches]
        counts = Counter(span.partition(":")[0] for span in spans)
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            counts[kind] for kind in PATTERNS
        ]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span.partition(":")[0] in PATTERNS
        ] == spans
        totals += counts
    assert set(totals) == set(PATTERNS)


def test_redaction_masks_each_secret_once_and_preserves_other_data(spark):
    text_with_secrets = (
        f"é password = '0123456789abcdef01' {ACCESS_KEY} {RANDOM_STRING}"
    )
    df = documents(
        spark,
        [
            (1, text_with_secrets),
            (1, text_with_secrets),
            (None, ACCESS_KEY),
            *((2, text) for text in EDGE_CASE_TEXTS[:-1]),
        ],
    )
    redacted_df = redact_secrets(df)
    assert redacted_df.columns == df.columns
    redacted_row = (1, "é password = '[SECRET]' [SECRET] [SECRET]")
    expected = [
        redacted_row,
        redacted_row,
        (None, "[SECRET]"),
        *((2, text) for text in EDGE_CASE_TEXTS[:-1]),
    ]
    assert_same_rows(redacted_df.select("doc_id", "text"), expected)
    assert find_secrets(redacted_df).filter("size(spans) > 0").isEmpty()


def test_handles_empty_input_and_invalid_utf8(spark):
    assert to_tuples(find_secrets(documents(spark, []))) == []
    invalid_utf8_df = spark.sql(
        f"SELECT 1L AS doc_id, concat(string(X'FF'), '{ACCESS_KEY}') AS text"
    )
    assert to_tuples(find_secrets(invalid_utf8_df).selectExpr("spans.start")) == [
        ([1],)
    ]
