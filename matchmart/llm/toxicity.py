"""Toxic span detection and document scoring with a word-level linear-chain conditional random field (CRF).

The CRF is trained on token labels. When only document labels are available, a token is labelled toxic if it appears
in a toxic document and its word, prefix or suffix occurs almost exclusively in toxic documents. Spans are derived
from the tokens' forward-backward marginals, and a small logistic regression maps their sums to a document score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.llm import crf
from matchmart.llm.runtime import prepare_session, sample_documents, scratch
from matchmart.llm.text import (
    ALPHANUMERIC,
    HashedWords,
    decode_texts,
    list_array,
    hash_multipliers,
    map_text_batches,
    batch_slices,
    struct_array,
    segment_sums,
    text_bytes,
)

# Token features are the word and its prefixes and suffix of these lengths, hashed into 2**FEATURE_BITS buckets.
PREFIX_LENGTHS = (4, 5, 6, 7)
SUFFIX_LENGTH = 4
FEATURE_BITS = 21

# A feature is a toxicity cue if its lift in toxic documents exceeds this minimum and is statistically significant.
CUE_MIN_LIFT = 30
CUE_RISK_THRESHOLD = 0.05

MIN_UPDATES = 120
LEARNING_RATE = 1.0
# Fraction of features dropped in each update, so that unseen words can be recognised from a few shared features.
DROPOUT = 0.4

_NON_TOXIC_HEAD = (-10.0, 0.0, 0.0, 0.0)


class Example(NamedTuple):
    """A labelled text. `spans` holds toxic (start, end) code point offsets, or None if only the label is known."""

    text: str
    toxic: bool
    spans: Sequence[tuple[int, int]] | None = None


class _TokenBatch:
    """A tokenised batch: its words, their feature indices, and a mask of adjacent tokens in the same text."""

    def __init__(self, texts: Sequence[str]):
        self.words = words = HashedWords(texts, ALPHANUMERIC)
        affix_bounds = [
            (words.starts, np.minimum(words.starts + length, words.ends))
            for length in PREFIX_LENGTHS
        ]
        affix_bounds.append(
            (np.maximum(words.ends - SUFFIX_LENGTH, words.starts), words.ends)
        )
        hashes = np.stack(
            [words.hashes, *(words.hashes_between(*bounds) for bounds in affix_bounds)]
        )
        self.slots = (
            (hashes * hash_multipliers(len(hashes))[:, None]) >> (64 - FEATURE_BITS)
        ).view(np.int64)
        self.chained = words.remaining[:-1] > 1


@dataclass(frozen=True)
class ToxicityModel:
    """CRF parameters (`weights`, `bias`, `coupling`) and a logistic `head` that scores documents from marginals."""

    weights: np.ndarray
    bias: float
    coupling: float
    head: Sequence[float] = _NON_TOXIC_HEAD

    @classmethod
    def fit(cls, examples: Sequence[Example], toxic_fraction: float) -> ToxicityModel:
        """Train on examples sampled from a corpus in which `toxic_fraction` of the documents are toxic."""
        examples = list(_drop_near_duplicates(examples))
        batches = [
            examples[batch_slice]
            for batch_slice in batch_slices([example.text for example in examples])
        ]
        model = _fit_crf(batches, _find_cue_features(batches))
        features = [model.evidence(_tokenize_batch(batch))[0] for batch in batches]
        labels = np.array([example.toxic for example in examples], bool)
        return (
            replace(model, head=_fit_head(np.vstack(features), labels, toxic_fraction))
            if labels.any()
            else model
        )

    def marginals(self, tokens: _TokenBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the probability that each token is toxic, and that both tokens of each adjacent pair are."""
        scores = (
            self.weights.take(tokens.slots).sum(axis=0, dtype=np.float64) + self.bias
        )
        return crf.marginals(scores, self.coupling * tokens.chained)

    def evidence(self, tokens: _TokenBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the head's input features for each text, and the token marginals.

        Marginals are squared before summing so that low probabilities don't accumulate in long texts.
        """
        probs, _ = self.marginals(tokens)
        mass = segment_sums(probs**2, tokens.words.bounds)
        mass_per_100_tokens = 100 * mass / np.maximum(np.diff(tokens.words.bounds), 1)
        return (
            np.column_stack(
                [
                    np.ones(len(mass)),
                    np.tanh(mass),
                    np.log1p(mass),
                    np.tanh(mass_per_100_tokens),
                ]
            ),
            probs,
        )

    def tag(self, texts: Sequence[str]) -> pa.Array:
        """Return each text's score and spans. A span is a run of words with a toxic probability of at least 0.5."""
        tokens = _TokenBatch(texts)
        words, (features, probs) = tokens.words, self.evidence(tokens)
        is_toxic = probs >= 0.5
        continues_span = is_toxic[:-1] & is_toxic[1:] & tokens.chained
        first_tokens = np.flatnonzero(
            is_toxic & ~np.concatenate(([False], continues_span))
        )
        last_tokens = np.flatnonzero(
            is_toxic & ~np.concatenate((continues_span, [False]))
        )
        text_offsets = words.text_bounds[words.owners[first_tokens]]
        spans = struct_array(
            start=(words.starts[first_tokens] - text_offsets).astype(np.int32),
            end=(words.ends[last_tokens] - text_offsets).astype(np.int32),
            probability=np.maximum.reduceat(probs, first_tokens).round(6),
        )
        scores = _sigmoid(features @ self.head).round(9) * (np.diff(words.bounds) > 0)
        return struct_array(
            score=scores,
            spans=list_array(spans, np.searchsorted(first_tokens, words.bounds)),
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    spans_column: str | None = None,
    sample_size: int = 4_000,
    sample_bytes: int = 8 * 1024 * 1024,
) -> ToxicityModel:
    """Train a toxicity model from `labels` (doc_id, toxic as 0 or 1).

    `spans_column` optionally names a nullable column of toxic (start, end) spans in `labels`.

    Each class is sampled to at most `sample_size` whole documents and `sample_bytes` in total. Null labels and ids
    are ignored, duplicates count once, and a document with conflicting labels is toxic. Without toxic examples the
    model classifies everything as non-toxic.
    """
    spans = F.col(spans_column) if spans_column else F.lit(None)
    doc_labels = labels.filter("toxic IS NOT NULL").groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic"),
        F.max(spans.cast("array<struct<start: int, end: int>>")).alias("spans"),
    )
    with scratch(prepare_session(documents.sparkSession)) as materialize:
        doc_labels = materialize(doc_labels)
        toxic, clean = (
            sample_documents(documents, doc_labels.filter(condition), sample_size)
            for condition in ("toxic", "NOT toxic")
        )
        texts = materialize(toxic.union(clean))
        sizes = texts.select("doc_id", F.octet_length("text").alias("size")).filter(
            F.col("size") <= sample_bytes
        )
        cumulative_bytes = F.sum("size").over(
            Window.partitionBy("toxic").orderBy(F.hash("doc_id"), "doc_id")
        )
        candidates = doc_labels.join(F.broadcast(sizes), "doc_id").withColumn(
            "filled", cumulative_bytes
        )
        rows = texts.join(
            F.broadcast(candidates.filter(F.col("filled") <= sample_bytes)), "doc_id"
        )
        sample = rows.select(
            F.md5(F.col("doc_id").cast("string")).alias("turn"),
            text_bytes(),
            "toxic",
            "spans",
        )
        table = sample.toArrow().sort_by("turn")
        toxic_fraction = doc_labels.selectExpr("coalesce(avg(int(toxic)), 0)").first()[
            0
        ]
    span_labels = [
        doc_spans and [(span["start"], span["end"]) for span in doc_spans]
        for doc_spans in table["spans"].to_pylist()
    ]
    return ToxicityModel.fit(
        list(
            map(
                Example,
                decode_texts(table["text"]),
                table["toxic"].to_pylist(),
                span_labels,
            )
        ),
        toxic_fraction,
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id, a score from 0 to 1, and spans (start and end in code points, max probability) for each row.

    Scores depend only on the full text, so rows with a null or duplicate doc_id are scored as usual. Null texts and
    texts without words score 0. The fixed-size model is broadcast, and no shuffle is needed.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    output_schema = (
        "score double, spans array<struct<start: int, end: int, probability: double>>"
    )
    predictions = map_text_batches(
        documents, lambda texts: broadcast_model.value.tag(texts), output_schema
    )
    return documents.select("doc_id", predictions.alias("tagged")).select(
        "doc_id", "tagged.*"
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _tokenize_batch(batch: Sequence[Example]) -> _TokenBatch:
    return _TokenBatch([example.text for example in batch])


def _drop_near_duplicates(examples: Sequence[Example]) -> Iterator[Example]:
    """Drop near-duplicates within each class using bottom-k shingle sketches. Duplicates could make any word a cue."""
    seen: set[tuple[bool, int]] = set()
    for batch_slice in batch_slices([example.text for example in examples]):
        shingle_sets = HashedWords(
            [example.text for example in examples[batch_slice]], ALPHANUMERIC
        ).shingle_sets(5)
        for example, shingles in zip(examples[batch_slice], shingle_sets):
            sketch = {(example.toxic, shingle) for shingle in shingles[:16].tolist()}
            if 2 * len(sketch & seen) < len(sketch):
                yield example
            seen |= sketch


def _find_cue_features(batches: Sequence[Sequence[Example]]) -> np.ndarray:
    """Return a boolean mask of the features that are toxicity cues. Each word counts once per document."""
    counts = np.zeros((2, 1 << FEATURE_BITS), np.int32)
    for batch in batches:
        tokens = _tokenize_batch(batch)
        doc_indices = tokens.words.owners
        unique_indices = np.unique(
            tokens.words.hashes + doc_indices.view(np.uint64), return_index=True
        )[1]
        toxic = np.array([example.toxic for example in batch], np.int64)[
            doc_indices[unique_indices]
        ]
        np.add.at(
            counts.ravel(),
            (tokens.slots[:, unique_indices] + (toxic << FEATURE_BITS)).ravel(),
            np.int32(1),
        )

    is_cue = np.zeros(counts.shape[1], bool)
    total_clean, total_toxic = counts.sum(axis=1)
    if total_clean and total_toxic:
        candidates = np.flatnonzero(
            counts[1] > np.float32(CUE_MIN_LIFT * total_toxic / total_clean) * counts[0]
        )
        clean, toxic = counts[:, candidates]
        support = clean + toxic
        base_rate = total_toxic / (total_clean + total_toxic)
        # Chernoff bound on the observed class split, Bonferroni-corrected over features with at least the same support.
        log_likelihood_ratio = toxic * np.log(toxic / support / base_rate)
        log_likelihood_ratio += clean * np.log(
            np.maximum(clean, 1) / support / (1 - base_rate)
        )
        num_comparisons = np.cumsum(np.bincount(counts[0] + counts[1])[::-1])[::-1][
            support
        ]
        is_cue[
            candidates[
                log_likelihood_ratio > np.log(num_comparisons / CUE_RISK_THRESHOLD)
            ]
        ] = True
    return is_cue


def _build_token_labels(
    batch: Sequence[Example], tokens: _TokenBatch, is_cue: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return token labels and a loss mask that excludes toxic texts in which no token is labelled toxic."""
    words = tokens.words
    labels = is_cue[tokens.slots].any(axis=0)
    loss_mask = np.ones(len(words), bool)
    for index, example in enumerate(batch):
        doc_slice = slice(*words.bounds[index : index + 2])
        text_offset = words.text_bounds[index]
        if example.spans is not None or not example.toxic:
            labels[doc_slice] = False
        for start, end in example.spans or ():
            labels[doc_slice] |= (words.starts[doc_slice] < text_offset + end) & (
                words.ends[doc_slice] > text_offset + start
            )
        loss_mask[doc_slice] = not example.toxic or labels[doc_slice].any()
    return labels, loss_mask


def _fit_crf(batches: Sequence[Sequence[Example]], is_cue: np.ndarray) -> ToxicityModel:
    """Maximise the conditional likelihood with mini-batch AdaGrad, training for at least one epoch."""
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    gradient = np.zeros(1 << FEATURE_BITS, np.float32)
    grad_sq_sums = np.full(1 << FEATURE_BITS, 0.1, np.float32)
    chain_params = np.array([-6.0, 0.0])
    chain_grad_sq_sums = np.ones(2)
    rng, dropout_index = np.random.default_rng(0), 0
    for batch in islice(cycle(batches), max(MIN_UPDATES, len(batches))):
        tokens = _tokenize_batch(batch)
        labels, loss_mask = _build_token_labels(batch, tokens, is_cue)
        tokens.slots[rng.random(tokens.slots.shape) < DROPOUT] = dropout_index
        token_probs, pair_probs = ToxicityModel(weights, *chain_params).marginals(
            tokens
        )
        errors = (labels - token_probs) * loss_mask
        pair_errors = ((labels[:-1] & labels[1:]) - pair_probs) * (
            tokens.chained & loss_mask[1:]
        )

        feature_indices = tokens.slots.ravel()
        np.add.at(
            gradient,
            feature_indices,
            np.tile(errors.astype(np.float32), len(tokens.slots)),
        )
        feature_grads = gradient[feature_indices]
        grad_sq_sums[feature_indices] = scales = (
            grad_sq_sums[feature_indices] + feature_grads**2
        )
        weights[feature_indices] += LEARNING_RATE * feature_grads / np.sqrt(scales)
        gradient[feature_indices] = weights[dropout_index] = 0

        chain_grads = np.array([errors.sum(), pair_errors.sum()])
        chain_grad_sq_sums += chain_grads**2
        chain_params += LEARNING_RATE * chain_grads / np.sqrt(chain_grad_sq_sums)
    return ToxicityModel(weights, *chain_params)


def _fit_head(
    features: np.ndarray, labels: np.ndarray, toxic_fraction: float
) -> np.ndarray:
    """Fit a ridge logistic regression by Newton's method, reweighting classes to match their corpus proportions."""
    head = np.zeros(features.shape[1])
    sample_weights = np.where(
        labels,
        toxic_fraction / labels.mean(),
        (1 - toxic_fraction) / max(1 - labels.mean(), 1e-9),
    )
    ridge = 0.1 * np.eye(len(head))
    for _ in range(25):
        probs = _sigmoid(features @ head)
        hessian = (
            features.T @ (features * (sample_weights * probs * (1 - probs))[:, None])
            + ridge
        )
        head += np.linalg.solve(
            hessian, features.T @ (sample_weights * (labels - probs)) - ridge @ head
        )
    return head
