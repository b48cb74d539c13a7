"""A text quality classifier trained by positive-unlabelled (PU) learning, which needs no negative examples.

The class prior (the fraction of good text in the corpus) is estimated from the scores of trusted and unlabelled
documents (best-bin estimation, Garg et al., 2021). The negative-class risk is the loss on unlabelled text minus the
positive-class contribution, constrained to be at least zero (non-negative risk, Kiryo et al., 2017).

All documents are treated as unlabelled. The corpus is split into random shards of bounded size, the executors fit
each shard against the trusted documents, and the results are averaged (Zhang, Duchi and Wainwright, 2013).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.runtime import hash_sample, prepare_session, scratch
from matchmart.llm.text import (
    WHITESPACE_DELIMITED,
    HashedWords,
    character_class,
    list_array,
    map_text_batches,
    segment_sums,
)
from matchmart.operators.skew import get_shuffle_partitions

ArrayPair = tuple[np.ndarray, np.ndarray]
Statistic = Callable[[np.ndarray], np.ndarray]

# Each character is assigned to the last class it matches; unmatched characters count as symbols.
CHARACTER_CLASSES = {
    "letters": r"[\p{L}\p{M}]",
    "capitals": r"\p{Lu}",
    "digits": r"\p{N}",
    "spaces": r"\s",
    "line_ends": r"\n",
    "punctuation": r"""[.,;:'"()\p{Pd}\p{Pi}\p{Pf}]""",
    "exclamations": "[!?]",
}
FEATURES = (
    "symbols",
    *CHARACTER_CLASSES,
    "words_without_a_leading_letter",
    "words_with_a_trailing_symbol",
    "short_words",
    "doubled_words",
    "repeated_words",
    "repeated_trigrams",
    "log_word_length",
    "log_words",
)

RAMPS_PER_FEATURE = 6
STEPS = 300
LEARNING_RATE = 0.1
WEIGHT_DECAY = 1.0
# Maximum probability that the class prior estimate falls outside its error bound.
PRIOR_RISK = 0.1
MIN_SHARD_SIZE = 100


def text_features(texts: Sequence[str]) -> np.ndarray:
    """Compute FEATURES over each full text: character and word ratios, and two log sizes. All 0 if it has no words."""
    words = HashedWords(texts, WHITESPACE_DELIMITED)
    n_classes = len(CHARACTER_CLASSES) + 1
    classes = _character_class_table().take(words.points)
    text_ranges = zip(words.text_bounds[:-1], words.text_bounds[1:] - 1)
    char_counts = np.array(
        [
            np.bincount(classes[start:end], minlength=n_classes)
            for start, end in text_ranges
        ]
    )

    def is_in_classes(codes: np.ndarray, *names: str) -> np.ndarray:
        return np.isin(np.arange(n_classes), [FEATURES.index(name) for name in names])[
            codes
        ]

    n_words = np.diff(words.bounds)
    lengths = words.ends - words.starts
    word_masks = [
        ~is_in_classes(classes[words.starts], "letters", "capitals"),
        is_in_classes(classes[words.ends - 1], "symbols", "exclamations"),
        lengths <= 3,
        (words.hashes == np.roll(words.hashes, -1)) & (words.remaining > 1),
    ]
    counts = [segment_sums(mask, words.bounds) for mask in word_masks]
    for size in (1, 3):
        counts.append(
            np.maximum(
                n_words
                - size
                + 1
                - [len(shingles) for shingles in words.shingle_sets(size)],
                0,
            )
        )
    per_word = (
        np.column_stack([*counts, segment_sums(lengths, words.bounds)])
        / np.maximum(n_words, 1)[:, None]
    )
    char_ratios = char_counts / np.maximum(char_counts.sum(axis=1, keepdims=True), 1)
    features = np.column_stack(
        [char_ratios, per_word[:, :-1], np.log1p(per_word[:, -1]), np.log1p(n_words)]
    )
    return features * (n_words > 0)[:, None]


@dataclass(frozen=True)
class QualityModel:
    """An additive model: a piecewise linear function of each feature over the range seen in training.

    `prior` is the estimated fraction of good documents in the corpus.
    """

    lows: np.ndarray
    spans: np.ndarray
    weights: np.ndarray
    prior: float

    @classmethod
    def undecided(cls) -> QualityModel:
        """Return an untrained model that scores every text containing words as 0.5."""
        n_features = len(FEATURES)
        return cls(
            np.zeros(n_features),
            np.ones(n_features),
            np.zeros(n_features * RAMPS_PER_FEATURE + 1),
            0.5,
        )

    @classmethod
    def fit(
        cls,
        positives: np.ndarray,
        mean_over_shards: Callable[[Statistic], np.ndarray],
        prior: float | None = None,
    ) -> QualityModel:
        """Fit the model by minimising the non-negative risk, given the features of trusted texts.

        `mean_over_shards` computes a statistic on the features of each unlabelled shard and averages the results.
        """

        def compute_min_max(shard: np.ndarray) -> np.ndarray:
            combined = np.vstack([positives, shard])
            return np.concatenate([combined.min(axis=0), combined.max(axis=0)])

        lows, highs = np.split(mean_over_shards(compute_min_max), 2)
        spans = np.maximum(highs - lows, 1e-3)
        to_basis = partial(_ramp_basis, lows=lows, spans=spans)
        if prior is None:
            prior = mean_over_shards(
                lambda shard: np.array(
                    [_estimate_prior(to_basis(positives), to_basis(shard))]
                )
            ).item()
        weights = mean_over_shards(
            lambda shard: _minimise_risk(to_basis(positives), to_basis(shard), prior)
        )
        return cls(lows, spans, weights, prior)

    def score_features(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of features."""
        return _sigmoid(
            (_ramp_basis(features, self.lows, self.spans) * self.weights).sum(axis=1)
        )

    def column(self, documents: DataFrame) -> Column:
        """Return a column with each document's quality score. A null text or one without words scores 0."""

        def score(texts: list[str]) -> pa.Array:
            features = text_features(texts)
            return pa.array(self.score_features(features) * features.any(axis=1))

        return map_text_batches(documents, score, "double")


def fit_quality(
    documents: DataFrame,
    trusted: DataFrame,
    sample_size: int = 10_000,
    prior: float | None = None,
    shard_size: int = 10_000,
) -> QualityModel:
    """Train a model using documents whose doc_id is in `trusted` as positives and all documents as unlabelled data.

    At most `sample_size` trusted documents are used, and only their features are collected to the driver. The risk
    and the `prior` (unless given) are estimated over the whole corpus, with about `shard_size` documents per task.
    Documents are deduplicated by doc_id; rows with a null doc_id or no words are ignored. Returns the `undecided`
    model if there are fewer than two trusted documents.
    """
    if shard_size < MIN_SHARD_SIZE:
        raise ValueError(f"A shard needs at least {MIN_SHARD_SIZE} documents")

    def extract_features(texts: list[str]) -> pa.Array:
        features = text_features(texts).astype(np.float32)
        return list_array(features.ravel(), np.arange(len(texts) + 1) * len(FEATURES))

    doc_features = documents.select(
        "doc_id",
        map_text_batches(documents, extract_features, "array<float>").alias("features"),
    )
    valid_features = doc_features.filter(
        "doc_id IS NOT NULL AND array_max(features) > 0"
    )
    with scratch(prepare_session(documents.sparkSession)) as materialize:
        corpus = materialize(
            valid_features.groupBy("doc_id").agg(F.max("features").alias("features"))
        )
        positive_ids = materialize(
            corpus.select("doc_id").join(trusted.select("doc_id").distinct(), "doc_id")
        )
        positives = _to_feature_matrix(
            corpus.join(
                F.broadcast(hash_sample(positive_ids, sample_size)), "doc_id"
            ).toArrow()
        )
        if len(positives) < 2:
            return QualityModel.undecided()
        shards = math.ceil(corpus.count() / shard_size)
        return QualityModel.fit(
            positives, partial(_mean_over_shards, corpus, shards), prior
        )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return doc_id and a score from 0 to 1 for every input row, including rows with a null or duplicate doc_id.

    The score depends only on the document's full text. A null text or one without words scores 0.
    """
    return documents.select("doc_id", model.column(documents).alias("score"))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep rows that score at least `threshold`, with all their columns, in a single map-only pass."""
    return documents.filter(model.column(documents) >= threshold)


def _to_feature_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows.sort_by("doc_id")["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )


def _mean_over_shards(
    corpus: DataFrame, shards: int, statistic: Statistic
) -> np.ndarray:
    """Hash documents into shards and average a per-shard statistic. Decimals make the sum order-independent."""

    def compute_statistic(rows: pa.Table) -> pa.Table:
        values = statistic(_to_feature_matrix(rows)).astype(np.float64)
        return pa.table({"place": np.arange(len(values)), "value": values})

    sharded = corpus.withColumn("shard", F.pmod(F.hash("doc_id"), F.lit(shards)))
    repartitioned = sharded.repartitionById(
        min(shards, get_shuffle_partitions(corpus.sparkSession)), "shard"
    )
    values = repartitioned.groupBy("shard").applyInArrow(
        compute_statistic, "place long, value double"
    )
    means = values.groupBy("place").agg(
        F.expr("double(avg(cast(value AS decimal(24, 12)))) AS mean")
    )
    return means.toArrow().sort_by("place")["mean"].to_numpy()


@cache
def _character_class_table() -> np.ndarray:
    class_masks = [character_class(pattern) for pattern in CHARACTER_CLASSES.values()]
    table = np.zeros(len(class_masks[0]), np.uint8)
    for code, mask in enumerate(class_masks, start=1):
        table[mask] = code
    return table


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _logistic_loss(margins: np.ndarray) -> ArrayPair:
    """Return the logistic loss of each margin against the negative label, and its derivative."""
    return np.logaddexp(0, margins), _sigmoid(margins)


def _sigmoid_loss(margins: np.ndarray) -> ArrayPair:
    """Return the sigmoid loss and its derivative, scaled to match the slope of `_logistic_loss` at 0."""
    probabilities = _sigmoid(margins)
    return 2 * probabilities, 2 * probabilities * (1 - probabilities)


def _risk_gradients(
    loss: Callable[[np.ndarray], ArrayPair],
    prior: float,
    on_good: np.ndarray,
    on_mixed: np.ndarray,
) -> ArrayPair:
    """Return the non-negative risk gradients for the positive (`on_good`) and unlabelled (`on_mixed`) margins."""
    (positive_losses, positive_grads), (unlabelled_losses, unlabelled_grads) = loss(
        on_good
    ), loss(on_mixed)
    if unlabelled_losses.mean() < prior * positive_losses.mean():
        # The true negative-class risk can't be below zero, so the model is overfitting: do gradient ascent on that term.
        return prior * positive_grads, -unlabelled_grads
    return -prior * (loss(-on_good)[1] + positive_grads), unlabelled_grads


def _ramp_basis(
    features: np.ndarray, lows: np.ndarray, spans: np.ndarray
) -> np.ndarray:
    """Expand each feature into piecewise linear ramps over equal-width bins of its range, and add an intercept."""
    scaled = ((features - lows) / spans * RAMPS_PER_FEATURE).astype(np.float32)
    ramps = np.clip(
        scaled[:, :, None] - np.arange(RAMPS_PER_FEATURE, dtype=np.float32), 0, 1
    )
    return np.column_stack(
        [ramps.reshape(len(features), -1), np.ones(len(features), np.float32)]
    )


def _estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the class prior as the ratio of unlabelled to positive tail mass above a score only positives reach.

    Half of each sample trains a classifier to separate the two; the other half selects the threshold with the best
    error bound.
    """
    weights = _run_adam(
        positives[::2],
        unlabelled[::2],
        lambda on_good, on_mixed: (_sigmoid(on_good) - 1, _sigmoid(on_mixed)),
    )
    positive_scores = np.sort(positives[1::2] @ weights)
    unlabelled_scores = np.sort(unlabelled[1::2] @ weights)
    positive_tail, unlabelled_tail = (
        1 - np.searchsorted(scores, positive_scores) / len(scores)
        for scores in (positive_scores, unlabelled_scores)
    )
    error = sum(
        np.sqrt(np.log(4 / PRIOR_RISK) / (2 * len(scores)))
        for scores in (positive_scores, unlabelled_scores)
    )
    best = np.argmin((unlabelled_tail + error) / positive_tail)
    return float(np.clip(unlabelled_tail[best] / positive_tail[best], 0.01, 0.99))


def _minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the weights that minimise the non-negative risk on one shard.

    Training starts with the convex logistic loss so that all shards converge to the same basin. It then fine-tunes
    with the bounded sigmoid loss, as an error in the prior would otherwise have unbounded influence on ambiguous texts.
    """
    weights = _run_adam(
        positives, unlabelled, partial(_risk_gradients, _logistic_loss, prior)
    )
    return _run_adam(
        positives,
        unlabelled,
        partial(_risk_gradients, _sigmoid_loss, prior),
        start=weights,
    )


def _run_adam(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    gradient_fn: Callable[..., ArrayPair],
    start: np.ndarray | None = None,
) -> np.ndarray:
    """Fit a linear model with Adam. `gradient_fn` returns the loss gradients with respect to both samples' margins."""
    centre = np.append(positives[:, :-1].mean(axis=0), np.float32(0))
    positives = positives - centre
    unlabelled = unlabelled - centre
    weights, first_moment, second_moment = np.zeros((3, positives.shape[1]), np.float32)
    if start is not None:
        weights[:] = start
        weights[-1] += centre @ weights
    for step in range(1, STEPS + 1):
        positive_grads, unlabelled_grads = gradient_fn(
            positives @ weights, unlabelled @ weights
        )
        gradient = positive_grads @ positives / len(
            positives
        ) + unlabelled_grads @ unlabelled / len(unlabelled)
        gradient[:-1] += WEIGHT_DECAY / len(positives) * weights[:-1]
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-3)
        )
        weights -= LEARNING_RATE * (1 - step / STEPS) * direction
    weights[-1] -= centre @ weights
    return weights.astype(np.float64)
