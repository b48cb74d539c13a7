"""Exact batched inference for a linear-chain conditional random field (CRF) with binary labels.

A label sequence's score is the sum of the `emission_scores` of its positive tokens and the `transition_scores`
between adjacent positive tokens. With binary labels, one score represents the whole transition matrix. A transition
score of 0 separates two sequences.
"""

from __future__ import annotations

import numpy as np

# Clip scores to prevent overflow in products. Beyond this limit, probabilities already saturate in double precision.
_MAX_LOG_ODDS = 60.0


def marginals(
    emission_scores: np.ndarray, transition_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward to get the marginal probability that each token, and each adjacent pair, is positive."""
    if not len(emission_scores):
        return np.zeros(0), np.zeros(0)
    odds = np.exp(np.clip(emission_scores, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    transitions = np.exp(transition_scores)
    forward = _forward_messages(odds[:-1], transitions)
    backward = _forward_messages(odds[:0:-1], transitions[::-1])[::-1]
    left = (odds * forward)[:-1]
    right = (odds * backward)[1:]
    unary = odds * forward * backward
    pairwise = left * right * transitions
    return unary / (1 + unary), pairwise / (1 + left + right + pairwise)


def _forward_messages(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute each token's forward message, the factor by which all earlier tokens scale its odds.

    The recurrence is m' = (transition * odds * m + 1) / (odds * m + 1).
    """
    return np.concatenate(
        ([1.0], _scan_mobius_maps(transitions * odds, np.ones(len(odds)), odds))
    )


def _scan_mobius_maps(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Compute a prefix scan of the Mobius maps x -> (a * x + b) / (c * x + 1), starting from x = 1.

    These maps are closed under composition. Composing adjacent pairs halves the problem, so the recurrence takes
    O(log n) vectorized operations instead of one Python iteration per token.
    """
    values = np.empty(len(a))
    if len(a) > 1:
        (a1, b1, c1), (a2, b2, c2) = (coeffs[:-1:2] for coeffs in (a, b, c)), (
            coeffs[1::2] for coeffs in (a, b, c)
        )
        scale = 1 / (c2 * b1 + 1)
        values[1::2] = _scan_mobius_maps(
            (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
        )
    previous_values = np.concatenate(([1.0], values[1:-1:2]))
    values[::2] = (a[::2] * previous_values + b[::2]) / (c[::2] * previous_values + 1)
    return values
