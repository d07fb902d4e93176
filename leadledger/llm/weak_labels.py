"""Labels from labelers that overlap and err: reliability estimates, and a scorer trained on them."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def parse_votes(patterns: Sequence[str]) -> np.ndarray:
    """Vote patterns written as ``1``, ``0`` and ``-`` (no opinion), one character per labeler."""
    return np.array([["01".find(vote) for vote in pattern] for pattern in patterns])


def estimate_labels(votes: np.ndarray, counts: np.ndarray, start: np.ndarray | None = None,
                    rounds: int = 100) -> np.ndarray:
    """Probability that each vote pattern belongs to the positive class, by expectation maximisation.

    ``votes`` has a row per pattern and a column per labeler (1, 0, or -1 for no opinion);
    ``counts`` says how often the pattern occurs. Starts from the probabilities ``start``, else from
    the share of positive votes; one imagined vote each way keeps the reliabilities off 0 and 1.
    """
    said = votes >= 0
    truth = start if start is not None else ((votes == 1).sum(axis=1) + 0.5) / (said.sum(axis=1) + 1)
    for _ in range(rounds):
        odds = np.log((counts @ truth + 1) / (counts @ (1 - truth) + 1))
        scores = np.full(len(votes), odds)
        for k in range(votes.shape[1]):
            weight = counts * said[:, k]
            yes = votes[:, k] == 1
            # How often the labeler says yes to the positive class, and to the other.
            hit = ((weight * truth) @ yes + 1) / (weight @ truth + 2)
            false = ((weight * (1 - truth)) @ yes + 1) / (weight @ (1 - truth) + 2)
            scores += said[:, k] * np.where(yes, np.log(hit / false), np.log((1 - hit) / (1 - false)))
        truth = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
    return truth


def fit_logistic(rows: np.ndarray, labels: np.ndarray, importance: np.ndarray, steps: int = 500,
                 rate: float = 2.0, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic scorer for labels from 0 to 1, by gradient descent from zero."""
    share = (importance / importance.sum()).astype(rows.dtype)
    labels = labels.astype(rows.dtype)
    weights = np.zeros(rows.shape[1], rows.dtype)
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-rows @ weights))
        weights -= rate * (rows.T @ (share * (guess - labels)) + decay * weights)
    return weights
