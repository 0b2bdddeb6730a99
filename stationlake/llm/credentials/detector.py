"""Train the network on labeled findings, calibrate it, and select its decision threshold."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from stationlake.llm.credentials.network import (
    CONTEXT_AFTER,
    CONTEXT_BEFORE,
    CharacterNetwork,
    Window,
    sigmoid,
)
from stationlake.llm.support.samples import bounded_sample

MAX_FINDINGS = 20_000

# Hold out every nth finding of each class for calibration.
_HOLD_OUT_EVERY = 4


@dataclass(frozen=True)
class Detector:
    """A trained network with its Platt scaling coefficients and probability threshold."""

    network: CharacterNetwork
    slope: float
    intercept: float
    threshold: float

    def probabilities(self, windows: Sequence[Window]) -> np.ndarray:
        return sigmoid(self.slope * self.network.logits(windows) + self.intercept)


def platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept of a logistic fit to labels smoothed as in Platt (1999)."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([logits, np.ones(len(logits))])
    coefficients = np.zeros(2)
    for _ in range(50):
        fitted = sigmoid(design @ coefficients)
        hessian = (design.T * fitted * (1 - fitted)) @ design + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design.T @ (targets - fitted))
    return float(coefficients[0]), float(coefficients[1])


def recall_threshold(secret_probabilities: np.ndarray, min_recall: float) -> float:
    """Return a threshold of 0.5, lowered as needed for an expected recall of ``min_recall``.

    An unseen secret scores below the kth lowest of n held-out secrets with probability k / (n + 1).
    """
    k = int((1 - min_recall) * (len(secret_probabilities) + 1))
    return float(min(0.5, *np.sort(secret_probabilities)[max(k - 1, 0) :]))


def train_detector(
    findings: DataFrame,
    min_recall: float = 0.99,
    max_findings: int = MAX_FINDINGS,
    epochs: int = 6,
    seed: int = 0,
) -> Detector:
    """Train on rows of ``before``, ``value``, ``after`` and the boolean label ``is_secret``.

    Rows are deduplicated and sampled by hash down to at most ``max_findings``. Rows with a null
    value or label are dropped, and null context is treated as an empty string.
    """
    if not 0 < min_recall <= 1:
        raise ValueError("A recall is above 0 and at most 1")
    valid_findings = findings.dropna(subset=["value", "is_secret"]).selectExpr(
        f"right(coalesce(before, ''), {CONTEXT_BEFORE}) AS before",
        "value",
        f"left(coalesce(after, ''), {CONTEXT_AFTER}) AS after",
        "is_secret",
    )
    rows = bounded_sample(valid_findings.distinct(), max_findings, seed)
    windows = [Window(row.before, row.value, row.after) for row in rows]
    labels = np.array([row.is_secret for row in rows], bool)
    if min(labels.sum(), (~labels).sum()) < 2:
        raise ValueError(
            "Training needs at least two secrets and two harmless findings"
        )

    holdout_idx = np.concatenate(
        [np.flatnonzero(mask)[::_HOLD_OUT_EVERY] for mask in (labels, ~labels)]
    )
    train_idx = np.setdiff1d(np.arange(len(rows)), holdout_idx)
    network = CharacterNetwork(seed)
    network.fit([windows[i] for i in train_idx], labels[train_idx], epochs)
    logits = network.logits([windows[i] for i in holdout_idx])
    holdout_labels = labels[holdout_idx]
    slope, intercept = platt_scaling(logits, holdout_labels)
    threshold = recall_threshold(
        sigmoid(slope * logits[holdout_labels] + intercept), min_recall
    )
    return Detector(network, slope, intercept, threshold)
