"""A small character-level convolutional network that scores a candidate in its context.

Characters are embedded and convolved. The activations are max- and mean-pooled over three regions
(left context, candidate and right context), and a dense layer maps them to a single logit.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from stationlake.llm.support.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
)

CONTEXT_BEFORE = 28
CONTEXT_AFTER = 8

_ALPHABET_SIZE = 129
_N_REGIONS = 3
_EMBEDDING_DIM = 12
_KERNEL_RADIUS = 2
_N_FILTERS = 32
_HIDDEN_DIM = 32
_KERNEL_OFFSETS = range(-_KERNEL_RADIUS, _KERNEL_RADIUS + 1)

# Longer candidates are split into slices and take the maximum score across those slices.
_SLICE_CHARS = 256
_INFERENCE_BATCH_SIZE = 256
_TRAINING_BATCH_SIZE = 32
_LEARNING_RATE = 0.01


class Window(NamedTuple):
    """A candidate ``value`` with its surrounding context."""

    before: str
    value: str
    after: str

    @classmethod
    def around(cls, text: str, start: int, end: int) -> Window:
        before = text[max(start - CONTEXT_BEFORE, 0) : start]
        return cls(before, text[start:end], text[end : end + CONTEXT_AFTER])

    def slices(self) -> list[Window]:
        """Split the value into near-equal slices of bounded length, each with the same context."""
        step = len(self.value) // (len(self.value) // _SLICE_CHARS + 1) + 1
        parts = (
            self.value[i : i + step] for i in range(0, max(len(self.value), 1), step)
        )
        return [self._replace(value=part) for part in parts]


def _encode_windows(windows: Sequence[Window]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated character IDs of all windows and the length of each region.

    Each of the three regions has its own ID range. Padding keeps the convolution kernel from
    crossing into the next window.
    """
    regions = [
        region
        for before, value, after in windows
        for region in (
            before[-CONTEXT_BEFORE:].rjust(CONTEXT_BEFORE + _KERNEL_RADIUS, "\0"),
            value or "\0",
            after[:CONTEXT_AFTER].ljust(CONTEXT_AFTER + _KERNEL_RADIUS, "\0"),
        )
    ]
    lengths = np.array(list(map(len, regions)))
    code_points = np.frombuffer("".join(regions).encode("utf-32-le"), np.uint32)
    region = lengths_to_parent_indices(lengths) % _N_REGIONS
    return (
        region * _ALPHABET_SIZE + np.minimum(code_points, _ALPHABET_SIZE - 1),
        lengths,
    )


class _ForwardPass:
    """The activations for a batch of windows, cached for backpropagation."""

    def __init__(
        self, weights: dict[str, np.ndarray], windows: Sequence[Window]
    ) -> None:
        self.weights = weights
        self.symbols, self.lengths = _encode_windows(windows)
        embedded = weights["embedding"][self.symbols]
        self.patches = np.hstack(
            [np.roll(embedded, shift, axis=0) for shift in _KERNEL_OFFSETS]
        )
        self.responses = np.maximum(
            self.patches @ weights["filters"] + weights["filter_bias"], 0
        )
        starts = lengths_to_offsets(self.lengths)[:-1]
        self.sizes = self.lengths.astype(np.float32)[:, None]
        self.peaks = np.maximum.reduceat(self.responses, starts)
        means = np.add.reduceat(self.responses, starts) / self.sizes
        region_features = np.hstack([self.peaks, means, np.log(self.sizes / 16)])
        self.pooled = region_features.reshape(len(windows), -1)
        self.hidden = np.maximum(
            self.pooled @ weights["dense"] + weights["dense_bias"], 0
        )
        self.logits = self.hidden @ weights["output"] + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagate the loss gradient from the logits and return each weight's gradient."""
        d_hidden = np.outer(d_logits, self.weights["output"]) * (self.hidden > 0)
        d_pooled = (d_hidden @ self.weights["dense"].T).reshape(len(self.lengths), -1)
        region = lengths_to_parent_indices(self.lengths)
        d_responses = d_pooled[region, :_N_FILTERS] * (
            self.responses == self.peaks[region]
        )
        d_responses += (d_pooled[:, _N_FILTERS:-1] / self.sizes)[region]
        d_responses *= self.responses > 0
        d_patches = np.hsplit(
            d_responses @ self.weights["filters"].T, len(_KERNEL_OFFSETS)
        )
        d_embedded = sum(
            np.roll(part, -shift, axis=0)
            for shift, part in zip(_KERNEL_OFFSETS, d_patches)
        )
        d_embedding = [
            np.bincount(self.symbols, part, _N_REGIONS * _ALPHABET_SIZE)
            for part in d_embedded.T
        ]
        return {
            "embedding": np.column_stack(d_embedding),
            "filters": self.patches.T @ d_responses,
            "filter_bias": d_responses.sum(axis=0),
            "dense": self.pooled.T @ d_hidden,
            "dense_bias": d_hidden.sum(axis=0),
            "output": d_logits @ self.hidden,
            "output_bias": d_logits.sum(keepdims=True),
        }


class CharacterNetwork:
    """A character-level convolutional classifier with randomly initialized weights."""

    def __init__(self, seed: int = 0) -> None:
        self._random = np.random.default_rng(seed)
        self.weights = {
            "embedding": self._drawn(_N_REGIONS * _ALPHABET_SIZE, _EMBEDDING_DIM),
            "filters": self._drawn(len(_KERNEL_OFFSETS) * _EMBEDDING_DIM, _N_FILTERS),
            "filter_bias": np.zeros(_N_FILTERS, np.float32),
            "dense": self._drawn(_N_REGIONS * (2 * _N_FILTERS + 1), _HIDDEN_DIM),
            "dense_bias": np.zeros(_HIDDEN_DIM, np.float32),
            "output": self._drawn(_HIDDEN_DIM),
            "output_bias": np.zeros(1, np.float32),
        }

    def _drawn(self, *shape: int) -> np.ndarray:
        return self._random.normal(0, np.sqrt(2 / shape[0]), shape).astype(np.float32)

    def fit(self, windows: Sequence[Window], labels: np.ndarray, epochs: int) -> None:
        """Minimize the log loss with Adam. Long values contribute one slice per epoch."""
        batches = [
            batch
            for _ in range(epochs)
            for batch in np.array_split(
                self._random.permutation(len(windows)),
                len(windows) // _TRAINING_BATCH_SIZE + 1,
            )
        ]
        first_moment = dict.fromkeys(self.weights, 0.0)
        second_moment = dict.fromkeys(self.weights, 0.0)
        for step, batch in enumerate(batches, 1):
            sliced = (windows[i].slices() for i in batch)
            forward = _ForwardPass(
                self.weights, [parts[step % len(parts)] for parts in sliced]
            )
            d_logits = ((sigmoid(forward.logits) - labels[batch]) / len(batch)).astype(
                np.float32
            )
            lr = _LEARNING_RATE * (1 - step / (len(batches) + 1))
            lr *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            for name, gradient in forward.gradients(d_logits).items():
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
                second_moment[name] = 0.99 * second_moment[name] + 0.01 * gradient**2
                self.weights[name] -= (
                    lr * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
                )

    def logits(self, windows: Sequence[Window]) -> np.ndarray:
        """Return one logit per window. Higher values mean a secret is more likely."""
        sliced = [
            (i, part) for i, window in enumerate(windows) for part in window.slices()
        ]
        logits = np.full(len(windows), -np.inf)
        for start in range(0, len(sliced), _INFERENCE_BATCH_SIZE):
            window_idx, parts = zip(*sliced[start : start + _INFERENCE_BATCH_SIZE])
            np.maximum.at(
                logits, list(window_idx), _ForwardPass(self.weights, parts).logits
            )
        return logits


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
