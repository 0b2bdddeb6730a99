"""Ridge regression with a Gaussian kernel, approximated by random Fourier features.

The features follow Rahimi and Recht (2007). Training uses every labelled row: each partition
computes partial sums of the normal equations, whose size depends only on the number of features.
Isotonic regression then calibrates the ridge scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit

from stationlake.functions.sql import named_columns
from stationlake.llm.support.batches import to_list_array

N_FOURIER_FEATURES = 384
RIDGE_PENALTY = 0.1

# Kernel bandwidth, in standard deviations per feature.
_KERNEL_WIDTH = 1.25
# Clip z-scores to this magnitude so that outliers stay within the kernel's effective range.
_MAX_Z_SCORE = 5.0
_CALIBRATION_STEPS = 500


def _matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), -1).astype(np.float64)


@dataclass(frozen=True)
class FourierMap:
    """Maps inputs to an intercept and Fourier features whose dot products approximate the kernel."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, features: pa.Array) -> np.ndarray:
        z_scores = ((_matrix(features) - self.mean) / self.deviation).clip(
            -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        design = np.ones((len(features), len(self.phases) + 1))
        np.cos(z_scores @ self.frequencies + self.phases, out=design[:, 1:])
        design[:, 1:] *= np.sqrt(2 / len(self.phases))
        return design


@dataclass(frozen=True)
class KernelModel:
    """Ridge ``weights`` over Fourier features, with a monotonic probability calibration curve."""

    waves: FourierMap | None = None
    weights: np.ndarray | None = None
    knots: tuple[float, ...] = (0.0,)
    probabilities: tuple[float, ...] = (0.5,)

    def probability(self, features: str | Column) -> Column:
        """Return the probability of label 1, or 0.5 if the model was fitted without labels."""
        if self.waves is None:
            return lit(self.probabilities[0])

        @arrow_udf("double")
        def predict(batch: pa.Array) -> pa.Array:
            scores = self.waves(batch) @ self.weights
            return pa.array(np.interp(scores, self.knots, self.probabilities).round(6))

        return predict(features)


def _fit_fourier_map(train_df: DataFrame, n_waves: int, seed: int) -> FourierMap | None:
    moments = (
        train_df.selectExpr("posexplode(features) AS (feature, value)")
        .groupBy("feature")
        .agg(*named_columns(mean="avg(value)", deviation="stddev_pop(value)"))
        .collect()
    )
    if not moments:
        return None
    _, mean, stddev = np.array(sorted(moments)).T
    rng = np.random.default_rng(seed)
    frequencies = rng.normal(size=(len(mean), n_waves)) / (
        _KERNEL_WIDTH * np.sqrt(len(mean))
    )
    phases = rng.uniform(0, 2 * np.pi, n_waves)
    return FourierMap(mean, np.where(stddev > 1e-6, stddev, 1), frequencies, phases)


def _normal_equations(train_df: DataFrame, fourier_map: FourierMap) -> np.ndarray:
    """Compute the augmented matrix [Z'Z | Z'y] for the full design matrix Z and labels y."""
    size = len(fourier_map.phases) + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            design = fourier_map(batch["features"])
            total[:, :-1] += design.T @ design
            total[:, -1] += design.T @ batch["label"].to_numpy()
        if total.any():
            rows = to_list_array(total.ravel(), np.arange(size + 1) * (size + 1))
            yield pa.record_batch({"equation": np.arange(size), "terms": rows})

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        terms = _matrix(partial_sums["terms"].combine_chunks()).sum(axis=0)
        return pa.table({"equation": partial_sums["equation"][:1], "terms": [terms]})

    schema = "equation bigint, terms array<double>"
    partial_sums_df = train_df.mapInArrow(compute_partial_sums, schema)
    totals_df = partial_sums_df.groupBy("equation").applyInArrow(
        merge_partial_sums, schema
    )
    return np.array([row.terms for row in sorted(totals_df.collect())])


def isotonic_regression(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to ``sums / counts`` by pooling adjacent violators (PAVA)."""
    pools: list[tuple[float, float, int]] = []
    for total, count in zip(sums, counts):
        length = 1
        while pools and pools[-1][0] * count >= total * pools[-1][1]:
            prev_total, prev_count, prev_length = pools.pop()
            total = total + prev_total
            count = count + prev_count
            length += prev_length
        pools.append((total, count, length))
    totals, weights, lengths = zip(*pools)
    return np.repeat(np.divide(totals, weights), lengths)


def _calibrate_model(
    model: KernelModel, gram_inverse: np.ndarray, train_df: DataFrame
) -> KernelModel:
    """Fit the calibration curve on leave-one-out scores, computed without refitting the model."""

    @arrow_udf("double")
    def predict_leave_one_out(features: pa.Array, labels: pa.Array) -> pa.Array:
        design = model.waves(features)
        leverage = np.minimum(((design @ gram_inverse) * design).sum(axis=1), 1 - 1e-9)
        return pa.array(
            (design @ model.weights - leverage * labels.to_numpy()) / (1 - leverage)
        )

    bin_stats = (
        train_df.select(
            "label", predict_leave_one_out("features", "label").alias("score")
        )
        .groupBy(
            *named_columns(
                step=f"round(least(greatest(score, -1D), 2D) * {_CALIBRATION_STEPS})"
            )
        )
        .agg(*named_columns(positives="sum(label)", n="count(*)"))
        .collect()
    )
    bins, positives, counts = np.array(sorted(bin_stats)).T
    curve = isotonic_regression(positives, counts)
    return replace(
        model, knots=tuple(bins / _CALIBRATION_STEPS), probabilities=tuple(curve)
    )


def fit_kernel_model(
    train_df: DataFrame,
    n_waves: int = N_FOURIER_FEATURES,
    penalty: float = RIDGE_PENALTY,
    seed: int = 0,
) -> KernelModel:
    """Fit a calibrated model on ``features`` and a 0/1 ``label``. Scans all rows three times."""
    fourier_map = _fit_fourier_map(train_df, n_waves, seed)
    if fourier_map is None:
        return KernelModel()
    equations = _normal_equations(train_df, fourier_map)
    # The intercept is not penalised, so scores far from the training data revert to the label mean.
    gram_inverse = np.linalg.inv(
        equations[:, :-1] + np.diag([0.0] + [penalty] * n_waves)
    )
    return _calibrate_model(
        KernelModel(fourier_map, gram_inverse @ equations[:, -1]),
        gram_inverse,
        train_df,
    )
