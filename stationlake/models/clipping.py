"""Outlier-robust mean and standard deviation using iterative sigma clipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stationlake.functions.numbers import is_finite
from stationlake.operators.quality import AIR_VARIABLES
from stationlake.operators.readings import ROUNDING_MARGIN, unpivot_valid_values
from stationlake.scaling.iteration import IterativeEstimator, fit_iteratively


def _sigma_clipping(n_sigma: float) -> IterativeEstimator:
    """Build an estimator that tightens the clipping bounds until no more values are removed.

    Sums are centred on the previous mean. Once a large outlier is removed, that mean is stale
    and the variance would suffer catastrophic cancellation, so the next iteration only recentres.
    """
    initial_state = """struct(
        false AS done, sum(bar.weight) AS n_values, double(NULL) AS n_kept, 0 AS n_cuts,
        sum(bar.weight * bar.value) / sum(bar.weight) AS mean, double(NULL) AS deviation,
        double('-Infinity') AS low, double('Infinity') AS high)"""

    in_bounds = "bar.value BETWEEN state.low AND state.high"
    residual = "(bar.value - state.mean)"
    terms = {
        "n": f"if({in_bounds}, 1, 0)",
        "offsets": f"if({in_bounds}, {residual}, 0)",
        "squares": f"if({in_bounds}, {residual} * {residual}, 0)",
    }
    mean = "(state.mean + total.offsets / total.n)"
    sum_sq_dev = "(total.squares - total.offsets * total.offsets / total.n)"
    stddev = f"sqrt(try_divide(greatest({sum_sq_dev}, 0), total.n - 1))"
    margin = f"({n_sigma} * {stddev} + {ROUNDING_MARGIN})"
    recentred_state = f"""struct(
        false AS done, state.n_values AS n_values, state.n_kept AS n_kept, state.n_cuts AS n_cuts,
        {mean} AS mean, state.deviation AS deviation, state.low AS low, state.high AS high)"""
    clipped_state = f"""struct(
        total.n <=> state.n_kept OR ({is_finite(stddev)}) IS NOT TRUE AS done,
        state.n_values AS n_values, total.n AS n_kept,
        state.n_cuts + if(total.n < state.n_kept, 1, 0) AS n_cuts,
        {mean} AS mean, {stddev} AS deviation,
        greatest(state.low, {mean} - {margin}) AS low,
        least(state.high, {mean} + {margin}) AS high)"""
    needs_recentring = f"total.squares > 1e4 * {sum_sq_dev} AND {mean} != state.mean"
    return IterativeEstimator(
        initial_state,
        terms,
        f"if({needs_recentring}, {recentred_state}, {clipped_state})",
    )


def clipped_moments(
    base: DataFrame, variables: Sequence[str] = AIR_VARIABLES, n_sigma: float = 3
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation per station and variable."""
    if n_sigma < 1:
        raise ValueError("Clipping at less than one deviation can remove every value")
    values = (
        unpivot_valid_values(base, variables)
        .distinct()
        .withColumnRenamed("reading", "value")
    )
    return fit_iteratively(
        values, ["acronym", "variable"], _sigma_clipping(n_sigma)
    ).selectExpr(
        "acronym",
        "variable",
        "bigint(state.n_values) AS n_values",
        "bigint(state.n_kept) AS n_kept",
        "state.n_cuts AS n_rounds",
        "state.mean AS mean_value",
        "state.deviation AS std_value",
    )
