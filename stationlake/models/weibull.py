"""Fit Weibull distributions to wind speed by maximum likelihood."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationlake.operators.climate import MAX_SPEED, unpivot_wind_by_height
from stationlake.scaling.iteration import IterativeEstimator, fit_iteratively

MIN_SPEED = 0.1
MIN_VALUES = 30
MIN_SPREAD_FACTOR = 2
TOLERANCE = 1e-11


def _initial_state_expr() -> str:
    """Return a SQL expression for the initial shape estimate and root bracket.

    The shape is estimated from the variance of the log speeds. ``lag`` is the maximum log speed
    minus the mean log speed.
    """
    mean_log = "(sum(bar.weight * ln(bar.value)) / sum(bar.weight))"
    variance = f"sum(bar.weight * pow(ln(bar.value), 2)) / sum(bar.weight) - pow({mean_log}, 2)"
    log_gap = f"(ln(max(bar.value)) - {mean_log})"
    can_fit = (
        f"sum(bar.weight) >= {MIN_VALUES}"
        f" AND max(bar.value) >= {MIN_SPREAD_FACTOR} * min(bar.value)"
    )
    return f"""struct(
        NOT ({can_fit}) AS done, sum(bar.weight) AS n, max(bar.value) AS top, {log_gap} AS lag,
        if({can_fit}, greatest(1 / {log_gap}, pi() / sqrt(6 * ({variance}))), NULL) AS shape,
        double(NULL) AS scale, try_divide(1D, {log_gap}) AS low, double('Infinity') AS high)"""


def _newton_search() -> IterativeEstimator:
    """Build an estimator that solves the likelihood equation with a bracketed Newton's method.

    Speeds are normalised by their maximum to prevent overflow during exponentiation.
    """
    power = "pow(bar.value / state.top, state.shape)"
    log = "ln(bar.value / state.top)"
    terms = {
        "plain": power,
        "linear": f"{power} * {log}",
        "square": f"{power} * pow({log}, 2)",
    }
    weighted_mean_log = "(total.linear / total.plain)"
    residual = f"({weighted_mean_log} + state.lag - 1 / state.shape)"
    derivative = f"(total.square / total.plain - pow({weighted_mean_log}, 2) + pow(state.shape, -2))"
    newton_estimate = f"(state.shape - {residual} / {derivative})"
    low = f"if({residual} < 0, state.shape, state.low)"
    high = f"if({residual} < 0, state.high, state.shape)"
    has_converged = f"least(abs({residual} / {derivative}), {high} - {low}) <= {TOLERANCE} * state.shape"
    next_state = f"""struct(
        {has_converged} AS done, state.n AS n, state.top AS top, state.lag AS lag,
        CASE WHEN {has_converged} THEN state.shape
             WHEN {newton_estimate} > {low} AND {newton_estimate} < {high} THEN {newton_estimate}
             ELSE sqrt({low} * {high}) END AS shape,
        state.top * pow(total.plain / state.n, 1 / state.shape) AS scale,
        {low} AS low, {high} AS high)"""
    return IterativeEstimator(_initial_state_expr(), terms, next_state)


def fit_wind_speeds(wind_base: DataFrame) -> DataFrame:
    """Fit the Weibull shape and scale per station and height.

    Both are null if the sample is too small or has too little spread.
    """
    speeds = (
        unpivot_wind_by_height(wind_base)
        .filter(f"speed BETWEEN {MIN_SPEED} AND {MAX_SPEED}")
        .selectExpr("acronym", "height", "ts", "speed AS value")
        .distinct()
    )
    return fit_iteratively(speeds, ["acronym", "height"], _newton_search()).selectExpr(
        "acronym",
        "height",
        "bigint(state.n) AS n_values",
        "state.shape AS weibull_shape",
        "state.scale AS weibull_scale",
    )
