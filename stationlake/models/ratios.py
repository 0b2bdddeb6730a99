"""Predict one sensor from another using their median ratio under similar conditions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stationlake.functions.sql import add_columns, named_columns
from stationlake.scaling.joins import Lookup

MIN_EXAMPLES = 5
_MEDIAN_ACCURACY = 1000


def _cell_label(features: Sequence[str]) -> str:
    """Return a SQL expression for the row's cell key, such as ``acronym=ABC hour=3``."""
    key_parts = ", ".join(f"concat_ws('=', '{name}', {name})" for name in features)
    return f"concat_ws(' ', {key_parts})"


@dataclass(frozen=True)
class RatioModel:
    """Predicts ``actual`` as the column ``given`` times a learned ratio.

    Each entry in ``levels`` lists feature columns that group the examples into cells, most granular
    first. Predictions use the median ratio of the most granular cell with enough examples, falling
    back to ``prior``. Medians are robust to outliers, and training takes a single pass using
    mergeable quantile sketches.
    """

    given: str
    levels: Sequence[Sequence[str]]
    prior: float
    max_ratio: float
    min_given: float

    def fit(self, examples: DataFrame) -> DataFrame:
        """Return a lookup table of the median ``ratio`` and ``n_examples`` per ``cell``."""
        ratio_expr = f"least(actual / {self.given}, {self.max_ratio})"
        cell_expr = f"explode(array({', '.join(map(_cell_label, self.levels))}))"
        median_expr = f"percentile_approx(ratio, 0.5, {_MEDIAN_ACCURACY})"
        return (
            examples.filter(f"actual IS NOT NULL AND {self.given} >= {self.min_given}")
            .select(*named_columns(ratio=ratio_expr, cell=cell_expr))
            .groupBy("cell")
            .agg(*named_columns(ratio=median_expr, n_examples="count(*)"))
            .filter(f"n_examples >= {MIN_EXAMPLES}")
        )

    def predict(self, df: DataFrame, fitted_ratios: DataFrame) -> DataFrame:
        """Add ``predicted`` using the fitted ratios. ``df`` must contain the feature columns."""
        lookup = Lookup(fitted_ratios.select("cell", "ratio"))
        df = add_columns(df, best="double(NULL)")
        for cell_expr in map(_cell_label, self.levels):
            joined = lookup.attach(
                add_columns(df, cell=cell_expr), ["cell"], "left", salt_by="ts"
            )
            df = add_columns(joined, best="coalesce(best, ratio)").drop("cell", "ratio")
        prediction_expr = f"{self.given} * coalesce(best, {self.prior})"
        return add_columns(df, predicted=prediction_expr).drop("best")
