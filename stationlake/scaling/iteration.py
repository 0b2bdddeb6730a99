"""Iterative estimation over many groups in parallel."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stationlake.functions.sql import add_columns, named_columns
from stationlake.scaling.checkpoints import freeze, freeze_and_measure
from stationlake.scaling.joins import Lookup

# Sensor resolution is finite, so even decades of one station's data have fewer distinct values.
MAX_VALUES_IN_ROW = 20_000
MAX_STEPS_IN_ROW = 100


@dataclass(frozen=True)
class IterativeEstimator:
    """An estimator whose iterations need only weighted sums over a group's values.

    ``start`` aggregates the histogram bins (``bar.value``, ``bar.weight``) into the initial ``state``
    struct, which has a boolean ``done``. ``terms`` maps names to the SQL expressions to sum, given
    ``bar.value`` and ``state``. ``step`` computes the next state from ``state`` and those sums,
    which are exposed as fields of ``total``.
    """

    start: str
    terms: Mapping[str, str]
    step: str

    def _totals(self, template: str) -> str:
        fields = (
            template.format(name=name, term=term) for name, term in self.terms.items()
        )
        return f"struct({', '.join(fields)})"

    def totals_of_group(self) -> str:
        return self._totals("sum(bar.weight * ({term})) AS {name}")

    def steps_over_array(self, bars: str) -> str:
        zero_expr = self._totals("0D AS {name}")
        merge_expr = self._totals("total.{name} + bar.weight * ({term}) AS {name}")
        step_expr = f"aggregate({bars}, {zero_expr}, (total, bar) -> {merge_expr}, total -> {self.step})"
        return f"""aggregate(
            sequence(1, {MAX_STEPS_IN_ROW}), state, (state, _) -> if(state.done, state, {step_expr}))"""


def fit_iteratively(
    df: DataFrame, group: Sequence[str], estimate: IterativeEstimator
) -> DataFrame:
    """Fit the estimator to the ``value`` column and return the final ``state`` of each group.

    Iterations run on a histogram of distinct values instead of the raw data. Small histograms are
    collected into an array and iterated within a single row. Groups that exceed the distinct value
    or iteration limit fall back to one distributed aggregation per iteration, with the same result.
    """
    group = list(group)
    histogram = freeze(
        df.groupBy(*group, "value")
        .agg(*named_columns(weight="double(count(*))"))
        .selectExpr(*group, "struct(value, weight) AS bar")
    )
    initial_states = Lookup(
        histogram.groupBy(*group).agg(
            *named_columns(state=estimate.start, n="count(*)")
        )
    )
    small_histograms = (
        initial_states.attach(histogram, group, salt_by="bar")
        .filter(f"n <= {MAX_VALUES_IN_ROW}")
        .groupBy(*group)
        .agg(*named_columns(bars="sort_array(collect_list(bar))"))
    )
    states = initial_states.rows.join(small_histograms, group, "left").select(
        *group,
        *named_columns(
            state=f"if(bars IS NULL, state, {estimate.steps_over_array('bars')})"
        ),
    )
    while True:
        states, metrics = freeze_and_measure(states, n_open="count_if(NOT state.done)")
        if not metrics["n_open"]:
            return states
        totals = (
            Lookup(states.filter("NOT state.done"))
            .attach(histogram, group, salt_by="bar")
            .groupBy(*group)
            .agg(*named_columns(total=estimate.totals_of_group()))
        )
        states = add_columns(
            states.join(totals, group, "left"),
            state=f"if(state.done, state, {estimate.step})",
        ).drop("total")
