"""Exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stationlake.functions.sql import add_columns, named_columns
from stationlake.scaling.joins import Lookup
from stationlake.scaling.ordering import number_rows


def with_median(
    rows: DataFrame, group: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add each group's median using a window. Callers must ensure each group fits in one task."""
    return add_columns(
        rows, **{name: f"median({value}) OVER (PARTITION BY {', '.join(group)})"}
    )


def with_median_of_large_groups(
    rows: DataFrame, group: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add each group's median, selected by rank after a sort that distributes groups across tasks."""
    ranked = number_rows(rows, [value], "place", group)
    group_sizes = Lookup(
        ranked.groupBy(*group).agg(*named_columns(group_size="count(*)"))
    )
    medians = (
        group_sizes.attach(ranked, group, salt_by="place")
        .filter("2 * place BETWEEN group_size AND group_size + 2")
        .groupBy(*group)
        .agg(*named_columns(**{name: f"avg({value})"}))
    )
    return Lookup(medians).attach(ranked, group, salt_by="place").drop("place")
