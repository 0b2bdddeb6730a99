"""Map snapshots with any column layout to the monitor's schema, preserving unmapped columns."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from stationlake.functions.cells import normalize_text
from stationlake.functions.labels import RECENT_HOURS
from stationlake.functions.numbers import to_numbers
from stationlake.functions.paths import file_name
from stationlake.functions.sql import (
    add_columns,
    let,
    named_columns,
    text_array,
    time_literal,
)
from stationlake.functions.times import to_time
from stationlake.schemas import SNAPSHOT_KEYS, SNAPSHOT_MEASUREMENTS
from stationlake.sources.snapshots import LatestSnapshots

# Maps logger column names to the ``snapshot_rows`` columns that are resolved by name.
_NAMED_COLUMNS = {
    **{
        source_name.lower(): column
        for source_name, column in SNAPSHOT_KEYS.items()
        if column != "time_text"
    },
    **{name: name for name in SNAPSHOT_MEASUREMENTS},
}


def _with_positions(snapshots: DataFrame, column_aliases: DataFrame) -> DataFrame:
    """Add the zero-based ``positions`` of the named columns, matching by name and then by alias."""
    normalized_aliases = f"transform(array_append(aliases, canonical), alias -> {normalize_text('alias')})"
    aliases_by_type = column_aliases.groupBy("file_type")
    synonyms = aliases_by_type.agg(
        *named_columns(synonyms=f"collect_list({normalized_aliases})")
    )
    candidate_aliases = (
        "flatten(filter(synonyms, spellings -> array_contains(spellings, wanted)))"
    )
    alias_positions = (
        f"transform({candidate_aliases}, alias -> array_position(names, alias))"
    )
    position_expr = f"""if(array_contains(names, wanted), array_position(names, wanted),
                      array_min(array_remove({alias_positions}, 0L)))"""
    positions_expr = let(
        "names",
        f"transform(column_names, name -> {normalize_text('name')})",
        f"transform({text_array(_NAMED_COLUMNS)}, wanted -> int(coalesce({position_expr}, 0)) - 1)",
    )
    resolved = add_columns(
        snapshots.join(synonyms, "file_type", "left"), positions=positions_expr
    )
    return resolved.drop("synonyms")


def as_snapshot_rows(
    snapshots: LatestSnapshots, column_aliases: DataFrame
) -> DataFrame:
    """Convert snapshots to the ``snapshot_rows`` schema, plus ``file_path`` and ``other_cells``.

    The first column is the timestamp. ``other_cells`` holds the ``name`` and ``cell`` of each
    column that is not in the schema; unnamed columns are named by position.
    """
    rows = snapshots.described_rows(_with_positions(snapshots.readable, column_aliases))
    name_expr = "coalesce(get(column_names, at), concat('col_', at + 1))"
    named_cells = f"transform(cells, (cell, at) -> struct({name_expr} AS name, cell))"
    unmapped_cells = f"filter({named_cells}, (_, at) -> at > 0 AND NOT array_contains(positions, at))"
    indexed_columns = enumerate(_NAMED_COLUMNS.values())
    return rows.selectExpr(
        "snapshot_id",
        "station",
        "file_type",
        "written_at",
        "row_no",
        "get(cells, 0) AS time_text",
        *(
            f"get(cells, positions[{index}]) AS {column}"
            for index, column in indexed_columns
        ),
        "file_path",
        f"{unmapped_cells} AS other_cells",
    )


def get_displayed_columns(snapshots: LatestSnapshots, now: datetime) -> DataFrame:
    """Return the rows the monitor displays, parsing every column after the timestamp as a number."""
    ts_expr = to_time("get(cells, 0)")
    cutoff = time_literal(now - timedelta(hours=RECENT_HOURS))
    freshness = snapshots.rows.groupBy("snapshot_id").agg(
        *named_columns(is_current=f"max({ts_expr}) >= {cutoff}")
    )
    rows = snapshots.described_rows(snapshots.readable.join(freshness, "snapshot_id"))
    return (
        add_columns(rows, ts=ts_expr)
        .filter(f"is_current IS NOT TRUE OR ts >= {cutoff}")
        .selectExpr(
            "station",
            "file_type",
            "row_no",
            "ts",
            "slice(column_names, 2, size(cells)) AS column_names",
            f"{to_numbers('slice(cells, 2, size(cells))')} AS numbers",
            f"{file_name('file_path')} AS source_file",
            "file_path",
        )
    )
