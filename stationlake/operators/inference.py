"""Schema inference for logger files that have no registry entry."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationlake.functions.cells import split_cells
from stationlake.functions.numbers import is_well_formed_row, to_number, to_exact_int
from stationlake.functions.sql import add_columns, named_columns
from stationlake.functions.times import to_time
from stationlake.operators.fetches import with_timestamp
from stationlake.scaling.parallelism import repartition_if_small

# Type bit flags. A column's compatible types are the bitwise AND of its cells' flags.
_TIMESTAMP, _INTEGER, _DOUBLE = 1, 2, 4


def _compatible_types_expr(cell: str, position: str) -> str:
    """Build a SQL expression for the compatible-type bitmask of a cell in a timestamped line.

    The first branches are fast paths that cover nearly all cells.
    """
    is_short_decimal = f"is_healthy AND octet_length({cell}) <= 9"
    return rf"""
        CASE WHEN {cell} = '' THEN NULL
             WHEN {position} = 0 THEN {_TIMESTAMP}
             WHEN {cell} = 'NAN' THEN {_DOUBLE}
             WHEN {is_short_decimal} AND NOT contains({cell}, '.') THEN {_INTEGER | _DOUBLE}
             WHEN {is_short_decimal} AND NOT (endswith({cell}, '0') OR endswith({cell}, '.'))
               THEN {_DOUBLE}
             WHEN {to_number(cell)} IS NOT NULL
               THEN {_DOUBLE} | if({to_exact_int(f"double({cell})")} IS NULL, 0, {_INTEGER})
             WHEN {cell} RLIKE r'(?i)^\s*+(?:NAN|-?INF)\s*+\z' THEN {_DOUBLE}
             WHEN {to_time(cell)} IS NOT NULL THEN {_TIMESTAMP}
             ELSE 0 END"""


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer each file's column types from the timestamped lines with its most common width.

    A single pass aggregates cells for every width; the most common width is then selected.
    ``n_skipped`` counts the file's other rows, starting from its first timestamped line.
    """
    cells = (
        with_timestamp(
            repartition_if_small(lines, lines, "file_id", "line_no DIV 1024")
        )
        .select(
            "file_id",
            "line_no",
            *named_columns(
                is_healthy=is_well_formed_row("line_text"),
                cells=f"if(ts IS NULL, NULL, {split_cells('line_text')})",
            ),
        )
        .selectExpr("*", "array_size(cells) AS width")
        .selectExpr("*", "posexplode_outer(cells) AS (position, cell)")
    )
    column_stats = (
        add_columns(cells, fits=_compatible_types_expr("cell", "position"))
        .groupBy("file_id", "width", "position")
        .agg(
            *named_columns(
                n_lines="count(*)",
                n_values="count(fits)",
                fits="bit_and(fits)",
                first_line="min(line_no)",
                last_line="max(line_no)",
            )
        )
    )
    # Window partitions stay small regardless of file length: one row per width and position.
    file_window = "OVER (PARTITION BY file_id)"
    modal_width_stats = add_columns(
        column_stats,
        usual=f"max(if(width IS NULL, NULL, struct(n_lines, width))) {file_window}",
        n_rows=f"max(last_line) {file_window} - min(if(width IS NULL, NULL, first_line)) {file_window} + 1",
    ).filter("width = usual.width")
    inferred_type = f"""
        CASE WHEN n_values = 0 THEN 'empty'
             WHEN (fits & {_TIMESTAMP}) > 0 THEN 'timestamp'
             WHEN (fits & {_INTEGER}) > 0 THEN 'integer'
             WHEN (fits & {_DOUBLE}) > 0 THEN 'double'
             ELSE 'string' END"""
    return modal_width_stats.selectExpr(
        "file_id",
        "position + 1 AS col_no",
        f"{inferred_type} AS inferred_type",
        "n_values",
        "n_rows - n_lines AS n_skipped",
    )
