"""Write timestamped Parquet snapshots, one per station and file type, each with its own schema.

A snapshot is always a folder of part files. Tasks write the parts in parallel to a staging area,
and the folder is then moved into place in a single operation.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from stationlake.file_tasks import encode_snapshot
from stationlake.functions.cells import strip_csv_quoting
from stationlake.functions.paths import snapshot_path
from stationlake.functions.sql import (
    add_columns,
    named_columns,
    text_literal,
    time_literal,
)
from stationlake.scaling.joins import Lookup
from stationlake.sinks.files import move_files, write_files
from stationlake.sources.snapshots import collapse_snapshot_parts

ROWS_PER_PART = 250_000


def stage_snapshots(
    lines: DataFrame, layouts: Lookup, staging_folder: str, run_time: datetime
) -> DataFrame:
    """Write landed lines to the staging folder as snapshots and return their file listing.

    Values are stored as strings, using each source file's layout from ``build_snapshot_layouts``.
    """
    joined_df = layouts.attach(
        lines.drop("file_type"), ["station", "file_name"], salt_by="row_no"
    )
    path_expr = snapshot_path("station", "file_type", time_literal(run_time))
    part_expr = f"lpad((row_no - 1) DIV {ROWS_PER_PART}, 8, '0')"
    output_df = add_columns(joined_df, row_no="rows_before + row_no").select(
        "file_name",
        "row_no",
        "line_text",
        "is_named",
        *named_columns(
            file_path=f"concat({path_expr}, '/part-', {part_expr}, '.parquet')",
            column_names=f"if((row_no - 1) % {ROWS_PER_PART} = 0, column_names, NULL)",
        ),
    )
    part_files_df = write_files(
        output_df,
        staging_folder,
        ["row_no"],
        encode_snapshot,
        column_names="column_names",
        is_named="is_named",
        cells=strip_csv_quoting("line_text"),
        source_file="file_name",
        row_no="row_no",
    )
    return collapse_snapshot_parts(
        add_columns(part_files_df, modified_at=time_literal(run_time))
    )


def publish_snapshots(staged_df: DataFrame, folder: str, staging_area: str) -> None:
    """Move the listed snapshots from a staging subfolder into ``folder`` without overwriting."""
    staged_path_expr = f"concat({text_literal(f'{staging_area}/')}, file_path)"
    move_files(
        staged_df.select(
            *named_columns(file_path=staged_path_expr, new_path="file_path")
        ),
        folder,
    )
