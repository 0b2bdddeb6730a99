"""Look up, discover and reconcile the column names of logger files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationlake.functions.cells import (
    cell_count,
    resize_array,
    split_cells,
    trim_whitespace,
)
from stationlake.functions.sql import add_columns, named_columns
from stationlake.operators.fetches import (
    FILE_COLUMNS,
    filter_timestamped_lines,
    get_typed_manifest_files,
)
from stationlake.scaling.joins import Lookup
from stationlake.scaling.parallelism import repartition_if_small

STATION_TYPE_KEY = ["station", "file_type"]

# A header is within a file's first lines, exceeds the cell threshold, and names the time column.
HEADER_SEARCH_LINES = 10
HEADER_CELL_THRESHOLD = 5
HEADER_KEYWORD = "TIMESTAMP"

# Some registry entries are prefixed with the logger's metadata line, with this tag and field count.
LOGGER_METADATA_TAG = "TOA5"
N_LOGGER_METADATA_FIELDS = 8


def _trimmed_names(names: str) -> str:
    return f"transform({names}, name -> coalesce({trim_whitespace('name')}, ''))"


def get_registered_names(registry: DataFrame) -> DataFrame:
    """Return ``column_names`` per station and type with headers, excluding logger metadata."""
    without_metadata = f"slice(headers, {N_LOGGER_METADATA_FIELDS + 1}, size(headers))"
    names = (
        f"if(get(headers, 0) = '{LOGGER_METADATA_TAG}', {without_metadata}, headers)"
    )
    return registry.filter("size(headers) > 0").select(
        *STATION_TYPE_KEY, *named_columns(column_names=names)
    )


def get_header_and_last_lines(lines: DataFrame) -> DataFrame:
    """Return each file's candidate header lines, plus its last line without the text.

    These rows are enough to determine which files exist, their line counts and their column names.
    """
    is_candidate = f"line_no <= {HEADER_SEARCH_LINES}"
    header_cols = named_columns(
        top_no=f"if({is_candidate}, line_no, NULL)",
        line_text=f"if({is_candidate}, line_text, NULL)",
    )
    return (
        lines.groupBy(*FILE_COLUMNS, *header_cols)
        .agg(*named_columns(line_no="max(line_no)"))
        .drop("top_no")
    )


def discover_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its trimmed ``headers``, or null if no header is found."""
    is_header = (
        f"contains(line_text, '{HEADER_KEYWORD}')"
        f" AND {cell_count('line_text')} > {HEADER_CELL_THRESHOLD}"
    )
    return (
        lines.filter(f"line_no <= {HEADER_SEARCH_LINES}")
        .select(
            *FILE_COLUMNS,
            *named_columns(found=f"if({is_header}, struct(line_no, line_text), NULL)"),
        )
        .groupBy(*FILE_COLUMNS)
        .agg(*named_columns(header="min(found).line_text"))
        .select(
            *FILE_COLUMNS, *named_columns(headers=_trimmed_names(split_cells("header")))
        )
    )


def compare_with_registry(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Compare each file's header with the registry and report the first mismatched position."""
    expected = add_columns(
        get_registered_names(registry), column_names=_trimmed_names("column_names")
    )
    name_matches = (
        "zip_with(headers, column_names, (found, registered) -> found <=> registered)"
    )
    verdict = """
        CASE WHEN headers IS NULL THEN 'no_header'
             WHEN column_names IS NULL THEN 'unregistered'
             WHEN headers = column_names THEN 'same'
             ELSE 'changed' END"""
    return (
        discover_headers(lines)
        .join(expected, STATION_TYPE_KEY, "left")
        .select(
            "file_id",
            *STATION_TYPE_KEY,
            "headers",
            *named_columns(
                verdict=verdict,
                first_difference=f"int(nullif(array_position({name_matches}, false), 0))",
            ),
        )
    )


def find_unregistered_files(manifest: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the manifest files of enabled stations whose type has no registered column names."""
    return get_typed_manifest_files(manifest).join(
        get_registered_names(registry), STATION_TYPE_KEY, "left_anti"
    )


def search_missing_headers(
    manifest: DataFrame, registry: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the latest fetch's ``headers`` per unregistered station and type, or null if absent.

    If several files of a station and type have a header, the last one in the manifest is used.
    """
    latest_headers = (
        discover_headers(lines)
        .groupBy("station", "file_name")
        .agg(*named_columns(headers="max_by(headers, struct(fetched_at, file_id))"))
    )
    return (
        find_unregistered_files(manifest, registry)
        .join(latest_headers, ["station", "file_name"], "left")
        .groupBy(*STATION_TYPE_KEY)
        .agg(
            *named_columns(
                headers="max_by(headers, list_position) FILTER (WHERE headers IS NOT NULL)"
            )
        )
    )


def upsert_headers(registry: DataFrame, search_results: DataFrame) -> DataFrame:
    """Upsert newly found headers into the registry and flag them as ``discovered``."""
    updates = search_results.filter("headers IS NOT NULL").withColumnRenamed(
        "headers", "found"
    )
    return registry.join(updates, STATION_TYPE_KEY, "full").select(
        *STATION_TYPE_KEY,
        *named_columns(
            headers="coalesce(found, headers)", discovered="found IS NOT NULL"
        ),
    )


def fit_names_to_width(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Resize column names to each file's widest timestamped line so extra columns are preserved."""
    n_trailing_fields = 2
    widths = (
        filter_timestamped_lines(
            repartition_if_small(lines, lines, "file_id", "line_no DIV 1024")
        )
        .groupBy("file_id", *STATION_TYPE_KEY)
        .agg(*named_columns(width=f"max({cell_count('line_text')})"))
    )
    fit_strategy = f"""
        CASE WHEN width = size(headers) THEN 'equal'
             WHEN width > size(headers) THEN 'extended'
             WHEN width = size(headers) - {N_LOGGER_METADATA_FIELDS + n_trailing_fields} THEN 'inner'
             ELSE 'prefix' END"""
    extra_names = (
        "transform(sequence(1, width - size(headers)), n -> concat('extra_col_', n))"
    )
    names = f"""
        CASE fit WHEN 'extended' THEN concat(headers, {extra_names})
                 WHEN 'inner' THEN slice(headers, {N_LOGGER_METADATA_FIELDS + 1}, width)
                 ELSE slice(headers, 1, width) END"""
    files = add_columns(
        widths.join(registry.filter("size(headers) > 0"), STATION_TYPE_KEY),
        fit=fit_strategy,
    )
    return files.select("file_id", "width", "fit", *named_columns(column_names=names))


def build_snapshot_layouts(landed_lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Build the snapshot column layout for each landed file.

    A registered file (``is_named``) uses its registered names as ``column_names``; other files get
    one null name per cell of the widest line (``width``). Files of the same station and type share
    a snapshot, and ``rows_before`` is the file's row offset within it.
    """
    partition_clause = f"PARTITION BY {', '.join(STATION_TYPE_KEY)}"
    file_stats = landed_lines.groupBy("file_name", *STATION_TYPE_KEY).agg(
        *named_columns(n_rows="count(*)", width=f"max({cell_count('line_text')})")
    )
    file_offsets = add_columns(
        file_stats,
        rows_before=f"sum(n_rows) OVER ({partition_clause} ORDER BY file_name) - n_rows",
        pair_width=f"max(width) OVER ({partition_clause})",
    )
    null_names = "array_repeat(CAST(NULL AS STRING), pair_width)"
    return add_columns(
        file_offsets.join(get_registered_names(registry), STATION_TYPE_KEY, "left"),
        is_named="column_names IS NOT NULL",
        column_names=f"coalesce(column_names, {null_names})",
    ).drop("pair_width")


def find_width_mismatches(layouts: DataFrame) -> DataFrame:
    """Return the registered files in ``build_snapshot_layouts`` with an unexpected column count."""
    return layouts.filter("is_named AND width != size(column_names)").selectExpr(
        *STATION_TYPE_KEY,
        "file_name",
        "width",
        "size(column_names) AS registered_width",
    )


def profile_columns(landed_lines: DataFrame, layouts: Lookup) -> DataFrame:
    """Return the non-empty count and last value for each landed file and snapshot column.

    Lines are first aggregated by a mask of their non-empty cells. There are few distinct masks, so
    cells are never exploded into rows, and most lines do not need to be split.
    """
    file_key = ["station", "file_name"]
    non_empty_mask = f"""
        if(contains(concat(',', line_text, ','), ',,') OR contains(line_text, '""')
               OR endswith(concat(',', line_text), ',"'),
           array_join(transform({split_cells("line_text")}, c -> if(c = '', '0', '1')), ''),
           repeat('1', {cell_count("line_text")}))"""
    mask_counts = (
        add_columns(landed_lines, filled=non_empty_mask)
        .groupBy(*file_key, "filled")
        .agg(*named_columns(n="count(*)"))
    )
    numbered_lines = landed_lines.select(
        *file_key, "line_text", *named_columns(n_rows="row_no")
    )
    last_lines = add_columns(
        layouts.attach(numbered_lines, [*file_key, "n_rows"]),
        last_cells=split_cells("line_text"),
        column_names=f"if(is_named, column_names, {resize_array('column_names', 'width')})",
    )
    return (
        mask_counts.join(last_lines, file_key)
        .selectExpr("*", "posexplode(column_names) AS (position, column_name)")
        .groupBy(
            *file_key,
            *named_columns(col_no="position + 1"),
            "file_type",
            "column_name",
            "n_rows",
            *named_columns(last_cell="nullif(get(last_cells, position), '')"),
        )
        .agg(
            *named_columns(
                n_filled="sum(if(substr(filled, position + 1, 1) = '1', n, 0))"
            )
        )
        .select(
            *file_key,
            "col_no",
            "file_type",
            "column_name",
            "n_rows",
            "n_filled",
            "last_cell",
        )
    )
