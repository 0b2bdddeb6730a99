"""Parse canonical CSV files using each file's header, and build new month files.

A month file consists of a header, a line of sensor labels and then the data rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stationlake.functions import paths
from stationlake.functions.cells import (
    cell_at,
    cell_count,
    cells_at,
    csv_cell,
    split_cells,
)
from stationlake.functions.numbers import repair_number, to_number, to_exact_int
from stationlake.functions.sql import (
    add_columns,
    prevent_pushdown,
    let,
    named_columns,
    text_array,
    union_all,
)
from stationlake.functions.times import date_of, month_of, to_time
from stationlake.operators.canonical import CanonicalColumns
from stationlake.scaling.checkpoints import freeze
from stationlake.scaling.joins import Lookup, prune_scan
from stationlake.scaling.parallelism import repartition_if_small
from stationlake.schemas import CLOCK_FIELDS, LEADING_HEADER, SeriesType

HEADER_LINE, LABEL_LINE, FIRST_DATA_LINE = 1, 2, 3


def _header_positions(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each name's first index in each file's header (case-insensitive), or -1 if missing."""
    positions = let(
        "header",
        split_cells("lower(line_text)"),
        f"transform({text_array(names)}, name -> int(array_position(header, name)) - 1)",
    )
    return lines.filter(f"line_no = {HEADER_LINE}").select(
        "file_path", *named_columns(positions=positions)
    )


def with_reading_keys(
    lines: DataFrame,
    selected_files: DataFrame | None = None,
    tops: DataFrame | None = None,
) -> DataFrame:
    """Add each line's ``acronym`` and timestamp ``ts``, located using its file's header.

    ``selected_files`` restricts the result to the files in its ``file_path`` column. ``tops``
    provides the files' header lines, if already available.
    """
    if selected_files is not None:
        lines = prune_scan(lines, "file_path", selected_files)
    tops = lines if tops is None else tops
    if selected_files is not None:
        tops = tops.join(selected_files.select("file_path"), "file_path", "left_semi")
    headers = _header_positions(tops, LEADING_HEADER[:2])
    lines_with_positions = Lookup(headers).attach(
        lines, ["file_path"], salt_by="line_no"
    )
    return add_columns(
        lines_with_positions,
        acronym=f"nullif({cell_at('line_text', 'positions[0]')}, '')",
        ts=prevent_pushdown(to_time(cell_at("line_text", "positions[1]"))),
    ).drop("positions")


def filter_valid_lines(
    lines: DataFrame, series: SeriesType, tops: DataFrame | None = None
) -> DataFrame:
    """Return the lines ``parse_valid_rows`` accepts, with keys added but measurements unparsed."""
    keyed_lines = with_reading_keys(
        lines.filter(paths.is_month_file("file_path", series.code)), tops=tops
    )
    return keyed_lines.filter(
        f"line_no >= {FIRST_DATA_LINE} AND acronym IS NOT NULL AND ts IS NOT NULL"
    )


def parse_valid_rows(
    lines: DataFrame, series: SeriesType, selected_lines: DataFrame | None = None
) -> DataFrame:
    """Parse one type's month files into typed rows, keeping those with an acronym and a timestamp.

    Unknown columns are dropped, missing columns are null, and malformed numbers are repaired.
    ``selected_lines`` optionally restricts parsing to a subset of the data lines.
    """
    month_lines = lines.filter(paths.is_month_file("file_path", series.code))
    headers = Lookup(
        _header_positions(month_lines, [*LEADING_HEADER, *series.measurements])
    )
    data_lines = (
        month_lines.filter(f"line_no >= {FIRST_DATA_LINE}")
        if selected_lines is None
        else selected_lines
    )
    data_lines = repartition_if_small(
        data_lines, lines, "file_path", "line_no DIV 1024"
    )
    cells = add_columns(
        headers.attach(data_lines, ["file_path"], salt_by="line_no"),
        cells=prevent_pushdown(cells_at("line_text", "positions")),
    )
    measurement_cells = (
        f"slice(cells, {len(LEADING_HEADER) + 1}, {len(series.measurements)})"
    )
    clock_value = let("value", to_number("cell"), to_exact_int("value"))
    typed_rows = add_columns(
        cells,
        ts=prevent_pushdown(to_time("cells[1]")),
        clock=f"transform(slice(cells, 3, {len(CLOCK_FIELDS)}), cell -> {clock_value})",
        numbers=f"transform({measurement_cells}, cell -> {repair_number('cell')})",
    )
    return typed_rows.filter("cells[0] != '' AND ts IS NOT NULL").selectExpr(
        "file_path",
        "line_no",
        "cells[0] AS acronym",
        "ts",
        *(f"clock[{i}] AS {name}" for i, name in enumerate(CLOCK_FIELDS.values())),
        *(f"numbers[{i}] AS {name}" for i, name in enumerate(series.measurements)),
    )


def get_header_lines(lines: DataFrame, *type_codes: str) -> DataFrame:
    """Return the header line of each month file of the given types (all types by default)."""
    is_month_file = paths.is_month_file("file_path", *type_codes)
    return lines.filter(f"line_no = {HEADER_LINE} AND {is_month_file}")


def get_month_paths(lines: DataFrame, *type_codes: str) -> DataFrame:
    """Return the ``file_path`` of each month file of the given types (all types by default)."""
    return get_header_lines(lines, *type_codes).select("file_path")


def is_label_line(line: str) -> str:
    """Build a SQL predicate that identifies a sensor label line by its blank key columns."""
    return (
        f"(array_join(slice({split_cells(line)}, 1, {len(LEADING_HEADER)}), '') = '')"
    )


def blank_label_line(header: str) -> str:
    """Build a SQL expression for an empty sensor label line with the header's column count."""
    return f"repeat(',', {cell_count(header)} - 1)"


def extract_sensor_labels(lines: DataFrame) -> DataFrame:
    """Return the sensor label for each measurement column of each month file."""
    return (
        lines.filter(f"line_no <= {LABEL_LINE} AND {paths.is_month_file('file_path')}")
        .groupBy("file_path")
        .agg(
            *named_columns(
                header=f"max(line_text) FILTER (WHERE line_no = {HEADER_LINE})",
                second=f"max(line_text) FILTER (WHERE line_no = {LABEL_LINE})",
            )
        )
        .selectExpr(
            "*",
            f"if({is_label_line('second')}, {split_cells('second')}, NULL) AS labels",
        )
        .selectExpr("file_path", "labels", f"posexplode({split_cells('header')})")
        .filter(f"pos >= {len(LEADING_HEADER)}")
        .selectExpr(
            "file_path",
            "pos + 1 AS col_no",
            "lower(col) AS column_name",
            "labels IS NOT NULL AS has_labels",
            "nullif(get(labels, pos), '') AS sensor_label",
        )
    )


def get_covered_dates(lines: DataFrame) -> DataFrame:
    """Summarize the date coverage of each month file's timestamped data rows."""
    date_expr = f"if(line_no >= {FIRST_DATA_LINE}, {date_of('ts')}, NULL)"
    return (
        with_reading_keys(lines.filter(paths.is_month_file("file_path")))
        .groupBy("file_path", *named_columns(obs_date=date_expr))
        .agg(*named_columns(n="count(*)"))
        .groupBy(
            "file_path", *named_columns(file_type=paths.month_file_type("file_path"))
        )
        .agg(
            *named_columns(
                n_rows="sum(if(obs_date IS NULL, 0, n))",
                first_date="min(obs_date)",
                last_date="max(obs_date)",
                span_days="datediff(max(obs_date), min(obs_date))",
                n_dates="count(obs_date)",
            )
        )
    )


def plan_months(
    rows: DataFrame, existing_files: DataFrame, overwrite: bool
) -> DataFrame:
    """Group canonical rows into month files, with ``written`` flagging the files to write."""
    months = rows.groupBy(
        "acronym", "file_type", *named_columns(month=month_of("ts"))
    ).agg(*named_columns(n_rows="count(*)", first_ts="min(ts)", last_ts="max(ts)"))
    months = add_columns(months, file_path=paths.month_path("acronym", "month"))
    if overwrite:
        return add_columns(months, written="true")
    existing_paths = existing_files.selectExpr("file_path", "true AS is_taken")
    write_plan = add_columns(
        months.join(existing_paths, "file_path", "left"), written="is_taken IS NULL"
    )
    return write_plan.drop("is_taken")


def build_month_file_lines(
    rows: DataFrame,
    months: DataFrame,
    columns: CanonicalColumns,
    sensor_labels: DataFrame | None = None,
) -> DataFrame:
    """Build planned month files' lines for ``write_csv_files`` to sort by ``section`` and ``ts``.

    ``sensor_labels`` optionally provides ``labels``, one per measurement, keyed by ``acronym`` and
    ``file_type``.
    """
    series_key = ["acronym", "file_type"]
    targets = Lookup(months.filter("written").select(*series_key, "month", "file_path"))
    if sensor_labels is None:
        files = add_columns(targets.rows, labels="CAST(NULL AS ARRAY<STRING>)")
    else:
        files = targets.rows.join(
            sensor_labels.select(*series_key, "labels"), series_key, "left"
        )
    label = csv_cell(f"get(labels, at - {len(LEADING_HEADER)})")
    header_lines = add_columns(files, header=columns.header()).selectExpr(
        "file_path",
        f"""stack(2, {HEADER_LINE}, array_join(header, ','),
                     {LABEL_LINE}, array_join(transform(header, (name, at) -> {label}), ',', ''))
            AS (section, line_text)""",
    )
    data_lines = targets.attach(
        add_columns(rows, month=month_of("ts")), [*series_key, "month"]
    ).selectExpr(
        "file_path",
        f"{FIRST_DATA_LINE} AS section",
        "ts",
        f"concat({csv_cell('acronym')}, ',', string(ts)) AS line_text",
        f"concat(array({', '.join(CLOCK_FIELDS.values())}), measurements) AS numbers",
    )
    return data_lines.unionByName(header_lines, allowMissingColumns=True)


def merge_month_file_lines(
    rows: DataFrame, existing_lines: DataFrame, columns: CanonicalColumns
) -> DataFrame:
    """Merge canonical rows into existing month files and return all lines of the changed files.

    The merge is insert-only: rows with new timestamps are added in the column order of the file's
    header, and existing lines are preserved. The output's sort keys are ``section`` and ``ts``.
    """
    existing_keys = existing_lines.filter(f"line_no >= {FIRST_DATA_LINE}").select(
        "file_path", "acronym", "ts"
    )
    incoming_rows = add_columns(rows, file_path=paths.month_path("acronym", "ts"))
    new_rows = freeze(
        incoming_rows.join(existing_keys.distinct(), existing_keys.columns, "left_anti")
    )
    changed_files = Lookup(
        existing_lines.filter(f"line_no <= {LABEL_LINE}")
        .join(new_rows.select("file_path", "file_type").distinct(), "file_path")
        .groupBy("file_path", "file_type")
        .agg(
            *named_columns(header="min_by(line_text, line_no)", n_top_lines="count(*)")
        )
        .selectExpr("*", f"{columns.picks('header')} AS picks")
    )
    clock_cells = ", ".join(f"string({name})" for name in CLOCK_FIELDS.values())
    leading_cells = f"array({csv_cell('acronym')}, string(ts), {clock_cells})"
    canonical_cells = f"concat({leading_cells}, CAST(measurements AS ARRAY<STRING>))"
    reordered_cells = let(
        "own", canonical_cells, "transform(picks, at -> get(own, at))"
    )
    new_lines = changed_files.attach(new_rows, ["file_path"], salt_by="ts").select(
        "file_path",
        "ts",
        *named_columns(
            section=str(FIRST_DATA_LINE),
            line_text=f"array_join({reordered_cells}, ',', '')",
        ),
    )
    blank_label_lines = changed_files.rows.filter(f"n_top_lines < {LABEL_LINE}").select(
        "file_path",
        *named_columns(section=str(LABEL_LINE), line_text=blank_label_line("header")),
    )
    retained_lines = add_columns(
        changed_files.attach(
            existing_lines, ["file_path"], "left_semi", salt_by="line_no"
        ),
        section=f"least(line_no, {FIRST_DATA_LINE})",
    )
    return union_all([retained_lines, blank_label_lines, new_lines])
