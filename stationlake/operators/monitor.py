"""Build the monitoring dashboard's datasets for all stations in the network.

Only the latest snapshot of each station and type is used. The dashboard displays its rows from the
last 72 hours, falling back to all rows if the snapshot is stale and has none in that window.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from stationlake.functions.labels import (
    RECENT_HOURS,
    age_label,
    freshness_status,
    range_label,
)
from stationlake.functions.numbers import to_number, to_numbers
from stationlake.functions.paths import file_name, snapshot_path
from stationlake.functions.sql import (
    add_columns,
    prevent_pushdown,
    named_columns,
    text_array,
    time_literal,
)
from stationlake.functions.times import LOCAL_ZONE, hours_between, local_time, to_time
from stationlake.operators import sun
from stationlake.operators.radiation import CLOSURE_LIMITS, COMPONENTS
from stationlake.operators.sites import with_site_coordinates
from stationlake.scaling.joins import Lookup, prune_scan
from stationlake.scaling.ordering import renumber
from stationlake.scaling.parallelism import repartition_if_small
from stationlake.schemas import (
    MAST_HEIGHTS,
    SNAPSHOT_MEASUREMENTS,
    logger_wind_columns,
    statistic_columns,
)

CHART_POINTS = 1000
PREVIEW_ROWS = 20

CHART_FAMILIES = {
    "solar": statistic_columns("glo dir dif", "avg std"),
    "longwave": statistic_columns("lw_raw lw_calc", "avg std"),
    "weather": ("tp_sfc", "humid", "press", "rain"),
    **{f"wind_{height}": logger_wind_columns(height) for height in MAST_HEIGHTS},
}

# Chart families provided by each snapshot. The first matching condition applies.
CHART_SOURCES = (
    ("file_type = 'SD'", ("solar", "longwave")),
    ("file_type = 'MD'", ("weather", "wind_10")),
    ("file_type = 'WD' AND has_weather", ("wind_25", "wind_50")),
    ("file_type = 'WD'", ("wind_10", "wind_25", "wind_50")),
)


def _prune_old_snapshots(snapshot_rows: DataFrame) -> DataFrame:
    """Prune older snapshots from the scan, since they make up nearly all of a large table."""
    latest_ids = (
        snapshot_rows.filter("row_no = 1")
        .groupBy("station", "file_type")
        .agg(
            *named_columns(
                snapshot_id="max(struct(written_at, snapshot_id)).snapshot_id"
            )
        )
    )
    return prune_scan(snapshot_rows, "snapshot_id", latest_ids)


def get_latest_snapshots(snapshot_rows: DataFrame, now: datetime) -> DataFrame:
    """Return the latest ``snapshot_id``, displayed row count and time range by station and type."""
    is_recent = f"ts >= {time_literal(now - timedelta(hours=RECENT_HOURS))}"
    snapshots = (
        add_columns(_prune_old_snapshots(snapshot_rows), ts=to_time("time_text"))
        .groupBy("snapshot_id", "station", "file_type", "written_at")
        .agg(
            *named_columns(
                n_rows=f"coalesce(sum(1) FILTER (WHERE {is_recent}), count(*))",
                first_ts=f"coalesce(min(ts) FILTER (WHERE {is_recent}), min(ts))",
                last_ts="max(ts)",
                is_stale=f"bool_or({is_recent}) IS NOT TRUE",
            )
        )
    )
    latest = "max(struct(written_at, snapshot_id, n_rows, first_ts, last_ts, is_stale))"
    return (
        snapshots.groupBy("station", "file_type")
        .agg(*named_columns(latest=latest))
        .select("station", "file_type", "latest.*")
    )


def _build_latest_snapshot_lookup(snapshot_rows: DataFrame, now: datetime) -> Lookup:
    """Build a lookup of latest snapshots, with the maximum displayed row count as ``longest``."""
    latest = get_latest_snapshots(snapshot_rows, now).selectExpr(
        "snapshot_id",
        "n_rows",
        "if(is_stale, NULL, first_ts) AS shown_from",
        "bool_or(file_type = 'MD') OVER (PARTITION BY station) AS has_weather",
        f"{snapshot_path('station', 'file_type', 'written_at')} AS usual_path",
    )
    return Lookup(latest, longest="max(n_rows)")


def get_displayed_rows(
    snapshot_rows: DataFrame, now: datetime, columns: Sequence[str]
) -> DataFrame:
    """Return the displayed rows with their timestamp ``ts`` and the given columns as raw strings.

    ``has_weather`` indicates whether the row's station has a weather snapshot.
    """
    return _select_snapshot_rows(
        _build_latest_snapshot_lookup(snapshot_rows, now), snapshot_rows, columns
    )


def _select_snapshot_rows(
    latest: Lookup, snapshot_rows: DataFrame, columns: Sequence[str]
) -> DataFrame:
    pruned_rows = prune_scan(snapshot_rows, "snapshot_id", latest.rows).selectExpr(
        "snapshot_id", "station", "file_type", "row_no", "time_text", *columns
    )
    rows = latest.attach(pruned_rows, ["snapshot_id"], salt_by="row_no")
    return (
        add_columns(rows, ts=prevent_pushdown(to_time("time_text")))
        .filter("shown_from IS NULL OR ts >= shown_from")
        .drop("shown_from", "n_rows", "time_text")
    )


def with_freshness(stations: DataFrame, now: datetime) -> DataFrame:
    """Add ``age_hours`` and ``status``, derived from ``latest_ts``."""
    return add_columns(
        stations,
        age_hours=hours_between("latest_ts", time_literal(now)),
        status=freshness_status("latest_ts", time_literal(now)),
    )


def build_status_board(snapshot_rows: DataFrame, now: datetime) -> DataFrame:
    """Return each station's latest timestamp with its age, freshness status and age label."""
    by_station = get_latest_snapshots(snapshot_rows, now).groupBy("station")
    freshness = with_freshness(
        by_station.agg(*named_columns(latest_ts="max(last_ts)")), now
    )
    return add_columns(freshness, age_label=age_label("latest_ts", time_literal(now)))


def count_statuses(status_board: DataFrame) -> DataFrame:
    """Count stations by status, including statuses with a count of zero."""
    counts = ", ".join(
        f"'{s}', count_if(status = '{s}')" for s in ("green", "yellow", "red")
    )
    return status_board.selectExpr(f"stack(3, {counts}) AS (status, n_stations)")


def build_overview(snapshot_rows: DataFrame, now: datetime) -> DataFrame:
    """Summarize the displayed row count, time range and data age per station and type."""
    return add_columns(
        get_latest_snapshots(snapshot_rows, now).drop("written_at", "snapshot_id"),
        age_hours=hours_between("last_ts", time_literal(now)),
        range_label=range_label("first_ts", "last_ts"),
    )


def _describe(cells: DataFrame, variable_col: str) -> DataFrame:
    return (
        cells.filter("cell IS NOT NULL")
        .selectExpr(
            "station", "file_type", variable_col, f"{to_number('cell')} AS value"
        )
        .groupBy("station", "file_type", variable_col)
        .agg(
            *named_columns(
                n_values="count(value)",
                mean_value="avg(value)",
                min_value="min(value)",
                max_value="max(value)",
                std_value="if(count(value) > 1 AND min(value) = max(value), 0, stddev_samp(value))",
            )
        )
        .filter("n_values > 0")
        .withColumnRenamed(variable_col, "variable")
    )


def describe_variables(snapshot_rows: DataFrame, now: datetime) -> DataFrame:
    """Compute count, mean, min, max and sample stddev for each measurement with numeric values.

    Includes the ``other_cells`` of rows read from stored snapshots.
    """
    extra_cols = ["other_cells"] if "other_cells" in snapshot_rows.columns else []
    displayed_rows = get_displayed_rows(
        snapshot_rows, now, [*SNAPSHOT_MEASUREMENTS, *extra_cols]
    )
    displayed_rows = repartition_if_small(
        displayed_rows, snapshot_rows, "snapshot_id", "row_no DIV 1024"
    )
    unpivot_expr = (
        f"posexplode(array({', '.join(SNAPSHOT_MEASUREMENTS)})) AS (position, cell)"
    )
    stats_by_position = _describe(
        displayed_rows.selectExpr("station", "file_type", unpivot_expr), "position"
    )
    stats = add_columns(
        stats_by_position, variable=f"{text_array(SNAPSHOT_MEASUREMENTS)}[variable]"
    )
    if not extra_cols:
        return stats
    return stats.union(
        _describe(displayed_rows.selectExpr("*", "inline(other_cells)"), "name")
    )


def _cast_measurements(displayed_rows: DataFrame) -> DataFrame:
    """Cast measurements to numbers, defaulting ``file_path`` to the run's snapshot path."""
    path_col = "file_path" if "file_path" in displayed_rows.columns else "usual_path"
    numbers = to_numbers(f"array({', '.join(SNAPSHOT_MEASUREMENTS)})")
    return add_columns(displayed_rows, numbers=numbers).selectExpr(
        "station",
        "file_type",
        "snapshot_id",
        "row_no",
        "ts",
        *(f"numbers[{i}] AS {name}" for i, name in enumerate(SNAPSHOT_MEASUREMENTS)),
        f"{file_name(path_col)} AS source_file",
        f"{path_col} AS file_path",
    )


def get_typed_rows(snapshot_rows: DataFrame, now: datetime) -> DataFrame:
    """Return all displayed rows with their source file and measurements cast to numbers."""
    source_cols = ["file_path"] if "file_path" in snapshot_rows.columns else []
    displayed_rows = get_displayed_rows(
        snapshot_rows, now, [*SNAPSHOT_MEASUREMENTS, *source_cols]
    )
    return _cast_measurements(
        repartition_if_small(
            displayed_rows, snapshot_rows, "snapshot_id", "row_no DIV 1024"
        )
    )


def preview_typed_rows(
    snapshot_rows: DataFrame, now: datetime, n_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n_rows`` rows of ``get_typed_rows`` for each station and type."""
    join_key = ["snapshot_id", "row_no"]
    # Spark applies a small rank limit within each task, before the shuffle.
    rank = "row_number() OVER (PARTITION BY snapshot_id ORDER BY row_no)"
    displayed_rows = get_displayed_rows(snapshot_rows, now, ())
    ranked = displayed_rows.selectExpr(
        *join_key, "ts", "usual_path", f"{rank} AS place"
    )
    top_n = Lookup(ranked.filter(f"place <= {n_rows:d}"))
    return _cast_measurements(
        top_n.attach(prune_scan(snapshot_rows, "snapshot_id", top_n.rows), join_key)
    )


def mark_plotted(
    rows: DataFrame, max_rows: int | None = None, target_points: int = CHART_POINTS
) -> DataFrame:
    """Flag each snapshot's first row and every k-th row after it as ``plotted`` for downsampling.

    For a snapshot of n rows, the stride k is ``max(1, n // target_points)``. ``max_rows`` is an
    upper bound on the rows per snapshot, if known.
    """
    is_plotted = f"(ordinal - 1) % greatest(1, group_size DIV {target_points:d}) = 0"
    numbered_rows = renumber(rows, ["snapshot_id"], "row_no", largest_group=max_rows)
    return add_columns(numbered_rows, plotted=is_plotted).drop("ordinal", "group_size")


def build_chart_lines(snapshot_rows: DataFrame, now: datetime) -> DataFrame:
    """Return one row per plotted timestamp and variable of each chart family."""

    def source_array_expr(template: str) -> str:
        """Build a SQL array with one element per variable provided by the row's snapshot."""

        def format_elements(families: Sequence[str]) -> str:
            pairs = (
                (family, name) for family in families for name in CHART_FAMILIES[family]
            )
            return ", ".join(
                template.format(family=family, name=name) for family, name in pairs
            )

        cases = (
            f"WHEN {condition} THEN array({format_elements(charts)})"
            for condition, charts in CHART_SOURCES
        )
        return f"(CASE {' '.join(cases)} END)"

    variables = [name for names in CHART_FAMILIES.values() for name in names]
    latest = _build_latest_snapshot_lookup(snapshot_rows, now)
    timestamped_rows = _select_snapshot_rows(latest, snapshot_rows, variables).filter(
        "ts IS NOT NULL"
    )
    return (
        mark_plotted(
            add_columns(timestamped_rows, cells=source_array_expr("{name}")),
            latest.measured["longest"],
        )
        .filter("plotted")
        .selectExpr("*", "posexplode_outer(cells) AS (position, cell)")
        .filter("position IS NOT NULL")
        .selectExpr(
            "station",
            source_array_expr("'{family}'") + "[position] AS family",
            source_array_expr("'{name}'") + "[position] AS variable",
            "row_no",
            "ts",
            f"{to_number('cell')} AS reading",
        )
    )


def _get_displayed_irradiance(
    snapshot_rows: DataFrame, now: datetime
) -> tuple[DataFrame, int | None]:
    """Return typed, timestamped solar rows to display and an upper bound on rows per station."""
    solar_rows = snapshot_rows.filter("file_type = 'SD'")
    latest = _build_latest_snapshot_lookup(solar_rows, now)
    timestamped_rows = _select_snapshot_rows(latest, solar_rows, COMPONENTS).filter(
        "ts IS NOT NULL"
    )
    cast_exprs = {name: to_number(name) for name in COMPONENTS}
    return add_columns(timestamped_rows, **cast_exprs), latest.measured["longest"]


def build_solar_panel(
    snapshot_rows: DataFrame,
    station_sites: DataFrame,
    now: datetime,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return displayed irradiance in local time, with clear-sky model values for each site."""
    rows, _ = _get_displayed_irradiance(snapshot_rows, now)
    rows_with_coordinates = with_site_coordinates(rows, station_sites, code="station")
    return sun.with_clear_sky(sun.with_zenith(rows_with_coordinates)).selectExpr(
        "station",
        "row_no",
        "ts",
        f"{local_time('ts', zone)} AS local_ts",
        "latitude",
        "longitude",
        "glo_avg",
        "dir_avg",
        "dif_avg",
        *sun.CLEAR_SKY_COLUMNS,
    )


def build_residual_panel(snapshot_rows: DataFrame, now: datetime) -> DataFrame:
    """Compute global minus diffuse and direct irradiance, with the chart's two reference lines.

    This ignores the solar zenith angle, so it is for visualization only. Use
    ``radiation.check_daily_closure`` for validation.
    """
    rows, max_rows = _get_displayed_irradiance(snapshot_rows, now)
    residuals = rows.selectExpr(
        "snapshot_id",
        "station",
        "row_no",
        "ts",
        f"{prevent_pushdown('glo_avg - (dif_avg + dir_avg)')} AS residual",
    )
    lower, upper = CLOSURE_LIMITS
    return mark_plotted(residuals.filter("residual IS NOT NULL"), max_rows).selectExpr(
        "station",
        "row_no",
        "ts",
        "residual",
        f"{lower}D AS lower_line",
        f"{upper}D AS upper_line",
        "plotted",
    )
