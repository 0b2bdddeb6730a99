"""Metrics and chart series for the monitoring dashboard, optionally filtered by ``stations``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators import monitor, sites
from stationlake.plans.common import resolve_run_time
from stationlake.sources.tables import Tables, read_table


def _snapshots(
    spark: SparkSession, tables: Tables, stations: Sequence[str]
) -> DataFrame:
    snapshots = read_table(spark, tables, "snapshot_rows")
    codes = [code.lower() for code in stations]
    return snapshots.filter(snapshots["station"].isin(codes)) if codes else snapshots


def station_status_board(
    spark: SparkSession,
    tables: Tables,
    now: datetime | None = None,
    stations: Sequence[str] = (),
) -> DataFrame:
    """Which stations are live, recent or stale, with the age of their newest reading."""
    return monitor.build_status_board(
        _snapshots(spark, tables, stations), resolve_run_time(now)
    )


def status_counts(
    spark: SparkSession,
    tables: Tables,
    now: datetime | None = None,
    stations: Sequence[str] = (),
) -> DataFrame:
    """Count live, recent and stale stations."""
    return monitor.count_statuses(station_status_board(spark, tables, now, stations))


def station_overview(
    spark: SparkSession,
    tables: Tables,
    now: datetime | None = None,
    stations: Sequence[str] = (),
) -> DataFrame:
    """Return the row count, time range and staleness of dashboard data per station and type."""
    return monitor.build_overview(
        _snapshots(spark, tables, stations), resolve_run_time(now)
    )


def variable_stats(
    spark: SparkSession,
    tables: Tables,
    now: datetime | None = None,
    stations: Sequence[str] = (),
) -> DataFrame:
    """Compute the mean, min, max and standard deviation of each dashboard variable."""
    return monitor.describe_variables(
        _snapshots(spark, tables, stations), resolve_run_time(now)
    )


def recent_readings(
    spark: SparkSession,
    tables: Tables,
    now: datetime | None = None,
    stations: Sequence[str] = (),
) -> DataFrame:
    """Return all dashboard readings as typed rows with their station, file type and snapshot."""
    return monitor.get_typed_rows(
        _snapshots(spark, tables, stations), resolve_run_time(now)
    )


def preview_rows(
    spark: SparkSession,
    tables: Tables,
    now: datetime | None = None,
    stations: Sequence[str] = (),
) -> DataFrame:
    """Preview the first 20 dashboard rows per station and type, with values cast to numbers."""
    return monitor.preview_typed_rows(
        _snapshots(spark, tables, stations), resolve_run_time(now)
    )


def chart_series(
    spark: SparkSession,
    tables: Tables,
    now: datetime | None = None,
    stations: Sequence[str] = (),
) -> DataFrame:
    """Build the series for all charts, downsampling long ones for plotting."""
    return monitor.build_chart_lines(
        _snapshots(spark, tables, stations), resolve_run_time(now)
    )


def solar_monitor(
    spark: SparkSession,
    tables: Tables,
    now: datetime | None = None,
    stations: Sequence[str] = (),
) -> DataFrame:
    """Return recent measured and clear-sky irradiance in local time."""
    station_sites = read_table(spark, tables, "station_sites")
    return monitor.build_solar_panel(
        _snapshots(spark, tables, stations), station_sites, resolve_run_time(now)
    )


def shortwave_residual(
    spark: SparkSession,
    tables: Tables,
    now: datetime | None = None,
    stations: Sequence[str] = (),
) -> DataFrame:
    """Build the residual chart data: global irradiance minus the sum of diffuse and direct."""
    return monitor.build_residual_panel(
        _snapshots(spark, tables, stations), resolve_run_time(now)
    )
