"""Completeness and data quality checks for the base tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.models.clipping import clipped_moments
from stationlake.operators import coverage, neighbours, quality
from stationlake.sources.tables import Tables, read_bases, read_table, read_tables


def daily_completeness(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the proportion of expected readings present per series and calendar day."""
    return coverage.build_completeness_calendar(read_bases(spark, tables))


def outage_periods(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find gaps in each series, longest first, to plan backfills from the archive."""
    return coverage.find_outages(read_bases(spark, tables))


def recoverable_readings(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find days on which the raw logger files contain readings missing from the base tables."""
    lines = read_table(spark, tables, "logger_lines")
    return coverage.count_recoverable_slots(lines, read_bases(spark, tables))


def sensor_availability(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count usable, failed, absent and empty values per station, month and variable."""
    return coverage.compute_availability(read_bases(spark, tables))


def clock_field_mismatches(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find readings whose logger year, day or minute does not match their timestamp."""
    return quality.find_clock_mismatches(read_bases(spark, tables))


def conflicting_readings(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find station and timestamp keys with conflicting measurements in a base table."""
    return quality.find_conflicts(read_bases(spark, tables))


def stuck_sensor_runs(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find runs of two hours or more in which a weather sensor reports a constant value."""
    return quality.find_stuck_runs(read_table(spark, tables, "weather_base"))


def mad_outliers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find weather values more than three median absolute deviations from the daily median."""
    return quality.find_daily_outliers(read_table(spark, tables, "weather_base"))


def sigma_clipped_stats(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation per station and weather variable."""
    return clipped_moments(read_table(spark, tables, "weather_base"))


def nearest_station_comparison(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compare each station's air temperature with its nearest neighbour's to detect bias."""
    weather, sites = read_tables(spark, tables, "weather_base", "station_sites")
    return neighbours.compare_with_neighbour(weather, sites, "tp_sfc")
