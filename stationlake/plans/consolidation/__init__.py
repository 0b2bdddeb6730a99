"""Queries that read month files and consolidate them into the base tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stationlake.functions.sql import union_all
from stationlake.operators import month_files
from stationlake.plans.common import (
    build_archive_from_tables,
    resolve_output_folder,
    resolve_run_time,
)
from stationlake.plans.formatting import RAW_TABLES
from stationlake.scaling.parallelism import run_concurrently
from stationlake.schemas import SERIES_TYPES, SOLAR, WEATHER, WIND
from stationlake.sinks.exports import EXPORT_FORMATS, export_table, read_export
from stationlake.sources.tables import Tables, read_bases, read_table, read_tables


def read_month_files(spark: SparkSession, tables: Tables) -> DataFrame:
    """Parse valid rows of the weather month files into typed columns, repairing malformed numbers."""
    return month_files.parse_valid_rows(
        read_table(spark, tables, "formatted_lines"), WEATHER
    )


def sensor_labels(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the sensor label for each column of each month file."""
    return month_files.extract_sensor_labels(
        read_table(spark, tables, "formatted_lines")
    )


def month_coverage(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the dates covered by each month file."""
    return month_files.get_covered_dates(read_table(spark, tables, "formatted_lines"))


def export_tables(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Export the union of the weather and wind base tables to CSV and Parquet, and read both back."""
    folder = resolve_output_folder(spark, output)
    bases = read_bases(spark, tables)
    combined = union_all(
        bases[file_type].selectExpr(f"'{file_type}' AS file_type", "*")
        for file_type in (WEATHER.code, WIND.code)
    )

    def round_trip(file_format: str) -> DataFrame:
        export_table(combined, f"{folder}/{file_format}", file_format)
        reloaded = read_export(
            spark, f"{folder}/{file_format}", combined.schema, file_format
        )
        return reloaded.selectExpr(f"'{file_format}' AS file_format", "*")

    return union_all(
        run_concurrently(spark, *(partial(round_trip, fmt) for fmt in EXPORT_FORMATS))
    )
