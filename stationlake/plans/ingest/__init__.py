"""Ingestion plans: fetched logger files to raw tails, snapshots and the header registry."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from stationlake.operators import audits, fetches, headers, inference
from stationlake.plans.common import resolve_output_folder, resolve_run_time
from stationlake.sources.tables import Tables, read_table, read_tables


def expand_manifest(
    spark: SparkSession, tables: Tables, now: datetime | None = None
) -> DataFrame:
    """Build a run's work list: one row per manifest file with its type, paths and registry state."""
    manifest, registry = read_tables(
        spark, tables, "station_manifest", "header_registry"
    )
    return fetches.build_work_list(manifest, registry, resolve_run_time(now))


def backfill_candidates(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the files to backfill for enabled stations that have no raw data."""
    manifest, listing = read_tables(spark, tables, "station_manifest", "file_listing")
    files = fetches.get_manifest_files(manifest).select("station", "file_name")
    return files.join(
        audits.find_stations_with_raw_data(listing), "station", "left_anti"
    )


def missing_headers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the manifest's station and file type pairs that have no registered header."""
    manifest, registry = read_tables(
        spark, tables, "station_manifest", "header_registry"
    )
    return (
        headers.find_unregistered_files(manifest, registry)
        .select(*headers.STATION_TYPE_KEY)
        .distinct()
    )


def header_drift(spark: SparkSession, tables: Tables) -> DataFrame:
    """Flag logger files whose header differs from the registered column names."""
    lines, registry = read_tables(spark, tables, "logger_lines", "header_registry")
    return headers.compare_with_registry(lines, registry)


def fit_headers_to_width(spark: SparkSession, tables: Tables) -> DataFrame:
    """Assign column names to files whose column count differs from the registered header."""
    lines, registry = read_tables(spark, tables, "logger_lines", "header_registry")
    return headers.fit_names_to_width(lines, registry)


def infer_file_schemas(spark: SparkSession, tables: Tables) -> DataFrame:
    """Infer each logger file's column count and types without using the registry."""
    return inference.infer_schemas(read_table(spark, tables, "logger_lines"))


def dedupe_keep_last(spark: SparkSession, tables: Tables) -> DataFrame:
    """Deduplicate fetches, keeping the last delivered line per station, type and timestamp."""
    return fetches.deduplicate_lines(read_table(spark, tables, "logger_lines"))


def superseded_files(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find fetched files whose timestamps all appear in later fetches."""
    return fetches.find_superseded_fetches(read_table(spark, tables, "logger_lines"))


def approx_distinct_readings(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate the number of distinct readings across overlapping fetches."""
    return fetches.estimate_distinct_readings(read_table(spark, tables, "logger_lines"))
