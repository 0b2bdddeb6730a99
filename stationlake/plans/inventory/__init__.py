"""Inventory plans based on the file listing: the archive catalog and load audits."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stationlake.jobs.cataloguing import build_catalog
from stationlake.operators import audits, catalog
from stationlake.plans.common import (
    Requests,
    defaults,
    union_request_results,
    resolve_output_folder,
    resolve_run_time,
)
from stationlake.sources.tables import Tables, read_table, read_tables


def catalog_archive(
    spark: SparkSession,
    tables: Tables,
    now: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Catalog the archive's logger files by station, type, year and age."""
    listing = read_table(spark, tables, "file_listing")
    return build_catalog(
        spark, listing, resolve_output_folder(spark, output), resolve_run_time(now).year
    )


def catalog_stats(
    spark: SparkSession, tables: Tables, now: datetime | None = None
) -> DataFrame:
    """Count the archive's logger files in total and by station, type, year and age."""
    listing = read_table(spark, tables, "file_listing")
    return catalog.count_files(
        catalog.classify_files(listing, resolve_run_time(now).year)
    )


def list_catalog_files(
    spark: SparkSession,
    tables: Tables,
    now: datetime | None = None,
    requests: Requests | None = None,
    base_folder: str = "/mnt/archive/",
) -> DataFrame:
    """List the catalog files matching each request's filters, with their full paths."""
    files = catalog.classify_files(
        read_table(spark, tables, "file_listing"), resolve_run_time(now).year
    )
    results_by_request = {
        name: catalog.select_files(files, base_folder, **filters)
        for name, filters in (requests or defaults.catalog_requests).items()
    }
    return union_request_results(
        results_by_request,
        "full_path",
        "station",
        "file_type",
        "file_year",
        "is_historical",
        "display_path",
    )


def latest_snapshot_files(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the latest snapshot file for each station and type."""
    return audits.get_latest_snapshot_files(read_table(spark, tables, "file_listing"))


def landing_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report whether each expected station has raw data and a usable snapshot."""
    return audits.audit_landing(
        *read_tables(spark, tables, "station_manifest", "file_listing")
    )


def arrival_audit(
    spark: SparkSession, tables: Tables, now: datetime | None = None
) -> DataFrame:
    """Report whether each station's raw files are newly landed or pre-existing."""
    manifest, listing = read_tables(spark, tables, "station_manifest", "file_listing")
    return audits.audit_arrivals(manifest, listing, resolve_run_time(now))
