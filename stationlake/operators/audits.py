"""Audit raw file arrivals and processed outputs from a file listing."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame

from stationlake.functions import paths
from stationlake.functions.sql import add_columns, named_columns, time_literal

# Smaller files contain no data, only an error message or an empty Parquet footer.
MIN_RAW_BYTES = 100
MIN_SNAPSHOT_BYTES = 1000

RECENT_ARRIVAL_WINDOW = timedelta(minutes=10)
RECENT_ACTIVITY_WINDOW = timedelta(minutes=5)

_IN_RAW = f"area = '{paths.RAW_FOLDER}' AND is_direct"
_IS_RAW_DATA = f"{_IN_RAW} AND endswith(name, '.DAT') AND size_bytes > {MIN_RAW_BYTES}"
_IS_PARQUET = (
    f"area = '{paths.SNAPSHOT_FOLDER}' AND is_direct AND endswith(name, '.parquet')"
)
_IS_OUTPUT = f"{_IS_PARQUET} AND startswith(name, 'processed_data') AND size_bytes > {MIN_SNAPSHOT_BYTES}"


def _station_files(listing: DataFrame, *areas: str) -> DataFrame:
    """Return files under ``<area>/<station>/``. ``is_direct`` is false for files in subfolders."""
    files = listing.filter(
        " OR ".join(f"startswith(file_path, '{area}/')" for area in areas)
    )
    return add_columns(
        add_columns(files, segments="split(file_path, '/')").filter(
            "size(segments) >= 3"
        ),
        area="get(segments, 0)",
        station="get(segments, 1)",
        name="get(segments, 2)",
        is_direct="size(segments) = 3",
    )


def _any_file_matches(files: DataFrame, condition: str) -> Column:
    return files.filter(condition).selectExpr("count(*) > 0").scalar()


def find_stations_with_raw_data(listing: DataFrame) -> DataFrame:
    """Return stations that already have raw data and can skip the initial load."""
    files = _station_files(listing, paths.RAW_FOLDER)
    return files.filter(_IS_RAW_DATA).select("station").distinct()


def get_latest_snapshot_files(listing: DataFrame) -> DataFrame:
    """Return the most recently modified snapshot file per station and file type."""
    files = _station_files(listing, paths.SNAPSHOT_FOLDER).filter(_IS_PARQUET)
    return (
        add_columns(files, file_type=paths.snapshot_type("name"))
        .filter("file_type IS NOT NULL")
        .groupBy("station", "file_type")
        .agg(
            *named_columns(
                newest="max(struct(modified_at, file_path))", n_files="count(*)"
            )
        )
        .select(
            "station", "file_type", "newest.file_path", "newest.modified_at", "n_files"
        )
    )


def audit_landing(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Report whether each manifest station has raw data and a usable snapshot.

    ``any_output`` is true if any station has a Parquet file in its snapshot folder.
    """
    files = _station_files(listing, paths.RAW_FOLDER, paths.SNAPSHOT_FOLDER)
    status = files.groupBy("station").agg(
        *named_columns(raw=f"bool_or({_IS_RAW_DATA})", output=f"bool_or({_IS_OUTPUT})")
    )
    return manifest.join(status, "station", "left").select(
        "station",
        *named_columns(has_raw="raw IS TRUE", has_output="output IS TRUE"),
        _any_file_matches(files, _IS_PARQUET).alias("any_output"),
    )


def audit_arrivals(manifest: DataFrame, listing: DataFrame, now: datetime) -> DataFrame:
    """Report whether raw files landed recently for each manifest station.

    ``any_recent`` is true if any station has a recently modified file in its raw folder.
    """
    files = _station_files(listing, paths.RAW_FOLDER)
    has_landed = f"bool_or({_IS_RAW_DATA} AND modified_at > {time_literal(now - RECENT_ARRIVAL_WINDOW)})"
    status = files.groupBy("station").agg(
        *named_columns(state=f"if({has_landed}, 'landed', 'existing')")
    )
    is_recent = (
        f"{_IN_RAW} AND modified_at > {time_literal(now - RECENT_ACTIVITY_WINDOW)}"
    )
    return manifest.join(status, "station", "left").select(
        "station",
        *named_columns(arrival="coalesce(state, 'no_folder')"),
        _any_file_matches(files, is_recent).alias("any_recent"),
    )
