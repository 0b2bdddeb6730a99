"""Import a station network's files into the folder of tables that the named queries read."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stationlake.jobs.archive import Archive
from stationlake.jobs.refresh import current_registry
from stationlake.jobs.run import logger
from stationlake.operators.snapshot_columns import as_snapshot_rows
from stationlake.scaling.parallelism import run_concurrently
from stationlake.schemas import SERIES_TYPES, TABLE_SCHEMAS, SeriesType
from stationlake.sources.snapshots import read_latest_snapshots, collapse_snapshot_parts
from stationlake.sources.tables import (
    Tables,
    empty_table,
    read_optional_table,
    read_table,
    table_path,
)
from stationlake.sources.text_files import list_files


def tables_with_archive(
    tables: Tables, archive: Archive, stations: Sequence[str] = ()
) -> Tables:
    """Return a table reader that overlays the archive's current state on ``tables``.

    The archive is read in place. The registry includes discovered headers, and base tables include
    streamed rows. Only the latest snapshots are read, filtered to ``stations`` if any are given.
    """
    spark, folder = archive.spark, archive.folder
    read_input = partial(read_optional_table, spark, tables)

    def read_snapshot_rows() -> DataFrame:
        snapshots = read_latest_snapshots(spark, folder, stations)
        for unreadable in snapshots.unreadable.toLocalIterator():
            logger.warning("Skipped the snapshot %s: %s", *unreadable)
        return as_snapshot_rows(snapshots, read_input("column_aliases"))

    def read_base_table(series: SeriesType) -> DataFrame:
        earlier_bases = {
            series.code: read_input(series.base_table),
            **archive.earlier_bases,
        }
        return replace(archive, earlier_bases=earlier_bases).base(series)

    readers: dict[str, Callable[[], DataFrame]] = {
        "file_listing": lambda: collapse_snapshot_parts(list_files(spark, folder)),
        "snapshot_rows": read_snapshot_rows,
        "header_registry": lambda: current_registry(
            read_input("header_registry"), folder
        ),
        "formatted_lines": lambda: archive.month_lines().unionByName(
            archive.block_lines()
        ),
        "quarantine_ledger": archive.ledger,
        **{
            series.base_table: partial(read_base_table, series)
            for series in SERIES_TYPES.values()
        },
    }
    return lambda name: (
        readers[name]() if name in readers else read_table(spark, tables, name)
    )


def fill_missing_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> Tables:
    """Return a table reader that falls back to an empty DataFrame for any missing table."""
    return lambda name: (
        tables[name] if name in tables else empty_table(spark, TABLE_SCHEMAS[name])
    )


def write_tables(spark: SparkSession, tables: Tables, folder: str) -> None:
    """Write all tables as Parquet to ``folder``, which must not already contain any of them."""

    def write_table(name: str) -> None:
        read_table(spark, tables, name).write.parquet(table_path(folder, name))

    run_concurrently(spark, *(partial(write_table, name) for name in TABLE_SCHEMAS))
