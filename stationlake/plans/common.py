"""Shared defaults and helpers for the named queries."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stationlake.functions.sql import as_utc, text_literal, union_all
from stationlake.jobs.archive import Archive
from stationlake.schemas import SERIES_TYPES
from stationlake.session import new_scratch_path
from stationlake.sources.tables import Tables, read_table

# Maps each saved request's name to its filters.
Requests = Mapping[str, Mapping[str, Any]]


@dataclass
class QueryDefaults:
    """Default arguments for the named queries.

    Setting ``now`` fixes the run time, so static tables can be queried as of their capture time. The
    requests hold arguments to ``catalog.select_files`` and to ``quarantine.select_entries``.
    """

    now: datetime | None = None
    catalog_requests: Requests = field(default_factory=lambda: {"all": {}})
    ledger_requests: Requests = field(default_factory=lambda: {"all": {}})


defaults = QueryDefaults()


def resolve_run_time(now: datetime | None) -> datetime:
    """Return ``now`` in UTC, falling back to ``defaults.now``, then the current time to the second."""
    return as_utc(
        now or defaults.now or datetime.now(timezone.utc).replace(microsecond=0)
    )


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    return output or new_scratch_path(spark, "output")


def build_archive_from_tables(
    spark: SparkSession, tables: Tables, output: str | None, *table_names: str
) -> Archive:
    """Build an archive in the output folder, using the named tables as its initial state."""
    initial_tables = {name: read_table(spark, tables, name) for name in table_names}
    return Archive(
        spark,
        resolve_output_folder(spark, output),
        earlier_lines=initial_tables.get("formatted_lines"),
        earlier_ledger=initial_tables.get("quarantine_ledger"),
        earlier_bases={
            file_type: initial_tables[series.base_table]
            for file_type, series in SERIES_TYPES.items()
            if series.base_table in initial_tables
        },
    )


def union_request_results(results: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Union the results of several requests, tagging each row with its ``request`` name."""
    return union_all(
        df.selectExpr(f"{text_literal(name)} AS request", *columns)
        for name, df in results.items()
    )
