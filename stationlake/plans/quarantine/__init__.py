"""Quarantine lifecycle for days that fail validation: register, store, review, repair and merge."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from stationlake.plans.common import (
    Requests,
    build_archive_from_tables,
    defaults,
    union_request_results,
    resolve_run_time,
)
from stationlake.plans.formatting import RAW_TABLES
from stationlake.sources.tables import Tables, read_table, read_tables

_QUARANTINE_TABLES = ("quarantine_ledger", "formatted_lines")
