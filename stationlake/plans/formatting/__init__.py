"""Queries that validate logger files by day and format them into month files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from stationlake.plans.common import build_archive_from_tables, resolve_run_time
from stationlake.scaling.parallelism import run_concurrently, repartition_if_small
from stationlake.schemas import SOLAR
from stationlake.sources.tables import Tables, read_table, read_tables

RAW_TABLES = ("logger_lines", "header_registry", "column_aliases")
