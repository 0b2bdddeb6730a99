"""Streaming jobs that run until all available data in their source table is processed.

When rerun with the same ``output``, each job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stationlake.jobs.run import logger
from stationlake.plans.common import resolve_output_folder, resolve_run_time
from stationlake.scaling.parallelism import repartition_if_small
from stationlake.schemas import WEATHER
from stationlake.sources.tables import read_table, read_tables, stream_table
from stationlake.streaming import ingest, spells, tracking
from stationlake.streaming.outputs import stream_folder


def stream_ingest(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Parse newly landed logger lines into named, typed columns and write them to Parquet."""
    folder = stream_folder(resolve_output_folder(spark, output), "ingest")
    batch_lines, registry = read_tables(
        spark, tables, "logger_lines", "header_registry"
    )
    lines = stream_table(spark, tables, "logger_lines")
    lines = repartition_if_small(lines, batch_lines, "file_id", "line_no DIV 1024")
    ingest.start_ingest(lines, registry, folder).awaitTermination()
    skipped_total = ingest.count_skipped_lines(spark, folder).selectExpr(
        "coalesce(sum(n_lines), 0)"
    )
    logger.info("%d lines were left out so far", skipped_total.first()[0])
    return ingest.read_ingested(spark, folder).drop("column_names")


def stream_freshness(
    spark: SparkSession,
    tables: str,
    now: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Track each station's latest reading time to detect stations that stop reporting."""
    folder = stream_folder(resolve_output_folder(spark, output), "freshness")
    tracking.start_freshness_stream(
        stream_table(spark, tables, "logger_lines"), folder
    ).awaitTermination()
    manifest = read_table(spark, tables, "station_manifest")
    return tracking.read_freshness(manifest, folder, resolve_run_time(now))


def stream_day_completeness(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Track daily completeness per station, handling duplicate and late-arriving lines."""
    folder = stream_folder(resolve_output_folder(spark, output), "completeness")
    lines = stream_table(spark, tables, "logger_lines")
    tracking.start_completeness_stream(lines, folder).awaitTermination()
    return tracking.read_completeness(spark, folder)


def stream_hourly_irradiance(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly global irradiance per station, handling duplicate and late readings."""
    folder = stream_folder(resolve_output_folder(spark, output), "irradiance")
    readings = stream_table(spark, tables, "solar_base")
    tracking.start_hourly_irradiance_stream(readings, folder).awaitTermination()
    return tracking.read_hourly_irradiance(spark, folder)


def stream_reporting_spells(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain continuous reporting sessions per station; late lines may merge sessions."""
    folder = stream_folder(resolve_output_folder(spark, output), "spells")
    spells.start_sessions_stream(
        stream_table(spark, tables, "logger_lines"), folder
    ).awaitTermination()
    return spells.read_sessions(spark, folder)
