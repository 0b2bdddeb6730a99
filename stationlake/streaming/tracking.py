"""Streaming aggregates for station freshness, daily completeness and hourly irradiance."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stationlake.functions import cadence, times
from stationlake.functions.numbers import null_if_invalid
from stationlake.functions.sql import add_columns, named_columns
from stationlake.operators.fetches import filter_timestamped_lines, with_timestamp
from stationlake.operators.monitor import with_freshness
from stationlake.sinks.versions import PartitionedTable
from stationlake.streaming import outputs

# Number of station hash buckets in the freshness table.
_NUM_BUCKETS = 8

_DAY_KEY = ("station", "file_type", "obs_date")
_DAY_SCHEMA = (
    "station string, file_type string, obs_date date, n_lines bigint, n_slots bigint, "
    "is_complete boolean, last_ts timestamp_ntz"
)
_HOUR_KEY = ("acronym", "hour_start")
_HOUR_SCHEMA = (
    "acronym string, hour_start timestamp_ntz, n_values bigint, glo_mean double, "
    "glo_low double, glo_high double"
)


def _get_freshness_table(spark: SparkSession, folder: str) -> PartitionedTable:
    schema = "station string, latest_ts timestamp_ntz"
    bucket_expr = f"pmod(hash(station), {_NUM_BUCKETS})"
    return PartitionedTable(spark, f"{folder}/latest", schema, bucket_expr)


def _days(spark: SparkSession, folder: str) -> PartitionedTable:
    return PartitionedTable(
        spark, f"{folder}/days", _DAY_SCHEMA, times.month_of("obs_date")
    )


def _get_hourly_irradiance_table(spark: SparkSession, folder: str) -> PartitionedTable:
    return PartitionedTable(
        spark, f"{folder}/hours", _HOUR_SCHEMA, times.date_of("hour_start")
    )


def start_freshness_stream(
    lines_df: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each station's latest timestamp. State is one row per station."""
    latest_df = (
        with_timestamp(lines_df)
        .groupBy("station")
        .agg(*named_columns(latest_ts="max(ts)"))
    )
    table = _get_freshness_table(lines_df.sparkSession, folder)
    return outputs.start_upsert_stream(
        latest_df, table, ["station"], folder, trigger_interval
    )


def read_freshness(manifest_df: DataFrame, folder: str, now: datetime) -> DataFrame:
    """Return data age and status as of ``now``, including manifest stations that never reported."""
    latest_df = _get_freshness_table(manifest_df.sparkSession, folder).read()
    return with_freshness(
        latest_df.join(manifest_df.select("station"), "station", "full"), now
    )


def start_completeness_stream(
    lines_df: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that counts the distinct time slots received per station, file type and day.

    Each day's state is one 64-bit bitmap per hour, with one bit per minute. Duplicates set the same
    bit, so individual readings do not need to be kept in state.
    """
    on_grid = times.is_on_grid("ts", cadence.CADENCE_MINUTES)
    slot_bits_df = add_columns(
        filter_timestamped_lines(lines_df.filter(cadence.HAS_CADENCE)),
        obs_date=times.date_of("ts"),
        hour="hour(ts)",
        bit=f"shiftleft(bigint({on_grid}), minute(ts))",
    )
    slot_counts = (
        f"bit_count(bit_or(if(hour = {hour}, bit, 0L)))" for hour in range(24)
    )
    daily_df = (
        slot_bits_df.groupBy(*_DAY_KEY)
        .agg(
            *named_columns(
                n_lines="count(*)",
                n_slots=f"bigint({' + '.join(slot_counts)})",
                last_ts="max(ts)",
            )
        )
        .selectExpr("*", f"n_slots = {cadence.ROWS_PER_DAY} AS is_complete")
    )
    return outputs.start_upsert_stream(
        daily_df,
        _days(lines_df.sparkSession, folder),
        _DAY_KEY,
        folder,
        trigger_interval,
    )


def read_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return _days(spark, folder).read()


def _upsert_irradiance_batch(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Merge a batch into the deduplicated readings and recompute the affected hourly aggregates."""
    spark = batch.sparkSession
    hour_expr = times.hour_start("ts")
    readings_table = PartitionedTable(
        spark, f"{folder}/values", batch.schema.toDDL(), times.date_of("ts")
    )
    incoming_df, dates = readings_table.touched_by(batch.distinct())
    if not dates:
        return
    readings_table.publish(
        incoming_df.union(readings_table.read(dates)).distinct(), str(batch_id), dates
    )
    affected_hours_df = incoming_df.select(
        "acronym", *named_columns(hour_start=hour_expr)
    ).distinct()
    hourly_df = (
        readings_table.read(dates)
        .groupBy("acronym", *named_columns(hour_start=hour_expr))
        .agg(
            *named_columns(
                n_values="count(*)",
                glo_mean="avg(glo_avg)",
                glo_low="min(glo_avg)",
                glo_high="max(glo_avg)",
            )
        )
        .join(affected_hours_df, list(_HOUR_KEY), "left_semi")
    )
    outputs.upsert(
        _get_hourly_irradiance_table(spark, folder), hourly_df, _HOUR_KEY, batch_id
    )


def start_hourly_irradiance_stream(
    solar_df: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that aggregates deduplicated global irradiance readings by station and hour.

    Duplicates can arrive arbitrarily late, so readings are kept in a date-partitioned table rather
    than in streaming state. Each batch reads only the partitions for its own dates.
    """
    valid_df = solar_df.filter(f"{null_if_invalid('glo_avg')} IS NOT NULL")
    readings_df = valid_df.select("acronym", "ts", "glo_avg")
    writer = readings_df.writeStream.foreachBatch(
        partial(_upsert_irradiance_batch, folder=folder)
    )
    return outputs.start(writer, folder, trigger_interval)


def read_hourly_irradiance(spark: SparkSession, folder: str) -> DataFrame:
    return _get_hourly_irradiance_table(spark, folder).read()
