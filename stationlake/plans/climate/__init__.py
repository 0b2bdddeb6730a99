"""Queries for time series alignment, climate summaries and wind resource assessment."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stationlake.jobs.training import train
from stationlake.models import stand_ins, weibull
from stationlake.operators import alignment, climate
from stationlake.operators.quality import AIR_VARIABLES
from stationlake.operators.readings import deduplicate_readings
from stationlake.plans.common import resolve_output_folder, resolve_run_time
from stationlake.sources.tables import Tables, read_bases, read_table, read_tables


def localize_readings(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each weather reading's local time and date, accounting for daylight saving time."""
    return alignment.convert_to_local_time(read_table(spark, tables, "weather_base"))


def fill_short_gaps(spark: SparkSession, tables: Tables) -> DataFrame:
    """Resample air temperature to ten-minute intervals, filling gaps of up to an hour."""
    return alignment.resample_to_grid(
        read_table(spark, tables, "weather_base"), "tp_sfc"
    )


def hourly_station_series(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate solar, weather and wind readings into one row per station and hour."""
    return alignment.aggregate_hourly(read_bases(spark, tables))


def solar_with_latest_weather(spark: SparkSession, tables: Tables) -> DataFrame:
    """As-of join each solar reading to the station's latest weather reading in the preceding hour."""
    solar, weather = read_tables(spark, tables, "solar_base", "weather_base")
    return alignment.join_as_of(
        deduplicate_readings(solar, "glo_avg"),
        deduplicate_readings(weather, *AIR_VARIABLES),
        "weather_ts",
        60,
    )


def daily_weather_summary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate temperature, rain and wind per station and day."""
    return climate.aggregate_daily_weather(read_table(spark, tables, "weather_base"))


def wind_rose(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute wind frequency by direction and speed, per station and height."""
    return climate.compute_wind_roses(read_table(spark, tables, "wind_base"))


def wind_shear_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute mean mast wind speeds, shear and power density per station and hour of day."""
    return climate.compute_hourly_shear(read_table(spark, tables, "wind_base"))


def weibull_wind_fit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Fit a Weibull distribution to wind speed per station and height."""
    return weibull.fit_wind_speeds(read_table(spark, tables, "wind_base"))


def learn_mast_top_wind(
    spark: SparkSession,
    tables: Tables,
    now: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Train a model of 50 m wind speed from 10 m speed; predict for held-out and failed readings."""
    examples = stand_ins.build_mast_top_examples(read_table(spark, tables, "wind_base"))
    return train(
        stand_ins.MAST_TOP_IMPUTATION,
        examples,
        resolve_output_folder(spark, output),
        resolve_run_time(now),
    ).rows
