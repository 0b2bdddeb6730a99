"""Solar base table analyses: solar position, clear sky, irradiation, closure and sky conditions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stationlake.jobs.training import train
from stationlake.models import sky, stand_ins
from stationlake.operators import radiation, sun
from stationlake.operators.readings import get_reading_times
from stationlake.operators.sites import with_site_coordinates
from stationlake.plans.common import resolve_output_folder, resolve_run_time
from stationlake.sources.tables import (
    Tables,
    read_optional_table,
    read_table,
    read_tables,
)

_BASE_AND_SITES = ("solar_base", "station_sites")


def solar_position(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the station coordinates and solar zenith angle for each solar reading."""
    base, sites = read_tables(spark, tables, *_BASE_AND_SITES)
    return sun.with_zenith(
        with_site_coordinates(get_reading_times(base), sites).drop("altitude")
    )


def clear_sky_irradiance(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute clear-sky irradiance per solar reading, assuming sea level and typical turbidity."""
    clear_sky = sun.with_clear_sky(solar_position(spark, tables))
    return clear_sky.select("acronym", "ts", *sun.CLEAR_SKY_COLUMNS)


def clear_sky_with_climatology(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute clear-sky irradiance with refraction, altitude and a global seasonal turbidity grid."""
    base, sites = read_tables(spark, tables, *_BASE_AND_SITES)
    grid = read_optional_table(spark, tables, "turbidity_grid")
    return radiation.compute_seasonal_clear_sky(base, sites, grid)


def measured_turbidity(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate monthly turbidity per station from direct irradiance, to compare with the grid."""
    return radiation.estimate_turbidity(*read_tables(spark, tables, *_BASE_AND_SITES))


def daily_irradiation(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compare measured and clear-sky irradiation per station and local day."""
    return radiation.compute_daily_energy(*read_tables(spark, tables, *_BASE_AND_SITES))


def radiation_closure_check(spark: SparkSession, tables: Tables) -> DataFrame:
    """Check whether global irradiance agrees with diffuse plus direct, per station and day."""
    return radiation.check_daily_closure(*read_tables(spark, tables, *_BASE_AND_SITES))


def irradiance_limit_flags(spark: SparkSession, tables: Tables) -> DataFrame:
    """Flag irradiance values that are physically impossible or extremely rare for the zenith angle."""
    return radiation.find_limit_violations(
        *read_tables(spark, tables, *_BASE_AND_SITES)
    )


def calibrate_global_sensor(spark: SparkSession, tables: Tables) -> DataFrame:
    """Fit the global sensor's monthly gain and offset against diffuse and direct to detect drift."""
    return radiation.fit_monthly_calibration(
        *read_tables(spark, tables, *_BASE_AND_SITES)
    )


def approx_irradiance_quantiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute approximate quantiles of daytime irradiance per station and network-wide."""
    return radiation.estimate_irradiance_quantiles(
        read_table(spark, tables, "solar_base")
    )


def cluster_sky_conditions(spark: SparkSession, tables: Tables) -> DataFrame:
    """Cluster daylight hours into three sky conditions by diffuse fraction and variability."""
    return sky.classify_hours(
        sky.build_hourly_sky_features(read_table(spark, tables, "solar_base"))
    )


def learn_diffuse_irradiance(
    spark: SparkSession,
    tables: Tables,
    now: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Train a model to predict diffuse from global irradiance; score held-out and failed readings."""
    examples = stand_ins.build_diffuse_examples(
        *read_tables(spark, tables, *_BASE_AND_SITES)
    )
    return train(
        stand_ins.DIFFUSE_IMPUTATION,
        examples,
        resolve_output_folder(spark, output),
        resolve_run_time(now),
    ).rows
