"""Climate statistics for weather and wind stations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationlake.functions.numbers import null_if_invalid
from stationlake.functions.sql import add_columns, named_columns, union_all
from stationlake.functions.times import LOCAL_ZONE, date_of, local_time
from stationlake.operators.readings import ROUNDING_MARGIN, deduplicate_readings
from stationlake.schemas import MAST_HEIGHTS, READING_KEY

# In m/s. Speeds above MAX_SPEED are sensor faults; below CALM_SPEED the wind vane is unreliable.
MAX_SPEED = 75
CALM_SPEED = 0.5

N_SECTORS = 16
SPEED_CLASS_WIDTH = 2
TOP_SPEED_CLASS = 6
AIR_DENSITY = 1.225


def aggregate_daily_weather(
    weather_base: DataFrame, timezone: str = LOCAL_ZONE
) -> DataFrame:
    """Aggregate temperature, rain, wind speed and resultant direction by station and local date."""
    scalars = add_columns(
        deduplicate_readings(weather_base, "tp_sfc", "rain", "ws10_avg"),
        is_reading="true",
    )
    wind_vectors = (
        weather_base.select(*READING_KEY, "ws10_avg", "wd10_avg")
        .filter(
            f"{null_if_invalid('ws10_avg')} IS NOT NULL AND {null_if_invalid('wd10_avg')} IS NOT NULL"
        )
        .distinct()
        .selectExpr(
            *READING_KEY,
            "ws10_avg * sin(radians(wd10_avg)) AS east",
            "ws10_avg * cos(radians(wd10_avg)) AS north",
        )
    )
    bearing = "degrees(atan2(sum(east), sum(north)))"
    direction = f"""
        CASE WHEN hypot(sum(east), sum(north)) < {ROUNDING_MARGIN} THEN NULL
             WHEN abs({bearing}) <= {ROUNDING_MARGIN} THEN 0
             ELSE pmod({bearing}, 360) END"""
    return (
        union_all([scalars, wind_vectors])
        .groupBy(
            "acronym", *named_columns(local_date=date_of(local_time("ts", timezone)))
        )
        .agg(
            *named_columns(
                n_readings="count(is_reading)",
                tp_min="min(tp_sfc)",
                tp_mean="avg(tp_sfc)",
                tp_max="max(tp_sfc)",
                rain_total="sum(rain)",
                ws_mean="avg(ws10_avg)",
                wd_mean=direction,
            )
        )
    )


def unpivot_wind_by_height(wind_base: DataFrame) -> DataFrame:
    """Unpivot each reading into one row per mast ``height``, with ``speed`` and ``direction``."""
    stack_args = ", ".join(f"{h}, ws{h}_avg, wd{h}_avg" for h in MAST_HEIGHTS)
    stack_expr = (
        f"stack({len(MAST_HEIGHTS)}, {stack_args}) AS (height, speed, direction)"
    )
    return wind_base.selectExpr(*READING_KEY, stack_expr)


def compute_wind_roses(wind_base: DataFrame) -> DataFrame:
    """Compute direction and speed frequencies per station and height. Calm winds use sector -1."""
    sector_width = 360 / N_SECTORS
    sector = f"floor((direction + {sector_width / 2}) / {sector_width}) % {N_SECTORS}"
    counts = (
        unpivot_wind_by_height(wind_base)
        .filter(f"speed BETWEEN 0 AND {MAX_SPEED} AND direction BETWEEN 0 AND 360")
        .distinct()
        .groupBy(
            "acronym",
            "height",
            *named_columns(
                sector=f"int(if(speed < {CALM_SPEED}, -1, {sector}))",
                speed_class=f"int(least(floor(speed / {SPEED_CLASS_WIDTH}), {TOP_SPEED_CLASS}))",
            ),
        )
        .agg(*named_columns(n_values="count(*)"))
    )
    return add_columns(
        counts, frequency="n_values / sum(n_values) OVER (PARTITION BY acronym, height)"
    )


def compute_hourly_shear(wind_base: DataFrame) -> DataFrame:
    """Compute mean mast speeds, shear exponent and power density per station and hour of day."""
    speed_cols = [f"ws{height}_avg" for height in MAST_HEIGHTS]
    mean_exprs = {f"ws{height}_mean": f"avg(ws{height}_avg)" for height in MAST_HEIGHTS}
    return (
        deduplicate_readings(wind_base, *speed_cols)
        .filter(
            " AND ".join(f"{column} BETWEEN 0 AND {MAX_SPEED}" for column in speed_cols)
        )
        .groupBy("acronym", *named_columns(utc_hour="hour(ts)"))
        .agg(
            *named_columns(
                n_readings="count(*)",
                **mean_exprs,
                shear_exponent="ln(try_divide(avg(ws50_avg), avg(ws10_avg))) / ln(50 / 10)",
                power_density=f"{AIR_DENSITY / 2} * avg(pow(ws50_avg, 3))",
            )
        )
    )
