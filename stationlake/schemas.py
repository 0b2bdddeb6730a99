"""Station time series types and table schemas."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

# Sentinel values that stations write for a failed reading and for a sensor that is not installed.
FAILED_READING = 3333
ABSENT_SENSOR = -5555

MAST_HEIGHTS = (10, 25, 50)

# Logger clock fields, mapped from CSV header name to table column name.
CLOCK_FIELDS = {"year": "obs_year", "day": "obs_day", "min": "obs_min"}
LEADING_HEADER = ("acronym", "timestamp", *CLOCK_FIELDS)
READING_KEY = ("acronym", "ts")


def statistic_columns(sensors: str, statistics: str) -> tuple[str, ...]:
    """Return a column name per sensor and statistic. Both arguments are space-separated lists."""
    return tuple(
        f"{sensor}_{stat}" for sensor in sensors.split() for stat in statistics.split()
    )


def fields(names: Iterable[str], data_type: str) -> str:
    """Build a DDL schema string for columns of the same type."""
    return ", ".join(f"{name} {data_type}" for name in names)


@dataclass(frozen=True)
class SeriesType:
    """A regularly sampled time series type and its canonical measurement columns."""

    code: str
    folder_name: str
    cadence_minutes: int
    base_table: str
    measurements: tuple[str, ...]

    @property
    def rows_per_day(self) -> int:
        return 24 * 60 // self.cadence_minutes

    @property
    def base_columns(self) -> tuple[str, ...]:
        return (*READING_KEY, *CLOCK_FIELDS.values(), *self.measurements)

    @property
    def base_schema(self) -> str:
        clock_ddl = fields(CLOCK_FIELDS.values(), "int")
        return f"acronym string, ts timestamp_ntz, {clock_ddl}, {fields(self.measurements, 'double')}"


def _mast_level_columns(height: int) -> tuple[str, ...]:
    return statistic_columns(f"ws{height}", "avg std min max") + statistic_columns(
        f"wd{height}", "avg std"
    )


# The canonical layouts: type code, archive folder name, cadence, base table and measurements.
SOLAR = SeriesType(
    "SD",
    "Solarimetricos",
    1,
    "solar_base",
    statistic_columns("glo dif par lux dir lw_calc lw_raw", "avg std max min")
    + statistic_columns("tp", "glo dir dif lw_dome lw_case"),
)
WEATHER = SeriesType(
    "MD",
    "Meteorologicos",
    10,
    "weather_base",
    (
        "tp_sfc",
        "humid_sfc",
        "press",
        "rain",
        *statistic_columns("ws10 wd10", "avg std"),
    ),
)
WIND = SeriesType(
    "WD",
    "Anemometricos",
    10,
    "wind_base",
    (
        *_mast_level_columns(10),
        *_mast_level_columns(25),
        "tp_25",
        *_mast_level_columns(50),
        "tp_50",
    ),
)
SERIES_TYPES = {series.code: series for series in (SOLAR, WEATHER, WIND)}
MAX_ROWS_PER_DAY = max(series.rows_per_day for series in SERIES_TYPES.values())


def get_series_type(code: str) -> SeriesType:
    """Look up a series type by code. Types without a cadence, such as TD, raise ValueError."""
    if code not in SERIES_TYPES:
        raise ValueError(
            f"Unknown series type {code!r}; expected one of {', '.join(SERIES_TYPES)}"
        )
    return SERIES_TYPES[code]


def logger_wind_columns(height: int) -> tuple[str, ...]:
    """Return the eight wind speed and direction columns that a logger writes for a mast height."""
    speed, direction = f"ws{height}", f"wd{height}"
    return (
        f"{speed}_avg",
        f"{direction}_avg",
        f"{direction}_std",
        f"{speed}_std",
        f"{speed}_min",
        f"{speed}_max",
        f"{direction}_min",
        f"{direction}_max",
    )


# The first six columns of a logger file, mapped from logger name to snapshot column name.
SNAPSHOT_KEYS = {
    "TIMESTAMP": "time_text",
    "RECORD": "record_no",
    "Id": "logger_no",
    "Year": "obs_year",
    "Jday": "obs_day",
    "Min": "obs_min",
}
SNAPSHOT_MEASUREMENTS = (
    *statistic_columns("glo dif dir lw_raw par lux tilt lw_calc", "avg std min max"),
    *("tp_dir", "tp_lw_case", "tp_sfc", "humid", "press", "rain"),
    *logger_wind_columns(10),
    *(*logger_wind_columns(25), "tp_25", "humid_25"),
    *(*logger_wind_columns(50), "tp_50", "humid_50"),
)

TABLE_SCHEMAS = {
    "logger_lines": (
        "file_id bigint, station string, file_type string, file_name string, "
        "fetched_at timestamp_ntz, line_no bigint, line_text string"
    ),
    "snapshot_rows": (
        "snapshot_id bigint, station string, file_type string, written_at timestamp_ntz, "
        f"row_no bigint, {fields((*SNAPSHOT_KEYS.values(), *SNAPSHOT_MEASUREMENTS), 'string')}"
    ),
    "formatted_lines": "file_path string, line_no bigint, line_text string",
    "quarantine_ledger": (
        "qid bigint, station string, file_type string, type_name string, "
        "treated_at timestamp_ntz, status string, problem string, detected_at timestamp_ntz, "
        "file_path string"
    ),
    "file_listing": "file_path string, size_bytes bigint, modified_at timestamp_ntz",
    "station_sites": (
        "site_id bigint, station string, latitude double, longitude double, altitude double"
    ),
    "station_manifest": (
        "station string, station_name string, file_names array<string>, enabled boolean"
    ),
    "header_registry": "station string, file_type string, headers array<string>",
    "column_aliases": "file_type string, col_no int, canonical string, aliases array<string>",
    "turbidity_grid": "lat_south bigint, lon_west bigint, monthly array<double>",
    **{series.base_table: series.base_schema for series in SERIES_TYPES.values()},
}
