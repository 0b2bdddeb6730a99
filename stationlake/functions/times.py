"""Timestamp parsing and arithmetic. All timestamps are ``timestamp_ntz`` values in UTC.

``date_trunc``, ``date_format`` and ``timestampdiff`` are deliberately avoided: they convert through
the session time zone and return incorrect results in the daylight saving time (DST) gap.
"""

from __future__ import annotations

from stationlake.functions.sql import text_literal

LOCAL_ZONE = "America/Sao_Paulo"

_TIME = r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"

# The 21-character quoted timestamp at the start of every well-formed logger row.
LOGGER_TIME = r'"[12]\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d"'


def _regexp_extract_or_null(text: str, pattern: str, group: int) -> str:
    return f"nullif(regexp_extract({text}, r'{pattern}', {group}), '')"


def to_time(text: str) -> str:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a timestamp, returning null if it is invalid.

    A ``T`` separator and fractional seconds are also accepted.
    """
    ts_string = _regexp_extract_or_null(text, rf"^\s*({_TIME})\s*\z", 1)
    return f"try_cast({ts_string} AS TIMESTAMP_NTZ)"


def line_time(line: str) -> str:
    """Parse the timestamp in a line's first cell without splitting the rest of the line."""
    fallback = _regexp_extract_or_null(line, rf'^("?)\s*({_TIME})\s*(?:\1,|\1\z|\z)', 2)
    ts_string = (
        f"if({line} RLIKE r'^{LOGGER_TIME},', substr({line}, 2, 19), {fallback})"
    )
    return f"try_cast({ts_string} AS TIMESTAMP_NTZ)"


def date_of(ts: str) -> str:
    return f"CAST({ts} AS DATE)"


def month_of(ts: str) -> str:
    """Return the first day of the timestamp's calendar month."""
    return f"trunc({date_of(ts)}, 'MONTH')"


def midnight_of(ts: str) -> str:
    return f"CAST({date_of(ts)} AS TIMESTAMP_NTZ)"


def minutes(count: str | int) -> str:
    """Build an interval of ``count`` minutes."""
    return f"(INTERVAL '1' MINUTE * ({count}))"


def minute_of_day(ts: str) -> str:
    return f"(hour({ts}) * 60 + minute({ts}))"


def hour_start(ts: str) -> str:
    return f"({midnight_of(ts)} + INTERVAL '1' HOUR * hour({ts}))"


def is_on_grid(ts: str, cadence_minutes: str | int) -> str:
    """Check whether a timestamp is aligned to the cadence, which must divide an hour evenly."""
    return f"(extract(SECOND FROM {ts}) = 0 AND minute({ts}) % {cadence_minutes} = 0)"


def micros_between(start: str, end: str) -> str:
    """Return the signed number of whole microseconds from ``start`` to ``end``."""
    return f"(({end} - {start}) DIV INTERVAL '0.000001' SECOND)"


def seconds_between(start: str, end: str) -> str:
    return f"({micros_between(start, end)} / 1e6)"


def hours_between(start: str, end: str) -> str:
    return f"({seconds_between(start, end)} / 3600)"


def local_time(ts: str, zone: str = LOCAL_ZONE) -> str:
    """Convert a UTC timestamp to local time in ``zone``, using the zone's historical rules."""
    return f"convert_timezone('UTC', {text_literal(zone)}, {ts})"
