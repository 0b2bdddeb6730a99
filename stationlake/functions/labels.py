"""SQL expressions for human-readable statuses and labels."""

from __future__ import annotations

from stationlake.functions.times import micros_between

LIVE_HOURS = 1
RECENT_HOURS = 72


def freshness_status(latest_ts: str, now: str) -> str:
    """Classify a station as ``green`` (live), ``yellow`` (recent) or ``red`` (stale or no data)."""
    return f"""
        CASE WHEN {latest_ts} > {now} - INTERVAL '{LIVE_HOURS}' HOUR THEN 'green'
             WHEN {latest_ts} >= {now} - INTERVAL '{RECENT_HOURS}' HOUR THEN 'yellow'
             ELSE 'red' END"""


def age_label(latest_ts: str, now: str) -> str:
    """Format an age like ``(30min)``, ``(24.0h)`` or ``(1.5d)``.

    Decimal arithmetic ensures half-up rounding.
    """
    age_seconds = f"({micros_between(latest_ts, now)} * 0.000001)"
    return f"""concat('(',
        CASE WHEN {latest_ts} IS NULL THEN 'no data'
             WHEN {age_seconds} < 3600 THEN concat({age_seconds} DIV 60, 'min')
             WHEN {age_seconds} <= 86400 THEN concat(round({age_seconds} / 3600, 1), 'h')
             ELSE concat(round({age_seconds} / 86400, 1), 'd') END, ')')"""


def range_label(first_ts: str, last_ts: str) -> str:
    """Format a time range like ``01-28 00:00 to 01-30 23:59``, or ``N/A`` if a bound is null."""
    start, end = (f"substr(string({ts}), 6, 11)" for ts in (first_ts, last_ts))
    return f"coalesce(concat({start}, ' to ', {end}), 'N/A')"


def truncate_end(text: str, length: int) -> str:
    """Keep the first ``length`` characters for display, appending an ellipsis if truncated."""
    return (
        f"if(length({text}) > {length}, concat(left({text}, {length}), '...'), {text})"
    )


def truncate_start(text: str, length: int) -> str:
    """Keep the last ``length`` characters for display, prepending an ellipsis if truncated."""
    return (
        f"if(length({text}) > {length}, concat('...', right({text}, {length})), {text})"
    )
