"""Select and deduplicate repeated fetches of growing logger files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from stationlake.functions import paths
from stationlake.functions.sql import (
    add_columns,
    prevent_pushdown,
    named_columns,
    time_literal,
    union_all,
)
from stationlake.functions.times import (
    date_of,
    line_time,
    micros_between,
    midnight_of,
    minutes,
)
from stationlake.scaling import ordering
from stationlake.scaling.checkpoints import freeze
from stationlake.scaling.joins import Lookup, prune_scan
from stationlake.scaling.parallelism import repartition_if_small

FILE_COLUMNS = ("file_id", "station", "file_type", "file_name", "fetched_at")

# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8 percent.
_SKETCH_BITS = 14

# Number of bits needed to store a microsecond offset within a day.
_DAY_BITS = 37


def with_timestamp(lines: DataFrame) -> DataFrame:
    """Add ``ts``, the timestamp parsed from each line's first cell, or null if invalid."""
    return add_columns(lines, ts=prevent_pushdown(line_time("line_text")))


def filter_timestamped_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with a valid timestamp, added as ``ts``."""
    return with_timestamp(lines).filter("ts IS NOT NULL")


def get_manifest_files(manifest: DataFrame) -> DataFrame:
    """Return one row per enabled station and distinct file name, ranked by last occurrence."""
    distinct_names = "reverse(array_distinct(reverse(file_names)))"
    return (
        manifest.filter("enabled IS NOT FALSE")
        .selectExpr(
            "station", f"posexplode({distinct_names}) AS (list_position, file_name)"
        )
        .filter("file_name IS NOT NULL")
    )


def get_typed_manifest_files(manifest: DataFrame) -> DataFrame:
    """Return the ``get_manifest_files`` rows whose file name maps to a ``file_type``."""
    files = add_columns(
        get_manifest_files(manifest), file_type=paths.manifest_file_type("file_name")
    )
    return files.filter("file_type IS NOT NULL")


def build_work_list(
    manifest: DataFrame, registry: DataFrame, run_time: datetime
) -> DataFrame:
    """Build a run's work list: each manifest file with its type, paths and registry status."""
    files = add_columns(
        get_manifest_files(manifest), file_type=paths.manifest_file_type("file_name")
    )
    registry_status = registry.selectExpr(
        "station", "file_type", "size(headers) > 0 AS is_registered"
    )
    return files.join(registry_status, ["station", "file_type"], "left").select(
        "station",
        "file_name",
        "file_type",
        *named_columns(
            remote_path=paths.remote_path("station", "file_name"),
            raw_path=paths.raw_path("station", "file_name"),
            snapshot_path=paths.snapshot_path(
                "station", "file_type", time_literal(run_time)
            ),
            header_missing="if(file_type IS NULL, NULL, is_registered IS NOT TRUE)",
        ),
    )


def get_latest_fetches(requested_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the latest fetch's ``file_id`` and ``n_lines`` per requested station and file name.

    Both are null for a file that was never fetched. The latest fetch is identified from first
    lines alone, and lines are counted only for the selected fetches.
    """
    file_key = ["station", "file_name"]
    fetches_by_file = lines.filter("line_no = 1").groupBy(*file_key)
    latest = requested_files.select(*file_key).join(
        fetches_by_file.agg(
            *named_columns(file_id="max(struct(fetched_at, file_id)).file_id")
        ),
        file_key,
        "left",
    )
    lines_by_fetch = prune_scan(lines, "file_id", latest).groupBy("file_id", *file_key)
    return latest.join(
        lines_by_fetch.agg(*named_columns(n_lines="max(line_no)")),
        [*file_key, "file_id"],
        "left",
    )


def get_file_tails(fetches: Lookup, lines: DataFrame, n_lines: int | None) -> DataFrame:
    """Return the last ``n_lines`` lines per ``get_latest_fetches`` file, renumbered as ``row_no``.

    Undecodable bytes are removed from tails. With ``None``, whole files are returned unchanged.
    """
    pruned_lines = prune_scan(lines, "file_id", fetches.rows).drop(
        "station", "file_name"
    )
    latest_lines = fetches.attach(pruned_lines, ["file_id"], salt_by="line_no")
    if n_lines is None:
        row_no, text = "line_no", "line_text"
    else:
        row_no = f"line_no - greatest(n_lines - {n_lines:d}, 0)"
        text = r"replace(line_text, '\uFFFD', '')"
    columns = named_columns(row_no=row_no, line_text=text)
    tails = latest_lines.select("station", "file_name", "file_type", *columns).filter(
        "row_no > 0"
    )
    return repartition_if_small(tails, lines, "file_name", "row_no DIV 1024")


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Keep the last delivered line per station, type and timestamp, with copy and version counts.

    Lines are shuffled once, partitioned by day, because adjacent lines compress well together.
    Rows per day are counted first to detect skew. A day too large for one task (e.g. from a stuck
    clock) is distributed by line text instead, with partial aggregation before each shuffle.
    """
    day_hash = f"xxhash64(station, file_type, {date_of('ts')})"
    timed = add_columns(filter_timestamped_lines(lines), day=day_hash)
    day_counts = timed.groupBy("day").agg(*named_columns(n="count(*)"))
    skewed_days = Lookup(
        day_counts.filter(f"n > {ordering.CHUNK_ROWS}").select("day"), n_days="count(*)"
    )
    if not skewed_days.measured["n_days"]:
        return _keep_latest_per_timestamp(timed.repartition("day"))
    unskewed_lines = skewed_days.attach(
        timed, ["day"], "left_anti", salt_by="line_no"
    ).repartition("day")
    skewed_lines = skewed_days.attach(timed, ["day"], "left_semi", salt_by="line_no")
    return union_all(map(_keep_latest_per_timestamp, (unskewed_lines, skewed_lines)))


def _keep_latest_per_timestamp(timed: DataFrame) -> DataFrame:
    """Deduplicate identical lines, then keep the latest version for each timestamp.

    Input already partitioned by ``day`` is not shuffled again. The grouping key starts with a
    numeric sort prefix that distinguishes timestamps and preserves their order within a day.
    """
    sort_prefix = (
        f"shiftleft(day, {_DAY_BITS}) | {micros_between(midnight_of('ts'), 'ts')}"
    )
    group_key = ("slot", "day", "station", "file_type", "ts")
    return (
        add_columns(timed, slot=sort_prefix)
        .groupBy(*group_key, "line_text")
        .agg(
            *named_columns(
                n="count(*)", delivery="max(struct(fetched_at, file_id, line_no))"
            )
        )
        .groupBy(*group_key)
        .agg(
            *named_columns(
                winner="max(struct(delivery, line_text))",
                n_copies="sum(n)",
                n_versions="count(*)",
            )
        )
        .select(
            "station",
            "file_type",
            "ts",
            "winner.delivery.file_id",
            "winner.delivery.line_no",
            "winner.line_text",
            "n_copies",
            "n_versions",
        )
    )


def find_superseded_fetches(lines: DataFrame) -> DataFrame:
    """Count each file's timestamps that appear in no later fetch of the same station and type.

    Timestamps in a file that share an hour and a seconds value form a bitmask, one bit per minute.
    Among files with identical bitmasks, only the latest can have unrepeated bits, so duplicates
    are reduced to one row before the few distinct bitmasks per hour are compared.
    """
    file_key = ("file_id", "station", "file_type")
    hour_key = ("word_ts", "station", "file_type")
    bitmasks = freeze(
        with_timestamp(lines)
        .groupBy(
            *file_key,
            "fetched_at",
            *named_columns(word_ts=f"ts - {minutes('minute(ts)')}"),
        )
        .agg(
            *named_columns(
                word="bit_or(shiftleft(1L, minute(ts)))", low="min(ts)", high="max(ts)"
            )
        )
    )
    later_fetches_mask = f"""bit_or(word) OVER (
        PARTITION BY {", ".join(hour_key)} ORDER BY copy DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    unrepeated_masks = (
        bitmasks.groupBy(*hour_key, "word")
        .agg(*named_columns(copy="max(struct(fetched_at, file_id))"))
        .selectExpr(
            "copy.file_id",
            *hour_key,
            f"word & ~coalesce({later_fetches_mask}, 0) AS unrepeated",
        )
    )
    file_stats = (
        union_all([bitmasks, unrepeated_masks])
        .groupBy(*file_key)
        .agg(
            *named_columns(
                n_times="coalesce(sum(bit_count(word)), 0)",
                first_ts="min(low)",
                last_ts="max(high)",
                n_unrepeated="coalesce(sum(bit_count(unrepeated)), 0)",
            )
        )
    )
    return add_columns(file_stats, superseded="n_times > 0 AND n_unrepeated = 0")


def estimate_distinct_readings(lines: DataFrame) -> DataFrame:
    """Count timestamped lines and estimate distinct readings by type, per station and network-wide.

    Readings are disjoint across stations, so the network estimate is the sum of station estimates.
    """
    sketch = f"hll_sketch_agg(xxhash64(station, ts), {_SKETCH_BITS})"
    return (
        filter_timestamped_lines(lines)
        .groupBy("station", "file_type")
        .agg(*named_columns(n="count(*)", estimate=f"hll_sketch_estimate({sketch})"))
        .selectExpr("*", "explode(array('station', 'network')) AS scope")
        .groupBy(
            "scope",
            *named_columns(station="if(scope = 'station', station, '')"),
            "file_type",
        )
        .agg(
            *named_columns(n_lines="sum(n)", approx_readings="sum(least(estimate, n))")
        )
    )
