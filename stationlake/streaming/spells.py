"""Sessionize each station's lines into periods of continuous reporting.

A session window would sort all of a station's lines in one task. Instead, each batch is aggregated
to one interval per station and clock hour, then merged with the stored sessions for the affected
months. Sessions that cross a month boundary are merged on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stationlake.functions.sql import add_columns, named_columns
from stationlake.functions.times import hour_start, month_of
from stationlake.operators.fetches import filter_timestamped_lines
from stationlake.sinks.versions import PartitionedTable
from stationlake.streaming import outputs

MAX_SESSION_GAP = "INTERVAL '1' HOUR"

_SCHEMA = (
    "station string, first_ts timestamp_ntz, last_ts timestamp_ntz, n_lines bigint"
)


def _merge_intervals(intervals_df: DataFrame, *group_cols: str) -> DataFrame:
    """Merge intervals in each group that overlap or are at most ``MAX_SESSION_GAP`` apart."""
    window_spec = f"PARTITION BY {', '.join(group_cols)} ORDER BY first_ts"
    prev_max_ts = f"max(last_ts) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged_df = add_columns(
        intervals_df, follows_silence=f"first_ts - {prev_max_ts} > {MAX_SESSION_GAP}"
    )
    return (
        add_columns(flagged_df, spell=f"count_if(follows_silence) OVER ({window_spec})")
        .groupBy(*group_cols, "spell")
        .agg(
            *named_columns(
                first_ts="min(first_ts)", last_ts="max(last_ts)", n_lines="sum(n_lines)"
            )
        )
        .select("station", "first_ts", "last_ts", "n_lines")
    )


def _get_sessions_table(spark: SparkSession, folder: str) -> PartitionedTable:
    return PartitionedTable(spark, f"{folder}/spells", _SCHEMA, month_of("first_ts"))


def start_sessions_stream(
    lines_df: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that updates the sessions for the months affected by each batch.

    Each commit records its batch ID so that a replayed batch is skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = _get_sessions_table(batch_df.sparkSession, folder)
        if table.last_run() == str(batch_id):
            return
        hourly_df, months = table.touched_by(
            filter_timestamped_lines(batch_df)
            .groupBy("station", *named_columns(hour=hour_start("ts")))
            .agg(
                *named_columns(
                    first_ts="min(ts)", last_ts="max(ts)", n_lines="count(*)"
                )
            )
            .drop("hour")
        )
        intervals_df = add_columns(
            hourly_df.unionByName(table.read(months)), month=table.partition
        )
        table.publish(
            _merge_intervals(intervals_df, "station", "month"), str(batch_id), months
        )

    input_df = lines_df.select("station", "line_text")
    return outputs.start(
        input_df.writeStream.foreachBatch(process_batch), folder, trigger_interval
    )


def read_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored sessions, merging those that cross month boundaries.

    Sessions are more than an hour apart, so the time range bounds the row count per station.
    """
    return _merge_intervals(_get_sessions_table(spark, folder).read(), "station")
