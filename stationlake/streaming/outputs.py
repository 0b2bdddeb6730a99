"""Helpers for starting streaming queries and writing their results idempotently."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stationlake.session import session_setting
from stationlake.sinks.versions import PartitionedTable
from stationlake.sources.tables import empty_table
from stationlake.storage import Location


def stream_folder(archive_folder: str, name: str) -> str:
    """Return the folder for a stream's checkpoint and output within an archive."""
    return f"{archive_folder}/streams/{name}"


def start(
    writer: DataStreamWriter, folder: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a stream with a trigger interval such as ``"1 minute"``.

    Without an interval, the stream processes all available data and then stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )


def start_upsert_stream(
    aggregate_df: DataFrame,
    table: PartitionedTable,
    key_cols: Sequence[str],
    folder: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table, rewriting only the affected partitions.

    The number of state partitions is fixed when a stream first starts. Local mode uses the default
    parallelism (one per core unless configured). A cluster's core count can vary, so there the
    session's shuffle partition setting is used.
    """

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        upsert(table, updates_df, key_cols, batch_id)

    spark = aggregate_df.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    sc = spark.sparkContext
    is_local = re.fullmatch(r"local(\[.*\])?", sc.master)
    n_partitions = sc.defaultParallelism if is_local else spark.conf.get(conf_key)
    with session_setting(spark, conf_key, str(n_partitions)):
        return start(
            aggregate_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
            folder,
            trigger_interval,
        )


def upsert(
    table: PartitionedTable,
    updates_df: DataFrame,
    key_cols: Sequence[str],
    batch_id: int,
) -> None:
    """Upsert ``updates_df`` into ``table``, replacing existing rows that match on ``key_cols``."""
    updates_df, partitions = table.touched_by(updates_df)
    if partitions:
        unchanged_df = table.read(partitions).join(
            updates_df, list(key_cols), "left_anti"
        )
        table.publish(updates_df.unionByName(unchanged_df), str(batch_id), partitions)


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a stream's Parquet output, or return an empty DataFrame before its first batch."""
    if not Location(spark, path).exists():
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)
