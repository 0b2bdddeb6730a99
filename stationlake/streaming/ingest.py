"""Parse landed logger lines into typed rows with column names and stream them to Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stationlake.functions.numbers import numbers_at
from stationlake.functions.sql import add_columns, named_columns
from stationlake.operators.fetches import with_timestamp
from stationlake.operators.headers import STATION_TYPE_KEY, get_registered_names
from stationlake.scaling.joins import Lookup
from stationlake.streaming import outputs

_SCHEMA = (
    "file_id bigint, line_no bigint, station string, file_type string, ts timestamp_ntz, "
    "numbers array<double>, column_names string, outcome string"
)


def start_ingest(
    lines_df: DataFrame,
    registry_df: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends each line as a timestamp and one number per value column.

    Lines with no registered header or no timestamp are counted in each batch's progress metrics
    and stored with a skip reason and no values. Column names are stored as a single JSON string,
    which Parquet dictionary-encodes once per layout.
    """
    value_names_expr = "slice(column_names, 2, size(column_names))"
    positions_expr = f"transform({value_names_expr}, (name, at) -> at + 1)"
    layouts = Lookup(
        get_registered_names(registry_df).select(
            *STATION_TYPE_KEY,
            *named_columns(
                positions=positions_expr, column_names=f"to_json({value_names_expr})"
            ),
        )
    )
    outcome_expr = """
        CASE WHEN positions IS NULL THEN 'unregistered' WHEN ts IS NULL THEN 'untimed'
             ELSE 'kept' END"""
    classified_df = add_columns(
        layouts.attach(
            with_timestamp(lines_df), STATION_TYPE_KEY, "left", salt_by="line_no"
        ),
        outcome=outcome_expr,
    )
    parsed_df = classified_df.selectExpr(
        "file_id",
        "line_no",
        *STATION_TYPE_KEY,
        "ts",
        f"if(outcome = 'kept', {numbers_at('line_text', 'positions')}, NULL) AS numbers",
        "column_names",
        "outcome",
    )
    observed_df = parsed_df.observe(
        "lines", *named_columns(n_left_out="count_if(outcome != 'kept')")
    )
    writer = observed_df.writeStream.format("parquet").option("path", f"{folder}/rows")
    return outputs.start(writer, folder, trigger_interval)


def read_ingested(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows ingested so far, with ``column_names`` and ``numbers`` as parallel arrays."""
    valid_df = outputs.read_output(spark, f"{folder}/rows", _SCHEMA).filter(
        "outcome = 'kept'"
    )
    names_expr = "from_json(column_names, 'array<string>')"
    return add_columns(valid_df.drop("outcome"), column_names=names_expr)


def count_skipped_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Count skipped lines by station, file type and reason (``unregistered`` or ``untimed``)."""
    skipped_df = outputs.read_output(spark, f"{folder}/rows", _SCHEMA).filter(
        "outcome != 'kept'"
    )
    return skipped_df.groupBy(*STATION_TYPE_KEY, "outcome").agg(
        *named_columns(n_lines="count(*)")
    )
