"""Read a station network's tables, stored as ``<name>.parquet`` files or folders under one root."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stationlake.schemas import SERIES_TYPES, TABLE_SCHEMAS
from stationlake.storage import Location

# A folder containing the tables, or a function that loads one by name, such as ``spark.table``.
Tables = str | Callable[[str], DataFrame]

# By default, a file stream ignores files more than a week older than the latest one it has seen.
MAX_FILE_AGE = "36500d"


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read a table from a folder using its declared schema, or through a loader function."""
    if callable(tables):
        return tables(name)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables, name))


def read_optional_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it is missing from the folder."""
    if callable(tables) or Location(spark, table_path(tables, name)).exists():
        return read_table(spark, tables, name)
    return empty_table(spark, TABLE_SCHEMAS[name])


def read_tables(spark: SparkSession, tables: Tables, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables, name) for name in names]


def read_bases(spark: SparkSession, tables: Tables) -> dict[str, DataFrame]:
    """Read the solar, weather and wind base tables, keyed by type code."""
    return {
        code: read_table(spark, tables, series.base_table)
        for code, series in SERIES_TYPES.items()
    }


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream that picks up new Parquet files as they arrive."""
    if callable(folder):
        raise ValueError("A stream can only read from a folder of tables")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    # The file source rejects a literal path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{folder}/{name}[.]parquet")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(1)
        .selectExpr(f"CAST(NULL AS STRUCT<{schema}>) AS r")
        .select("r.*")
        .limit(0)
    )
