"""Export DataFrames as CSV or Parquet and read them back."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import AtomicType, StructType

from stationlake.functions.sql import add_columns, union_all
from stationlake.scaling.checkpoints import freeze_and_measure

EXPORT_FORMATS = ("csv", "parquet")

# Preserve quotes, leading/trailing whitespace and microsecond precision in CSV.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def _validate_format(file_format: str) -> str:
    if file_format.lower() not in EXPORT_FORMATS:
        raise ValueError(
            f"Unknown format {file_format!r}; expected one of {EXPORT_FORMATS}"
        )
    return file_format.lower()


def export_table(
    tables: DataFrame | Sequence[DataFrame],
    path: str,
    file_format: str = "csv",
    compression: str | None = None,
    encoding: str = "UTF-8",
) -> int:
    """Write one DataFrame, or several unioned by name, to a new folder and return the row count.

    Raises ``ValueError`` if the input is empty. In CSV, nested columns are serialized as JSON.
    """
    file_format = _validate_format(file_format)
    combined_df = tables if isinstance(tables, DataFrame) else union_all(tables)
    df, metrics = freeze_and_measure(combined_df, n_rows="count(*)")
    if not metrics["n_rows"]:
        raise ValueError("There are no rows to export")
    if file_format == "parquet":
        df.write.parquet(path, compression=compression)
    else:
        nested_cols = (
            field.name
            for field in df.schema
            if not isinstance(field.dataType, AtomicType)
        )
        serialized_df = add_columns(
            df, **{name: f"to_json(`{name}`)" for name in nested_cols}
        )
        serialized_df.write.options(**_CSV_OPTIONS).csv(
            path, compression=compression, encoding=encoding
        )
    return metrics["n_rows"]


def read_export(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "csv",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read an exported table. The round trip is lossless if it had no nested columns."""
    reader = spark.read.schema(schema)
    if _validate_format(file_format) == "parquet":
        return reader.parquet(path)
    # Use a random null sentinel; otherwise Spark also reads quoted empty strings as null.
    return reader.options(**_CSV_OPTIONS).csv(
        path,
        encoding=encoding,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        mode="FAILFAST",
    )
