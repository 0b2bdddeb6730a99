"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from itertools import zip_longest
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from stationlake.schemas import TABLE_SCHEMAS

NOW = datetime(2024, 1, 31)
LATER = NOW + timedelta(hours=1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(name: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table with the named schema from tuples or dicts; missing fields are null."""
    fields = (field.split() for field in TABLE_SCHEMAS[name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, name: str, rows: Iterable[Sequence | dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def with_read_counter(df: DataFrame, rows_read: Accumulator) -> DataFrame:
    """Wrap ``df`` so that every row read increments the ``rows_read`` accumulator."""

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def write_table(folder: Path, name: str, rows: Iterable[Sequence | dict]) -> None:
    pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")


def run_sql(tables_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with a view for each table in ``tables_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(tables_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_key(value: object) -> tuple:
    if isinstance(value, (list, tuple)):
        return (2, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, float(f"{value:.6g}"))
    return (0,) if value is None else (2, value)


def _to_tuples(result: DataFrame | pa.Table | Iterable[Sequence]) -> Iterable[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return zip(*(column.to_pylist() for column in result.columns))
    return map(tuple, result)


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    return sorted(_to_tuples(result), key=_sort_key)


def _count_row_occurrences(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> Counter:
    return Counter(
        tuple(tuple(value) if type(value) is list else value for value in row)
        for row in _to_tuples(result)
    )


def _is_close(one: object, other: object) -> bool:
    if one == other:
        return True
    if isinstance(one, (list, tuple)) and isinstance(other, (list, tuple)):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-8, abs_tol=1e-7)
    return False


def assert_same_rows(actual, expected) -> None:
    """Assert that two results match, ignoring row order and floating-point rounding."""
    actual, expected = _count_row_occurrences(actual), _count_row_occurrences(expected)
    unexpected, missing = (
        collect_sorted_rows(diff.elements())
        for diff in (actual - expected, expected - actual)
    )
    for actual_row, expected_row in zip_longest(unexpected, missing):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"


def read_text_files(folder: Path) -> dict[str, str]:
    """Return the text of each non-hidden file under ``folder``, keyed by relative path."""
    return {
        str(path.relative_to(folder)): path.read_text()
        for path in folder.rglob("*")
        if path.is_file() and path.name[0] not in "._"
    }


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_, **__):
    raise SimulatedCrash


WEATHER_COLUMNS = ["TIMESTAMP", "RECORD", "Year", "tp_sfc", "Baro"]


def make_weather_day_lines(
    day: datetime, temperature: float = 20, lost: Sequence[int] = ()
) -> list[str]:
    """Build a day's 144 logger lines in ``WEATHER_COLUMNS`` order, omitting slots in ``lost``."""
    return [
        f'"{day + timedelta(minutes=10 * slot)}",{slot},{day.year},{temperature},"NAN"'
        for slot in range(144)
        if slot not in lost
    ]


def make_logger_file_rows(
    file_id: int,
    station: str,
    lines: Sequence[str],
    file_type: str = "MD",
    file_name: str = "",
) -> list[tuple]:
    """Build the ``logger_lines`` rows for one file. A higher id gets a later fetch time."""
    file_name = file_name or f"{station.upper()}_{file_type}.DAT"
    fetched_at = NOW + timedelta(minutes=file_id)
    return [
        (file_id, station, file_type, file_name, fetched_at, *line)
        for line in enumerate(lines, 1)
    ]
