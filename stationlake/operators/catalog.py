"""Build and query the catalog of archived logger files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower

from stationlake.functions import paths
from stationlake.functions.labels import truncate_end
from stationlake.functions.sql import add_columns, named_columns, text_literal
from stationlake.scaling.ordering import number_rows
from stationlake.scaling.parallelism import repartition_if_small

ARCHIVE_PREFIX = "ftp/"
DISPLAY_LENGTH = 120


def classify_files(
    listing: DataFrame, current_year: int, prefix: str = ARCHIVE_PREFIX
) -> DataFrame:
    """Parse the station, historical flag, type and year from ``.dat`` paths under ``prefix``."""
    is_logger_file = "lower(substr(file_path, -4)) = '.dat'"
    files = listing.filter(
        f"startswith(file_path, {text_literal(prefix)}) AND {is_logger_file}"
    )
    named_files = add_columns(
        repartition_if_small(files, listing, "file_path"),
        name=f"upper({paths.file_name('file_path')})",
    )
    return named_files.select(
        "file_path",
        *named_columns(
            station=paths.archive_station("file_path"),
            is_historical=paths.is_historical("file_path"),
            file_type=paths.archive_type("name"),
            file_year=paths.archive_year("file_path", current_year),
        ),
    )


def number_files(files: DataFrame) -> DataFrame:
    """Assign classified files a sequential ``catalog_id``, starting at 1 and ordered by path."""
    return number_rows(files, ["file_path"], "catalog_id").select(
        "file_path", "catalog_id", "station", "is_historical", "file_type", "file_year"
    )


def count_files(files: DataFrame) -> DataFrame:
    """Count files in total and by station, type, year and age, ranked in report order."""
    unpivoted = files.selectExpr(
        """stack(5, 'total', 'all', 'station', station, 'type', file_type,
                    'year', string(file_year), 'age', if(is_historical, 'historical', 'current'))
           AS (dimension, label)""",
        "1 AS n",
    )
    default_counts = files.sparkSession.sql(
        "VALUES ('total', 'all', 0), ('age', 'historical', 0), ('age', 'current', 0)"
    )
    sort_key = f"""
        CASE dimension WHEN 'year' THEN if(label = '{paths.UNKNOWN_YEAR}', -1, bigint(label))
                       WHEN 'age' THEN if(label = 'historical', 0, 1)
                       ELSE -sum(n) END"""
    counts = (
        unpivoted.union(default_counts)
        .groupBy("dimension", "label")
        .agg(*named_columns(n_files="sum(n)", place=sort_key))
    )
    return number_rows(counts, ["place", "label"], "report_rank", ["dimension"]).drop(
        "place"
    )


def select_files(
    catalog: DataFrame,
    base_folder: str = "",
    stations: Sequence[str] = (),
    historical: bool | None = None,
    file_type: str | None = None,
    year: int | None = None,
    catalog_id: int | None = None,
) -> DataFrame:
    """Return files matching all filters, with ``full_path`` and a truncated ``display_path``."""
    if stations:
        catalog = catalog.filter(
            lower("station").isin([code.lower() for code in stations])
        )
    filters = {
        "is_historical": historical,
        "file_type": file_type,
        "file_year": year,
        "catalog_id": catalog_id,
    }
    for column, value in filters.items():
        if value is not None:
            catalog = catalog.filter(col(column) == value)
    prefix = f"{base_folder.rstrip('/')}/" if base_folder else ""
    full_path = f"concat({text_literal(prefix)}, file_path)"
    return add_columns(
        catalog,
        full_path=full_path,
        display_path=truncate_end(full_path, DISPLAY_LENGTH),
    )
