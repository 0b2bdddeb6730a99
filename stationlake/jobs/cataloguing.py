"""Build, save and load the logger file catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators.catalog import classify_files, number_files
from stationlake.sinks.versions import VersionedTable
from stationlake.sources.logger_files import LOGGER_FILES
from stationlake.sources.registries import read_catalog
from stationlake.sources.text_files import list_files


def build_catalog(
    spark: SparkSession, source: DataFrame | str, folder: str, current_year: int
) -> DataFrame:
    """Build the logger file catalog and write it as JSON, skipping the write if it is empty.

    ``source`` is either a ``file_listing`` DataFrame, which is filtered to the remote archive, or
    the path of a folder tree, which is scanned in full.
    """
    if isinstance(source, DataFrame):
        classified_df = classify_files(source, current_year)
    else:
        classified_df = classify_files(
            list_files(spark, source, pattern=LOGGER_FILES), current_year, ""
        )
    catalog = number_files(classified_df)
    if not catalog.isEmpty():
        VersionedTable(spark, f"{folder}/catalog").publish(catalog.write.json)
    return catalog


def load_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest catalog that ``build_catalog`` wrote to ``folder``."""
    path = VersionedTable(spark, f"{folder}/catalog").current()
    if path is None:
        raise FileNotFoundError(f"There is no catalogue in {folder}; build it first")
    return read_catalog(spark, path)
