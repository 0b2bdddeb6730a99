"""Station site metadata and coordinate lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationlake.functions.cells import normalize_text
from stationlake.functions.sql import add_columns, named_columns
from stationlake.scaling.joins import Lookup
from stationlake.scaling.ordering import number_rows

HAS_VALID_COORDINATES = "(abs(latitude) <= 90 AND abs(longitude) <= 180)"


def deduplicate_sites(station_sites: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``site_id`` for each trimmed, lower-cased ``site_code``."""
    return (
        station_sites.filter("station IS NOT NULL")
        .groupBy(*named_columns(site_code=normalize_text("station")))
        .agg(*named_columns(site="min(struct(site_id, latitude, longitude, altitude))"))
        .select("site_code", "site.*")
    )


def with_site_coordinates(
    df: DataFrame, station_sites: DataFrame, code: str = "acronym"
) -> DataFrame:
    """Add ``latitude``, ``longitude`` and ``altitude`` to timestamped rows; null for unknown stations."""
    sites = Lookup(deduplicate_sites(station_sites).drop("site_id"))
    with_join_key = add_columns(df, site_code=f"lower({code})")
    return sites.attach(with_join_key, ["site_code"], "left", salt_by="ts").drop(
        "site_code"
    )


def find_sites_with_snapshots(
    station_sites: DataFrame, snapshot_rows: DataFrame
) -> DataFrame:
    """Return the sites of stations that have snapshots, ranked by code in ``list_rank``."""
    site_codes = (
        snapshot_rows.select("station")
        .distinct()
        .selectExpr("lower(station) AS site_code")
    )
    sites = deduplicate_sites(station_sites).join(site_codes, "site_code", "left_semi")
    return number_rows(
        sites.withColumnRenamed("site_code", "station"), ["station"], "list_rank"
    )
