"""Write the manifest and the header registry as nested, human-editable JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationlake.functions.sql import named_columns
from stationlake.sources.registries import HEADER_KEY_ENDING

STATIONS_PER_DOCUMENT = 1000


def _write_json_documents(entries_df: DataFrame, path: str) -> None:
    """Write ``station`` and ``value`` pairs as JSON objects of bounded size, one per file."""
    n_documents = entries_df.count() // STATIONS_PER_DOCUMENT + 1
    document_expr = """to_json(
        map_from_entries(collect_list(struct(station, value))),
        map('pretty', 'true', 'ignoreNullFields', 'true'))"""
    (
        entries_df.groupBy(*named_columns(part=f"pmod(hash(station), {n_documents})"))
        .agg(*named_columns(document=document_expr))
        .select("document")
        .write.option("maxRecordsPerFile", 1)
        .text(path)
    )


def write_manifest(manifest_df: DataFrame, path: str) -> None:
    """Write the manifest to a new folder in the format ``read_manifest`` expects."""
    entry_expr = "struct(station_name AS name, file_names AS files, enabled)"
    _write_json_documents(
        manifest_df.select("station", *named_columns(value=entry_expr)), path
    )


def write_header_registry(registry_df: DataFrame, path: str) -> None:
    """Write the registry to a new folder in the format ``read_header_registry`` expects."""
    entries_expr = (
        f"collect_list(struct(concat(file_type, '{HEADER_KEY_ENDING}'), headers))"
    )
    entries_df = registry_df.groupBy("station").agg(
        *named_columns(value=f"map_from_entries(sort_array({entries_expr}))")
    )
    _write_json_documents(entries_df, path)
