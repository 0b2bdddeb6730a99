"""SQL expressions for parsing and building paths that follow the archive's naming conventions."""

from __future__ import annotations

from datetime import datetime

from stationlake.functions.cadence import TYPE_NAME
from stationlake.functions.sql import as_utc
from stationlake.schemas import SERIES_TYPES

RAW_FOLDER = "raw"
SNAPSHOT_FOLDER = "interim"
MONTH_FOLDER = "formatted"
QUARANTINE_FOLDER = "quarantine"
TREATED_FOLDER = "treated"

# Archive naming conventions: file suffixes by data type in order of precedence, the parent folder
# of the stations, keywords that mark historical files, and placeholders for unknown values.
TYPE_MARKERS = {
    "MD": ("_AMB.DAT", "_MD.DAT"),
    "SD": ("_RAD_01.DAT", "_SD.DAT"),
    "TD": ("_TD.DAT",),
    "WD": ("_ANE.DAT", "_WD.DAT", "_10.DAT", "_25.DAT", "_50.DAT"),
}
COLLECTION_FOLDER = "coleta"
HISTORICAL_MARKERS = ("historico", "coleta_manual")
UNKNOWN_TYPE = "INDEFINIDO"
UNKNOWN_STATION = "desconhecido"
UNKNOWN_YEAR = 1900

REMOTE_FOLDERS = f"ftp/{COLLECTION_FOLDER}/*/data"

# Maximum file name length, in bytes, on common file systems.
_MAX_NAME_LENGTH = 255


def _regexp_extract_or_null(text: str, pattern: str, group: int = 1) -> str:
    return f"nullif(regexp_extract({text}, r'{pattern}', {group}), '')"


def _contains_any(text: str, substrings: tuple[str, ...]) -> str:
    return (
        "("
        + " OR ".join(f"contains({text}, '{substring}')" for substring in substrings)
        + ")"
    )


def file_name(path: str) -> str:
    return f"substring_index({path}, '/', -1)"


def growing_file_station(name: str) -> str:
    """Extract the lowercase station from a name like ``ABC_SD.DAT``; null for any other name."""
    return "lower(" + _regexp_extract_or_null(name, r"^([A-Z]+)_[A-Z]+\.DAT\z") + ")"


def growing_file_type(name: str) -> str:
    """Extract the file type from a name like ``ABC_SD.DAT``; null for any other name."""
    return _regexp_extract_or_null(name, r"^[A-Z]+_([A-Z]+)\.DAT\z")


def manifest_file_type(name: str) -> str:
    """Extract a manifest name's type: the second ``_``-separated token, up to its first dot."""
    return f"substring_index(get(split({name}, '_'), 1), '.', 1)"


def snapshot_type(name: str) -> str:
    """Extract a snapshot name's type: the third-to-last ``_``-separated token, or null if empty."""
    return f"nullif(try_element_at(split({name}, '_'), -3), '')"


def archive_type(name: str) -> str:
    """Infer the data type from the uppercased name of an archived logger file."""
    cases = (
        f"WHEN {_contains_any(name, suffixes)} THEN '{code}'"
        for code, suffixes in TYPE_MARKERS.items()
    )
    return f"CASE {' '.join(cases)} ELSE '{UNKNOWN_TYPE}' END"


def archive_station(path: str) -> str:
    """Extract the station from the path segment after the collection folder."""
    marker = f"/{COLLECTION_FOLDER}/"
    marker_pos = f"instr(concat('/', {path}), '{marker}')"
    subpath = f"substr({path}, {marker_pos} + {len(marker) - 1})"
    return (
        f"if({marker_pos} > 0, substring_index({subpath}, '/', 1), '{UNKNOWN_STATION}')"
    )


def is_historical(path: str) -> str:
    return _contains_any(f"lower({path})", HISTORICAL_MARKERS)


def archive_year(path: str, current_year: int) -> str:
    """Infer an archived file's year from its year folder, falling back to digits in its name."""
    folder_year = (
        "int(" + _regexp_extract_or_null(f"concat('/', {path})", r"/(\d\d\d\d)/") + ")"
    )
    filename_year = (
        "int(" + _regexp_extract_or_null(file_name(path), r"_(\d{4})_") + ")"
    )
    two_digit_year = (
        "int(" + _regexp_extract_or_null(file_name(path), r"(\d\d)\d\d") + ")"
    )
    return f"""coalesce(
        CASE WHEN {folder_year} BETWEEN {UNKNOWN_YEAR} AND {current_year} THEN {folder_year} END,
        {filename_year},
        {current_year} - pmod({current_year} - {two_digit_year}, 100),
        {UNKNOWN_YEAR})"""


def run_stamp(run_time: datetime) -> str:
    return f"{as_utc(run_time):%Y%m%d_%H%M%S}"


def remote_path(station: str, name: str) -> str:
    return f"concat('ftp/{COLLECTION_FOLDER}/', {station}, '/data/', {name})"


def raw_path(station: str, name: str) -> str:
    return f"concat('{RAW_FOLDER}/', {station}, '/', {name})"


def snapshot_path(station: str, file_type: str, run_time: str) -> str:
    """Build the snapshot path for a station, file type and run time."""
    formatted_ts = f"translate(left(string({run_time}), 19), ' -:', '_')"
    return f"""concat(
        '{SNAPSHOT_FOLDER}/', {station}, '/processed_data_', upper({station}), '_', {file_type},
        '_', {formatted_ts}, '.parquet')"""


def month_path(acronym: str, date: str) -> str:
    """Build a station's monthly file path for the row's ``file_type`` and the month of ``date``."""
    year = f"substr(string({date}), 1, 4)"
    month = f"substr(string({date}), 6, 2)"
    return f"""concat(
        '{MONTH_FOLDER}/', {acronym}, '/', {TYPE_NAME}, '/', {year}, '/',
        {acronym}, '_', {year}, '_', {month}, '_', file_type, '_formatado.csv')"""


def is_month_file(path: str, *type_codes: str) -> str:
    """Check whether a path is a monthly file of one of the given types (default: any type)."""
    suffix_checks = (
        f"endswith({path}, '_{code}_formatado.csv')"
        for code in type_codes or SERIES_TYPES
    )
    return f"(startswith({path}, '{MONTH_FOLDER}/') AND ({' OR '.join(suffix_checks)}))"


def month_file_type(path: str) -> str:
    return f"substring_index(substring_index({path}, '_', -2), '_', 1)"


def block_path(acronym: str, dates: str) -> str:
    """Build the quarantine file path for a block from its dates and the row's ``file_type``."""
    return f"""concat(
        '{QUARANTINE_FOLDER}/', {acronym}, '/', {TYPE_NAME}, '/', {acronym}, '_', file_type, '_',
        array_join(CAST({dates} AS ARRAY<STRING>), '_'), '_problemas.csv')"""


def treated_path(path: str, run_time: datetime) -> str:
    """Build the destination path for a block file that a repair run moves out of quarantine."""
    relative_path = f"regexp_replace({path}, '^{QUARANTINE_FOLDER}/', '')"
    return f"concat('{TREATED_FOLDER}/{run_stamp(run_time)}/', {relative_path})"


def from_treated_path(path: str) -> str:
    """Recover the original quarantine path; the inverse of ``treated_path``."""
    return f"regexp_replace({path}, '^{TREATED_FOLDER}/[^/]+', '{QUARANTINE_FOLDER}')"


def to_stored_path(path: str) -> str:
    """Encode a data-derived path for safe storage. Ordinary paths are unchanged.

    Names over the file system's length limit are split across subfolders. Colons are escaped, as
    are leading dots and underscores, which could hide a file from Spark or allow path traversal.
    """
    partially_escaped = (
        f"regexp_replace(replace({path}, ':', '%3A'), '(^|/)[.]', '$1%2E')"
    )
    escaped = f"regexp_replace({partially_escaped}, '(^|/)_', '$1%5F')"
    # A character takes up to four bytes, and each split adds a '%' to the chunks on both sides.
    chunk_length = f"if(length(name) = octet_length(name), {_MAX_NAME_LENGTH - 2}, {_MAX_NAME_LENGTH // 4})"
    chunked_name = (
        f"regexp_replace(name, concat('(?s)(.{{', {chunk_length}, '}})(?=.)'), '$1%/%')"
    )
    split_if_too_long = (
        f"name -> if(octet_length(name) > {_MAX_NAME_LENGTH}, {chunked_name}, name)"
    )
    encoded_path = (
        f"array_join(transform(split({escaped}, '/'), {split_if_too_long}), '/')"
    )
    needs_escaping = _contains_any(f"concat('/', {path})", (":", "/.", "/_"))
    return f"if({needs_escaping} OR octet_length({path}) > {_MAX_NAME_LENGTH}, {encoded_path}, {path})"


def from_stored_path(path: str) -> str:
    """Decode a stored path; the inverse of ``to_stored_path``."""
    for escape, original in (("%/%", ""), ("%5F", "_"), ("%2E", "."), ("%3A", ":")):
        path = f"replace({path}, '{escape}', '{original}')"
    return path
