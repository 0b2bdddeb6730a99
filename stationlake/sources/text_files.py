"""Read folders recursively into DataFrames with one row per file or per numbered line.

As usual in Spark, empty files and names starting with a dot or an underscore are ignored.
"""

from __future__ import annotations

from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from stationlake.functions.paths import MONTH_FOLDER, from_stored_path
from stationlake.functions.sql import add_columns, named_columns, text_literal
from stationlake.scaling.checkpoints import freeze
from stationlake.scaling.joins import Lookup
from stationlake.schemas import TABLE_SCHEMAS
from stationlake.session import session_setting
from stationlake.sources.tables import empty_table
from stationlake.storage import Location

WHOLE_FILE_BYTES = 16 * 1024 * 1024
MAX_NAMED_FILES = 10_000

_BYTE_ORDER_MARK = "X'EFBBBF'"

MODIFIED_AT = (
    "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    " + INTERVAL '0.001' SECOND * unix_millis(_metadata.file_modification_time)"
)


def relative_path(root: Location, uri: str = "_metadata.file_path") -> str:
    """Return a SQL expression for a scanned file's path relative to ``root``."""
    root_path = unquote(urlsplit(root.uri()).path).rstrip("/")
    path_expr = f"url_decode(replace(regexp_replace({uri}, '^[^:/]+:(//[^/]*)?', ''), '+', '%2B'))"
    return from_stored_path(f"substr({path_expr}, {len(root_path) + 2})")


def _scan_tree(
    top: Location, source: str, pattern: str, skip_unreadable: bool
) -> DataFrame:
    """Recursively scan the files under ``top`` that match ``pattern``."""
    reader = top.spark.read.format(source).options(
        recursiveFileLookup=True,
        pathGlobFilter=pattern,
        ignoreCorruptFiles=skip_unreadable,
        ignoreMissingFiles=skip_unreadable,
    )
    # Cap listing parallelism: the default of one task per subfolder costs more than the listing.
    parallelism = str(4 * top.spark.sparkContext.defaultParallelism)
    with session_setting(
        top.spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        parallelism,
    ):
        return reader.load(top.path)


def list_files(
    spark: SparkSession, folder: str, below: str = "", pattern: str = "*"
) -> DataFrame:
    """Return a ``file_listing`` of ``folder`` or its subfolder ``below``, without opening files."""
    root = Location(spark, folder)
    scan_root = root / below
    if not scan_root.exists():
        return empty_table(spark, TABLE_SCHEMAS["file_listing"])
    return _scan_tree(scan_root, "binaryFile", pattern, skip_unreadable=False).select(
        *named_columns(
            file_path=relative_path(root), size_bytes="length", modified_at=MODIFIED_AT
        )
    )


def read_text_lines(
    spark: SparkSession,
    folder: str,
    below: str = "",
    pattern: str = "*",
    only: DataFrame | None = None,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Recursively read UTF-8 files into rows of ``file_path``, ``line_no`` and ``line_text``.

    Paths are relative to ``folder``, line numbers are 1-based, and invalid bytes become U+FFFD.
    A leading byte-order mark is stripped. Small files are read whole to avoid a shuffle, and large
    files are read in parallel splits; both methods produce the same lines.

    Missing or unreadable files raise an error unless ``skip_unreadable`` is set.
    ``only`` is a file pruning hint: if its ``file_path`` column lists at most ``MAX_NAMED_FILES``
    files, no others are opened.
    """
    small_files_df, large_file_lines_df = read_by_size(
        spark, folder, WHOLE_FILE_BYTES, below, pattern, only, skip_unreadable
    )
    lines_df = split_into_lines(small_files_df)
    return (
        lines_df if large_file_lines_df is None else lines_df.union(large_file_lines_df)
    )


def read_by_size(
    spark: SparkSession,
    folder: str,
    whole_bytes: int,
    below: str = "",
    pattern: str = "*",
    only: DataFrame | None = None,
    skip_unreadable: bool = False,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the ``content`` of files up to ``whole_bytes``, and the lines of any larger files."""
    root = Location(spark, folder)
    scan_root = root / below
    if not scan_root.exists():
        return empty_table(spark, "content binary, file_path string"), None
    file_filter = _file_filter_expr(root, only)
    files_df = _scan_tree(scan_root, "binaryFile", pattern, skip_unreadable).filter(
        file_filter
    )
    is_large = f"_metadata.file_size > {whole_bytes}"
    small_files_df = files_df.filter(f"NOT {is_large}").select(
        "content", *named_columns(file_path=relative_path(root))
    )
    if files_df.filter(is_large).isEmpty():
        return small_files_df, None
    lines_df = _scan_tree(scan_root, "text", pattern, skip_unreadable).filter(
        f"{file_filter} AND {is_large}"
    )
    return small_files_df, _number_lines_across_splits(lines_df, root)


def _file_filter_expr(root: Location, only: DataFrame | None) -> str:
    """Build a file metadata predicate that lets Spark prune files before opening them."""
    if only is None:
        return "true"
    path_rows = only.select("file_path").distinct().take(MAX_NAMED_FILES + 1)
    if len(path_rows) > MAX_NAMED_FILES:
        return "true"
    path_literals = ", ".join(text_literal(row.file_path) for row in path_rows)
    return f"{relative_path(root)} IN ({path_literals})" if path_rows else "false"


def read_month_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder's CSV files as the ``formatted_lines`` of monthly files."""
    lines_df = read_text_lines(spark, folder, pattern="*.csv")
    return add_columns(lines_df, file_path=f"concat('{MONTH_FOLDER}/', file_path)")


def with_line_arrays(files_df: DataFrame) -> DataFrame:
    """Decode each row's binary ``content`` and replace it with a ``lines`` array."""
    other_cols = [name for name in files_df.columns if name != "content"]
    without_bom = (
        f"if(substr(content, 1, 3) = {_BYTE_ORDER_MARK}, substr(content, 4), content)"
    )
    text = f"make_valid_utf8(string({without_bom}))"
    decoded_df = add_columns(files_df, text=rf"replace({text}, '\r\n', '\n')")
    split_df = add_columns(decoded_df, pieces=r"split(replace(text, '\r', '\n'), '\n')")
    n_lines = "size(pieces) - int(try_element_at(pieces, -1) = '')"
    return split_df.selectExpr(*other_cols, f"slice(pieces, 1, {n_lines}) AS lines")


def split_into_lines(files_df: DataFrame) -> DataFrame:
    """Explode binary ``content`` into one row per line, with ``line_no`` and ``line_text``."""
    other_cols = [name for name in files_df.columns if name != "content"]
    exploded_df = with_line_arrays(files_df).selectExpr(
        *other_cols, "posexplode_outer(lines)"
    )
    # With a non-outer explode, Spark infers a non-empty filter that would split every file twice.
    return exploded_df.filter("pos IS NOT NULL").selectExpr(
        *other_cols, "pos + 1L AS line_no", "col AS line_text"
    )


def _number_lines_across_splits(text: DataFrame, root: Location) -> DataFrame:
    """Number lines by position within a split, offset by the line counts of preceding splits."""
    indexed_df = freeze(
        text.select(
            *named_columns(
                uri="_metadata.file_path",
                split_start="_metadata.file_block_start",
                tag="monotonically_increasing_id()",
                line_text="make_valid_utf8(value)",
            )
        )
    )
    split_offsets_df = add_columns(
        indexed_df.groupBy("uri", "split_start").agg(
            *named_columns(n="count(*)", last_tag="max(tag)")
        ),
        file_path=relative_path(root, "uri"),
        shift="sum(n) OVER (PARTITION BY uri ORDER BY split_start) - last_tag",
    )
    joined_df = Lookup(split_offsets_df).attach(indexed_df, ["uri", "split_start"])
    return joined_df.selectExpr("file_path", "tag + shift AS line_no", "line_text")
