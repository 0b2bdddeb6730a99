"""SQL expressions for parsing and formatting CSV lines with any number of columns.

A quoted cell may contain commas, a doubled quote inside it is an escaped quote, and an unterminated
quoted cell extends to the end of the line. ``from_csv`` cannot be used because it needs the column
count up front, and here the count depends on the data.
"""

from __future__ import annotations

from stationlake.functions.sql import let

_ASCII_SPACE = r"' \t\n\u000B\u000C\r'"

# Fast path: quoted cells rarely contain commas or quotes, so stripping the quotes usually suffices.
_SIMPLE_QUOTING_PATTERN = r"""r'^(?>[^"]*)(?:"[^",]*"(?!")[^"]*)*+\z'"""
_CELL_PATTERN = r"""r',"?((?<=")(?:[^"]++|"")*+|[^,]*+)[^,]*+'"""


def trim_whitespace(text: str) -> str:
    """The text without leading and trailing ASCII white space."""
    return f"btrim({text}, {_ASCII_SPACE})"


def normalize_text(text: str) -> str:
    """Trim and lowercase a name or code for comparison."""
    return f"lower({trim_whitespace(text)})"


def _has_simple_quoting(line: str) -> str:
    return f"""(NOT contains({line}, '"') OR {line} RLIKE {_SIMPLE_QUOTING_PATTERN})"""


def _unquote_cells(line: str) -> str:
    """Return the unquoted cell values, joined by newlines."""
    values = f"regexp_extract_all(concat(',', {line}), {_CELL_PATTERN}, 1)"
    return rf"""replace(array_join({values}, '\n'), '""', '"')"""


def strip_csv_quoting(line: str) -> str:
    """Remove CSV quoting, replacing embedded commas with newlines, which never occur in a cell."""
    return rf"""
        CASE WHEN {_has_simple_quoting(line)} THEN replace({line}, '"', '')
             ELSE translate({_unquote_cells(line)}, ',\n', '\n,') END"""


def split_cells(line: str) -> str:
    """Split a line into untrimmed cells, keeping empty cells as ``''``."""
    return rf"""
        CASE WHEN {_has_simple_quoting(line)} THEN split(replace({line}, '"', ''), ',')
             ELSE split({_unquote_cells(line)}, '\n') END"""


def cell_count(line: str) -> str:
    """Count the cells in a line; an empty line counts as one cell."""
    return f"""
        CASE WHEN {_has_simple_quoting(line)}
             THEN octet_length({line}) - octet_length(replace({line}, ',', '')) + 1
             ELSE regexp_count(concat(',', {line}), {_CELL_PATTERN}) END"""


def resize_array(items: str, width: str) -> str:
    """Truncate or null-pad a string array to exactly ``width`` elements."""
    padding = f"array_repeat(CAST(NULL AS STRING), {width} - size({items}))"
    return f"""
        CASE WHEN size({items}) = {width} THEN {items}
             ELSE slice(concat({items}, {padding}), 1, {width}) END"""


def split_nullable_cells(line: str) -> str:
    """Split a line into untrimmed cells, converting empty cells to null."""
    empty_to_null = "if(array_contains(found, ''), transform(found, c -> if(c = '', NULL, c)), found)"
    return let("found", split_cells(line), empty_to_null)


def split_cells_to_width(line: str, width: str = "NULL") -> str:
    """Like ``split_nullable_cells``, but truncate or pad to ``width`` unless it is null."""
    resized = resize_array("filled", f"coalesce({width}, size(filled))")
    return let("filled", split_nullable_cells(line), resized)


def cell_at(line: str, index: str) -> str:
    """Return the cell at a zero-based index, or null if it is out of range."""
    partial_split = f"split({line}, ',', {index} + 2)"
    return f"""get(if(contains({line}, '"'), {split_cells(line)}, {partial_split}), {index})"""


def cells_at(line: str, indices: str) -> str:
    """Return the cells at the given zero-based indices, with null for any out of range."""
    return let("found", split_cells(line), f"transform({indices}, p -> get(found, p))")


def csv_cell(text: str) -> str:
    """Format a string as a CSV cell, quoting it only when necessary."""
    return f"""if({text} RLIKE '[",]', concat('"', replace({text}, '"', '""'), '"'), {text})"""
