"""Render an HTML element tree as plain text."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, count, repeat
from typing import NamedTuple

from stationlake.llm.pages.tags import (
    BLOCKS,
    CELLS,
    LISTS,
    OWN_LINE,
    PREFORMATTED,
    SPACED,
)
from stationlake.llm.pages.tree import Element

_COLLAPSIBLE = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
_INDENTED = ("blockquote", "dd")
_BLOCK_DISPLAYS = ("block", "flex", "grid", "list-item", "table", "table-row")
_COLUMN_GAP = 2

# Wider cells overflow into the following columns instead of widening their own.
_MAX_COLUMN_WIDTH = 80
# Maximum colspan allowed by the HTML standard.
_MAX_CELL_SPAN = 1000

# Roman numerals for the digits 0-9, and the symbols for one, five and ten at each decimal place.
_ROMAN_DIGITS = ("", "i", "ii", "iii", "iv", "v", "vi", "vii", "viii", "ix")
_ROMAN_PLACES = ("mmm", "cdm", "xlc", "ivx")


class _Cell(NamedTuple):
    lines: list[str]
    n_columns: int
    n_rows: int


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    digits = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(digits[1]) if digits else default


def _format_list_number(number: int, list_type: str) -> str:
    """Format an item number according to the list's ``type``, falling back to decimal."""
    if list_type in ("a", "A") and number > 0:
        quotient, remainder = divmod(number - 1, 26)
        return (_format_list_number(quotient, list_type) if quotient else "") + chr(
            ord(list_type) + remainder
        )
    if list_type in ("i", "I") and 0 < number < 4000:
        roman = "".join(
            _ROMAN_DIGITS[int(digit)].translate(str.maketrans("ivx", letters))
            for digit, letters in zip(f"{number:04d}", _ROMAN_PLACES)
        )
        return roman.upper() if list_type == "I" else roman
    return str(number)


def display_width(line: str) -> int:
    """Return the number of columns a line occupies in a monospace font."""
    if line.isascii():
        return len(line)
    return sum(
        2 if unicodedata.east_asian_width(char) in "WF" else 1
        for char in line
        if not unicodedata.combining(char)
    )


def _place_cells_on_grid(rows: Iterable[list[_Cell]]) -> Iterator[dict[int, _Cell]]:
    """Yield each row's cells keyed by start column, skipping columns occupied by a rowspan."""
    occupied_until: dict[int, int] = {}
    for row_idx, cells in enumerate(rows):
        cells_by_column, column = {}, 0
        for cell in cells:
            while occupied_until.get(column, 0) > row_idx:
                column += 1
            cells_by_column[column] = cell
            if cell.n_rows > 1:
                spanned_columns = range(column, column + cell.n_columns)
                occupied_until |= dict.fromkeys(spanned_columns, row_idx + cell.n_rows)
            column += cell.n_columns
        yield cells_by_column


def _align_table_rows(rows: Iterable[list[_Cell]]) -> list[str]:
    """Render table rows as text lines with left-aligned columns."""
    grid = [
        {col_idx: cell for col_idx, cell in row.items() if cell.lines}
        for row in _place_cells_on_grid(rows)
    ]
    widths: dict[int, int] = defaultdict(int)
    cells = [(col_idx, cell) for row in grid for col_idx, cell in row.items()]
    for col_idx, cell in sorted(cells, key=lambda item: item[1].n_columns):
        required_width = (
            min(max(map(display_width, cell.lines)), _MAX_COLUMN_WIDTH) + _COLUMN_GAP
        )
        span_width = sum(
            widths.get(column, 0) for column in range(col_idx, col_idx + cell.n_columns)
        )
        widths[col_idx] += max(required_width - span_width, 0)
    columns = sorted(widths)
    column_offsets = dict(zip(columns, accumulate(map(widths.get, columns), initial=0)))

    lines = []
    for row in grid:
        parts: dict[int, list[str]] = defaultdict(list)
        line_widths: dict[int, int] = defaultdict(int)
        for col_idx, cell in row.items():
            for line_idx, text in enumerate(cell.lines):
                padding = max(
                    column_offsets[col_idx] - line_widths[line_idx],
                    _COLUMN_GAP if line_widths[line_idx] else 0,
                )
                parts[line_idx].append(" " * padding + text)
                line_widths[line_idx] += padding + display_width(text)
        lines += ["".join(line).rstrip() for line in parts.values()]
    return lines


class _TextFlow:
    """Accumulates the rendered lines of a single page, list item or table cell."""

    def __init__(
        self, preserve_whitespace: bool = False, is_in_list: bool = False
    ) -> None:
        self._keeps_spaces = preserve_whitespace
        self._is_in_list = is_in_list
        self._lines: list[str] = []
        self._open_line: list[str] = []
        self._wants_gap = False
        self._markers: Iterator[int | None] = repeat(None)
        self._step, self._kind = 1, "1"
        self._rows: list[list[_Cell]] = []

    def lines_of(self, element: Element) -> list[str]:
        self._add_children(element)
        self._end_block()
        non_empty = [idx for idx, line in enumerate(self._lines) if line]
        return self._lines[non_empty[0] : non_empty[-1] + 1] if non_empty else []

    def _add_lines(self, lines: list[str]) -> None:
        if lines:
            if self._wants_gap and lines[0] and self._lines and self._lines[-1]:
                self._lines.append("")
            self._lines += lines
            self._wants_gap = False

    def _end_line(self) -> None:
        self._add_lines(["".join(self._open_line).rstrip()])
        self._open_line = []

    def _end_block(self, add_blank_line: bool = False) -> None:
        if self._open_line:
            self._end_line()
        self._wants_gap |= add_blank_line

    def _add_text(self, text: str) -> None:
        if self._keeps_spaces:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._open_line.append(line)
                self._end_line()
        else:
            text = _COLLAPSIBLE.sub(" ", text)
            if not self._open_line or self._open_line[-1].endswith(" "):
                text = text.removeprefix(" ")
        if text:
            self._open_line.append(text)

    def _add_children(self, element: Element) -> None:
        for child in element.children:
            if isinstance(child, str):
                self._add_text(child)
            elif child.tag == "br":
                self._end_line()
            else:
                self._add_element(child)

    def _add_element(self, element: Element) -> None:
        tag = element.tag
        display = element.style.get("display")
        is_block = (
            display in _BLOCK_DISPLAYS if display else tag in BLOCKS or tag in OWN_LINE
        )
        add_blank_line = tag in SPACED and not (tag in LISTS and self._is_in_list)
        saved_whitespace_mode = self._keeps_spaces
        self._keeps_spaces |= tag in PREFORMATTED or "pre" in element.style.get(
            "white-space", ""
        )
        if is_block:
            self._end_block(add_blank_line)
        if tag in LISTS:
            self._add_list(element)
        elif tag == "li":
            self._add_item(element)
        elif tag in _INDENTED:
            self._add_indented("  ", self._inner_lines(element))
        elif tag in ("table", "tr") or tag in CELLS and self._rows:
            self._add_table_part(element)
        else:
            self._add_children(element)
        if is_block:
            self._end_block(add_blank_line)
        self._keeps_spaces = saved_whitespace_mode

    def _inner_lines(self, element: Element) -> list[str]:
        return _TextFlow(self._keeps_spaces, element.tag == "li").lines_of(element)

    def _add_indented(self, marker: str, lines: list[str]) -> None:
        self._end_block()
        prefixes = [marker, *repeat(" " * len(marker), len(lines))]
        self._add_lines(
            [line and prefix + line for prefix, line in zip(prefixes, lines)]
        )

    def _add_list(self, element: Element) -> None:
        saved_state = self._markers, self._step, self._kind
        self._markers, self._step = repeat(None), (
            -1 if "reversed" in element.attributes else 1
        )
        if element.tag == "ol":
            n_items = sum(
                getattr(child, "tag", None) == "li" for child in element.children
            )
            start = _parse_int_attribute(
                element, "start", 1 if self._step > 0 else n_items
            )
            self._markers, self._kind = count(
                start, self._step
            ), element.attributes.get("type", "")
        self._add_children(element)
        self._markers, self._step, self._kind = saved_state

    def _add_item(self, element: Element) -> None:
        number, marker = next(self._markers), "- "
        if number is not None:
            number = _parse_int_attribute(element, "value", number)
            self._markers = count(number + self._step, self._step)
            marker = f"{_format_list_number(number, self._kind)}. "
        self._add_indented(marker, self._inner_lines(element))

    def _add_table_part(self, element: Element) -> None:
        """Buffer cells until the table ends, so captions and other non-cell text render first."""
        if element.tag in CELLS:
            n_columns = min(
                max(_parse_int_attribute(element, "colspan", 1), 1), _MAX_CELL_SPAN
            )
            cell = _Cell(
                self._inner_lines(element),
                n_columns,
                _parse_int_attribute(element, "rowspan", 1),
            )
            self._rows[-1].append(cell)
        elif element.tag == "tr" and self._rows:
            self._rows.append([])
            self._add_children(element)
        else:
            saved_rows, self._rows = self._rows, [[]]
            self._add_children(element)
            self._end_block()
            self._add_lines(_align_table_rows(self._rows))
            self._rows = saved_rows


def render(root: Element) -> str:
    """Render a tree as plain text with block spacing, list markers and aligned table columns."""
    return "\n".join(_TextFlow().lines_of(root)).replace("\N{NO-BREAK SPACE}", " ")
