"""SQL expressions for parsing numbers and detecting missing measurements.

Arguments are repeated in the generated SQL, so pass column names rather than expensive expressions.
"""

from __future__ import annotations

from stationlake.functions.cells import split_cells
from stationlake.functions.sql import let
from stationlake.functions.times import LOGGER_TIME
from stationlake.schemas import ABSENT_SENSOR, FAILED_READING

# A cast alone would also accept '1d', hexadecimal and 'NaN', and is very slow on invalid input.
_PLAIN_DECIMAL = r"r'^-?\d+\.?\d*\z'"
_ANY_DECIMAL = r"r'^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z'"


def is_finite(value: str) -> str:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return f"abs({value}) < double('Infinity')"


def _is_plain_decimal(text: str) -> str:
    """Check whether a string is a plain decimal that is too short to overflow."""
    return f"(octet_length({text}) < 30 AND {text} RLIKE {_PLAIN_DECIMAL})"


def to_number(text: str) -> str:
    """Parse a decimal string as a double, returning null if it is invalid or not finite.

    The sign, decimal point and exponent are optional.
    """
    value = f"try_cast({text} AS DOUBLE)"
    starts_with_letter = f"{text} >= 'A'"
    return f"""
        CASE WHEN {starts_with_letter} THEN NULL
             WHEN {_is_plain_decimal(text)} OR if({text} RLIKE {_ANY_DECIMAL}, {is_finite(value)}, NULL)
             THEN {value} END"""


def to_numbers(strings: str) -> str:
    """Apply ``to_number`` to each element of an array."""
    return f"transform({strings}, item -> {to_number('item')})"


def is_well_formed_row(line: str) -> str:
    """Check whether a line is a quoted timestamp followed only by plain decimals and ``"NAN"``.

    A single regex match on the line avoids validating each cell separately.
    """
    return (
        rf"""({line} RLIKE r'^{LOGGER_TIME}(?:,-?\d{{1,30}}(?:\.\d*)?|,"NAN")*+\z')"""
    )


def _split_well_formed_row(line: str, placeholder: str) -> str:
    """Split a well-formed row, replacing non-numeric cells with ``placeholder``."""
    return f"""split(concat('{placeholder}', replace(substr({line}, 22), '"NAN"', '{placeholder}')), ',')"""


def numbers_at(line: str, indices: str) -> str:
    """Parse the cells at the given zero-based indices as doubles; null if missing or invalid."""
    numbers = f"""
        CASE WHEN {is_well_formed_row(line)}
             THEN CAST({_split_well_formed_row(line, "NaN")} AS ARRAY<DOUBLE>)
             ELSE {to_numbers(split_cells(line))} END"""
    return let(
        "parsed", numbers, f"transform({indices}, p -> nanvl(get(parsed, p), NULL))"
    )


def number_texts_at(line: str, indices: str) -> str:
    """Like ``numbers_at``, but return the raw strings; null or empty if missing or invalid."""
    null_if_non_numeric = f"item -> if({to_number('item')} IS NULL, NULL, item)"
    numeric_strings = f"""
        CASE WHEN {is_well_formed_row(line)} THEN {_split_well_formed_row(line, "")}
             ELSE transform({split_cells(line)}, {null_if_non_numeric}) END"""
    return let("texts", numeric_strings, f"transform({indices}, p -> get(texts, p))")


def to_exact_int(value: str) -> str:
    """Cast a double to int, returning null unless it is a whole number that fits in 32 bits."""
    return f"""
        CASE WHEN {value} BETWEEN -2147483648 AND 2147483647 AND {value} = rint({value})
             THEN CAST({value} AS INT) END"""


def repair_number(text: str) -> str:
    """Repair a malformed numeric string and parse it with ``to_number``.

    Commas become decimal points, and a run of digits with a trailing dash becomes ``0``.
    """
    repaired = f"regexp_replace(replace({text}, ',', '.'), '(?<![0-9])[0-9]++-', '0')"
    return f"""
        CASE WHEN {text} = '' THEN NULL
             WHEN {_is_plain_decimal(text)} THEN CAST({text} AS DOUBLE)
             ELSE {let("mended", repaired, to_number("mended"))} END"""


def null_if_invalid(value: str) -> str:
    """Replace sentinel, NaN and infinite measurements with null."""
    return f"""
        CASE WHEN {is_finite(value)} AND {value} != {FAILED_READING} AND {value} != {ABSENT_SENSOR}
             THEN {value} END"""
