"""Spark SQL expressions for ASCII lowercasing, whitespace trimming and word counting."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, whitespace

from stationlake.functions.sql import text_literal


def lower_ascii(text: str) -> str:
    """Lowercase only A-Z. ``lower`` is much faster, but equivalent only for ASCII input."""
    translated = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"if(length({text}) = octet_length({text}), lower({text}), {translated})"


def strip_whitespace(text: str) -> str:
    """Trim leading and trailing ASCII whitespace."""
    return f"btrim({text}, {text_literal(whitespace)})"


def word_count(text: str) -> str:
    """Count words delimited by ASCII whitespace. A null text counts as 0."""
    return f"bigint(coalesce(regexp_count({text}, {text_literal(f'[^{whitespace}]+')}), 0))"
