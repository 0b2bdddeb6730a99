"""Regex rules for detecting secrets, and broader candidate extraction for the network to score."""

from __future__ import annotations

import re
from collections.abc import Iterator

Span = tuple[int, int]

# Maps each kind to (pattern, minimum secret length). The last capture group is the secret.
RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]{16,})", 16),
}

# Any text with a finding or a candidate matches this pattern, so other texts can be skipped.
PREFILTER_PATTERN = "[0-9:=]|[a-z][A-Z]|[a-f]{16}|AKIA"

_TOKEN = r"[A-Za-z0-9+/_.~!#$%^&*-]"
_SUSPICIOUS_TOKEN = re.compile(
    rf"(?<!{_TOKEN})(?={_TOKEN}*?(?:[0-9]|[a-z][A-Z])){_TOKEN}{{8,}}+(?:==?+(?![\w\"']))?"
)
_SECRET_ASSIGNMENT = re.compile(
    r"""(?ai)(?:pass|passw(?:or)?d|pwd|secret|token|key|auth)["']? *+[:=] *+["']?([!#-&(-~]{8,})"""
)
_LETTER = re.compile("[A-Za-z]")
_TRAILING_PUNCTUATION = ".,;)}!#$%&*"
_MIN_CANDIDATE_LENGTH = 8


def rule_findings(text: str) -> Iterator[tuple[str, Span]]:
    """Yield the kind and span of each rule's leftmost non-overlapping matches.

    Matches whose secret is shorter than the rule's minimum length are skipped.
    """
    for kind, (pattern, min_length) in RULES.items():
        for match in re.finditer(pattern, text):
            if len(match[match.lastindex]) >= min_length:
                yield kind, match.span()


def value_span(text: str, kind: str, span: Span) -> Span:
    """Return the span of the secret value within a rule match, excluding any assignment prefix."""
    match = re.compile(RULES[kind][0]).match(text, *span)
    return match.span(match.lastindex)


def candidates(text: str) -> list[Span]:
    """Return the sorted spans of candidate secrets.

    Candidates are values assigned to a credential-like name, and other tokens that contain a digit
    or a lowercase-to-uppercase transition.
    """
    assigned_spans = [match.span(1) for match in _SECRET_ASSIGNMENT.finditer(text)]
    boundaries = [
        0,
        *(boundary for span in assigned_spans for boundary in span),
        len(text),
    ]
    token_spans = [
        match.span()
        for start, end in zip(boundaries[::2], boundaries[1::2])
        for match in _SUSPICIOUS_TOKEN.finditer(text, start, end)
    ]
    values = (
        (start, text[start:end].rstrip(_TRAILING_PUNCTUATION))
        for start, end in assigned_spans + token_spans
    )
    return sorted(
        (start, start + len(value))
        for start, value in values
        if len(value) >= _MIN_CANDIDATE_LENGTH and _LETTER.search(value)
    )
