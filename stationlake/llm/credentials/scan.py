"""Scan documents for secrets and redact them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from stationlake.llm.credentials.detector import Detector
from stationlake.llm.credentials.network import Window
from stationlake.llm.credentials.rules import (
    PREFILTER_PATTERN,
    Span,
    candidates,
    rule_findings,
    value_span,
)
from stationlake.llm.support.batches import split_batches
from stationlake.scaling.parallelism import repartition_if_small

LEARNED = "learned"

_SECRETS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, probability: double,"
    " value_start: bigint>>"
)
_ARROW_SECRETS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "probability": pa.float64(),
            "value_start": pa.int64(),
        }
    )
)
_MAX_BATCH_BYTES = 1 << 20

# (kind, span of the full match, span of the secret value within it)
_Finding = tuple[str, Span, Span]


def _find_rule_matches(text: str) -> list[_Finding]:
    return [
        (kind, span, value_span(text, kind, span)) for kind, span in rule_findings(text)
    ]


def _merge_findings(
    text: str,
    rule_matches: list[_Finding],
    probabilities: dict[Span, float],
    threshold: float,
) -> list[tuple]:
    """Merge rule matches with candidates that meet the threshold, sorted by start offset.

    Candidates that are fully covered by rule-matched values are dropped.
    """
    covered = bytearray(len(text))
    for _, _, (start, end) in rule_matches:
        covered[start:end] = b"\1" * (end - start)
    model_findings = [
        (LEARNED, span, span)
        for span, probability in probabilities.items()
        if probability >= threshold and covered.find(0, *span) >= 0
    ]
    findings = sorted(rule_matches + model_findings, key=lambda finding: finding[1][0])
    return [
        (kind, *span, round(probabilities[value], 4), value[0])
        for kind, span, value in findings
    ]


def _scan(texts: pa.Array, detector: Detector) -> Iterator[list[tuple]]:
    """Yield the secrets in each text, scoring the candidates from all texts in a single call."""
    prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    texts_to_scan = [
        text.as_py() if matched else "" for text, matched in zip(texts, prefilter_mask)
    ]
    rule_matches = [_find_rule_matches(text) if text else [] for text in texts_to_scan]
    spans_by_text = [
        sorted({*candidates(text), *(value for _, _, value in matches)}) if text else []
        for text, matches in zip(texts_to_scan, rule_matches)
    ]
    windows = [
        Window.around(text, *span)
        for text, spans in zip(texts_to_scan, spans_by_text)
        for span in spans
    ]
    probabilities = iter(detector.probabilities(windows).tolist())
    for text, matches, spans in zip(texts_to_scan, rule_matches, spans_by_text):
        yield _merge_findings(
            text, matches, dict(zip(spans, probabilities)), detector.threshold
        )


def detect_secrets(text: str | Column, detector: Detector) -> Column:
    """Return an array column of the secrets detected in ``text``.

    Each element has ``kind``, ``start``, ``end``, ``probability`` and ``value_start``. Offsets are
    in code points, and ``end`` is exclusive. Secrets are sorted by start, then by rule order, with
    ``LEARNED`` last. Rule matches are kept regardless of their score. Null text gives an empty
    array.

    A rule finding spans the full match, so an assignment starts at its name. The secret itself
    begins at ``value_start`` and is the part that gets scored and redacted.
    """

    @arrow_udf(_SECRETS_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        batches = split_batches(
            [pa.record_batch({"text": texts})], "text", _MAX_BATCH_BYTES
        )
        results = [
            secrets for batch in batches for secrets in _scan(batch["text"], detector)
        ]
        return pa.array(results, _ARROW_SECRETS)

    return scan(text)


def _redact_secrets(text: str | None, secrets: list[dict], mask: str) -> str | None:
    unmasked_parts, end = [], 0
    for secret in sorted(secrets, key=lambda secret: secret["value_start"]):
        if secret["value_start"] >= end:
            unmasked_parts.append(text[end : secret["value_start"]])
        end = max(end, secret["end"])
    return text and mask.join([*unmasked_parts, text[end:]])


def scan_secrets(
    docs: DataFrame, detector: Detector, mask: str = "[SECRET]"
) -> DataFrame:
    """Return each row's ``doc_id``, detected ``secrets`` and ``redacted`` text, without a shuffle.

    Overlapping secrets are replaced by a single mask, and null text stays null. Each input row
    produces one output row, even if its ID is null or duplicated. Other columns are ignored.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array, secrets: pa.Array) -> pa.Array:
        masked = [
            _redact_secrets(text.as_py(), findings.as_py(), mask)
            for text, findings in zip(texts, secrets)
        ]
        return pa.array(masked, texts.type)

    texts = repartition_if_small(
        docs.selectExpr("doc_id", "make_valid_utf8(text) AS text"), docs
    )
    scanned = texts.withColumn("secrets", detect_secrets("text", detector))
    return scanned.select(
        "doc_id", "secrets", redact("text", "secrets").alias("redacted")
    )
