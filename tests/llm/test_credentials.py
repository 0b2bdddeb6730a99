"""Tests for secret detection. All passwords, keys and tokens here are fake."""

import random
import re
from dataclasses import replace
from hashlib import sha256

import numpy as np
import pytest

from stationlake.llm import queries
from stationlake.llm.credentials import network
from stationlake.llm.credentials.decoys import generate_synthetic_findings
from stationlake.llm.credentials.detector import (
    platt_scaling,
    recall_threshold,
    train_detector,
)
from stationlake.llm.credentials.network import CharacterNetwork, Window, sigmoid
from stationlake.llm.credentials.rules import rule_findings
from stationlake.llm.credentials.scan import scan_secrets
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, read_texts
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def hosts(spark):
    rng = random.Random(1)
    return documents(spark, [(i, generate_text(rng, 40)) for i in range(300)])


@pytest.fixture(scope="module")
def detector(hosts):
    return train_detector(generate_synthetic_findings(hosts))


def find_credentials_reference(text):
    key_pattern = "(?ai:password|passwd|secret|token|api_?key)"
    assign_pattern = rf"""{key_pattern}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        *(
            ("assign", *m.span())
            for m in re.finditer(assign_pattern, text)
            if len(m[1]) >= 12
        ),
        *(
            ("access", *m.span())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 18
        ),
        *(
            ("hex", *m.span())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 16
        ),
    ]
    return sorted(matches, key=lambda match: match[1])


def test_query_reports_rule_findings_and_none_for_clean_documents(spark, sample_tables):
    texts = read_texts(sample_tables)
    actual = queries.secret_spans(spark, sample_tables).collect()
    assert len(actual) == len(texts) and any(row.n_assign for row in actual)
    for row in actual:
        expected_spans = ",".join(
            "{}:{}:{}".format(*span)
            for span in find_credentials_reference(texts[row.doc_id])
        )
        counts = tuple(map(expected_spans.count, ("assign", "access", "hex")))
        assert row[1:] == (
            *counts,
            sha256(expected_spans.encode()).hexdigest(),
            expected_spans,
        )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("😀 API_Key' : \"twelve.chars", [("assign", (2, 26))]),
        ("token=eleven.char", []),
        ("token=secret: abcdefghijklmnop", []),
        ("to\N{KELVIN SIGN}en=abcdefghijklmnop", []),
        ("AKIA" + "Z" * 13 + " AKIA" + "Z" * 14, [("access", (18, 36))]),
        ("a" * 15 + "X" + "a" * 16, [("hex", (16, 32))]),
    ],
)
def test_rule_boundary_cases(text, expected):
    assert list(rule_findings(text)) == expected


def test_assignment_span_starts_at_key_and_only_value_is_redacted(spark, detector):
    # These credentials are fake. In the second text, the key name starts inside a hex run.
    texts = ['é Passwd = "0123456789abcdef" ok', "0123456789abcdefapikey:twelve.chars"]
    actual = scan_secrets(
        documents(spark, enumerate(texts)), replace(detector, threshold=2)
    )
    span_columns = (
        "secrets.kind",
        "secrets.start",
        "secrets.value_start",
        "secrets.end",
    )
    expected = [
        (["assign", "hex"], [2, 12], [12, 12], [28, 28], 'é Passwd = "[SECRET]" ok'),
        (["hex", "assign"], [0, 16], [0, 23], [17, 35], "[SECRET]pikey:[SECRET]"),
    ]
    assert_same_rows(actual.select(*span_columns, "redacted"), expected)


def test_network_uses_context_to_detect_secrets_missed_by_rules(spark, detector):
    value = "Zq8rT2mVx7LpB4nKw9Yd3HsF"
    secrets = [
        f"Send Authorization: Bearer {value} now",
        f"use ghp_{value}{value[:12]} here",
    ]
    benign = [
        f'with ETag: "{value}" set',
        "Write to anna.12@mail3.example.com for v1.22.3-rc1.",
    ]
    actual = scan_secrets(documents(spark, enumerate(secrets + benign)), detector)
    expected = ["Send Authorization: Bearer [SECRET] now", "use [SECRET] here", *benign]
    assert_same_rows(actual.select("doc_id", "redacted"), enumerate(expected))


def test_recall_and_calibration_hold_on_unseen_findings(hosts, detector):
    test_rows = generate_synthetic_findings(hosts, n_decoys=3000, seed=9).collect()
    labels = np.array([row.is_secret for row in test_rows])
    probabilities = detector.probabilities([Window(*row[:3]) for row in test_rows])
    predicted = probabilities >= detector.threshold
    assert predicted[labels].mean() > 0.98 and labels[predicted].mean() > 0.95
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.02)


def test_handles_edge_case_rows_and_very_long_texts(spark, detector):
    long_text = "é " * 600_000 + 'token="' + "0f" * 5000 + '" end'
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    actual = scan_secrets(documents(spark, rows), detector)
    starts = [1_200_000, 1_200_007]
    redacted_row = (
        None,
        ["assign", "hex"],
        starts,
        long_text.replace("0f" * 5000, "[SECRET]"),
    )
    expected = [(i, [], [], text) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        redacted_row
    ] * 2
    assert_same_rows(
        actual.select("doc_id", "secrets.kind", "secrets.start", "redacted"), expected
    )


def test_empty_input_yields_synthetic_findings_but_no_scan_rows(spark, detector):
    docs = documents(spark, [])
    assert generate_synthetic_findings(docs, n_decoys=50).count() > 25
    assert scan_secrets(docs, detector).collect() == []


def test_gradients_match_finite_differences():
    weights = {
        name: w.astype(float) + 0.01 for name, w in CharacterNetwork().weights.items()
    }
    windows = [Window("abcdefghijklmnopqrstuvwxyz=:", "s3cr3t-Value", "12345678")]
    gradients = network._ForwardPass(weights, windows).gradients(np.ones(1))
    for name, weight in weights.items():
        delta = np.random.default_rng(1).normal(0, 1e-7, weight.shape)
        perturbed_logits = network._ForwardPass(
            weights | {name: weight + delta}, windows
        ).logits
        logit_diff = (perturbed_logits - network._ForwardPass(weights, windows).logits)[
            0
        ]
        assert logit_diff == pytest.approx((gradients[name] * delta).sum(), rel=1e-3)


def test_platt_scaling_recovers_coefficients_and_threshold_meets_min_recall():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 6, 20_000)
    labels = rng.random(20_000) < sigmoid(0.5 * logits - 1)
    assert platt_scaling(logits, labels) == pytest.approx((0.5, -1), abs=0.06)
    assert recall_threshold(np.arange(1, 100) / 100, min_recall=0.75) == 0.25
    assert recall_threshold(np.full(99, 0.9), min_recall=0.75) == 0.5
