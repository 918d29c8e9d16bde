import math
import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import documents, listed, generate_text
from wickwork.llm.secret_scan import Scanner, peak_entropy, redact_secrets, scan_secrets

# All credentials in this file are fake test values.
ALPHANUMERIC_SECRET = "q7Zp2LxV9mKd4RtB8nWc3Hs6"
AWS_ACCESS_KEY = "AKIA" + "Q3Z7M2XW9TB4LK8D"
HEX_SECRET = "9f3b7c1e5a2d8046bc91e7f3"


@given(st.text("abcd01", max_size=40), st.integers(1, 12))
def test_incremental_entropy_matches_shannon_formula(candidate, window_size):
    windows = [
        candidate[i : i + window_size] for i in range(len(candidate) - window_size + 1)
    ]
    entropies = [
        -sum(n / window_size * math.log2(n / window_size) for n in Counter(w).values())
        for w in windows
    ]
    assert peak_entropy(candidate, window_size) == pytest.approx(
        max(entropies, default=0), abs=1e-8
    )


TEXT_FRAGMENTS = [
    "PassWord",
    "token",
    "api_key",
    "ſecret",
    "=",
    ":",
    " ",
    '"',
    "ab",
    "é",
    HEX_SECRET[:12],
    "AKIA",
]
TEXT_FRAGMENTS += ["token=", AWS_ACCESS_KEY[4:12], AWS_ACCESS_KEY]


@settings(max_examples=400)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_known_patterns_return_leftmost_matches_meeting_min_length(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    expected = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text)
        if len(m[2]) >= 6
    ]
    expected += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    expected += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    actual = [span[:3] for span in Scanner().find(text) if span[3] is None]
    assert actual == sorted(expected, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        (f"use {ALPHANUMERIC_SECRET} here", ["entropy_mixed"]),
        (f"{'a' * 300}{ALPHANUMERIC_SECRET}", ["hex", "entropy_mixed"]),
        (HEX_SECRET.upper(), ["entropy_hex"]),
        (ALPHANUMERIC_SECRET.upper(), ["entropy_upper"]),
        (f"{AWS_ACCESS_KEY} token='{HEX_SECRET}'", ["access", "assign", "hex"]),
        ("token = example-value", ["assign"]),
        ("Donaudampfschifffahrtsgesellschaft uncopyrightablewordsmix", []),
        ("AbstractSingletonProxyFactoryBean2 docs/2020/quick-brown-fox-jumps", []),
        ("3f2b8c1e-5a7d-4046-bc91-e7f39a0d6b25", []),
        (
            f"sha256: {ALPHANUMERIC_SECRET} data:image/png;base64,{ALPHANUMERIC_SECRET * 3} {ALPHANUMERIC_SECRET}EXAMPLE",
            [],
        ),
        (string.ascii_letters + string.digits, []),
    ],
)
def test_detects_high_entropy_strings_unless_allowlisted(text, kinds):
    assert [span[0] for span in Scanner().find(text)] == kinds


def test_detects_random_keys_with_high_recall():
    rng = random.Random(0)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(500)
    ]
    assert sum(bool(Scanner().find(key)) for key in keys) >= 490


def test_redaction_merges_overlapping_spans_and_uses_code_point_offsets(spark):
    text = f'{AWS_ACCESS_KEY} 🙂é token = "{HEX_SECRET}" and {ALPHANUMERIC_SECRET}'
    input_df = documents(spark, [text, f"{generate_text(400_000, 1)} {AWS_ACCESS_KEY}"])
    short_doc, long_doc = scan_secrets(input_df).orderBy("doc_id").collect()
    assert [text[span.start : span.end] for span in short_doc.secrets][2:] == [
        HEX_SECRET,
        ALPHANUMERIC_SECRET,
    ]
    assert [span.kind for span in long_doc.secrets] == ["access"]
    redacted_df = redact_secrets(input_df, mark="#", length_column="n_chars")
    assert redacted_df.orderBy("doc_id").select("text", "n_chars").first() == (
        '# 🙂é #" and #',
        13,
    )
    assert scan_secrets(redacted_df).filter("size(secrets) > 0").count() == 0


def test_handles_edge_case_rows_and_empty_input(odd, nothing):
    assert [row.secrets for row in scan_secrets(odd).collect()] == [[]] * 9
    assert listed(redact_secrets(odd, length_column="n_chars")) == listed(odd)
    assert listed(scan_secrets(nothing)) == listed(redact_secrets(nothing)) == []
