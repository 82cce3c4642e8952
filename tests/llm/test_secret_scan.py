"""Tests that strong patterns match exactly and weak matches are only reported together. All credentials are fake."""

import hashlib
import random
import re

from gristline.llm import queries
from gristline.llm.secret_scan import STRONG_RULE_NAMES, find_secrets
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, sort_rows
from tests.support import get_physical_plan

# Fake credentials for testing only.
ACCESS = "AKIA" + "MADEUP00" * 2
OPAQUE = "MadeUp0ForThisTest1/OnlyZ"
HEX = "0123456789abcdef" * 2

LINKED = {
    f"{ACCESS} {OPAQUE}": [("access", ACCESS), ("opaque", OPAQUE)],
    f"see https://example.org/a and {OPAQUE}": [],
    "user: ann": [],
    "pwd=abc": [],
    "🙂 user: ann, pwd=abc": [("identifier", "user: ann"), ("password", "pwd=abc")],
    "user: ann\n\npwd=abc": [],
    "user: ann\n[other]\npwd=abc": [],
    "user: ann"
    + " " * 200
    + "pwd=abc": [("identifier", "user: ann"), ("password", "pwd=abc")],
    "user: ann" + " " * 201 + "pwd=abc": [],
    "host=db\nlogin=ann\npin=1": [
        ("endpoint", "host=db"),
        ("identifier", "login=ann"),
        ("password", "pin=1"),
    ],
    "user=ann password=madeup1": [
        ("identifier", "user=ann"),
        ("assign", "password=madeup1"),
    ],
    "https://api.example token=madeup1": [
        ("endpoint", "https://api.example"),
        ("assign", "token=madeup1"),
    ],
    "ann@example.org on 192.0.2.1": [],
    "ann@example.org pwd=abc": [
        ("identifier", "ann@example.org"),
        ("password", "pwd=abc"),
    ],
    "192.0.2.1:22 token=madeup1 1.2.3.4.5": [
        ("endpoint", "192.0.2.1:22"),
        ("assign", "token=madeup1"),
    ],
    "db://ann:madeup@example/x": [
        ("endpoint", "db://ann:madeup@example/x"),
        ("userinfo", "ann:madeup"),
    ],
}


def strong_spans(text):
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_strong_spans_match_brute_force_on_edge_case_rows():
    parts = [
        "token",
        "API_KEY",
        "PassWd",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "\n\n",
        "é🙂",
        "abc",
        ACCESS,
        "AKIA12",
        HEX,
    ]
    rows = [
        (n, "".join(random.Random(n).choices(parts, k=40))) for n in range(300)
    ] + EDGE_CASE_ROWS
    rows += [
        (400, f"{LONG_TEXT} {HEX}"),
        (401, f"{HEX} " * 3000),
        (402, "token: token: madeup1"),
        rows[0],
        (None, HEX),
    ]
    scan_df = find_secrets(documents(rows))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(scan_df))
    actual = [
        (row.doc_id, [tuple(s) for s in row.spans if s.kind in STRONG_RULE_NAMES])
        for row in scan_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, strong_spans(text)) for doc_id, text in rows
    )


def test_weak_matches_require_nearby_complementary_match_in_same_scope():
    texts = list(LINKED)
    for doc_id, spans in find_secrets(documents(enumerate(texts))).collect():
        assert [
            (kind, texts[doc_id][start:end]) for kind, start, end in spans
        ] == LINKED[texts[doc_id]]


def test_empty_input_returns_no_rows():
    assert find_secrets(documents([])).isEmpty()


def test_report_counts_and_hashes_strong_spans(tables):
    report = tables.run(queries.secret_report).merge(
        tables.sql("SELECT doc_id, text FROM documents"), how="right"
    )
    assert report.n_assign.sum() > 0
    for row in report.itertuples():
        spans = strong_spans(row.text)
        assert [row.n_assign, row.n_access, row.n_hex] == [
            [s[0] for s in spans].count(kind) for kind in STRONG_RULE_NAMES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(
                ",".join("%s:%d:%d" % span for span in spans).encode()
            ).hexdigest()
        )
