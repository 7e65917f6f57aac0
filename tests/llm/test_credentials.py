"""Test the credential scan against reference Python regexes. All credentials in this file are fake."""

import hashlib
import random
import re

from statloom.llm import queries
from statloom.llm.credentials import group_credentials_by_document, find_credentials
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns

SCHEMA = "doc_id long, source string, text string"
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]
FRAGMENTS = [
    "Token",
    "api_key",
    "paſſword",
    "'",
    " ",
    ":",
    "=",
    "AKIA",
    "Q7W8E9R0",
    "0a1b2c3d4e5f",
    "🙂",
    "\n",
    "token: ",
]


def reference_scan(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    counts = [sum(rule_index == i for _, rule_index, _ in spans) for i in range(3)]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span for *_, span in spans).encode()).hexdigest(),
    )


def test_base_spans_match_reference_regexes(spark, frame, tmp_path):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(300)]
    rows = list(
        enumerate(
            [*texts, *EDGE_CASE_TEXTS, "é secret=abc123 " * 20_000, "f" * 300_000]
        )
    )
    rows += [*rows[:5], (None, texts[0]), (0, texts[1])]
    docs = frame(
        [(doc_id, None if len(text or "") % 2 else "s", text) for doc_id, text in rows],
        SCHEMA,
    )
    with_conflicting_columns(docs).write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.secret_scan(spark, str(tmp_path))
    assert_same_rows(
        result.select(result.columns[:5]), [reference_scan(*row) for row in rows]
    )


def test_ownership_separates_examples_from_live_credentials(frame):
    example_token = "ghp_Zq81LmXw72NvBc63KdHs"
    live_token = "ghp_Tr45YuIo90PaSd12FgHj"
    rows = [
        (i, f"owner{i}/docs", f"secret=k9Xw27Lq01 {example_token}") for i in range(3)
    ]
    rows += [
        (10 + i, f"acme/repo{i}", f"é {live_token} db://root:s3cr3tPw9@host")
        for i in range(2)
    ]
    rows += [
        (
            20,
            "solo",
            "password = changeme123 a-long-name-of-many-ordinary-words-in-a-row",
        )
    ]
    rows += [(30, "one", "token=Hq72Mx91Zp"), (31, None, "token=Hq72Mx91Zp")]
    findings = find_credentials(frame(rows, SCHEMA)).filter("doc_id % 10 = 0")
    assert_same_rows(
        findings.select(
            "doc_id", "kind", "start", "end", "repositories", "owners", "verdict"
        ),
        [
            (0, "assign", 0, 17, 3, 3, "example"),
            (10, "prefixed", 2, 26, 2, 1, "live"),
            (10, "url", 37, 46, 2, 1, "live"),
            (20, "assign", 0, 22, 1, 1, "placeholder"),
            (30, "assign", 0, 16, 2, 2, "shared"),
        ],
    )


def test_assignment_span_includes_keyword_and_value(frame):
    findings = find_credentials(
        frame([(1, "solo", '🙂 Token = "' + "0a1b2c3d4e5f" * 2)], SCHEMA)
    )
    assert_same_rows(
        findings.select("kind", "start", "value_start", "end"),
        [("assign", 2, 11, 35), ("hex", 11, 11, 35)],
    )


def test_empty_input_returns_no_rows(frame):
    docs = frame([], SCHEMA)
    assert group_credentials_by_document(docs, find_credentials(docs)).collect() == []
