"""All credentials, names and hosts in this module are synthetic test data."""

import hashlib
import random
import re

import pytest

from starsift.llm import queries
from starsift.llm.secret_scan import find_secrets
from tests.llm.texts import EDGE_CASE_DOCUMENTS, generate_text
from tests.support import assert_same_rows

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_OPAQUE_SECRET = "MadeUp0/ForTheTest1+" * 2
FAKE_HEX_SECRET = "0123abcd" * 3

CASES = {
    f"é\U0001f600 {FAKE_ACCESS_KEY} and {FAKE_OPAQUE_SECRET}": [
        ("access", FAKE_ACCESS_KEY, True),
        ("opaque", FAKE_OPAQUE_SECRET, True),
    ],
    f"{FAKE_OPAQUE_SECRET} alone, with pwd=abc": [],
    "user=sam wrote at https://forum.example.org/a": [],
    f"{FAKE_ACCESS_KEY}\n\n{FAKE_OPAQUE_SECRET}": [("access", FAKE_ACCESS_KEY, False)],
    "user = sam\r\n[other]\r\npwd = abc": [],
    f"{FAKE_ACCESS_KEY}{' ' * 256}{FAKE_OPAQUE_SECRET}": [
        ("access", FAKE_ACCESS_KEY, True),
        ("opaque", FAKE_OPAQUE_SECRET, True),
    ],
    f"{FAKE_ACCESS_KEY}{' ' * 257}{FAKE_OPAQUE_SECRET}": [
        ("access", FAKE_ACCESS_KEY, False)
    ],
    "db://sam:h!nt@db.example.org:5432/x": [
        ("login", "sam", True),
        ("passphrase", "h!nt", True),
        ("endpoint", "db.example.org:5432", True),
    ],
    f"Login: sam\nTOKEN = '{FAKE_HEX_SECRET}'": [
        ("login", "sam", True),
        ("assign", FAKE_HEX_SECRET, True),
        ("hex", FAKE_HEX_SECRET, True),
    ],
    f"{generate_text(0, 50_000)} password=madeup": [("assign", "madeup", False)],
}


@pytest.fixture(scope="module")
def spans(documents):
    return dict(find_secrets(documents(CASES)).collect())


@pytest.mark.parametrize("number", range(len(CASES)))
def test_weak_matches_require_nearby_complement_in_same_scope(spans, number):
    text, expected = list(CASES.items())[number]
    assert [
        (s.kind, text[s.start : s.end], s.linked) for s in spans[number]
    ] == expected


def test_interval_join_matches_pairwise_comparison(documents):
    fragments = ["user=sam ", "pwd=abc ", " " * 7, " " * 30, "pwd=" + "z" * 70 + " "]
    text = "".join(random.Random(0).choices(fragments, k=2_000))
    candidates = [
        (match[1], *match.span(2)) for match in re.finditer(r"(user|pwd)=(\w+)", text)
    ]
    expected = [
        (start, end)
        for kind, start, end in candidates
        if any(k != kind and max(s - end, start - e) <= 20 for k, s, e in candidates)
    ]
    ((_, actual),) = find_secrets(documents([text]), reach=20).collect()
    assert [(span.start, span.end) for span in actual] == expected and len(
        expected
    ) < len(candidates)


def test_strong_secret_kinds_match_reference_regexes(spark, documents, tmp_path):
    assign_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    reference_rules = {
        "assign": (re.compile(assign_regex, re.I | re.A), 6),
        "access": (re.compile("AKIA[A-Z0-9]+"), 20),
        "hex": (re.compile("[0-9a-f]+"), 24),
    }
    fragments = ["token", "API_Key", "toKen", "AKIA", "0123456789", "ab", *'=:" é']
    texts = [
        "".join(random.Random(seed).choices(fragments, k=150)) for seed in range(200)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        matches = sorted(
            (match.start(), rule_index, f"{kind}:%d:%d" % match.span())
            for rule_index, (kind, (pattern, min_length)) in enumerate(
                reference_rules.items()
            )
            for match in pattern.finditer(text)
            if len(match[pattern.groups]) >= min_length
        )
        counts = [
            sum(rule_index == kind for _, rule_index, _ in matches) for kind in range(3)
        ]
        serialized_spans = ",".join(span for *_, span in matches)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.document_secrets(spark, str(tmp_path))
    assert_same_rows(result.drop("spans", "n_linked"), expected)


def test_reported_assignment_span_includes_key_name(spark, documents, tmp_path):
    texts = [f"é token = '{FAKE_HEX_SECRET}'", "user=sam secret=madeup!"]
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        queries.document_secrets(spark, str(tmp_path)).select("doc_id", "spans"),
        [(0, "assign:2:35,hex:11:35"), (1, "login:5:8,assign:9:22,passphrase:16:23")],
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert_same_rows(
        find_secrets(odd_docs), [(row[0], []) for row in EDGE_CASE_DOCUMENTS]
    )
    assert find_secrets(no_docs).isEmpty()


def test_rows_with_duplicate_ids_are_scanned_independently(frame):
    rows = [
        (1, FAKE_ACCESS_KEY),
        (1, FAKE_ACCESS_KEY),
        (1, FAKE_OPAQUE_SECRET),
        (None, FAKE_ACCESS_KEY),
    ]
    result = find_secrets(frame(rows, "doc_id long, text string")).select(
        "doc_id", "spans.kind"
    )
    assert_same_rows(
        result, [(1, ["access"]), (1, ["access"]), (1, []), (None, ["access"])]
    )
