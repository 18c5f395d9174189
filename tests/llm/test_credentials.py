"""All keys, passwords and hosts in this file are fake test data."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldwatch.llm import credentials, queries
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_sorted, prose
from tests.support import assert_same_rows, read_stored_rows

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
HIGH_ENTROPY_SECRET = "q7Zx2Lm9Vb4Tn8Kc1Rw5Hy3Jd6Fs0Gp+Ae/UiOXz"
FRAGMENTS = [
    *"=: \"'\né😀",
    "Token",
    "API_key",
    "ſecret",
    "AKIA",
    "ABCD1234",
    "abcdef012345",
    "x.y",
]


def find_reference_matches(text):
    key_pattern = "(password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            rf"""(?ai){key_pattern}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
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


def detect_credentials(text):
    return [
        (kind, text[start:end])
        for kind, start, end in credentials.find_credential_spans(text)
    ]


def test_query_counts_and_hashes_strong_matches(spark, sample_dir):
    expected = []
    for row in read_stored_rows(sample_dir, "documents"):
        spans = find_reference_matches(row["text"])
        counts = {
            f"n_{k}": sum(s[0] == k for s in spans) for k in ("assign", "access", "hex")
        }
        digest = sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append({"doc_id": row["doc_id"], "base_sha256": digest} | counts)
    assert any(row["n_assign"] for row in expected)
    assert_same_rows(queries.secret_spans(spark, sample_dir).drop("spans"), expected)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=10, max_size=60).map("".join))
def test_linking_preserves_strong_matches(text):
    strong_spans = [
        span
        for span in credentials.find_credential_spans(text)
        if span.kind in credentials.STRONG_KINDS
    ]
    assert strong_spans == find_reference_matches(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            f"{FAKE_ACCESS_KEY}\n{HIGH_ENTROPY_SECRET}",
            [("access", FAKE_ACCESS_KEY), ("secret", HIGH_ENTROPY_SECRET)],
        ),
        ("DB_USER=ada\ndbPass: 'x1'", [("identifier", "ada"), ("secret", "x1")]),
        (
            "Server=db.example.org;Pwd=k!;",
            [("endpoint", "db.example.org"), ("secret", "k!")],
        ),
        (
            'login: "ada", token = abcdefg',
            [("identifier", "ada"), ("assign", "token = abcdefg")],
        ),
        (
            "at postgres://ada:x1@db.example.org:5432/shop",
            [
                ("identifier", "ada"),
                ("secret", "x1"),
                ("endpoint", "db.example.org:5432"),
            ],
        ),
    ],
)
def test_reports_complementary_matches(text, expected):
    assert detect_credentials(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        HIGH_ENTROPY_SECRET,
        f"pwd=x1 {HIGH_ENTROPY_SECRET}",
        "user=ada at https://example.org",
        "user=ada\n \npwd=x1",
        "user=ada\n[other]\npwd=x1",
        "user=ada compass: north",
        "see https://example.org/Reports/Annual2024/summary_of_results",
    ],
)
def test_ignores_weak_matches_without_complementary_match_in_scope(text):
    assert detect_credentials(text) == []


@pytest.mark.parametrize("n_spaces", [0, 30, 40, 150])
def test_links_aligned_assignments_regardless_of_padding(n_spaces):
    padding = " " * n_spaces
    assert detect_credentials(f"user{padding}= ada\npwd {padding}= x1") == [
        ("identifier", "ada"),
        ("secret", "x1"),
    ]


# Config file snippets as (text, match kind, start offset of the match).
LABELED_SNIPPETS = [
    ("user=ada", "identifier", 5),
    ("host: db.example.org", "endpoint", 6),
    ("pwd  =x1", "secret", 6),
    (HIGH_ENTROPY_SECRET, "secret", 0),
    (FAKE_ACCESS_KEY, "access", 0),
    ("token=abcdefg", "assign", 0),
    ("and so on", None, 0),
    ("\n\n", "scope", 0),
    ("\n[next]", "scope", 0),
]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(LABELED_SNIPPETS), max_size=25), st.integers(0, 60))
def test_linking_matches_brute_force_pairwise_comparison(snippets, max_distance):
    text, scope, candidates = "", 0, []
    for snippet, kind, offset in snippets:
        scope += kind == "scope"
        if kind in credentials.KINDS:
            candidates.append(
                (scope, kind, len(text) + offset, len(text) + len(snippet))
            )
        text += f"{snippet} "

    def are_linked(left, right):
        is_complementary = (left[1] in ("secret", "assign")) != (
            right[1] in ("secret", "assign")
        )
        gap = max(left[2] - right[3], right[2] - left[3])
        return is_complementary and left[0] == right[0] and gap <= max_distance

    assert credentials.find_credential_spans(text, max_distance) == [
        candidate[1:]
        for candidate in candidates
        if candidate[1] in credentials.STRONG_KINDS
        or any(are_linked(candidate, other) for other in candidates)
    ]


def test_links_matches_up_to_max_pair_distance():
    gap = credentials.MAX_PAIR_DISTANCE - len("pwd=")
    assert len(detect_credentials(f"user=ada{' ' * gap}pwd=x1")) == 2
    assert detect_credentials(f"user=ada{' ' * (gap + 1)}pwd=x1") == []


def test_linking_scales_to_long_texts_with_many_matches(spark):
    texts = [
        "user=ada pwd=x1 " * 30_000,
        f"{prose(1, 200_000)} {FAKE_ACCESS_KEY}",
        "://" * 100_000,
    ]
    rows = collect_sorted(
        credentials.find_secrets(documents(spark, [*texts, *EDGE_CASE_TEXTS]))
    )
    assert [len(row["spans"]) for row in rows] == [60_000, 1, 0] + [0] * len(
        EDGE_CASE_TEXTS
    )


def test_redaction_masks_overlapping_spans_once(spark):
    texts = [f"token={FAKE_ACCESS_KEY} 😀 user=ada.x end", *EDGE_CASE_TEXTS]
    redacted = collect_sorted(credentials.redact(documents(spark, texts), "*"))
    assert [row["text"] for row in redacted] == ["* 😀 user=* end", *EDGE_CASE_TEXTS]
