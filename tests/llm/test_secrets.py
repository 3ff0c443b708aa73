"""Compare secret scanning with plain regex matching. All credentials here are fake."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents,
    with_conflicting_columns,
)
from tests.support import values
from tillhouse.llm import queries, secrets
from tillhouse.llm.trigrams import (
    MATCH_ALL,
    AllOf,
    AnyOf,
    TrigramIndex,
    build_trigram_query,
    trigrams_in,
)

HEX_DIGITS = "0123456789abcdef"
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]

REGEX_ATOMS = st.sampled_from(
    ["a", "b", "ab", "Abc", "é", "[ab]", "[a-c]", "[^a]", ".", r"\b", r"\w"]
)
REGEX_TEMPLATES = st.sampled_from(
    "{}{} (?:{}|{}) ({})?{} (?:{})+{} {}(?:{}){{2,4}} (?i:{}{}) {}(?:{})*c (?!{}){}".split()
)
REGEX_STRATEGY = st.recursive(
    REGEX_ATOMS,
    lambda part: st.builds(str.format, REGEX_TEMPLATES, part, part),
    max_leaves=6,
)


def test_sample_corpus_matches_full_regex_scan(spark, sample_dir):
    def scan_document(doc_id, text):
        spans = sorted(
            (match.start(), rule_index, kind, match.end())
            for rule_index, (kind, pattern, group, min_length) in enumerate(
                REFERENCE_RULES
            )
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        )
        serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()

    docs = values(queries.read_corpus(spark, sample_dir, "documents"), "doc_id", "text")
    expected = [scan_document(*doc) for doc in docs]
    assert any(
        assign_count and hex_count for _, assign_count, _, hex_count, _ in expected
    )
    assert values(queries.document_secrets(spark, sample_dir).drop("spans")) == expected


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = [f"🧿 Token = '{HEX_DIGITS}'", "password = elevenchars", None]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.document_secrets(spark, str(tmp_path))
    spans = ["assign:2:27,hex:11:27", "", ""]
    assert collect_column(result_df, "spans") == spans
    assert collect_column(result_df, "base_sha256") == [
        hashlib.sha256(x.encode()).hexdigest() for x in spans
    ]


def test_builds_trigram_queries_from_patterns():
    assert build_trigram_query("AKIA[A-Z0-9]+") == AllOf(frozenset({b"aki", b"kia"}))
    assert build_trigram_query("ab[cd]") == AnyOf(frozenset({b"abc", b"abd"}))
    assert build_trigram_query("(?:abc)+.*xyz") == AllOf(frozenset({b"abc", b"xyz"}))
    for pattern in ("[0-9a-f]{16,}", "abc|d", "(?:abc)?", ""):
        assert build_trigram_query(pattern) == MATCH_ALL
    full_scan_kinds = [
        rule.kind
        for rule in secrets.RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ]
    assert full_scan_kinds == ["hex"]


def test_index_skips_texts_missing_a_required_trigram():
    query = build_trigram_query("token|secret")
    texts = pa.array(["TOKEN", "toke", "n", "", "oken tok", "secret"])
    index = TrigramIndex(texts, trigrams_in(query))
    assert index.search(query).tolist() == [0, 4, 5]


@settings(deadline=None, max_examples=400, derandomize=True)
@given(
    REGEX_STRATEGY,
    st.lists(st.lists(st.sampled_from(["a", "b", "c", "Abc", "é", " "])).map("".join)),
)
def test_trigram_prefilter_has_no_false_negatives(pattern, texts):
    query = build_trigram_query(pattern)
    candidates = TrigramIndex(pa.array(texts, pa.string()), trigrams_in(query)).search(
        query
    )
    assert all(
        i in candidates
        for i, text in enumerate(texts)
        if re.search(pattern, text, re.ASCII)
    )


@pytest.mark.parametrize(
    "text, spans",
    [
        (f'🧿é API_KEY\' = "{HEX_DIGITS}"', [("assign", 15, 31), ("hex", 15, 31)]),
        ("token=elevenchars token:twelve.chars", [("assign", 24, 36)]),
        ("token=token: swallowed.by.the.failed.match", []),
        ("toKen=not.an.ascii.letter", []),
        (
            f"AKIA{'Z' * 13} AKIA{'Z' * 14} {HEX_DIGITS[1:]} {HEX_DIGITS.upper()}",
            [("access", 18, 36)],
        ),
        (f"ghp_{'x' * 36}", [("github", 0, 40)]),
        (f"xoxb-{'x' * 10} sk_live_{'x' * 16}", [("slack", 0, 15), ("stripe", 16, 40)]),
        (f"AIza{'x' * 35}", [("google", 0, 39)]),
        (
            f"Bearer eyJ{'x' * 8}.eyJ{'x' * 8}.{'x' * 8}",
            [("jwt", 7, 39), ("bearer", 7, 39)],
        ),
        ("db://user:made-up@host", [("url_password", 10, 17)]),
        (
            "-----BEGIN PRIVATE KEY-----\nxx\n-----END PRIVATE KEY-----",
            [("private_key", 0, 56)],
        ),
    ],
)
def test_scanner_returns_expected_spans(text, spans):
    assert secrets.Scanner(secrets.RULES)(pa.array([text])) == [spans]


def test_handles_edge_case_texts_conflicting_columns_and_empty_input(spark):
    filler = "no news " * 500_000
    texts = [
        *EDGE_CASE_TEXTS,
        f"{filler}secret={HEX_DIGITS}xyz and {HEX_DIGITS}.",
        HEX_DIGITS,
    ]
    docs_df = with_conflicting_columns(make_documents(spark, texts), "secrets")
    counts = [
        len(spans) for spans in collect_column(secrets.scan_secrets(docs_df), "secrets")
    ]
    assert counts == [0] * len(EDGE_CASE_TEXTS) + [3, 1]
    redacted_df = secrets.redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected_texts = [
        *EDGE_CASE_TEXTS,
        f"{filler}secret=[SECRET] and [SECRET].",
        "[SECRET]",
    ]
    assert collect_column(redacted_df, "text") == expected_texts
    assert secrets.scan_secrets(docs_df.limit(0)).collect() == []
