"""Credential detection and redaction, using a trigram index to prefilter texts.

Each task indexes its own texts one shard at a time, so neither posting lists nor texts are
shuffled. A rule runs only on the texts that match its trigram query, or on every text if its
pattern requires no trigrams.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import with_text_features, temp_column_name
from tillhouse.llm.trigrams import TrigramIndex, build_trigram_query, trigrams_in

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class Rule:
    """A detection rule that reports `group` from each leftmost non-overlapping match of `pattern`.

    Patterns use Python regex syntax in ASCII mode. A match whose group is shorter than `min_chars`
    is discarded, but still consumes its text. With `whole_match`, the span covers the full match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    whole_match: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        """Yield `(kind, start, end)` for each secret this rule finds in the text."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(self.group)
            if end - start >= self.min_chars:
                yield self.kind, *match.span(0 if self.whole_match else self.group)


# Values assigned to credential-like names, cloud access key IDs, and long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# The base rules plus the documented formats of common tokens and key files.
RULES = (
    *BASE_RULES,
    Rule("github", r"\b(?:gh[oprsu]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"\bBearer +([\w.~+/-]{20,}=*)", group=1),
    Rule("url_password", r"://[^\s:/@]+:([^\s/@]+)@", group=1),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[\w\s+/=:,]|-(?!-))++-----END [A-Z ]+-----",
    ),
)

# Reports use the span of the whole assignment, whereas redaction leaves the variable name readable.
REPORT_RULES = tuple(replace(rule, whole_match=rule in BASE_RULES) for rule in RULES)


def scan_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text"
) -> DataFrame:
    """Add or replace a `secrets` column with each secret's `kind`, `start` and exclusive `end`.

    Offsets are in code points. Spans are ordered by start, then by rule, and spans from different
    rules may overlap. Texts are scanned in full, and a null text has no secrets. Rows are processed
    independently, so duplicate rows and empty DataFrames pass through.
    """
    scanner = Scanner(rules)
    return with_text_features(
        docs,
        text_col,
        lambda texts: [scanner(texts)],
        pa.schema({"secrets": _SPANS_TYPE}),
    )


def redact(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    text_col: str = "text",
    marker: str = "[SECRET]",
) -> DataFrame:
    """Replace the secrets that `scan_secrets` detects with `marker`.

    Overlapping or adjacent secrets share one marker. All rows and other columns are preserved, and
    texts without secrets, including nulls, are unchanged.
    """
    scanner = Scanner(rules)
    redacted_col = temp_column_name()

    def redact_batch(texts: pa.Array) -> list[list[str | None]]:
        text_spans = zip(texts, scanner(texts))
        return [
            [
                _mask_spans(text.as_py(), spans, marker) if spans else None
                for text, spans in text_spans
            ]
        ]

    scanned = with_text_features(
        docs, text_col, redact_batch, pa.schema({redacted_col: pa.string()})
    )
    return scanned.withColumn(text_col, F.coalesce(redacted_col, text_col)).drop(
        redacted_col
    )


class Scanner:
    """A secret scanner that prefilters texts with each rule's trigram query."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._queries = [(rule, build_trigram_query(rule.pattern)) for rule in rules]
        self._vocabulary = set().union(
            *(trigrams_in(query) for _, query in self._queries)
        )

    def __call__(self, shard: pa.Array) -> list[list[Span]]:
        """Index a shard, run each rule on its candidate texts, and return the spans per text."""
        index = TrigramIndex(shard, self._vocabulary)
        texts = shard.to_pylist()
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for rule, query in self._queries:
            for candidate in index.search(query).tolist():
                spans_by_text[candidate] += rule.spans(texts[candidate])
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_text]


def _mask_spans(text: str, spans: list[Span], marker: str) -> str:
    parts, masked_end = [], 0
    for _, start, end in spans:
        if start > masked_end or not parts:
            parts += [text[masked_end:start], marker]
        masked_end = max(masked_end, end)
    return "".join(parts) + text[masked_end:]
