"""An inverted index of byte trigrams, and Boolean trigram queries derived from regexes.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The index and queries are
ASCII case-insensitive. A query may return false positives, but never false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as syntax
from re import _parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import lengths_to_offsets
from tillhouse.operators.groups import iter_group_slices

MAX_EXACT_SET_SIZE = 32


@dataclass(frozen=True)
class AllOf:
    """An AND of subqueries. With no subqueries, it matches every text."""

    parts: frozenset[Query] = frozenset()


@dataclass(frozen=True)
class AnyOf:
    """An OR of subqueries."""

    parts: frozenset[Query]


Query = bytes | AllOf | AnyOf
MATCH_ALL = AllOf()


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text that contains a match of the ASCII-mode pattern.

    Returns `MATCH_ALL` if no required trigrams can be derived.
    """
    return _to_query(_analyse_sequence(_parser.parse(pattern, re.ASCII)))


def trigrams_in(query: Query) -> set[bytes]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, bytes)
        else set().union(*map(trigrams_in, query.parts))
    )


class TrigramIndex:
    """An inverted index from each vocabulary trigram to the sorted indices of texts in a shard."""

    def __init__(self, texts: pa.Array, vocabulary: Iterable[bytes]) -> None:
        vocab_codes = np.array(sorted(map(int.from_bytes, vocabulary)), np.int64)
        lowercased = pc.ascii_lower(texts).cast(pa.binary()).to_pylist()
        buffer = np.frombuffer(b"".join(lowercased), np.uint8)
        is_vocab_prefix = np.zeros(1 << 16, bool)
        is_vocab_prefix[vocab_codes >> 8] = True
        bigrams = buffer[:-2].astype(np.uint16) << 8 | buffer[1:-1]
        positions = np.flatnonzero(is_vocab_prefix.take(bigrams))
        trigrams = bigrams[positions].astype(np.int64) << 8 | buffer[positions + 2]
        in_vocab = np.isin(trigrams, vocab_codes, kind="table")
        positions, trigrams = positions[in_vocab], trigrams[in_vocab]

        ends = lengths_to_offsets([len(text) for text in lowercased])[1:]
        text_ids = np.searchsorted(ends, positions, "right")
        entries = np.unique(
            (trigrams * len(texts) + text_ids)[positions + 3 <= ends[text_ids]]
        )
        trigrams, text_ids = np.divmod(entries, max(1, len(texts)))
        self._everything = np.arange(len(texts))
        self._postings = {
            int(trigrams[group.start]).to_bytes(3): text_ids[group]
            for group in iter_group_slices(trigrams)
        }

    def search(self, query: Query) -> np.ndarray:
        """Return the indices of texts matching a query, which must use only vocabulary trigrams."""
        if isinstance(query, bytes):
            return self._postings.get(query, self._everything[:0])
        postings = sorted(map(self.search, query.parts), key=len)
        if isinstance(query, AnyOf):
            return reduce(np.union1d, postings)
        return reduce(np.intersect1d, postings) if postings else self._everything


# The result of analysing a subpattern: the exact set of strings it matches if small, else a query.
_MatchInfo = set[bytes] | Query


def _all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset().union(
        *(x.parts if isinstance(x, AllOf) else {x} for x in queries)
    )
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)


def _to_query(known: _MatchInfo) -> Query:
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _analyse_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    """Expand runs of nodes into exact string sets up to the size limit, then AND the runs."""
    exact_set, required = {b""}, []
    for node in nodes:
        info = _analyse_node(*node)
        if isinstance(info, set) and len(info) * len(exact_set) <= MAX_EXACT_SET_SIZE:
            exact_set = {prefix + suffix for prefix, suffix in product(exact_set, info)}
        else:
            required += [_to_query(exact_set), _to_query(info)]
            exact_set = info if isinstance(info, set) else {b""}
    return _all_of([*required, _to_query(exact_set)]) if required else exact_set


def _analyse_node(kind: object, argument: object) -> _MatchInfo:
    match kind:
        case syntax.LITERAL:
            return {chr(argument).encode(errors="replace").lower()}
        case syntax.RANGE if argument[1] - argument[0] < MAX_EXACT_SET_SIZE:
            codes = range(argument[0], argument[1] + 1)
            return _analyse_alternation(
                [_analyse_node(syntax.LITERAL, code) for code in codes]
            )
        case syntax.IN:
            return _analyse_alternation([_analyse_node(*member) for member in argument])
        case syntax.BRANCH:
            return _analyse_alternation(
                [_analyse_sequence(branch) for branch in argument[1]]
            )
        case syntax.SUBPATTERN:
            return _analyse_sequence(argument[3])
        case syntax.AT:
            return {b""}
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, subpattern = argument
            if max_count == 1:
                return _analyse_alternation(
                    [_analyse_sequence(subpattern), *[{b""}] * (1 - min_count)]
                )
            return _to_query(_analyse_sequence(list(subpattern) * min(min_count, 3)))
    return MATCH_ALL


def _analyse_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(branch, set) for branch in branches):
        if len(exact_set := set().union(*branches)) <= MAX_EXACT_SET_SIZE:
            return exact_set
    return _any_of(map(_to_query, branches))
