"""Tests for fingerprint digests and distances against a pure-Python reference."""

from itertools import combinations

import numpy as np

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import fingerprints


def decode_quartile_codes(digest):
    return [
        byte >> shift & 3
        for byte in bytes.fromhex(digest)[3:]
        for shift in (6, 4, 2, 0)
    ]


def reference_distance(left, right):
    body_distance = sum(
        (0, 1, 2, 6)[abs(a - b)]
        for a, b in zip(decode_quartile_codes(left), decode_quartile_codes(right))
    )
    header_diffs = [
        abs(int(left[a:b], 16) - int(right[a:b], 16))
        for a, b in ((2, 4), (4, 5), (5, 6))
    ]
    header_distance = sum(
        diff if diff <= 1 else 12 * (diff - 1) for diff in header_diffs
    )
    return min(400, body_distance + header_distance + (left[:2] != right[:2]))


def test_triplet_counts_match_bytewise_reference():
    content = generate_text(4_000, 0).encode()
    padded, counts = bytes(4) + content, [0] * 128
    for offset in range(len(content)):
        *preceding, current = padded[offset : offset + 5]
        for salt, (first, second) in enumerate(combinations(preceding, 2), 1):
            hashed = int.from_bytes([salt, first, second, current]) * 0x9E3779B1 % 2**32
            counts[(hashed ^ hashed >> 15) * 0x85EBCA6B % 2**32 >> 25] += 1
    assert fingerprints.count_triplets(content).tolist() == counts
    quartiles = [sorted(counts)[index] for index in (31, 63, 95)]
    assert decode_quartile_codes(fingerprints.digest(content)) == [
        sum(n > q for q in quartiles) for n in counts
    ]


def test_distance_matches_reference_and_increases_with_edit_size(spark):
    words = generate_text(400, 0).split()
    edit_sizes = (0, 4, 60, 200, 400)
    texts = [
        " ".join(words[: 400 - n] + generate_text(n, 1, "south").split())
        for n in edit_sizes
    ]
    digests = [fingerprints.digest(text.encode()) for text in [*texts, "", "a"]]
    pairs = [(left, right) for left in digests for right in digests]
    rows = [(doc_id, *pair) for doc_id, pair in enumerate([*pairs, (None, digests[0])])]
    scored_df = spark.createDataFrame(
        rows, "doc_id long, a string, b string"
    ).withColumns(
        {
            "difference": fingerprints.fingerprint_distance("a", "b"),
            "likeness": fingerprints.fingerprint_similarity("a", "b"),
        }
    )
    assert collect_column(scored_df, "difference") == [
        *[reference_distance(*pair) for pair in pairs],
        None,
    ]
    *similarities, _ = collect_column(scored_df, "likeness")
    assert (
        similarities[0] == 1
        and (np.diff(similarities[:5]) < 0).all()
        and min(similarities) == 0
    )


def test_handles_edge_case_texts_conflicting_columns_and_empty_input(spark):
    prefix = generate_text(100_000, 0)
    texts = [
        *EDGE_CASE_TEXTS,
        prefix + generate_text(100_000, 1),
        prefix + generate_text(100_000, 1, "south"),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, texts), "fingerprint")
    digests = collect_column(fingerprints.with_fingerprint(docs_df), "fingerprint")
    assert digests[0] == digests[1] and digests[7] == digests[8]
    assert len(set(digests)) == len(texts) - 2 and set(map(len, digests)) == {70}
    assert fingerprints.with_fingerprint(docs_df.limit(0)).collect() == []
