"""Tests for MinHash near-duplicate detection against a brute-force reference."""

import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    brute_force_component_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values
from tillhouse.llm import minhash, queries
from tillhouse.llm.minhash import SimilarityConfig

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_shingles(text, shingle_size):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(bool(words), len(words) - shingle_size + 1))
    }


def brute_force_near_duplicates(ids, texts, shingle_size, threshold_pct):
    shingle_sets = [reference_shingles(text, shingle_size) for text in texts]

    def is_linked(i, j):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    component_ids = brute_force_component_ids(ids, is_linked)
    return sorted(
        (i, len(shingles), component_id, i == component_id)
        for i, shingles, component_id in zip(ids, shingle_sets, component_ids)
    )


def mutate_text(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    ids, texts = zip(
        *values(queries.read_corpus(spark, sample_dir, "documents"), "doc_id", "text")
    )
    expected = brute_force_near_duplicates(ids, texts, 3, 85)
    assert len({component_id for _, _, component_id, _ in expected}) < len(set(texts))
    assert values(queries.duplicate_documents(spark, sample_dir)) == expected


@pytest.mark.parametrize("slice_items", [512, 8])
def test_large_clusters_transitive_chains_and_shared_passages_match_brute_force(
    spark, slice_items
):
    base_text = generate_text(150, "base")
    passage = generate_text(90, "passage")
    chain_words = generate_text(400, "road").split()
    texts = [
        *[mutate_text(base_text, seed % 6, seed) for seed in range(120)],
        *[f"{passage} {generate_text(5 + seed % 20, seed)}" for seed in range(60)],
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)],
    ]
    ids = random.Random(1).sample(range(-500, 500), len(texts))
    result_df = minhash.near_duplicates(
        make_documents(spark, texts, ids), slice_items=slice_items
    )
    assert values(result_df) == brute_force_near_duplicates(ids, texts, 5, 80)


def test_handles_threshold_boundary_edge_cases_long_texts_and_conflicting_columns(
    spark, as_if_large
):
    words = generate_text(100, "edge").split()
    long_text = generate_text(300_000, "long")
    at_threshold = " ".join(words[:19])
    below_threshold = " ".join(words[50:68])
    texts = [
        *EDGE_CASE_TEXTS,
        *[at_threshold, " ".join(words[:22]), below_threshold, " ".join(words[50:72])],
        *[
            "ONE two",
            "one\ttwo",
            "É a",
            "é a",
            long_text,
            mutate_text(long_text, 500, 0),
        ],
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts), "node", "row", "digest", "kept", "n_shingles"
    )
    actual = values(minhash.near_duplicates(docs_df, SimilarityConfig(3, 0.85)))
    assert actual == brute_force_near_duplicates(range(len(texts)), texts, 3, 85)
    assert [component_id for _, _, component_id, _ in actual[7:]] == [
        7,
        7,
        9,
        9,
        11,
        12,
        13,
        13,
        15,
        16,
        17,
        17,
    ]


def test_keeps_one_full_row_per_cluster_with_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(60, seed) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (5, text_b),
        (None, text_c),
        (None, text_c),
        (9, None),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [text for _, text in rows], [i for i, _ in rows]), "row"
    )
    deduplicated_df = minhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(None, text_c), *sorted([(5, text_a), (5, text_b)]), (9, None)]
    assert values(deduplicated_df, "doc_id", "text") == expected


def test_handles_empty_input(spark):
    assert minhash.near_duplicates(make_documents(spark, [])).count() == 0


@pytest.mark.parametrize("size", [1, 3, 50, 5_000])
def test_sketch_fills_all_bins_and_union_is_elementwise_minimum(size):
    left, right = np.random.default_rng(size).integers(
        2**64, size=(2, size), dtype=np.uint64
    )
    assert minhash.compute_sketch(left).max() < 2**63
    union_sketch = minhash.compute_sketch(np.concatenate((left, right)))
    assert np.array_equal(
        union_sketch,
        np.minimum(minhash.compute_sketch(left), minhash.compute_sketch(right)),
    )


def test_jaccard_estimate_has_lower_variance_than_independent_hashes():
    hash_sets = np.random.default_rng(0).integers(
        2**64, size=(400, 100), dtype=np.uint64
    )
    estimates = [
        np.mean(
            minhash.compute_sketch(hashes[:90]) == minhash.compute_sketch(hashes[10:])
        )
        for hashes in hash_sets
    ]
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.005)
    assert np.var(estimates) < 0.8 * 0.2 / minhash.NUM_BINS


def test_shingles_are_independent_of_batching():
    texts = pa.array(["a b c d", "", "b c d"])
    batch_shingles = list(minhash.iter_shingle_sets(texts, 3))
    assert list(map(len, batch_shingles)) == [2, 0, 1]
    assert next(minhash.iter_shingle_sets(texts[2:], 3)) == batch_shingles[2]
