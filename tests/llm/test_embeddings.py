"""Tests for near-duplicate embedding detection against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import values
from tillhouse.llm import embeddings, queries
from tillhouse.llm.quantisation import Quantiser, learn_rotation, l2_normalise
from tillhouse.operators.graphs import min_reachable_nodes

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def make_vectors_at_cosine(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalise(
        orthogonal - vectors * np.sum(orthogonal * vectors, axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def search(spark, vectors, **options):
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    result_df = embeddings.find_near_duplicates(spark.createDataFrame(table), **options)
    return np.array(values(result_df, "vec_id", "n_links", "component_id"))[:, 1:].T


def brute_force_near_duplicates(vectors):
    adjacency = l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.9
    return adjacency.sum(axis=1) - 1, min_reachable_nodes(
        len(vectors), *np.nonzero(adjacency)
    )


@pytest.mark.parametrize("dimensions, shift", [(64, 0.0), (200, 1.0)])
def test_recall_of_pairs_just_above_threshold(spark, dimensions, shift):
    rng = np.random.default_rng(0)
    vectors = l2_normalise(rng.normal(size=(2_000, dimensions)) + shift)
    vectors = np.vstack(
        [vectors, *[make_vectors_at_cosine(vectors, x, rng) for x in (0.9001, 0.8999)]]
    )
    link_counts, _ = search(spark, vectors, sample_rows=1_000)
    true_link_counts, _ = brute_force_near_duplicates(vectors)
    assert (link_counts <= true_link_counts).all()
    assert link_counts.sum() / true_link_counts.sum() >= 0.97


@pytest.mark.parametrize("slice_items", [512, 16])
def test_large_duplicate_clusters_are_counted_exactly(spark, slice_items):
    rng = np.random.default_rng(1)
    centre = np.tile(l2_normalise(rng.normal(size=(1, 32))), (150, 1))
    neighbours = make_vectors_at_cosine(centre, rng.uniform(0.9, 1, size=(150, 1)), rng)
    vectors = np.vstack(
        [
            centre,
            neighbours,
            neighbours[:20],
            3 * neighbours[:5],
            rng.normal(size=(100, 32)),
        ]
    )
    vectors = rng.permutation(vectors)
    actual = search(spark, vectors, slice_items=slice_items, recall=0.999999)
    assert np.array_equal(actual, brute_force_near_duplicates(vectors))


def test_handles_edge_case_vectors_and_conflicting_columns(spark, as_if_large):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors + invalid_vectors),
        *[
            (20, [1.0, 0.0]),
            (20, [1.0, 0.0]),
            (None, [1e300, 1e299]),
            (21, [1e-320, 0.0]),
        ],
        *[(22, [1.0, 0.0, 0.0]), (23, [1.0, 0.1, 0.0]), (24, [-1.0, 0.0])],
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, VECTOR_SCHEMA), "node", "vector", "n_links"
    )
    assert values(embeddings.find_near_duplicates(vectors_df)) == [
        (None, 3, 20, False),
        *[(vec_id, 0, vec_id, True) for vec_id in range(12)],
        *[(20, 3, 20, True), (20, 3, 20, True), (21, 3, 20, False)],
        *[(22, 1, 22, True), (23, 1, 22, False), (24, 0, 24, True)],
    ]


def test_handles_empty_input(spark):
    assert (
        embeddings.find_near_duplicates(
            spark.createDataFrame([], VECTOR_SCHEMA)
        ).count()
        == 0
    )


def test_sample_table_matches_brute_force(spark, small_dir):
    rows = values(
        queries.read_corpus(spark, small_dir, "embeddings"), "vec_id", "embedding"
    )
    ids, vectors = map(np.array, zip(*rows))
    link_counts, root_indices = brute_force_near_duplicates(vectors)
    expected = list(zip(ids, link_counts, ids[root_indices], ids == ids[root_indices]))
    assert values(queries.duplicate_vectors(spark, small_dir)) == expected


def test_learned_rotation_reduces_quantisation_error():
    rng = np.random.default_rng(2)
    true_rotation = np.linalg.qr(rng.normal(size=(8, 8))).Q
    vectors = (
        np.sign(rng.normal(size=(2_000, 8))) + rng.normal(0, 0.1, (2_000, 8))
    ) @ true_rotation

    def compute_error(iterations):
        rotation = learn_rotation(vectors, np.random.default_rng(3), iterations)
        np.testing.assert_allclose(rotation @ rotation.T, np.eye(8), atol=1e-9)
        return np.mean((np.sign(vectors @ rotation) - vectors @ rotation) ** 2)

    assert compute_error(50) < compute_error(0) / 2


def test_signature_bits_are_balanced_for_vectors_with_nonzero_mean():
    vectors = l2_normalise(np.random.default_rng(4).normal(size=(3_000, 48)) + 0.8)
    signatures, _ = Quantiser.fit(vectors[:1_000], 3_000, 0.9, 0.99).encode(vectors)
    assert np.abs(np.unpackbits(signatures, axis=1).mean(axis=0) - 0.5).max() < 0.08
