"""Approximate nearest neighbours by cosine similarity, scaling almost linearly with the input.

Implements NN-Descent (Dong, Charikar and Li, 2011), which relies on a neighbour's neighbour being
likely to be a neighbour too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.operators.groups import map_groups
from tillhouse.sources.files import materialize

SIGNATURE_BITS = 40
# Tracking more candidates than requested helps NN-Descent escape local optima.
EXTRA_NEIGHBOURS = 10

_CANDIDATE_SCHEMA = pa.schema(
    {"id": pa.int64(), "neighbour": pa.int64(), "similarity": pa.float64()}
)


def nearest_neighbours(
    vectors: DataFrame, k: int, num_signatures: int = 4, block_rows: int = 1_024
) -> DataFrame:
    """Return each `id`'s `k` nearest `vector`s as `neighbour` and `similarity`, ranked by `place`.

    The k-NN graph is seeded from blocks of similar vectors. Each iteration then compares all
    forward and reverse neighbours of the same vector, until convergence. Similarities are exact.
    """
    pool_size = k + EXTRA_NEIGHBOURS
    vectors = vectors.select("id", "vector")
    seeds = _generate_seed_candidates(vectors, pool_size, num_signatures, block_rows)
    graph = materialize(
        _select_top_candidates(seeds.withColumn("is_new", F.lit(True)), pool_size)
    )
    while not graph.where("is_new").isEmpty():
        candidates = _generate_local_join_candidates(
            graph, vectors, pool_size, block_rows
        ).withColumn("is_new", F.lit(True))
        existing = graph.select(*_CANDIDATE_SCHEMA.names, F.lit(False))
        graph = materialize(
            _select_top_candidates(candidates.union(existing), pool_size)
        )
    return graph.where(F.col("place") <= k).select(
        "id", "place", "neighbour", "similarity"
    )


def _select_top_candidates(candidates: DataFrame, pool_size: int) -> DataFrame:
    """Keep the `pool_size` most similar candidates per id, preferring existing ones on ties."""
    rank_window = Window.partitionBy("id").orderBy(
        F.desc("similarity"), "is_new", "neighbour"
    )
    return (
        candidates.repartition("id")
        .groupBy("id", "neighbour")
        .agg(F.max("similarity").alias("similarity"), F.min("is_new").alias("is_new"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= pool_size)
    )


def _normalize_vectors(batch: pa.RecordBatch) -> np.ndarray:
    matrix = (
        batch["vector"].flatten().to_numpy().astype(np.float64).reshape(len(batch), -1)
    )
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def _generate_seed_candidates(
    vectors: DataFrame, pool_size: int, num_signatures: int, block_rows: int
) -> DataFrame:
    """Sort the vectors by random-hyperplane LSH signature and compare them within each block."""

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _normalize_vectors(batch)
            for signature_index in range(num_signatures):
                rng = np.random.default_rng(signature_index)
                hyperplanes = rng.normal(size=(matrix.shape[1], SIGNATURE_BITS))
                hashes = (matrix @ hyperplanes > 0) @ (1 << np.arange(SIGNATURE_BITS))
                yield batch.append_column(
                    "signature", (signature_index << SIGNATURE_BITS) + hashes
                )

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                # The last block overlaps the previous one so that it is full-sized.
                block = batch.slice(
                    max(0, min(start, len(batch) - block_rows)), block_rows
                )
                ids, unique_indices = np.unique(
                    block["id"].to_numpy(), return_index=True
                )
                matrix = _normalize_vectors(block)[unique_indices]
                num_neighbours = min(pool_size, len(ids) - 1)
                similarity = np.clip(matrix @ matrix.T, -1, 1)
                np.fill_diagonal(similarity, -np.inf)
                top_indices = np.argpartition(-similarity, num_neighbours, axis=1)[
                    :, :num_neighbours
                ]
                top_scores = np.take_along_axis(similarity, top_indices, axis=1).ravel()
                candidates = [
                    ids.repeat(num_neighbours),
                    ids[top_indices].ravel(),
                    top_scores,
                ]
                yield pa.record_batch(candidates, schema=_CANDIDATE_SCHEMA)

    hashed = vectors.mapInArrow(
        add_signatures, vectors.withColumn("signature", F.col("id")).schema
    )
    return hashed.orderBy("signature", "id").mapInArrow(
        compare_blocks, from_arrow_schema(_CANDIDATE_SCHEMA)
    )


def _generate_local_join_candidates(
    graph: DataFrame, vectors: DataFrame, pool_size: int, block_rows: int
) -> DataFrame:
    """Compare vectors in neighbourhoods with a new member; return pairs that improve the graph."""
    edge_directions = [
        F.struct(F.col(src).alias("centre"), F.col(dst).alias("id"))
        for src, dst in (("id", "neighbour"), ("neighbour", "id"))
    ]
    members = graph.select(F.inline(F.array(*edge_directions)), "is_new")
    active_members = members.join(
        members.where("is_new").select("centre"), "centre", "left_semi"
    )
    thresholds = graph.where(F.col("place") == pool_size).select(
        "id", F.col("similarity").alias("bar")
    )
    neighbourhoods = active_members.join(
        vectors.join(thresholds, "id", "left").fillna({"bar": -2.0}), "id"
    )

    def compare_groups(
        batch: pa.RecordBatch, groups: Iterator[slice]
    ) -> Iterator[tuple]:
        ids = batch["id"].to_numpy()
        thresholds = batch["bar"].to_numpy()
        matrix = _normalize_vectors(batch)
        is_new = batch["is_new"].to_numpy(zero_copy_only=False)
        for group in groups:
            for start in range(group.start, group.stop, block_rows):
                block = slice(start, min(start + block_rows, group.stop))
                similarity = matrix[block] @ matrix[group].T
                is_candidate = similarity > thresholds[block, None] + 1e-12
                is_candidate &= ids[block, None] != ids[group]
                row_idx, col_idx = np.nonzero(
                    is_candidate & (is_new[block, None] | is_new[group])
                )
                yield ids[block][row_idx], ids[group][col_idx], similarity[
                    row_idx, col_idx
                ].clip(-1, 1)

    return map_groups(neighbourhoods, "centre", compare_groups, _CANDIDATE_SCHEMA)
