"""Near-duplicate embedding detection: binary-code candidate generation, exact cosine reranking."""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import mode

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import blocking
from tillhouse.llm.batches import expand_struct
from tillhouse.llm.quantisation import (
    Quantiser,
    fold_dimensions,
    hamming_distances,
    l2_normalise,
)
from tillhouse.operators.graphs import min_reachable_nodes
from tillhouse.operators.groups import map_groups, iter_group_slices
from tillhouse.sources.files import materialize

ENCODE_BATCH_SIZE = 1024

_LINK_COUNT_SCHEMA = pa.schema(
    {"source": pa.int64(), "target": pa.int64(), "links": pa.int64()}
)


def find_near_duplicates(
    rows: DataFrame,
    threshold: float = 0.9,
    key: str = "vec_id",
    vector_col: str = "embedding",
    recall: float = 0.99,
    sample_rows: int = 4096,
    slice_items: int = blocking.SLICE_ITEMS,
) -> DataFrame:
    """Cluster near-duplicate vectors and return `key`, `n_links`, `component_id` and `kept` per row.

    Two rows are linked if the index returns them as a candidate pair and their double-precision
    cosine similarity is at least `threshold`. The index is fitted on at most `sample_rows` vectors
    but contains all of them. It is sized to achieve `recall` for pairs exactly at the threshold,
    and higher recall for more similar pairs. `n_links` is the number of other rows linked directly,
    `component_id` is the smallest key in the connected component, and `kept` is true for rows with
    that key.

    Vectors that are null, empty, all zero or contain a null or non-finite value are never linked,
    and vectors of different lengths are never linked to each other. Rows with duplicate keys are
    treated as separate vectors, and null keys sort last. Other columns are ignored. Empty input
    produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie in (0, 1]")
    sort_key = F.struct(F.isnull(key).alias("keyless"), F.col(key).alias("key"))
    rows = rows.select(sort_key, vector_col, _vector_digest(F.col(vector_col))).toDF(
        "row", "vector", "digest"
    )
    vectors_df = blocking.deduplicate_by_digest(
        rows,
        F.min("row").alias("first"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )
    quantiser = _fit_quantiser(vectors_df, threshold, recall, sample_rows)
    link_counts_df = materialize(
        _count_links(vectors_df, quantiser, threshold, slice_items)
    )
    degrees_df = link_counts_df.groupBy(F.col("source").alias("node")).agg(
        F.sum("links").alias("links")
    )
    components_df = blocking.compute_component_ids(link_counts_df, vectors_df)
    results_df = (
        vectors_df.join(degrees_df, "node", "left")
        .join(components_df, "node", "left")
        .select(
            "digest",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("head", "first").alias("head"),
        )
    )
    component_id = F.coalesce("head", "row")["key"]
    return rows.join(materialize(results_df), "digest", "left").select(
        F.col("row.key").alias(key),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("row.key").eqNullSafe(component_id).alias("kept"),
    )


def _vector_digest(vector: Column) -> Column:
    """Return a 128-bit hash of the vector, or null if it cannot be normalised."""
    has_invalid_value = F.exists(vector, lambda x: x.isNull() | ~(F.abs(x) < math.inf))
    is_valid = ~has_invalid_value & F.exists(vector, lambda x: x != 0)
    return F.when(is_valid, F.struct(F.xxhash64(vector), F.xxhash64(F.lit(1), vector)))


def _to_unit_matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy().astype(np.float64)
    return l2_normalise(values.reshape(len(vectors), -1))


def _fit_quantiser(
    vectors_df: DataFrame, threshold: float, recall: float, sample_rows: int
) -> Quantiser:
    num_vectors = max(1, vectors_df.count())
    # Downsample before the limit so that tasks return about `sample_rows` rows in total, not each.
    downsampled_df = vectors_df.where(
        F.pmod(F.xxhash64("digest"), F.lit(max(1, num_vectors // sample_rows))) == 0
    )
    sampled_vectors = (
        downsampled_df.orderBy("digest")
        .limit(sample_rows)
        .select("vector")
        .toArrow()["vector"]
    )
    points = [
        np.array([vector], np.float64) for vector in sampled_vectors.to_numpy()
    ] or [np.ones((1, 1))]
    dimensions = mode(point.shape[1] for point in points)
    sample = np.vstack(
        [fold_dimensions(l2_normalise(point), dimensions) for point in points]
    )
    return Quantiser.fit(sample, num_vectors, threshold, recall)


def _with_codes(vectors_df: DataFrame, quantiser: Quantiser) -> DataFrame:
    @F.arrow_udf("signature binary, keys array<long>")
    def encode_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), ENCODE_BATCH_SIZE):
                chunk = batch.slice(start, ENCODE_BATCH_SIZE)
                for same_length in iter_group_slices(chunk.value_lengths().to_numpy()):
                    signatures, keys = quantiser.encode(
                        _to_unit_matrix(chunk[same_length])
                    )
                    columns = [list(map(bytes, signatures)), list(keys)]
                    yield pa.StructArray.from_arrays(columns, ["signature", "keys"])

    return expand_struct(vectors_df, encode_vectors("vector"), ["signature", "keys"])


def _count_links(
    vectors_df: DataFrame, quantiser: Quantiser, threshold: float, slice_items: int
) -> DataFrame:
    """Return partial `links` counts per `source` node, each with a `target` in the same component."""
    encoded_df = materialize(
        _with_codes(vectors_df, quantiser).withColumn("length", F.size("vector"))
    )
    entries_df = encoded_df.select("node", "length", F.posexplode("keys")).select(
        F.xxhash64("length", "pos", "col").alias("bucket"),
        "node",
        F.lit(1).alias("weight"),
    )
    members_df = blocking.find_shared_buckets(entries_df, slice_items)
    home_buckets_df = materialize(blocking.assign_home_buckets(members_df))
    cliques_df = materialize(_find_cliques(home_buckets_df, vectors_df, threshold))
    items_df = encoded_df.drop("keys").join(home_buckets_df.drop("pivots"), "node")
    items_df = items_df.join(cliques_df.drop("copies"), "node", "left")
    # Node IDs are non-negative, so `-1 - node` gives each node outside a clique a unique `family`.
    items_df = materialize(
        items_df.withColumn("family", F.coalesce("pivot", -1 - F.col("node")))
    )

    radius = quantiser.radius
    tiles_df = blocking.build_comparison_tiles(
        members_df, items_df, lambda *sides: hamming_distances(*sides) <= radius
    )
    candidates_df = tiles_df.join(
        items_df.select("node", "family", "copies", "vector"), "node"
    )
    reranked_df = map_groups(
        candidates_df,
        "tile",
        lambda *args: _rerank(*args, threshold),
        _LINK_COUNT_SCHEMA,
    )
    clique_sizes_df = cliques_df.groupBy("pivot").agg(
        F.min("node").alias("hub"), F.sum("copies").alias("size")
    )
    clique_members_df = cliques_df.join(materialize(clique_sizes_df), "pivot")
    return reranked_df.union(
        clique_members_df.select("node", "hub", F.col("size") - F.col("copies"))
    )


def _find_cliques(
    home_buckets_df: DataFrame, vectors_df: DataFrame, threshold: float
) -> DataFrame:
    """Return `node`, `copies` and `pivot` for vectors within half the threshold angle of a pivot.

    Vectors that share a pivot are all linked to each other, so their links can be counted without
    pairwise comparison.
    """

    def dot(left_col: str, right_col: str) -> Column:
        products = F.zip_with(left_col, right_col, lambda x, y: x.cast("double") * y)
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    node_pivots_df = home_buckets_df.select("node", F.explode("pivots").alias("pivot"))
    node_pivots_df = node_pivots_df.join(
        vectors_df.select("node", "vector").toDF("pivot", "centre"), "pivot"
    )
    norm_product = F.sqrt(dot("vector", "vector")) * F.sqrt(dot("centre", "centre"))
    cosine = F.try_divide(dot("vector", "centre"), norm_product)
    is_near_pivot = cosine.between(math.cos(math.acos(threshold) / 2) + 1e-9, 1 + 1e-9)
    near_pivot_df = node_pivots_df.join(vectors_df, "node").where(is_near_pivot)
    return near_pivot_df.groupBy("node", "copies").agg(F.min("pivot").alias("pivot"))


def _rerank(
    batch: pa.RecordBatch, tiles: Iterator[slice], threshold: float
) -> Iterator[tuple]:
    columns = [batch[name].to_numpy() for name in ("node", "home", "family", "copies")]
    for tile in tiles:
        nodes, home_buckets, clique_ids, copies = (column[tile] for column in columns)
        unit_vectors = _to_unit_matrix(batch["vector"][tile])
        adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
            clique_ids[:, None] != clique_ids
        )
        # Pairs that share a home bucket are counted only in that bucket's own tile.
        if (home_buckets != home_buckets[0]).any():
            adjacency &= home_buckets[:, None] != home_buckets
        yield nodes, nodes[
            min_reachable_nodes(len(nodes), *np.nonzero(adjacency))
        ], adjacency @ copies
