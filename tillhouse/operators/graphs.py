"""Graph algorithms as iterative joins and aggregations over (`source`, `target`) edges.

Every iteration is checkpointed to shared storage, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.functions.numbers import total
from tillhouse.sources.files import checkpoint_reliably, materialize
from tillhouse.sources.tables import cached

# Smaller modularity improvements are treated as floating-point error.
MODULARITY_TOLERANCE = 1e-9


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    directions = [
        F.struct(F.col(src).alias("source"), F.col(dst).alias("target"))
        for src, dst in (("source", "target"), ("target", "source"))
    ]
    return edges.select(
        F.inline(F.array(*directions)), *edges.drop("source", "target").columns
    )


def min_reachable_nodes(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the lowest reachable node for nodes 0 to `num_nodes` - 1 of an in-memory graph."""
    roots = np.arange(num_nodes)
    while (unmerged := sources != targets).any():
        sources = sources[unmerged]
        targets = targets[unmerged]
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        sources, targets = roots[sources], roots[targets]
    return roots


def connected_components(edges: DataFrame, max_local_edges: int = 0) -> DataFrame:
    """Label each `node` with a representative node of its `component`, ignoring self-loops.

    Uses randomised contraction: every node is merged into the neighbour with the lowest hash, with
    a new seed per iteration. This shrinks even a long chain by a constant factor per iteration
    (Bögeholz, Brand and Todor, 2020). Contraction stops once at most `max_local_edges` edges
    remain, and any remaining edges are processed in a single task.
    """
    contractions = []
    for seed in count():
        endpoints = F.least("source", "target"), F.greatest("source", "target")
        non_loop_edges = edges.where(F.col("source") != F.col("target"))
        edges = materialize(
            non_loop_edges.select(*endpoints).toDF("source", "target").distinct()
        )
        if (num_edges := edges.count()) <= max_local_edges:
            break
        candidates = symmetrize_edges(edges).select(
            "source", F.explode(F.array("source", "target")).alias("choice")
        )
        representative = F.min_by("choice", F.xxhash64("choice", F.lit(seed)))
        mapping = materialize(
            candidates.groupBy("source").agg(representative).toDF("node", "component")
        )
        contractions.append(mapping)
        edges = (
            edges.join(mapping.toDF("source", "new_source"), "source")
            .join(mapping.toDF("target", "new_target"), "target")
            .select(
                F.col("new_source").alias("source"), F.col("new_target").alias("target")
            )
        )
    if num_edges:
        labels = (
            edges.coalesce(1)
            .mapInArrow(_label_components, edges.schema)
            .toDF("node", "component")
        )
    else:
        labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for mapping in reversed(contractions):
        resolved = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        endpoints = pa.concat_arrays(
            [batch[col_index] for col_index in (0, 1) for batch in batches]
        )
        encoded = endpoints.dictionary_encode()
        nodes = encoded.dictionary
        roots = min_reachable_nodes(
            len(nodes), *np.split(encoded.indices.to_numpy(), 2)
        )
        yield pa.record_batch([nodes, nodes.take(roots)], schema=batches[0].schema)


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of each `node`, weighting edges by `weight`.

    Nodes are taken from `source`, so a dangling node must have an edge with a null target.
    """
    edges = materialize(edges)
    out_weight = total(F.when(F.col("target").isNotNull(), F.col("weight"))).alias(
        "outgoing"
    )
    nodes = materialize(edges.groupBy("source").agg(out_weight))
    num_nodes = max(1, nodes.count())
    out_edges = edges.dropna(subset="target").join(nodes, "source")
    # Zero-weight self-loops retain nodes that have no incoming edges.
    links = out_edges.select(
        "source", "target", F.col("weight") / F.col("outgoing")
    ).union(nodes.select("source", "source", F.lit(0.0)))
    scores = nodes.select("source", F.lit(1 / num_nodes).alias("score"))
    with cached(
        materialize(links.toDF("source", "target", "share").hint("rebalance"))
    ) as links:
        for _ in range(iterations):
            observation = Observation()
            inflows = checkpoint_reliably(
                links.join(scores, "source")
                .groupBy(F.col("target").alias("node"))
                .agg((damping * F.sum(F.col("score") * F.col("share"))).alias("inflow"))
                .observe(observation, total("inflow").alias("total"))
            )
            # Redistribute the remaining mass (teleportation and dangling nodes) uniformly.
            base_score = (1 - observation.get["total"]) / num_nodes
            scores = inflows.select("node", F.col("inflow") + base_score).toDF(
                "source", "score"
            )
    return scores.toDF("node", "score")


def detect_communities(edges: DataFrame, patience: int = 3) -> DataFrame:
    """Assign a `community` to each `node` of an undirected graph whose edges have a `weight`.

    Nodes move to the neighbouring community with the highest modularity gain, which keeps a hub
    from absorbing the whole graph. A third of the nodes are frozen in each iteration to prevent
    neighbours from oscillating. The best assignment is returned once modularity has not improved
    for `patience` iterations. Each community is labelled with its lowest node id.
    """
    weight_sum = F.sum("weight").alias("weight")
    symmetric_edges = materialize(
        symmetrize_edges(edges).groupBy("source", "target").agg(weight_sum)
    )
    degrees = symmetric_edges.groupBy("source").agg(F.sum("weight").alias("degree"))
    # Zero-weight self-loops make each node's current community one of its candidates.
    self_loops = degrees.withColumns({"target": F.col("source"), "weight": F.lit(0)})
    links = materialize(symmetric_edges.join(degrees, "source").unionByName(self_loops))
    total_weight = symmetric_edges.agg(weight_sum).first()[0]
    if not total_weight:
        return degrees.select("source", "source").toDF("node", "community")

    volume_without_node = F.col("volume") - F.when(
        F.col("is_own"), F.col("degree")
    ).otherwise(0)
    gain = F.col("weight") - F.col("degree") * (volume_without_node / total_weight)
    best_community = F.max_by("community", F.struct(gain, -F.col("community"))).alias(
        "community"
    )
    labels = degrees.toDF("node", "degree").withColumn("community", F.col("node"))
    best_labels = labels
    best_modularity = -math.inf
    best_iteration = 0
    for iteration in count():
        volumes = labels.groupBy("community").agg(F.sum("degree").alias("volume"))
        target_labels = labels.select(F.col("node").alias("target"), "community")
        is_frozen = F.pmod(F.xxhash64("node", F.lit(iteration)), F.lit(3)) == 0
        observation = Observation()
        next_labels = materialize(
            links.join(target_labels, "target")
            .groupBy(F.col("source").alias("node"), "degree", "community")
            .agg(weight_sum, F.max(F.col("source") == F.col("target")).alias("is_own"))
            .where(F.col("is_own") | ~is_frozen)
            .join(volumes, "community")
            .groupBy("node", "degree")
            .agg(best_community, total(F.when(F.col("is_own"), gain)).alias("own_gain"))
            .observe(observation, total("own_gain").alias("gain"))
            .drop("own_gain")
        )
        # Modularity of the labels before this update, up to an additive constant.
        modularity = observation.get["gain"] / total_weight
        if modularity > best_modularity + MODULARITY_TOLERANCE:
            best_labels = labels
            best_modularity = modularity
            best_iteration = iteration
        elif iteration - best_iteration >= patience:
            break
        labels = next_labels
    community_ids = best_labels.groupBy("community").agg(F.min("node").alias("name"))
    return best_labels.join(community_ids, "community").select(
        "node", F.col("name").alias("community")
    )
