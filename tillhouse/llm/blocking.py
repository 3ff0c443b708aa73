"""Blocking for near-duplicate search: turn hash buckets into bounded tiles for exact comparison.

Each item falls into many buckets, and a skewed bucket may hold a third of all items. Item pairs are
never materialized as rows, and bucket sizes are never capped:

* Each bucket is split into slices of about `SLICE_ITEMS` and filtered on short signatures, one pair
  of slices at a time. Items already known to be in the same cluster (`family`) are not compared.
* Each item is assigned one `home`, a slice of its largest bucket, so similar items are co-located.
  A pair that passes the filter is compared in the tile for its two homes, however many buckets it
  shares. An item's full content is thus shuffled once per tile, not once per candidate or bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.bloom import bloom_prefilter
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.groups import map_groups
from tillhouse.sources.files import materialize

SLICE_ITEMS = 512

# Takes two matrices of signature bytes and returns a pairwise boolean mask of similar rows.
CandidateFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]

_CANDIDATE_PAIR_SCHEMA = pa.schema(
    {"node": pa.int64(), "home": pa.int64(), "other_home": pa.int64()}
)


def deduplicate_by_digest(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Materialize one row per non-null `digest`, with the aggregates and a unique `node` ID."""
    deduplicated_df = df.dropna(subset="digest").groupBy("digest").agg(*aggregates)
    sorted_df = deduplicated_df.sortWithinPartitions("digest")
    return materialize(sorted_df.withColumn("node", F.monotonically_increasing_id()))


def find_shared_buckets(entries_df: DataFrame, slice_items: int) -> DataFrame:
    """Return the (`bucket`, `node`, `weight`) entries whose bucket has more than one entry.

    `weight` is an item's size relative to a typical item. Adds `slices`, the bucket's slice count,
    and `pivot`, the bucket's smallest node ID.
    """
    return materialize(
        entries_df.join(_drop_singleton_buckets(entries_df, slice_items), "bucket")
    )


def merge_buckets_by_pivot(entries_df: DataFrame, slice_items: int) -> DataFrame:
    """Like `find_shared_buckets`, but merge buckets that have the same pivot.

    When only near-duplicates collide, their buckets hold mostly the same items in every band.
    """
    pivots_df = _drop_singleton_buckets(entries_df, slice_items)
    shared_df = bloom_prefilter(entries_df, pivots_df, "bucket").join(
        pivots_df, "bucket"
    )
    merged_df = shared_df.select(F.col("pivot").alias("bucket"), "node", "weight")
    return find_shared_buckets(materialize(merged_df.distinct()), slice_items)


def assign_home_buckets(members_df: DataFrame) -> DataFrame:
    """Assign each shared-bucket `node` a `home` and the `pivots` of its multi-slice buckets."""
    slice_id = F.xxhash64("bucket", _hash_slice_index(F.col("slices")))
    return members_df.groupBy("node").agg(
        F.min_by(slice_id, F.struct(-F.col("slices"), "bucket")).alias("home"),
        F.collect_set(F.when(F.col("slices") > 1, F.col("pivot"))).alias("pivots"),
    )


def build_comparison_tiles(
    members_df: DataFrame, items_df: DataFrame, candidate_filter: CandidateFilter
) -> DataFrame:
    """Return each `tile` with the `node` and `home` of the items to compare in it.

    `items_df` has `node`, `home`, `signature` and `family`. Two items from different families that
    share a bucket and pass `candidate_filter` are both assigned to the tile for their homes.
    """
    single_slice_df = members_df.where(F.col("slices") == 1)
    panels_df = single_slice_df.select(
        F.col("bucket").alias("panel"), "node", F.lit(0).alias("side")
    )
    multi_slice_df = members_df.where(F.col("slices") > 1)
    if not multi_slice_df.isEmpty():
        panels_df = panels_df.unionByName(
            _assign_panels(
                multi_slice_df.join(items_df.select("node", "family"), "node")
            )
        )
    panel_items_df = panels_df.join(
        items_df.select("node", "home", "signature", "family"), "node"
    )
    candidates_df = map_groups(
        panel_items_df,
        "panel",
        lambda *groups: _filter_candidates(*groups, candidate_filter),
        _CANDIDATE_PAIR_SCHEMA,
    )
    tile_id = F.xxhash64(
        F.least("home", "other_home"), F.greatest("home", "other_home")
    )
    return candidates_df.select(tile_id.alias("tile"), "node", "home").distinct()


def compute_component_ids(edges_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Label each `node` that has an edge with `head`, the minimum `first` in its component."""
    components_df = connected_components(edges_df).join(
        items_df.select("node", "first"), "node"
    )
    components_df = materialize(components_df)
    component_ids_df = materialize(
        components_df.groupBy("component").agg(F.min("first").alias("head"))
    )
    return components_df.join(component_ids_df, "component").select("node", "head")


def _drop_singleton_buckets(entries_df: DataFrame, slice_items: int) -> DataFrame:
    buckets_df = entries_df.groupBy("bucket").agg(
        F.count("*").alias("items"),
        F.ceil(F.sum("weight") / slice_items).alias("slices"),
        F.min("node").alias("pivot"),
    )
    capped_df = buckets_df.withColumn("slices", F.least("slices", "items"))
    # Materialize, because Spark only splits skewed join keys when it shuffles both sides.
    return materialize(capped_df.where(F.col("items") > 1).drop("items"))


def _hash_slice_index(num_slices: Column) -> Column:
    """Range-partition nodes on a single hash, so slices of different splits have few overlaps."""
    return F.shiftright(F.shiftrightunsigned(F.xxhash64("node"), 34) * num_slices, 30)


def _assign_panels(members_df: DataFrame) -> DataFrame:
    """Assign nodes of multi-slice buckets to panels: one slice (`side` 0) or two (sides -1 and 1).

    The bucket's largest family gets dedicated slices, which are not paired with each other. A
    bucket that contains only one family therefore produces no panels.
    """
    members_df = materialize(members_df)
    families_df = members_df.groupBy("bucket", "slices", "family").agg(
        F.sum("weight").alias("weight")
    )
    major_share = F.max("weight") / F.sum("weight")
    buckets_df = families_df.groupBy("bucket", "slices").agg(
        F.max_by("family", F.struct("weight", "family")).alias("major_family"),
        F.ceil(F.col("slices") * major_share).alias("major"),
        F.ceil(F.col("slices") * (1 - major_share)).alias("minor"),
    )
    minor_slices = F.col("minor")
    major_slices = F.col("major")
    slice_index = F.when(
        F.col("family") != F.col("major_family"), _hash_slice_index(minor_slices)
    )
    sliced_df = members_df.join(
        materialize(buckets_df.where(minor_slices > 0)), "bucket"
    ).withColumn(
        "own", slice_index.otherwise(minor_slices + _hash_slice_index(major_slices))
    )
    num_paired_slices = F.when(
        F.col("own") < minor_slices, minor_slices + major_slices
    ).otherwise(minor_slices)
    return sliced_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_paired_slices - 1))
    ).select(
        F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias(
            "panel"
        ),
        "node",
        F.signum(F.col("own") - F.col("other")).cast("int").alias("side"),
    )


def _filter_candidates(
    batch: pa.RecordBatch, panels: Iterator[slice], candidate_filter: CandidateFilter
) -> Iterator[tuple]:
    node, home, family, side = (
        batch[c].to_numpy() for c in ("node", "home", "family", "side")
    )
    signatures = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint8)
    signatures = signatures.reshape(len(batch), -1)
    unique_homes, home_codes = np.unique(home, return_inverse=True)
    for panel in panels:
        row_indices = np.arange(panel.start, panel.stop)
        left, right = row_indices[side[panel] <= 0], row_indices[side[panel] >= 0]
        is_candidate = candidate_filter(signatures[left], signatures[right]) & (
            family[left, None] != family[right]
        )
        if is_candidate.any():
            left_matches, right_matches = (
                side_rows[idx]
                for side_rows, idx in zip((left, right), np.nonzero(is_candidate))
            )
            src_rows = np.concatenate((left_matches, right_matches))
            dst_rows = np.concatenate((right_matches, left_matches))
            encoded_pairs = np.unique(home_codes[dst_rows] * len(batch) + src_rows)
            dst_home_codes, src_rows = np.divmod(encoded_pairs, len(batch))
            yield node[src_rows], home[src_rows], unique_homes[dst_home_codes]
