"""Near-duplicate text detection using similarity sketches, LSH banding and exact verification.

The sketch follows Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import blocking
from tillhouse.llm.batches import (
    with_text_features,
    lengths_to_offsets,
    splitmix64,
    temp_column_name,
)
from tillhouse.llm.bloom import bloom_prefilter
from tillhouse.operators.graphs import connected_components, min_reachable_nodes
from tillhouse.operators.groups import map_groups, iter_group_slices
from tillhouse.sources.files import materialize

NUM_BINS = 256
SHINGLES_PER_ITEM = 1000

_ROUNDS = np.arange(2 * NUM_BINS, dtype=np.uint64)[:, None]
_ROUND_SEEDS = splitmix64(_ROUNDS + 1)
_EMPTY_BIN = np.iinfo(np.uint64).max
_SKETCH_SCHEMA = pa.schema(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "signature": pa.binary()}
)
_LINK_SCHEMA = pa.schema({"source": pa.int64(), "target": pa.int64()})


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false-negative tolerance for near-duplicate detection.

    Two texts are near duplicates if their sets of `words`-word shingles have a Jaccard similarity
    of at least `threshold`. LSH banding and signature filtering each miss a pair exactly at the
    threshold with probability at most `miss_chance`.
    """

    words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-5

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie in (0, 1]"
            )

    @property
    def band_bins(self) -> int:
        """The largest LSH band width that satisfies `miss_chance` for a pair at the threshold."""
        miss_probs = {
            r: (1 - self.threshold**r) ** (NUM_BINS // r)
            for r in range(1, NUM_BINS + 1)
        }
        return max(
            (r for r, prob in miss_probs.items() if prob <= self.miss_chance), default=1
        )

    @property
    def agreeing_bins(self) -> int:
        """The minimum number of matching bins for a candidate pair, from the binomial tail."""
        tail, p_match = 0.0, self.threshold
        for bins in range(NUM_BINS):
            tail += (
                math.comb(NUM_BINS, bins)
                * p_match**bins
                * (1 - p_match) ** (NUM_BINS - bins)
            )
            if tail > self.miss_chance:
                return bins
        return NUM_BINS


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
    slice_items: int = blocking.SLICE_ITEMS,
) -> DataFrame:
    """Cluster near duplicates, returning each row's key, `n_shingles`, `component_id` and `kept`.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the
    shingle size forms a single shingle; null or blank text has none and matches nothing. Candidate
    pairs are verified on their full sets of 64-bit shingle hashes.

    `component_id` is the smallest key in the connected component, and `kept` is true for rows with
    that key. Rows with duplicate keys are each compared on their own text, and null keys sort last.
    Other columns are ignored. Empty input produces empty output.
    """
    grouped = _find_duplicate_groups(docs, similarity, key_col, text_col, slice_items)
    return grouped.select(
        F.col("row.key").alias(key_col),
        "n_shingles",
        F.col("head.key").alias("component_id"),
        F.col("row.key").eqNullSafe(F.col("head.key")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key in each `near_duplicates` cluster, with all its columns.

    Rows with the same key and text are deduplicated to a single row.
    """
    grouped = _find_duplicate_groups(
        docs, similarity, key_col, text_col, blocking.SLICE_ITEMS
    )
    row_id_col = temp_column_name()
    canonical_ids = grouped.where(F.col("row") == F.col("head")).select(
        F.col("row").alias(row_id_col)
    )
    deduplicated = docs.withColumn(
        row_id_col, _row_identity(key_col, text_col)
    ).dropDuplicates([row_id_col])
    return deduplicated.join(canonical_ids.distinct(), row_id_col, "semi").drop(
        row_id_col
    )


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    hashes = hashes[encoded.indices.to_numpy()]
    for start, end in pairwise(
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()].tolist()
    ):
        width = min(shingle_size, end - start)
        count = end - start - max(0, width - 1)
        shingles = hashes[start : start + count]
        for offset in range(start + 1, start + width):
            shingles = shingles * 0x9E3779B97F4A7C15 + hashes[offset : offset + count]
        shingles = np.sort(shingles)
        yield np.concatenate(
            (shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
        )


def compute_sketch(shingles: np.ndarray) -> np.ndarray:
    """Compute a sketch of `NUM_BINS` values for a non-empty shingle set.

    Two sketches match in a bin with probability equal to the Jaccard similarity of their sets.
    Each round hashes every shingle to a bin and a value, and each bin keeps the minimum value from
    the earliest round that hits it. Iteration stops once all bins are filled, which is guaranteed
    because each of the last `NUM_BINS` rounds assigns all shingles to one fixed bin.
    """
    bins = np.full(NUM_BINS, _EMPTY_BIN, np.uint64)
    rounds_per_batch = math.ceil(NUM_BINS * math.log(NUM_BINS) / len(shingles))
    for start in range(0, len(_ROUNDS), rounds_per_batch):
        rounds = _ROUNDS[start : start + rounds_per_batch]
        hashes = splitmix64(shingles ^ _ROUND_SEEDS[start : start + rounds_per_batch])
        bin_indices = np.where(rounds < NUM_BINS, hashes, rounds) & (NUM_BINS - 1)
        np.minimum.at(
            bins,
            bin_indices.ravel().astype(np.intp),
            (rounds << 54 | hashes >> 10).ravel(),
        )
        if bins.max() != _EMPTY_BIN:
            break
    return bins


def _row_identity(key_col: str, text_col: str) -> Column:
    """Build a sortable row identifier that handles null and duplicate keys."""
    return F.struct(
        F.isnull(key_col).alias("keyless"),
        F.col(key_col).alias("key"),
        F.xxhash64(text_col).alias("version"),
    )


def _find_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig,
    key_col: str,
    text_col: str,
    slice_items: int,
) -> DataFrame:
    """Return each row's ID (`row`), its cluster's canonical row ID (`head`) and `n_shingles`."""
    texts = docs.select(
        _row_identity(key_col, text_col).alias("row"), F.col(text_col).alias("text")
    )
    sketches = with_text_features(
        texts,
        "text",
        lambda batch: _compute_sketches(batch, similarity.words),
        _SKETCH_SCHEMA,
    )
    sketches = materialize(sketches.drop("text"))
    distinct_sets = blocking.deduplicate_by_digest(
        sketches,
        F.min("row").alias("first"),
        F.first("signature").alias("signature"),
        F.ceil(F.first("n_shingles") / SHINGLES_PER_ITEM).alias("weight"),
    )
    canonical_ids = blocking.compute_component_ids(
        _find_links(distinct_sets, texts, similarity, slice_items), distinct_sets
    )
    canonical_ids = distinct_sets.join(canonical_ids, "node", "left").select(
        "digest", F.coalesce("head", "first")
    )
    canonical_ids = materialize(canonical_ids.toDF("digest", "head"))
    return sketches.join(canonical_ids, "digest", "left").select(
        "row", F.coalesce("head", "row").alias("head"), "n_shingles"
    )


def _find_links(
    distinct_sets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    slice_items: int,
) -> DataFrame:
    """Return enough verified edges between distinct shingle sets to connect each cluster."""
    band_width = similarity.band_bins
    min_matches = similarity.agreeing_bins
    band_starts = F.sequence(
        F.lit(1), F.lit(NUM_BINS - band_width + 1), F.lit(band_width)
    )
    band_hash = F.xxhash64(
        "start", F.substring("signature", F.col("start"), band_width)
    ).alias("bucket")
    entries = distinct_sets.withColumn("start", F.explode(band_starts)).select(
        band_hash, "node", "weight"
    )
    members = blocking.merge_buckets_by_pivot(entries, slice_items)
    candidates = materialize(
        distinct_sets.join(blocking.assign_home_buckets(members), "node")
    )
    node_texts = bloom_prefilter(texts.toDF("first", "text"), candidates, "first").join(
        candidates, "first"
    )
    node_texts = materialize(node_texts.select("node", "text").dropDuplicates(["node"]))

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        tile_texts = tiles.select("tile", "node").join(node_texts, "node")
        return map_groups(
            tile_texts,
            "tile",
            lambda *args: _verify_candidates(*args, similarity),
            _LINK_SCHEMA,
        )

    def match_signatures(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        match_counts = [
            (right == signature).sum(axis=1, dtype=np.int16) for signature in left
        ]
        return np.reshape(match_counts, (len(left), len(right))) >= min_matches

    # Compare members of large buckets with their pivots first. This merges a large cluster of near
    # duplicates into one component in linear time, so only outside nodes need comparing with it.
    large_bucket_nodes = candidates.where(F.size("pivots") > 0)
    components = candidates.select("node", F.col("node").alias("component")).limit(0)
    if not large_bucket_nodes.isEmpty():
        tile_nodes = F.explode(F.array_append("pivots", F.col("node"))).alias("node")
        tiles = large_bucket_nodes.select(
            F.col("home").alias("tile"), tile_nodes
        ).distinct()
        components = materialize(connected_components(verify_tiles(tiles)))
    candidates = candidates.join(components, "node", "left")
    candidates = candidates.withColumn("family", F.coalesce("component", "node"))
    return verify_tiles(
        blocking.build_comparison_tiles(members, candidates, match_signatures)
    ).union(components)


def _compute_sketches(texts: pa.Array, shingle_size: int) -> Iterator[tuple]:
    """Return the shingle count, digest and signature (one byte per bin) columns for a batch.

    Texts without shingles get a null digest and signature.
    """
    return zip(
        *[
            (
                (
                    len(shingles),
                    xxhash.xxh3_128_digest(shingles),
                    compute_sketch(shingles).astype(np.uint8).tobytes(),
                )
                if len(shingles)
                else (0, None, None)
            )
            for shingles in iter_shingle_sets(texts, shingle_size)
        ]
    )


def _verify_candidates(
    batch: pa.RecordBatch, tiles: Iterator[slice], similarity: SimilarityConfig
) -> Iterator[tuple]:
    """Check exact Jaccard similarity per tile, and link each node to its local component root."""
    numerator, denominator = (
        Fraction(str(similarity.threshold)).limit_denominator().as_integer_ratio()
    )
    for tile in tiles:
        nodes = batch["node"][tile].to_numpy()
        shingle_sets = list(iter_shingle_sets(batch["text"][tile], similarity.words))
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersections = _intersection_sizes(shingle_sets)
        is_similar = denominator * intersections >= numerator * (
            sizes[:, None] + sizes - intersections
        )
        yield nodes, nodes[min_reachable_nodes(len(nodes), *np.nonzero(is_similar))]


def _intersection_sizes(sets: list[np.ndarray], block_width: int = 8192) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices.

    Only the off-diagonal entries are valid.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    set_ids = np.repeat(
        np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
    )[order]
    is_duplicate = np.concatenate(([False], np.diff(shingles[order]) == 0, [False]))
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for block in iter_group_slices(columns // block_width):
        block_columns = columns[block] % block_width
        incidence = np.zeros((len(sets), block_columns[-1] + 1), np.float32)
        incidence[set_ids[block], block_columns] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
