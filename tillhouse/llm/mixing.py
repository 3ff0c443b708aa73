"""Mix data sources to target weights using systematic sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import coalesce_zero
from tillhouse.llm.batches import temp_column_name, sanitize_text
from tillhouse.operators.timeline import Timeline
from tillhouse.sources.files import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Store expected copy counts as decimals so that sums do not depend on aggregation order.
_COPIES_TYPE = "decimal(20, 12)"
_SLICES_PER_TASK = 2
_MIN_SLICE_ROWS = 128

# Weights keyed by source name, or a sequence assigned round-robin to the sources sorted by name.
Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: float = 3.0,
    seed: int = 0,
    key_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Build a sampling plan that assigns a number of copies to each document.

    Returns each row's key, source, `size`, `source_size`, `target`, `copies` and `taken`, plus the
    `lot` hash that `apply_mix` uses to join the plan back to the documents.

    Sizes are word counts. `budget` times the total word count is split across sources by weight.
    Each target is capped at `max_copies` times the source size, and the excess is redistributed by
    weight. Sources missing from a weight mapping get zero weight. A weight sequence is assigned
    round-robin to the sources in code point order, nulls last.

    A document's expected copy count is target / source size. These counts are summed cumulatively
    per source and shifted by one random offset, and a document gets one copy for each integer its
    interval crosses. The sum is ordered by size, so a source is within one document of its target.

    Null text counts as zero words, and a source with no words gets no copies. A null source forms
    its own group, and rows with null or duplicate keys are sampled normally. Other columns are
    ignored. Empty input produces empty output. The plan is deterministic for the same rows and
    seed, regardless of partitioning.
    """
    doc_sizes = docs.select(
        F.col(key_col).alias("key"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size"),
        _sampling_hash(key_col, source_col, text_col).alias("lot"),
    )
    # The materialized position breaks ties between identical rows, which are interchangeable.
    doc_sizes = materialize(
        doc_sizes.withColumn("position", F.monotonically_increasing_id())
    )
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = allocate_budget(
        materialize(_with_weights(sources, weights)), budget, max_copies
    )
    with_targets = doc_sizes.join(
        targets.withColumnRenamed("source", "of"), F.equal_null("source", "of")
    )

    # Compute the running sum of a large source in slices, a few per shuffle partition.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_rows = max(
        _MIN_SLICE_ROWS, doc_sizes.count() // (_SLICES_PER_TASK * num_partitions)
    )
    expected_copies = coalesce_zero(F.try_divide("target", "source_size")).cast(
        _COPIES_TYPE
    )
    cumulative = Timeline(["source"], ["size", "draw", "position"], slice_rows).earlier(
        with_targets.withColumn("draw", F.xxhash64("lot", F.lit(seed))),
        before=(F.sum, expected_copies),
    )
    offset = (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(10**9)) / 10**9).cast(
        _COPIES_TYPE
    )
    start = coalesce_zero("before").cast("decimal(30, 12)") + offset
    copies = (F.floor(start + expected_copies) - F.floor(start)).cast("long")
    return cumulative.select(
        F.col("key").alias(key_col),
        F.col("source").alias(source_col),
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
        "lot",
    )


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    key_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Repeat each row of `docs` as many times as the plan from `plan_mix` specifies.

    Rows with the same key, source and text are deduplicated, and their copy counts are summed.
    """
    join_key = temp_column_name()
    copies_col = temp_column_name()
    grouped_plan = plan.where(F.col("copies") > 0).groupBy(
        F.struct(key_col, "lot").alias(join_key)
    )
    keyed_docs = docs.withColumn(
        join_key,
        F.struct(key_col, _sampling_hash(key_col, source_col, text_col).alias("lot")),
    )
    sampled = keyed_docs.dropDuplicates([join_key]).join(
        grouped_plan.agg(F.sum("copies").alias(copies_col)), join_key
    )
    repeated = sampled.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), F.col(copies_col)))
    )
    return repeated.drop(join_key, copies_col)


def allocate_budget(sources: DataFrame, budget: float, max_copies: float) -> DataFrame:
    """Add a `target` word count to each source, based on its `source_size` and `weight`.

    Uses water-filling: the level (words per unit of weight) rises until the uncapped sources absorb
    the excess from the capped ones. Each iteration runs one aggregation and either caps at least
    one more source or converges.
    """
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        remaining = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = next_level


def _sampling_hash(key_col: str, source_col: str, text_col: str) -> Column:
    """Build the row hash used in the plan's join key and to order rows of equal size."""
    return F.xxhash64(
        key_col, F.isnull(source_col), source_col, F.isnull(text_col), text_col
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(
        map(float, weights.values() if isinstance(weights, Mapping) else weights)
    )
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and no negative one")
    if isinstance(weights, Mapping):
        names = F.array(
            *[F.struct(F.lit(name).cast("string").alias("source")) for name in weights]
        )
        weight_index = F.array_position(names, F.struct("source")) - 1
    else:
        sort_keys = {
            "unnamed": F.isnull("source").cast("int"),
            "name": sanitize_text("source"),
        }
        sources = Timeline([], list(sort_keys)).numbered(
            sources.withColumns(sort_keys), "place"
        )
        weight_index = (F.col("place") - 1) % len(values)
    return sources.withColumn(
        "weight", coalesce_zero(F.get(F.lit(values), weight_index.cast("int")))
    )
