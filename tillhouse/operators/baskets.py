"""Market basket analysis: exact frequent pairs and itemsets of SKUs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.files import materialize

CHUNK_SKUS = 128
PAIR_COLUMNS = ["sku_a", "sku_b"]


def get_basket_items(order_lines: DataFrame) -> DataFrame:
    """Return the distinct (`order_id`, `sku_id`) rows of the order lines, materialized for reuse."""
    return materialize(order_lines.select("order_id", "sku_id").dropna().distinct())


def _count_baskets_per_sku(items: DataFrame) -> DataFrame:
    return items.groupBy("sku_id").count()


def generate_pair_occurrences(
    items: DataFrame, min_support: int, chunk_size: int = CHUNK_SKUS
) -> DataFrame:
    """Return (`order_id`, `sku_a` < `sku_b`) rows, complete for pairs in `min_support`+ baskets.

    Infrequent SKUs are pruned first. Each SKU is then excluded from its `min_support - 1` largest
    baskets among those above `chunk_size`. A frequent pair is still generated from the smallest
    basket containing it, and the excluded rows are only probed for pairs found elsewhere. A very
    large order therefore costs one lookup per candidate instead of being quadratic in its size.
    """
    frequent_skus = _count_baskets_per_sku(items).where(F.col("count") >= min_support)
    items = items.join(frequent_skus, "sku_id", "left_semi")
    large_baskets = items.groupBy("order_id").count().where(F.col("count") > chunk_size)
    if large_baskets.isEmpty():
        return _pairs_within_chunks(_chunk_baskets(items, F.lit(0)))

    large_baskets = materialize(large_baskets)
    size_window = Window.partitionBy("sku_id").orderBy(F.desc("count"), "order_id")
    ranked = items.join(large_baskets, "order_id").withColumn(
        "rank", F.row_number().over(size_window)
    )
    excluded_items = materialize(
        ranked.where(F.col("rank") < min_support).select("order_id", "sku_id")
    )
    chunk_id = F.pmod(
        F.hash("sku_id"), F.ceil(F.coalesce("count", F.lit(1)) / chunk_size)
    )
    included_items = items.join(excluded_items, ["order_id", "sku_id"], "left_anti")
    chunks = materialize(
        _chunk_baskets(included_items.join(large_baskets, "order_id", "left"), chunk_id)
    )
    occurrences = materialize(
        _pairs_within_chunks(chunks).unionByName(_pairs_across_chunks(chunks))
    )

    candidates = occurrences.select(PAIR_COLUMNS).distinct()
    probes = [
        candidates.join(
            excluded_items.withColumnRenamed("sku_id", excluded_col), excluded_col
        ).join(
            items.withColumnRenamed("sku_id", other_col),
            ["order_id", other_col],
            "left_semi",
        )
        for excluded_col, other_col in (PAIR_COLUMNS, PAIR_COLUMNS[::-1])
    ]
    return occurrences.unionByName(probes[0].unionByName(probes[1]).distinct())


def _chunk_baskets(items: DataFrame, chunk_id: Column) -> DataFrame:
    skus = F.sort_array(F.collect_list("sku_id")).alias("skus")
    return items.groupBy("order_id", chunk_id.alias("chunk")).agg(skus)


def _pairs_within_chunks(chunks: DataFrame) -> DataFrame:
    exploded = chunks.select(
        "order_id", "skus", F.posexplode("skus").alias("index", "sku_a")
    )
    subsequent_skus = F.slice("skus", F.col("index") + 2, F.size("skus"))
    return exploded.select(
        "order_id", "sku_a", F.explode(subsequent_skus).alias("sku_b")
    )


def _pairs_across_chunks(chunks: DataFrame) -> DataFrame:
    """Generate pairs spanning two chunks of a basket; each chunk joins later ones in its own task."""
    lower_chunk_ids = F.explode(F.sequence(F.lit(0), F.col("chunk") - 1)).alias("chunk")
    other_skus = F.col("skus").alias("others")
    replicated_chunks = chunks.where(F.col("chunk") > 0).select(
        "order_id", lower_chunk_ids, other_skus
    )
    return (
        chunks.join(replicated_chunks, ["order_id", "chunk"])
        .select("order_id", "others", F.explode("skus").alias("one"))
        .select("order_id", "one", F.explode("others").alias("other"))
        .select("order_id", F.least("one", "other"), F.greatest("one", "other"))
        .toDF("order_id", *PAIR_COLUMNS)
    )


def find_frequent_pairs(
    items: DataFrame, occurrences: DataFrame, min_support: int
) -> DataFrame:
    """Return pairs in at least `min_support` baskets, with basket counts per pair and per SKU."""
    sku_counts = _count_baskets_per_sku(items)
    return (
        occurrences.groupBy(PAIR_COLUMNS)
        .agg(F.count("*").alias("pair_ct"))
        .where(F.col("pair_ct") >= min_support)
        .join(sku_counts.toDF("sku_a", "a_ct"), "sku_a")
        .join(sku_counts.toDF("sku_b", "b_ct"), "sku_b")
        .select(*PAIR_COLUMNS, "pair_ct", "a_ct", "b_ct")
    )


def find_frequent_itemsets(
    items: DataFrame, min_support: int, chunk_size: int = CHUNK_SKUS
) -> DataFrame:
    """Return every frequent itemset of two or more `skus`, with `basket_ct` and a `maximal` flag.

    Itemsets are extended one SKU at a time in ascending order of support, so a best seller is added
    last and generates few candidates. A candidate is counted only in the baskets of its parent.
    """
    occurrences = generate_pair_occurrences(items, min_support, chunk_size)
    a_first = F.array("sku_a", "sku_b")
    b_first = F.array("sku_b", "sku_a")
    rarer_first = F.when(F.col("a_ct") <= F.col("b_ct"), a_first).otherwise(b_first)
    pairs = find_frequent_pairs(items, occurrences, min_support)
    pairs = materialize(pairs.withColumn("skus", rarer_first))
    extensions = pairs.select(
        F.col("skus")[0].alias("last"), F.col("skus")[1].alias("sku_id")
    )

    itemset_orders = occurrences.join(pairs, PAIR_COLUMNS).select("skus", "order_id")
    levels = [pairs.select("skus", F.col("pair_ct").alias("basket_ct"))]
    while not (
        candidates := materialize(_generate_candidates(levels[-1], extensions))
    ).isEmpty():
        itemset_orders = materialize(
            itemset_orders.join(candidates, "skus")
            .join(items, ["order_id", "sku_id"], "left_semi")
            .select(F.array_append("skus", F.col("sku_id")).alias("skus"), "order_id")
        )
        counts = itemset_orders.groupBy("skus").agg(F.count("*").alias("basket_ct"))
        levels.append(counts.where(F.col("basket_ct") >= min_support))

    itemsets = reduce(lambda a, b: a.union(b), levels).withColumn(
        "skus", F.sort_array("skus")
    )
    immediate_subsets = F.transform("skus", lambda sku: F.array_remove("skus", sku))
    non_maximal = itemsets.select(F.explode(immediate_subsets).alias("skus")).distinct()
    flagged = itemsets.join(
        non_maximal.withColumn("maximal", F.lit(False)), "skus", "left"
    )
    return flagged.fillna({"maximal": True})


def _generate_candidates(itemsets: DataFrame, extensions: DataFrame) -> DataFrame:
    """Extend each itemset with a SKU that forms a frequent pair with its last SKU.

    A candidate is pruned unless replacing the last SKU with the new one is also a frequent itemset.
    """
    extended = itemsets.select("skus", F.element_at("skus", -1).alias("last")).join(
        extensions, "last"
    )
    sibling = F.array_append(F.array_remove("skus", F.col("last")), F.col("sku_id"))
    frequent = itemsets.select(F.col("skus").alias("sibling"))
    return extended.join(frequent, sibling == F.col("sibling"), "left_semi").drop(
        "last"
    )
