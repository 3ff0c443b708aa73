"""Catalogue models: category prediction, PageRank, community detection and SKU similarity."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import safe_divide
from tillhouse.operators import baskets, graphs, keywords, products, sessions, visits
from tillhouse.operators.dimensions import lookup_dimension
from tillhouse.operators.neighbours import nearest_neighbours
from tillhouse.operators.timeline import Timeline
from tillhouse.plans.layers import load_page_views
from tillhouse.sources import files
from tillhouse.sources.stored import load
from tillhouse.sources.tables import materialize_table

# Every fifth ID is held out from training to evaluate the category predictions.
HOLDOUT_EVERY = 5
MIN_SHARED_ORDERS = 2
VECTOR_SIZE = 16


def _compute_category_votes(examples: DataFrame) -> DataFrame:
    """Compute each `keyword`'s `vote` for every category (`choice`) it occurs in.

    A vote is the squared, smoothed share of the keyword's SKUs in that category, so discriminative
    keywords outweigh common ones such as sizes. Votes are decimals so that sums do not depend on
    the order of addition. The empty keyword, added to every name, gives the most common category a
    zero-weight vote as a fallback.
    """
    keyword_window = Window.partitionBy("keyword")
    share = F.col("count") / (F.sum("count").over(keyword_window) + 1)
    rank = F.row_number().over(keyword_window.orderBy(F.desc("count"), "choice"))
    has_keyword = F.col("keyword") != ""
    return (
        examples.groupBy("keyword", F.col("category3_id").alias("choice"))
        .count()
        .withColumns(
            {"vote": F.when(has_keyword, share**2).otherwise(0.0), "rank": rank}
        )
        .where(has_keyword | (F.col("rank") == 1))
        .select("keyword", "choice", F.col("vote").cast("decimal(18,15)"))
    )


def sku_category_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a category from the name of each uncategorized or held-out SKU.

    The model is saved as a table of category votes per keyword.
    """
    path = output or files.new_temp_path(spark, "sku_category_model")
    named_skus = load(spark, data_dir, "sku_info").where(F.col("sku_name") != "")
    named_skus = named_skus.select("id", "category3_id", "sku_name")
    sku_keywords = files.materialize(
        keywords.with_keywords(
            named_skus, "sku_name", load(spark, data_dir, "word_dict")
        )
        .unionByName(named_skus.withColumn("keyword", F.lit("")))
        .drop("sku_name")
    )
    is_training = F.col("category3_id").isNotNull() & (F.col("id") % HOLDOUT_EVERY != 0)
    top_category = F.max_by("choice", F.struct("votes", -F.col("choice")))
    return (
        sku_keywords.where(~is_training)
        .join(
            materialize_table(
                _compute_category_votes(sku_keywords.where(is_training)), path
            ),
            "keyword",
        )
        .groupBy(F.col("id").alias("sku_id"), "category3_id", "choice")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("sku_id", "category3_id")
        .agg(top_category.alias("predicted_category3_id"))
    )


def sku_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clicked SKU's PageRank in the graph of product page transitions."""
    transitions = sessions.count_sku_transitions(load_page_views(spark, data_dir))
    return graphs.pagerank(transitions).withColumnRenamed("node", "sku_id")


def sku_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each catalogue SKU to a community of SKUs viewed consecutively or bought together.

    For comparison with the category tree, each row also has its community's size, most common
    category and that category's share. A SKU with no edges forms a singleton community.
    """
    catalogue = load(spark, data_dir, "sku_info").select(
        F.col("id").alias("node"), "category3_id"
    )
    items = baskets.get_basket_items(load(spark, data_dir, "order_detail"))
    co_purchases = (
        baskets.generate_pair_occurrences(items, MIN_SHARED_ORDERS)
        .groupBy(baskets.PAIR_COLUMNS)
        .count()
    )
    edges = (
        sessions.count_sku_transitions(load_page_views(spark, data_dir))
        .union(co_purchases.where(F.col("count") >= MIN_SHARED_ORDERS))
        .join(catalogue, F.col("source") == F.col("node"), "left_semi")
        .join(catalogue, F.col("target") == F.col("node"), "left_semi")
    )
    members = files.materialize(
        catalogue.join(graphs.detect_communities(edges), "node", "left").select(
            F.col("node").alias("sku_id"),
            F.coalesce("community", "node").alias("community_id"),
            "category3_id",
        )
    )
    main_category = F.max_by("category3_id", F.struct("count", -F.col("category3_id")))
    summaries = (
        members.groupBy("community_id", "category3_id")
        .count()
        .groupBy("community_id")
        .agg(
            F.sum("count").alias("community_size"),
            main_category.alias("main_category3_id"),
            safe_divide(F.max("count"), F.sum("count")).alias("main_category_share"),
        )
    )
    return members.join(summaries, "community_id").select(
        *members.columns, *summaries.columns[1:]
    )


def sku_vectors(views: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """Learn an embedding `vector` per SKU `id`, so SKUs with similar click contexts are close.

    Counts of consecutive clicks within sessions are factorised with implicit ALS, whose factors
    stay distributed, unlike a word2vec vocabulary.
    """
    events = views.select(
        "mid", "ts", "seq", "is_entry", products.clicked_sku().alias("sku_id")
    )
    # Keep entry events as session boundaries so that click pairs never span two sessions.
    clicks_and_entries = events.where(F.col("is_entry") | F.col("sku_id").isNotNull())
    pairs = (
        visits.DEVICE_TIMELINE.earlier(
            clicks_and_entries, before=(F.max, F.struct("ts", "seq", "sku_id"))
        )
        .where(~F.col("is_entry") & (F.col("before.sku_id") != F.col("sku_id")))
        .select(F.col("before.sku_id").alias("source"), F.col("sku_id").alias("target"))
    )
    counts = files.materialize(
        graphs.symmetrize_edges(pairs).groupBy("source", "target").count()
    )
    # ALS supports only 32-bit IDs, so map SKU IDs to sequential indices.
    ids = counts.select(F.col("source").alias("id")).distinct()
    id_mapping = files.materialize(Timeline([], ["id"]).numbered(ids, "number"))
    if id_mapping.isEmpty():
        return id_mapping.select("id", F.array().cast("array<float>").alias("vector"))
    ratings = (
        counts.join(id_mapping.toDF("source", "user"), "source")
        .join(id_mapping.toDF("target", "item"), "target")
        .select("user", "item", F.log1p("count").alias("rating"))
    )
    num_blocks = views.sparkSession.sparkContext.defaultParallelism
    als = ALS(
        rank=size, maxIter=8, regParam=0.1, implicitPrefs=True, alpha=20.0, seed=1
    )
    factors = (
        als.setNumBlocks(num_blocks).fit(ratings).itemFactors.toDF("number", "vector")
    )
    return id_mapping.join(factors, "number").select("id", "vector")


def similar_skus(
    spark: SparkSession, data_dir: str, output: str | None = None, places: int = 5
) -> DataFrame:
    """Save each browsed catalogue SKU's embedding and return its nearest neighbours as substitutes."""
    catalogue = load(spark, data_dir, "sku_info")
    embeddings = sku_vectors(load_page_views(spark, data_dir)).join(
        catalogue, "id", "left_semi"
    )
    vectors = materialize_table(
        embeddings, output or files.new_temp_path(spark, "sku_vectors")
    )
    neighbours = lookup_dimension(
        nearest_neighbours(vectors, places), "id", catalogue, "category3_id"
    )
    return lookup_dimension(
        neighbours, "neighbour", catalogue, "sku_name", other="category3_id"
    ).select(
        F.col("id").alias("sku_id"),
        "place",
        F.col("neighbour").alias("similar_sku_id"),
        F.col("sku_name").alias("similar_sku_name"),
        "similarity",
        (F.col("category3_id") == F.col("other")).alias("same_category"),
    )
