"""SKU recommendations based on each user's category affinity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions import times
from tillhouse.functions.numbers import numeric_id, safe_divide
from tillhouse.operators import orders, products, visits
from tillhouse.operators.timeline import Timeline
from tillhouse.sources import files
from tillhouse.sources.stored import SCORING_DAY, load
from tillhouse.sources.tables import materialize_table

# Number of SKUs a user must interact with for their history to weigh as much as global popularity.
POPULARITY_PRIOR_WEIGHT = 8.0
ALL_CATEGORIES = "all"


def load_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clicks, favourites and cart additions on catalogue SKUs, with timestamp and category."""
    clicks = products.clicks(visits.flatten(load(spark, data_dir, "page_log")))
    actions = load(spark, data_dir, "sku_action").where(
        F.col("topic").isin("favor", "cart")
    )
    catalogue = load(spark, data_dir, "sku_info").withColumnRenamed("id", "sku_id")
    return (
        clicks.select(numeric_id(F.col("uid")).alias("user_id"), "sku_id", "ts")
        .union(
            orders.filter_valid_timestamps(actions).select("user_id", "sku_id", "ts")
        )
        .dropna()
        .join(catalogue.select("sku_id", "category3_id"), "sku_id")
    )


def _rank_by_popularity(categorized: DataFrame) -> DataFrame:
    """Return each SKU's `rank` by user count and `share` of interactions per category (`shelf`)."""
    sku_counts = files.materialize(categorized.groupBy("shelf", "sku_id").count())
    totals = sku_counts.groupBy("shelf").agg(F.sum("count").alias("total"))
    return files.materialize(
        Timeline(["shelf"], ["descending", "sku_id"])
        .numbered(sku_counts.withColumn("descending", -F.col("count")), "rank")
        .join(totals, "shelf")
        .select("shelf", "rank", "sku_id", safe_divide("count", "total").alias("share"))
    )


def recommend(
    history: DataFrame, places: int, prior_weight: float = POPULARITY_PRIOR_WEIGHT
) -> DataFrame:
    """Return each user's top `places` unseen SKUs among those other users have interacted with.

    The score is a mixture of popularity distributions: one per category, weighted by the user's
    SKU count in that category, and a global one weighted by `prior_weight`.

    This avoids a cross join of users and the catalogue. Only the `places` most popular unseen SKUs
    of a category can be recommended, so taking its top (seen count + `places`) SKUs is exact.
    """
    seen = files.materialize(
        history.select("user_id", "sku_id", "category3_id").distinct()
    )
    category = F.coalesce(F.col("category3_id").cast("string"), F.lit("none"))
    categorized = seen.withColumn(
        "shelf", F.explode(F.array(category, F.lit(ALL_CATEGORIES)))
    )
    popularity = _rank_by_popularity(categorized)
    is_global = F.col("shelf") == ALL_CATEGORIES
    global_popularity = popularity.where(is_global).select(
        "sku_id", F.col("share").alias("crowd_share")
    )

    affinity = F.when(is_global, 0).otherwise(F.col("count") * F.col("share"))
    score = (affinity + prior_weight * F.col("crowd_share")) / (
        F.col("touched") + prior_weight
    )
    rank_window = Window.partitionBy("user_id").orderBy(F.desc("score"), "sku_id")
    return (
        categorized.groupBy("user_id", "shelf")
        .count()
        .withColumn("touched", F.max("count").over(Window.partitionBy("user_id")))
        .withColumn("rank", F.explode(F.sequence(F.lit(1), F.col("count") + places)))
        .join(popularity, ["shelf", "rank"])
        .join(global_popularity, "sku_id")
        .join(seen, ["user_id", "sku_id"], "left_anti")
        .groupBy("user_id", "sku_id")
        .agg(F.max(score).alias("score"))
        .select(
            "user_id",
            F.row_number().over(rank_window).alias("place"),
            "sku_id",
            "score",
        )
        .where(F.col("place") <= places)
    )


def recommend_skus(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    before: date = SCORING_DAY,
    places: int = 10,
) -> DataFrame:
    """Write SKU recommendations for every active user, using interactions prior to `before`."""
    history = load_interactions(spark, data_dir).where(
        F.col("ts") < times.start_of_day_ms(before)
    )
    return materialize_table(
        recommend(history, places),
        output or files.new_temp_path(spark, "recommendations"),
    )
