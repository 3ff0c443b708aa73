"""Search reports: top keywords, click-through rates, and catalogue and dictionary coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions import times
from tillhouse.functions.numbers import coalesce_zero, safe_divide, total
from tillhouse.functions.text import HAN, normal_phrase
from tillhouse.operators import keywords, products, sessions, visits
from tillhouse.plans.layers import load_page_views
from tillhouse.sources.stored import load


def keyword_leaderboard(
    spark: SparkSession, data_dir: str, places: int = 20
) -> DataFrame:
    """Return each day's most searched keywords, with their counts from the previous day."""
    searches = keywords.extract_searches(load(spark, data_dir, "page_log")).dropna(
        subset="ts"
    )
    day = times.day_of(F.col("ts")).alias("dt")
    per_device = searches.groupBy(day, "phrase", "common.mid").count()
    prev_day_window = (
        Window.partitionBy("keyword").orderBy(F.unix_date("dt")).rangeBetween(-1, -1)
    )
    rank_window = Window.partitionBy("dt").orderBy(F.desc("search_ct"), "keyword")
    return (
        keywords.with_keywords(per_device, "phrase", load(spark, data_dir, "word_dict"))
        .groupBy("dt", "keyword")
        .agg(
            F.sum("count").alias("search_ct"),
            F.count_distinct("mid").alias("device_ct"),
        )
        .withColumn(
            "previous_ct", coalesce_zero(F.sum("search_ct").over(prev_day_window))
        )
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= places)
        .select("dt", "place", "keyword", "search_ct", "device_ct", "previous_ct")
    )


def keyword_supply_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each keyword's search count with the number of SKUs whose name contains it."""
    searches = keywords.extract_searches(load(spark, data_dir, "page_log"))
    demand = searches.select("phrase", F.lit(1), F.lit(0))
    supply = load(spark, data_dir, "sku_info").select("sku_name", F.lit(0), F.lit(1))
    sums = [F.sum(name).alias(name) for name in ("search_ct", "sku_ct")]
    text_counts = (
        demand.union(supply)
        .toDF("text", "search_ct", "sku_ct")
        .groupBy("text")
        .agg(*sums)
    )
    return (
        keywords.with_keywords(text_counts, "text", load(spark, data_dir, "word_dict"))
        .groupBy("keyword")
        .agg(*sums)
        .where(F.col("search_ct") > 0)
        .withColumn("searches_per_sku", safe_divide("search_ct", "sku_ct"))
    )


def search_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each phrase's direct click-through rate to product pages and its most clicked SKU."""
    phrase = F.when(
        F.col("page_id") == keywords.RESULT_PAGE, normal_phrase(F.col("item"))
    )
    views = load_page_views(spark, data_dir).select(
        "mid",
        "ts",
        "seq",
        phrase.alias("phrase"),
        products.clicked_sku().alias("sku_id"),
    )
    in_attribution_window = (
        F.col("next.ts") - F.col("ts") <= sessions.CLICK_ATTRIBUTION_WINDOW_MS
    )
    is_click = F.col("clicked").isNotNull()
    most_clicked = F.min_by(
        "clicked", F.when(is_click, F.struct(-F.col("count"), "clicked"))
    )
    return (
        visits.with_next_view(views, "sku_id")
        .where(F.col("phrase") != "")
        .groupBy(
            "phrase",
            F.when(in_attribution_window, F.col("next.sku_id")).alias("clicked"),
        )
        .count()
        .groupBy("phrase")
        .agg(
            F.sum("count").alias("search_ct"),
            total(F.when(is_click, F.col("count"))).alias("clicked_ct"),
            most_clicked.alias("top_sku_id"),
        )
        .withColumn("click_rate", safe_divide("clicked_ct", "search_ct"))
        .select("phrase", "search_ct", "clicked_ct", "click_rate", "top_sku_id")
    )


def new_word_candidates(
    spark: SparkSession, data_dir: str, min_searches: int = 3
) -> DataFrame:
    """Find frequently searched Han bigrams that segmentation splits into single characters."""
    searches = keywords.extract_searches(load(spark, data_dir, "page_log"))
    phrases = searches.select(
        "phrase", "common.mid", F.sha2("phrase", 256).alias("digest")
    )
    han_runs = F.regexp_extract_all("phrase", F.lit(f"{HAN}{{2,}}"), 0)
    runs = (
        phrases.drop("mid")
        .distinct()
        .select("digest", F.explode(han_runs).alias("run"))
    )

    bigrams = F.transform(
        "words", lambda word, i: F.concat(word, F.get("words", i + 1))
    )
    candidates = (
        runs.join(
            keywords.segment_text(runs, "run", load(spark, data_dir, "word_dict")),
            "run",
        )
        .select("digest", F.explode(bigrams).alias("candidate"))
        .where(F.length("candidate") == 2)
        .distinct()
    )
    return (
        phrases.groupBy("digest", "mid")
        .count()
        .join(candidates, "digest")
        .groupBy("candidate")
        .agg(
            F.sum("count").alias("search_ct"),
            F.count_distinct("digest").alias("phrase_ct"),
            F.count_distinct("mid").alias("device_ct"),
        )
        .where(F.col("search_ct") >= min_searches)
    )
