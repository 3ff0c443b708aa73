"""Sales reports by province, product and brand, and market basket analysis."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import sum_money, coalesce_zero, safe_divide, total
from tillhouse.operators import baskets, orders, products, visits
from tillhouse.operators.dimensions import lookup_dimension
from tillhouse.plans import layers
from tillhouse.schemas import MONEY_TOTAL
from tillhouse.sources.stored import load, load_deduplicated


def daily_province_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank provinces by daily order value, with share, day-over-day change and running total."""
    columns = ("province_id", "user_id", "total_amount", "create_time")
    daily_totals = (
        orders.filter_valid_timestamps(
            load_deduplicated(spark, data_dir, "order_info", *columns)
        )
        .groupBy("dt", "province_id")
        .agg(
            F.count("*").alias("order_ct"),
            F.count_distinct("user_id").alias("buyer_ct"),
            sum_money("total_amount").alias("amount"),
        )
    )
    day_window = Window.partitionBy("dt")
    province_window = Window.partitionBy("province_id").orderBy(F.unix_date("dt"))
    prev_day_amount = coalesce_zero(
        F.sum("amount").over(province_window.rangeBetween(-1, -1))
    )
    provinces = layers.dimensions(spark, data_dir).base_province
    return lookup_dimension(
        daily_totals, "province_id", provinces, province_name="name"
    ).select(
        *("dt", "province_id", "province_name", "order_ct", "buyer_ct", "amount"),
        F.rank().over(day_window.orderBy(F.desc("amount"))).alias("place"),
        safe_divide("amount", F.sum("amount").over(day_window)).alias("share"),
        (F.col("amount") - prev_day_amount).cast(MONEY_TOTAL).alias("day_change"),
        F.sum("amount").over(province_window).alias("running_amount"),
    )


def product_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up units, revenue and exact order counts by category, brand, product and overall."""
    levels = ("category3_id", "tm_id", "spu_id")
    columns = ("order_id", "sku_id", "sku_num", "split_total_amount")
    order_lines = load_deduplicated(spark, data_dir, "order_detail", *columns)
    return (
        lookup_dimension(
            order_lines, "sku_id", load(spark, data_dir, "sku_info"), *levels
        )
        .rollup(*levels)
        .agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
            F.count("*").alias("line_ct"),
            F.count_distinct("order_id").alias("order_ct"),
            total("sku_num").alias("sku_num"),
            sum_money("split_total_amount").alias("amount"),
        )
        .select("depth", *levels, "line_ct", "order_ct", "sku_num", "amount")
    )


def top_skus_per_category(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the top SKUs by revenue per category and day, with their share of category revenue."""
    dimensions = layers.dimensions(spark, data_dir)
    columns = ("sku_id", "create_time", "split_total_amount")
    per_sku = (
        orders.filter_valid_timestamps(
            load_deduplicated(spark, data_dir, "order_detail", *columns).dropna(
                subset="sku_id"
            )
        )
        .groupBy("dt", "sku_id")
        .agg(sum_money("split_total_amount").alias("amount"))
    )
    # Use a struct as the join key so that rows with a null category still match.
    per_sku = lookup_dimension(
        per_sku, "sku_id", dimensions.sku_info, "category3_id"
    ).select(F.struct("dt", "category3_id").alias("shelf"), "sku_id", "amount")
    rank = F.row_number().over(
        Window.partitionBy("shelf").orderBy(F.desc("amount"), "sku_id")
    )
    top_skus = (
        per_sku.withColumn("place", rank)
        .where(F.col("place") <= places)
        .join(per_sku.groupBy("shelf").agg(F.sum("amount").alias("whole")), "shelf")
        .select(
            "shelf.*",
            "place",
            "sku_id",
            "amount",
            safe_divide("amount", "whole").alias("share"),
        )
    )
    top_skus = lookup_dimension(top_skus, "sku_id", dimensions.sku_info, "sku_name")
    return lookup_dimension(
        top_skus, "category3_id", dimensions.base_category3, category3_name="name"
    ).select(
        "dt",
        "category3_id",
        "category3_name",
        "place",
        "sku_id",
        "sku_name",
        "amount",
        "share",
    )


def sku_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the display-to-payment funnel for every catalogue SKU, even with no activity."""
    pages = visits.flatten(load(spark, data_dir, "page_log"))
    actions = load_deduplicated(spark, data_dir, "sku_action", "sku_id")
    paid_orders = load(spark, data_dir, "payment_info").select(
        "order_id", F.lit(1).alias("paid_order_ct")
    )
    order_skus = (
        load(spark, data_dir, "order_detail")
        .select("sku_id", "order_id")
        .dropna()
        .distinct()
    )
    events_by_metric = {
        "listed": load(spark, data_dir, "sku_info").select(F.col("id").alias("sku_id")),
        "display_ct": products.filter_sku_impressions(
            layers.display_logs(spark, data_dir)
        ).select("sku_id"),
        "click_ct": products.clicks(pages).select("sku_id"),
        "favor_ct": actions.where(F.col("topic") == "favor").select("sku_id"),
        "cart_ct": actions.where(F.col("topic") == "cart").select("sku_id"),
        "order_ct": order_skus.join(paid_orders.distinct(), "order_id", "left").drop(
            "order_id"
        ),
    }
    events = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        [df.withColumn(name, F.lit(1)) for name, df in events_by_metric.items()],
    )
    return (
        events.groupBy("sku_id")
        .agg(
            *[
                F.count(name).alias(name)
                for name in (*events_by_metric, "paid_order_ct")
            ]
        )
        .where(F.col("listed") > 0)
        .drop("listed")
        .withColumn("click_rate", safe_divide("click_ct", "display_ct"))
        .withColumn("order_rate", safe_divide("order_ct", "click_ct"))
    )


def brand_refunds_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's refund rate by revenue and its positive review rate."""
    dimensions = layers.dimensions(spark, data_dir)
    order_lines = load_deduplicated(
        spark, data_dir, "order_detail", "sku_id", "split_total_amount"
    )
    actions = load_deduplicated(
        spark, data_dir, "sku_action", "sku_id", "refund_amount", "appraise"
    )
    is_refund = F.col("topic") == "refund"
    is_comment = F.col("topic") == "comment"
    measures = {
        "order_amount": sum_money("split_total_amount"),
        "refund_amount": sum_money(F.when(is_refund, F.col("refund_amount"))),
        "comment_ct": F.count_if(is_comment),
        "good_comment_ct": F.count_if(is_comment & products.is_positive_review()),
    }
    per_sku = (
        order_lines.unionByName(
            actions.where(is_refund | is_comment), allowMissingColumns=True
        )
        .groupBy("sku_id")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    per_brand = (
        lookup_dimension(per_sku, "sku_id", dimensions.sku_info, "tm_id")
        .groupBy("tm_id")
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
    return lookup_dimension(
        per_brand, "tm_id", dimensions.base_trademark, "tm_name"
    ).select(
        "tm_id",
        "tm_name",
        *measures,
        safe_divide("refund_amount", "order_amount").alias("refund_rate"),
        safe_divide("good_comment_ct", "comment_ct").alias("good_rate"),
    )


def bought_together(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Find SKU pairs that co-occur in at least `min_baskets` orders, with confidence and lift."""
    items = baskets.get_basket_items(load(spark, data_dir, "order_detail"))
    pairs = baskets.find_frequent_pairs(
        items, baskets.generate_pair_occurrences(items, min_baskets), min_baskets
    )
    basket_ct = items.agg(F.count_distinct("order_id")).scalar()
    return pairs.withColumns(
        {
            "confidence_ab": safe_divide("pair_ct", "a_ct"),
            "confidence_ba": safe_divide("pair_ct", "b_ct"),
            "lift": safe_divide("pair_ct", "a_ct") * safe_divide(basket_ct, "b_ct"),
        }
    )


def frequent_baskets(
    spark: SparkSession, data_dir: str, min_baskets: int = 5
) -> DataFrame:
    """Find multi-SKU itemsets of any size that appear in at least `min_baskets` orders."""
    items = baskets.get_basket_items(load(spark, data_dir, "order_detail"))
    return baskets.find_frequent_itemsets(items, min_baskets).select(
        F.array_join(F.col("skus").cast("array<string>"), ",").alias("sku_ids"),
        F.size("skus").alias("sku_ct"),
        "basket_ct",
        "maximal",
    )
