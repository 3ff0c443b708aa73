"""Reports on buyer segmentation, cart abandonment, attribution and the order lifecycle."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions import documents, times
from tillhouse.functions.numbers import sum_money, numeric_id, safe_divide
from tillhouse.operators import changes, orders, visits
from tillhouse.operators.dimensions import lookup_dimension
from tillhouse.operators.quantiles import exact_percentiles, count_where
from tillhouse.operators.timeline import Timeline
from tillhouse.sources.files import materialize
from tillhouse.sources.stored import (
    REPORT_TIME,
    load,
    load_deduplicated,
    load_orders_with_event_time,
)


def buyer_profiles(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return each buyer's days since their last order, order count and total spend."""
    as_of_date = F.lit(as_of.date().isoformat())
    return (
        load_orders_with_event_time(spark, data_dir, "user_id", "total_amount")
        .dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            F.datediff(as_of_date, F.max("dt")).alias("recency_days"),
            F.count("*").alias("order_ct"),
            sum_money("total_amount").alias("amount"),
        )
    )


def rfm_segments(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value, relative to all buyers.

    A score is 1 plus the number of exact quintile boundaries that the buyer exceeds, which avoids a
    global sort.
    """
    buyers_df = materialize(buyer_profiles(spark, data_dir, as_of))
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("order_ct"),
        "m_score": F.col("amount"),
    }
    unpivoted_df = buyers_df.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    quintiles = {f"p{percentile}": percentile for percentile in (20, 40, 60, 80)}
    quintile_rows = exact_percentiles(
        unpivoted_df, ["score"], "merit", quintiles
    ).collect()
    bounds_by_score = {score_col: bounds for score_col, *bounds in quintile_rows}
    return buyers_df.withColumns(
        {
            score_col: sum(
                (
                    (metric > bound).cast("int")
                    for bound in bounds_by_score.get(score_col, ())
                ),
                F.lit(1),
            )
            for score_col, metric in metrics.items()
        }
    )


def buyer_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by category, buyer gender and age band as of the order date."""
    line_cols = ("order_id", "sku_id", "create_time", "split_total_amount")
    lines_df = orders.filter_valid_timestamps(
        load_deduplicated(spark, data_dir, "order_detail", *line_cols)
    )
    orders_df = load_orders_with_event_time(spark, data_dir, "user_id")
    orders_df = lookup_dimension(
        orders_df, "user_id", load(spark, data_dir, "user_info"), "gender", "birthday"
    )
    age = times.age_in_years(F.col("birthday"), F.col("dt"))
    has_valid_birthday = times.parse_date(F.col("birthday")) <= F.col("dt")
    orders_df = orders_df.withColumn(
        "age_band", F.when(has_valid_birthday, age - age % 10)
    )
    sales_df = orders.interval_join(
        orders_df, lines_df, "order_id", orders.LINE_LAG_SECONDS
    ).select(
        "few.order_id", "user_id", "gender", "age_band", "sku_id", "split_total_amount"
    )
    group_cols = ["category3_id", "gender", "age_band"]
    # Each order has exactly one buyer, so per-buyer distinct order counts are additive.
    return (
        lookup_dimension(
            sales_df, "sku_id", load(spark, data_dir, "sku_info"), "category3_id"
        )
        .groupBy(*group_cols, "user_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("split_total_amount").alias("spend"),
        )
        .groupBy(*group_cols)
        .agg(
            F.count("user_id").alias("buyer_ct"),
            F.sum("orders").alias("order_ct"),
            sum_money("spend").alias("amount"),
        )
    )


def cart_abandonment(
    spark: SparkSession, data_dir: str, wait_ms: int = times.DAY_MS
) -> DataFrame:
    """Return cart additions not ordered within `wait_ms` (default one day), with their value."""
    cart_cols = ("user_id", "sku_id", "sku_num", "create_time")
    cart_adds_df = load_deduplicated(spark, data_dir, "sku_action", *cart_cols).where(
        F.col("topic") == "cart"
    )
    lines_df = (
        load(spark, data_dir, "order_detail").select("order_id", "sku_id").distinct()
    )
    purchases_df = load_orders_with_event_time(spark, data_dir, "user_id").join(
        lines_df, "order_id"
    )
    # On a timestamp tie, the purchase sorts after the cart addition and counts as a conversion.
    events_df = (
        purchases_df.select("user_id", "sku_id", "ts", F.col("order_id").alias("id"))
        .withColumn("is_purchase", F.lit(1))
        .unionByName(
            orders.filter_valid_timestamps(cart_adds_df).withColumn(
                "is_purchase", F.lit(0)
            ),
            allowMissingColumns=True,
        )
        .dropna(subset=["user_id", "sku_id"])
    )
    purchase_time = F.when(F.col("is_purchase") == 1, F.col("ts"))
    abandoned_df = (
        Timeline(["user_id", "sku_id"], ["ts", "is_purchase", "id"])
        .later(materialize(events_df), bought_at=(F.min, purchase_time))
        .where(F.col("is_purchase") == 0)
        .where(
            F.col("bought_at").isNull() | (F.col("bought_at") - F.col("ts") > wait_ms)
        )
    )
    abandoned_value = (F.col("sku_num") * F.col("price")).cast(schemas.MONEY_TOTAL)
    return lookup_dimension(
        abandoned_df, "sku_id", load(spark, data_dir, "sku_info"), "price"
    ).select(
        F.col("id").alias("cart_id"), *cart_cols, abandoned_value.alias("left_value")
    )


def channel_attribution(
    spark: SparkSession, data_dir: str, reach_ms: int = times.DAY_MS
) -> DataFrame:
    """Attribute each order to the channel of the buyer's last entry page view (last touch).

    `reach_ms` is the lookback window, which defaults to 24 hours.
    """
    touchpoints_df = (
        visits.flatten(load(spark, data_dir, "page_log"))
        .where("is_entry")
        .select(
            numeric_id(F.col("uid")).alias("user_id"),
            "ts",
            F.lit(0).alias("is_order"),
            F.col("seq").alias("id"),
            F.struct("ts", "seq", "ch", "page_id").alias("entry"),
        )
        .dropna(subset=["user_id", "ts"])
    )
    orders_df = load_orders_with_event_time(
        spark, data_dir, "user_id", "total_amount"
    ).select(
        "user_id",
        "ts",
        F.lit(1).alias("is_order"),
        F.col("order_id").alias("id"),
        "total_amount",
    )
    events_df = touchpoints_df.unionByName(orders_df, allowMissingColumns=True)
    lag_ms = F.col("ts") - F.col("touch.ts")
    return (
        Timeline(["user_id"], ["ts", "is_order", "id"])
        .earlier(events_df, touch=(F.max, F.col("entry")))
        .where(F.col("is_order") == 1)
        .withColumn("touch", F.when(lag_ms <= reach_ms, F.col("touch")))
        .select(
            F.col("id").alias("order_id"),
            "user_id",
            "total_amount",
            F.col("touch.seq").alias("touch_seq"),
            "touch.ch",
            F.col("touch.page_id").alias("landing_page"),
            lag_ms.alias("lag_ms"),
        )
    )


def payment_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of seconds from order to first payment, by day and payment type."""
    first_payments_df = (
        orders.filter_valid_timestamps(load(spark, data_dir, "payment_info"))
        .groupBy("order_id")
        .agg(F.min(F.struct("ts", "id", "payment_type")).alias("first"))
    )
    latency_seconds = ((F.col("first.ts") - F.col("ts")) / times.MS_PER_SECOND).cast(
        "long"
    )
    paid_orders_df = load_orders_with_event_time(spark, data_dir).join(
        first_payments_df, "order_id"
    )
    percentiles = {f"p{percentile}_seconds": percentile for percentile in (50, 90, 99)}
    latency = F.col("wait")
    return exact_percentiles(
        paid_orders_df.select(
            "dt", "first.payment_type", latency_seconds.alias("wait")
        ),
        ["dt", "payment_type"],
        "wait",
        percentiles,
        F.sum("count").alias("order_ct"),
        safe_divide(F.sum(latency * F.col("count")), F.sum("count")).alias(
            "mean_seconds"
        ),
        count_where(latency > orders.PAYMENT_LAG_SECONDS[1]).alias("overdue_ct"),
    ).select(
        "dt", "payment_type", "order_ct", *percentiles, "mean_seconds", "overdue_ct"
    )


def order_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order status transitions in the CDC feed and the time spent in the prior status."""
    statuses_df = (
        changes.get_well_formed_changes(load(spark, data_dir, "ods_db"), "order_info")
        .where(changes.is_upsert())
        .select(
            *changes.payload(schemas.ORDER, "id", "order_status"),
            documents.get_integer(F.col("doc"), "$.ts").alias("second"),
            "seq",
        )
        .dropna()
    )
    duration_seconds = F.col("next.second") - F.col("second")
    return (
        changes.collapse_unchanged_values(
            statuses_df, Timeline(["id"], ["second", "seq"]), "order_status"
        )
        .where(F.col("next").isNotNull())
        .groupBy(
            F.col("order_status").alias("from_status"),
            F.col("next.order_status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("move_ct"),
            F.avg(duration_seconds).alias("mean_seconds"),
            F.max(duration_seconds).alias("max_seconds"),
        )
    )
