"""Data quality reports: join loss, reconciliation, referential integrity and source profiling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import documents, times
from tillhouse.functions.numbers import sum_money, coalesce_zero, total
from tillhouse.operators import changes, logs, orders
from tillhouse.operators.dimensions import lookup_dimension
from tillhouse.operators.quantiles import exact_percentiles, count_where
from tillhouse.plans import layers
from tillhouse.schemas import MONEY_TOTAL
from tillhouse.sources.stored import load, load_deduplicated

# Lookup name -> (referencing table, foreign key column, referenced dimension).
FOREIGN_KEYS = {
    "user": ("order_info", "user_id", "user_info"),
    "province": ("order_info", "province_id", "base_province"),
    "sku": ("order_detail", "sku_id", "sku_info"),
    "spu": ("sku_info", "spu_id", "spu_info"),
    "trademark": ("sku_info", "tm_id", "base_trademark"),
    "category3": ("sku_info", "category3_id", "base_category3"),
}


def join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily order lines and payments by interval join outcome (joined or drop reason)."""

    def load_facts(
        fact_type: str, table: str, amount_col: str, lag_bounds: tuple[int, int]
    ) -> DataFrame:
        deduped_df = load_deduplicated(
            spark, data_dir, table, "order_id", "create_time", amount_col
        )
        min_lag, max_lag = (F.lit(bound * times.MS_PER_SECOND) for bound in lag_bounds)
        facts_df = orders.with_timestamp(deduped_df).select(
            F.lit(fact_type), "order_id", "ts", amount_col, min_lag, max_lag
        )
        return facts_df.toDF("fact", "order_id", "ts", "amount", "low", "high")

    lines_df = load_facts(
        "line", "order_detail", "split_total_amount", orders.LINE_LAG_SECONDS
    )
    payments_df = load_facts(
        "payment", "payment_info", "total_amount", orders.PAYMENT_LAG_SECONDS
    )
    orders_df = orders.with_timestamp(
        load_deduplicated(spark, data_dir, "order_info", "create_time")
    )
    lag_ms = F.col("ts") - F.col("order_ts")
    outcome = (
        F.when(F.col("found").isNull(), "no_order")
        .when(lag_ms.isNull(), "bad_time")
        .when(lag_ms < F.col("low"), "too_early")
        .when(lag_ms > F.col("high"), "too_late")
        .otherwise("joined")
    )
    return (
        lookup_dimension(
            lines_df.union(payments_df),
            "order_id",
            orders_df,
            found="id",
            order_ts="ts",
        )
        .groupBy(
            "fact", times.day_of(F.col("ts")).alias("dt"), outcome.alias("outcome")
        )
        .agg(F.count("*").alias("row_ct"), sum_money("amount").alias("amount"))
    )


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose total does not reconcile with their discounts, lines or payments."""
    discount_cols = ("activity_reduce_amount", "coupon_reduce_amount")
    component_cols = ("original_total_amount", *discount_cols, "feight_fee")
    orders_df = load_deduplicated(
        spark, data_dir, "order_info", "total_amount", *component_cols
    )

    def aggregate_by_order(table: str, amount_col: str, prefix: str) -> DataFrame:
        grouped = load_deduplicated(
            spark, data_dir, table, "order_id", amount_col
        ).groupBy("order_id")
        return grouped.agg(
            F.count("*").alias(f"{prefix}_ct"),
            sum_money(amount_col).alias(f"{prefix}_sum"),
        )

    original_total, activity_discount, coupon_discount, freight = (
        coalesce_zero(name) for name in component_cols
    )
    order_total = coalesce_zero("total_amount")
    differences = {
        "header_diff": original_total
        - activity_discount
        - coupon_discount
        + freight
        - order_total,
        "line_diff": coalesce_zero("line_sum") + freight - order_total,
        "payment_diff": F.col("payment_sum") - order_total,
    }
    return (
        orders_df.withColumnRenamed("id", "order_id")
        .join(
            aggregate_by_order("order_detail", "split_total_amount", "line"),
            "order_id",
            "left",
        )
        .join(
            aggregate_by_order("payment_info", "total_amount", "payment"),
            "order_id",
            "left",
        )
        .select(
            "order_id",
            "total_amount",
            *[coalesce_zero(name).alias(name) for name in ("line_ct", "payment_ct")],
            *[expr.cast(MONEY_TOTAL).alias(name) for name, expr in differences.items()],
        )
        .where(F.greatest(*[F.abs(name) for name in differences]) > 0)
    )


def dimension_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned foreign keys for each of the six dimension lookups."""
    dimensions = layers.dimensions(spark, data_dir)
    is_orphan = F.col("wanted").isNotNull() & F.col("found").isNull()

    def audit_foreign_key(
        name: str, table: str, column: str, dimension: str
    ) -> DataFrame:
        key_counts_df = (
            load(spark, data_dir, table).groupBy(F.col(column).alias("wanted")).count()
        )
        return lookup_dimension(
            key_counts_df, "wanted", getattr(dimensions, dimension), found="id"
        ).agg(
            F.lit(name).alias("lookup"),
            total("count").alias("row_ct"),
            count_where(F.col("wanted").isNull()).alias("null_ct"),
            count_where(is_orphan).alias("orphan_ct"),
            F.count_if(is_orphan).alias("orphan_id_ct"),
        )

    return reduce(
        lambda acc, df: acc.union(df),
        [audit_foreign_key(name, *spec) for name, spec in FOREIGN_KEYS.items()],
    )


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile app event arrival lag by day and app version, to help choose the watermark delay."""
    lags_df = logs.filter_valid(
        logs.judge_logs(load(spark, data_dir, "ods_log"))
    ).select(
        logs.arrival_date().alias("dt"),
        documents.text(F.col("doc"), "$.common.vc").alias("vc"),
        (F.unix_millis("received_at") - F.col("ts")).alias("lag"),
    )
    percentiles = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99, "max_ms": 100}
    return exact_percentiles(
        lags_df,
        ["dt", "vc"],
        "lag",
        percentiles,
        F.sum("count").alias("message_ct"),
        count_where(F.col("lag") > 3_000).alias("over_3s_ct"),
        count_where(F.col("lag") > 20_000).alias("over_20s_ct"),
    ).select("dt", "vc", "message_ct", *percentiles, "over_3s_ct", "over_20s_ct")


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source table's fields, JSON types and `seq` ranges to detect schema drift."""
    entries = documents.get_object_entries(F.col("data"))
    fields_df = changes.get_well_formed_changes(load(spark, data_dir, "ods_db")).select(
        "seq", "source_table", F.explode(entries).alias("field", "value")
    )
    json_type = documents.json_type(F.col("value")).alias("json_type")
    return changes.count_messages(fields_df, "source_table", "field", json_type)
