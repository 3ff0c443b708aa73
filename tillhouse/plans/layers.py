"""Warehouse layers computed directly from historical data.

These are the batch equivalents of the streaming jobs. They use the same operators but are
stateless, which makes them cheaper to run over large datasets.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions import times
from tillhouse.functions.documents import with_json_fields
from tillhouse.operators import (
    changes,
    keywords,
    logs,
    orders,
    products,
    routing,
    visits,
)
from tillhouse.operators.dimensions import Dimensions, lookup_dimension, with_province
from tillhouse.operators.windows import with_window_bounds
from tillhouse.sources.files import materialize
from tillhouse.sources.stored import REPORT_TIME, load, load_deduplicated

VISITOR_COLUMNS = ["mid", "dt", "seq", "ts", "uid", *visits.SEGMENT_COLUMNS, "page_id"]
ENTRY_COLUMNS = ["seq", "mid", "ts", "page_id", *visits.SEGMENT_COLUMNS]


def load_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and flatten the page events that have a device ID and a timestamp."""
    return visits.page_views(load(spark, data_dir, "page_log"))


def dimensions(spark: SparkSession, data_dir: str) -> Dimensions:
    """Load the dimension tables."""
    tables = [
        load(spark, data_dir, name) for name in ("user_info", "sku_info", "base_dim")
    ]
    return Dimensions.of(*tables)


def split_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw app logs into start, page and display records with a corrected new-visitor flag."""
    classified_df = logs.classify_logs(
        logs.judge_logs(load(spark, data_dir, "ods_log"))
    )
    flagged_df = visits.flag_new_visitors(materialize(logs.filter_valid(classified_df)))
    return logs.summarize_split_logs(
        with_json_fields(
            logs.whole_records(flagged_df, "start"), "record", schemas.START_EVENT
        ),
        with_json_fields(
            logs.whole_records(flagged_df, "page"), "record", schemas.PAGE_EVENT
        ),
        with_json_fields(
            logs.display_records(flagged_df), "record", schemas.DISPLAY_EVENT
        ),
    )


def display_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode page events into one flat row per displayed item."""
    return logs.explode_displays(load(spark, data_dir, "page_log"))


def flag_new_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page view with its client-reported and corrected new-visitor flags."""
    claimed_is_new = F.col("is_new").alias("claimed_is_new")
    return visits.flag_new_visitors(
        load_page_views(spark, data_dir).select("seq", "mid", "ts", claimed_is_new)
    )


def order_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank page views by event time within each device and five-second window."""
    return visits.order_in_window(
        load_page_views(spark, data_dir).select("seq", "mid", "ts")
    )


def earliest_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest page view per device and five-second window."""
    start_ms = times.floor_to_window(F.col("ts"), visits.WINDOW_MS).alias("start_ms")
    views_df = load_page_views(spark, data_dir).select(*ENTRY_COLUMNS, start_ms)
    return with_window_bounds(
        visits.get_earliest_events(views_df, "mid", "start_ms"), visits.WINDOW_MS
    )


def session_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page views that start a session."""
    return load_page_views(spark, data_dir).where("is_entry").select(ENTRY_COLUMNS)


def daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest page view per device and day."""
    return visits.get_daily_visitors(
        load_page_views(spark, data_dir).select(VISITOR_COLUMNS)
    )


def bounces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session entries followed by another entry or by five seconds of device inactivity."""
    return visits.filter_bounces(load_page_views(spark, data_dir)).select(ENTRY_COLUMNS)


def mark_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page view with its session-entry flag, first-of-day flag and bounce type."""
    return visits.mark_visits(load_page_views(spark, data_dir)).select(
        "seq", "mid", "ts", "is_entry", "is_daily_first", "gap_ms", "bounce"
    )


def visitor_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a visitor statistics measure row for each page view, daily visitor and bounce."""
    required_columns = [
        "mid",
        "dt",
        "ts",
        "seq",
        "is_entry",
        "during_time",
        *visits.SEGMENT_COLUMNS,
    ]
    views_df = materialize(load_page_views(spark, data_dir).select(required_columns))
    return visits.build_visitor_measures(
        views_df, visits.get_daily_visitors(views_df), visits.filter_bounces(views_df)
    )


def visitor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, visitors, sessions, bounces and dwell time by segment and 5-second window."""
    return visits.visitor_stats(visitor_measures(spark, data_dir))


def current_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current routing rule for each source table and operation."""
    return routing.current_rules(load(spark, data_dir, "table_process"))


def route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sink and payload of each CDC event, using the rule in effect when it arrived."""
    valid_df = logs.filter_valid(
        changes.validate_changes(load(spark, data_dir, "ods_db"))
    )
    routed_df = routing.route_changes(valid_df, load(spark, data_dir, "table_process"))
    return routed_df.drop("sink_columns", "sink_pk")


def parse_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order inserts from the CDC feed into typed rows with date, hour and event time."""
    changes_df = changes.get_well_formed_changes(
        load(spark, data_dir, "ods_db"), "order_info"
    )
    facts_df = changes_df.where(changes.is_insert()).select(
        "seq", *changes.payload(schemas.ORDER)
    )
    create_ts = times.epoch_ms(F.col("create_time"))
    valid_create_time = F.when(create_ts.isNotNull(), F.col("create_time"))
    return facts_df.withColumns(
        {**orders.date_and_hour_columns(valid_create_time), "create_ts": create_ts}
    )


def joined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval-join order lines to their orders within five minutes, keeping all order columns."""
    orders_df, lines_df = (
        load(spark, data_dir, name) for name in ("order_info", "order_detail")
    )
    return orders.join_orders(
        orders.filter_valid_timestamps(orders_df),
        orders.filter_valid_timestamps(lines_df),
    )


def join_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to their lines within five minutes, keeping purchase-time names and prices."""
    return joined_lines(spark, data_dir).select(
        *(
            "order_id",
            "user_id",
            "province_id",
            "total_amount",
            "create_time",
            "detail_id",
        ),
        *(
            "sku_id",
            "sku_name",
            "order_price",
            "sku_num",
            "split_total_amount",
            "lag_seconds",
        ),
    )


def merge_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order line, filling missing values from its order and the SKU dimension."""
    line_columns = schemas.ORDER_LINE.names[1:]
    order_columns = [
        name for name in orders.MERGED_FIELDS if name in schemas.ORDER.names
    ]
    create_date = F.col("create_time").substr(1, 10).alias("create_date")
    lines_df = load_deduplicated(spark, data_dir, "order_detail", *line_columns).select(
        "*", create_date
    )
    orders_df = load_deduplicated(spark, data_dir, "order_info", *order_columns)
    orders_df = orders_df.select(
        "id", F.struct(*order_columns, create_date).alias("head")
    )
    sku_struct = F.struct("sku_name", F.col("price").alias("order_price")).alias(
        "listed"
    )
    skus_df = load(spark, data_dir, "sku_info").select("id", sku_struct)
    joined_df = lookup_dimension(
        lookup_dimension(lines_df, "order_id", orders_df, "head"),
        "sku_id",
        skus_df,
        "listed",
    )
    merged_df = orders.merge_wide(
        joined_df.withColumn("other", F.struct("head.*", "listed.*")), "other"
    )
    return merged_df.select(
        F.col("id").alias("detail_id"),
        "order_id",
        *orders.MERGED_FIELDS,
        *("split_activity_amount", "split_coupon_amount", "split_total_amount"),
    )


def order_wide(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Enrich joined order lines with user, province, SKU, product, brand and category attributes."""
    joined_df = joined_lines(spark, data_dir)
    return orders.build_order_wide(joined_df, dimensions(spark, data_dir), as_of.date())


def payment_wide(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Join payments to the enriched lines of orders created up to 45 minutes earlier."""
    payments_df = orders.filter_valid_timestamps(load(spark, data_dir, "payment_info"))
    return orders.build_payment_wide(
        payments_df, orders.filter_valid_timestamps(order_wide(spark, data_dir, as_of))
    )


def paid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join payments to their order lines, without dimension attributes."""
    payments_df = orders.filter_valid_timestamps(load(spark, data_dir, "payment_info"))
    return orders.join_payments(payments_df, joined_lines(spark, data_dir))


def province_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Compute revenue and distinct order counts per province and five-second window."""
    enriched_df = with_province(
        joined_lines(spark, data_dir), dimensions(spark, data_dir)
    )
    return orders.province_stats(
        orders.aggregate_province_orders(enriched_df), times.to_epoch_ms(as_of)
    )


def build_product_measures(
    table: Callable[[str], DataFrame], amount: str = products.LINE_AMOUNT_COLUMN
) -> DataFrame:
    """Build measure rows for all eight event types, joining orders only once.

    `table` loads a source table by name.
    """
    joined_df = orders.join_orders(
        *[
            orders.filter_valid_timestamps(table(x))
            for x in ("order_info", "order_detail")
        ]
    )
    lines_df = materialize(
        joined_df.select("order_id", "sku_id", "sku_num", "create_time", "ts", amount)
    )
    paid_lines_df = orders.join_payments(
        orders.filter_valid_timestamps(table("payment_info")), lines_df
    )
    return products.union_measures(
        products.display_measures(logs.explode_displays(table("page_log"))),
        products.click_measures(table("page_log")),
        products.order_measures(lines_df, amount),
        products.payment_measures(paid_lines_df, amount),
        products.action_measures(table("sku_action")),
    )


def product_stats(
    spark: SparkSession, data_dir: str, amount: str = products.LINE_AMOUNT_COLUMN
) -> DataFrame:
    """Compute 13 measures per SKU and five-second window, with product, brand and category."""
    measures_df = build_product_measures(partial(load, spark, data_dir), amount)
    per_order_df = products.aggregate_product_orders(
        products.repartition_measures(measures_df)
    )
    return products.product_stats(per_order_df, dimensions(spark, data_dir))


def active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's name and click, order and cart counts per non-empty five-second window."""
    cart_actions_df = load(spark, data_dir, "sku_action").where(
        F.col("topic") == "cart"
    )
    measures_df = products.union_measures(
        products.click_measures(load(spark, data_dir, "page_log")),
        products.order_measures(joined_lines(spark, data_dir)),
        products.action_measures(cart_actions_df),
    )
    per_order_df = products.aggregate_product_orders(
        products.repartition_measures(measures_df)
    )
    totals_df = with_window_bounds(
        products.aggregate_product_totals(per_order_df), products.WINDOW_MS
    )
    enriched_df = lookup_dimension(
        totals_df, "sku_id", load(spark, data_dir, "sku_info"), "sku_name"
    )
    return enriched_df.select(
        "stt", "edt", "sku_name", *keywords.PRODUCT_SOURCES.values()
    )


def explode_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each search phrase into distinct words without using a dictionary."""
    searches_df = keywords.extract_searches(load(spark, data_dir, "page_log"))
    return keywords.explode_keywords(searches_df, "phrase").select("seq", "word")


def segment_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment SKU names into words, with each word's position and an in-dictionary flag."""
    skus_df = load(spark, data_dir, "sku_info")
    dictionary_df = load(spark, data_dir, "word_dict")
    known_words_df = dictionary_df.distinct().withColumn("listed", F.lit(True))
    return (
        skus_df.join(
            keywords.segment_text(skus_df, "sku_name", dictionary_df), "sku_name"
        )
        .select(
            F.col("id").alias("sku_id"),
            F.posexplode_outer("words").alias("index", "word"),
        )
        .join(known_words_df, "word", "left")
        .select("sku_id", (F.col("index") + 1).alias("place"), "word", "listed")
        .fillna({"listed": False})
    )


def search_keyword_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Count searches per keyword and ten-second window."""
    searches_df = keywords.extract_searches(load(spark, data_dir, "page_log")).dropna(
        subset="ts"
    )
    phrase_counts_df = keywords.count_search_phrases(searches_df)
    dictionary_df = load(spark, data_dir, "word_dict")
    return keywords.search_keyword_stats(
        phrase_counts_df, dictionary_df, times.to_epoch_ms(as_of)
    )


def product_keyword_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Count clicks, orders and cart additions per SKU name keyword and five-second window."""
    active_products_df = materialize(active_products(spark, data_dir))
    dictionary_df = load(spark, data_dir, "word_dict")
    return keywords.product_keyword_stats(
        active_products_df, dictionary_df, times.to_epoch_ms(as_of)
    )
