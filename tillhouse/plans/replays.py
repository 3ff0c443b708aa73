"""Replay historical data through the streaming jobs to completion and return their output.

A replay reads the stored tables as streams, treats no row as late and finalizes every window. Large
datasets are read in several micro-batches with a watermark delay based on their measured
out-of-orderness, so state size depends on that delay rather than on the length of the history.
Output and checkpoints are written to a new directory under the cluster's shared directory. When a
job is replayed in isolation, the topics its upstream jobs would have written are backfilled in
batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.functions import times
from tillhouse.operators import skus, visits
from tillhouse.plans import layers
from tillhouse.session import run_concurrently, configured
from tillhouse.sources import files
from tillhouse.sources.jdbc import Database, get_default_database
from tillhouse.sources.stored import REPORT_TIME, load, get_table_path
from tillhouse.streaming import layout, warehouse
from tillhouse.streaming.jobs import (
    arrivals,
    changes,
    days,
    logs,
    monitors,
    revenue,
    trade,
    traffic,
)
from tillhouse.streaming.layout import Layout
from tillhouse.streaming.runtime import UNBOUNDED_WATERMARK_DELAY, Job, Mode, Settings

REPLAY_SETTINGS = Settings(
    mode=Mode.FINAL,
    disorder=UNBOUNDED_WATERMARK_DELAY,
    keep_late=False,
    as_of=REPORT_TIME,
    hold_ms=times.DAY_MS,
)
BATCH_BYTES_PER_CORE = 64 << 20

# Maps each job input to its historical source table and an optional suffix selecting a subset.
_HISTORY_SOURCES = {
    layout.COLLECTED_LOG: ("ods_log", ""),
    layout.RAW_LOG: ("ods_log", ""),
    layout.RAW_CHANGES: ("ods_db", ""),
    layout.PAGE_LOG: ("page_log", ""),
    layout.DISPLAY_LOG: ("page_log", "#displays"),
    layout.ORDERS: ("order_info", ""),
    layout.ORDER_LINES: ("order_detail", ""),
    layout.PAYMENTS: ("payment_info", ""),
    layout.FAVORS: ("sku_action", "#favor"),
    layout.CARTS: ("sku_action", "#cart"),
    layout.REFUNDS: ("sku_action", "#refund"),
    layout.COMMENTS: ("sku_action", "#comment"),
    layout.RULES: ("table_process", ""),
    layout.DICTIONARY: ("word_dict", ""),
    "user_info": ("user_info", ""),
    "sku_info": ("sku_info", ""),
    "base_dim": ("base_dim", ""),
}

Plan = Callable[[SparkSession, str], DataFrame]


def _load_full_events(
    picked: Plan, spark: SparkSession, data_dir: str, only_entries: bool = False
) -> DataFrame:
    """Load the full page events whose `seq` is returned by the `picked` plan.

    Uses a shuffle hash join to avoid sorting the events.
    """
    pages_df = load(spark, data_dir, "page_log")
    candidates_df = pages_df.where(visits.is_entry()) if only_entries else pages_df
    keys_df = picked(spark, data_dir).select("seq").hint("shuffle_hash")
    return candidates_df.join(keys_df, "seq", "left_semi")


# For each job, the batch plans that backfill its derived input topics with only the data it needs.
_BACKFILLS: dict[str, dict[str, Plan]] = {
    traffic.visitor_stats.name: {
        layout.DAILY_VISITORS: partial(_load_full_events, layers.daily_visitors),
        layout.BOUNCES: partial(_load_full_events, layers.bounces, only_entries=True),
    },
    trade.product_keywords.name: {layout.PRODUCT_STATS_TOPIC: layers.active_products},
    trade.product_stats.name: {
        layout.ORDER_WIDE: layers.joined_lines,
        layout.PAYMENT_WIDE: layers.paid_lines,
    },
    # Listed last so that the fully enriched orders take precedence when several jobs read the topic.
    trade.province_stats.name: {layout.ORDER_WIDE: layers.order_wide},
    trade.payment_wide.name: {layout.ORDER_WIDE: layers.order_wide},
}


def build_history_layout(
    spark: SparkSession, data_dir: str, jobs: Sequence[Job]
) -> Layout:
    """Create a storage layout that uses historical data for every input the jobs do not produce."""
    root = files.new_temp_path(spark, "replay")
    outputs = {name for job in jobs for name in job.writes}
    inputs = {
        name: get_table_path(data_dir, table) + suffix
        for name, (table, suffix) in _HISTORY_SOURCES.items()
        if name not in outputs
    }

    job_backfills = [
        plans
        for name, plans in _BACKFILLS.items()
        if name in {job.name for job in jobs}
    ]
    backfill_plans = {
        name: plan
        for plans in job_backfills
        for name, plan in plans.items()
        if name not in outputs
    }

    def backfill(name: str) -> None:
        backfill_plans[name](spark, data_dir).write.parquet(inputs[name])

    inputs |= {
        name: get_table_path(f"{root}/backfill", name) for name in backfill_plans
    }
    run_concurrently(spark, *[partial(backfill, name) for name in backfill_plans])
    return Layout(f"{root}/output", f"{root}/checkpoint", inputs)


def replay(
    spark: SparkSession,
    data_dir: str,
    *jobs: Job,
    settings: Settings = REPLAY_SETTINGS,
    **places: object,
) -> Layout:
    """Run jobs over historical data and return the storage layout that holds their output.

    `places` overrides additional fields of that layout, such as its databases.
    """
    storage = replace(
        build_history_layout(spark, data_dir, jobs), compress_topics=True, **places
    )
    cores = spark.sparkContext.defaultParallelism
    batch_bytes = settings.batch_bytes or BATCH_BYTES_PER_CORE * cores
    warehouse.run_jobs(spark, jobs, storage, replace(settings, batch_bytes=batch_bytes))
    return storage


def log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forwarded message count and archive size per arrival date."""
    return logs.compute_archive_totals(spark, replay(spark, data_dir, logs.log_archive))


def topic_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, size and offsets of relayed records per raw topic and arrival date."""
    return logs.compute_relay_totals(spark, replay(spark, data_dir, logs.topic_relay))


def log_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw app logs into start, page and display records."""
    return logs.read_split_topics(spark, replay(spark, data_dir, logs.log_split))


def change_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sink and payload of each routed CDC event."""
    storage = replay(spark, data_dir, changes.change_routing)
    return storage.routed_changes().read(spark).drop("sink_columns", "sink_pk")


def dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CDC feed into dimension tables and return every cell of those tables."""
    storage = replay(spark, data_dir, changes.change_routing, changes.dimension_upsert)
    return storage.dimension_store().cells(spark)


def _read_page_views(spark: SparkSession, where: Layout, topic: str) -> DataFrame:
    return visits.page_views(where.topic(topic).read(spark, schemas.PAGE_EVENT))


def daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest page view per device and day."""
    storage = replay(spark, data_dir, traffic.daily_visitors)
    return _read_page_views(spark, storage, layout.DAILY_VISITORS).select(
        layers.VISITOR_COLUMNS
    )


def bounces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session entries that bounced."""
    storage = replay(spark, data_dir, traffic.bounces)
    return _read_page_views(spark, storage, layout.BOUNCES).select(layers.ENTRY_COLUMNS)


def order_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the wide order job and return its output topic."""
    storage = replay(spark, data_dir, trade.order_wide)
    return storage.topic(layout.ORDER_WIDE).read(spark, schemas.ORDER_WIDE)


def payment_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the wide payment job and return its output topic."""
    storage = replay(spark, data_dir, trade.payment_wide)
    return storage.topic(layout.PAYMENT_WIDE).read(spark, schemas.PAYMENT_WIDE)


def visitor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the visitor statistics job and return its summary table."""
    return replay(spark, data_dir, traffic.visitor_stats).read_summary(
        spark, layout.VISITOR_STATS
    )


def product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the product statistics job and return its summary table."""
    return replay(spark, data_dir, trade.product_stats).read_summary(
        spark, layout.PRODUCT_STATS
    )


def province_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the province statistics job and return its summary table."""
    return replay(spark, data_dir, trade.province_stats).read_summary(
        spark, layout.PROVINCE_STATS
    )


def search_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search rows of the keyword statistics table."""
    storage = replay(spark, data_dir, traffic.search_keywords)
    return storage.read_summary(spark, layout.KEYWORD_STATS)


def product_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click, order and cart rows of the keyword statistics table."""
    storage = replay(spark, data_dir, trade.product_keywords)
    return storage.read_summary(spark, layout.KEYWORD_STATS)


def traffic_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay raw app logs through all traffic jobs and return the visitor statistics."""
    storage = replay(spark, data_dir, *warehouse.TRAFFIC_JOBS)
    return storage.read_summary(spark, layout.VISITOR_STATS)


def trade_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay raw CDC events through routing and the order join, and return province statistics."""
    storage = replay(spark, data_dir, *warehouse.TRADE_JOBS)
    return storage.read_summary(spark, layout.PROVINCE_STATS)


def dimension_layers(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Replay raw CDC events and return joined order lines with dimension values as of arrival.

    Dimensions are stored in new tables at the JDBC `url`, or in the session's default database.
    """
    storage = replay(
        spark,
        data_dir,
        *warehouse.DIMENSION_JOBS,
        dimension_database=Database(url) if url else get_default_database(spark),
        dimension_prefix=f"dim_{uuid.uuid4().hex[:8]}_",
    )
    return storage.topic(arrivals.ARRIVED_LINES).read(spark, arrivals.ARRIVED_LINE)


def whole_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both raw topics end to end and return daily control totals of the four summary tables."""
    return warehouse.compute_control_totals(
        spark, replay(spark, data_dir, *warehouse.WAREHOUSE_JOBS)
    )


def order_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replica of the source order table after applying its CDC feed."""
    return changes.read_order_mirror(
        spark, replay(spark, data_dir, changes.order_mirror)
    )


def line_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich order lines with the SKU name and price as of their arrival."""
    storage = replay(spark, data_dir, changes.line_enrichment)
    return storage.topic(changes.ENRICHED_LINES).read(spark, skus.ENRICHED_LINE)


def late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the page events per window that a three-second watermark would keep and drop."""
    storage = replay(spark, data_dir, monitors.late_data)
    return monitors.get_lateness_table(storage).read(spark)


def unique_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate page events that clients resent."""
    storage = replay(spark, data_dir, monitors.unique_views)
    return _read_page_views(spark, storage, monitors.UNIQUE_VIEWS).select(
        "seq", *monitors.EVENT_DEDUP_KEY
    )


def gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's page views using a 30-minute inactivity gap."""
    return monitors.get_visits_table(
        replay(spark, data_dir, monitors.gap_sessions)
    ).read(spark)


def trending_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most clicked SKUs per one-hour sliding window."""
    return monitors.get_trending_table(
        replay(spark, data_dir, monitors.trending_skus)
    ).read(spark)


def hot_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most displayed SKUs per day using bounded memory."""
    return monitors.read_hot_skus(spark, replay(spark, data_dir, monitors.hot_skus))


def brand_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order line count, units sold and revenue per day and brand."""
    return revenue.get_brand_revenue_table(
        replay(spark, data_dir, revenue.brand_revenue)
    ).read(spark)


def unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that were not paid within 45 minutes."""
    storage = replay(spark, data_dir, revenue.unpaid_orders)
    return storage.topic(revenue.UNPAID_ORDERS).read(spark, revenue.UNPAID_ORDER_SCHEMA)


def shop_days(
    spark: SparkSession,
    data_dir: str,
    shop_zone: str = "Asia/Shanghai",
    written_zone: str = "UTC",
) -> DataFrame:
    """Return KPIs per business day. The time zones default to those of the historical data."""
    time_zone_conf = {
        times.SHOP_ZONE_SETTING: shop_zone,
        times.WRITTEN_ZONE_SETTING: written_zone,
    }
    with configured(spark, time_zone_conf):
        return days.get_shop_days_table(replay(spark, data_dir, days.shop_days)).read(
            spark
        )
