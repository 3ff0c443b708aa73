"""Clickstream reports: sessions, page transitions, paths, funnels and click-through rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import safe_divide, total
from tillhouse.operators import sessions, visits
from tillhouse.plans.layers import load_page_views
from tillhouse.sources.stored import load

# Purchase funnel pages in order, each mapped to the column counting the devices that reach it.
FUNNEL_STEPS = {
    "good_detail": "detail_ct",
    "cart": "cart_ct",
    "trade": "trade_ct",
    "payment": "payment_ct",
}


def entry_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with its landing page, exit page, view count and dwell time.

    Each entry page view starts a new session.
    """
    return (
        sessions.with_session(load_page_views(spark, data_dir))
        .groupBy(*sessions.SESSION_KEYS)
        .agg(
            F.min(F.struct("ts", "seq", "ch", "page_id", "is_entry")).alias("first"),
            F.max(F.struct("ts", "seq", "page_id")).alias("last"),
            F.count("*").alias("pv_ct"),
            total("during_time").alias("dur_sum"),
        )
        .select(
            "mid",
            F.col("first.seq").alias("first_seq"),
            F.col("first.ts").alias("start_ts"),
            F.col("last.ts").alias("end_ts"),
            "first.ch",
            F.col("first.page_id").alias("landing_page"),
            F.col("last.page_id").alias("exit_page"),
            F.col("first.is_entry").alias("has_entry"),
            "pv_ct",
            "dur_sum",
        )
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count in-session page transitions and exits, with each one's share of the source page."""
    is_exit = F.coalesce("next.is_entry", F.lit(True))
    from_page_total = F.sum("move_ct").over(Window.partitionBy("from_page"))
    return (
        visits.with_next_view(load_page_views(spark, data_dir), "page_id", "is_entry")
        .groupBy(
            F.col("page_id").alias("from_page"),
            F.when(~is_exit, F.col("next.page_id")).alias("to_page"),
            is_exit.alias("is_exit"),
        )
        .agg(F.count("*").alias("move_ct"))
        .withColumn("share", safe_divide("move_ct", from_page_total))
    )


def top_session_paths(
    spark: SparkSession, data_dir: str, places: int = 100
) -> DataFrame:
    """Return the most frequent session navigation paths."""
    return sessions.top_paths(load_page_views(spark, data_dir), places)


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices reaching each step from product page to payment, by day and first channel."""
    views_df = load_page_views(spark, data_dir).select(
        "mid", "dt", "ts", "seq", "ch", "page_id"
    )
    step_counts = [
        F.count_if(F.col("depth") > index).alias(name)
        for index, name in enumerate(FUNNEL_STEPS.values())
    ]
    return (
        sessions.funnel_depth(views_df, ["mid", "dt"], list(FUNNEL_STEPS))
        .groupBy("dt", "first.ch")
        .agg(F.count("*").alias("device_ct"), *step_counts)
    )


def display_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of SKU impressions clicked within a minute, by page, type and position."""
    return (
        sessions.mark_clicked(load(spark, data_dir, "page_log"))
        .groupBy("page_id", "display_type", "display_order")
        .agg(
            F.count("*").alias("display_ct"), F.count_if("clicked").alias("clicked_ct")
        )
        .withColumn("click_rate", safe_divide("clicked_ct", "display_ct"))
    )
