"""Job registry, dependency-ordered execution and reconciliation reports."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from graphlib import TopologicalSorter

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.numbers import sum_money
from tillhouse.operators import visits
from tillhouse.operators.logs import OK, classify_logs, judge_logs
from tillhouse.sources.files import materialize
from tillhouse.streaming import layout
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
from tillhouse.streaming.runtime import Job, Mode, Settings, await_all

TRAFFIC_JOBS = (
    logs.log_split,
    traffic.daily_visitors,
    traffic.bounces,
    traffic.visitor_stats,
)
ARCHIVE_JOBS = (logs.archive_import, *TRAFFIC_JOBS[:3], monitors.unique_views)
TRADE_JOBS = (changes.change_routing, trade.order_wide, trade.province_stats)
DIMENSION_JOBS = (changes.change_routing, arrivals.orders_on_arrival)
WAREHOUSE_JOBS = (
    *TRAFFIC_JOBS,
    *TRADE_JOBS,
    changes.dimension_upsert,
    trade.payment_wide,
    trade.product_stats,
    traffic.search_keywords,
    trade.product_keywords,
)
_ADDITIONAL_JOBS = (
    logs.log_archive,
    logs.archive_import,
    logs.topic_relay,
    changes.order_mirror,
    changes.line_enrichment,
    arrivals.orders_on_arrival,
    monitors.late_data,
    monitors.unique_views,
    monitors.gap_sessions,
    monitors.trending_skus,
    monitors.hot_skus,
    revenue.brand_revenue,
    revenue.payment_summary,
    revenue.unpaid_orders,
    days.shop_days,
)

JOBS = {job.name: job for job in (*WAREHOUSE_JOBS, *_ADDITIONAL_JOBS)}
JOB_GROUPS = {
    "warehouse": WAREHOUSE_JOBS,
    "traffic": TRAFFIC_JOBS,
    "trade": TRADE_JOBS,
    "dimensions": DIMENSION_JOBS,
    "archive": ARCHIVE_JOBS,
}


def select_jobs(names: Sequence[str]) -> list[Job]:
    """Resolve job and group names to a deduplicated list of jobs."""
    selected_jobs = [
        job for name in names for job in JOB_GROUPS.get(name) or [JOBS[name]]
    ]
    return list({job.name: job for job in selected_jobs}.values())


def run_jobs(
    spark: SparkSession, jobs: Sequence[Job], where: Layout, settings: Settings
) -> None:
    """Run jobs in dependency order.

    In live mode, all jobs run concurrently. Otherwise, each job starts as soon as its upstream
    jobs have finished.
    """
    jobs_by_name = {job.name: job for job in jobs}
    dependencies = {
        job.name: [other.name for other in jobs if set(other.writes) & set(job.reads)]
        for job in jobs
    }
    sorted_jobs = [
        jobs_by_name[name] for name in TopologicalSorter(dependencies).static_order()
    ]
    if settings.mode is Mode.LIVE:
        await_all(
            [
                query
                for job in sorted_jobs
                for query in job.start(spark, where, settings)
            ]
        )
        return

    def run_after_upstream(job: Job, upstream_futures: list[Future]) -> None:
        for future in upstream_futures:
            future.result()
        job.run(spark, where, settings)

    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(len(sorted_jobs)) as pool:
        for job in sorted_jobs:
            upstream_futures = [futures[name] for name in dependencies[job.name]]
            target = inheritable_thread_target(spark)(run_after_upstream)
            futures[job.name] = pool.submit(target, job, upstream_futures)
        for future in futures.values():
            future.result()


def compute_control_totals(spark: SparkSession, where: Layout) -> DataFrame:
    """Compute the daily total of every measure in the four summary tables, for reconciliation."""
    day = F.col("stt").substr(1, 10).try_cast("date").alias("dt")
    totals_df = (
        where.read_summary(spark, layout.KEYWORD_STATS)
        .groupBy(
            F.lit("keyword").alias("summary"), day, F.col("source").alias("measure")
        )
        .agg(sum_money("ct").alias("total"))
    )
    for summary, table, measures in (
        ("visitor", layout.VISITOR_STATS, visits.MEASURE_COLUMNS),
        ("product", layout.PRODUCT_STATS, schemas.PRODUCT_MEASURES),
        ("province", layout.PROVINCE_STATS, ("order_amount", "order_count")),
    ):
        totals_df = totals_df.unionByName(
            where.read_summary(spark, table)
            .groupBy(F.lit(summary).alias("summary"), day)
            .agg(*[sum_money(name).alias(name) for name in measures])
            .unpivot(["summary", "dt"], None, "measure", "total")
        )
    return totals_df


def _classify_raw_messages(spark: SparkSession, where: Layout) -> DataFrame:
    """Classify every raw message, reparsing only those missing from the split lines table."""
    raw_df = where.topic(layout.RAW_LOG).read_messages(spark)
    split_df = (
        logs.get_split_lines_table(where).read(spark).withColumn("verdict", F.lit(OK))
    )
    unmatched_df = materialize(
        raw_df.select("seq").join(split_df.select("seq").hint("merge"), "seq", "anti")
    )
    classified_df = classify_logs(judge_logs(raw_df.join(unmatched_df, "seq", "semi")))
    return split_df.unionByName(materialize(classified_df.drop("message")))


def reconcile_archive_lines(spark: SparkSession, where: Layout) -> DataFrame:
    """Return each archive line's `kind` and flags showing which output topics it reached."""
    lines_df = _classify_raw_messages(spark, where)
    # Recompute `is_first`: no topic records it when a device's first message is not a launch or
    # a page view.
    first_events_df = visits.get_earliest_events(
        lines_df.dropna(subset="mid").select("mid", "ts", "seq"), "mid"
    )
    positions_by_flag = {"is_first": first_events_df} | {
        flag: where.topic(topic).positions(spark)
        for flag, topic in (
            ("is_daily_first", layout.DAILY_VISITORS),
            ("is_bounce", layout.BOUNCES),
            ("is_unique", monitors.UNIQUE_VIEWS),
        )
    }
    for flag, positions_df in positions_by_flag.items():
        lines_df = lines_df.join(
            positions_df.select("seq", F.lit(True).alias(flag)), "seq", "left"
        )
    kind = F.when(F.col("verdict") == OK, F.col("kind")).otherwise("invalid")
    return lines_df.fillna(False, list(positions_by_flag)).select(
        *logs.decode_archive_position(),
        kind.alias("kind"),
        *("mid", "ts", "is_first", "is_daily_first", "is_bounce"),
        ((kind == "page") & ~F.col("is_unique")).alias("is_repeat"),
    )
