"""Traffic reports: visitor activity, retention, anomaly detection and identity resolution."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions import times
from tillhouse.functions.numbers import numeric_id, coalesce_zero, safe_divide, total
from tillhouse.operators import graphs, visits
from tillhouse.operators.timeline import Timeline
from tillhouse.operators.visits import SEGMENT_COLUMNS
from tillhouse.operators.windows import aggregate_by_window
from tillhouse.plans.layers import load_page_views
from tillhouse.sources.files import materialize
from tillhouse.sources.stored import load


def visitor_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily views, entries and exact distinct devices for every subset of segment columns.

    `rolled_up` is the grouping ID bitmask: version = 8, channel = 4, area = 2 and
    new-visitor flag = 1. A bit is set when its column is aggregated away.
    """
    per_device = (
        load_page_views(spark, data_dir)
        .groupBy("dt", "mid", *SEGMENT_COLUMNS)
        .agg(
            F.count("*").alias("pv_ct"),
            F.count_if("is_entry").alias("sv_ct"),
            total("during_time").alias("dur_sum"),
        )
    )
    sizes = range(len(SEGMENT_COLUMNS) + 1)
    grouping_sets = [
        ["dt", *columns]
        for size in sizes
        for columns in combinations(SEGMENT_COLUMNS, size)
    ]
    cube = per_device.groupingSets(grouping_sets, "dt", *SEGMENT_COLUMNS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.count_distinct("mid").alias("device_ct"),
        *[F.sum(name).alias(name) for name in ("pv_ct", "sv_ct", "dur_sum")],
    )
    return cube.select(
        "dt", "rolled_up", *SEGMENT_COLUMNS, "pv_ct", "sv_ct", "device_ct", "dur_sum"
    )


def hourly_new_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly traffic, bounce rate and dwell time for new and returning devices.

    A device counts as new throughout its first active day.
    """
    measures = {
        "pv_ct": F.count("*"),
        "sv_ct": F.count_if("is_entry"),
        "uj_ct": F.count("bounce"),
        "dwell": F.sum("during_time"),
        "dwell_ct": F.count("during_time"),
    }
    marked_views = visits.mark_bounces(load_page_views(spark, data_dir))
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    device_hours = aggregate_by_window(marked_views, times.HOUR_MS, ["mid"], aggregates)
    first_day = times.day_of(F.min("start_ms").over(Window.partitionBy("mid")))
    visitor_type = F.when(
        times.day_of(F.col("start_ms")) == first_day, "new"
    ).otherwise("returning")
    return (
        device_hours.withColumn("visitor_type", visitor_type)
        .groupBy(
            times.ms_to_timestamp(F.col("start_ms")).alias("hour_start"), "visitor_type"
        )
        .agg(
            F.count("*").alias("device_ct"),
            *[F.sum(name).alias(name) for name in ("pv_ct", "sv_ct", "uj_ct")],
            safe_divide(F.sum("uj_ct"), F.sum("sv_ct")).alias("bounce_rate"),
            safe_divide(F.sum("dwell"), F.sum("dwell_ct")).alias("mean_dwell_ms"),
        )
    )


def _collect_active_days(views: DataFrame, *keys: str) -> DataFrame:
    """Collect each key's active dates into `days`, bounded by the date range, not by row count."""
    return views.groupBy(*keys).agg(F.collect_set("dt").alias("days"))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for cohorts of devices grouped by first active day."""
    devices = _collect_active_days(load_page_views(spark, data_dir), "mid")
    cohort_size = F.max("active_ct").over(Window.partitionBy("cohort_dt"))
    return (
        devices.select(
            F.array_min("days").alias("cohort_dt"), F.explode("days").alias("dt")
        )
        .groupBy("cohort_dt", F.datediff("dt", "cohort_dt").alias("day_offset"))
        .agg(F.count("*").alias("active_ct"))
        .select(
            "cohort_dt", "day_offset", cohort_size.alias("cohort_size"), "active_ct"
        )
        .withColumn("retention", safe_divide("active_ct", "cohort_size"))
    )


def rolling_active_devices(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Count exact active devices per area, daily and over the trailing `days`, with their ratio."""
    window_end_dates = F.flatten(
        F.transform("days", lambda day: F.sequence(day, day + (days - 1)))
    )
    return (
        _collect_active_days(load_page_views(spark, data_dir), "ar", "mid")
        .withColumn("dt", F.explode(F.array_distinct(window_end_dates)))
        .groupBy("dt", "ar")
        .agg(
            F.count_if(F.array_contains("days", F.col("dt"))).alias("daily_ct"),
            F.count("*").alias("weekly_ct"),
        )
        .where(F.col("daily_ct") > 0)
        .withColumn("stickiness", safe_divide("daily_ct", "weekly_ct"))
    )


def crawler_devices(
    spark: SparkSession, data_dir: str, min_load: int = 30
) -> DataFrame:
    """Find devices with at least `min_load` views in any 60-second sliding window."""
    views = load_page_views(spark, data_dir)
    # Prefilter: a 60-second window overlaps at most two clock minutes, so one of them must
    # contain at least half of its views.
    minute_counts = aggregate_by_window(
        views, times.MINUTE_MS, ["mid"], [F.count("*").alias("pv_ct")]
    )
    busy_minutes = minute_counts.where(2 * F.col("pv_ct") >= min_load)
    candidate_views = materialize(
        views.select("mid", "ts", "uid").join(busy_minutes, "mid", "left_semi")
    )

    ts = F.col("ts")
    delta_by_ts = F.create_map(ts, F.lit(1), ts + times.MINUTE_MS, F.lit(-1))
    deltas = (
        candidate_views.select("mid", F.explode(delta_by_ts).alias("ts", "change"))
        .groupBy("mid", "ts")
        .agg(F.sum("change").alias("change"))
    )
    current_load = coalesce_zero("before") + F.col("change")
    peaks = (
        Timeline(["mid"], ["ts"])
        .earlier(deltas, before=(F.sum, F.col("change")))
        .groupBy("mid")
        .agg(
            F.max(current_load).alias("peak_load"),
            F.min_by(ts, F.struct(-current_load, ts)).alias("peak_ts"),
        )
        .where(F.col("peak_load") >= min_load)
    )
    totals = [F.count("*").alias("pv_ct"), F.count_distinct("uid").alias("user_ct")]
    return peaks.join(candidate_views.groupBy("mid").agg(*totals), "mid")


def traffic_spikes(
    spark: SparkSession, data_dir: str, min_views: int = 10, factor: int = 5
) -> DataFrame:
    """Find minutes when a channel's views exceed `factor` times its prior-hour mean per minute."""
    views = load_page_views(spark, data_dir)
    prior_hour_window = (
        Window.partitionBy("ch").orderBy("start_ms").rangeBetween(-times.HOUR_MS, -1)
    )
    hourly_rate = 60 * F.col("pv_ct")
    return (
        aggregate_by_window(
            views, times.MINUTE_MS, ["ch"], [F.count("*").alias("pv_ct")]
        )
        .withColumn("prior_ct", coalesce_zero(F.sum("pv_ct").over(prior_hour_window)))
        .where(
            (F.col("pv_ct") >= min_views) & (hourly_rate > factor * F.col("prior_ct"))
        )
        .select(
            "ch",
            times.ms_to_timestamp(F.col("start_ms")).alias("minute_start"),
            "pv_ct",
            "prior_ct",
        )
        .withColumn("ratio", safe_divide(hourly_rate, "prior_ct"))
    )


def identity_groups(
    spark: SparkSession, data_dir: str, max_users: int = 5
) -> DataFrame:
    """Group devices into connected components linked by common signed-in users.

    Devices with more than `max_users` users are flagged as shared and contribute no edges.
    """
    sign_ins = materialize(
        load(spark, data_dir, "page_log")
        .select("common.mid", numeric_id(F.col("common.uid")).alias("node"))
        .dropna(subset="mid")
        .distinct()
    )
    is_shared = F.count("node") > max_users
    # Represent each device by its lowest user ID, so the graph is small and has only user nodes.
    anchor = F.when(~is_shared, F.min("node")).alias("anchor")
    devices = materialize(
        sign_ins.groupBy("mid").agg(is_shared.alias("shared"), anchor)
    )
    edges = sign_ins.join(devices, "mid").select("node", "anchor").dropna()
    components = materialize(
        graphs.connected_components(edges.toDF("source", "target"))
    )

    device_components = devices.join(
        components, F.col("anchor") == F.col("node"), "left"
    ).select("mid", "shared", F.coalesce("component", "anchor").alias("component"))
    linked_devices = device_components.dropna(subset="component")
    groups = materialize(
        linked_devices.unionByName(components, allowMissingColumns=True)
        .groupBy("component")
        .agg(
            F.min("mid").alias("group_mid"),
            F.count("mid").alias("device_ct"),
            F.greatest(F.count("node"), F.lit(1)).alias("user_ct"),
        )
    )
    singleton_columns = {
        "group_mid": F.col("mid"),
        "device_ct": F.lit(1),
        "user_ct": F.lit(0),
    }
    unlinked_devices = (
        devices.where(F.col("anchor").isNull())
        .drop("anchor")
        .withColumns(singleton_columns)
    )
    return (
        linked_devices.join(groups, "component")
        .drop("component")
        .unionByName(unlinked_devices)
    )
