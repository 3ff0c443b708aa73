"""Clickstream analysis per device: sessionization, paths, funnels and click attribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import times
from tillhouse.functions.numbers import coalesce_zero
from tillhouse.operators import logs, products
from tillhouse.operators.timeline import RunningAggregate, Timeline
from tillhouse.operators.visits import DEVICE_TIMELINE, page_views, with_next_view
from tillhouse.sources.files import materialize

SESSION_KEYS = ["mid", "session"]
CLICK_ATTRIBUTION_WINDOW_MS = times.MINUTE_MS
BROWSING_GAP_MS = 30 * times.MINUTE_MS
LONG_PATH_CHARACTERS = 65_536


def with_session(views: DataFrame, **extra_aggs: RunningAggregate) -> DataFrame:
    """Add `session`, the `seq` of the session's entry view; null before a device's first entry.

    `extra_aggs` are running aggregates over the device's earlier views, computed in the same pass.
    """
    entry = F.when(F.col("is_entry"), F.struct("ts", "seq"))
    scanned = DEVICE_TIMELINE.earlier(views, session=(F.max, entry), **extra_aggs)
    return scanned.withColumn("session", F.coalesce(entry, "session")["seq"])


def top_paths(
    views: DataFrame, top_n: int, long_characters: int = LONG_PATH_CHARACTERS
) -> DataFrame:
    """Return the `top_n` most common session paths, collapsing consecutive repeats of a page.

    To avoid needlessly collecting a huge crawler session in one task, long paths are first ranked
    using a hash of their steps and their prefix. Only those in the top N are built in full.
    """
    page = F.coalesce("page_id", F.lit("?")).alias("page")
    projected = views.select("mid", "ts", "seq", "is_entry", page)
    steps = materialize(
        with_session(projected, before=(F.max, F.struct("ts", "seq", "page")))
        .where(F.col("is_entry") | ~F.col("page").eqNullSafe(F.col("before.page")))
        .select(*SESSION_KEYS, "ts", "seq", "page")
    )
    path_lengths = steps.groupBy(F.struct(*SESSION_KEYS).alias("long")).agg(
        F.sum(F.length("page") + 1).alias("characters")
    )
    long_sessions = path_lengths.where(F.col("characters") > long_characters)
    if long_sessions.isEmpty():
        return _rank_paths(steps, top_n)

    def filter_steps(sessions: DataFrame, how: str) -> DataFrame:
        return steps.join(sessions, F.struct(*SESSION_KEYS) == F.col("long"), how)

    short_paths = _rank_paths(filter_steps(long_sessions, "left_anti"), top_n).drop(
        "place"
    )
    summaries = materialize(
        _summarize_long_sessions(
            filter_steps(long_sessions, "left_semi"), long_characters
        )
    )
    long_paths = summaries.groupBy("digest", "path").agg(
        F.count("*").alias("session_ct")
    )
    # Long paths that tie on count and prefix share a rank, so all of them are built.
    rank = F.rank().over(Window.orderBy(F.desc("session_ct"), "path"))
    ranked = long_paths.unionByName(short_paths, allowMissingColumns=True).withColumn(
        "rank", rank
    )
    top_digests = ranked.where(F.col("rank") <= top_n).select("digest")
    return _rank_paths(
        filter_steps(summaries.join(top_digests, "digest", "left_anti"), "left_anti"),
        top_n,
    )


def _summarize_long_sessions(steps: DataFrame, prefix_length: int) -> DataFrame:
    """Return a `digest` of each `long` session's steps, and its path prefix as `path`."""
    running_length = (F.sum, F.length("page") + 1)
    with_offsets = Timeline(SESSION_KEYS, DEVICE_TIMELINE.order).earlier(
        steps, offset=running_length
    )
    offset = coalesce_zero("offset")
    prefix_steps = F.collect_list(
        F.when(offset <= prefix_length, F.struct(offset, "page"))
    )
    return with_offsets.groupBy(F.struct(*SESSION_KEYS).alias("long")).agg(
        F.bit_xor(F.xxhash64(offset, "page")).alias("digest"),
        F.array_join(F.sort_array(prefix_steps)["page"], ">").alias("path"),
    )


def _rank_paths(steps: DataFrame, top_n: int) -> DataFrame:
    ordered_pages = F.sort_array(F.collect_list(F.struct("ts", "seq", "page")))["page"]
    sort_order = [F.desc("session_ct"), F.asc("path")]
    return (
        steps.groupBy(*SESSION_KEYS)
        .agg(F.array_join(ordered_pages, ">").alias("path"))
        .groupBy("path")
        .agg(
            F.count("*").alias("session_ct"), F.count_distinct("mid").alias("device_ct")
        )
        .orderBy(*sort_order)
        .limit(top_n)
        .select(F.row_number().over(Window.orderBy(*sort_order)).alias("place"), "*")
    )


def funnel_depth(
    views: DataFrame, keys: Sequence[str], steps: Sequence[str]
) -> DataFrame:
    """Compute `depth` per key: the number of funnel `steps` (page IDs) it completes in order.

    Also returns `first`, the key's first view. Hot keys are split into slices. Each slice records
    the minimum starting depth needed to reach each step; these summaries are then folded in order.
    """
    slice_index = Timeline(keys, DEVICE_TIMELINE.order).slices(views)
    partition_cols = [*keys] if slice_index is None else [*keys, "slice"]
    df = views if slice_index is None else views.withColumn("slice", slice_index)
    running_window = Window.partitionBy(*partition_cols).orderBy("ts", "seq")
    min_depth_cols = [f"need_{index}" for index in range(len(steps))]
    for index, page in enumerate(steps):
        previous_min_depth = (
            F.min(min_depth_cols[index - 1]).over(running_window) if index else F.lit(0)
        )
        min_depth = F.when(
            F.col("page_id") == page, F.least(F.lit(index), previous_min_depth)
        )
        df = df.withColumn(min_depth_cols[index], min_depth)

    first_view = F.min(
        F.struct("ts", "seq", *views.drop("ts", "seq", *keys).columns)
    ).alias("first")
    summaries = df.groupBy(*partition_cols).agg(
        first_view, *[F.min(name).alias(name) for name in min_depth_cols]
    )

    def advance_depth(depth: Column, summary: Column) -> Column:
        reached_depths = [
            F.when(summary[name] <= depth, index + 1)
            for index, name in enumerate(min_depth_cols)
        ]
        return F.greatest(depth, *reached_depths)

    ordered_summaries = F.sort_array(F.collect_list(F.struct("first", *min_depth_cols)))
    return summaries.groupBy(*keys).agg(
        ordered_summaries[0]["first"].alias("first"),
        F.aggregate(ordered_summaries, F.lit(0), advance_depth).alias("depth"),
    )


def mark_clicked(
    pages: DataFrame, window_ms: int = CLICK_ATTRIBUTION_WINDOW_MS
) -> DataFrame:
    """Return one row per SKU impression, `clicked` if the device opens that SKU within the window.

    Time is bucketed into periods of `window_ms`. Only the last click in an impression's period and
    the first in the next one matter, so each impression joins at most one row, even on hot devices.
    """
    ts = F.col("ts")
    period = times.floor_to_window(F.col("ts"), window_ms)
    join_keys = ["mid", "item", "period"]
    is_same_period = F.col("period") == period
    period_clicks = materialize(
        products.clicks(page_views(pages))
        .withColumn("period", F.explode(F.array(period, period - window_ms)))
        .groupBy(join_keys)
        .agg(
            F.max(F.when(is_same_period, ts)).alias("last"),
            F.min(F.when(~is_same_period, ts)).alias("next"),
        )
    )
    clicked = ((F.col("last") > ts) | (F.col("next") - ts <= window_ms)).eqNullSafe(
        True
    )
    impressions = products.filter_sku_impressions(logs.explode_displays(pages)).dropna(
        subset=["mid", "ts"]
    )
    joined = impressions.withColumn("period", period).join(
        period_clicks, join_keys, "left"
    )
    return joined.select(*impressions.columns, clicked.alias("clicked"))


def count_sku_transitions(views: DataFrame, gap_ms: int = BROWSING_GAP_MS) -> DataFrame:
    """Count consecutive clicks from SKU `source` to a different SKU `target`, as `weight`.

    Clicks with no such transition within `gap_ms` have a null target.
    """
    clicks = with_next_view(
        products.clicks(views).select("mid", "ts", "seq", "sku_id"), "sku_id"
    )
    is_transition = (F.col("next.ts") - F.col("ts") <= gap_ms) & (
        F.col("next.sku_id") != F.col("sku_id")
    )
    target = F.when(is_transition, F.col("next.sku_id")).alias("target")
    return clicks.groupBy(F.col("sku_id").alias("source"), target).agg(
        F.count("*").alias("weight")
    )
