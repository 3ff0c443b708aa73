"""Page view metrics per device: new visitors, daily visitors, entries and bounces."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions import times
from tillhouse.functions.numbers import coalesce_zero, total
from tillhouse.operators.timeline import Timeline
from tillhouse.operators.windows import with_window_bounds, aggregate_by_window

WINDOW_MS = 5_000
BOUNCE_TIMEOUT_MS = 5_000
SEGMENT_COLUMNS = ("vc", "ch", "ar", "is_new")
MEASURE_COLUMNS = ("uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum")

DEVICE_TIMELINE = Timeline(keys=["mid"], order=["ts", "seq"])


def is_entry() -> Column:
    """Return whether a page event is a session entry, meaning it has no previous page."""
    return F.coalesce("page.last_page_id", F.lit("")) == ""


def flatten(pages: DataFrame) -> DataFrame:
    """Flatten the `common` and `page` structs into top-level columns and add `is_entry`."""
    flattened = pages.select("*", "common.*", "page.*", is_entry().alias("is_entry"))
    return flattened.drop("common", "page")


def page_views(pages: DataFrame) -> DataFrame:
    """Return flattened page events that have a device ID and timestamp, with their date as `dt`."""
    return (
        flatten(pages)
        .where(F.col("mid").isNotNull() & F.col("ts").isNotNull())
        .withColumn("dt", times.day_of(F.col("ts")))
    )


def get_earliest_events(events: DataFrame, *keys: str) -> DataFrame:
    """Return the earliest row per key by (`ts`, `seq`), using map-side aggregation."""
    value_cols = [name for name in events.columns if name not in keys]
    earliest = F.min_by(F.struct(*value_cols), F.struct("ts", "seq"))
    return events.groupBy(*keys).agg(earliest.alias("first")).select(*keys, "first.*")


def get_daily_visitors(views: DataFrame) -> DataFrame:
    """Return the earliest view per device and day."""
    return get_earliest_events(views, "mid", "dt")


def flag_new_visitors(
    events: DataFrame, first_events: DataFrame | None = None
) -> DataFrame:
    """Set `is_new` to '1' on each device's single earliest event and to '0' on the rest.

    Streaming callers pass `first_events` from their state. The flag is joined back on the unique
    `seq`, so a device with many events does not skew the join.
    """
    if first_events is None:
        first_events = get_earliest_events(events.select("mid", "ts", "seq"), "mid")
    flags = first_events.select("seq", F.lit("1").alias("is_new"))
    return events.drop("is_new").join(flags, "seq", "left").fillna({"is_new": "0"})


def order_in_window(views: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Add the window start `stt`, plus the rank `place` and `earliest_seq` per device and window."""
    windowed = views.withColumn(
        "start_ms", times.floor_to_window(F.col("ts"), window_ms)
    )
    ranked = Timeline(["mid", "start_ms"], ["ts", "seq"]).earlier(
        windowed, ahead=(F.sum, F.lit(1)), first=(F.min, F.struct("ts", "seq"))
    )
    return ranked.select(
        *views.columns,
        times.format_timestamp(F.col("start_ms")).alias("stt"),
        (coalesce_zero("ahead") + 1).alias("place"),
        F.coalesce("first.seq", "seq").alias("earliest_seq"),
    )


def with_next_view(
    views: DataFrame, *columns: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a `next` struct with `ts`, `seq` and `columns` from the device's next view, if any.

    `within` lists extra partition columns that the next view must also match.
    """
    timeline = Timeline(["mid", *within], DEVICE_TIMELINE.order)
    return timeline.later(views, next=(F.min, F.struct("ts", "seq", *columns)))


def mark_bounces(
    views: DataFrame, timeout_ms: int = BOUNCE_TIMEOUT_MS, within: Sequence[str] = ()
) -> DataFrame:
    """Add `gap_ms`, the time until the device's next view, and `bounce`, the bounce reason.

    An entry bounces with 'timeout' if no view follows within the timeout, or with 'reentry' if the
    next view is also an entry. For all other views `bounce` is null.
    """
    gap_ms = F.col("next.ts") - F.col("ts")
    bounce_reason = F.when(gap_ms.isNull() | (gap_ms >= timeout_ms), "timeout").when(
        F.col("next.is_entry"), "reentry"
    )
    bounce_columns = {
        "gap_ms": gap_ms,
        "bounce": F.when(F.col("is_entry"), bounce_reason),
    }
    return (
        with_next_view(views, "is_entry", within=within)
        .withColumns(bounce_columns)
        .drop("next")
    )


def filter_bounces(
    views: DataFrame, timeout_ms: int = BOUNCE_TIMEOUT_MS, within: Sequence[str] = ()
) -> DataFrame:
    """Return the entry views that bounce, whether by timeout or reentry."""
    marked = mark_bounces(views, timeout_ms, within)
    return marked.where(F.col("bounce").isNotNull()).select(views.columns)


def mark_visits(views: DataFrame) -> DataFrame:
    """Add `is_daily_first`, `gap_ms` and `bounce` to every view."""
    first_views = get_daily_visitors(views.select("mid", "dt", "ts", "seq"))
    flags = first_views.select("seq", F.lit(True).alias("is_daily_first"))
    return (
        mark_bounces(views).join(flags, "seq", "left").fillna({"is_daily_first": False})
    )


def build_visitor_measures(
    views: DataFrame, visitors: DataFrame, bounces: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Union views, daily visitors and bounces as measure rows, to be summed in a single shuffle."""

    def to_measures(events: DataFrame, **overrides: Column) -> DataFrame:
        values = dict.fromkeys(MEASURE_COLUMNS, F.lit(0)) | overrides
        measures = [
            coalesce_zero(value).cast("long").alias(name)
            for name, value in values.items()
        ]
        return events.select(*SEGMENT_COLUMNS, "ts", *passthrough_cols, *measures)

    one = F.lit(1)
    entry_flag = F.col("is_entry").cast("int")
    view_measures = to_measures(
        views, pv_ct=one, sv_ct=entry_flag, dur_sum=F.col("during_time")
    )
    return view_measures.union(to_measures(visitors, uv_ct=one)).union(
        to_measures(bounces, uj_ct=one)
    )


def visitor_stats(measures: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Sum visitor measures per window, app version, channel, area and new-visitor flag."""
    sums = [total(name).alias(name) for name in MEASURE_COLUMNS]
    totals = aggregate_by_window(
        measures, window_ms, SEGMENT_COLUMNS, [*sums, F.min("ts").alias("ts")]
    )
    return with_window_bounds(totals, window_ms).select(schemas.VISITOR_STATS.names)
