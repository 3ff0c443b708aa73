"""Detection of late events that a per-record watermark would drop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import times
from tillhouse.operators.timeline import Timeline
from tillhouse.operators.visits import WINDOW_MS
from tillhouse.operators.windows import with_window_bounds, aggregate_by_window

WATERMARK_DELAY_MS = 3_000

_ARRIVAL_ORDER = Timeline(keys=[], order=["seq"])


def with_lateness(
    events: DataFrame,
    previous_max_ts: int | None = None,
    watermark_delay_ms: int = WATERMARK_DELAY_MS,
) -> DataFrame:
    """Add `late_ms`, how far the watermark was past the event's window end; null if on time.

    The watermark is the maximum of `previous_max_ts` and the `ts` of all events with a lower
    `seq`, minus `watermark_delay_ms`.
    """
    with_max_ts = _ARRIVAL_ORDER.earlier(events, newest=(F.max, F.col("ts")))
    watermark = F.greatest("newest", F.lit(previous_max_ts)) - watermark_delay_ms
    lateness_ms = watermark - times.floor_to_window(F.col("ts"), WINDOW_MS) - WINDOW_MS
    return with_max_ts.select(
        *events.columns, F.when(lateness_ms >= 0, lateness_ms).alias("late_ms")
    )


def count_lateness_per_window(events: DataFrame) -> DataFrame:
    """Count on-time and late events per window, along with the maximum lateness."""
    aggregations = [
        F.count_if(F.col("late_ms").isNull()).alias("on_time_ct"),
        F.count("late_ms").alias("late_ct"),
        F.max("late_ms").alias("max_late_ms"),
    ]
    return with_window_bounds(
        aggregate_by_window(events, WINDOW_MS, [], aggregations), WINDOW_MS
    )


def merge_window_counts(new_counts: DataFrame, existing_counts: DataFrame) -> DataFrame:
    """Merge new `count_lateness_per_window` results with existing counts for the same windows."""
    return (
        new_counts.unionByName(existing_counts.join(new_counts, "stt", "left_semi"))
        .groupBy("stt", "edt")
        .agg(
            *[F.sum(name).alias(name) for name in ("on_time_ct", "late_ct")],
            F.max("max_late_ms").alias("max_late_ms"),
        )
    )
