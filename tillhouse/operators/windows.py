"""Epoch-aligned tumbling windows that behave the same in batch and streaming queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import times

EVENT_TIME = "event_time"

_EARLIEST_MS = times.MIN_EPOCH_MS - 2 * times.DAY_MS
_LATEST_MS = times.MAX_EPOCH_MS + 2 * times.DAY_MS
# Spark's watermark starts at the Unix epoch, so streams shift all timestamps past it by whole days.
_SHIFT_MS = times.DAY_MS - _EARLIEST_MS


def format_interval(ms: int) -> str:
    """Format a duration in milliseconds as a Spark interval string."""
    return f"{ms // times.DAY_MS} days {ms % times.DAY_MS} milliseconds"


def clamp_time(ms: Column) -> Column:
    """Clamp epoch milliseconds to the supported date range plus a two-day margin on each side."""
    return F.greatest(F.least(ms, F.lit(_LATEST_MS)), F.lit(_EARLIEST_MS))


def to_stream_timestamp(ms: Column) -> Column:
    """Convert in-range epoch milliseconds to the shifted timestamp for watermarks and windows."""
    return F.timestamp_millis(ms + _SHIFT_MS)


def window_start() -> Column:
    """Return the unshifted `start_ms` of a Spark `window` built on shifted stream timestamps."""
    return (F.unix_millis("window.start") - _SHIFT_MS).alias("start_ms")


def window_end(window_ms: int, slide_ms: int | None = None) -> Column:
    """Return the end time of the last window that contains the event's `ts`."""
    return (
        times.floor_to_window(clamp_time(F.col("ts")), slide_ms or window_ms)
        + window_ms
    )


def day_end() -> Column:
    """Return the end time of the event's date `dt`. For out-of-range times, the day never ends."""
    return clamp_time(times.end_of_day_ms(F.col("dt")))


def state_expiry_key(
    events: DataFrame, watermark_col: str, expiry_ms: Column
) -> Column:
    """Build a key column that makes Spark evict state once the watermark passes `expiry_ms`."""
    return to_stream_timestamp(expiry_ms).alias(
        "expiry", metadata=events.schema[watermark_col].metadata
    )


def aggregate_by_window(
    events: DataFrame, window_ms: int, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate events by tumbling window and `keys`, identifying each window by `start_ms`.

    Streams are also grouped on the watermarked `event_time` so that Spark finalizes each window.
    """
    start_ms = times.floor_to_window(F.col("ts"), window_ms).alias("start_ms")
    if not events.isStreaming:
        return events.groupBy(start_ms, *keys).agg(*aggregates)
    if times.DAY_MS % window_ms:
        raise ValueError(
            f"The window of a stream must divide a day, which {window_ms} ms does not"
        )
    window = F.window(EVENT_TIME, format_interval(window_ms))
    return events.groupBy(window, start_ms, *keys).agg(*aggregates).drop("window")


def with_window_bounds(windowed_df: DataFrame, window_ms: int) -> DataFrame:
    """Replace `start_ms` with the formatted window bounds `stt` and `edt`."""
    return windowed_df.withColumns(
        times.window_bound_columns(F.col("start_ms"), window_ms)
    ).drop("start_ms")
