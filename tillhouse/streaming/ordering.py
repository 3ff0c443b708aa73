"""Event-time ordering for streams, using Spark's built-in stateful operators.

A stateful function keyed by device would send all events of a hot key through one Python task.
Instead, events are buffered in the state store keyed by small ranges of their unique sequence
number, which avoids skew, and the batch operators then run on each micro-batch of closed windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import coalesce_zero
from tillhouse.operators.windows import (
    EVENT_TIME,
    day_end,
    format_interval,
    state_expiry_key,
    window_start,
)

FIRST_SEEN_MARKER = "is_sighting"
BUNDLE_ROWS = 4_096
# Counter collisions between windows are harmless: they only produce smaller bundles.
_BUNDLE_COUNTERS = 1 << 20
# Sequence numbers that differ only in this many low-order bits share a bucket.
_SEQ_BUCKET_BITS = 8
# Events with more string data than this get their own state row, keeping rows within a few MB.
_LARGE_ROW_BYTES = 16 << 10


def _seq_bucket() -> Column:
    return F.shiftright("seq", _SEQ_BUCKET_BITS)


def force_shuffle_reuse(df: DataFrame) -> DataFrame:
    """Make all downstream branches of a stream share one shuffle instead of recomputing it.

    Spark reuses a shuffle only if the branches cannot push filters and column pruning below it.
    Adjacent sequence numbers share a partition, since they compress well and are buffered together.
    """
    return df.repartition(_seq_bucket()).select(F.inline(F.array(F.struct("*"))))


def buffer_until_window_close(
    events_df: DataFrame, window_ms: int, lookahead_ms: int = 0
) -> DataFrame:
    """Buffer watermarked events until their window closes, then emit them with its `start_ms`.

    Windows overlap by `lookahead_ms`: each is emitted together with the events in its lookahead
    period, and those events are emitted again with their own window.

    State store cost is per row, so events in the same window and sequence bucket share a row.
    Events are deduplicated by sequence number while their window is open.
    """
    window = F.window(
        EVENT_TIME,
        format_interval(window_ms + lookahead_ms),
        format_interval(window_ms),
    )
    string_sizes = [
        coalesce_zero(F.octet_length(name))
        for name, dtype in events_df.dtypes
        if dtype == "string"
    ]
    large_row_key = F.when(sum(string_sizes, F.lit(0)) > _LARGE_ROW_BYTES, F.col("seq"))
    event_struct = F.struct("seq", *events_df.drop(EVENT_TIME, "seq").columns)
    bundles_df = events_df.groupBy(
        _seq_bucket().alias("parcel"), large_row_key.alias("alone"), window
    ).agg(F.collect_list(event_struct).alias("content"))
    return bundles_df.select(
        F.inline(_deduplicate_by_position(F.col("content"))), window_start()
    )


def _deduplicate_by_position(events: Column) -> Column:
    """Keep the first event per `seq` in an array. Duplicates are rare, so most skip the search."""
    distinct_seqs = F.array_distinct(events["seq"])
    deduplicated = F.transform(
        distinct_seqs,
        lambda seq: F.filter(events, lambda event: event["seq"].eqNullSafe(seq))[0],
    )
    return F.when(F.size(distinct_seqs) == F.size(events), events).otherwise(
        deduplicated
    )


def buffer_in_bundles(
    events_df: DataFrame, window_ms: int, bundle_rows: int = BUNDLE_ROWS
) -> DataFrame:
    """Buffer narrow watermarked events until their window closes, then emit them unchanged.

    State store cost is per row, so each task packs its events for a window into bundles. One
    micro-batch adds at most `bundle_rows` events plus one Arrow batch to a bundle.
    """

    @F.arrow_udf("long")
    def assign_bundle_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_counts = np.zeros(_BUNDLE_COUNTERS, np.int64)
        for timestamps_ms in batches:
            counter_indices = timestamps_ms.to_numpy() // window_ms % _BUNDLE_COUNTERS
            yield pa.array(row_counts[counter_indices] // bundle_rows)
            np.add.at(row_counts, counter_indices, 1)

    bundle_id = assign_bundle_ids.asNondeterministic()(F.unix_millis(EVENT_TIME))
    bundled_events = F.collect_list(
        F.struct(*events_df.drop(EVENT_TIME).columns)
    ).alias("content")
    return (
        events_df.withColumns({"task": F.spark_partition_id(), "parcel": bundle_id})
        .groupBy(F.window(EVENT_TIME, format_interval(window_ms)), "task", "parcel")
        .agg(bundled_events)
        .select(F.inline("content"))
    )


def add_first_seen_markers(
    closed_windows_df: DataFrame,
    events_df: DataFrame,
    window_ms: int,
    daily: bool = False,
) -> DataFrame:
    """Add one marker row for each device's first window to a stream of closed windows.

    Device state is kept indefinitely or, if `daily`, until the end of the day. The marker arrives
    in the same micro-batch as that window, which tells `get_first_events` that the batch contains
    the device's first event. Deduplicating the events directly would keep the first to arrive, not
    the earliest by event time.
    """
    keys = ["mid", "dt"] if daily else ["mid"]
    windows_df = events_df.groupBy(
        F.window(EVENT_TIME, format_interval(window_ms)), *keys
    ).count()
    # If a day ends mid-window, keep its state until that window has closed.
    expiry_cols = (
        [state_expiry_key(windows_df, "window", day_end() + window_ms)] if daily else []
    )
    first_seen_df = windows_df.select(*keys, *expiry_cols).dropDuplicates().select(keys)
    markers_df = first_seen_df.withColumn(FIRST_SEEN_MARKER, F.lit(True))
    return closed_windows_df.withColumn(FIRST_SEEN_MARKER, F.lit(False)).unionByName(
        markers_df, allowMissingColumns=True
    )


def get_first_events(batch_df: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Return `column` of the earliest event for each key with a first-seen marker in the batch."""
    sort_key = F.when(~F.col(FIRST_SEEN_MARKER), F.struct("ts", "seq"))
    return (
        batch_df.groupBy(*keys)
        .agg(
            F.min_by(column, sort_key).alias(column),
            F.max(FIRST_SEEN_MARKER).alias(FIRST_SEEN_MARKER),
        )
        .where(FIRST_SEEN_MARKER)
        .select(column)
    )
