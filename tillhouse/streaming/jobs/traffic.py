"""Streaming page event jobs that produce the visitor and search statistics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.operators import keywords, visits
from tillhouse.operators.windows import (
    EVENT_TIME,
    aggregate_by_window,
    window_end,
    clamp_time,
)
from tillhouse.sources.topics import RECORD_COLUMN, StoredTopic, record_to_json
from tillhouse.streaming import layout, ordering
from tillhouse.streaming.runtime import Flow, Run, job

_VIEW_FIELDS = ("seq", "common", "page", "ts")


def read_validated_pages(
    run: Run, *page_fields: str, passed_on: Column | None = None
) -> DataFrame:
    """Read the page topic, copying events with no device ID or timestamp to the quarantine.

    Invalid events remain in the result. If `page_fields` is given, only those fields plus the
    sequence number, device ID and timestamp are parsed, once for all downstream branches; a stored
    table needs no parsing. If the `passed_on` predicate is also given, `record` is set to null for
    events that do not match it, unless the quarantine may need it.
    """
    is_missing_device = F.col("common.mid").isNull()
    is_invalid = is_missing_device | F.col("ts").isNull()
    if page_fields and not isinstance(run.layout.topic(layout.PAGE_LOG), StoredTopic):
        required_fields = (
            "seq",
            "common.mid",
            "ts",
            *[f"page.{name}" for name in page_fields],
        )
        pages_df = run.records(layout.PAGE_LOG, schemas.PAGE_EVENT, *required_fields)
        quarantines_late_or_future = (
            run.settings.keep_late or run.settings.max_lead_ms is not None
        )
        if passed_on is not None and not quarantines_late_or_future:
            pages_df = pages_df.withColumn(
                RECORD_COLUMN, F.when(passed_on | is_invalid, F.col(RECORD_COLUMN))
            )
        pages_df = ordering.force_shuffle_reuse(pages_df)
    else:
        pages_df = run.records(layout.PAGE_LOG, schemas.PAGE_EVENT, *_VIEW_FIELDS)
    reject_reason = F.when(is_missing_device, "no_device").otherwise("no_time")
    invalid_df = pages_df.where(is_invalid)
    run.set_aside(
        invalid_df.select("seq", reject_reason, record_to_json(pages_df)).toDF(
            *schemas.REJECTED.names
        )
    )
    return pages_df


@job(reads=[layout.PAGE_LOG], writes=[layout.DAILY_VISITORS], disorder="3 seconds")
def daily_visitors(run: Run) -> list[Flow]:
    """Emit each device's earliest page view of the day within seconds of the event."""
    pages_df = read_validated_pages(run, "last_page_id")
    views_df = visits.page_views(pages_df).select(
        "mid", "dt", "ts", "seq", RECORD_COLUMN
    )
    views_df = run.watermarked(views_df, window_end(run.settings.hold_ms))
    first_view = F.min_by(
        F.struct("ts", "seq", RECORD_COLUMN), F.struct("ts", "seq")
    ).alias("first")
    candidates_df = aggregate_by_window(
        views_df, run.settings.hold_ms, ["mid", "dt"], [first_view]
    )
    marked_df = ordering.add_first_seen_markers(
        candidates_df.select("mid", "dt", "first.*"),
        views_df,
        run.settings.hold_ms,
        daily=True,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        first_views_df = ordering.get_first_events(
            batch_df, ["mid", "dt"], RECORD_COLUMN
        )
        run.publisher(layout.DAILY_VISITORS)(first_views_df, batch_id)

    return [Flow(marked_df, write_batch)]


@job(reads=[layout.PAGE_LOG], writes=[layout.BOUNCES], disorder="3 seconds")
def bounces(run: Run) -> list[Flow]:
    """Emit entry page views followed by another entry or five seconds of device inactivity."""
    hold_ms = run.settings.hold_ms
    timeout_ms = visits.BOUNCE_TIMEOUT_MS
    pages_df = read_validated_pages(run, "last_page_id", passed_on=visits.is_entry())
    views_df = visits.page_views(pages_df).select(
        "mid", "ts", "seq", "is_entry", RECORD_COLUMN
    )
    views_df = run.watermarked(views_df, window_end(hold_ms + timeout_ms, hold_ms))
    # Only entry views can be emitted, so other views are buffered in state without their payload.
    views_df = views_df.withColumn(
        RECORD_COLUMN, F.when(F.col("is_entry"), record_to_json(views_df))
    )
    buffered_df = ordering.buffer_until_window_close(
        views_df, hold_ms, lookahead_ms=timeout_ms
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        bounces_df = visits.filter_bounces(batch_df, timeout_ms, within=["start_ms"])
        in_own_window = clamp_time(F.col("ts")) < F.col("start_ms") + hold_ms
        run.publisher(layout.BOUNCES)(bounces_df.where(in_own_window), batch_id)

    return [Flow(buffered_df, write_batch)]


@job(
    reads=[layout.PAGE_LOG, layout.DAILY_VISITORS, layout.BOUNCES],
    writes=[layout.VISITOR_STATS],
    disorder="3 seconds",
)
def visitor_stats(run: Run) -> list[Flow]:
    """Sum views, visitors, entries, bounces and dwell time per segment and five-second window.

    The visitor and bounce streams lag the page views they are derived from. Each input has its own
    watermark, so a window stays open until the slowest input has passed it.
    """
    topic_dfs = [
        run.records(topic, schemas.PAGE_EVENT, *_VIEW_FIELDS) for topic in run.job.reads
    ]
    view_dfs = map(visits.page_views, topic_dfs)
    required_cols = [
        *visits.SEGMENT_COLUMNS,
        "ts",
        "is_entry",
        "during_time",
        "seq",
        RECORD_COLUMN,
    ]
    input_dfs = [
        run.watermarked(df.select(required_cols), window_end(visits.WINDOW_MS))
        for df in view_dfs
    ]
    stats_df = visits.visitor_stats(
        visits.build_visitor_measures(*input_dfs, EVENT_TIME)
    )
    return [Flow(stats_df, partial(run.write_summary, layout.VISITOR_STATS))]


@job(
    reads=[layout.PAGE_LOG, layout.DICTIONARY],
    writes=[layout.KEYWORD_STATS],
    disorder="3 seconds",
)
def search_keywords(run: Run) -> list[Flow]:
    """Count searches per keyword and ten-second window.

    State holds counts of whole phrases. Each distinct phrase is tokenized when its window closes,
    using the dictionary that is current at that time.
    """
    searches_df = keywords.extract_searches(
        run.table(layout.PAGE_LOG, schemas.PAGE_EVENT)
    )
    projected_df = searches_df.select("seq", "phrase", "ts")
    watermarked_df = run.watermarked(
        projected_df, window_end(keywords.SEARCH_WINDOW_MS)
    )
    phrase_counts_df = keywords.count_search_phrases(watermarked_df)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        dictionary_df = run.layout.stored(batch_df.sparkSession, layout.DICTIONARY)
        stats_df = keywords.search_keyword_stats(
            batch_df, dictionary_df, run.settings.report_ms()
        )
        run.write_summary(layout.KEYWORD_STATS, stats_df, batch_id)

    return [Flow(phrase_counts_df, write_batch)]
