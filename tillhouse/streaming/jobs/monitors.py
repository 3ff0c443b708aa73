"""Page stream monitoring jobs: late data, deduplication, sessionization and top SKUs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillhouse import schemas
from tillhouse.functions import times
from tillhouse.functions.numbers import total
from tillhouse.operators import lateness, logs, products, visits, windows
from tillhouse.operators.dimensions import lookup_dimension, prune_dimension
from tillhouse.operators.windows import (
    EVENT_TIME,
    format_interval,
    with_window_bounds,
    window_end,
)
from tillhouse.schemas import DATE, INT, LONG, TEXT, build_struct
from tillhouse.sources.tables import AppendTable, KeyedTable, cached, measured
from tillhouse.sources.topics import RECORD_COLUMN
from tillhouse.streaming import layout
from tillhouse.streaming.jobs.traffic import read_validated_pages
from tillhouse.streaming.layout import Layout
from tillhouse.streaming.runtime import Flow, Run, job

LATE_EVENTS = "late_page_log"
LATENESS_STATS = "lateness_stats"
UNIQUE_VIEWS = "dwm_unique_page_log"
VISITS = "visits"
TRENDING_SKUS = "trending_skus"
HOT_SKUS = "hot_skus"

_PAGE_KEY_COLUMNS = ["page_id", "last_page_id", "item", "during_time"]
EVENT_DEDUP_KEY = ["mid", "ts", *_PAGE_KEY_COLUMNS]
VISIT_GAP_MS = 30 * times.MINUTE_MS
TREND_WINDOW_MS = times.HOUR_MS
TREND_SLIDE_MS = 10 * times.MINUTE_MS
TREND_TOP_N = 10

# A sketch tracking this many SKUs has an error below 0.03% of a day's impressions, so a 0.45%
# threshold reports every SKU with a share of at least 0.5% and none with less than 0.4%.
MAX_TRACKED_SKUS = 10_000
HOT_SKU_SHARE_THRESHOLD = 0.0045
MAX_HOT_SKU_CANDIDATES = 250


def get_lateness_table(storage: Layout) -> KeyedTable:
    """Return the table of on-time and late event counts per window."""
    schema = build_struct(
        stt=TEXT, edt=TEXT, on_time_ct=LONG, late_ct=LONG, max_late_ms=LONG
    )
    return KeyedTable(storage.path(LATENESS_STATS), schema, key=["stt"])


@job(reads=[layout.PAGE_LOG], writes=[LATENESS_STATS, LATE_EVENTS], in_order=True)
def late_data(run: Run) -> list[Flow]:
    """Count and publish the page events that a three-second watermark would drop.

    Spark advances its watermark between batches. This job advances it per row in `seq` order, so
    the result does not depend on micro-batch boundaries.
    """
    stats_table = get_lateness_table(run.layout)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        max_ts = stats_table.state(batch_df.sparkSession).get("newest_ts")
        with (
            cached(batch_df.drop(RECORD_COLUMN)) as events_df,
            cached(lateness.with_lateness(events_df, max_ts)) as lateness_df,
            measured(
                lateness_df.dropna(subset="late_ms").select("seq")
            ) as late_seqs_df,
        ):
            # Publish late rows before committing the stats, so a retry finds the same late rows.
            run.publisher(LATE_EVENTS)(
                batch_df.join(late_seqs_df, "seq", "left_semi"), batch_id
            )
            delta_df = lateness.count_lateness_per_window(lateness_df)
            counts_df = lateness.merge_window_counts(
                delta_df, stats_table.read_range(delta_df, "stt")
            )
            max_ts = events_df.agg(F.greatest(F.max("ts"), F.lit(max_ts))).first()[0]
            stats_table.upsert(counts_df, batch_id, newest_ts=max_ts)

    pages_df = run.records(layout.PAGE_LOG, schemas.PAGE_EVENT)
    return [
        Flow(
            pages_df.select("seq", "ts", RECORD_COLUMN).dropna(subset="ts"),
            process_batch,
            stateful=False,
        )
    ]


@job(reads=[layout.PAGE_LOG], writes=[UNIQUE_VIEWS], disorder="7 days", in_order=True)
def unique_views(run: Run) -> list[Flow]:
    """Deduplicate page events that the client sent more than once.

    State holds only each event's deduplication key and minimum `seq`, until the watermark delay
    has passed. A view is kept if it has that `seq`. Published rows cannot be retracted, so an
    original must not arrive in a later batch than its duplicate.
    """
    views_df = visits.page_views(read_validated_pages(run, *_PAGE_KEY_COLUMNS))
    originals_df = (
        run.watermarked(views_df.select("seq", *EVENT_DEDUP_KEY, RECORD_COLUMN))
        .groupBy(EVENT_TIME, *EVENT_DEDUP_KEY)
        .agg(F.min("seq").alias("original_seq"))
        .select("original_seq")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Force a sort-merge join: this has one row per event, but is narrow enough that Spark
        # might broadcast it.
        original_seqs_df = batch_df.select(F.col("original_seq").alias("seq")).hint(
            "merge"
        )
        # Duplicates are usually rare, in which case the full events do not need to be shuffled.
        with measured(
            batch_df.select("seq").dropna().join(original_seqs_df, "seq", "left_anti")
        ) as duplicates_df:
            deduplicated_df = batch_df.dropna(subset="seq").join(
                duplicates_df, "seq", "left_anti"
            )
            run.publisher(UNIQUE_VIEWS)(deduplicated_df, batch_id)

    combined_df = views_df.select("seq", RECORD_COLUMN).unionByName(
        originals_df, allowMissingColumns=True
    )
    return [Flow(combined_df, process_batch, output_mode="update")]


def get_visits_table(storage: Layout) -> AppendTable:
    """Return the table of closed sessions (visits)."""
    schema = build_struct(
        mid=TEXT, start_ts=LONG, end_ts=LONG, pv_ct=LONG, click_ct=LONG, dur_sum=LONG
    )
    return AppendTable(storage.path(VISITS), schema)


@job(reads=[layout.PAGE_LOG], writes=[VISITS], disorder="3 seconds")
def gap_sessions(run: Run) -> list[Flow]:
    """Sessionize each device's page views with a 30-minute inactivity gap."""
    views_df = visits.page_views(read_validated_pages(run))
    projected_df = views_df.select(
        "seq", "mid", "ts", "page_id", "during_time", RECORD_COLUMN
    )
    sessions_df = (
        run.watermarked(projected_df, window_end(VISIT_GAP_MS, slide_ms=1))
        .groupBy("mid", F.session_window(EVENT_TIME, format_interval(VISIT_GAP_MS)))
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("pv_ct"),
            F.count_if(F.col("page_id") == products.DETAIL_PAGE).alias("click_ct"),
            total("during_time").alias("dur_sum"),
        )
    )
    return [Flow(sessions_df, get_visits_table(run.layout).append)]


def get_trending_table(storage: Layout) -> KeyedTable:
    """Return the table of SKU rankings per one-hour sliding window."""
    schema = build_struct(
        stt=TEXT, edt=TEXT, place=INT, sku_id=LONG, sku_name=TEXT, click_ct=LONG
    )
    return KeyedTable(storage.path(TRENDING_SKUS), schema, key=["stt", "place"])


@job(reads=[layout.PAGE_LOG, "sku_info"], writes=[TRENDING_SKUS], disorder="3 seconds")
def trending_skus(run: Run) -> list[Flow]:
    """Rank the ten most clicked SKUs over a one-hour window that slides every ten minutes."""
    pages_df = run.records(layout.PAGE_LOG, schemas.PAGE_EVENT)
    sliding_window = F.window(
        EVENT_TIME, format_interval(TREND_WINDOW_MS), format_interval(TREND_SLIDE_MS)
    )
    clicks_df = products.clicks(visits.flatten(pages_df)).select(
        "seq", "sku_id", "ts", RECORD_COLUMN
    )
    counts_df = (
        run.watermarked(clicks_df, window_end(TREND_WINDOW_MS, TREND_SLIDE_MS))
        .groupBy(sliding_window, "sku_id")
        .agg(F.count("*").alias("click_ct"))
        .select(windows.window_start(), "sku_id", "click_ct")
    )
    rank_window = Window.partitionBy("start_ms").orderBy(F.desc("click_ct"), "sku_id")
    rank = F.row_number().over(rank_window)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        top_n_df = batch_df.withColumn("place", rank).where(
            F.col("place") <= TREND_TOP_N
        )
        skus_df = prune_dimension(
            run.layout.stored(batch_df.sparkSession, "sku_info"), batch_df, "sku_id"
        )
        enriched_df = lookup_dimension(top_n_df, "sku_id", skus_df, "sku_name")
        get_trending_table(run.layout).upsert(
            with_window_bounds(enriched_df, TREND_WINDOW_MS), batch_id
        )

    return [Flow(counts_df, process_batch)]


def _get_hot_skus_table(storage: Layout) -> KeyedTable:
    schema = build_struct(
        dt=DATE, day_ct=LONG, top=ArrayType(build_struct(item=LONG, count=LONG))
    )
    return KeyedTable(storage.path(HOT_SKUS), schema, key=["dt"])


def read_hot_skus(spark: SparkSession, storage: Layout) -> DataFrame:
    """Read each day's heavy-hitter SKUs with their estimated impressions and the exact daily total."""
    return (
        _get_hot_skus_table(storage)
        .read(spark)
        .select("dt", F.inline("top").alias("sku_id", "display_ct"), "day_ct")
        .where(F.col("display_ct") >= HOT_SKU_SHARE_THRESHOLD * F.col("day_ct"))
    )


@job(reads=[layout.PAGE_LOG], writes=[HOT_SKUS], disorder="3 seconds")
def hot_skus(run: Run) -> list[Flow]:
    """Track the most displayed SKUs with one fixed-size frequent-items sketch per day."""
    displays_df = logs.explode_displays(
        run.records(layout.PAGE_LOG, schemas.PAGE_EVENT)
    )
    impressions_df = products.filter_sku_impressions(displays_df).select(
        "seq", "sku_id", "ts"
    )
    impressions_df = run.watermarked(
        impressions_df.withColumn("dt", times.day_of(F.col("ts"))), windows.day_end()
    )
    top_k = F.expr(
        f"approx_top_k(sku_id, {MAX_HOT_SKU_CANDIDATES}, {MAX_TRACKED_SKUS})"
    )
    daily_df = impressions_df.groupBy(
        windows.state_expiry_key(impressions_df, EVENT_TIME, windows.day_end()), "dt"
    ).agg(top_k.alias("top"), F.count("*").alias("day_ct"))
    return [
        Flow(daily_df, _get_hot_skus_table(run.layout).upsert, output_mode="update")
    ]
