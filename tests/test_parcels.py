"""Test that events are buffered in bundles until their window closes."""

from pyspark.sql import functions as F

from tests.awkward_shop import MIDNIGHT_MS
from tests.support import values, view, write_history
from tillhouse.operators.windows import EVENT_TIME
from tillhouse.plans import replays
from tillhouse.streaming import layout, ordering
from tillhouse.streaming.jobs import trade
from tillhouse.streaming.runtime import Mode, Settings, await_all


def test_skus_in_open_window_share_one_state_row(spark, tmp_path):
    clicks = [
        view(n, MIDNIGHT_MS + n, page_id="good_detail", item=str(n)) for n in range(50)
    ]
    history_dir = write_history(tmp_path, page_log=clicks)
    storage = replays.build_history_layout(spark, history_dir, [trade.product_stats])
    (query,) = trade.product_stats.start(spark, storage, Settings(Mode.DRAIN))
    await_all([query])
    assert query.recentProgress[0].stateOperators[0].numRowsUpdated == 1
    trade.product_stats.run(spark, storage, Settings(Mode.FINAL))
    stats_df = storage.read_summary(spark, layout.PRODUCT_STATS)
    assert values(stats_df, "sku_id", "click_ct") == [(n, 1) for n in range(50)]


def test_large_window_is_split_into_multiple_bundles(spark, monkeypatch):
    events_df = spark.range(30_000, numPartitions=1).withColumn(
        EVENT_TIME, F.timestamp_micros("id")
    )
    assert values(ordering.buffer_in_bundles(events_df, 5_000), "id") == list(
        range(30_000)
    )
    monkeypatch.setattr(F, "inline", F.size)
    assert values(ordering.buffer_in_bundles(events_df, 5_000)) == [(10_000,)] * 3
