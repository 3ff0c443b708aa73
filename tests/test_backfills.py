"""Test the batch backfills that populate topics when a job is replayed in isolation."""

from tests.support import values, view, write_history
from tillhouse.plans import replays
from tillhouse.session import configured
from tillhouse.sources.stored import load
from tillhouse.streaming import layout
from tillhouse.streaming.jobs import traffic


def test_visitor_and_bounce_backfills_return_full_rows_without_sort_merge_join(
    spark, tmp_path, capsys
):
    pages = [view(1, 0, after="home"), {**view(2, 1), "displays": [{"item": "7"}]}]
    history_dir = write_history(
        tmp_path, page_log=[*pages, view(3, 9_000, after="home")]
    )
    visitor, bounce, _ = values(load(spark, history_dir, "page_log"))
    backfills = replays._BACKFILLS[traffic.visitor_stats.name]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for topic, expected in (
            (layout.DAILY_VISITORS, visitor),
            (layout.BOUNCES, bounce),
        ):
            backfill_df = backfills[topic](spark, history_dir)
            backfill_df.explain()
            assert values(backfill_df) == [expected]
    assert "SortMergeJoin" not in capsys.readouterr().out
