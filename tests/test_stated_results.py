"""Compare SQL-expressible results against DuckDB on sample, edge-case and empty tables."""

from dataclasses import replace

import pytest

from tests.support import assert_matches_sql
from tillhouse.plans import replays, replays_sql
from tillhouse.reports import (
    search,
)
from tillhouse.streaming import layout, warehouse


def _plan_id(plan):
    return f"{plan.__module__.rpartition('.')[2]}.{plan.__name__}"


@pytest.mark.parametrize("hold_ms", [2_000, 5_000])
def test_result_is_independent_of_event_buffer_duration(spark, awkward_dir, hold_ms):
    settings = replace(replays.REPLAY_SETTINGS, hold_ms=hold_ms)
    storage = replays.replay(
        spark, awkward_dir, *warehouse.TRAFFIC_JOBS, settings=settings
    )
    stats_df = storage.read_summary(spark, layout.VISITOR_STATS)
    assert_matches_sql(stats_df, replays_sql.VISITOR_STATS_FROM_RAW, awkward_dir)
