"""Test jobs on realistic feeds: plain-text logs, extreme dates, large backlogs and non-UTC time zones."""

import json
import os
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tests.awkward_shop import DAY_MS, MIDNIGHT_MS, format_timestamp
from tests.support import (
    read_json_records,
    make_message,
    values,
    view,
    write_history,
    write_rows,
)
from tillhouse import schemas
from tillhouse.functions import times
from tillhouse.plans import layers, replays
from tillhouse.plans.replays import REPLAY_SETTINGS
from tillhouse.session import configured
from tillhouse.streaming import layout, warehouse
from tillhouse.streaming.jobs import logs, monitors, revenue, trade, traffic
from tillhouse.streaming.layout import Layout
from tillhouse.streaming.runtime import Mode, Settings, await_all

HOUR_MS = DAY_MS // 24


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def make_log_line(mid, ts, last_page_id=None):
    page = {"page_id": "home", "last_page_id": last_page_id}
    return json.dumps({"common": {"mid": mid}, "page": page, "ts": ts})


def test_records_without_seq_preserve_order_and_duplicates(spark, tmp_path):
    events = [("a", 1_000), ("a", 1_000), ("b", 2_000), ("b", 2_000, "home")]
    events += [("c", 3_000, "home"), ("c", 3_000)]
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages/day.log").write_text(
        "\n".join(make_log_line(*event) for event in events)
    )
    storage = Layout(
        f"{tmp_path}/out", f"{tmp_path}/state", {layout.PAGE_LOG: f"{tmp_path}/pages"}
    )
    warehouse.run_jobs(
        spark, [traffic.bounces, monitors.unique_views], storage, REPLAY_SETTINGS
    )
    for topic, devices in ((layout.BOUNCES, "aac"), (monitors.UNIQUE_VIEWS, "abbcc")):
        records = read_json_records(storage.topic(topic).path)
        assert sorted(record["common"]["mid"] for record in records) == list(devices)


def test_plain_text_archive_replays_through_log_split_and_resumes(spark, tmp_path):
    archive_dir = tmp_path / "archive"
    archive_dir.mkdir()
    storage = Layout(
        f"{tmp_path}/out", f"{tmp_path}/state", {logs.ARCHIVE: str(archive_dir)}
    )
    entry_view = make_log_line("a", 1_000)
    next_view = make_log_line("a", 2_000, "home")
    (archive_dir / "app.2024-02-20.0.log").write_text(f"{entry_view}\n\n{entry_view}\n")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "50"}):
        logs.archive_import.run(
            spark, storage, replace(REPLAY_SETTINGS, mode=Mode.DRAIN)
        )
    (archive_dir / "app.2024-02-20.1.log").write_text(f"{next_view}\n")
    (archive_dir / "app.2024-02-21.0.log").write_text(
        '{"common":{"mid":"a"},"start":{},"ts":5}\n'
    )
    warehouse.run_jobs(spark, warehouse.ARCHIVE_JOBS, storage, REPLAY_SETTINGS)

    day1, day2 = date(2024, 2, 20), date(2024, 2, 21)
    assert values(warehouse.reconcile_archive_lines(spark, storage)) == [
        (day1, 1, "page", "a", 1_000, False, True, True, False),
        (day1, 2, "invalid", None, None, False, False, False, False),
        (day1, 3, "page", "a", 1_000, False, False, False, True),
        (day1, 4, "page", "a", 2_000, False, False, False, False),
        (day2, 1, "start", "a", 5, True, False, False, False),
    ]
    rejected_df = storage.quarantine(logs.log_split.name).read(spark)
    assert values(rejected_df.select(*logs.decode_archive_position(), "message")) == [
        (day1, 2, "")
    ]


@pytest.mark.parametrize(
    "stream, batch",
    [
        (replays.log_split, layers.split_logs),
        (replays.bounces, layers.bounces),
        (replays.daily_visitors, layers.daily_visitors),
        (replays.visitor_stats, layers.visitor_stats),
        (replays.payment_wide, layers.payment_wide),
    ],
    ids=lambda plan: plan.__name__,
)
def test_streaming_matches_batch_for_pre_epoch_and_far_future_timestamps(
    spark, tmp_path, stream, batch
):
    timestamps = [
        times.MIN_EPOCH_MS,
        -DAY_MS - 1,
        -1_000,
        0,
        MIDNIGHT_MS,
        times.MAX_EPOCH_MS,
        9 * 10**18,
    ]
    pages = [view(seq, ts) for seq, ts in enumerate(timestamps)]
    facts = [
        {"id": row_id, "order_id": row_id, "create_time": f"{year}-12-31 23:59:59"}
        for row_id, year in enumerate(["0001", "1969", "9999"])
    ]
    history_dir = write_history(
        tmp_path,
        page_log=pages,
        ods_log=[make_message(page["seq"], page) for page in pages],
        **dict.fromkeys(["order_info", "order_detail", "payment_info"], facts),
    )
    stream_rows = values(stream(spark, history_dir))
    assert stream_rows == values(batch(spark, history_dir))
    assert len(stream_rows) == len(facts if stream is replays.payment_wide else pages)


def test_future_dated_payment_is_counted_by_default(spark, tmp_path):
    payments = [
        {"id": 1, "create_time": f"{year}-01-01 00:00:00"} for year in (2024, 2999)
    ]
    history_dir = write_history(tmp_path, payment_info=payments)
    storage = replays.replay(
        spark, history_dir, revenue.payment_summary, settings=Settings(Mode.DRAIN)
    )
    assert values(
        revenue.get_payment_summary_table(storage).read(spark), "payment_ct"
    ) == [1, 1]


def test_replay_state_size_is_bounded_by_lateness_not_history_length(spark, tmp_path):
    hours, views_per_hour = 10, 30
    for hour in range(hours):
        # Every file has one view that is an hour late.
        timestamps = [
            MIDNIGHT_MS + (hour - (n == 0)) * HOUR_MS + n for n in range(views_per_hour)
        ]
        pages = [
            view(100 * hour + n, ts, mid=str(n)) for n, ts in enumerate(timestamps)
        ]
        write_rows(
            path := f"{tmp_path}/page_log.parquet/{hour}.parquet",
            schemas.PAGE_EVENT,
            pages,
        )
        os.utime(path, (1_000 + hour, 1_000 + hour))
    storage = replays.build_history_layout(spark, str(tmp_path), [traffic.bounces])
    settings = replace(
        REPLAY_SETTINGS, batch_bytes=os.path.getsize(path), hold_ms=60_000
    )
    row_tracking_conf = {
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
    }
    with configured(spark, row_tracking_conf):
        (query,) = traffic.bounces.start(spark, storage, settings)
        await_all([query])
        traffic.bounces.run(spark, storage, settings)
    state_row_counts = [
        batch.stateOperators[0].numRowsTotal for batch in query.recentProgress
    ]
    # Each view is buffered in two windows, and state holds at most three hours of views.
    assert (
        len(state_row_counts) >= hours
        and max(state_row_counts) <= 2 * 3 * views_per_hour
    )
    assert (
        len(read_json_records(storage.topic(layout.BOUNCES).path))
        == hours * views_per_hour
    )


def test_removes_duplicate_in_older_file_than_original(spark, tmp_path):
    older_views = [view(200, MIDNIGHT_MS), view(201, MIDNIGHT_MS + 1)]
    newer_views = [view(100, MIDNIGHT_MS), view(101, MIDNIGHT_MS + 2)]
    for n, pages in enumerate([older_views, newer_views]):
        write_rows(
            path := f"{tmp_path}/page_log.parquet/{n}.parquet",
            schemas.PAGE_EVENT,
            pages,
        )
        os.utime(path, (1_000 + n, 1_000 + n))
    settings = replace(REPLAY_SETTINGS, batch_bytes=os.path.getsize(path))
    storage = replays.replay(
        spark, str(tmp_path), monitors.unique_views, settings=settings
    )
    deduplicated_df = storage.topic(monitors.UNIQUE_VIEWS).read(
        spark, schemas.PAGE_EVENT
    )
    assert values(deduplicated_df, "seq") == [100, 101, 201]


def test_only_skewed_orders_are_salted(spark, tmp_path):
    time_field = {"create_time": format_timestamp(MIDNIGHT_MS)}
    lines = [{"id": n, "order_id": min(n, 2), **time_field} for n in range(12)]
    history_dir = write_history(tmp_path, order_info=lines[:3], order_detail=lines)
    storage = replays.build_history_layout(spark, history_dir, [trade.order_wide])
    (query,) = trade.order_wide.start(
        spark, storage, Settings(Mode.DRAIN, hot_order_lines=2)
    )
    await_all([query])
    assert (
        query.recentProgress[0].stateOperators[0].numRowsUpdated
        == len(lines) + 1 + 1 + 5
    )
    assert len(read_json_records(storage.topic(layout.ORDER_WIDE).path)) == len(lines)


def test_log_split_validates_each_message_once_for_all_branches(
    spark, tmp_path, capsys
):
    history_dir = write_history(tmp_path, ods_log=[make_message(1, view(1, 0))])
    storage = replays.build_history_layout(spark, history_dir, [logs.log_split])
    with configured(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}):
        (query,) = logs.log_split.start(spark, storage, Settings(Mode.DRAIN))
        await_all([query])
    query.explain()
    assert capsys.readouterr().out.count("parseJson") == 1


def test_dates_window_labels_and_timestamp_parsing_use_configured_time_zones(
    spark, tmp_path
):
    local_midnight = MIDNIGHT_MS - 8 * HOUR_MS
    time_field = {"create_time": "2024-02-27 09:00:00"}
    history_dir = write_history(
        tmp_path,
        page_log=[
            view(n, local_midnight + ms) for n, ms in enumerate([-1, 0, 9 * HOUR_MS])
        ],
        order_info=[{"id": 1, **time_field}],
        order_detail=[{"id": 1, "order_id": 1, "sku_id": 1, **time_field}],
    )
    time_zone_conf = {
        times.SHOP_ZONE_SETTING: "Asia/Shanghai",
        times.WRITTEN_ZONE_SETTING: "Asia/Tokyo",
    }
    with configured(spark, time_zone_conf):
        for plan in (layers.daily_visitors, replays.daily_visitors):
            visitors = values(plan(spark, history_dir), "seq", "dt")
            assert visitors == [(0, date(2024, 2, 26)), (1, date(2024, 2, 27))]
        stats = values(layers.product_stats(spark, history_dir), "stt", "ts")
    assert stats == [("2024-02-27 08:00:00", MIDNIGHT_MS)]


def test_business_days_with_daylight_saving(spark, tmp_path):
    # In Berlin, 31 March 2024 runs from 23:00 UTC the day before to 22:00 UTC.
    timestamps = [
        "03-30 22:59:59",
        "03-30 23:00:00",
        "03-31 21:59:59",
        "03-31 22:00:00",
    ]
    orders = [
        {
            "id": n,
            "user_id": 1,
            "total_amount": Decimal(10**n),
            "create_time": f"2024-{timestamp}",
        }
        for n, timestamp in enumerate(timestamps)
    ]
    history_dir = write_history(tmp_path, order_info=orders * 2)
    daily_df = replays.shop_days(spark, history_dir, "Europe/Berlin")
    assert values(daily_df, "dt", "order_ct", "buyer_ct", "order_amount") == [
        (date(2024, 3, 30), 1, 1, 1),
        (date(2024, 3, 31), 2, 1, 110),
        (date(2024, 4, 1), 1, 1, 1_000),
    ]
