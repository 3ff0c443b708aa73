"""Test running jobs with live watermark delays: what they emit, when, and which updates they pick up."""

import json
import os
import time
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest

from tests.awkward_shop import DAY_MS, MIDNIGHT_MS, format_timestamp
from tests.support import read_json_records, make_message, values, view, write_rows
from tillhouse import schemas
from tillhouse.plans.replays import REPLAY_SETTINGS
from tillhouse.session import configured
from tillhouse.sources import jdbc, stored
from tillhouse.streaming import layout
from tillhouse.streaming.jobs import logs, monitors, revenue, trade, traffic
from tillhouse.streaming.layout import Layout
from tillhouse.streaming.runtime import Mode, Settings

NOON_MS = MIDNIGHT_MS - DAY_MS // 2
INPUT_SCHEMAS = {
    **stored.SCHEMAS,
    layout.COLLECTED_LOG: schemas.RAW_MESSAGE,
    layout.PAGE_LOG: schemas.PAGE_EVENT,
    layout.ORDERS: schemas.ORDER,
    layout.ORDER_LINES: schemas.ORDER_LINE,
    layout.PAYMENTS: schemas.PAYMENT,
    layout.ORDER_WIDE: schemas.ORDER_WIDE,
    layout.PRODUCT_STATS_TOPIC: schemas.PRODUCT_STATS,
}


class StreamingHarness:
    """Run streaming jobs on a temporary storage layout while a test writes to their inputs."""

    def __init__(self, spark, base_dir):
        self.spark, self.folder = spark, base_dir
        self.queries, self.numbers = [], count()
        self.database = self.dimension_database = None

    def prepare(self, *jobs):
        output_names = {name for job in jobs for name in job.writes}
        inputs = {
            name: f"{self.folder}/{name}.parquet"
            for name in INPUT_SCHEMAS.keys() - output_names
        }
        for path in inputs.values():
            os.makedirs(path, exist_ok=True)
        databases = self.database, self.dimension_database
        self.where = Layout(
            f"{self.folder}/out", f"{self.folder}/state", inputs, *databases
        )

    @contextmanager
    def running(self, *jobs, **options):
        self.prepare(*jobs)
        settings = Settings(
            interval="0 seconds", as_of=REPLAY_SETTINGS.as_of, **options
        )
        self.queries = [
            q for job in jobs for q in job.start(self.spark, self.where, settings)
        ]
        try:
            yield
        finally:
            for query in self.queries:
                query.stop()

    def send(self, name, *rows):
        write_rows(f"{self.folder}/draft", INPUT_SCHEMAS[name], list(rows))
        os.rename(
            f"{self.folder}/draft",
            f"{self.where.path(name)}/{next(self.numbers)}.parquet",
        )
        for query in self.queries:
            query.processAllAvailable()

    def topic(self, name):
        return read_json_records(self.where.topic(name).path)

    def positions(self, topic):
        return values(
            self.where.topic(topic).read(self.spark, schemas.PAGE_EVENT), "seq"
        )

    def rejected(self, job, *columns):
        return values(self.where.quarantine(job.name).read(self.spark), *columns)


@pytest.fixture
def bench(spark, tmp_path):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield StreamingHarness(spark, tmp_path)


def fact(row_id, ms, **fields):
    return {"id": row_id, "create_time": format_timestamp(ms), **fields}


def line(line_id, order_id, ms, amount="1.00"):
    return fact(
        line_id, ms, order_id=order_id, sku_id=1, split_total_amount=Decimal(amount)
    )


def test_archive_stores_raw_messages_partitioned_by_arrival_date(bench):
    # Synthetic malformed messages.
    messages = ["  padded ", "", '{"cut', "é😀", "é😀", None]
    with bench.running(logs.log_archive):
        bench.send(
            layout.COLLECTED_LOG,
            *[make_message(seq, text) for seq, text in enumerate(messages)],
        )
        bench.send(
            layout.COLLECTED_LOG,
            make_message(9, "next", datetime(2024, 2, 21, tzinfo=UTC)),
        )
    part_files = Path(bench.where.path(logs.ARCHIVE)).glob("dt=*/part-*")
    assert {part.parent.name: part.read_text() for part in part_files} == {
        "dt=2024-02-20": '  padded \n\n{"cut\né😀\né😀\n',
        "dt=2024-02-21": "next\n",
    }
    forwarded_df = bench.where.topic(layout.RAW_LOG).read_messages(bench.spark)
    assert values(forwarded_df, "seq", "message") == [
        *enumerate(messages[:-1]),
        (9, "next"),
    ]


def test_log_split_preserves_all_fields_and_flattens_displays(bench):
    common = {"mid": "m", "is_new": 1, "net": "cell"}
    page = {
        "common": common,
        "page": {"page_id": "home"},
        "ts": NOON_MS + 1,
        "seq": {"own": [0.1]},
    }
    page["displays"] = [{"item": 7, "order": 1, "badge": "new"}, None]
    launch = {
        "common": common,
        "start": {},
        "page": {},
        "displays": [{}],
        "ts": str(NOON_MS),
    }
    with bench.running(logs.log_split):
        bench.send(
            layout.RAW_LOG,
            make_message(1, page),
            make_message(2, "ping"),
            make_message(3, {"ts": 1}),
        )
        bench.send(layout.RAW_LOG, make_message(4, launch))
        assert bench.topic(layout.PAGE_LOG) == []
        bench.send(
            layout.RAW_LOG,
            make_message(5, {"common": {"mid": "other"}, "ts": NOON_MS + 9_000}),
        )

    returning_common = {**common, "is_new": "0"}
    assert bench.topic(layout.START_LOG) == [
        {**launch, "common": returning_common | {"is_new": "1"}, "_seq": 4}
    ]
    assert bench.topic(layout.PAGE_LOG) == [
        {**page, "common": returning_common, "_seq": 1}
    ]
    context = {**returning_common, "ts": NOON_MS + 1, "page_id": "home", "_seq": 1}
    assert bench.topic(layout.DISPLAY_LOG) == [
        {**page["displays"][0], **context, "_slot": 1},
        {**context, "_slot": 2},
    ]
    assert bench.rejected(logs.log_split) == [
        (2, "malformed", "ping"),
        (3, "no_device", '{"ts": 1}'),
    ]


def test_log_split_restores_device_state_after_restart(bench):
    def make_visit(seq, mid, ts):
        return make_message(
            seq, {"common": {"mid": mid, "is_new": "1"}, "page": {}, "ts": ts}
        )

    with bench.running(logs.log_split):
        bench.send(
            layout.RAW_LOG,
            make_visit(1, "a", NOON_MS),
            make_visit(2, "b", NOON_MS + 60_000),
        )
    with bench.running(logs.log_split):
        bench.send(
            layout.RAW_LOG,
            make_visit(3, "a", NOON_MS + DAY_MS),
            make_visit(4, "c", NOON_MS + 2 * DAY_MS),
        )
    is_new_by_seq = {
        record["_seq"]: record["common"]["is_new"]
        for record in bench.topic(layout.PAGE_LOG)
    }
    assert is_new_by_seq == {1: "1", 2: "1", 3: "0"}


def test_daily_visitors_emits_earliest_view_within_seconds(bench):
    with bench.running(traffic.daily_visitors):
        bench.send(
            layout.PAGE_LOG,
            view(1, NOON_MS + 4_000),
            view(2, None),
            view(3, NOON_MS, mid=None),
        )
        bench.send(layout.PAGE_LOG, view(4, NOON_MS + 2_000))
        bench.send(layout.PAGE_LOG, view(5, NOON_MS + 10_000))
        assert bench.positions(layout.DAILY_VISITORS) == [4]
        bench.send(
            layout.PAGE_LOG, view(6, MIDNIGHT_MS - 2_000), view(7, MIDNIGHT_MS + 1_000)
        )
        bench.send(layout.PAGE_LOG, view(8, MIDNIGHT_MS + 60_000))
    assert bench.positions(layout.DAILY_VISITORS) == [4, 7]
    assert bench.rejected(traffic.daily_visitors, "seq", "verdict") == [
        (2, "no_time"),
        (3, "no_device"),
    ]


def test_bounces_are_emitted_when_other_devices_advance_watermark(bench):
    with bench.running(traffic.bounces):
        entry_views = [
            view(seq, NOON_MS + 4_000, mid) for seq, mid in enumerate("abcd")
        ]
        bench.send(layout.PAGE_LOG, *entry_views)
        bench.send(layout.PAGE_LOG, view(10, NOON_MS + 11_000, "other", after="home"))
        assert bench.positions(layout.BOUNCES) == []
        bench.send(
            layout.PAGE_LOG,
            view(11, NOON_MS + 8_999, "a", after="home"),
            view(12, NOON_MS + 9_000, "b", after="home"),
            view(13, NOON_MS + 8_500, "c"),
            view(14, NOON_MS + 13_499, "c", after="home"),
        )
        assert bench.positions(layout.BOUNCES) == [1, 2, 3]
        bench.send(layout.PAGE_LOG, view(15, NOON_MS + 60_000, "other", after="home"))
    assert bench.positions(layout.BOUNCES) == [1, 2, 3]


def test_future_event_is_quarantined_without_advancing_watermark(bench):
    next_year_ms = int(time.time() * 1000) + 365 * DAY_MS
    with bench.running(traffic.bounces, max_lead_ms=60_000):
        for seq, ts in enumerate([next_year_ms, NOON_MS, NOON_MS + 60_000]):
            bench.send(layout.PAGE_LOG, view(seq, ts))
    assert bench.positions(layout.BOUNCES) == [1]
    assert bench.rejected(traffic.bounces, "seq", "verdict") == [(0, "future")]


def test_restart_rejects_settings_incompatible_with_existing_state(bench):
    bench.prepare(trade.order_wide)
    trade.order_wide.run(bench.spark, bench.where, Settings(Mode.DRAIN))
    with pytest.raises(ValueError, match="started with join_spread=1"):
        trade.order_wide.run(
            bench.spark, bench.where, Settings(Mode.DRAIN, join_spread=8)
        )


def test_closed_window_is_written_once_and_late_rows_are_quarantined(bench):
    def make_search(seq, ts):
        return view(seq, ts, page_id="good_list", item="Red red ring")

    with bench.running(traffic.search_keywords):
        assert bench.spark.sql(f"SELECT page.item FROM {layout.PAGE_LOG}").isStreaming
        bench.send(
            layout.PAGE_LOG, make_search(1, NOON_MS), make_search(2, NOON_MS + 9_999)
        )
        bench.send(layout.PAGE_LOG, make_search(3, NOON_MS + 20_000))
        bench.send(layout.PAGE_LOG, make_search(4, NOON_MS + 1))
    stats_df = bench.where.read_summary(bench.spark, layout.KEYWORD_STATS)
    assert values(stats_df, "stt", "keyword", "ct") == [
        (format_timestamp(NOON_MS), "red", 2),
        (format_timestamp(NOON_MS), "ring", 2),
    ]
    assert bench.rejected(traffic.search_keywords, "seq", "verdict") == [(4, "late")]


def test_every_order_line_is_aggregated_or_quarantined_as_late(bench):
    def make_wide_row(line_id, ms):
        amount = Decimal(10**line_id)
        return {
            "detail_id": line_id,
            "create_time": format_timestamp(ms),
            "split_total_amount": amount,
        }

    with bench.running(trade.province_stats):
        bench.send(
            layout.ORDER_WIDE,
            make_wide_row(0, NOON_MS),
            make_wide_row(1, NOON_MS + 14_000),
        )
        # The watermark is at nine seconds: the first window has closed, the second is still open.
        bench.send(
            layout.ORDER_WIDE,
            make_wide_row(2, NOON_MS + 4_000),
            make_wide_row(3, NOON_MS + 5_000),
        )
        bench.send(layout.ORDER_WIDE, make_wide_row(4, NOON_MS + 60_000))
    stats_df = bench.where.read_summary(bench.spark, layout.PROVINCE_STATS)
    assert values(stats_df, "order_amount") == [1, 10, 1_000]
    ((reason, message),) = bench.rejected(trade.province_stats, "verdict", "message")
    assert (reason, json.loads(message)["detail_id"]) == ("late", 2)


def test_product_stats_can_wait_for_a_lagging_input(bench):
    with bench.running(trade.product_stats, wait_for_all=True):
        bench.send(
            layout.PAGE_LOG, view(1, NOON_MS + DAY_MS, page_id="good_detail", item="1")
        )
        bench.send(
            layout.ORDER_WIDE,
            {"order_id": 1, "sku_id": 1, "create_time": format_timestamp(NOON_MS)},
        )
    trade.product_stats.run(
        bench.spark, bench.where, Settings(Mode.FINAL, wait_for_all=True)
    )
    stats_df = bench.where.read_summary(bench.spark, layout.PRODUCT_STATS)
    assert values(stats_df, "click_ct", "order_ct") == [(0, 1), (1, 0)]


def test_product_keywords_upserts_totals_and_preserves_search_rows(bench):
    def make_click_stats(sku_name, click_ct):
        window = {
            "stt": format_timestamp(NOON_MS),
            "edt": format_timestamp(NOON_MS + 5_000),
        }
        return {
            **window,
            "sku_name": sku_name,
            "click_ct": click_ct,
            "order_ct": 0,
            "cart_ct": 0,
        }

    bench.database = jdbc.get_default_database(bench.spark)
    columns_ddl = ", ".join(
        f"{name} VARCHAR(19)" for name in ("stt", "edt", "keyword", "source")
    )
    bench.database.create_table(
        bench.spark, layout.KEYWORD_STATS, f"{columns_ddl}, ct BIGINT, ts BIGINT"
    )
    with bench.running(traffic.search_keywords, trade.product_keywords):
        searches = [
            view(n, NOON_MS + n * 60_000, page_id="good_list", item="red")
            for n in (0, 1)
        ]
        bench.send(layout.PAGE_LOG, *searches)
        bench.send(layout.PRODUCT_STATS_TOPIC, make_click_stats("red cup", 2))
        bench.send(layout.PRODUCT_STATS_TOPIC, make_click_stats("Red", 3))
    for stats_df in (
        bench.where.read_summary(bench.spark, layout.KEYWORD_STATS),
        bench.where.database_table(layout.KEYWORD_STATS).read(bench.spark),
    ):
        assert values(stats_df, "keyword", "source", "ct") == [
            ("cup", "click", 2),
            ("red", "click", 5),
            ("red", "search", 1),
        ]


def test_dimensions_can_be_loaded_over_jdbc(bench):
    database = bench.dimension_database = jdbc.get_default_database(bench.spark)
    for table, columns in {
        "user_info": "gender birthday",
        "sku_info": "sku_name price spu_id tm_id category3_id",
        "base_province": "name area_code iso_code iso_3166_2",
        "spu_info": "spu_name",
        "base_trademark": "tm_name",
        "base_category3": "name",
    }.items():
        columns_ddl = ", ".join(
            f"{name} VARCHAR(20)" for name in ["id", *columns.split()]
        )
        database.create_table(bench.spark, f"dim_{table}", columns_ddl)
    database.execute(
        bench.spark,
        "INSERT INTO dim_sku_info VALUES ('1', 'cup', '2.50', '', '5', '')",
        "INSERT INTO dim_base_trademark VALUES ('5', 'Brand')",
    )
    with bench.running(trade.order_wide):
        bench.send(layout.ORDERS, fact(1, NOON_MS))
        bench.send(layout.ORDER_LINES, line(1, 1, NOON_MS))
        database.execute(bench.spark, "UPDATE dim_sku_info SET sku_name = 'mug'")
        bench.send(layout.ORDER_LINES, line(2, 1, NOON_MS))
    order_wide_df = bench.where.topic(layout.ORDER_WIDE).read(
        bench.spark, schemas.ORDER_WIDE
    )
    assert values(order_wide_df, "detail_id", "sku_name", "order_price", "tm_name") == [
        (1, "cup", Decimal("2.50"), "Brand"),
        (2, "mug", Decimal("2.50"), "Brand"),
    ]


def test_join_state_expires_and_invalid_timestamps_are_quarantined(bench):
    with bench.running(trade.order_wide):
        for order_id, ms in enumerate([NOON_MS, NOON_MS + 3_600_000]):
            bench.send(layout.ORDERS, fact(order_id, ms))
            bench.send(layout.ORDER_LINES, line(order_id, order_id, ms))
        bench.send(layout.ORDERS, {"id": 9, "create_time": "soon"})
        progress = bench.queries[0].recentProgress
    assert sum(batch.stateOperators[0].numRowsRemoved for batch in progress) >= 2
    assert len(bench.topic(layout.ORDER_WIDE)) == 2
    assert bench.rejected(trade.order_wide, "message") == [
        '{"id":9,"create_time":"soon"}'
    ]


def test_brand_revenue_is_visible_before_the_day_ends(bench):
    with bench.running(revenue.brand_revenue):
        table = revenue.get_brand_revenue_table(bench.where)
        bench.send("sku_info", {"id": 1, "tm_id": 5})
        bench.send(layout.ORDER_LINES, line(1, 1, NOON_MS, "10.00"))
        assert values(table.read(bench.spark), "tm_id", "amount") == [
            (5, Decimal("10.00"))
        ]
        bench.send(layout.ORDER_LINES, line(2, 1, NOON_MS, "0.05"))
        assert values(table.read(bench.spark), "tm_id", "amount") == [
            (5, Decimal("10.05"))
        ]


def test_unpaid_order_is_flagged_once_its_deadline_has_passed(bench):
    def advance_event_time(ms):
        bench.send(layout.ORDERS, fact(ms, ms))
        bench.send(layout.PAYMENTS, fact(ms, ms, order_id=ms))

    with bench.running(revenue.unpaid_orders):
        bench.send(layout.ORDERS, fact(1, NOON_MS), fact(1, NOON_MS), fact(2, NOON_MS))
        advance_event_time(NOON_MS + 2_699_000)
        assert bench.topic(revenue.UNPAID_ORDERS) == []
        bench.send(layout.PAYMENTS, fact(1, NOON_MS + 2_700_000, order_id=2))
        advance_event_time(NOON_MS + 2_720_000)
    assert [record["order_id"] for record in bench.topic(revenue.UNPAID_ORDERS)] == [1]


def test_late_events_are_routed_intact_to_side_output(bench):
    with bench.running(monitors.late_data):
        bench.send(
            layout.PAGE_LOG,
            view(1, NOON_MS + 7_999),
            view(2, NOON_MS),
            view(3, NOON_MS + 8_000),
        )
        bench.send(layout.PAGE_LOG, view(4, NOON_MS + 4_999, mid="slow"))
    assert [record["common"] for record in bench.topic(monitors.LATE_EVENTS)] == [
        {"mid": "slow"}
    ]


def test_rate_limited_final_run_closes_sessions_only_after_last_batch(bench):
    bench.prepare(monitors.gap_sessions)
    for seq, minutes in enumerate([0, 60, 30, 91]):
        bench.send(layout.PAGE_LOG, view(seq, NOON_MS + minutes * 60_000))
    settings = Settings(Mode.FINAL, disorder="1 day", batch_limit=1)
    monitors.gap_sessions.run(bench.spark, bench.where, settings)
    assert values(
        monitors.get_visits_table(bench.where).read(bench.spark), "pv_ct"
    ) == [1, 3]
