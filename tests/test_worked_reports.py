"""Tests for aggregates and reports on a small synthetic dataset with hand-computed results."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tests.awkward_shop import DAY_MS, MIDNIGHT_MS, format_timestamp
from tests.support import make_cdc_message, make_message, values, write_history
from tillhouse import schemas
from tillhouse.plans import layers
from tillhouse.reports import audits, buyers, journeys, sales, search, traffic

ONE, TWO = date(2024, 2, 27), date(2024, 2, 28)
T0, T5, T10, NEXT_DAY = (
    format_timestamp(MIDNIGHT_MS + ms) for ms in (0, 5_000, 10_000, DAY_MS)
)


def make_page_event(
    seq, offset_ms, mid, page_id, last_page_id=None, item=None, dwell=None, shows=()
):
    device_fields = {"a": {"uid": "1", "ch": "web"}, "b": {"uid": "1", "ch": "app"}}[
        mid
    ]
    return {
        "seq": seq,
        "ts": MIDNIGHT_MS + offset_ms,
        "common": {"mid": mid, "ar": "n", **device_fields},
        "page": {
            "page_id": page_id,
            "last_page_id": last_page_id,
            "item": item,
            "during_time": dwell,
        },
        "displays": [
            {"item": sku, "item_type": "sku_id", "display_order": 1} for sku in shows
        ],
    }


def fact(row_id, seconds, **fields):
    amounts = {
        name: Decimal(value) for name, value in fields.items() if "amount" in name
    }
    return {
        "id": row_id,
        "create_time": format_timestamp(MIDNIGHT_MS + 1000 * seconds),
        **fields,
        **amounts,
    }


def make_status_change(seq, seconds, status):
    envelope = {
        "database": "shop",
        "table": "order_info",
        "type": "update",
        "ts": seconds,
    }
    return make_message(seq, {**envelope, "data": {"id": 1, "order_status": status}})


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    arrival_time = datetime.fromtimestamp(MIDNIGHT_MS / 1000, UTC)
    return write_history(
        tmp_path_factory.mktemp("shop"),
        page_log=[
            make_page_event(
                1,
                1_000,
                "a",
                "good_list",
                item="Red 茶杯",
                dwell=100,
                shows=["1", "2", "1"],
            ),
            make_page_event(
                2, 2_000, "a", "good_detail", "good_list", item="1", dwell=20
            ),
            make_page_event(3, 3_000, "b", "good_list", item="茶杯", dwell=3),
            make_page_event(4, 6_000, "a", "cart", "good_detail"),
            make_page_event(5, DAY_MS, "a", "good_list", item="茶杯", dwell=7),
        ],
        order_info=[
            fact(
                1,
                1,
                user_id=1,
                province_id=1,
                total_amount=30,
                original_total_amount=30,
            ),
            fact(
                2,
                4,
                user_id=2,
                province_id=1,
                total_amount=10,
                original_total_amount=12,
            ),
            fact(
                3,
                86_400,
                user_id=1,
                province_id=9,
                total_amount=5,
                original_total_amount=5,
            ),
        ],
        order_detail=[
            fact(1, 1, order_id=1, sku_id=1, sku_num=1, split_total_amount=10),
            fact(2, 9, order_id=1, sku_id=1, sku_num=2, split_total_amount=20),
            fact(3, 4, order_id=2, sku_id=1, sku_num=1, split_total_amount=10),
            fact(4, 86_400, order_id=3, sku_id=7, sku_num=1, split_total_amount=5),
        ],
        payment_info=[
            fact(1, 11, order_id=1, total_amount=30, payment_type="card"),
            fact(2, 3_004, order_id=2, total_amount=10, payment_type="card"),
        ],
        sku_action=[
            fact(1, 2, topic="favor", sku_id=1),
            fact(1, 0, topic="cart", sku_id=1, user_id=1, sku_num=3),
            fact(2, 3, topic="cart", sku_id=1, user_id=1, sku_num=4),
            *[
                fact(n, 12, topic="refund", sku_id=1, order_id=1, refund_amount=2)
                for n in (1, 2)
            ],
            *[
                fact(n, 13, topic="comment", sku_id=1, appraise=f"120{n}")
                for n in (2, 3, 4, 5)
            ],
        ],
        user_info=[{"id": 1, "gender": "F", "birthday": "1990-06-01"}],
        sku_info=[
            {"id": 1, "sku_name": "red cup", "price": Decimal(9)}
            | {"spu_id": 2, "tm_id": 3, "category3_id": 4},
            {"id": 2, "tm_id": 8},
        ],
        base_dim=[
            {
                "id": 1,
                "dim": "province",
                "name": "North",
                "area_code": "01",
                "iso_3166_2": "XN",
            },
            {"id": 2, "dim": "spu", "name": "Cup"},
            {"id": 3, "dim": "trademark", "name": "Brand"},
            {"id": 4, "dim": "category3", "name": "Kitchen"},
        ],
        ods_log=[
            make_message(
                lag, {"common": {"mid": "a"}, "ts": MIDNIGHT_MS - lag}, arrival_time
            )
            for lag in (10, 3_000, 25_000)
        ],
        ods_db=[
            *[
                make_status_change(1, 5, "new"),
                make_status_change(2, 9, "new"),
                make_status_change(3, 65, "paid"),
            ],
            make_cdc_message(4, "t", x=[]),
        ],
    )


ALL_COLUMNS = ""
PRODUCT_COLUMNS = "sku_name spu_name tm_name category3_name"
CUP_PRODUCT = (9, "red cup", "Cup", "Brand", "Kitchen")
REPORT_CASES = [
    (
        layers.visitor_measures,
        "ch uv_ct pv_ct sv_ct uj_ct dur_sum",
        [("app", 0, 0, 0, 1, 0), ("app", 0, 1, 1, 0, 3), ("app", 1, 0, 0, 0, 0)]
        + [("web", 0, 0, 0, 1, 0), ("web", 0, 1, 0, 0, 0), ("web", 0, 1, 0, 0, 20)]
        + [
            ("web", 0, 1, 1, 0, 7),
            ("web", 0, 1, 1, 0, 100),
            *[("web", 1, 0, 0, 0, 0)] * 2,
        ],
    ),
    (
        layers.visitor_stats,
        "stt ch uv_ct pv_ct sv_ct uj_ct dur_sum",
        [(T0, "app", 1, 1, 1, 1, 3), (T0, "web", 1, 2, 1, 0, 120)]
        + [(T5, "web", 0, 1, 0, 0, 0), (NEXT_DAY, "web", 1, 1, 1, 1, 7)],
    ),
    (
        layers.order_wide,
        f"detail_id user_gender user_age province_name province_3166_2_code order_price {PRODUCT_COLUMNS}",
        [
            (1, "F", 33, "North", "XN", *CUP_PRODUCT),
            (2, "F", 33, "North", "XN", *CUP_PRODUCT),
        ]
        + [(3, None, None, "North", "XN", *CUP_PRODUCT), (4, "F", 33, *[None] * 7)],
    ),
    (
        layers.province_stats,
        "stt province_id province_name area_code order_amount order_count",
        [(T0, 1, "North", "01", 40, 2), (NEXT_DAY, 9, None, None, 5, 1)],
    ),
    (
        layers.product_stats,
        f"stt sku_id {' '.join(schemas.PRODUCT_MEASURES)} sku_price {PRODUCT_COLUMNS}",
        [
            (T0, 1, 2, 1, 1, 2, 4, 40, 2, 0, 0, 0, 0, 0, 0, *CUP_PRODUCT),
            (T0, 2, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, *[None] * 5),
            (T10, 1, 0, 0, 0, 0, 0, 0, 0, 30, 1, 1, 4, 4, 2, *CUP_PRODUCT),
            (NEXT_DAY, 7, 0, 0, 0, 0, 1, 5, 1, 0, 0, 0, 0, 0, 0, *[None] * 5),
        ],
    ),
    (
        traffic.hourly_new_returning,
        "visitor_type device_ct pv_ct sv_ct uj_ct bounce_rate mean_dwell_ms",
        [("new", 2, 4, 2, 1, 0.5, 41), ("returning", 1, 1, 1, 1, 1, 7)],
    ),
    (traffic.retention_cohorts, ALL_COLUMNS, [(ONE, 0, 2, 2, 1), (ONE, 1, 2, 1, 0.5)]),
    (
        traffic.rolling_active_devices,
        ALL_COLUMNS,
        [(ONE, "n", 2, 2, 1), (TWO, "n", 1, 2, 0.5)],
    ),
    (
        traffic.identity_groups,
        ALL_COLUMNS,
        [("a", False, "a", 2, 1), ("b", False, "a", 2, 1)],
    ),
    (
        traffic.visitor_cube,
        "dt ch pv_ct sv_ct device_ct dur_sum",
        [(ONE, None, 4, 2, 2, 123)] * 8
        + [(ONE, "app", 1, 1, 1, 3)] * 8
        + [(ONE, "web", 3, 1, 1, 120)] * 8
        + [(TWO, None, 1, 1, 1, 7)] * 8
        + [(TWO, "web", 1, 1, 1, 7)] * 8,
    ),
    (
        journeys.entry_sessions,
        "first_seq mid exit_page pv_ct dur_sum",
        [
            (1, "a", "cart", 3, 120),
            (3, "b", "good_list", 1, 3),
            (5, "a", "good_list", 1, 7),
        ],
    ),
    (
        journeys.page_transitions,
        ALL_COLUMNS,
        [("cart", None, True, 1, 1), ("good_detail", "cart", False, 1, 1)]
        + [
            ("good_list", None, True, 2, 2 / 3),
            ("good_list", "good_detail", False, 1, 1 / 3),
        ],
    ),
    (
        journeys.top_session_paths,
        ALL_COLUMNS,
        [(1, "good_list", 2, 2), (2, "good_list>good_detail>cart", 1, 1)],
    ),
    (
        journeys.conversion_funnel,
        ALL_COLUMNS,
        [
            (ONE, "app", 1, 0, 0, 0, 0),
            (ONE, "web", 1, 1, 1, 0, 0),
            (TWO, "web", 1, 0, 0, 0, 0),
        ],
    ),
    (
        journeys.display_click_through,
        ALL_COLUMNS,
        [("good_list", None, 1, 3, 2, 2 / 3)],
    ),
    (
        sales.daily_province_ranking,
        ALL_COLUMNS,
        [
            (ONE, 1, "North", 2, 2, 40, 1, 1, 40, 40),
            (TWO, 9, None, 1, 1, 5, 1, 1, 5, 5),
        ],
    ),
    (
        sales.product_rollup,
        "depth category3_id line_ct order_ct sku_num amount",
        [(0, None, 4, 3, 5, 45)]
        + [
            (n, *row)
            for n in (1, 2, 3)
            for row in ((None, 1, 1, 1, 5), (4, 3, 2, 4, 40))
        ],
    ),
    (
        sales.top_skus_per_category,
        ALL_COLUMNS,
        [
            (ONE, 4, "Kitchen", 1, 1, "red cup", 40, 1),
            (TWO, None, None, 1, 7, None, 5, 1),
        ],
    ),
    (
        sales.sku_conversion,
        ALL_COLUMNS,
        [(1, 2, 1, 1, 2, 2, 2, 0.5, 2), (2, 1, 0, 0, 0, 0, 0, 0, None)],
    ),
    (
        sales.brand_refunds_reviews,
        ALL_COLUMNS,
        [(None, None, 5, 0, 0, 0, 0, None), (3, "Brand", 40, 4, 4, 2, 0.1, 0.5)],
    ),
    (
        buyers.buyer_demographics,
        ALL_COLUMNS,
        [(None, "F", 30, 1, 1, 5), (4, None, None, 1, 1, 10), (4, "F", 30, 1, 1, 30)],
    ),
    (
        buyers.payment_latency,
        ALL_COLUMNS,
        [(ONE, "card", 2, 10, 3_000, 3_000, 1_505, 1)],
    ),
    (buyers.order_status_durations, ALL_COLUMNS, [("new", "paid", 1, 60, 60)]),
    (
        buyers.rfm_segments,
        ALL_COLUMNS,
        [(1, 2, 2, 35, 3, 3, 3), (2, 3, 1, 10, 1, 1, 1)],
    ),
    (buyers.cart_abandonment, "cart_id left_value", [(2, 36)]),
    (
        buyers.channel_attribution,
        "order_id touch_seq ch lag_ms",
        [(1, 1, "web", 0), (2, None, None, None), (3, 5, "web", 0)],
    ),
    (
        search.keyword_leaderboard,
        ALL_COLUMNS,
        [(ONE, 1, "杯", 2, 2, 0), (ONE, 2, "茶", 2, 2, 0), (ONE, 3, "red", 1, 1, 0)]
        + [(TWO, 1, "杯", 1, 1, 2), (TWO, 2, "茶", 1, 1, 2)],
    ),
    (
        search.keyword_supply_gaps,
        ALL_COLUMNS,
        [("red", 1, 1, 1), ("杯", 3, 0, None), ("茶", 3, 0, None)],
    ),
    (
        search.search_click_through,
        ALL_COLUMNS,
        [("red 茶杯", 1, 1, 1, 1), ("茶杯", 2, 0, 0, None)],
    ),
    (search.new_word_candidates, ALL_COLUMNS, [("茶杯", 3, 2, 2)]),
    (
        audits.join_loss_audit,
        ALL_COLUMNS,
        [("line", ONE, "joined", 3, 40), ("line", TWO, "joined", 1, 5)]
        + [("payment", ONE, "joined", 1, 30), ("payment", ONE, "too_late", 1, 10)],
    ),
    (audits.order_reconciliation, ALL_COLUMNS, [(2, 10, 1, 1, 2, 0, 0)]),
    (
        audits.dimension_orphans,
        ALL_COLUMNS,
        [("category3", 2, 1, 0, 0), ("province", 3, 0, 1, 1), ("sku", 4, 0, 1, 1)]
        + [("spu", 2, 1, 0, 0), ("trademark", 2, 0, 1, 1), ("user", 3, 0, 1, 1)],
    ),
    (
        audits.arrival_lag_profile,
        ALL_COLUMNS,
        [(ONE, None, 3, 3_000, 25_000, 25_000, 25_000, 1, 1)],
    ),
    (
        audits.payload_field_profile,
        ALL_COLUMNS,
        [
            ("order_info", "id", "number", 3, 1, 3),
            ("order_info", "order_status", "string", 3, 1, 3),
        ]
        + [("t", "x", "array", 1, 4, 4)],
    ),
]


@pytest.mark.parametrize(
    "plan, columns, rows",
    REPORT_CASES,
    ids=[plan.__name__ for plan, *_ in REPORT_CASES],
)
def test_report_matches_expected_rows(spark, shop, plan, columns, rows):
    assert values(plan(spark, shop), *columns.split()) == rows


def test_page_view_burst_is_flagged_as_crawler_and_traffic_spike(spark, tmp_path):
    pages = [
        make_page_event(0, -1, "a", "home"),
        *[make_page_event(n, 2_000 * n - 1, "a", "home") for n in range(1, 31)],
    ]
    history_dir = write_history(tmp_path, page_log=pages)
    crawlers_df = traffic.crawler_devices(spark, history_dir)
    assert values(crawlers_df) == [("a", 30, MIDNIGHT_MS + 57_999, 31, 1)]
    spikes_df = traffic.traffic_spikes(spark, history_dir)
    assert values(spikes_df, "ch", "pv_ct", "prior_ct", "ratio") == [
        ("web", 30, 1, 1_800)
    ]
