"""Tests for warehouse business rules on small inputs with hand-computed expected results."""

from decimal import Decimal

from pyspark.sql import functions as F

from tests.awkward_shop import MIDNIGHT_MS, format_timestamp
from tests.support import make_cdc_message, make_message, values, view, write_history
from tillhouse import schemas
from tillhouse.operators import changes, keywords, logs, orders, products
from tillhouse.plans import layers, replays


def fact(row_id, seconds=0, **fields):
    return {
        "id": row_id,
        "create_time": format_timestamp(MIDNIGHT_MS + 1000 * seconds),
        **fields,
    }


def test_entry_views_bounce_on_reentry_or_timeout(spark, tmp_path):
    pages = [
        view(1, 1_000, "a"),
        view(2, 2_000, "a"),
        view(3, 1_000, "b"),
        view(4, 1_000, "c"),
    ]
    pages += [view(5, 6_000, "b", after="home"), view(6, 5_999, "c", after="home")]
    visits_df = layers.mark_visits(spark, write_history(tmp_path, page_log=pages))
    assert values(visits_df.where("is_entry"), "seq", "gap_ms", "bounce") == [
        (1, 1_000, "reentry"),
        (2, None, "timeout"),
        (3, 5_000, "timeout"),
        (4, 4_999, None),
    ]


def test_only_earliest_event_is_flagged_new_with_ties_broken_by_seq(spark, tmp_path):
    pages = [view(1, 2_000), view(2, 1_000), view(3, 1_000), view(4, 9_000, mid="")]
    flagged_df = layers.flag_new_visitors(
        spark, write_history(tmp_path, page_log=pages)
    )
    assert values(flagged_df.where("is_new = '1'"), "seq") == [2, 4]


def test_interval_join_bounds_are_inclusive(spark, tmp_path):
    history_dir = write_history(
        tmp_path,
        order_info=[fact(1, user_id=7, total_amount=Decimal(30))],
        order_detail=[fact(lag, lag, order_id=1) for lag in (-301, -300, 300, 301)],
        payment_info=[fact(lag, lag, order_id=1) for lag in (-6, -5, 2_700, 2_701)],
    )
    payment_wide_df = layers.payment_wide(spark, history_dir)
    assert values(
        payment_wide_df, "payment_id", "detail_id", "user_id", "total_amount"
    ) == [
        (payment_id, detail_id, None, None)
        for payment_id in (-5, 2_700)
        for detail_id in (-300, 300)
    ]


def test_streams_keep_events_at_unix_epoch(spark, tmp_path):
    at_epoch = {"create_time": format_timestamp(0)}
    history_dir = write_history(
        tmp_path,
        page_log=[view(1, 0), view(2, 1_800_001)],
        order_info=[{"id": 1, **at_epoch}],
        order_detail=[{"id": 2, "order_id": 1, **at_epoch}],
    )
    assert values(replays.gap_sessions(spark, history_dir), "start_ts") == [
        0,
        1_800_001,
    ]
    assert values(replays.bounces(spark, history_dir), "seq") == [1, 2]
    assert values(replays.order_wide(spark, history_dir), "detail_id") == [2]


def test_product_stats_sum_selected_amount_column_per_order_line(spark, tmp_path):
    order_lines = [
        fact(n, order_id=1, sku_id=5, split_total_amount=Decimal(n)) for n in (10, 20)
    ]
    history_dir = write_history(
        tmp_path,
        order_info=[fact(1, total_amount=Decimal(30))],
        order_detail=order_lines,
    )
    for amount_col, expected in (("split_total_amount", 30), ("total_amount", 60)):
        stats_df = layers.product_stats(spark, history_dir, amount_col)
        assert values(stats_df, "order_ct", "order_amount", "refund_amount") == [
            (1, expected, 0)
        ]


def test_only_top_two_rating_codes_are_positive_reviews(spark):
    comments_df = spark.range(1201, 1206).select(
        F.col("id").cast("string").alias("appraise")
    )
    assert values(comments_df.where(products.is_positive_review()), "appraise") == [
        "1204",
        "1205",
    ]


def test_only_inserts_and_updates_with_data_are_valid(spark):
    change_types = ["insert", "bootstrap-insert", "update", "delete", "bootstrap-start"]
    messages = [
        make_cdc_message(seq, "t", change_type, id=1)
        for seq, change_type in enumerate(change_types)
    ]
    messages += [
        make_cdc_message(5, "t"),
        make_message(6, {"table": "t"}),
        make_message(7, None),
    ]
    validated_df = changes.validate_changes(
        spark.createDataFrame(messages, schemas.RAW_MESSAGE)
    )
    assert [verdict for _, verdict in values(validated_df, "seq", "verdict")] == [
        *(
            "ok",
            "ok",
            "ok",
            "other_type",
            "other_type",
            "empty_data",
            "incomplete",
            "malformed",
        )
    ]


def test_duplicate_json_keys_are_valid_and_trailing_text_is_malformed(spark):
    # Validate synthetic messages in a session that has none of the library's settings.
    valid_json = '{"common":{"mid":"m"},"ts":1,"x":1,"x":2}'
    messages = [
        make_message(1, valid_json),
        make_message(2, valid_json.replace(',"x":2', "") + ',"end of message"'),
    ]
    new_session = spark.newSession()
    new_session.conf.unset("spark.sql.variant.allowDuplicateKeys")
    validated_df = logs.judge_logs(
        new_session.createDataFrame(messages, schemas.RAW_MESSAGE)
    )
    assert values(validated_df, "seq", "verdict") == [(1, "ok"), (2, "malformed")]


def test_unpivot_keeps_only_positive_counts(spark):
    counts_df = spark.createDataFrame(
        [(3, 0, 1)], "click_ct long, order_ct long, cart_ct long"
    )
    assert values(keywords.unpivot_counts(counts_df)) == [("cart", 1), ("click", 3)]


def test_merge_wide_fills_nulls_except_split_amounts(spark):
    fields_ddl = "sku_name string, sku_num long, split_total_amount long"
    df = spark.createDataFrame(
        [("", None, None, ("b", 2, 3))], f"{fields_ddl}, b struct<{fields_ddl}>"
    )
    assert values(orders.merge_wide(df, "b")) == [("", 2, None)]
