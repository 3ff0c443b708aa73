"""Streaming revenue jobs: running brand revenue, hourly payment totals and unpaid orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions import times
from tillhouse.functions.numbers import sum_money, total
from tillhouse.operators import orders
from tillhouse.operators.dimensions import lookup_dimension
from tillhouse.operators.windows import (
    EVENT_TIME,
    format_interval,
    aggregate_by_window,
    window_end,
)
from tillhouse.schemas import (
    DATE,
    LONG,
    TIMESTAMP,
    MONEY,
    MONEY_TOTAL,
    TEXT,
    build_struct,
)
from tillhouse.sources.tables import KeyedTable, measured
from tillhouse.streaming import layout
from tillhouse.streaming.jobs.trade import (
    watermark_on_create_time,
    validate_create_time,
)
from tillhouse.streaming.layout import Layout
from tillhouse.streaming.runtime import Flow, Run, job

BRAND_REVENUE = "brand_revenue"
PAYMENT_SUMMARY = "payment_summary"
UNPAID_ORDERS = "dwm_unpaid_order"

UNPAID_ORDER_SCHEMA = build_struct(
    order_id=LONG,
    user_id=LONG,
    province_id=LONG,
    total_amount=MONEY,
    create_time=TEXT,
    deadline=TIMESTAMP,
)

# Distinct order IDs are kept in state in blocks of at most 2 ** 10 consecutive IDs.
_ID_BLOCK_BITS = 10
_PAYMENT_METRIC_TYPES = {"payment_ct": LONG, "order_ct": LONG, "amount": MONEY_TOTAL}


def get_brand_revenue_table(storage: Layout) -> KeyedTable:
    """Return the table of running line count, units and revenue per day and brand."""
    schema = build_struct(
        dt=DATE,
        tm_id=LONG,
        tm_name=TEXT,
        line_ct=LONG,
        sku_num=LONG,
        amount=MONEY_TOTAL,
    )
    return KeyedTable(storage.path(BRAND_REVENUE), schema, key=["dt", "tm_id"])


@job(reads=[layout.ORDER_LINES, layout.DIMENSIONS], writes=[BRAND_REVENUE])
def brand_revenue(run: Run) -> list[Flow]:
    """Upsert running revenue totals per day and brand.

    The totals are kept in the target table, so an order line is counted however late it arrives.
    """
    table = get_brand_revenue_table(run.layout)
    sum_exprs = [total(name).alias(name) for name in ("line_ct", "sku_num", "amount")]

    def add_existing_totals(
        increments_df: DataFrame, existing_df: DataFrame
    ) -> DataFrame:
        return (
            increments_df.withColumn("is_added", F.lit(True))
            .unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*table.key)
            .agg(*sum_exprs, F.max("is_added").alias("is_added"))
            .where("is_added")
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with measured(
            batch_df.groupBy("dt", "sku_id").agg(*sum_exprs)
        ) as sku_totals_df:
            dimensions = run.layout.dimensions(sku_totals_df)
            increments_df = lookup_dimension(
                sku_totals_df, "sku_id", dimensions.sku_info, "tm_id"
            )
            updated_df = add_existing_totals(
                increments_df, table.read_range(sku_totals_df, "dt")
            )
            table.upsert(
                lookup_dimension(
                    updated_df, "tm_id", dimensions.base_trademark, "tm_name"
                ),
                batch_id,
            )

    lines_df = orders.filter_valid_timestamps(
        run.records(layout.ORDER_LINES, schemas.ORDER_LINE)
    ).select(
        "dt",
        "sku_id",
        "sku_num",
        F.lit(1).alias("line_ct"),
        F.col("split_total_amount").alias("amount"),
    )
    return [Flow(lines_df, write_batch, stateful=False)]


def get_payment_summary_table(storage: Layout) -> KeyedTable:
    """Return the table of payment count, distinct orders and amount per hour and payment type."""
    schema = build_struct(
        hour_start=TIMESTAMP, payment_type=TEXT, **_PAYMENT_METRIC_TYPES
    )
    return KeyedTable(
        storage.path(PAYMENT_SUMMARY), schema, key=["hour_start", "payment_type"]
    )


@job(reads=[layout.PAYMENTS], writes=[PAYMENT_SUMMARY], disorder="2 days")
def payment_summary(run: Run) -> list[Flow]:
    """Upsert hourly payment totals, keeping distinct order counts exact across restarts.

    State is partitioned into blocks of order IDs to bound the size of each ID set. Each
    micro-batch upserts the blocks it changed and re-aggregates the affected hours.
    """
    summary_table = get_payment_summary_table(run.layout)
    blocks_table = KeyedTable(
        f"{run.checkpoint}/blocks",
        build_struct(
            start_ms=LONG, payment_type=TEXT, block=LONG, **_PAYMENT_METRIC_TYPES
        ),
        key=["start_ms", "payment_type", "block"],
    )
    payments_df = run.records(layout.PAYMENTS, schemas.PAYMENT)
    payments_df = watermark_on_create_time(run, payments_df, window_end(times.HOUR_MS))
    payments_df = payments_df.withColumn(
        "block", F.shiftright("order_id", _ID_BLOCK_BITS)
    )
    agg_exprs = [
        F.count("*").alias("payment_ct"),
        F.size(F.collect_set("order_id")).alias("order_ct"),
        sum_money("total_amount").alias("amount"),
    ]
    block_totals_df = aggregate_by_window(
        payments_df, times.HOUR_MS, ["payment_type", "block"], agg_exprs
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        blocks_table.upsert(batch_df, batch_id)
        affected_df = blocks_table.read_range(batch_df, "start_ms")
        hourly_df = affected_df.withColumn("hour_start", F.timestamp_millis("start_ms"))
        sum_exprs = [F.sum(name).alias(name) for name in _PAYMENT_METRIC_TYPES]
        summary_table.upsert(
            hourly_df.groupBy(*summary_table.key).agg(*sum_exprs), batch_id
        )

    return [Flow(block_totals_df, write_batch, output_mode="update")]


@job(
    reads=[layout.ORDERS, layout.PAYMENTS], writes=[UNPAID_ORDERS], disorder="3 seconds"
)
def unpaid_orders(run: Run) -> list[Flow]:
    """Emit orders that receive no payment within 45 minutes.

    Each order opens a session window covering its payment period, and any payment in that period
    merges into the session. Unlike an outer join, this collapses duplicates before the shuffle.
    """
    min_lag_ms, max_lag_ms = (
        lag * times.MS_PER_SECOND for lag in orders.PAYMENT_LAG_SECONDS
    )
    order_details = F.struct(
        "user_id",
        "province_id",
        "total_amount",
        "create_time",
        F.timestamp_millis(F.col("ts") + max_lag_ms).alias("deadline"),
    )
    orders_df = validate_create_time(
        run, run.records(layout.ORDERS, schemas.ORDER)
    ).select(
        F.col("id").alias("order_id"),
        (F.col("ts") + min_lag_ms).alias("ts"),
        F.lit(format_interval(max_lag_ms - min_lag_ms)).alias("span"),
        order_details.alias("order"),
    )
    payments_df = validate_create_time(
        run, run.records(layout.PAYMENTS, schemas.PAYMENT)
    ).select("order_id", "ts", F.lit(format_interval(1)).alias("span"))
    payments_df = run.watermarked(payments_df.dropna(subset="order_id"), window_end(1))
    unpaid_df = (
        run.watermarked(orders_df, window_end(max_lag_ms - min_lag_ms, slide_ms=1))
        .unionByName(payments_df, allowMissingColumns=True)
        .groupBy("order_id", F.session_window(EVENT_TIME, F.col("span")))
        .agg(
            F.max("order").alias("order"),
            F.max(F.col("order").isNull()).alias("is_paid"),
        )
        .where(~F.col("is_paid"))
        .select("order_id", "order.*")
    )
    return [Flow(unpaid_df, run.publisher(UNPAID_ORDERS))]
