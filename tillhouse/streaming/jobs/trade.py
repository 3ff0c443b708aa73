"""Streaming order and payment jobs that produce the product, province and keyword statistics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions import times
from tillhouse.functions.numbers import coalesce_zero
from tillhouse.operators import keywords, orders, products
from tillhouse.operators.windows import window_end
from tillhouse.sources.tables import cached
from tillhouse.sources.topics import RECORD_COLUMN, record_to_json
from tillhouse.streaming import layout, ordering
from tillhouse.streaming.runtime import Flow, Run, job

_ACTION_TOPICS = {
    "favor": layout.FAVORS,
    "cart": layout.CARTS,
    "refund": layout.REFUNDS,
    "comment": layout.COMMENTS,
}


def validate_create_time(
    run: Run, facts_df: DataFrame, timezone: str | None = None
) -> DataFrame:
    """Parse `create_time` into `ts` and return the valid rows, quarantining the rest."""
    parsed_df = facts_df.withColumn(
        "ts", times.epoch_ms(F.col("create_time"), timezone)
    )
    quarantine_cols = F.lit("no_time").alias("verdict"), record_to_json(facts_df).alias(
        "message"
    )
    run.set_aside(parsed_df.where(F.col("ts").isNull()).select(*quarantine_cols))
    return parsed_df.where(F.col("ts").isNotNull())


def watermark_on_create_time(
    run: Run, facts_df: DataFrame, open_until: Column | None = None
) -> DataFrame:
    """Validate `create_time` and apply a watermark on it."""
    return run.watermarked(validate_create_time(run, facts_df), open_until).drop(
        RECORD_COLUMN
    )


@job(
    reads=[layout.ORDERS, layout.ORDER_LINES, layout.DIMENSIONS],
    writes=[layout.ORDER_WIDE],
    disorder="3 seconds",
)
def order_wide(run: Run) -> list[Flow]:
    """Join orders to their lines within five minutes and enrich with the current dimensions."""
    orders_df = run.records(layout.ORDERS, schemas.ORDER)
    lines_df = run.records(layout.ORDER_LINES, schemas.ORDER_LINE)
    join_inputs = watermark_on_create_time(run, orders_df), watermark_on_create_time(
        run, lines_df
    )
    joined_df = orders.join_orders(*join_inputs, spread=run.spread(layout.ORDER_LINES))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        dimensions = run.layout.dimensions(batch_df)
        order_wide_df = orders.build_order_wide(
            batch_df, dimensions, run.settings.now().date()
        )
        run.publisher(layout.ORDER_WIDE)(order_wide_df, batch_id)

    return [Flow(joined_df, write_batch)]


@job(
    reads=[layout.PAYMENTS, layout.ORDER_WIDE],
    writes=[layout.PAYMENT_WIDE],
    disorder="3 seconds",
)
def payment_wide(run: Run) -> list[Flow]:
    """Join payments to the enriched lines of orders created up to 45 minutes earlier."""
    payments_df = run.records(layout.PAYMENTS, schemas.PAYMENT)
    order_wide_df = run.records(layout.ORDER_WIDE, schemas.ORDER_WIDE)
    joined_df = orders.build_payment_wide(
        watermark_on_create_time(run, payments_df),
        watermark_on_create_time(run, order_wide_df),
        run.spread(layout.ORDER_WIDE),
    )
    return [Flow(joined_df, run.publisher(layout.PAYMENT_WIDE))]


@job(
    reads=[
        *(layout.PAGE_LOG, layout.DISPLAY_LOG, layout.ORDER_WIDE, layout.PAYMENT_WIDE),
        *_ACTION_TOPICS.values(),
        layout.DIMENSIONS,
    ],
    writes=[layout.PRODUCT_STATS, layout.PRODUCT_STATS_TOPIC],
    disorder="20 seconds",
)
def product_stats(run: Run) -> list[Flow]:
    """Aggregate eight event streams into thirteen measures per SKU and five-second window.

    The inputs share one watermark so that an idle topic, such as refunds, cannot keep windows open.
    With `wait_for_all`, each input has its own so that rows from a lagging topic are not dropped.
    """
    amount_col = run.settings.amount
    line_cols = "order_id", "sku_id", amount_col
    pages_df = run.records(layout.PAGE_LOG, schemas.PAGE_EVENT, "ts", "page")
    displays_df = run.records(
        layout.DISPLAY_LOG, schemas.DISPLAY_EVENT, "ts", "item", "item_type"
    )
    order_wide_df = run.records(
        layout.ORDER_WIDE, schemas.ORDER_WIDE, "create_time", "sku_num", *line_cols
    )
    payment_wide_df = run.records(
        layout.PAYMENT_WIDE, schemas.PAYMENT_WIDE, "payment_create_time", *line_cols
    )
    input_dfs = [
        products.click_measures(pages_df),
        products.display_measures(displays_df),
        products.order_measures(order_wide_df, amount_col),
        products.payment_measures(payment_wide_df, amount_col),
    ]
    for action, topic in _ACTION_TOPICS.items():
        actions_df = run.records(topic, schemas.SKU_ACTION).withColumn(
            "topic", F.lit(action)
        )
        input_dfs.append(products.action_measures(actions_df))
    apply_watermark = partial(
        run.watermarked, open_until=window_end(products.WINDOW_MS)
    )
    if run.settings.wait_for_all or run.batches > 1:
        measures_df = products.union_measures(*map(apply_watermark, input_dfs))
    else:
        measures_df = apply_watermark(products.union_measures(*input_dfs))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        per_order_df = products.aggregate_product_orders(
            products.repartition_measures(batch_df)
        )
        stats_df = products.product_stats(per_order_df, run.layout.dimensions(batch_df))
        run.write_summary(
            layout.PRODUCT_STATS, stats_df, batch_id, layout.PRODUCT_STATS_TOPIC
        )

    return [
        Flow(ordering.buffer_in_bundles(measures_df, products.WINDOW_MS), write_batch)
    ]


@job(reads=[layout.ORDER_WIDE], writes=[layout.PROVINCE_STATS], disorder="5 seconds")
def province_stats(run: Run) -> list[Flow]:
    """Compute revenue and exact distinct order counts per province and five-second window."""
    order_wide_df = run.table(layout.ORDER_WIDE, schemas.ORDER_WIDE)
    order_wide_df = watermark_on_create_time(
        run, order_wide_df, window_end(orders.PROVINCE_WINDOW_MS)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        stats_df = orders.province_stats(batch_df, run.settings.report_ms())
        run.write_summary(layout.PROVINCE_STATS, stats_df, batch_id)

    return [Flow(orders.aggregate_province_orders(order_wide_df), write_batch)]


@job(
    reads=[layout.PRODUCT_STATS_TOPIC, layout.DICTIONARY], writes=[layout.KEYWORD_STATS]
)
def product_keywords(run: Run) -> list[Flow]:
    """Attribute each SKU's clicks, orders and cart additions to every keyword in its name.

    A window's SKUs may arrive in several micro-batches. Each batch is added to the stored totals
    of the affected windows, so the job is stateless and never drops late rows.
    """
    table = run.layout.product_keywords()

    def add_existing_totals(increments_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        existing_df = table.read_range(batch_df, "stt").select(
            *table.key, F.col("ct").alias("before")
        )
        joined_df = increments_df.join(existing_df, list(table.key), "left")
        return joined_df.withColumn("ct", F.col("ct") + coalesce_zero("before"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with cached(batch_df):
            dictionary_df = run.layout.stored(spark, layout.DICTIONARY)
            totals_df = keywords.product_keyword_stats(
                batch_df, dictionary_df, run.settings.report_ms()
            )
            if table.last_batch(spark) >= 0:
                totals_df = add_existing_totals(totals_df, batch_df)
            table.upsert(totals_df, batch_id)
            if db_table := run.layout.database_table(layout.KEYWORD_STATS):
                current_df = table.read_range(batch_df, "stt")
                with cached(
                    current_df.join(totals_df, list(table.key), "left_semi")
                ) as updated_df:
                    db_table.upsert(updated_df)

    stats_df = run.table(layout.PRODUCT_STATS_TOPIC, schemas.PRODUCT_STATS)
    projected_df = stats_df.select(
        "stt", "edt", "sku_name", *keywords.PRODUCT_SOURCES.values()
    )
    return [
        Flow(keywords.filter_active_products(projected_df), write_batch, stateful=False)
    ]
