"""What happens to SKUs: eight kinds of event, reduced to thirteen measures."""

from __future__ import annotations

from enum import IntEnum
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions import times
from tillhouse.functions.numbers import sum_money, numeric_id, total
from tillhouse.operators.dimensions import Dimensions, with_product
from tillhouse.operators.orders import with_timestamp
from tillhouse.operators.windows import with_window_bounds, aggregate_by_window

WINDOW_MS = 5_000
PORTION_ROWS = 400_000

# The page that shows one SKU, the display item that is one, and the four- and five-star reviews.
DETAIL_PAGE = "good_detail"
SKU_ITEM_TYPE = "sku_id"
POSITIVE_REVIEW_CODES = ("1204", "1205")

LINE_AMOUNT_COLUMN = "split_total_amount"


class EventKind(IntEnum):
    """What happened to a SKU. Streaming state holds these numbers, so they must not change."""

    DISPLAY = 1
    CLICK = 2
    FAVOR = 3
    CART = 4
    ORDER = 5
    PAYMENT = 6
    REFUND = 7
    COMMENT = 8


ACTION_KINDS = {
    "favor": EventKind.FAVOR,
    "cart": EventKind.CART,
    "refund": EventKind.REFUND,
    "comment": EventKind.COMMENT,
}
_DETAIL_COLUMN_TYPES = {
    "order_id": schemas.LONG,
    "units": schemas.LONG,
    "amount": schemas.MONEY,
}


def clicked_sku() -> Column:
    """The SKU that a flattened page event shows as a product page, else null."""
    return F.when(F.col("page_id") == DETAIL_PAGE, numeric_id(F.col("item")))


def clicks(flat_pages: DataFrame) -> DataFrame:
    """The flattened page events that show a SKU, with its `sku_id`."""
    details = flat_pages.where(F.col("page_id") == DETAIL_PAGE)
    return details.withColumn("sku_id", numeric_id(F.col("item"))).dropna(
        subset="sku_id"
    )


def filter_sku_impressions(displays: DataFrame) -> DataFrame:
    """The flat displays that show a SKU, with its `sku_id`."""
    shown = displays.where(F.col("item_type") == SKU_ITEM_TYPE)
    return shown.withColumn("sku_id", numeric_id(F.col("item"))).dropna(subset="sku_id")


def is_positive_review() -> Column:
    """Whether a comment gives four or five stars."""
    return F.col("appraise").isin(*POSITIVE_REVIEW_CODES)


def _to_measures(events: DataFrame, kind: Column, **details: Column | str) -> DataFrame:
    """Events as narrow rows: `kind`, `sku_id`, `ts`, `order_id`, `units` and `amount`."""
    values = [
        F.coalesce(details.get(name, F.lit(None))).cast(type_).alias(name)
        for name, type_ in _DETAIL_COLUMN_TYPES.items()
    ]
    narrow = events.select(kind.alias("kind"), "sku_id", "ts", *values)
    return narrow.where(F.isnotnull("sku_id") & F.isnotnull("ts"))


def display_measures(displays: DataFrame) -> DataFrame:
    """The measure rows of flat displays."""
    return _to_measures(
        filter_sku_impressions(displays), F.lit(EventKind.DISPLAY.value)
    )


def click_measures(pages: DataFrame) -> DataFrame:
    """The measure rows of page events."""
    return _to_measures(
        clicks(pages.select("ts", "page.*")), F.lit(EventKind.CLICK.value)
    )


def order_measures(lines: DataFrame, amount: str = LINE_AMOUNT_COLUMN) -> DataFrame:
    """The measure rows of joined lines; with 'total_amount' each adds its whole order's."""
    kind = F.lit(EventKind.ORDER.value)
    return _to_measures(
        with_timestamp(lines), kind, order_id="order_id", units="sku_num", amount=amount
    )


def payment_measures(
    paid_lines: DataFrame, amount: str = LINE_AMOUNT_COLUMN
) -> DataFrame:
    """The measure rows of lines joined to payments, at the time of the payment."""
    paid = with_timestamp(paid_lines, "payment_create_time")
    return _to_measures(
        paid, F.lit(EventKind.PAYMENT.value), order_id="order_id", amount=amount
    )


def action_measures(actions: DataFrame) -> DataFrame:
    """The measure rows of all four `ACTIONS`, told apart by `topic`. A good review is one unit."""
    topic = F.col("topic")
    kind = F.coalesce(
        *[F.when(topic == name, kind.value) for name, kind in ACTION_KINDS.items()]
    )
    return _to_measures(
        with_timestamp(actions.where(topic.isin(*ACTION_KINDS))),
        kind,
        order_id=F.when(topic == "refund", F.col("order_id")),
        units=F.when(topic == "comment", is_positive_review()),
        amount=F.when(topic == "refund", F.col("refund_amount")),
    )


def union_measures(*measures: DataFrame) -> DataFrame:
    """Measure rows of several kinds together, to be summed in one shuffle."""
    return reduce(lambda a, b: a.union(b), measures)


def repartition_measures(measures: DataFrame) -> DataFrame:
    """Deal a table of measures out by five seconds and SKU, about `PORTION_ROWS` to a task.

    So short a window has nearly as many sums as events. Summing before the shuffle would save
    little, and fill each task's memory with its whole input. Runs a job to count the rows.
    """
    cores = measures.sparkSession.sparkContext.defaultParallelism
    tasks = max(cores, measures.count() // PORTION_ROWS + 1)
    return measures.repartition(
        tasks, times.floor_to_window(F.col("ts"), WINDOW_MS), "sku_id"
    )


def aggregate_product_orders(
    measures: DataFrame, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Sum measures per window, SKU, kind and order; events without an order share the null order.

    With the order in the key, a best seller's distinct orders spread over all tasks instead of
    filling one set.
    """
    sums = [
        F.count("*").alias("events"),
        F.sum("units").alias("units"),
        F.sum("amount").alias("amount"),
        F.min("ts").alias("ts"),
    ]
    return aggregate_by_window(
        measures, window_ms, ["sku_id", "kind", "order_id"], sums
    )


def aggregate_product_totals(per_order: DataFrame) -> DataFrame:
    """The thirteen measures per window and SKU, from whole windows of `product_orders`."""

    def of(kind: EventKind, name: str) -> Column:
        return F.when(F.col("kind") == kind.value, F.col(name))

    return per_order.groupBy("start_ms", "sku_id").agg(
        total(of(EventKind.DISPLAY, "events")).alias("display_ct"),
        total(of(EventKind.CLICK, "events")).alias("click_ct"),
        total(of(EventKind.FAVOR, "events")).alias("favor_ct"),
        total(of(EventKind.CART, "events")).alias("cart_ct"),
        total(of(EventKind.ORDER, "units")).alias("order_sku_num"),
        sum_money(of(EventKind.ORDER, "amount")).alias("order_amount"),
        F.count(of(EventKind.ORDER, "order_id")).alias("order_ct"),
        sum_money(of(EventKind.PAYMENT, "amount")).alias("payment_amount"),
        F.count(of(EventKind.PAYMENT, "order_id")).alias("paid_order_ct"),
        F.count(of(EventKind.REFUND, "order_id")).alias("refund_order_ct"),
        sum_money(of(EventKind.REFUND, "amount")).alias("refund_amount"),
        total(of(EventKind.COMMENT, "events")).alias("comment_ct"),
        total(of(EventKind.COMMENT, "units")).alias("good_comment_ct"),
        F.min("ts").alias("ts"),
    )


def product_stats(
    per_order: DataFrame, dimensions: Dimensions, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Product totals with SKU, product, brand and category, looked up after aggregating."""
    enriched = with_product(
        aggregate_product_totals(per_order), dimensions, price_as="sku_price"
    )
    return with_window_bounds(enriched, window_ms).select(schemas.PRODUCT_STATS.names)
