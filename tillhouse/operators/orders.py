"""Join orders, order lines and payments into wide tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions import times
from tillhouse.operators.dimensions import (
    Dimensions,
    lookup_dimension,
    with_product,
    with_province,
)
from tillhouse.operators.windows import (
    EVENT_TIME,
    with_window_bounds,
    aggregate_by_window,
)

# Inclusive interval join bounds for lines and payments, in seconds relative to the order time.
LINE_LAG_SECONDS = (-300, 300)
PAYMENT_LAG_SECONDS = (-5, 2_700)

PROVINCE_WINDOW_MS = 5_000

_ORDER_COLUMNS = [
    name for name in schemas.ORDER.names if name not in ("id", "operate_time")
]
_LINE_COLUMNS = [
    name for name in schemas.ORDER_LINE.names if name not in ("id", "create_time")
]
_PAYMENT_COLUMNS = [
    "subject",
    "payment_type",
    "callback_time",
    "user_id",
    "total_amount",
]
_PROVINCE_COLUMNS = [
    "province_id",
    "province_name",
    "area_code",
    "iso_code",
    "iso_3166_2",
]

# Fields of a partial wide row that can be filled from another version of the same row.
MERGED_FIELDS = (
    "order_status",
    "create_time",
    "create_date",
    "coupon_reduce_amount",
    "activity_reduce_amount",
    "original_total_amount",
    "feight_fee",
    "total_amount",
    "user_id",
    "sku_id",
    "sku_name",
    "order_price",
    "sku_num",
)


@dataclass(frozen=True)
class Spread:
    """Stream join salting: `tasks` salt buckets per key, with (key, tasks) overrides in `hot`."""

    tasks: int = 1
    hot: Sequence[Sequence[int]] = ()

    def of(self, key: str) -> Column:
        """Return the number of salt buckets for each value of the `key` column."""
        map_args = [F.lit(number).cast("long") for pair in self.hot for number in pair]
        overrides = [F.try_element_at(F.create_map(*map_args), key)] if map_args else []
        return F.coalesce(*overrides, F.lit(self.tasks))


def with_timestamp(facts: DataFrame, time_col: str = "create_time") -> DataFrame:
    """Add `ts` by parsing `time_col` to epoch milliseconds; null if it cannot be parsed."""
    return facts.withColumn("ts", times.epoch_ms(F.col(time_col)))


def filter_valid_timestamps(
    facts: DataFrame, time_col: str = "create_time"
) -> DataFrame:
    """Keep rows with a parseable `time_col`, adding the timestamp as `ts` and its date as `dt`."""
    valid = with_timestamp(facts, time_col).where(F.col("ts").isNotNull())
    return valid.withColumn("dt", times.day_of(F.col("ts")))


def date_and_hour_columns(time_col: Column) -> dict[str, Column]:
    """Extract `create_date` and `create_hour` from a timestamp string."""
    return {
        "create_date": time_col.substr(1, 10),
        "create_hour": time_col.substr(12, 2),
    }


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    lag: tuple[int, int],
    spread: Spread = Spread(),
) -> DataFrame:
    """Join on `key` where the `right` time minus the `left` time is within the `lag` bounds (seconds).

    `left` is aliased as 'few' and `right` as 'many'. On streams the bounds apply to the watermarked
    event time, so Spark evicts old state. Adaptive query execution handles skewed keys in batch
    joins but not in streaming joins; for those, `spread` distributes each key's `right` rows across
    its salt buckets and replicates the `left` rows to every bucket.
    """
    join_keys = [key]
    if spread.tasks > 1 or spread.hot:
        join_keys.append("_salt")
        left = left.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), spread.of(key) - 1))
        )
        # The input partition ID spreads even duplicate rows, and is stable across task retries.
        salt = F.hash(F.spark_partition_id(), *right.columns)
        right = right.withColumn("_salt", F.pmod(salt, spread.of(key)))
    if left.isStreaming:
        time_col, (lower, upper) = EVENT_TIME, [
            timedelta(seconds=bound) for bound in lag
        ]
    else:
        time_col, (lower, upper) = "ts", [bound * times.MS_PER_SECOND for bound in lag]
    left_time = F.col(f"few.{time_col}")
    time_condition = F.col(f"many.{time_col}").between(
        left_time + F.lit(lower), left_time + F.lit(upper)
    )
    key_conditions = [
        F.col(f"few.{name}") == F.col(f"many.{name}") for name in join_keys
    ]
    return left.alias("few").join(
        right.alias("many"), [*key_conditions, time_condition]
    )


def join_orders(
    orders: DataFrame,
    lines: DataFrame,
    lag: tuple[int, int] = LINE_LAG_SECONDS,
    spread: Spread = Spread(),
) -> DataFrame:
    """Join timestamped orders and order lines, keeping names and prices as of the purchase."""
    orders = orders.withColumnRenamed("id", "order_id")
    lag_ms = F.col("many.ts") - F.col("few.ts")
    return interval_join(orders, lines, "order_id", lag, spread).select(
        F.col("many.id").alias("detail_id"),
        *[f"many.{name}" for name in _LINE_COLUMNS],
        *[f"few.{name}" for name in (*_ORDER_COLUMNS, "ts")],
        (lag_ms / times.MS_PER_SECOND).cast("long").alias("lag_seconds"),
    )


def build_order_wide(
    joined: DataFrame, dimensions: Dimensions, as_of_date: date
) -> DataFrame:
    """Enrich joined order lines with all six dimensions.

    The SKU's current name and price replace those recorded at purchase.
    """
    enriched = lookup_dimension(
        joined, "user_id", dimensions.user_info, "birthday", user_gender="gender"
    )
    enriched = with_product(
        with_province(enriched, dimensions), dimensions, price_as="order_price"
    )
    derived_columns = {
        "user_age": times.age_in_years(
            F.col("birthday"), F.lit(as_of_date.isoformat())
        ),
        "split_feight_fee": F.lit(None).cast(schemas.MONEY),
        "operate_time": F.lit(None).cast("string"),
        **date_and_hour_columns(F.col("create_time")),
    }
    return enriched.withColumns(derived_columns).select(schemas.ORDER_WIDE.names)


def join_payments(
    payments: DataFrame,
    lines: DataFrame,
    lag: tuple[int, int] = PAYMENT_LAG_SECONDS,
    spread: Spread = Spread(),
) -> DataFrame:
    """Join timestamped payments to their order's joined or wide lines, keeping the payment's `ts`.

    The payer and the amount paid replace the order's user and total.
    """
    line_columns = [
        name
        for name in lines.columns
        if name in schemas.PAYMENT_WIDE.names and name not in _PAYMENT_COLUMNS
    ]
    return interval_join(
        payments, lines, "order_id", (-lag[1], -lag[0]), spread
    ).select(
        F.col("few.id").alias("payment_id"),
        F.col("few.create_time").alias("payment_create_time"),
        F.col("many.create_time").alias("order_create_time"),
        *[f"few.{name}" for name in (*_PAYMENT_COLUMNS, "ts")],
        *[f"many.{name}" for name in line_columns],
    )


def build_payment_wide(
    payments: DataFrame, order_wide: DataFrame, spread: Spread = Spread()
) -> DataFrame:
    """Return one wide row per payment and matching order line. Both inputs must be timestamped."""
    return join_payments(payments, order_wide, spread=spread).select(
        schemas.PAYMENT_WIDE.names
    )


def merge_wide(df: DataFrame, fallback_col: str) -> DataFrame:
    """Fill each row's null or missing `MERGED_FIELDS` from the struct column `fallback_col`."""
    fallback_fields = df.schema[fallback_col].dataType.names
    merged_columns = {
        name: F.coalesce(
            *([name] if name in df.columns else []), F.col(fallback_col)[name]
        )
        for name in MERGED_FIELDS
        if name in fallback_fields
    }
    return df.withColumns(merged_columns).drop(fallback_col)


def aggregate_province_orders(
    order_wide: DataFrame, window_ms: int = PROVINCE_WINDOW_MS
) -> DataFrame:
    """Sum the amounts of timestamped wide order lines per window, province and order.

    Including the order in the grouping key lets us count distinct orders without a set of IDs.
    """
    lines = order_wide.withColumnsRenamed(
        {
            "province_area_code": "area_code",
            "province_iso_code": "iso_code",
            "province_3166_2_code": "iso_3166_2",
        }
    )
    amount = F.sum("split_total_amount").alias("amount")
    return aggregate_by_window(
        lines, window_ms, [*_PROVINCE_COLUMNS, "order_id"], [amount]
    )


def province_stats(
    per_order: DataFrame, report_ms: int, window_ms: int = PROVINCE_WINDOW_MS
) -> DataFrame:
    """Roll up complete `aggregate_province_orders` windows to revenue and distinct order counts."""
    totals = per_order.groupBy("start_ms", *_PROVINCE_COLUMNS).agg(
        F.sum("amount").cast(schemas.MONEY_TOTAL).alias("order_amount"),
        F.count("order_id").alias("order_count"),
        F.lit(report_ms).cast("long").alias("ts"),
    )
    return with_window_bounds(totals, window_ms).select(schemas.PROVINCE_STATS.names)
