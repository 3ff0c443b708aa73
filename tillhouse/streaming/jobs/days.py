"""Shop KPIs per business day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions import times
from tillhouse.functions.numbers import sum_money, total
from tillhouse.operators import visits
from tillhouse.schemas import DATE, LONG, MONEY, MONEY_TOTAL, TEXT, build_struct
from tillhouse.sources.tables import KeyedTable, measured
from tillhouse.streaming import layout
from tillhouse.streaming.jobs.trade import validate_create_time
from tillhouse.streaming.jobs.traffic import read_validated_pages
from tillhouse.streaming.layout import Layout
from tillhouse.streaming.runtime import Flow, Run, job

SHOP_DAYS = "shop_days"

_METRIC_TYPES = {
    **dict.fromkeys(["pv_ct", "uv_ct", "order_ct", "buyer_ct"], LONG),
    **dict.fromkeys(["order_amount", "payment_amount"], MONEY_TOTAL),
}
_MEMBER_SCHEMA = build_struct(dt=DATE, kind=TEXT, member=TEXT)


def get_shop_days_table(storage: Layout) -> KeyedTable:
    """Return the table of daily page views, visitors, orders, buyers, and order and payment amounts."""
    return KeyedTable(
        storage.path(SHOP_DAYS), build_struct(dt=DATE, **_METRIC_TYPES), key=["dt"]
    )


@job(reads=[layout.PAGE_LOG, layout.ORDERS, layout.PAYMENTS], writes=[SHOP_DAYS])
def shop_days(run: Run) -> list[Flow]:
    """Maintain daily KPIs in the shop's time zone, with exact counts.

    A state table tracks each day's devices, buyers, orders and payments, and each batch adds only
    unseen ones. Duplicates are therefore counted once, and late rows are never dropped.
    """
    metrics_table = get_shop_days_table(run.layout)
    seen_table = KeyedTable(
        f"{run.checkpoint}/seen", _MEMBER_SCHEMA, key=_MEMBER_SCHEMA.names
    )
    shop_zone = times.get_time_zone(times.SHOP_ZONE_SETTING, run.spark)
    source_zone = times.get_time_zone(times.WRITTEN_ZONE_SETTING, run.spark)

    def select_members(
        df: DataFrame, kind: str, id_column: str, amount_column: str | None = None
    ) -> DataFrame:
        return df.dropna(subset=id_column).select(
            times.day_of(F.col("ts"), shop_zone).alias("dt"),
            F.lit(kind).alias("kind"),
            F.col(id_column).cast("string").alias("member"),
            (F.col(amount_column) if amount_column else F.lit(None))
            .cast(MONEY)
            .alias("amount"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy(_MEMBER_SCHEMA.names).agg(
            F.count("*").alias("rows"), F.max("amount").alias("amount")
        )
        with measured(counts_df):
            join_key = F.struct(*_MEMBER_SCHEMA.names)
            seen_df = seen_table.read_range(counts_df, "dt").select(
                join_key.alias("known")
            )
            seen_df = seen_df.join(counts_df, F.col("known") == join_key, "left_semi")
            flagged_df = counts_df.join(seen_df, F.col("known") == join_key, "left")
            with measured(
                flagged_df.withColumn("is_new", F.isnull("known"))
            ) as flagged_df:
                delta_df = _aggregate_daily_metrics(flagged_df)
                existing_df = metrics_table.read_range(counts_df, "dt")
                existing_df = existing_df.join(
                    delta_df, existing_df["dt"].eqNullSafe(delta_df["dt"]), "left_semi"
                )
                sum_exprs = [F.sum(name).alias(name) for name in _METRIC_TYPES]
                # Commit the metrics before the seen members, so a retry still treats them as new.
                metrics_table.upsert(
                    delta_df.unionByName(existing_df).groupBy("dt").agg(*sum_exprs),
                    batch_id,
                )
                seen_table.upsert(flagged_df.where("is_new"), batch_id)

    orders_df = validate_create_time(
        run, run.records(layout.ORDERS, schemas.ORDER), source_zone
    )
    payments_df = validate_create_time(
        run, run.records(layout.PAYMENTS, schemas.PAYMENT), source_zone
    )
    streams = [
        select_members(visits.page_views(read_validated_pages(run)), "device", "mid"),
        select_members(orders_df, "buyer", "user_id"),
        select_members(orders_df, "order", "id", "total_amount"),
        select_members(payments_df, "payment", "id", "total_amount"),
    ]
    return [Flow(reduce(lambda acc, df: acc.union(df), streams), process_batch)]


def _aggregate_daily_metrics(members_df: DataFrame) -> DataFrame:
    def is_new(kind: str) -> Column:
        return F.col("is_new") & (F.col("kind") == kind)

    return members_df.groupBy("dt").agg(
        total(F.when(F.col("kind") == "device", F.col("rows"))).alias("pv_ct"),
        F.count_if(is_new("device")).alias("uv_ct"),
        F.count_if(is_new("order")).alias("order_ct"),
        F.count_if(is_new("buyer")).alias("buyer_ct"),
        sum_money(F.when(is_new("order"), F.col("amount"))).alias("order_amount"),
        sum_money(F.when(is_new("payment"), F.col("amount"))).alias("payment_amount"),
    )
