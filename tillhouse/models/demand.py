"""Hourly order forecasts per province."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import times
from tillhouse.functions.numbers import coalesce_zero, total
from tillhouse.operators.windows import aggregate_by_window
from tillhouse.sources.files import materialize
from tillhouse.sources.stored import SCORING_DAY, load_orders_with_event_time


def _is_weekend(day: Column) -> Column:
    return F.weekday(day) >= 5


def _build_hourly_profile(history: DataFrame, from_day: date) -> DataFrame:
    """Compute expected shop-wide orders per hour of day, as `on_weekday` and `on_weekend`.

    Each is the mean for that day type, smoothed with one pseudo-day at the overall mean so that it
    is defined even if the history has no days of that type.
    """
    first_day = history.agg(F.min("dt")).first()[0] or from_day
    days = [
        first_day + timedelta(days=offset)
        for offset in range((from_day - first_day).days)
    ]
    weekend_days = sum(day.weekday() >= 5 for day in days)
    overall_mean = F.sum("order_ct") / max(1, len(days))

    def smoothed_mean(is_day_type: Column, day_ct: int) -> Column:
        return (total(F.when(is_day_type, F.col("order_ct"))) + overall_mean) / (
            day_ct + 1
        )

    is_weekend = _is_weekend(F.col("dt"))
    return history.groupBy("time_of_day").agg(
        smoothed_mean(~is_weekend, len(days) - weekend_days).alias("on_weekday"),
        smoothed_mean(is_weekend, weekend_days).alias("on_weekend"),
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, from_day: date = SCORING_DAY, hours: int = 72
) -> DataFrame:
    """Return forecast and actual hourly orders per province for `hours` hours from `from_day`.

    The forecast uses only data before `from_day`. It is the province's share of all orders times
    the shop-wide profile for that hour. Pooling the profile keeps it stable for provinces with few
    orders.
    """
    cutoff_ms = times.start_of_day_ms(from_day)
    window_start = F.col("start_ms")
    time_of_day = F.pmod(times.to_local_time(window_start), F.lit(times.DAY_MS))
    calendar_cols = {"dt": times.day_of(window_start), "time_of_day": time_of_day}
    orders = load_orders_with_event_time(spark, data_dir, "province_id").dropna(
        subset="province_id"
    )
    counts = aggregate_by_window(
        orders, times.HOUR_MS, ["province_id"], [F.count("*").alias("order_ct")]
    )
    counts = materialize(counts)
    history = counts.where(window_start < cutoff_ms).withColumns(calendar_cols)

    share = F.sum("order_ct") / (history.agg(F.sum("order_ct")).first()[0] or 1)
    forecast_hours = F.lit([cutoff_ms + hour * times.HOUR_MS for hour in range(hours)])
    expected_orders = F.when(_is_weekend(F.col("dt")), F.col("on_weekend")).otherwise(
        F.col("on_weekday")
    )
    return (
        history.groupBy("province_id")
        .agg(share.alias("share"))
        .withColumn("start_ms", F.explode(forecast_hours))
        .withColumns(calendar_cols)
        .join(_build_hourly_profile(history, from_day), "time_of_day", "left")
        .join(counts, ["province_id", "start_ms"], "left")
        .select(
            "province_id",
            times.ms_to_timestamp(window_start).alias("hour_start"),
            coalesce_zero("order_ct").alias("actual_ct"),
            coalesce_zero(F.col("share") * expected_orders).alias("forecast"),
        )
    )
