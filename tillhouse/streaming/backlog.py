"""Lightweight profiling of the input backlog to derive watermark delays and detect key skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.operators import logs, orders
from tillhouse.operators.windows import clamp_time
from tillhouse.sources.topics import FolderTopic

MAX_HOT_KEYS = 1_000
# Skip hot-key detection if a topic has fewer bytes than this per line item of a hot order.
MIN_LINE_BYTES = 16


def compute_watermark_delay_ms(
    spark: SparkSession, topic: FolderTopic, schema: StructType
) -> int:
    """Compute a watermark delay at which no row is late, however the topic's files are batched.

    Spark reads files in order of modification time, breaking ties arbitrarily.
    """
    if schema is schemas.RAW_MESSAGE:
        events_df = logs.judge_logs(topic.stored_messages(spark))
    elif "ts" in schema.names:
        events_df = topic.stored_records(spark, schemas.build_struct(ts=schemas.LONG))
    else:
        time_column = (
            "create_time" if "create_time" in schema.names else "payment_create_time"
        )
        facts_df = topic.stored_records(spark, StructType([schema[time_column]]))
        events_df = orders.with_timestamp(facts_df, time_column)
    ts = clamp_time(F.col("ts"))
    ts_ranges_df = (
        events_df.dropna(subset="ts")
        .groupBy("modified")
        .agg(F.min(ts).alias("oldest"), F.max(ts).alias("newest"))
    )
    lag = F.max("newest").over(Window.orderBy("modified")) - F.col("oldest")
    return 1 + (ts_ranges_df.select(lag.alias("lag")).agg(F.max("lag")).first()[0] or 0)


def find_hot_keys(df: DataFrame, key: str, rows_per_task: int) -> list[tuple[int, int]]:
    """Return (key, required task count) for the most frequent keys exceeding `rows_per_task` rows."""
    counts_df = (
        df.dropna(subset=key).groupBy(key).count().where(F.col("count") > rows_per_task)
    )
    hot_keys_df = counts_df.orderBy(F.desc("count"), key).limit(MAX_HOT_KEYS)
    return [
        tuple(row)
        for row in hot_keys_df.select(
            key, F.ceil(F.col("count") / rows_per_task)
        ).collect()
    ]
