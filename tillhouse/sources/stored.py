"""Readers for the shop's historical data, stored as one Parquet file or directory per table."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.operators.orders import filter_valid_timestamps
from tillhouse.session import prepare

SCHEMAS = {
    "ods_log": schemas.RAW_MESSAGE,
    "ods_db": schemas.RAW_MESSAGE,
    "table_process": schemas.RULE_CHANGE,
    "page_log": schemas.PAGE_EVENT,
    "order_info": schemas.ORDER,
    "order_detail": schemas.ORDER_LINE,
    "payment_info": schemas.PAYMENT,
    "sku_action": schemas.SKU_ACTION,
    "user_info": schemas.USER,
    "sku_info": schemas.SKU,
    "base_dim": schemas.BASE_DIMENSION,
    "word_dict": schemas.WORD,
}

# Defaults that keep runs on historical data reproducible: the reference time for ages, recency and
# report timestamps, and the train/test cutoff (the first day used for scoring instead of training).
REPORT_TIME = datetime(2024, 3, 1, tzinfo=UTC)
SCORING_DAY = date(2024, 2, 27)


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a stored table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet path with the declared schema of the named table."""
    return prepare(spark).read.schema(SCHEMAS[name]).parquet(path)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table."""
    df = read_table(spark, get_table_path(data_dir, name), name)
    return repartition_for_parsing(df) if SCHEMAS[name] is schemas.RAW_MESSAGE else df


def repartition_for_parsing(messages_df: DataFrame) -> DataFrame:
    """Repartition newly read raw messages if there are too few partitions to parse on all cores.

    Inputs that already have enough partitions, as all large ones do, are not shuffled.
    """
    num_cores = messages_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = messages_df.rdd.getNumPartitions()
    return (
        messages_df.repartition(num_cores, "seq")
        if num_partitions < num_cores
        else messages_df
    )


def load_deduplicated(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Load a fact table's key and the given columns, deduplicating redelivered rows."""
    key_columns = ["id", "topic"] if name == "sku_action" else ["id"]
    return load(spark, data_dir, name).select(*key_columns, *columns).distinct()


def load_orders_with_event_time(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load deduplicated orders with valid timestamps as `order_id`, `ts`, `dt` and `columns`."""
    orders_df = load_deduplicated(
        spark, data_dir, "order_info", "create_time", *columns
    )
    return (
        filter_valid_timestamps(orders_df)
        .withColumnRenamed("id", "order_id")
        .drop("create_time")
    )
