"""SKU dimension history, derived from the change data capture (CDC) feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillhouse import schemas
from tillhouse.operators import changes
from tillhouse.operators.dimensions import lookup_dimension
from tillhouse.operators.timeline import Timeline

MERGED_SKU = StructType([*schemas.SKU, StructField("last_seq", schemas.LONG)])
ENRICHED_LINE = schemas.build_struct(
    seq=schemas.LONG,
    detail_id=schemas.LONG,
    sku_id=schemas.LONG,
    dim_seq=schemas.LONG,
    sku_name=schemas.TEXT,
    sku_price=schemas.MONEY,
)

_SKU_TIMELINE = Timeline(keys=["sku_id"], order=["seq"])


def extract_sku_changes(messages: DataFrame) -> DataFrame:
    """Return raw SKU insert and update messages with their typed payload; `id` may be null."""
    upserts = changes.get_well_formed_changes(messages, "sku_info").where(
        changes.is_upsert()
    )
    return upserts.select(*messages.columns, *changes.payload(schemas.SKU))


def overlay(skus: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `skus` by `id`; `last_seq` is null on unchanged rows."""
    return skus.join(updates, "id", "left_anti").unionByName(
        updates, allowMissingColumns=True
    )


def build_price_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of SKU changes at the same price."""
    prices = (
        extract_sku_changes(messages)
        .dropna(subset="id")
        .select(F.col("id").alias("sku_id"), "seq", "price", "received_at")
    )
    versions = changes.collapse_unchanged_values(prices, _SKU_TIMELINE, "price")
    return _SKU_TIMELINE.numbered(versions, "version_no").select(
        "sku_id",
        "version_no",
        "price",
        F.col("seq").alias("from_seq"),
        F.col("received_at").alias("valid_from"),
        F.col("next.seq").alias("to_seq"),
        F.col("next.received_at").alias("valid_to"),
    )


def extract_lines_and_sku_versions(messages: DataFrame) -> DataFrame:
    """Extract new order lines and SKU changes in one pass; only SKU changes have a `version`."""
    is_sku_change = F.col("source_table") == "sku_info"
    record_id, sku_id = changes.payload(schemas.ORDER_LINE, "id", "sku_id")
    return (
        changes.get_well_formed_changes(messages, "sku_info", "order_detail")
        .where(
            F.when(is_sku_change, changes.is_upsert()).otherwise(changes.is_insert())
        )
        .select(
            "seq",
            F.when(~is_sku_change, record_id).alias("detail_id"),
            F.when(is_sku_change, record_id).otherwise(sku_id).alias("sku_id"),
            F.when(is_sku_change, F.struct(*changes.payload(schemas.SKU))).alias(
                "version"
            ),
        )
    )


def filter_sku_versions(events: DataFrame) -> DataFrame:
    """Return the SKU rows, with `seq`, from the output of `extract_lines_and_sku_versions`."""
    return events.select("seq", "version.*").dropna(subset="id")


def join_sku_as_of_arrival(events: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Join each line to the latest earlier SKU version in `events`, falling back to `snapshot`."""
    version = F.col("version")
    version_fields = F.struct("seq", "version.sku_name", "version.price")
    lines = _SKU_TIMELINE.earlier(
        events, latest=(F.max, F.when(version["id"].isNotNull(), version_fields))
    ).where(version.isNull())
    fallback = F.struct(F.col("last_seq").alias("seq"), "sku_name", "price")
    return (
        lookup_dimension(lines, "sku_id", snapshot, "last_seq", "sku_name", "price")
        .withColumn("latest", F.coalesce("latest", fallback))
        .select("seq", "detail_id", "sku_id", "latest.*")
        .toDF(*ENRICHED_LINE.names)
    )
