"""Approximate reports using mergeable sketches, where exact results would need the full log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions import times
from tillhouse.operators import products, visits
from tillhouse.operators.dimensions import lookup_dimension
from tillhouse.operators.timeline import Timeline
from tillhouse.plans.layers import load_page_views
from tillhouse.sources import files
from tillhouse.sources.stored import load
from tillhouse.sources.tables import DayPartitionedTable

# 2 ** 14 HyperLogLog buckets or theta sketch entries give a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def write_visitor_sketches(views: DataFrame, path: str) -> DataFrame:
    """Write a HyperLogLog sketch of devices per day and channel, and return the full table.

    Overwrites the date partitions present in `views`.
    """
    sketches = views.groupBy("dt", "ch").agg(
        F.count("*").alias("pv_ct"),
        # Hash the device ID first, because the sketch ignores empty strings.
        F.hll_sketch_agg(F.xxhash64("mid"), SKETCH_BITS).alias("devices"),
    )
    table = DayPartitionedTable(path, sketches.schema)
    table.replace(sketches)
    return table.read(views.sparkSession)


def estimate_visitors(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct devices per channel from the given sketches."""
    cumulative_sketch = F.hll_union_agg("devices").over(
        Window.partitionBy("ch").orderBy("dt")
    )
    return sketches.select(
        "dt",
        "ch",
        "pv_ct",
        F.hll_sketch_estimate("devices").alias("daily_devices"),
        F.hll_sketch_estimate(cumulative_sketch).alias("devices_to_date"),
    )


def approx_visitors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches, then estimate daily and cumulative distinct devices per channel."""
    path = output or files.new_temp_path(spark, "visitor_sketches")
    return estimate_visitors(
        write_visitor_sketches(load_page_views(spark, data_dir), path)
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the union and intersection of viewing devices for every pair of categories.

    Avoids a device-level self-join: each category is aggregated into one theta sketch, so each
    output row needs only a sketch union and intersection.
    """
    clicks = products.clicks(visits.flatten(load(spark, data_dir, "page_log")))
    viewers = lookup_dimension(
        clicks, "sku_id", load(spark, data_dir, "sku_info"), "category3_id"
    )
    audiences = files.materialize(
        viewers.dropna(subset=["mid", "category3_id"])
        .groupBy("category3_id")
        .agg(F.theta_sketch_agg(F.xxhash64("mid"), SKETCH_BITS).alias("devices"))
    )
    indexed_categories = Timeline([], ["category3_id"]).numbered(
        audiences.select("category3_id"), "number"
    )
    preceding_indices = F.explode(F.sequence(F.lit(0), F.col("number") - 1)).alias(
        "number"
    )
    pairs = (
        indexed_categories.select(
            F.col("category3_id").alias("category_b"), preceding_indices
        )
        .join(indexed_categories.toDF("category_a", "number"), "number")
        .repartition(spark.sparkContext.defaultParallelism)
        .join(audiences.toDF("category_a", "a"), "category_a")
        .join(audiences.toDF("category_b", "b"), "category_b")
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_BITS))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return pairs.select(
        "category_a",
        "category_b",
        union_size.alias("union_devices"),
        F.least(intersection_size, union_size).alias("shared_devices"),
    )


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 dwell time per page and day."""
    probabilities = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    quantiles = F.percentile_approx(
        "during_time", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        visits.flatten(load(spark, data_dir, "page_log"))
        .where(F.col("ts").isNotNull() & (F.col("during_time") >= 0))
        .groupBy(times.day_of(F.col("ts")).alias("dt"), "page_id")
        .agg(
            F.count("*").alias("view_ct"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )
