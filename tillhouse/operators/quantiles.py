"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import total
from tillhouse.operators.timeline import Timeline
from tillhouse.sources.files import materialize


def count_where(condition: Column) -> Column:
    """Build an `exact_percentiles` aggregate that counts the rows whose value meets `condition`."""
    return total(F.when(condition, F.col("count")))


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute the exact nearest-rank percentiles of `value_col` per group.

    Each is the smallest value with at least the given percentage of rows at or below it.

    Spark's built-in exact percentile collects a group's values in one task. This instead builds a
    histogram and takes a sliced cumulative sum. `extra_aggs` are evaluated over that histogram,
    which has one row per distinct value with its frequency in `count`.
    """
    histogram = materialize(
        df.groupBy(F.struct(*keys).alias("group"), value_col).count()
    )
    # A header row sorted first in each group propagates the group size, avoiding a join.
    group_size = F.sum("count").alias("size")
    headers = histogram.groupBy("group").agg(
        F.min(value_col).alias(value_col), group_size
    )
    with_headers = histogram.unionByName(headers, allowMissingColumns=True).fillna(
        {"count": 0}
    )
    ranked = Timeline(["group"], [value_col, "count"]).earlier(
        with_headers, below=(F.sum, F.col("count")), size=(F.max, F.col("size"))
    )
    scaled_cumulative_count = (F.col("below") + F.col("count")) * 100
    percentiles = [
        F.min(
            F.when(scaled_cumulative_count >= percent * F.col("size"), F.col(value_col))
        ).alias(name)
        for name, percent in percents.items()
    ]
    summary = (
        ranked.where(F.col("count") > 0).groupBy("group").agg(*percentiles, *extra_aggs)
    )
    return summary.select("group.*", *summary.columns[1:])
