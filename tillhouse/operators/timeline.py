"""Running aggregates per key that stay parallel under data skew.

A window function sends all rows of a key to one task. Here a hot key is split into slices of
consecutive rows, the window runs per slice, and each slice receives one carry row that aggregates
the preceding slices. Slice boundaries come from a small sample. They affect only partitioning,
never the result.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillhouse.functions.numbers import coalesce_zero
from tillhouse.sources.tables import cached

SLICE_ROWS_SETTING = "spark.tillhouse.minSliceRows"
MIN_SLICE_ROWS = 32_768
SAMPLES_PER_SLICE = 16
# Beyond this many slices, slice count and size both grow with the square root of the row count.
EVEN_SLICES = 8_192
ROOT_GROWTH = 8

# An aggregate function that can merge its own partial results (e.g. sum, min, max), and its input.
RunningAggregate = tuple[Callable[[Column | str], Column], Column]


@dataclass(frozen=True)
class Timeline:
    """A skew-tolerant window, partitioned by `keys` and sorted by `order`.

    The `order` columns must be non-null numbers or strings. `slice_rows` is the target slice size
    and defaults to the Spark session's `SLICE_ROWS_SETTING`.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_rows: int | None = None

    def earlier(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add aggregates over the strictly preceding rows of the same key; null if there are none.

        To emulate `lag`, take the `max` of a struct that starts with the order columns.
        """
        return self._scan(rows, aggregates, F.asc)

    def later(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add aggregates over the strictly following rows of the same key; null if there are none.

        To emulate `lead`, take the `min` of a struct that starts with the order columns.
        """
        return self._scan(rows, aggregates, F.desc)

    def numbered(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        counted = self.earlier(rows, **{name: (F.sum, F.lit(1))})
        return counted.withColumn(name, coalesce_zero(name) + 1)

    def slices(self, rows: DataFrame) -> Column | None:
        """Return a slice index that increases in sort order for hot keys and is null for others.

        Returns None if there are no hot keys. Triggers a Spark job to sample `rows`.
        """
        sort_cols = [F.xxhash64(F.lit(0), *self.keys).alias("_key"), *self.order]
        sort_keys = rows.select(*sort_cols)
        default_slice_rows = rows.sparkSession.conf.get(
            SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)
        )
        boundaries = _compute_slice_boundaries(
            sort_keys, self.slice_rows or int(default_slice_rows)
        )
        if not boundaries:
            return None
        is_hot_key = sort_cols[0].isin(sorted({boundary[0] for boundary in boundaries}))
        return F.when(
            is_hot_key,
            _find_slice_index(F.struct(*sort_cols), boundaries, sort_keys.schema),
        )

    def _scan(
        self,
        rows: DataFrame,
        aggregates: dict[str, RunningAggregate],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        def aggregate_preceding(
            keys: Sequence[str], order: Sequence[Column]
        ) -> dict[str, Column]:
            window = Window.partitionBy(*keys).orderBy(*order)
            window = window.rowsBetween(Window.unboundedPreceding, -1)
            return {
                name: agg_func(name).over(window)
                for name, (agg_func, _) in aggregates.items()
            }

        order = [direction(name) for name in self.order]
        with_inputs = rows.withColumns(
            {name: value for name, (_, value) in aggregates.items()}
        )
        slice_index = self.slices(rows)
        if slice_index is None:
            return with_inputs.withColumns(aggregate_preceding(self.keys, order))

        sliced = with_inputs.withColumns({"_slice": slice_index, "_own": F.lit(True)})
        carry_rows = (
            sliced.where(F.col("_slice").isNotNull())
            .groupBy(*self.keys, "_slice")
            .agg(
                *[
                    agg_func(name).alias(name)
                    for name, (agg_func, _) in aggregates.items()
                ]
            )
            .withColumns(aggregate_preceding(self.keys, [direction("_slice")]))
            .withColumn("_own", F.lit(False))
        )
        return (
            sliced.unionByName(carry_rows, allowMissingColumns=True)
            .withColumns(
                aggregate_preceding([*self.keys, "_slice"], [F.asc("_own"), *order])
            )
            .where("_own")
            .drop("_slice", "_own")
        )


def _compute_slice_boundaries(sort_keys: DataFrame, slice_rows: int) -> list[tuple]:
    """Return sorted (key hash, order...) boundaries that split hot keys into even slices."""
    step = min(SAMPLES_PER_SLICE, slice_rows)
    with cached(sort_keys.sample(step / slice_rows, seed=0)) as initial_sample:
        sample_size = initial_sample.count()
        if sample_size <= step:
            return []
        max_slices = max(
            EVEN_SLICES, math.isqrt(sample_size * slice_rows // step) // ROOT_GROWTH
        )
        sample = initial_sample.sample(
            min(1.0, max_slices * step / sample_size), seed=1
        ).collect()
    by_key = groupby(sorted(map(tuple, sample)), key=lambda sort_key: sort_key[0])
    return [
        boundary
        for _, key_samples in by_key
        for boundary in list(key_samples)[step::step]
    ]


def _find_slice_index(
    sort_key: Column, boundaries: list[tuple], schema: StructType
) -> Column:
    """Count the sorted boundaries at or before `sort_key` using binary search."""
    boundaries_json = json.dumps(
        [dict(zip(schema.names, boundary)) for boundary in boundaries], default=str
    )
    boundary_array = F.from_json(F.lit(boundaries_json), ArrayType(schema))
    strides = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]

    def advance_index(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + stride - 1) <= sort_key, index + stride
        ).otherwise(index)

    return F.aggregate(F.lit(strides), F.lit(0), advance_index)
