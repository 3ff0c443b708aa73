"""Grouped map with NumPy that batches many small groups to amortize per-group overhead."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def iter_group_slices(keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal keys."""
    boundaries = (np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()
    return (
        slice(start, end) for start, end in pairwise([0, *boundaries, len(keys)]) if end
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, Iterator[slice]], Iterable[Sequence]],
    output_schema: pa.Schema,
) -> DataFrame:
    """Apply `func` to rows grouped by an integer key. The caller must bound the group size.

    `func` receives a batch of complete groups and their slices, and yields its result columns.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_groups(batches, key):
            if results := list(func(batch, iter_group_slices(batch[key].to_numpy()))):
                columns = [np.concatenate(chunks) for chunks in zip(*results)]
                yield pa.record_batch(columns, schema=output_schema)

    partitioned = df.repartition(key).sortWithinPartitions(key)
    return partitioned.mapInArrow(process_partition, from_arrow_schema(output_schema))


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield batch.slice(0, last_group_start)
        pending = [batch.slice(last_group_start)]
    yield from pending
