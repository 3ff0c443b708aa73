"""Helpers for running vectorised Python on Arrow batches, in chunks that bound task memory."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.operators.groups import iter_group_slices
from tillhouse.session import prepare

CHUNK_BYTES = 1 << 21
PORTION_ROWS = 4096


def sanitize_text(column: str | Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few chunks, unless the session already configures a limit."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    prepare(spark).conf.set(
        config_key, spark.conf.get(config_key, str(4 * CHUNK_BYTES))
    )


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of about `CHUNK_BYTES`, never splitting an individual text."""
    sizes = np.maximum(pc.binary_length(texts).to_numpy(), CHUNK_BYTES // PORTION_ROWS)
    return iter_group_slices(np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values using the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def with_text_features(
    df: DataFrame,
    text_col: str,
    compute_features: Callable[[pa.Array], Iterable],
    schema: pa.Schema,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute_features` to arrays of non-null texts.

    Existing columns with the same names are replaced. Only the text column is sent to Python, and
    no shuffle is needed.
    """
    limit_arrow_batch_size(df.sparkSession)

    @F.arrow_udf(from_arrow_schema(schema))
    def features_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk_slice in iter_chunk_slices(texts):
                yield pa.record_batch(
                    list(compute_features(texts[chunk_slice])), schema=schema
                ).to_struct_array()
        # Release memory, since this worker may now sit idle alongside those of other stages.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so that a downstream filter on a field does not re-evaluate it.
    return expand_struct(
        df, features_udf.asNondeterministic()(sanitize_text(text_col)), schema.names
    )


def expand_struct(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the fields of a struct as top-level columns, evaluating the struct only once."""
    temp_col = temp_column_name()
    field_columns = {name: F.col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct).withColumns(field_columns).drop(temp_col)
