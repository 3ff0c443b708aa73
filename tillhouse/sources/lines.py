"""Source file and position metadata for streams of text lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.groups import iter_group_slices


def add_line_positions(lines_df: DataFrame) -> DataFrame:
    """Add `file`, its `modified` time, `block` and `index` to lines read directly from files.

    Spark splits large files into blocks. `block` is the byte offset of a line's block, and `index`
    is the 1-based line number within it, so their sum is unique and increasing within a file.
    """

    @F.arrow_udf("long")
    def number_lines_in_block(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        current_block, line_count = None, 0
        for batch in batches:
            block_ids = batch.to_numpy()
            for group in iter_group_slices(block_ids):
                offset = line_count if block_ids[group.start] == current_block else 0
                current_block = block_ids[group.start]
                line_count = offset + group.stop - group.start
                yield pa.array(np.arange(offset, line_count) + 1)

    file_path = F.col("_metadata.file_path")
    block_start = F.col("_metadata.file_block_start")
    # Mark the UDF nondeterministic to block filter pushdown, so that it counts every line.
    index = number_lines_in_block.asNondeterministic()(
        F.xxhash64(file_path, block_start)
    )
    return lines_df.select(
        "value",
        file_path.alias("file"),
        F.col("_metadata.file_modification_time").alias("modified"),
        block_start.alias("block"),
        index.alias("index"),
    )
