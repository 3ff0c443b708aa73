"""Utilities for Hadoop-compatible file systems and the cluster's shared scratch directory."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Streaming jobs use numeric batch ids; backfills to the same location use string ids.
BatchId = int | str


class ByteLimit(int):
    """A micro-batch size limit in bytes; a plain int limits the number of files instead."""


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_path_segment(name: str) -> str:
    """Escape a data-derived name as a single safe path segment; distinct names never collide."""
    return (
        re.sub(r"^_|[^A-Za-z0-9_]", lambda match: f"-{ord(match[0]):x}-", name) or "-"
    )


def get_batch_path(path: str, batch_id: BatchId) -> str:
    """Return the subdirectory for one batch of a topic or table."""
    return f"{path}/batch-{batch_id:0>10}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_local_filesystem(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on the local file system, including mounts."""
    fs, _ = _resolve_hadoop_path(spark, path)
    return fs.getUri().getScheme() == "file"


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create a directory if the path does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or [] if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or directory tree, or 0 if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def replace_suffix(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Rename the files Spark just wrote to a directory so their extension matches their format."""
    for name in children(spark, folder):
        fs, source_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
        if not fs.rename(
            source_path,
            _resolve_hadoop_path(spark, f"{folder}/{name.removesuffix(old)}{new}")[1],
        ):
            raise OSError(f"Could not rename {folder}/{name}")


def stream_reader(
    spark: SparkSession, limit: int | None = None, any_age: bool = False
) -> DataStreamReader:
    """Return a streaming reader that discovers new files in a directory recursively.

    By default Spark tracks a week of file names and skips new files with older timestamps. Jobs
    write their files in chronological order; for external files, set `any_age` to track them all.
    """
    reader = spark.readStream.option("recursiveFileLookup", True)
    if any_age:
        reader = reader.option("maxFileAge", "36500d")
    limit_option = (
        "maxBytesPerTrigger" if isinstance(limit, ByteLimit) else "maxFilesPerTrigger"
    )
    return reader.option(limit_option, limit) if limit else reader


def write_atomically_if_absent(
    spark: SparkSession, target: str, write: Callable[[str], object]
) -> None:
    """Call `write` on a hidden temporary path and rename it to `target`, unless `target` exists.

    The write is atomic and idempotent: readers never see partial output, and Spark can safely
    replay a micro-batch after a failure.
    """
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        return
    temp_path = f"{target.rsplit('/', 1)[0]}/_draft-{uuid.uuid4().hex}"
    write(temp_path)
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, temp_path)[1], target_path
    ):
        raise OSError(
            f"Could not publish {target}; is a second copy of the job running?"
        )


def write_text_if_absent(spark: SparkSession, path: str, content: str) -> None:
    """Create a small text file if it does not exist."""

    def write(temp_path: str) -> None:
        fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(content.encode())
        finally:
            stream.close()

    write_atomically_if_absent(spark, path, write)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Return whether the session is in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors; it must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not runs_on_one_machine(spark):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to storage that survives executor loss, truncating its lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared directory, so it survives executor loss.

    Unlike a checkpoint, the result is compressed, supports column pruning and has accurate size
    statistics, so Spark broadcasts it in a join only if it is small.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, "interim")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Context manager version of `materialize` that deletes the temporary directory on exit.

    Tasks reading a cached DataFrame load whole partitions with all columns and report metrics for
    every upstream operator. Reading the staged table avoids both.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, "staged")
    try:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
