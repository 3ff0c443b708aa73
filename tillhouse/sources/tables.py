"""Output tables on plain Parquet with idempotent batch writes."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillhouse.session import run_concurrently
from tillhouse.sources import files
from tillhouse.sources.journal import CommitLog

_BATCH_COLUMN = "_batch"
_HELPER_METADATA_KEY = "tillhouse.helper"

# Filters rows on their key columns.
DataFrameFilter = Callable[[DataFrame], DataFrame]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def measured(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `cached`, but materialize eagerly so that join planning uses accurate size statistics."""
    with cached(rows):
        rows.count()
        yield rows


def helper(column: Column, name: str) -> Column:
    """Alias a column and tag it as an intermediate helper column that sinks do not store."""
    return column.alias(name, metadata={_HELPER_METADATA_KEY: True})


def drop_helper_columns(rows: DataFrame) -> DataFrame:
    """Drop the columns tagged by `helper`, which lets Spark prune their computation."""
    return rows.drop(
        *[
            field.name
            for field in rows.schema
            if field.metadata.get(_HELPER_METADATA_KEY)
        ]
    )


def fan_out(rows: DataFrame, *writers: Callable[[DataFrame], object]) -> None:
    """Drop helper columns, compute the result once and pass it to all writers concurrently."""
    rows = drop_helper_columns(rows)
    with cached(rows) if len(writers) > 1 else nullcontext():
        run_concurrently(
            rows.sparkSession, *[partial(write, rows) for write in writers]
        )


def materialize_table(rows: DataFrame, path: str, *partition_columns: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.parquet(path, partitionBy=list(partition_columns) or None)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .select(*rows.schema.names)
    )


@dataclass(frozen=True)
class DayPartitionedTable:
    """A table partitioned by day, with atomic overwrites of whole partitions.

    Each run writes to new directories, and the commit log maps each partition to its current one.
    """

    path: str
    schema: StructType
    day_columns: Sequence[str] = ("dt",)

    def replace(
        self,
        rows: DataFrame,
        clear_range: tuple[date, date] | None = None,
        expand: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        **metadata: object,
    ) -> None:
        """Overwrite the partitions present in `rows` and drop any others within `clear_range`.

        `expand` adds derived columns after the shuffle.
        `metadata` is stored in the same commit, so it takes effect atomically with the data.
        """
        spark = rows.sparkSession
        commit_log = CommitLog(self.path)
        last_commit = commit_log.latest(spark)
        run_dir = f"run={last_commit['number'] + 1:06d}-{uuid.uuid4().hex[:8]}"
        rebalanced_df = expand(rows.hint("rebalance", *self.day_columns)).to(
            self.schema
        )
        rebalanced_df.write.partitionBy(*self.day_columns).parquet(
            f"{self.path}/{run_dir}"
        )
        days = last_commit.get("days", {})
        if clear_range:
            first, last = (f"{self.day_columns[0]}={day}" for day in clear_range)
            days = {
                day: run
                for day, run in days.items()
                if not first <= day.split("/")[0] <= last
            }
        commit_log.add(
            spark,
            last_commit,
            days=days | dict.fromkeys(self._days(spark, run_dir), run_dir),
            **metadata,
        )

    def read(self, spark: SparkSession, commit: dict | None = None) -> DataFrame:
        """Read the table as of `commit` (default: latest). Filters on the day prune partitions."""
        files.ensure_directory(spark, self.path)
        reader = spark.read.schema(self.schema).option("basePath", self.path)
        commit = commit or CommitLog(self.path).latest(spark)
        return reader.parquet(*self._folders(commit)).select(*self.schema.names)

    def superseded(self, spark: SparkSession) -> list[str]:
        """List partition directories that new readers no longer need, for retention cleanup."""
        last_commit = CommitLog(self.path).latest(spark)
        uncommitted_prefix = f"run={last_commit['number'] + 1:06d}"
        runs = [
            run for run in files.children(spark, self.path) if run < uncommitted_prefix
        ]
        written_paths = {
            f"{self.path}/{run}/{day}" for run in runs for day in self._days(spark, run)
        }
        return sorted(written_paths - set(self._folders(last_commit)))

    def _folders(self, commit: dict) -> list[str]:
        return [
            f"{self.path}/{run}/{day}" for day, run in commit.get("days", {}).items()
        ]

    def _days(self, spark: SparkSession, run_dir: str) -> list[str]:
        days = [""]
        for _ in self.day_columns:
            listings = (
                (day, files.children(spark, f"{self.path}/{run_dir}{day}"))
                for day in days
            )
            days = [f"{day}/{name}" for day, names in listings for name in names]
        return [day.lstrip("/") for day in days]


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one directory per batch."""

    path: str
    schema: StructType

    def append(self, rows: DataFrame, batch_id: files.BatchId) -> None:
        """Append a batch conformed to the table schema, skipping it if already written."""
        write = rows.to(self.schema).write.parquet
        files.write_atomically_if_absent(
            rows.sparkSession, files.get_batch_path(self.path, batch_id), write
        )

    def read(
        self, spark: SparkSession, batch_id: files.BatchId | None = None
    ) -> DataFrame:
        """Read the whole table, or a single batch if `batch_id` is given."""
        files.ensure_directory(spark, self.path)
        path = (
            self.path if batch_id is None else files.get_batch_path(self.path, batch_id)
        )
        return spark.read.schema(self.schema).parquet(path, recursiveFileLookup=True)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the table as a stream, keeping batches whole and in order."""
        files.ensure_directory(spark, self.path)
        return files.stream_reader(spark).schema(self.schema).parquet(self.path)


def _parse_compaction_level(folder: str) -> int:
    return int(folder.rpartition("-")[2])


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, maintained by upserts.

    An upsert writes only the changed rows to a new directory, and a read returns the latest row
    per key. Once a level has `merge_every` directories, they are compacted into one at the next
    level, which limits both read and write amplification. The commit log tracks the active
    directories, so batches never list obsolete ones and a failed write leaves the table unchanged.

    The row with the greatest `newest_by` value wins, by default the one from the latest batch. If
    `newest_by` is None, each column independently keeps its maximum value.
    """

    path: str
    schema: StructType
    key: Sequence[str]
    newest_by: str | None = _BATCH_COLUMN
    merge_every: int = 16

    def upsert(
        self, rows: DataFrame, batch_id: files.BatchId, **metadata: object
    ) -> None:
        """Upsert a batch with at most one row per key, skipping it if already applied.

        A named batch (string ID) is applied between numbered batches without consuming a number.
        `metadata` is stored in the same commit, so it takes effect atomically with the data.
        """
        spark = rows.sparkSession
        last_commit = self.state(spark)
        is_named = isinstance(batch_id, str)
        if batch_id == last_commit.get("named_batch") or (
            not is_named and batch_id <= last_commit["batch"]
        ):
            return
        batch_number = last_commit["batch"] if is_named else batch_id
        output_df = rows.to(self.schema).withColumn(
            _BATCH_COLUMN, F.lit(last_commit["number"]).cast("long")
        )
        folders = last_commit["folders"]
        for level in count():
            new_folder = (
                f"{uuid.uuid4().hex[:8]}-{last_commit['number']:010d}-level-{level:02d}"
            )
            output_df.write.parquet(f"{self.path}/{new_folder}")
            folders = [
                *(
                    folder
                    for folder in folders
                    if _parse_compaction_level(folder) >= level
                ),
                new_folder,
            ]
            level_folders = [
                folder for folder in folders if _parse_compaction_level(folder) == level
            ]
            if len(level_folders) < self.merge_every:
                break
            # Sort by key so that key-filtered reads can skip most of a large directory.
            output_df = self._merged(spark, level_folders).sort(*self.key)
        batch_info = {"named_batch": batch_id} if is_named else {}
        CommitLog(self.path).add(
            spark,
            last_commit,
            batch=batch_number,
            folders=folders,
            **batch_info,
            **metadata,
        )

    def read(
        self, spark: SparkSession, key_filter: DataFrameFilter = lambda rows: rows
    ) -> DataFrame:
        """Read the current rows, applying `key_filter` before row versions are merged."""
        return self._merged(spark, self.state(spark)["folders"], key_filter).drop(
            _BATCH_COLUMN
        )

    def read_range(self, rows: DataFrame, column: str) -> DataFrame:
        """Read the current rows whose key `column` is within that column's min/max range in `rows`."""
        bounds = F.min(column), F.max(column), F.max(F.isnull(column))
        low, high, has_null = rows.agg(*bounds).first()
        in_range = F.col(column).between(low, high) | (
            F.isnull(column) & bool(has_null)
        )
        return self.read(rows.sparkSession, lambda df: df.where(in_range))

    def state(self, spark: SparkSession) -> dict:
        """Return the last numbered `batch` (-1 if none), active `folders` and commit metadata."""
        return {"batch": -1, "folders": [], **CommitLog(self.path).latest(spark)}

    def last_batch(self, spark: SparkSession) -> int:
        """Return the ID of the last numbered batch applied, or -1 if there is none."""
        return self.state(spark)["batch"]

    def superseded(self, spark: SparkSession) -> list[str]:
        """List directories that new readers no longer need, for retention cleanup."""
        last_commit = self.state(spark)
        unreferenced = sorted(
            set(files.children(spark, self.path)) - set(last_commit["folders"])
        )
        obsolete = [
            name
            for name in unreferenced
            if int(name.split("-")[1]) < last_commit["number"]
        ]
        return [f"{self.path}/{name}" for name in obsolete]

    def _merged(
        self,
        spark: SparkSession,
        folders: list[str],
        key_filter: DataFrameFilter = lambda rows: rows,
    ) -> DataFrame:
        reader = spark.read.schema(
            StructType([*self.schema, StructField(_BATCH_COLUMN, LongType())])
        )
        paths = [f"{self.path}/{name}" for name in folders]
        base_df = key_filter(reader.parquet(*paths[:1]))
        if len(paths) < 2:
            return base_df
        # The oldest directory is usually the largest, so shuffle only its updated rows.
        updates_df = key_filter(reader.parquet(*paths[1:]))
        updated_keys_df = updates_df.select(F.struct(*self.key).alias("_changed"))
        join_condition = F.struct(*self.key) == F.col("_changed")
        versions_df = base_df.join(
            updated_keys_df, join_condition, "left_semi"
        ).unionByName(updates_df)
        agg_exprs = [
            self._newest(name).alias(name)
            for name in base_df.columns
            if name not in self.key
        ]
        latest_df = versions_df.groupBy(*self.key).agg(*agg_exprs)
        return base_df.join(updated_keys_df, join_condition, "left_anti").unionByName(
            latest_df
        )

    def _newest(self, column: str) -> Column:
        if self.newest_by is None:
            return F.max(column)
        return F.max_by(
            column, F.struct(self.newest_by, F.col(_BATCH_COLUMN).alias("_tie"))
        )
