"""Compaction of a file-based topic's small batches into a few large files per event date."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.functions import documents, times
from tillhouse.session import configured
from tillhouse.sources import files
from tillhouse.sources.journal import CommitLog
from tillhouse.sources.tables import DayPartitionedTable
from tillhouse.sources.topics import RECORD_COLUMN, decode


@dataclass(frozen=True)
class CompactedTopic:
    """A file-based `topic` of events with a `ts`, whose older batches are compacted into `history`.

    The history table stores the parsed fields and the raw `record`. A single commit swaps its
    partitions and marks the batches as compacted, so the history and the pending batches together
    always contain each row exactly once.
    """

    topic: str
    history: str
    schema: StructType = field(default_factory=lambda: schemas.PAGE_EVENT)

    @property
    def table(self) -> DayPartitionedTable:
        """The history table, partitioned by `dt`, the date of each row's `ts`."""
        extra_fields = schemas.build_struct(
            **{RECORD_COLUMN: schemas.TEXT}, dt=schemas.DATE
        )
        return DayPartitionedTable(
            self.history, StructType([*self.schema, *extra_fields])
        )

    def compact(self, spark: SparkSession, file_bytes: int = 128 << 20) -> None:
        """Compact pending batches into the history, rewriting only the affected partitions."""
        latest_commit = CommitLog(self.history).latest(spark)
        if not (batches := self._open_batches(spark, latest_commit)):
            return
        # The parsed fields duplicate the raw record, so shuffle only the record and parse on write.
        new_df = self._read_batches(spark, batches).select(RECORD_COLUMN, "dt")
        days = [day for (day,) in new_df.select("dt").distinct().collect()]
        is_affected = F.col("dt").isin(days) | (F.isnull("dt") & F.lit(None in days))
        merged_df = (
            self.table.read(spark, latest_commit)
            .where(is_affected)
            .select(RECORD_COLUMN, "dt")
            .union(new_df)
        )
        write_conf = {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(file_bytes),
            # Each task handles only a few dates, so use concurrent writers to avoid a sort.
            "spark.sql.maxConcurrentOutputFileWriters": "16",
        }
        with configured(spark, write_conf):
            self.table.replace(
                merged_df, expand=self._typed, merged_through=batches[-1]
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all rows written to the topic, both compacted and pending."""
        latest_commit = CommitLog(self.history).latest(spark)
        pending_df = self._read_batches(spark, self._open_batches(spark, latest_commit))
        return self.table.read(spark, latest_commit).unionByName(pending_df)

    def retired(self, spark: SparkSession) -> list[str]:
        """List compacted batch paths, for a retention policy to delete once all streams read them."""
        last_compacted = CommitLog(self.history).latest(spark).get("merged_through", "")
        compacted_batches = (
            name for name in files.children(spark, self.topic) if name <= last_compacted
        )
        return [f"{self.topic}/{name}" for name in compacted_batches]

    def _open_batches(self, spark: SparkSession, commit: dict) -> list[str]:
        last_compacted = commit.get("merged_through", "")
        return [
            name for name in files.children(spark, self.topic) if name > last_compacted
        ]

    def _typed(self, records_df: DataFrame) -> DataFrame:
        return documents.with_json_fields(records_df, RECORD_COLUMN, self.schema)

    def _read_batches(self, spark: SparkSession, batches: list[str]) -> DataFrame:
        lines_df = spark.read.schema("value string").text(
            [f"{self.topic}/{name}" for name in batches]
        )
        return decode(lines_df, self.schema).withColumn("dt", times.day_of(F.col("ts")))


def compute_daily_totals(history_df: DataFrame) -> DataFrame:
    """Return daily row, display and distinct device counts and the `seq` range of page events."""
    return history_df.groupBy("dt").agg(
        F.count("*").alias("row_ct"),
        F.sum(F.coalesce(F.array_size("displays"), F.lit(0))).alias("display_ct"),
        F.count_distinct("common.mid").alias("device_ct"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
