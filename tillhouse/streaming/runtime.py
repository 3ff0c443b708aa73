"""Streaming job runtime: job definitions, query startup, checkpoint recovery and termination."""

from __future__ import annotations

import json
import math
import threading
import uuid
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from enum import StrEnum
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.functions import times
from tillhouse.operators.orders import Spread
from tillhouse.operators.products import LINE_AMOUNT_COLUMN
from tillhouse.operators.windows import (
    EVENT_TIME,
    format_interval,
    to_stream_timestamp,
    clamp_time,
)
from tillhouse.session import run_concurrently, configured, prepare
from tillhouse.sources import files
from tillhouse.sources.tables import measured
from tillhouse.sources.topics import (
    RECORD_COLUMN,
    FolderTopic,
    StoredTopic,
    record_to_json,
)
from tillhouse.streaming import backlog
from tillhouse.streaming.layout import Layout

# A watermark delay longer than the supported date range, so that no row is late, and an
# end-of-input timestamp large enough to advance the watermark past that range despite the delay.
UNBOUNDED_WATERMARK_DELAY = "3660000 days"
_END_OF_TIME_MS = 10 * times.MAX_EPOCH_MS

# Quarantine candidates are unioned with a job's output in this struct column. They are written to
# the quarantine only if the watermark has reached `from_watermark`.
_QUARANTINE_COLUMN = "_aside"
_QUARANTINE_SCHEMA = StructType([*schemas.REJECTED]).add("from_watermark", schemas.LONG)

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_QUERY_DEFAULTS = {
    # Keep state in RocksDB rather than on the JVM heap, and upload only the changelog on commit.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Mitigate hot keys: merge sessions before the shuffle and split skewed join partitions after it.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# On a local file system, renames are atomic and files already have checksums.
_LOCAL_FS_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
# PropagateEmptyRelation prunes inputs that are empty in a batch, which can change the state schema.
_EXCLUDED_RULES_KEY = "spark.sql.optimizer.excludedRules"
_PROPAGATE_EMPTY_RELATION_RULE = (
    "org.apache.spark.sql.catalyst.optimizer.PropagateEmptyRelation"
)
# Spark disables adaptive query execution for stateful queries, including inside foreachBatch.
_BATCH_SETTINGS = {"spark.sql.adaptive.enabled": "true"}
_query_start_lock = threading.Lock()

BatchWriter = Callable[[DataFrame, int], None]
FlowBuilder = Callable[["Run"], Sequence["Flow | TextFlow"]]


class Mode(StrEnum):
    """Execution mode that determines when a job terminates."""

    LIVE = "live"
    """Run continuously until stopped."""
    DRAIN = "drain"
    """Process the available input and stop. Open windows stay in the checkpoint for the next run."""
    FINAL = "final"
    """Process a bounded input, close all windows and stop. Any subsequent rows would be late."""


@dataclass(frozen=True)
class Settings:
    """Configuration for a job run.

    Attributes:
        disorder: Watermark delay. Defaults to the job's own value.
        max_lead_ms: How far an event may be ahead of processing time before it is quarantined.
            Without a limit, one device with a wrong clock can advance the watermark and make
            other rows late.
        keep_late: Whether to quarantine late rows, at the cost of reading the input twice.
        wait_for_all: Whether product statistics wait for the slowest of their eight inputs.
        batch_limit: Maximum number of files or broker records per input and micro-batch. The
            watermark delay must then cover the time span of the files in one upstream batch.
        batch_bytes: Target batch size for a final run, used instead of `batch_limit` and
            `disorder`. Larger inputs are split into batches of about this size, using the
            smallest watermark delay that makes no row late.
        interval: Trigger interval of a live run.
        as_of: Reference time for ages and report timestamps. Defaults to each batch's
            processing time.
        join_spread: Number of salt buckets per order in stream joins. Cannot change after the
            first run.
        hot_order_lines: Hot key threshold. An order with more lines in the first run's backlog
            gets one salt bucket per this many lines.
        hold_ms: How long jobs buffer a device's events before sorting them. Larger values lower
            the cost and increase latency without changing the result. Must divide a day evenly
            and cannot change after the first run.
        amount: Column that each order line contributes to its SKU's revenue. 'total_amount' uses
            the total of the whole order.
        echo: Whether to also print summary rows to the console.
    """

    mode: Mode = Mode.LIVE
    disorder: str | None = None
    max_lead_ms: int | None = None
    keep_late: bool = True
    wait_for_all: bool = False
    batch_limit: int | None = None
    batch_bytes: int | None = None
    interval: str = "3 seconds"
    as_of: datetime | None = None
    join_spread: int = 1
    hot_order_lines: int = 100_000
    hold_ms: int = 5_000
    amount: str = LINE_AMOUNT_COLUMN
    echo: bool = False

    def __post_init__(self) -> None:
        if self.hold_ms <= 0 or times.DAY_MS % self.hold_ms:
            raise ValueError(
                f"hold_ms must divide a day, which {self.hold_ms} does not"
            )

    def now(self) -> datetime:
        """Return the batch reference time: `as_of` if set, otherwise the current UTC time."""
        return self.as_of or datetime.now(UTC)

    def report_ms(self) -> int:
        """Return the report timestamp for summary rows, in epoch milliseconds."""
        return times.to_epoch_ms(self.now())


@dataclass(frozen=True)
class Flow:
    """One streaming query of a job: a streaming DataFrame and its micro-batch writer."""

    rows: DataFrame
    write: BatchWriter
    name: str = "main"
    output_mode: str = "append"
    stateful: bool = True
    sift: Callable[[DataFrame, int], DataFrame] = lambda batch_df, _: batch_df
    keep: Callable[[DataFrame], AbstractContextManager[DataFrame]] = measured

    def writer(self) -> DataStreamWriter:
        """Build the stream writer. The caller sets the checkpoint location and trigger."""
        write_batch = self._write_stateful if self.stateful else self.write
        return self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            write_batch
        )

    def _write_stateful(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materializing commits every partition's state once, even if the writer skips the batch.
        with self.keep(self.sift(batch_df, batch_id)) as batch_df:
            if not batch_df.isEmpty():
                with configured(batch_df.sparkSession, _BATCH_SETTINGS):
                    self.write(batch_df, batch_id)


@dataclass(frozen=True)
class TextFlow:
    """A streaming query that writes partitioned text files through Spark's exactly-once file sink."""

    rows: DataFrame
    path: str
    partition_by: str
    name: str

    def writer(self) -> DataStreamWriter:
        """Build the stream writer. The caller sets the checkpoint location and trigger."""
        writer = self.rows.writeStream.format("text").options(
            path=self.path, compression="none"
        )
        return writer.partitionBy(self.partition_by)


class Run:
    """Execution context that gives a job its sources, sinks and settings as it builds its flows."""

    def __init__(
        self, job: Job, spark: SparkSession, layout: Layout, settings: Settings
    ):
        self.job = job
        self.spark = prepare(spark)
        self.layout = layout
        self.settings = settings
        self.checkpoint = f"{layout.checkpoint}/{job.name}"
        self._aside: list[DataFrame] = []
        self._measured_disorders: dict[str, int] = {}

    @cached_property
    def batches(self) -> int:
        """The number of micro-batches that `batch_bytes` splits the input into."""
        topics = [self.layout.topic(name) for name in self.job.reads]
        is_size_limited = self.settings.mode is Mode.FINAL and self.settings.batch_bytes
        if not is_size_limited or self.job.in_order:
            return 1
        if not all(isinstance(topic, FolderTopic) for topic in topics):
            raise ValueError(
                "batch_bytes needs stored inputs; give a broker a batch_limit"
            )
        backlog_bytes = sum(topic.waiting_bytes(self.spark) for topic in topics)
        return max(1, math.ceil(backlog_bytes / self.settings.batch_bytes))

    def messages(self, topic: str) -> DataFrame:
        """Stream a topic's raw messages."""
        limit = self._limit(topic, schemas.RAW_MESSAGE)
        return self.layout.topic(topic).stream_messages(self.spark, limit)

    def records(
        self, topic: str, schema: StructType, *required_fields: str
    ) -> DataFrame:
        """Stream a topic's typed records, parsing only `required_fields` if any are given.

        Nested fields use dot notation, such as 'common.mid'. The `record` column is never pruned.
        """
        source = self.layout.topic(topic)
        if required_fields and not isinstance(source, StoredTopic):
            schema = schemas.prune_schema(schema, *required_fields)
        return source.stream(self.spark, schema, self._limit(topic, schema))

    def table(self, topic: str, schema: StructType) -> DataFrame:
        """Stream a topic's typed records and register them as a temp view named after the topic."""
        df = self.records(topic, schema).drop(RECORD_COLUMN)
        df.createOrReplaceTempView(topic)
        return df

    def watermarked(self, df: DataFrame, open_until: Column | None = None) -> DataFrame:
        """Drop rows with a null `ts` and add a watermarked `event_time`, clamping out-of-range times.

        `open_until` is the time until which the downstream operator accepts a row, such as the end
        of its window, and defaults to the row's own time. Rows that arrive once the watermark has
        reached it are quarantined as 'late'. Rows beyond `max_lead_ms` are quarantined as 'future'.

        The end-of-input marker is unioned in before the watermark and filtered out after it. It
        advances the watermark so that Spark can close the last windows of a bounded input.
        """
        df = df.dropna(subset="ts")
        ts = clamp_time(F.col("ts"))
        payload = F.col("message") if "message" in df.columns else record_to_json(df)
        if self.settings.max_lead_ms is not None:
            is_future = (
                ts > F.unix_millis(F.current_timestamp()) + self.settings.max_lead_ms
            )
            future_df = df.where(is_future).withColumns(
                {"message": payload, "verdict": F.lit("future")}
            )
            self.set_aside(future_df)
            df = df.where(~is_future)
        if self.settings.keep_late:
            cutoff_ms = F.unix_millis(
                to_stream_timestamp(ts if open_until is None else open_until)
            )
            self.set_aside(
                df.withColumns({"message": payload, "verdict": F.lit("late")}),
                cutoff_ms,
            )
        return (
            df.withColumn(EVENT_TIME, to_stream_timestamp(ts))
            .unionByName(self._end_marks, allowMissingColumns=True)
            .withWatermark(EVENT_TIME, self._disorder())
            .where(F.unix_millis(EVENT_TIME) < _END_OF_TIME_MS)
        )

    def spread(self, lines_topic: str) -> Spread:
        """Return the join salting config for an order lines topic, fixed by the first run."""
        path = f"{self.checkpoint}/hot_orders"
        topic = self.layout.topic(lines_topic)
        if not files.exists(self.spark, path):
            hot_keys = []
            threshold = self.settings.hot_order_lines
            if topic.waiting_bytes(self.spark) > backlog.MIN_LINE_BYTES * threshold:
                backlog_df = topic.stored_records(
                    self.spark, schemas.build_struct(order_id=schemas.LONG)
                )
                hot_keys = backlog.find_hot_keys(backlog_df, "order_id", threshold)
            files.write_text_if_absent(self.spark, path, json.dumps(hot_keys))
        return Spread(
            self.settings.join_spread,
            json.loads(files.read_text_file(self.spark, path)),
        )

    def quarantine(self, rejected_df: DataFrame, batch_id: int) -> None:
        """Append a batch of rejected (`seq`, `verdict`, `message`) rows to the job's quarantine."""
        self.layout.quarantine(self.job.name).append(rejected_df, batch_id)

    def set_aside(
        self, rejected_df: DataFrame, from_watermark: Column | int = 0
    ) -> None:
        """Register a stream of rejected rows for the job's stateful flow to quarantine."""
        candidates_df = rejected_df.withColumn("from_watermark", F.lit(from_watermark))
        self._aside.append(candidates_df.to(_QUARANTINE_SCHEMA))

    def publisher(self, topic: str) -> BatchWriter:
        """Return a writer that appends each batch to a topic."""
        return self.layout.topic(topic).publish

    def write_summary(
        self, name: str, df: DataFrame, batch_id: int, *topics: str
    ) -> None:
        """Append closed windows to a summary table, then copy them to any database and topics."""
        summary = self.layout.summary(name)
        db_table = self.layout.database_table(name)
        summary.append(df, batch_id)
        writers = [self.publisher(topic) for topic in topics] + (
            [db_table.append] if db_table else []
        )
        if self.settings.echo:
            writers.append(lambda batch_df, _: batch_df.show(truncate=False))
        if writers:
            stored_df = summary.read(df.sparkSession, batch_id)
            run_concurrently(
                df.sparkSession,
                *[partial(writer, stored_df, batch_id) for writer in writers],
            )

    def mark_end_of_input(self) -> None:
        """Write an end-of-input marker to signal that no more rows will arrive.

        Every call writes a new marker, because a query that was stopped just before closing its
        windows does nothing on restart unless it finds new input.
        """
        files.write_text_if_absent(
            self.spark, f"{self._end_folder}/{uuid.uuid4()}", str(_END_OF_TIME_MS)
        )

    def start(self) -> list[StreamingQuery]:
        """Start the job's queries, or resume them from their checkpoints."""
        self._check_fixed_settings()
        is_live = self.settings.mode is Mode.LIVE
        trigger = (
            {"processingTime": self.settings.interval}
            if is_live
            else {"availableNow": True}
        )
        flows = map(self._with_quarantine, self.job.flows(self))
        if not is_live:
            # Backlog batches are too large to cache, so stage them to files instead.
            flows = [
                replace(flow, keep=files.staged) if isinstance(flow, Flow) else flow
                for flow in flows
            ]
        writers = [
            flow.writer()
            .option("checkpointLocation", f"{self.checkpoint}/{flow.name}")
            .trigger(**trigger)
            for flow in flows
        ]
        # A query copies the session config at startup, so the overrides are only needed until then.
        with _query_start_lock, configured(self.spark, self._query_settings()):
            return [writer.start() for writer in writers]

    @property
    def _end_folder(self) -> str:
        return f"{self.checkpoint}/end_of_input"

    @cached_property
    def _end_marks(self) -> DataFrame:
        files.ensure_directory(self.spark, self._end_folder)
        markers_df = self.spark.readStream.text(self._end_folder)
        return markers_df.select(
            F.timestamp_millis(F.col("value").cast("long")).alias(EVENT_TIME)
        )

    def _limit(self, topic_name: str, schema: StructType) -> int | None:
        """Return a topic's per-batch read limit and record the watermark delay it requires."""
        if self.batches == 1:
            return self.settings.batch_limit
        topic = self.layout.topic(topic_name)
        if self.job.disorder and topic_name not in self._measured_disorders:
            self._measured_disorders[topic_name] = backlog.compute_watermark_delay_ms(
                self.spark, topic, schema
            )
        return files.ByteLimit(topic.waiting_bytes(self.spark) // self.batches + 1)

    def _disorder(self) -> str:
        if self._measured_disorders:
            return format_interval(max(self._measured_disorders.values()))
        return self.settings.disorder or self.job.disorder

    def _with_quarantine(self, flow: Flow | TextFlow) -> Flow | TextFlow:
        """Union quarantine candidates into a stateful flow to share its batch time and watermark."""
        if not self._aside:
            return flow
        candidates_df = reduce(lambda acc, df: acc.union(df), self._aside).select(
            F.struct("*").alias(_QUARANTINE_COLUMN)
        )
        self._aside = []

        def filter_candidates(batch_df: DataFrame, batch_id: int) -> DataFrame:
            is_rejected = F.col(_QUARANTINE_COLUMN)[
                "from_watermark"
            ] <= self._late_watermark(flow, batch_id)
            return batch_df.where(F.isnull(_QUARANTINE_COLUMN) | is_rejected)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            def write_if_not_empty(writer: BatchWriter, df: DataFrame) -> None:
                if not df.isEmpty():
                    writer(df, batch_id)

            results_df = batch_df.where(F.isnull(_QUARANTINE_COLUMN)).drop(
                _QUARANTINE_COLUMN
            )
            rejected_df = batch_df.where(F.isnotnull(_QUARANTINE_COLUMN)).select(
                f"{_QUARANTINE_COLUMN}.*"
            )
            outputs = (flow.write, results_df), (self.quarantine, rejected_df)
            run_concurrently(
                batch_df.sparkSession,
                *[partial(write_if_not_empty, *output) for output in outputs],
            )

        combined_df = flow.rows.unionByName(candidates_df, allowMissingColumns=True)
        return replace(
            flow, rows=combined_df, write=write_batch, sift=filter_candidates
        )

    def _late_watermark(self, flow: Flow, batch_id: int) -> int:
        """Return the previous batch's watermark, which Spark uses to drop this batch's late rows."""
        offsets_dir = f"{self.checkpoint}/{flow.name}/offsets"
        offset_log = files.read_text_file(self.spark, f"{offsets_dir}/{batch_id - 1}")
        return (
            json.loads(offset_log.splitlines()[1])["batchWatermarkMs"]
            if offset_log
            else 0
        )

    def _check_fixed_settings(self) -> None:
        """Reject changes to settings that the checkpointed state keys depend on."""
        path = f"{self.checkpoint}/fixed_settings"
        requested = (
            f"join_spread={self.settings.join_spread}, hold_ms={self.settings.hold_ms}"
        )
        files.write_text_if_absent(self.spark, path, requested)
        if (stored := files.read_text_file(self.spark, path)) != requested:
            raise ValueError(
                f"{self.checkpoint} was started with {stored}, not {requested}"
            )

    def _query_settings(self) -> dict[str, str]:
        defaults = dict(_QUERY_DEFAULTS)
        if files.is_local_filesystem(self.spark, self.checkpoint):
            defaults |= _LOCAL_FS_DEFAULTS
        if files.runs_on_one_machine(self.spark):
            cores = self.spark.sparkContext.defaultParallelism
            defaults["spark.sql.shuffle.partitions"] = str(cores)
        settings = {
            key: self.spark.conf.get(key, value) for key, value in defaults.items()
        }
        excluded_rules = [
            self.spark.conf.get(_EXCLUDED_RULES_KEY, None),
            _PROPAGATE_EMPTY_RELATION_RULE,
        ]
        return settings | {_EXCLUDED_RULES_KEY: ",".join(filter(None, excluded_rules))}


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


@dataclass(frozen=True)
class Job:
    """A streaming job with its input and output topics and tables.

    `disorder` is the default watermark delay for live runs. Jobs with `in_order` set need their
    input in offset order, so they read the entire backlog in one batch.
    """

    name: str
    flows: FlowBuilder
    reads: Sequence[str]
    writes: Sequence[str]
    disorder: str | None = None
    in_order: bool = False

    def start(
        self, spark: SparkSession, layout: Layout, settings: Settings
    ) -> list[StreamingQuery]:
        """Start the job's queries without blocking."""
        return Run(self, spark, layout, settings).start()

    def run(self, spark: SparkSession, layout: Layout, settings: Settings) -> None:
        """Run the job and block until it terminates according to its run mode."""
        run = Run(self, spark, layout, settings)
        if settings.mode is Mode.FINAL and self.disorder:
            if settings.batch_limit or run.batches > 1:
                # Drain the backlog first, or the marker would make rows in later batches late.
                await_all(run.start())
            run.mark_end_of_input()
        await_all(run.start())


def job(
    reads: Sequence[str],
    writes: Sequence[str],
    disorder: str | None = None,
    in_order: bool = False,
) -> Callable[[FlowBuilder], Job]:
    """Decorate a flow builder as a `Job`. Its name becomes the job and checkpoint directory name."""
    return lambda build_flows: Job(
        build_flows.__name__, build_flows, reads, writes, disorder, in_order
    )
