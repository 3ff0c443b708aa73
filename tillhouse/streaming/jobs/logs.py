"""Jobs that archive, import, relay and split raw app messages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions import times
from tillhouse.functions.numbers import total
from tillhouse.operators import logs, visits
from tillhouse.operators.windows import window_end
from tillhouse.schemas import DATE, LONG, TEXT, build_struct
from tillhouse.session import run_concurrently
from tillhouse.sources import files, lines
from tillhouse.sources.tables import AppendTable, KeyedTable, measured
from tillhouse.streaming import layout, ordering
from tillhouse.streaming.layout import Layout
from tillhouse.streaming.runtime import Flow, Run, TextFlow, job

ARCHIVE = "log_archive"
SPLIT_LINES = "split_lines"
SPLIT_TRANSFORMS = {
    layout.START_LOG: partial(logs.whole_records, kind="start"),
    layout.PAGE_LOG: partial(logs.whole_records, kind="page"),
    layout.DISPLAY_LOG: logs.display_records,
}
RELAY_TOPICS = {layout.RAW_LOG: "relayed_log", layout.RAW_CHANGES: "relayed_db"}

# Spark reads an input of up to this size with only as many tasks as it has files.
_SINGLE_TASK_MAX_BYTES = 128 << 20
# The `seq` of an imported line packs the day into the high bits and the line number into this many
# low bits.
_LINE_NUMBER_BITS = 40


@job(reads=[layout.COLLECTED_LOG], writes=[ARCHIVE, layout.RAW_LOG])
def log_archive(run: Run) -> list[Flow | TextFlow]:
    """Archive collected messages verbatim as text partitioned by arrival day, and forward them."""
    messages_df = run.messages(layout.COLLECTED_LOG).where(F.col("message").isNotNull())
    archive_df = messages_df.select("message", logs.arrival_date().alias("dt"))
    forward = run.layout.topic(layout.RAW_LOG).forward
    return [
        TextFlow(
            archive_df, run.layout.path(ARCHIVE), partition_by="dt", name="archive"
        ),
        Flow(messages_df, forward, stateful=False),
    ]


def compute_archive_totals(spark: SparkSession, storage: Layout) -> DataFrame:
    """Compute the raw topic's message count and the archive's size in bytes per arrival day.

    Messages are counted in the topic because one message may span several lines in the archive.
    """
    messages_df = storage.topic(layout.RAW_LOG).read_messages(spark)
    counts_df = messages_df.groupBy(logs.arrival_date().alias("dt")).agg(
        F.count("*").alias("message_ct")
    )
    sizes_df = (
        spark.read.schema("value string, dt string")
        .text(storage.path(ARCHIVE))
        .select(F.col("dt").cast("date"), "_metadata.file_path", "_metadata.file_size")
        .distinct()
        .groupBy("dt")
        .agg(F.sum("file_size").alias("byte_ct"))
    )
    return counts_df.join(sizes_df, "dt", "full")


@job(reads=[ARCHIVE], writes=[layout.RAW_LOG], in_order=True)
def archive_import(run: Run) -> list[Flow]:
    """Import daily text files into the raw topic, encoding the day and line number in `seq`.

    A file's day is the last date in its path, falling back to its modification date. Each day's
    line numbers continue across batches and follow file name order within a batch.
    """
    line_counts_table = KeyedTable(
        f"{run.checkpoint}/lines", build_struct(dt=DATE, lines=LONG), key=["dt"]
    )
    path = run.layout.path(ARCHIVE)
    lines_df = files.stream_reader(
        run.spark, run.settings.batch_limit, any_age=True
    ).text(path)
    path_date = F.regexp_extract("file", r".*(\d{4}-\d\d-\d\d)", 1).try_cast("date")
    file_date = F.coalesce(path_date, times.day_of(F.unix_millis("modified")))
    block_window = Window.partitionBy("dt").orderBy("file", "block")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Rereading the files is cheaper than caching all their lines.
        block_sizes_df = batch_df.groupBy("file", "modified", "block").agg(
            F.count("*").alias("lines")
        )
        with measured(
            block_sizes_df.withColumn("dt", file_date).drop("modified")
        ) as delta_df:
            counts_df = delta_df.unionByName(
                line_counts_table.read_range(delta_df, "dt"), allowMissingColumns=True
            )
            line_offset = F.sum("lines").over(block_window) - F.col("lines")
            with measured(counts_df.withColumn("before", line_offset)) as blocks_df:
                day_base_seq = F.shiftleft(
                    F.unix_date("dt").cast("long"), _LINE_NUMBER_BITS
                )
                messages_df = batch_df.join(blocks_df, ["file", "block"]).select(
                    (day_base_seq + F.col("before") + F.col("index")).alias("seq"),
                    F.timestamp_millis(times.end_of_day_ms(F.col("dt") - 1)).alias(
                        "received_at"
                    ),
                    F.col("value").alias("message"),
                )
                # Forward the lines before committing the counts, so a retry assigns the same `seq`.
                run.layout.topic(layout.RAW_LOG).forward(messages_df, batch_id)
                line_counts_table.upsert(
                    blocks_df.groupBy("dt").agg(F.sum("lines").alias("lines")), batch_id
                )

    return [Flow(lines.add_line_positions(lines_df), process_batch, stateful=False)]


def decode_archive_position() -> list[Column]:
    """Decode the `seq` of an imported line into `dt` and `line_no` columns."""
    day = F.date_from_unix_date(F.shiftright("seq", _LINE_NUMBER_BITS).cast("int"))
    return [
        day.alias("dt"),
        F.col("seq").bitwiseAND(2**_LINE_NUMBER_BITS - 1).alias("line_no"),
    ]


@job(reads=list(RELAY_TOPICS), writes=list(RELAY_TOPICS.values()))
def topic_relay(run: Run) -> list[Flow]:
    """Republish both raw topics as keyless JSON records, e.g. from a broker to directories."""
    return [
        Flow(run.messages(source), run.publisher(target), name=source, stateful=False)
        for source, target in RELAY_TOPICS.items()
    ]


def compute_relay_totals(spark: SparkSession, storage: Layout) -> DataFrame:
    """Compute the relayed record count, bytes and `seq` range per source topic and arrival day."""
    logs_df, changes_df = (
        storage.topic(target)
        .read(spark, schemas.RAW_MESSAGE)
        .withColumn("topic", F.lit(source))
        for source, target in RELAY_TOPICS.items()
    )
    return (
        logs_df.unionByName(changes_df)
        .groupBy("topic", logs.arrival_date().alias("dt"))
        .agg(
            F.count("*").alias("record_ct"),
            total(F.octet_length("message")).alias("byte_ct"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def get_split_lines_table(storage: Layout) -> AppendTable:
    """Return the audit table of messages emitted by `log_split`, written if an archive is an input."""
    return AppendTable(
        storage.path(SPLIT_LINES), build_struct(seq=LONG, mid=TEXT, ts=LONG, kind=TEXT)
    )


@job(reads=[layout.RAW_LOG], writes=list(SPLIT_TRANSFORMS), disorder="3 seconds")
def log_split(run: Run) -> list[Flow]:
    """Validate app messages, correct the new-visitor flag and split them into three topics."""
    messages_df = run.messages(layout.RAW_LOG)
    if (
        0
        < run.layout.topic(layout.RAW_LOG).waiting_bytes(run.spark)
        < _SINGLE_TASK_MAX_BYTES
    ):
        messages_df = messages_df.repartition("received_at", "seq")
    classified_df = ordering.force_shuffle_reuse(
        logs.classify_logs(logs.judge_logs(messages_df))
    )
    run.set_aside(logs.rejected(classified_df))
    buffer_ms = run.settings.hold_ms
    events_df = run.watermarked(
        logs.filter_valid(classified_df).drop("verdict"), window_end(buffer_ms)
    )
    buffered_df = ordering.buffer_until_window_close(events_df, buffer_ms)

    def publish(topic: str, batch_id: int, flagged_df: DataFrame) -> None:
        run.publisher(topic)(SPLIT_TRANSFORMS[topic](flagged_df), batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with measured(
            ordering.get_first_events(batch_df, ["mid"], "seq")
        ) as first_events_df:
            flagged_df = visits.flag_new_visitors(
                batch_df.where(~F.col(ordering.FIRST_SEEN_MARKER)), first_events_df
            )
            publishers = [
                partial(publish, topic, batch_id, flagged_df)
                for topic in SPLIT_TRANSFORMS
            ]
            if ARCHIVE in run.layout.inputs:
                publishers.append(
                    partial(
                        get_split_lines_table(run.layout).append, flagged_df, batch_id
                    )
                )
            run_concurrently(batch_df.sparkSession, *publishers)

    return [
        Flow(
            ordering.add_first_seen_markers(buffered_df, events_df, buffer_ms),
            process_batch,
        )
    ]


def read_split_topics(spark: SparkSession, storage: Layout) -> DataFrame:
    """Read the main fields of the start, page and display topics into one DataFrame."""
    return logs.summarize_split_logs(
        storage.topic(layout.START_LOG).read(spark, schemas.START_EVENT),
        storage.topic(layout.PAGE_LOG).read(spark, schemas.PAGE_EVENT),
        storage.topic(layout.DISPLAY_LOG).read(spark, schemas.DISPLAY_EVENT),
    )
