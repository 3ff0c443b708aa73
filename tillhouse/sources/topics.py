"""Topics: append-only streams that jobs use to exchange data.

A topic carries either raw *messages* (`seq`, `received_at`, `message`) or JSON *records*. Records
are read as typed columns plus a `record` column holding the full event, so that a job can forward
it without losing fields outside its schema.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructType

from tillhouse import schemas
from tillhouse.functions import documents
from tillhouse.operators.logs import explode_displays
from tillhouse.sources import files
from tillhouse.sources.lines import add_line_positions

RECORD_COLUMN = "record"

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Gzip is not splittable (one task reads each file), so cap the file size.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "100000",
}


def add_record_column(df: DataFrame) -> DataFrame:
    """Add a `record` struct column containing all columns of the row."""
    return df.withColumn(RECORD_COLUMN, F.struct(*df.columns))


def record_to_json(df: DataFrame) -> Column:
    """Serialize each row to JSON, using `record` if present and all columns otherwise."""
    if RECORD_COLUMN not in df.columns:
        return F.to_json(F.struct(*df.columns), _JSON_OPTIONS)
    if isinstance(df.schema[RECORD_COLUMN].dataType, StringType):
        return F.col(RECORD_COLUMN)
    return F.to_json(RECORD_COLUMN, _JSON_OPTIONS)


def decode(
    lines_df: DataFrame, schema: StructType, position: Column | None = None
) -> DataFrame:
    """Parse the JSON in `value` into typed columns, keeping the raw text as `record`.

    A missing `seq` falls back to `position`.
    """
    raw_json = F.col("value").alias(RECORD_COLUMN)
    if position is None or "seq" not in schema.names:
        return documents.with_json_fields(
            lines_df.select(raw_json), RECORD_COLUMN, schema
        )
    parsed_df = documents.with_json_fields(
        lines_df.select(raw_json, position.alias("position")), RECORD_COLUMN, schema
    )
    return parsed_df.withColumn("seq", F.coalesce("seq", "position")).drop("position")


def _decode_files(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Like `decode`, with positions that follow line order from a hashed per-file base offset."""
    if "seq" not in schema.names:
        return decode(lines_df, schema)
    position = (
        F.shiftrightunsigned(F.xxhash64("file"), 2) + F.col("block") + F.col("index")
    )
    return decode(add_line_positions(lines_df), schema, position)


def _add_file_modified_time(df: DataFrame) -> DataFrame:
    return df.withColumn("modified", F.col("_metadata.file_modification_time"))


class Topic(ABC):
    """Base class for topics.

    `limit` caps the micro-batch size: in files or bytes for a directory, in records for a broker.
    """

    def waiting_bytes(self, spark: SparkSession) -> int:
        """Return the backlog size in bytes that can be scanned before streaming (0 for a broker)."""
        return 0

    @abstractmethod
    def stream_messages(
        self, spark: SparkSession, limit: int | None = None
    ) -> DataFrame:
        """Stream raw messages."""

    @abstractmethod
    def stream(
        self, spark: SparkSession, schema: StructType, limit: int | None = None
    ) -> DataFrame:
        """Stream typed records."""

    @abstractmethod
    def forward(self, messages_df: DataFrame, batch_id: files.BatchId) -> None:
        """Append one batch of raw messages unchanged."""

    @abstractmethod
    def publish(self, df: DataFrame, batch_id: files.BatchId) -> None:
        """Append one batch of rows as JSON records."""


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic with one subdirectory per batch: JSON Lines for records, Parquet for raw messages.

    Assumes a single writer job. Batch writes are atomic and idempotent. Records are gzipped if
    `compressed` is set; readers accept both compressed and uncompressed files.
    """

    path: str
    compressed: bool = field(default=False, kw_only=True)

    def waiting_bytes(self, spark):
        return files.size(spark, self.path)

    def _reader(self, spark: SparkSession, limit: int | None) -> DataStreamReader:
        return files.stream_reader(spark, limit)

    def _read_parquet(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return spark.read.schema(schema).parquet(self.path, recursiveFileLookup=True)

    def _stream_parquet(
        self, spark: SparkSession, schema: StructType, limit: int | None
    ) -> DataFrame:
        # The file stream source accepts a single file only if its path is a glob pattern.
        parent, separator, name = self.path.rpartition("/")
        glob_pattern = f"{parent}{separator}{{{name}}}"
        return self._reader(spark, limit).schema(schema).parquet(glob_pattern)

    def stream_messages(self, spark, limit=None):
        return self._stream_parquet(spark, schemas.RAW_MESSAGE, limit)

    def stream(self, spark, schema, limit=None):
        files.ensure_directory(spark, self.path)
        return _decode_files(self._reader(spark, limit).text(self.path), schema)

    def forward(self, messages_df, batch_id):
        raw_df = messages_df.select(*schemas.RAW_MESSAGE.names)
        files.write_atomically_if_absent(
            messages_df.sparkSession, self._batch(batch_id), raw_df.write.parquet
        )

    def publish(self, df, batch_id):
        options = _GZIP_OPTIONS if self.compressed else {}
        writer = df.select(record_to_json(df)).write.options(**options)
        files.write_atomically_if_absent(
            df.sparkSession, self._batch(batch_id), writer.text
        )

    def read_messages(self, spark: SparkSession) -> DataFrame:
        """Read all raw messages as a batch DataFrame."""
        files.ensure_directory(spark, self.path)
        return self._read_parquet(spark, schemas.RAW_MESSAGE)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read all records as a batch DataFrame."""
        files.ensure_directory(spark, self.path)
        return decode(
            spark.read.text(self.path, recursiveFileLookup=True), schema
        ).drop(RECORD_COLUMN)

    def positions(self, spark: SparkSession) -> DataFrame:
        """Read the `seq` of every JSON record, skipping the full parse when it is the first field."""
        files.ensure_directory(spark, self.path)
        first_field = F.substring_index("value", ",", 1)
        seq_digits = F.regexp_extract(
            first_field, rf'\A\{{"{documents.JSON_KEYS["seq"]}":(-?\d+)\z', 1
        )
        lines_df = (
            spark.read.text(self.path, recursiveFileLookup=True)
            .withColumn("leading", F.nullif(seq_digits, F.lit("")).try_cast("long"))
            .withColumn("value", F.when(F.isnull("leading"), F.col("value")))
        )
        parsed_df = documents.with_json_fields(
            lines_df, "value", schemas.build_struct(seq=schemas.LONG)
        )
        return parsed_df.select(F.coalesce("leading", "seq").alias("seq"))

    def stored_messages(self, spark: SparkSession) -> DataFrame:
        """Read all raw messages, with the file modification time as `modified`."""
        return _add_file_modified_time(self.read_messages(spark))

    def stored_records(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the `schema` fields of all records, with the file modification time as `modified`."""
        files.ensure_directory(spark, self.path)
        lines_df = _add_file_modified_time(
            spark.read.text(self.path, recursiveFileLookup=True)
        )
        return documents.with_json_fields(lines_df, "value", schema)

    def _batch(self, batch_id: files.BatchId) -> str:
        return files.get_batch_path(self.path, batch_id)


@dataclass(frozen=True)
class StoredTopic(FolderTopic):
    """A read-only topic backed by a Parquet table, or by the subset selected by `part`.

    The part 'displays' explodes a page log's displays. Any other filters on the `topic` column.
    """

    part: str | None = None

    def _reader(self, spark, limit):
        if not files.exists(spark, self.path):
            raise FileNotFoundError(self.path)
        return files.stream_reader(spark, limit, any_age=True)

    def _picked(
        self, scan: Callable[[StructType], DataFrame], schema: StructType
    ) -> DataFrame:
        if self.part == "displays":
            return explode_displays(scan(schemas.PAGE_EVENT)).select(schema.names)
        return (
            scan(schema).where(F.col("topic") == self.part)
            if self.part
            else scan(schema)
        )

    def stream(self, spark, schema, limit=None):
        return add_record_column(
            self._picked(partial(self._stream_parquet, spark, limit=limit), schema)
        )

    def read(self, spark, schema):
        return self._picked(partial(self._read_parquet, spark), schema)

    def stored_records(self, spark, schema):
        return _add_file_modified_time(self._read_parquet(spark, schema))

    def _batch(self, batch_id):
        raise ValueError(f"{self.path} is a stored table, which jobs only read")


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. Requires the Spark Kafka connector on the classpath.

    Reads only committed records, starting from the latest offset on the first run. Records are
    written without a key. Delivery is at-least-once, so a batch that fails midway can produce
    duplicates.
    """

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    MAX_PARTITIONS = 65_536

    def read_options(self, limit: int | None = None) -> dict[str, str]:
        """Return the Kafka source options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "latest",
            "kafka.isolation.level": "read_committed",
            **({"maxOffsetsPerTrigger": str(limit)} if limit else {}),
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.enable.idempotence": "true",
            **self.options,
        }

    @classmethod
    def envelopes(cls, kafka_df: DataFrame) -> DataFrame:
        """Convert Kafka rows to raw messages; `seq` is unique and increases within a partition."""
        return kafka_df.select(
            (F.col("offset") * cls.MAX_PARTITIONS + F.col("partition")).alias("seq"),
            F.col("timestamp").alias("received_at"),
            F.col("value").cast("string").alias("message"),
        )

    def stream_messages(self, spark, limit=None):
        return self.envelopes(
            spark.readStream.load(format="kafka", **self.read_options(limit))
        )

    def stream(self, spark, schema, limit=None):
        messages_df = self.stream_messages(spark, limit)
        return decode(
            messages_df.withColumnRenamed("message", "value"), schema, F.col("seq")
        )

    def forward(self, messages_df, batch_id):
        self._send(messages_df, F.col("message"))

    def publish(self, df, batch_id):
        self._send(df, record_to_json(df))

    def _send(self, df: DataFrame, payload: Column) -> None:
        df.select(payload.alias("value")).write.save(
            format="kafka", **self.write_options()
        )


def open_topic(location: str, compressed: bool = False) -> Topic:
    """Open the topic at `kafka://servers/name?option=value`, `table.parquet[#part]` or a directory."""
    if location.startswith("kafka://"):
        url = urlsplit(location)
        return KafkaTopic(url.netloc, url.path.lstrip("/"), dict(parse_qsl(url.query)))
    path, _, part = location.rstrip("/").partition("#")
    if path.endswith(".parquet"):
        return StoredTopic(path, part or None)
    return FolderTopic(location.rstrip("/"), compressed=compressed)
