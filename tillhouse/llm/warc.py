"""Reading and writing web archives compressed with Zstandard (`.warc.zst`)."""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from string import ascii_uppercase
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm import warc_format
from tillhouse.llm.batches import CHUNK_BYTES, PORTION_ROWS, sanitize_text
from tillhouse.sources import files

ARCHIVE_SUFFIX = ".warc.zst"
DICTIONARY_BYTES = 32 << 10
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = 1 << 30,
    stream_above_bytes: int = 128 << 20,
) -> DataFrame:
    """Read the `.warc.zst` files at or under `path` into one `RECORD_SCHEMA` row per record.

    `offset` and `length` locate the record's frame. Header names are lowercased. `payload` is the
    block without its HTTP header, and is empty for revisit records. Frame checksums, the version,
    mandatory headers, content length and digests are validated. An invalid record, or one larger
    than `max_record_bytes`, fails the job; if `strict` is false, it produces a row with `error` set
    instead. Empty files and directories produce no rows.

    Files of up to `stream_above_bytes` are loaded by Spark from any filesystem it supports. Larger
    files are streamed and must be on a filesystem that Arrow can open.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for location, content in chain.from_iterable(
            zip(*batch.columns) for batch in batches
        ):
            with _open(archive_path := location.as_py(), content.as_py()) as stream:
                records = warc_format.read_records(stream, max_record_bytes)
                for chunk in _chunk_by_size(
                    records, lambda record: len(record.payload or b"")
                ):
                    if strict and (
                        invalid := next((x for x in chunk if x.error), None)
                    ):
                        raise warc_format.WarcError(
                            f"{archive_path}, byte {invalid.offset}: {invalid.error}"
                        )
                    yield pa.record_batch(
                        [[archive_path] * len(chunk), *zip(*chunk)],
                        schema=RECORD_SCHEMA,
                    )

    archives = spark.read.load(
        path,
        format="binaryFile",
        pathGlobFilter=f"*{ARCHIVE_SUFFIX}",
        recursiveFileLookup=True,
    )
    small_files = archives.where(F.col("length") <= stream_above_bytes).select(
        "path", "content"
    )
    large_files = archives.where(F.col("length") > stream_above_bytes).select(
        "path", F.lit(None)
    )
    return small_files.union(large_files).mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> None:
    """Write one record per row to a new directory, with one archive and dictionary per task.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: rows with the largest key
    become response records, and the rest become revisit records without a payload. Keys are stored
    in the `WARC-Page-ID` and `WARC-Refers-To-Page-ID` headers. Null HTML is written as an empty
    payload and a null URL as `about:blank`. A null key is omitted from the headers and sorts
    lowest. Other columns are ignored.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    target_uri = F.make_valid_utf8(F.coalesce(url, F.lit("about:blank")))
    rows = pages.select(key, target_uri, sanitize_text(html).cast("binary")).toDF(
        "key", "url", "payload"
    )
    is_large = F.octet_length("payload") >= min_revisit_bytes
    rows = rows.withColumn("digest", F.when(is_large, F.unhex(F.sha2("payload", 256))))
    original = F.max(F.struct("key", "url")).alias("original")
    duplicates = (
        rows.dropna(subset="digest")
        .groupBy("digest")
        .agg(original, F.count("*").alias("n"))
    )
    duplicates = files.materialize(duplicates.where(F.col("n") > 1).drop("n"))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(i, 256) for batch in batches for i in range(0, len(batch), 256)
        )
        records = (
            _build_capture_record(date, **row)
            for chunk in slices
            for row in chunk.to_pylist()
        )
        for chunk in _compress_records(_chunk_by_size(records, len)):
            yield pa.record_batch({"frame": chunk})

    frames = (
        rows.join(duplicates, "digest", "left")
        .drop("digest")
        .mapInArrow(encode_partition, "frame binary")
    )
    # Spark's text writer copies bytes unchanged and commits each task's file exactly once. It
    # requires a line separator, so use an empty skippable frame.
    separator = warc_format.build_skippable_frame().decode()
    frames.select(F.col("frame").cast("string")).write.text(
        path, "none", lineSep=separator
    )
    files.replace_suffix(pages.sparkSession, path, ".txt", ARCHIVE_SUFFIX)


def hex_digest(labelled_digest: Column) -> Column:
    """Convert a digest header such as `sha1:<32 base32 digits>` to unprefixed lowercase hex."""
    alphabet = f"{ascii_uppercase}234567"
    radix_32 = f"0123456789{ascii_uppercase}"[:32]
    digits = F.translate(
        F.substring_index(labelled_digest, ":", -1), alphabet, radix_32
    )
    groups = [
        F.conv(F.substring(digits, start, 8), 32, 16) for start in range(1, 33, 8)
    ]
    return F.lower(F.concat(*[F.lpad(group, 10, "0") for group in groups]))


def _open(path: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    filesystem, fs_path = FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), "/:@")
    )
    return filesystem.open_input_stream(
        fs_path, compression=None, buffer_size=CHUNK_BYTES
    )


def _chunk_by_size(items: Iterable, size_fn: Callable[..., int]) -> Iterator[list]:
    chunk, chunk_bytes = [], 0
    for item in items:
        chunk.append(item)
        chunk_bytes += size_fn(item)
        if chunk_bytes >= CHUNK_BYTES or len(chunk) >= PORTION_ROWS:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _build_capture_record(
    date: str, key: object, url: str, payload: bytes, original: dict | None
) -> bytes:
    digest = warc_format.labelled_digest(payload)

    def build_record_id(key: object, url: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {key} {date} {digest}').urn}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(key, url),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": key,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_head = warc_format.encode_headers("HTTP/1.1 200 OK", http_headers)
    if original is None or original["key"] == key:
        return warc_format.encode_record(headers, http_head + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(**original),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["key"],
    }
    return warc_format.encode_record(headers | revisit_headers, http_head)


def _compress_records(chunks: Iterator[list[bytes]]) -> Iterator[list[bytes]]:
    """Yield an archive's frames, training a dictionary on the first chunk if it is large enough."""
    first_chunk = next(chunks, [])
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, first_chunk, k=512, d=8
        )
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        yield [
            warc_format.build_skippable_frame(
                compressed_dict, warc_format.DICTIONARY_MAGIC
            )
        ]
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    for records in filter(None, chain([first_chunk], chunks)):
        yield [compressor.compress(record) for record in records]
