"""Test WARC round trips and error handling for deliberately corrupted synthetic archives."""

import hashlib
import io
from collections import defaultdict

import pytest
import zstandard
from pyspark.errors import PythonException

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import values
from tillhouse.llm import queries, warc, warc_format

PAGE_SCHEMA = "page_id long, url string, html string"
SAMPLE_RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Date: 2024-02-20T10:00:00Z\r\n"
    b"WARC-Record-ID: <urn:x:1>\r\nNote: one\r\n two\r\nContent-Length: 8\r\n\r\n"
    b"ab\r\n\r\ncd\r\n\r\n"
)


def compress_frame(content, **options):
    return zstandard.ZstdCompressor(write_checksum=True, **options).compress(content)


def read(content, max_bytes=1 << 20):
    return list(warc_format.read_records(io.BytesIO(content), max_bytes))


def expected_records(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    page_ids_by_payload = defaultdict(list)
    for page_id, payload in payloads:
        page_ids_by_payload[payload] += (
            [page_id] if page_id is not None and len(payload) >= 1000 else []
        )
    for page_id, payload in payloads:
        original_id = max(page_ids_by_payload[payload], default=page_id)
        dedup_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), hashlib.sha1(payload).hexdigest(), *dedup_fields


def test_round_trip_with_revisits_and_edge_case_pages(spark, tmp_path, as_if_large):
    large_html, small_html = "é" * 500, "x" * 999
    pages = [
        *[
            (n, f"http://example.org/{n}", generate_text(200, n % 30))
            for n in range(50)
        ],
        *[
            (60, None, large_html),
            (61, "http://example.org/\r\nWARC-Type: revisit", large_html),
        ],
        *[
            (None, "", large_html),
            (60, None, large_html),
            (62, "u", small_html),
            (63, "u", small_html),
        ],
        *[(64, "u", None), (65, "u", ""), (66, "u", "\r\n\r\nWARC/1.1\r\n\x00")],
        (67, "u", "y" * 10**7),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(pages, PAGE_SCHEMA), "payload", "digest", "key"
    )
    pages_df.coalesce(2).write.parquet(str(tmp_path / "pages.parquet"))
    actual = values(queries.archived_pages(spark, str(tmp_path)).drop("url"))
    assert sorted(actual, key=repr) == sorted(expected_records(pages), key=repr)


def test_sample_archives_are_readable_by_standard_decompressor(
    spark, sample_dir, tmp_path
):
    pages_df = queries.read_corpus(spark, sample_dir, "pages")
    archive_dir = tmp_path / "web archives"
    warc.write_archives(pages_df, str(archive_dir))
    (archive,) = archive_dir.glob("*.warc.zst")
    content = archive.read_bytes()
    assert content[:4] == bytes.fromhex("5d2a4d18")
    dictionary = zstandard.decompress(
        content[8 : 8 + int.from_bytes(content[4:8], "little")]
    )
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    decompressed = decompressor.stream_reader(
        content, read_across_frames=True
    ).readall()
    assert decompressed.count(b"WARC/1.1\r\n") == pages_df.count()

    for threshold in (0, len(content)):
        records_df = warc.read_archives(
            spark, str(archive_dir), stream_above_bytes=threshold
        )
        assert values(records_df.selectExpr("string(payload)")) == values(
            pages_df.select("html")
        )
    offset, length, payload = values(records_df, "offset", "length", "payload")[7]
    assert payload in decompressor.decompress(content[offset : offset + length])


def test_round_trip_with_empty_input(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_truncated_frame_raises_if_strict_and_yields_error_row_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc.zst").write_bytes(
        compress_frame(SAMPLE_RECORD) + compress_frame(SAMPLE_RECORD)[:-3]
    )
    lenient_df = warc.read_archives(spark, str(tmp_path), strict=False)
    assert values(lenient_df, "error") == [None, "truncated frame"]
    with pytest.raises(PythonException, match="cut.warc.zst, byte .*truncated frame"):
        warc.read_archives(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_reads_uncompressed_and_compressed_dictionaries(pack):
    dictionary = zstandard.train_dictionary(
        2_000, [generate_text(80, n).encode() for n in range(100)]
    )
    dictionary_frame = warc_format.build_skippable_frame(
        pack(dictionary.as_bytes()), warc_format.DICTIONARY_MAGIC
    )
    frame = compress_frame(
        SAMPLE_RECORD, dict_data=dictionary, write_content_size=False
    )
    (record,) = read(
        dictionary_frame + warc_format.build_skippable_frame(b"extension") + frame
    )
    assert (record.payload, record.headers["note"]) == (b"ab\r\n\r\ncd", "one two")
    assert read(frame)[0].error


@pytest.mark.parametrize(
    "old, new, complaint",
    [
        (b"WARC/1.0", b"WARC/9.9", "not a WARC"),
        (b"Length: 8", b"Length: 7", "content-length"),
        (b"Length: 8", b"Length: -8", "content-length"),
        (b"cd\r\n\r\n", b"cd", "content-length"),
        (b"cd\r\n\r\n", b"cd\r\n\r\n" + SAMPLE_RECORD, "content-length"),
        (b"warc-type", b"kind", "missing header warc-type"),
        (b"2024-02-20T", b"yesterday ", "warc-date"),
        (b"Note: one", b"no colon", "header line"),
        (b"Note: one\r\n two", b"WARC-Block-Digest: sha1:AAAA", "block-digest"),
        (b"Note: one\r\n two", b"WARC-Payload-Digest: sha256:00", "payload-digest"),
    ],
)
def test_reports_malformed_record_and_continues_reading(old, new, complaint):
    malformed, valid = read(
        compress_frame(SAMPLE_RECORD.replace(old, new)) + compress_frame(SAMPLE_RECORD)
    )
    assert complaint in malformed.error and valid.error is None


def test_reports_bad_checksums_oversized_frames_and_non_zstd_bytes():
    frame = compress_frame(SAMPLE_RECORD)
    corrupt_frame = frame[:-1] + bytes([frame[-1] ^ 1])
    oversized_frame = compress_frame(bytes(10**7))
    errors = [
        record.error
        for record in read(corrupt_frame + oversized_frame + frame + b"junk" + frame)
    ]
    assert "checksum" in errors[0] and "larger than" in errors[1]
    assert errors[2:] == [None, "not a Zstandard frame"]
