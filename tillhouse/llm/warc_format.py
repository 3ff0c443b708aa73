"""The binary format of Zstandard-compressed WARC files: frames, dictionaries and records.

A file may start with a skippable frame containing its dictionary, followed by one frame per record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers from RFC 8878, and the skippable-frame magic that WARC reserves for the dictionary.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_HEADERS = ("warc-record-id", "content-length", "warc-date", "warc-type")

_HEADER_TERMINATOR = b"\r\n\r\n"
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_HEADER_NAME_PATTERN = re.compile(r"[!#$%&'*+.^_`|~0-9A-Za-z-]+")
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_RLE_BLOCK_TYPE = 1


class WarcError(ValueError):
    """Raised when an archive or one of its records is malformed."""


class Record(NamedTuple):
    """A parsed record or a read error, with the location of its frame in the file."""

    offset: int
    length: int | None = None
    headers: dict[str, str] | None = None
    http_headers: dict[str, str] | None = None
    payload: bytes | None = None
    error: str | None = None


def build_skippable_frame(
    content: bytes = b"", magic: int = SKIPPABLE_MAGICS[0]
) -> bytes:
    """Build a skippable frame, which decompressors ignore."""
    return struct.pack("<II", magic, len(content)) + content


def labelled_digest(content: bytes) -> str:
    """Return the content's digest in the conventional WARC header format, `sha1:<base32>`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_headers(first_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialize WARC or HTTP headers, omitting nulls and percent-encoding control characters."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    escaped = (
        re.sub(r"[\x00-\x1f\x7f]", lambda match: f"%{ord(match[0]):02X}", line)
        for line in lines
    )
    return "\r\n".join([first_line, *escaped]).encode() + _HEADER_TERMINATOR


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize an uncompressed WARC record, setting its `Content-Length`."""
    headers_with_length = {**headers, "Content-Length": len(block)}
    return (
        encode_headers(VERSIONS[-1], headers_with_length) + block + _HEADER_TERMINATOR
    )


def read_records(stream: BinaryIO, max_bytes: int) -> Iterator[Record]:
    """Stream the records of an archive, holding one in memory at a time.

    An invalid record yields an error record, and reading resumes at the next frame. If the framing
    or the dictionary is corrupt, an error record is yielded and reading stops.
    """
    offset = 0
    decompressor = zstandard.ZstdDecompressor()
    try:
        while magic_bytes := stream.read(4):
            magic, frame = _read_frame(stream, magic_bytes, max_bytes)
            if magic == FRAME_MAGIC:
                yield _decode_record(offset, frame, decompressor, max_bytes)
            elif magic == DICTIONARY_MAGIC:
                decompressor = _load_dictionary(frame[8:], max_bytes)
            offset += len(frame)
    except (WarcError, zstandard.ZstdError) as exc:
        yield Record(offset, error=str(exc))


def parse_record(content: bytes) -> tuple[dict[str, str], dict[str, str] | None, bytes]:
    """Validate a record and return its WARC headers, HTTP headers (if any) and payload."""
    head, separator, rest = content.partition(_HEADER_TERMINATOR)
    version, headers = _parse_headers(head, strict=True)
    if not separator or version not in VERSIONS:
        raise WarcError("not a WARC 1.0 or 1.1 record")
    if missing := [name for name in MANDATORY_HEADERS if not headers.get(name)]:
        raise WarcError(f"missing header {missing[0]}")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise WarcError("malformed warc-date")
    block = rest.removesuffix(_HEADER_TERMINATOR)
    if len(block) == len(rest) or (headers["content-length"].lstrip("0") or "0") != str(
        len(block)
    ):
        raise WarcError("content-length does not match the block")
    _verify_digest(headers, "warc-block-digest", block)

    http_headers, payload = None, block
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head, *body = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
        http_headers = _parse_headers(http_head, strict=False)[1]
        payload = b"".join(body)
    # Skip verification if the digest covers a payload stored elsewhere or before transfer encoding.
    is_partial = {"warc-truncated", "warc-segment-number"} & headers.keys()
    is_encoded = "transfer-encoding" in (http_headers or ())
    if not (is_partial or is_encoded or headers["warc-type"] == "revisit"):
        _verify_digest(headers, "warc-payload-digest", payload)
    return headers, http_headers, payload


def _read_frame(
    stream: BinaryIO, magic_bytes: bytes, max_bytes: int
) -> tuple[int, bytes]:
    """Read one frame using its block headers, which works even if its content is corrupt."""
    frame = bytearray(magic_bytes)

    def read_exact(size: int) -> bytes:
        if len(frame) + size > max_bytes:
            raise WarcError(f"frame larger than {max_bytes} bytes")
        if len(chunk := stream.read(size)) < size:
            raise WarcError("truncated frame")
        frame.extend(chunk)
        return chunk

    magic = int.from_bytes(magic_bytes, "little")
    if magic in SKIPPABLE_MAGICS:
        read_exact(int.from_bytes(read_exact(4), "little"))
    elif magic == FRAME_MAGIC:
        has_checksum = read_exact(1)[0] & 4
        read_exact(zstandard.frame_header_size(bytes(frame)) - len(frame))
        is_last = False
        while not is_last:
            block_header = int.from_bytes(read_exact(3), "little")
            is_last, block_type, size = (
                block_header & 1,
                block_header >> 1 & 3,
                block_header >> 3,
            )
            read_exact(1 if block_type == _RLE_BLOCK_TYPE else size)
        read_exact(4 if has_checksum else 0)
    else:
        raise WarcError("not a Zstandard frame")
    return magic, bytes(frame)


def _decompress(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    content = bytearray()
    for chunk in decompressor.read_to_iter(frame):
        content += chunk
        if len(content) > max_bytes:
            raise WarcError(f"content larger than {max_bytes} bytes")
    return bytes(content)


def _load_dictionary(content: bytes, max_bytes: int) -> zstandard.ZstdDecompressor:
    if content.startswith(zstandard.FRAME_HEADER):
        content = _decompress(content, zstandard.ZstdDecompressor(), max_bytes)
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))


def _decode_record(
    offset: int, frame: bytes, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> Record:
    try:
        content = _decompress(frame, decompressor, max_bytes)
        return Record(offset, len(frame), *parse_record(content))
    except (WarcError, zstandard.ZstdError) as exc:
        return Record(offset, len(frame), error=str(exc))


def _parse_headers(head: bytes, strict: bool) -> tuple[str, dict[str, str]]:
    """Return the first line and the headers by lowercase name, comma-joining repeated headers."""
    first_line, *lines = _LINE_FOLD_PATTERN.sub(
        " ", head.decode(errors="replace")
    ).split("\r\n")
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon and _HEADER_NAME_PATTERN.fullmatch(name):
            name, value = name.lower(), value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
        elif strict:
            raise WarcError("malformed header line")
    return first_line, headers


def _verify_digest(headers: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
        if expected.rstrip("=") not in (base32_digest, digest.hex()):
            raise WarcError(f"{name} does not match")
