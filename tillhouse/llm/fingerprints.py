"""Locality-sensitive text digests built from the quartiles of hashed byte-triplet counts.

Based on Oliver, Cheng and Chen, "TLSH: A Locality Sensitive Hash" (2013). The hash is modified so
that every text has a digest; as a result, the digests are not compatible with standard TLSH.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import with_text_features

WINDOW_SIZE = 5
NUM_BUCKETS = 128
MAX_DISTANCE = 400

_HASH_CHUNK_BYTES = 1 << 15
_HEADER_DIGITS = 6
_LONG_STEP = 12


def with_fingerprint(
    docs_df: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add or replace `output_col` with a digest of the full text, as 70 hex digits.

    Identical texts have identical digests. Null is treated as an empty string, which also has a
    digest. Rows are processed independently, so duplicate rows and empty DataFrames pass through.
    """

    def compute_digests(texts: pa.Array) -> list[list[str]]:
        return [[digest(content) for content in texts.cast(pa.binary()).to_pylist()]]

    return with_text_features(
        docs_df, text_col, compute_digests, pa.schema({output_col: pa.string()})
    )


def fingerprint_distance(left: str | Column, right: str | Column) -> Column:
    """Return the distance between two digests, from 0 (identical) to `MAX_DISTANCE`.

    Each bucket adds the difference between its two quartile codes, with a difference of 3 counting
    as 6. The length and quartile ratios add 12 for each step beyond the first, and a checksum
    mismatch adds 1. The result is null if either digest is null.
    """

    def parse_hex(
        digest_col: str | Column, start: int | Column, num_digits: int
    ) -> Column:
        return F.conv(F.substring(digest_col, start, num_digits), 16, 10).cast("long")

    def field_diff(start: int, num_digits: int) -> Column:
        return F.abs(
            parse_hex(left, start, num_digits) - parse_hex(right, start, num_digits)
        )

    def word_distance(pair: Column) -> Column:
        def both_bits_set(codes: Column) -> Column:
            return codes.bitwiseAND(F.shiftright(codes, 1)).bitwiseAND(0x55555555)

        diff_bits = pair["one"].bitwiseXOR(pair["other"])
        is_top_quartile = both_bits_set(pair["one"]).bitwiseOR(
            both_bits_set(pair["other"])
        )
        # Each word packs 16 two-bit codes. A differing low bit adds 1 and a high bit adds 2. If
        # both differ, the codes are either adjacent (distance 1) or opposite extremes (distance 6).
        return (
            F.bit_count(diff_bits)
            + F.bit_count(diff_bits.bitwiseAND(0xAAAAAAAA))
            - 2 * F.bit_count(both_bits_set(diff_bits))
            + 5 * F.bit_count(both_bits_set(diff_bits).bitwiseAND(is_top_quartile))
        )

    word_offsets = F.lit(
        list(range(_HEADER_DIGITS + 1, _HEADER_DIGITS + NUM_BUCKETS // 2, 8))
    )
    word_pairs = F.transform(
        word_offsets,
        lambda pos: F.struct(
            parse_hex(left, pos, 8).alias("one"),
            parse_hex(right, pos, 8).alias("other"),
        ),
    )
    body_distance = F.aggregate(
        word_pairs, F.lit(0), lambda acc, pair: acc + word_distance(pair)
    )
    header_diffs = [field_diff(3, 2), field_diff(5, 1), field_diff(6, 1)]
    header_distance = sum(
        F.greatest(diff, (diff - 1) * _LONG_STEP) for diff in header_diffs
    )
    total = body_distance + header_distance + F.least(field_diff(1, 2), F.lit(1))
    return F.when(total > MAX_DISTANCE, MAX_DISTANCE).otherwise(total)


def fingerprint_similarity(left: str | Column, right: str | Column) -> Column:
    """Rescale `fingerprint_distance` to a similarity from 0 (unrelated) to 1 (identical)."""
    return 1 - fingerprint_distance(left, right) / MAX_DISTANCE


def digest(content: bytes) -> str:
    """Return a hex digest: checksum byte, log length, two quartile ratios and two bits per bucket."""
    counts = count_triplets(content)
    quartiles = np.sort(counts)[NUM_BUCKETS // 4 - 1 : -1 : NUM_BUCKETS // 4]
    q1_ratio, q2_ratio = (15 * quartiles[:2] // max(1, quartiles[2])).tolist()
    log_length = round(4 * math.log2(len(content) + 1))
    header = bytes(
        [xxhash.xxh3_64_intdigest(content) & 0xFF, log_length, q1_ratio << 4 | q2_ratio]
    )
    packed_codes = np.searchsorted(quartiles, counts).reshape(-1, 4) @ (64, 16, 4, 1)
    return (header + packed_codes.astype(np.uint8).tobytes()).hex()


def count_triplets(content: bytes) -> np.ndarray:
    """Hash each byte with every pair of the four preceding bytes and count the hashes per bucket."""
    counts = np.zeros(NUM_BUCKETS, np.int64)
    padded = np.frombuffer(bytes(WINDOW_SIZE - 1) + content, np.uint8)
    for start in range(0, len(content), _HASH_CHUNK_BYTES):
        chunk = padded[start : start + _HASH_CHUNK_BYTES + WINDOW_SIZE - 1].astype(
            np.uint32
        )
        num_windows = len(chunk) - WINDOW_SIZE + 1
        high, middle, low = chunk << 16, chunk << 8, chunk[WINDOW_SIZE - 1 :]
        triplets = np.concatenate(
            [
                high[first : first + num_windows]
                | middle[second : second + num_windows]
                | low
                | salt << 24
                for salt, (first, second) in enumerate(
                    combinations(range(WINDOW_SIZE - 1), 2), 1
                )
            ]
        )
        triplets *= 0x9E3779B1
        triplets ^= triplets >> 15
        triplets *= 0x85EBCA6B
        counts += np.bincount(triplets // (2**32 // NUM_BUCKETS), minlength=NUM_BUCKETS)
    return counts
