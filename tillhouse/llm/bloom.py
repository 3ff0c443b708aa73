"""Bloom filter that drops unmatched rows before a join's shuffle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 1 << 21
KEYS_PER_WORD = 4


def bloom_prefilter(
    probe_df: DataFrame, build_df: DataFrame, join_key: str
) -> DataFrame:
    """Keep rows whose `join_key` is in the materialized `build_df`, plus a few false positives.

    The Bloom filter has at most `MAX_WORDS` 64-bit words (16 MB). If `build_df` is large enough to
    saturate it, `probe_df` is returned unfiltered.
    """
    num_keys = build_df.count()
    if num_keys > 8 * KEYS_PER_WORD * MAX_WORDS:
        return probe_df
    num_words = min(MAX_WORDS, num_keys // KEYS_PER_WORD + 1)
    key_hash = F.xxhash64(join_key)
    word_index = (F.shiftrightunsigned(key_hash, 18) % num_words).cast("int")
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    ]
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)

    zero_words_df = probe_df.sparkSession.range(num_words).withColumn("bits", F.lit(0))
    masks_df = zero_words_df.union(build_df.select(word_index, mask))
    words_df = masks_df.groupBy("id").agg(F.bit_or("bits").alias("bits"))
    bitset = words_df.agg(
        F.sort_array(F.collect_list(F.struct("id", "bits")))["bits"]
    ).scalar()
    return probe_df.where(F.get(bitset, word_index).bitwiseAND(mask) == mask)
