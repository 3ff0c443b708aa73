"""Stages of the corpus preparation pipeline. Each consumes the output of the previous stage.

Documents have `doc_id`, `text`, `lang`, `source` and `n_chars`. Every stage except the last
preserves its input columns. See each stage's underlying operator for how it handles nulls,
duplicate rows and empty DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import language, minhash, mixing, pieces, secrets
from tillhouse.llm.queries import SOURCE_WEIGHTS, get_piece_model_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a language identifier on labelled documents; drop unidentified or ambiguous ones."""
    nested = docs.select(F.struct("*").alias("document"), "text")
    identified = language.identify_language(nested, language.train(docs))
    return identified.where(~F.col("ambiguous")).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% overlap in five-word shingles)."""
    return minhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials with a marker and recompute `n_chars`. No documents are dropped."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the target source weights."""
    return mixing.apply_mix(docs, mixing.plan_mix(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each document as token `ids`, with UTF-8 byte offsets in `starts` and `ends`."""
    encoded = pieces.encode(docs, get_piece_model_path())
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "lang", "source", n_tokens, "ids", "starts", "ends")
