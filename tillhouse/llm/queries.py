"""Queries that run the operators on a stored corpus and return a compact summary per input row.

A corpus is a directory of Parquet tables: `documents`, `pages`, `conversations` and `embeddings`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    chat,
    embeddings,
    extraction,
    language,
    minhash,
    mixing,
    pieces,
    secrets,
    warc,
)
from tillhouse.session import prepare
from tillhouse.sources.files import new_temp_path
from tillhouse.sources.stored import get_table_path

SOURCE_WEIGHTS = (1, 2, 3)
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table of a corpus."""
    return prepare(spark).read.parquet(get_table_path(data_dir, table))


def get_piece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the SentencePiece model path in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in shared storage and read back each record's metadata."""
    archive_dir = new_temp_path(spark, "archives")
    warc.write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    headers = F.col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    declared_size = F.when(
        is_revisit, F.col("http_headers")["content-length"].cast("long")
    )
    declared_digest = F.when(
        is_revisit, warc.hex_digest(headers["warc-payload-digest"])
    )
    return warc.read_archives(spark, archive_dir).select(
        headers["warc-page-id"].cast("long").alias("page_id"),
        declared_size.otherwise(F.octet_length("payload")).alias("payload_bytes"),
        declared_digest.otherwise(F.sha1("payload")).alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["warc-refers-to-page-id"].cast("long").alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extraction.extract_main_text(read_corpus(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a mix the same size as the corpus."""
    plan = mixing.plan_mix(read_corpus(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    encoded = pieces.encode(
        read_corpus(spark, data_dir, "documents"), get_piece_model_path(), decoded=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` third from model training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_corpus(spark, data_dir, "documents").withColumn("held_out", held_out)
    predictions = language.identify_language(
        docs, language.train(docs.where(~F.col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    docs = read_corpus(spark, data_dir, "documents")
    return minhash.near_duplicates(
        docs, minhash.SimilarityConfig(words=3, threshold=0.85)
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from the perspective of each of its participants."""
    return chat.rotate_perspectives(read_corpus(spark, data_dir, "conversations"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for secrets, returning counts and a digest for base kinds, and all spans."""
    base_kinds = [rule.kind for rule in secrets.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(formatted, ",")

    return secrets.scan_secrets(
        read_corpus(spark, data_dir, "documents"), secrets.REPORT_RULES
    ).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.9."""
    return embeddings.find_near_duplicates(read_corpus(spark, data_dir, "embeddings"))
