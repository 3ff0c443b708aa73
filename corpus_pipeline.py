"""Build a tokenized training mix from raw documents."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import stages
from tillhouse.llm.queries import read_corpus
from tillhouse.session import build_session
from tillhouse.sources.files import materialize

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("near_dedup", stages.drop_near_duplicates),
    ("secret_scan", stages.redact_secrets),
    ("source_mix", stages.mix_sources),
    ("sentencepiece", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run each pipeline stage in order on the corpus's `documents` table.

    Each stage's output is materialized as Parquet in the shared directory for the next stage to read.
    """
    docs_df = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, sf_dir))
    return docs_df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("corpus", help="folder with documents.parquet")
    parser.add_argument("output", help="new folder for the tokenized mix")
    options = parser.parse_args()
    run(build_session("corpus_pipeline"), options.corpus).write.parquet(options.output)
