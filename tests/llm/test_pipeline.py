"""End-to-end tests of the corpus pipeline, using synthetic documents and fake credentials."""

from collections import Counter

import sentencepiece

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values
from tillhouse.llm import queries, stages
from tillhouse.sources.files import materialize


def test_each_stage_is_applied_and_preserves_clean_documents(spark, tmp_path):
    langs = list(SYLLABLES)
    rows = [
        (n, generate_text(100, n, langs[n % 3]), langs[n % 3], "ab"[n % 2], None)
        for n in range(60)
    ]
    rows += [
        (100, None, None, None, None),
        *[(101, "12 34", "north", "a", 5), (102, "", "north", "a", 0)],
        *[(103, *rows[0][1:]), (104, rows[1][1] + " mio", *rows[1][2:]), rows[2]],
        (105, generate_text(99, "leak") + " token=made-up-for-a-test", None, "b", None),
        (None, generate_text(100, "no id"), "north", "b", None),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "score", "ambiguous", "ids", "row"
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(
                stage(spark, results[-1] if results else docs_df, str(tmp_path))
            )
        )
    identified_df, deduplicated_df, redacted_df, mixed_df, tokens_df = results

    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    assert set(values(identified_df, "doc_id")) == {None, *range(60), 103, 104, 105}
    assert (
        values(deduplicated_df, "doc_id")
        == values(redacted_df, "doc_id")
        == [None, *range(60), 105]
    )
    changed_df = redacted_df.select("text").subtract(deduplicated_df.select("text"))
    assert values(changed_df, "text") == [generate_text(99, "leak") + " token=[SECRET]"]
    source_counts = Counter(values(mixed_df, "source"))
    assert source_counts["a"] in (20, 21) and source_counts["b"] in (41, 42)
    processor = sentencepiece.SentencePieceProcessor(
        model_file=queries.get_piece_model_path()
    )
    decoded = [
        (doc_id, processor.decode(ids))
        for doc_id, ids in values(tokens_df, "doc_id", "ids")
    ]
    assert decoded == values(mixed_df, "doc_id", "text")


def test_token_byte_offsets_cover_source_text(spark, tmp_path):
    text = "Tea at the café 🧿 today"
    (row,) = stages.tokenize(
        spark, make_documents(spark, [text]), str(tmp_path)
    ).collect()
    token_bytes = [
        text.encode()[start:end]
        for start, end in zip(row.starts, row.ends, strict=True)
    ]
    assert len(token_bytes) == len(row.ids) == row.n_tokens
    assert b"".join(token_bytes) == text.encode()


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
