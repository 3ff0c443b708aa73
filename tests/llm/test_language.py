"""Tests for language identification on held-out texts."""

import random
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_column,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values
from tillhouse.llm import language, queries

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(40, seed, lang), lang)
        for lang in SYLLABLES
        for seed in range(60)
    ]
    rows += [rows[0]] * 500 + [(None, "none"), ("123", "digits"), ("unlabelled", None)]
    labelled_df = with_conflicting_columns(
        spark.createDataFrame(rows, LABELLED_SCHEMA), "language", "texts", "bits"
    )
    return language.train(labelled_df, texts_per_language=30)


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    docs_df = queries.read_corpus(spark, sample_dir, "documents")
    predictions = values(queries.document_languages(spark, sample_dir))
    true_labels = dict(values(docs_df, "doc_id", "lang"))
    assert (
        np.mean(
            [
                lang == true_labels[doc_id]
                for doc_id, is_held_out, lang, *_ in predictions
                if is_held_out
            ]
        )
        > 0.99
    )
    assert all(0 <= score <= 1 for *_, score, _ in predictions)

    corrupted_label_expr = "IF(crc32(string(doc_id)) % 3 = 1, 'xx', lang) AS lang"
    docs_df.selectExpr("doc_id", "text", corrupted_label_expr).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert values(queries.document_languages(spark, str(tmp_path))) == predictions


def test_distinguishes_many_languages_with_same_alphabet(spark):
    def make_text(lang, seed):
        lang_rng = random.Random(lang)
        text_rng = random.Random(seed)
        syllables = [
            "".join(lang_rng.choices("abcdefghijklmnop", k=2)) for _ in range(25)
        ]
        return " ".join("".join(text_rng.choices(syllables, k=3)) for _ in range(30))

    rows = [
        (make_text(lang, seed), f"l{lang}") for lang in range(30) for seed in range(20)
    ]
    model = language.train(spark.createDataFrame(rows, LABELLED_SCHEMA))
    assert model.codewords.shape == (30, language.MAX_CODE_BITS)
    predictions = [model.predict(make_text(lang, "unseen"), 0.1) for lang in range(30)]
    assert [(lang, is_ambiguous) for lang, _, is_ambiguous in predictions] == [
        (f"l{n}", False) for n in range(30)
    ]


@pytest.mark.parametrize("languages, distance", [(2, 1), (4, 4), (7, 32), (40, 20)])
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    code_matrix = language.build_code_matrix(languages)
    hamming_distances = (code_matrix[:, None] != code_matrix).sum(axis=2)
    assert hamming_distances[np.triu_indices(languages, 1)].min() >= distance


def test_decoding_corrects_single_bit_error_and_downweights_unreliable_bits():
    code_matrix = language.build_code_matrix(4)
    model = language.LanguageModel(
        "abcd", code_matrix, None, np.full(code_matrix.shape, 1 / 7)
    )
    assert model.distances(code_matrix[2] * [-1, 1, 1, 1, 1, 1, 1]).argmin() == 2
    flipped_bits = np.flatnonzero(code_matrix[2] != code_matrix[1])[:3]
    margins = code_matrix[2].copy()
    reliability = model.reliability.copy()
    margins[flipped_bits] *= -1
    reliability[2] = np.where(margins == code_matrix[2], 1 / 4, 0)
    assert model.distances(margins).argmin() == 1
    assert replace(model, reliability=reliability).distances(margins).argmin() == 2


def test_flags_mixed_languages_and_unknown_scripts_as_ambiguous(model):
    mixed_texts = [
        f"{generate_text(n, 0)} {generate_text(100 - n, 0, 'south')}"
        for n in range(0, 101)
    ]
    ambiguous_flags = [model.predict(text, 0.1)[2] for text in mixed_texts]
    assert any(ambiguous_flags[35:65]) and not any(
        ambiguous_flags[:25] + ambiguous_flags[-25:]
    )
    assert model.predict("これはしらないことばです" * 3, 0.1)[2]


def test_handles_edge_case_texts_conflicting_columns_and_empty_input(spark, model):
    assert model.languages == sorted(SYLLABLES)
    mostly_south_text = (
        f"{generate_text(20_000, 0)} {generate_text(200_000, 0, 'south')}"
    )
    texts = [*EDGE_CASE_TEXTS, mostly_south_text, generate_text(9, 0, "east").upper()]
    result_df = language.identify_language(
        with_conflicting_columns(make_documents(spark, texts), "score", "lang_pred"),
        model,
    )
    predicted = collect_column(result_df, "lang_pred")
    assert [index for index, lang in enumerate(predicted) if lang == "und"] == [
        0,
        1,
        2,
        4,
    ]
    assert predicted[7] == predicted[8] and predicted[-2:] == ["south", "east"]
    assert language.identify_language(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "texts, verdict", [([], ("und", 0, True)), (["ka"], ("north", 1, False))]
)
def test_handles_fewer_than_two_languages(spark, texts, verdict):
    assert language.train(make_documents(spark, texts)).predict("word", 0.1) == verdict
