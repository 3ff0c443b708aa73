"""Compare token IDs, byte offsets and decoded text with the sentencepiece library."""

import hashlib
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values
from tillhouse.llm import pieces, queries

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "▁",
    "　",
    "\t",
    "\n",
    "\x00",
    "​",
    "ﬁ",
    "㍿",
    "¨",
    "é",
    "ｶﾞ",
    "한",
    "A",
    "the",
    "12",
    "🧿",
    "<s>",
    "①②",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)
).map("".join)


def encode_proto_field(field_number, payload):
    size, varint_prefix = len(payload), b""
    while size > 127:
        size, varint_prefix = size >> 7, varint_prefix + bytes([size & 127 | 128])
    return bytes([field_number << 3 | 2]) + varint_prefix + bytes([size]) + payload


def rules(name):
    return sentencepiece.SentencePieceNormalizer(
        rule_name=name
    ).serialized_normalizer_spec()


# Protobuf overrides appended to the stored model: normalization rules, dummy prefix,
# extra whitespace removal and whitespace escaping.
MODEL_VARIANTS = {
    "stored": b"",
    "nfkc": encode_proto_field(3, rules("nfkc") + b"\x18\x01\x20\x00\x28\x01"),
    "squeezed": encode_proto_field(
        3, rules("nmt_nfkc_cf") + b"\x18\x01\x20\x01\x28\x01"
    ),
    "no leading space": encode_proto_field(3, b"\x18\x00\x20\x01"),
    "trailing space": encode_proto_field(2, b"\xc0\x01\x01")
    + encode_proto_field(3, b"\x20\x01"),
    "own symbol": encode_proto_field(
        1, encode_proto_field(1, "①②".encode()) + b"\x18\x04"
    )
    + encode_proto_field(3, rules("nfkc") + b"\x18\x01\x20\x00\x28\x01"),
    "piece across words": encode_proto_field(
        1, encode_proto_field(1, "▁the▁the".encode())
    ),
}


@pytest.fixture(scope="module", params=MODEL_VARIANTS)
def both(request):
    model = (
        Path(queries.get_piece_model_path()).read_bytes()
        + MODEL_VARIANTS[request.param]
    )
    return pieces.Tokenizer(model), sentencepiece.SentencePieceProcessor(
        model_proto=model
    )


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=queries.get_piece_model_path()
    )


@settings(deadline=None, derandomize=True)
@given(st.lists(TEXT_STRATEGY, max_size=3))
def test_ids_and_byte_offsets_match_sentencepiece(both, texts):
    tokenizer, reference = both
    texts = [text.encode() for text in [*texts, "", "the the ①②"]]
    for text, ids, starts, ends in zip(
        texts, *[x.to_pylist() for x in tokenizer.encode(texts)]
    ):
        expected = reference.encode_as_offset_mapping(text)
        assert ids == [*expected["ids"], reference.eos_id()]
        assert list(zip(starts, ends))[:-1] == expected["offsets"]
        assert starts[-1] == ends[-1]


def test_sample_corpus_digests_match_sentencepiece(spark, sample_dir, library):
    def compute_digests(doc_id, text):
        ids = library.encode(text, add_eos=True)
        outputs = " ".join(map(str, ids)), library.decode(ids)
        return (
            doc_id,
            len(ids),
            *[hashlib.sha256(x.encode()).hexdigest() for x in outputs],
        )

    docs = values(queries.read_corpus(spark, sample_dir, "documents"), "doc_id", "text")
    assert values(queries.token_digests(spark, sample_dir)) == [
        compute_digests(*doc) for doc in docs
    ]


def test_handles_edge_case_texts_conflicting_columns_and_empty_input(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(300_000, "long"),
        "a" * 100_000,
        " " * 5_000,
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts), "ids", "starts", "decoded"
    )
    round_trip_df = pieces.decode(
        pieces.encode(docs_df, queries.get_piece_model_path()),
        queries.get_piece_model_path(),
    )
    for text, (_, ids, starts, ends, decoded) in zip(
        texts,
        values(round_trip_df, "doc_id", "ids", "starts", "ends", "decoded"),
        strict=True,
    ):
        text_bytes = (text or "").encode()
        assert ids == library.encode(
            text_bytes, add_eos=True
        ) and decoded == library.decode(ids)
        assert (
            b"".join(text_bytes[start:end] for start, end in zip(starts, ends))
            == text_bytes
        )
    assert (
        pieces.encode(docs_df.limit(0), queries.get_piece_model_path()).collect() == []
    )


def test_null_ids_decode_to_empty_string(spark):
    df = spark.createDataFrame(
        enumerate([None, [], [None, 264]]), "doc_id long, ids array<long>"
    )
    assert collect_column(
        pieces.decode(df, queries.get_piece_model_path()), "decoded"
    ) == ["", "", "a"]
