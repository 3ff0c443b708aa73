"""SentencePiece encoding and decoding, with each token's byte offsets in the original text.

Normalisation runs outside the library so that the alignment can be tracked. The library's merges
then run once per distinct word in a batch, and the alignment maps tokens back to source offsets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.batches import with_text_features, lengths_to_offsets
from tillhouse.llm.normaliser import SPACE_MARK, CharacterMap, Normaliser, concat_ranges

_SPAN_FIELDS = {name: pa.list_(pa.int32()) for name in ("ids", "starts", "ends")}

# Protobuf field and enum numbers for the model, piece, trainer and normaliser messages, in order.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_SPELLING, _KIND, _USER_DEFINED = 1, 3, 4
_SPACE_IS_SUFFIX = 24
_CHARACTER_MAP, _ADDS_SPACE, _SQUEEZES_SPACES = 2, 3, 4
# Appending these bytes to a serialised model clears the three normaliser fields above.
_NO_NORMALISATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


def encode(
    docs: DataFrame, model_file: str, text_col: str = "text", decoded: bool = False
) -> DataFrame:
    """Tokenize the text, adding or replacing the `ids`, `starts` and `ends` columns.

    `ids` holds the SentencePiece token IDs followed by EOS. Each token spans the UTF-8 byte range
    `[start, end)` of the original text. If one character produces several tokens, the last spans
    the character and the others have empty spans, as does EOS. If `decoded` is true, a `decoded`
    column holds the round-tripped text.

    Null text is treated as empty, and long texts are not truncated. Rows are encoded independently,
    so duplicate rows and empty input pass through. Only the driver needs the model file.
    """
    model = Path(model_file).read_bytes()

    def encode_batch(texts: pa.Array) -> list:
        tokenizer = _load_tokenizer(model)
        ids, starts, ends = tokenizer.encode(texts.cast(pa.binary()).to_pylist())
        return [ids, starts, ends, *([tokenizer.decode(ids)] if decoded else [])]

    fields = _SPAN_FIELDS | ({"decoded": pa.string()} if decoded else {})
    return with_text_features(docs, text_col, encode_batch, pa.schema(fields))


def decode(df: DataFrame, model_file: str, ids_col: str = "ids") -> DataFrame:
    """Decode token IDs into a new or replaced `decoded` column.

    Null IDs are skipped, and null arrays are treated as empty.
    """
    model = Path(model_file).read_bytes()

    @F.arrow_udf("string")
    def decode_batch(batch: pa.Array) -> pa.Array:
        return _load_tokenizer(model).decode(batch)

    non_null_ids = F.coalesce(F.array_compact(ids_col), F.array()).cast("array<int>")
    return df.withColumn("decoded", decode_batch(non_null_ids))


class Tokenizer:
    """Executor-side wrapper around a SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        self._merges = SentencePieceProcessor(model_proto=model + _NO_NORMALISATION)
        self._library = processor = SentencePieceProcessor(model_proto=model)
        if processor.eos_id() < 0:
            raise ValueError("The model has no end id")
        ids = list(range(processor.vocab_size()))
        pieces = processor.id_to_piece(ids)
        self._sizes = np.where(
            processor.is_byte(ids), 1, [len(piece.encode()) for piece in pieces]
        )
        self._normalise = _read_normaliser(model)
        crosses_word_boundary = re.compile("[^\u2581]\u2581").search
        self._words_are_independent = (
            not any(map(crosses_word_boundary, pieces)) and "\u2581" in pieces
        )

    def encode(self, texts: list[bytes]) -> list[pa.ListArray]:
        """Return the token IDs, start offsets and end offsets for each text."""
        normalised, alignments = zip(*map(self._normalise, texts))
        text_starts = lengths_to_offsets([len(text) for text in normalised])
        ids, sizes = self._cut(b"".join(normalised), text_starts)
        piece_starts = lengths_to_offsets(sizes)
        first_pieces = np.searchsorted(piece_starts, text_starts)

        # Treat EOS as a one-byte token, since each alignment has one more entry than its text.
        ids = np.insert(ids, first_pieces[1:], self._library.eos_id())
        starts = np.concatenate(alignments)[
            lengths_to_offsets(np.insert(sizes, first_pieces[1:], 1))[:-1]
        ]
        list_offsets = (first_pieces + np.arange(len(first_pieces))).astype(np.int32)
        ends = np.roll(starts, -1)
        ends[list_offsets[1:] - 1] = starts[list_offsets[1:] - 1]
        return [
            pa.ListArray.from_arrays(list_offsets, values)
            for values in (ids, starts, ends)
        ]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text."""
        values = ids.values.to_numpy()
        bounds = pairwise(ids.offsets.to_pylist())
        texts = [
            self._library.decode(values[a:b].tolist()) if a < b else ""
            for a, b in bounds
        ]
        return pa.array(texts, pa.string())

    def _cut(
        self, text: bytes, text_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize concatenated normalised texts, returning token IDs and their byte lengths."""
        bounds = np.zeros(len(text) + 1, bool)
        if self._words_are_independent:
            padded = np.frombuffer(b"   " + text + b"   ", np.uint8)
            first, second, third = SPACE_MARK
            is_space_mark = (
                (padded[:-2] == first)
                & (padded[1:-1] == second)
                & (padded[2:] == third)
            )
            bounds = is_space_mark[3:] & ~is_space_mark[:-3]
        bounds[text_starts] = True
        bounds = np.flatnonzero(bounds)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(text)]
        words = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
        words = words.dictionary_encode()

        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = (
            self._merges.encode(distinct_words, num_threads=1) if distinct_words else []
        )
        offsets = lengths_to_offsets(list(map(len, encoded)))
        ids = np.fromiter(chain.from_iterable(encoded), np.int32, offsets[-1])
        sizes = self._sizes[ids]
        unk_positions = np.flatnonzero(ids == self._library.unk_id())
        for word_index in np.unique(
            np.searchsorted(offsets, unk_positions, "right") - 1
        ):
            pieces = self._merges.encode(
                distinct_words[word_index].decode(), out_type=str
            )
            sizes[offsets[word_index] : offsets[word_index + 1]] = [
                len(piece.encode()) for piece in pieces
            ]

        word_indices = words.indices.to_numpy()
        token_indices = concat_ranges(
            offsets[word_indices], np.diff(offsets)[word_indices]
        )
        return ids[token_indices], sizes[token_indices]


@lru_cache(maxsize=2)
def _load_tokenizer(model: bytes) -> Tokenizer:
    return Tokenizer(model)


def _read_normaliser(model: bytes) -> Normaliser:
    fields = list(_iter_proto_fields(model))
    trainer_spec, normaliser_spec = (
        dict(
            _iter_proto_fields(
                b"".join(value for number, value in fields if number == spec_field)
            )
        )
        for spec_field in (_TRAINER, _NORMALISER)
    )
    rules = (
        CharacterMap(normaliser_spec[_CHARACTER_MAP])
        if normaliser_spec.get(_CHARACTER_MAP)
        else None
    )
    pieces = [
        dict(_iter_proto_fields(value))
        for number, value in fields
        if rules and number == _PIECE
    ]
    return Normaliser(
        rules,
        adds_space=bool(normaliser_spec.get(_ADDS_SPACE, True)),
        squeezes_spaces=bool(normaliser_spec.get(_SQUEEZES_SPACES, True)),
        space_is_suffix=bool(trainer_spec.get(_SPACE_IS_SUFFIX)),
        verbatim=[
            piece[_SPELLING] for piece in pieces if piece.get(_KIND) == _USER_DEFINED
        ],
    )


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a serialised protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
            if message[pos - 1] < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            pos += size
            yield field_number, message[pos - size : pos]
