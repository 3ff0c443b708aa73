"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword of +1 and -1 values. Each bit splits the languages into two classes and
has a naive Bayes classifier on hashed character n-grams. A text is assigned the language whose
codeword is nearest to the classifier margins under loss-weighted decoding (Escalera, Pujol and
Radeva, 2008): each bit's loss is weighted by its classifier's accuracy on that language.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import with_text_features, iter_chunk_slices, sanitize_text
from tillhouse.operators.groups import iter_group_slices
from tillhouse.sources.files import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
HASH_BITS = 18
NUM_FEATURES = 1 << HASH_BITS
MAX_CODE_BITS = 63
MAX_LANGUAGES = 256

_CHUNK_CHARS = 1 << 14
_SMOOTHING = 1e-7
_PREDICTION_SCHEMA = pa.schema(
    {"lang_pred": pa.string(), "score": pa.float64(), "ambiguous": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    `weights` is at most `NUM_FEATURES` by `MAX_CODE_BITS` (66 MB), regardless of corpus size.
    `codewords` and `reliability` have one row per language and one column per bit.
    """

    languages: Sequence[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, text: str) -> tuple[np.ndarray, int]:
        """Return each bit's mean weight over the n-grams of `text`, and the n-gram count."""
        weight_sums = np.zeros(self.codewords.shape[1])
        num_ngrams = 0
        for feature_ids in hash_ngrams(text):
            weight_sums += np.ones(len(feature_ids), np.float32) @ self.weights.take(
                feature_ids, axis=0
            )
            num_ngrams += len(feature_ids)
        return weight_sums / max(1, num_ngrams), num_ngrams

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted logistic loss of each codeword, which is 1 if all margins are zero."""
        losses = np.logaddexp2(0, -4 * self.codewords * margins)
        return (losses * self.reliability).sum(axis=1)

    def predict(self, text: str, min_score: float) -> tuple[str, float, bool]:
        """Return the predicted language, its score, and whether the prediction is ambiguous."""
        margins, num_ngrams = self.margins(text)
        if not num_ngrams or not self.languages:
            return UNDETERMINED, 0.0, True
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        distances = self.distances(margins)
        nearest, second_nearest = np.argsort(distances, kind="stable")[:2]
        score = float(1 - distances[nearest] / distances[second_nearest])
        return self.languages[nearest], score, score < min_score


def train(
    labelled_df: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = 4000,
) -> LanguageModel:
    """Train a model on the rows that have a non-null label and text with at least one letter.

    About `texts_per_language` distinct, untruncated texts are sampled per language by hash, so
    duplicate rows count once. Other columns are ignored. If no rows qualify, the model predicts
    `UNDETERMINED` for every text.
    """
    sample_df = materialize(
        _sample_per_language(labelled_df, text_col, lang_col, texts_per_language)
    )
    languages = [
        row.lang for row in sample_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    languages.sort()
    codewords = build_code_matrix(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            languages, codewords, np.zeros((NUM_FEATURES, 0), np.float32), codewords
        )
    weights = _fit_bit_classifiers(_count_ngrams(sample_df, languages), codewords)
    model = LanguageModel(languages, codewords, weights, np.ones_like(codewords))
    return replace(model, reliability=_estimate_bit_reliability(sample_df, model))


def identify_language(
    docs_df: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_score: float = 0.1,
) -> DataFrame:
    """Add or replace `lang_pred`, `score` and `ambiguous`, based only on each row's full text.

    `score`, from 0 to 1, is the relative gap between the distances to the nearest and second-nearest
    codewords; ties are broken by language name. Predictions scoring below `min_score` are flagged
    as ambiguous, as happens with mixed languages or an unknown script. Text that is null or has no
    letters is labelled `und`, scores 0 and is flagged as ambiguous. Rows are processed
    independently, so duplicate rows and empty DataFrames pass through.
    """

    def predict_batch(texts: pa.Array) -> Iterator[tuple]:
        return zip(*[model.predict(text, min_score) for text in texts.to_pylist()])

    return with_text_features(docs_df, text_col, predict_batch, _PREDICTION_SCHEMA)


def build_code_matrix(num_languages: int) -> np.ndarray:
    """Build one codeword per language: an exhaustive code if it fits, else the best random code."""
    num_splits = 2 ** max(0, num_languages - 1) - 1
    if num_splits <= MAX_CODE_BITS:
        return (
            2.0
            * (np.arange(1, num_splits + 1) >> np.arange(num_languages)[:, None] & 1)
            - 1
        )
    rng = np.random.default_rng(0)
    balanced_code = np.tile(np.resize([1.0, -1.0], (num_languages, 1)), MAX_CODE_BITS)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(candidates, key=lambda code: np.triu(code @ code.T, 1).max())


def hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield hashed n-grams of the lowercased text, collapsing each run of non-letters to a space."""
    letters = _lowercase_letter_table().take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    )
    letters = letters[np.concatenate(([True], (letters[1:] | letters[:-1]) != 0))] + 1
    for start in range(0, len(letters) - 1, _CHUNK_CHARS):
        chunk = letters[start : start + _CHUNK_CHARS + MAX_NGRAM_LENGTH - 1]
        ngram_hashes = []
        hashes = np.zeros(len(chunk) + 1, np.uint32)
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] ^ hashes[:-1] >> 15 ^ chunk[offset:]) * 0x9E3779B1
            ngram_hashes.append(hashes[:_CHUNK_CHARS])
        yield np.concatenate(ngram_hashes) >> 32 - HASH_BITS


@cache
def _lowercase_letter_table() -> np.ndarray:
    """Build a lookup table from code point to lowercase code point, with 0 for non-letters."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for letter in filter(str.isalpha, map(chr, range(len(table)))):
        table[ord(letter)] = ord(letter.lower()[0])
    return table


def _sample_per_language(
    labelled_df: DataFrame, text_col: str, lang_col: str, sample_size: int
) -> DataFrame:
    df = labelled_df.select(
        F.col(lang_col).cast("string"), sanitize_text(text_col)
    ).toDF("lang", "text")
    df = df.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts_df = df.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))
    fractions = [
        (row.lang, sample_size / row.texts) for row in counts_df.take(MAX_LANGUAGES + 1)
    ]
    fraction_by_lang = F.create_map(
        *[F.lit(value) for pair in fractions or [("", 0.0)] for value in pair]
    )
    uniform_hash = F.pmod(F.xxhash64("text"), F.lit(2**53)) / 2**53
    return df.where(
        uniform_hash < F.try_element_at(fraction_by_lang, "lang")
    ).distinct()


def _count_ngrams(sample_df: DataFrame, languages: list[str]) -> np.ndarray:
    """Return n-gram counts with one row per language and one column per hashed feature."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang_slice in iter_group_slices(batch["language"].to_numpy()):
                counts = np.zeros(NUM_FEATURES, np.int64)
                texts = batch["text"][lang_slice]
                for chunk_slice in iter_chunk_slices(texts):
                    for text in texts[chunk_slice].to_pylist():
                        for feature_ids in hash_ngrams(text):
                            np.add.at(counts, feature_ids, 1)
                (nonzero_ids,) = np.nonzero(counts)
                flat_indices = (
                    nonzero_ids
                    + NUM_FEATURES * batch["language"][lang_slice.start].as_py()
                )
                yield pa.record_batch(
                    {"cell": flat_indices, "grams": counts[nonzero_ids]}
                )

    indexed_df = sample_df.withColumn(
        "language", F.array_position(F.lit(languages), F.col("lang")) - 1
    )
    partial_df = indexed_df.sortWithinPartitions("language").mapInArrow(
        count_partition, "cell long, grams long"
    )
    totals = partial_df.groupBy("cell").agg(F.sum("grams").alias("grams")).toArrow()
    counts = np.zeros(len(languages) * NUM_FEATURES, np.float32)
    counts[totals["cell"].to_numpy()] = totals["grams"].to_numpy()
    return counts.reshape(len(languages), NUM_FEATURES)


def _fit_bit_classifiers(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Compute each feature's log odds between each bit's two classes, weighting languages equally.

    The log odds are shifted so that zero lies midway between the closest languages of opposite
    classes, and scaled so that the class means differ by 2. Unseen features get zero weight.
    """
    frequencies = counts / np.maximum(1, counts.sum(axis=1, keepdims=True))
    is_seen = counts.any(axis=0)
    classifiers = []
    for is_positive in codewords.T > 0:
        pos_freq, neg_freq = (
            frequencies[mask].mean(axis=0) + _SMOOTHING
            for mask in (is_positive, ~is_positive)
        )
        log_odds = np.log(pos_freq / neg_freq)
        mean_log_odds = frequencies @ log_odds
        midpoint = (
            mean_log_odds[is_positive].min() + mean_log_odds[~is_positive].max()
        ) / 2
        scale = (
            mean_log_odds[is_positive].mean() - mean_log_odds[~is_positive].mean()
        ) / 2
        classifiers.append((log_odds - midpoint) * is_seen / max(scale, 1e-3))
    return np.stack(classifiers, axis=1).astype(np.float32)


def _estimate_bit_reliability(sample_df: DataFrame, model: LanguageModel) -> np.ndarray:
    """Return each bit classifier's accuracy per language, normalised to sum to 1 across bits."""

    def predict_bits(texts: pa.Array) -> list[list[np.ndarray]]:
        return [[model.margins(text)[0] > 0 for text in texts.to_pylist()]]

    predictions_df = with_text_features(
        sample_df, "text", predict_bits, pa.schema({"bits": pa.list_(pa.bool_())})
    )
    grouped_bits = predictions_df.select("lang", F.posexplode("bits")).groupBy(
        "lang", "pos"
    )
    positive_rates = np.zeros_like(model.codewords)
    for lang, bit, rate in grouped_bits.agg(F.avg(F.col("col").cast("int"))).collect():
        positive_rates[model.languages.index(lang), bit] = rate
    accuracy = np.where(model.codewords > 0, positive_rates, 1 - positive_rates) + 1e-3
    return accuracy / accuracy.sum(axis=1, keepdims=True)
