"""Language identification with a string kernel (Ionescu, Popescu and Cahill, 2014).

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two texts
share, normalised so that self-similarity is 1. One-versus-rest kernel ridge regression is fitted in the span
of a small set of landmark texts (the Nystroem approximation; Williams and Seeger, 2001).

The kernel is an inner product of presence vectors, so the landmarks and their coefficients are precombined
into a weight matrix. Scoring a batch against all landmarks and languages then takes one matrix product.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from crowdgauge.llm.corpus import sanitized_text, with_struct_fields
from crowdgauge.llm.sampling import balanced_sample
from crowdgauge.llm.tasks import apply_text_udf, make_struct_array
from crowdgauge.sources.scratch import materialize

UNDETERMINED = "und"

# An odd multiplier near 2^32 divided by the golden ratio, for multiplicative hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)
_BATCH_TEXTS = 8
_SPACE = ord(" ")
_PREDICTION = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


@dataclass(frozen=True)
class NgramFeaturizer:
    """Hashes n-grams of 1 to `max_length` characters into 2^`bits` features."""

    max_length: int = 4
    bits: int = 17

    def presence(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield a boolean n-gram presence matrix for each batch, with one row per text.

        Letters are lowercased, and the separators between words are collapsed to a single space.
        """
        for start in range(0, len(texts), _BATCH_TEXTS):
            batch = texts[start : start + _BATCH_TEXTS].to_pylist()
            matrix = np.zeros((len(batch), 2**self.bits), bool)
            for row, text in zip(matrix, batch):
                chars = _build_case_folding_table().take(
                    np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
                )
                chars = chars[
                    np.append(True, (chars[1:] != _SPACE) | (chars[:-1] != _SPACE))
                ]
                ngram_hashes = np.zeros(len(chars) + 1, np.uint32)
                for offset in range(self.max_length):
                    ngram_hashes = (ngram_hashes[:-1] + chars[offset:]) * _MULTIPLIER
                    row[(ngram_hashes >> np.uint32(32 - self.bits)).astype(np.intp)] = (
                        True
                    )
            yield matrix

    def bit_rows(self, texts: pa.Array) -> np.ndarray:
        """Return the presence vectors packed into 64-bit words."""
        return np.vstack(
            [np.packbits(matrix, axis=1) for matrix in self.presence(texts)]
        ).view(np.uint64)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier with one row of `weights` per language: its coefficients times the landmarks."""

    spectrum: NgramFeaturizer
    languages: tuple[str, ...]
    weights: np.ndarray

    def responses(self, texts: pa.Array) -> np.ndarray:
        """Return raw regression scores per text and language: near 1 for the correct language, near 0 otherwise."""
        batch_scores = []
        for matrix in self.spectrum.presence(texts):
            norms = np.sqrt([np.count_nonzero(row) for row in matrix])
            batch_scores.append(
                matrix.astype(np.float32) @ self.weights.T / norms[:, None]
            )
        return np.vstack(batch_scores)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        label_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letters.any():
            raw_scores = self.responses(texts.filter(has_letters))
            clipped = np.maximum(raw_scores, 1e-9)
            label_indices[has_letters], scores[has_letters] = raw_scores.argmax(
                axis=1
            ), clipped.max(axis=1) / clipped.sum(axis=1)
        return make_struct_array(
            _PREDICTION,
            np.array([*self.languages, UNDETERMINED], object)[label_indices],
            scores,
        )


@dataclass(frozen=True)
class Landmarks:
    """The texts that form the regression basis, stored as packed presence vectors."""

    spectrum: NgramFeaturizer
    rows: np.ndarray

    def kernel(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix between packed presence vectors and the landmarks."""
        shared_counts = np.array(
            [np.bitwise_count(self.rows & vector).sum(axis=1) for vector in vectors]
        )
        return shared_counts / np.outer(_row_norms(vectors), _row_norms(self.rows))

    def kernel_of_texts(self, texts: pa.Array) -> pa.ListArray:
        kernel = self.kernel(self.spectrum.bit_rows(texts))
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(self.rows), kernel.ravel()
        )

    def combine(self, coefficients: np.ndarray) -> np.ndarray:
        """Compute a weighted sum of the normalised landmarks for each language (one column of `coefficients`)."""
        weights = np.zeros((coefficients.shape[1], 2**self.spectrum.bits))
        for row, scaled_coefs in zip(
            self.rows, coefficients / _row_norms(self.rows)[:, None]
        ):
            weights[
                :, np.flatnonzero(np.unpackbits(row.view(np.uint8)))
            ] += scaled_coefs[:, None]
        return weights.astype(np.float32)


def fit_language_model(
    labelled_docs: DataFrame,
    featurizer: NgramFeaturizer = NgramFeaturizer(),
    landmarks: int = 256,
    reg_param: float = 0.01,
    max_fit_texts: int = 4000,
    max_fit_bytes: int = 2**26,
) -> LanguageModel:
    """Fit a classifier on rows with a non-null `lang` and at least one letter in `text`.

    Training uses a sample of distinct, untruncated texts, capped by `max_fit_texts` and `max_fit_bytes`.
    Both limits and the `landmarks` are split evenly across languages. Raises `ValueError` if there are more
    languages than `landmarks` or `max_fit_texts`. With no valid rows, the model predicts `und` for every text.
    """
    examples = labelled_docs.filter(isnotnull("lang")).select(
        col("lang").cast("string").alias("label"), "text"
    )
    num_languages = examples.select("label").distinct().count()
    if num_languages > min(landmarks, max_fit_texts):
        raise ValueError(
            f"{num_languages} languages need at least as many landmarks and texts to fit on"
        )
    num_languages = max(num_languages, 1)
    valid_examples = examples.filter(sanitized_text().rlike(r"\p{L}"))
    sample = materialize(
        balanced_sample(
            valid_examples,
            max_fit_texts // num_languages,
            max_fit_bytes // num_languages,
        )
    )
    landmark_table = (
        balanced_sample(
            sample, landmarks // num_languages, max_fit_bytes // num_languages
        )
        .toArrow()
        .sort_by("draw")
    )
    if not len(landmark_table):
        return LanguageModel(
            featurizer, (), np.zeros((0, 2**featurizer.bits), np.float32)
        )

    basis = Landmarks(
        featurizer, featurizer.bit_rows(landmark_table["text"].combine_chunks())
    )
    kernel_col = apply_text_udf(
        labelled_docs.sparkSession, basis.kernel_of_texts, pa.list_(pa.float64())
    )
    train_table = sample.select("label", "draw", kernel_col.alias("kernel")).toArrow()
    train_table = train_table.sort_by([("label", "ascending"), ("draw", "ascending")])
    kernel = (
        pc.list_flatten(train_table["kernel"]).to_numpy().reshape(len(train_table), -1)
    )
    languages, labels = np.unique(train_table["label"].to_numpy(), return_inverse=True)
    normal_matrix = kernel.T @ kernel + reg_param * basis.kernel(basis.rows)
    coefficients = np.linalg.lstsq(
        normal_matrix, kernel.T @ np.eye(len(languages))[labels], rcond=1e-12
    )[0]
    return LanguageModel(featurizer, tuple(languages), basis.combine(coefficients))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language from its text alone, adding `lang_pred` and `score`.

    `score` is the top language's share of all positive raw scores. Texts that are null or contain no letters
    get `und` with score 0. Ties go to the language that sorts first.
    """
    return with_struct_fields(
        docs,
        apply_text_udf(docs.sparkSession, model.predict, _PREDICTION),
        _PREDICTION.names,
    )


def _row_norms(packed_rows: np.ndarray) -> np.ndarray:
    return np.sqrt(np.bitwise_count(packed_rows).sum(axis=1))


@cache
def _build_case_folding_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else _SPACE
        for char in characters
    )
    return np.fromiter(folded, np.uint32)
