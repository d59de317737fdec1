"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random vector of +1 and -1. An n-gram's vector is built by binding its
letter vectors: each is rotated by its position in the n-gram, then they are multiplied elementwise.
A profile bundles (sums) the vectors of all n-grams in a text or language. Each text is assigned
the language with the highest cosine similarity.

N-grams are weighted by the square root of their count so that frequent words and heavily duplicated
texts do not dominate. Weights are integers, so sums do not depend on summation order.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import shake_128

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingweather.llm.batches import (
    Columns,
    map_batches,
    make_text_udf,
    iter_text_chunks,
)
from wingweather.llm.corpus import held_out, only, read_table

UNDETERMINED = "und"

_CODE_POINT_BITS = 21
_NGRAM_BATCH_SIZE = 1024
_TEXT_BATCH_SIZE = 512
_WEIGHT_SCALE = 4


@dataclass(frozen=True)
class NgramEncoder:
    """Encodes texts as profile vectors of size `dimensions`, using n-grams of 1 to 3 characters."""

    dimensions: int = 2048
    gram_length: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions < 8 or self.dimensions % 8 or not 1 <= self.gram_length <= 3:
            raise ValueError(
                "dimensions must be a multiple of 8, and gram_length 1, 2 or 3."
            )

    def letter_vector(self, code_point: int) -> np.ndarray:
        random_bytes = shake_128(f"{self.seed} {code_point}".encode()).digest(
            self.dimensions // 8
        )
        return (
            np.unpackbits(np.frombuffer(random_bytes, np.uint8)).astype(np.int8) * 2 - 1
        )

    def count_grams(
        self, texts: pa.Array, group_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Count n-grams per group of texts, returning arrays of group ids, n-grams and counts.

        Texts are lowercased, and each run of non-word characters is collapsed to a single space.
        Each n-gram is encoded by packing its code points into one integer.
        """
        lowercase_texts = pc.utf8_lower(texts.fill_null("")).to_pylist()
        code_points = np.frombuffer(
            f" {'  '.join(lowercase_texts)} ".encode("utf-32-le"), np.uint32
        )
        distinct_code_points = np.flatnonzero(np.bincount(code_points))
        alphabet = np.array(
            [
                32,
                *(
                    c
                    for c in distinct_code_points
                    if unicodedata.category(chr(c))[0] in "LM"
                ),
            ]
        )
        letter_id_lookup = np.zeros(distinct_code_points[-1] + 1, np.int32)
        letter_id_lookup[alphabet] = np.arange(len(alphabet))
        letter_ids = letter_id_lookup[code_points]

        text_offsets = np.cumsum([0, *(len(text) + 2 for text in lowercase_texts)])
        keep_mask = np.r_[True, (letter_ids[1:] | letter_ids[:-1]) != 0]
        keep_mask[text_offsets[:-1]] = True
        lengths = np.add.reduceat(keep_mask, text_offsets[:-1], dtype=np.int64)
        letter_ids = np.r_[letter_ids[keep_mask], np.zeros(self.gram_length, np.int32)]

        keys = np.repeat(group_ids.astype(np.int64), lengths)
        for position in range(self.gram_length):
            keys *= len(alphabet)
            keys += letter_ids[position : position + len(keys)]
        for offset_from_end in range(1, self.gram_length):
            keys[np.maximum(np.cumsum(lengths) - offset_from_end, 0)] = -1
        keys, counts = np.unique(keys, return_counts=True)
        keys, counts = keys[keys >= 0], counts[keys >= 0]

        ngrams = np.zeros_like(keys)
        for position in range(self.gram_length):
            keys, letter_id = np.divmod(keys, len(alphabet))
            ngrams |= alphabet[letter_id] << (_CODE_POINT_BITS * position)
        return keys, ngrams, counts

    def bundle(
        self,
        group_ids: np.ndarray,
        ngrams: np.ndarray,
        counts: np.ndarray,
        group_count: int,
    ) -> np.ndarray:
        """Build one profile per group from the counts of its distinct n-grams."""
        encoded = pa.array(ngrams).dictionary_encode()
        distinct_ngrams = encoded.dictionary.to_numpy()
        ngram_indices = encoded.indices.to_numpy()
        weights = np.rint(_WEIGHT_SCALE * np.sqrt(counts))
        profiles = np.zeros((group_count, self.dimensions))
        for start in range(0, len(distinct_ngrams), _NGRAM_BATCH_SIZE):
            vectors = self._bind(distinct_ngrams[start : start + _NGRAM_BATCH_SIZE])
            in_batch = (ngram_indices >= start) & (ngram_indices < start + len(vectors))
            weight_matrix = np.zeros((group_count, len(vectors)))
            weight_matrix[group_ids[in_batch], ngram_indices[in_batch] - start] = (
                weights[in_batch]
            )
            exact_dtype = (
                np.float32 if weight_matrix.sum(axis=1).max() < 2**24 else np.float64
            )
            profiles += weight_matrix.astype(exact_dtype) @ vectors.astype(exact_dtype)
        return profiles

    def profiles(self, texts: pa.Array) -> np.ndarray:
        return self.bundle(*self.count_grams(texts, np.arange(len(texts))), len(texts))

    def _bind(self, ngrams: np.ndarray) -> np.ndarray:
        ngram_vectors = np.ones((len(ngrams), self.dimensions), np.int8)
        for position in range(self.gram_length):
            code_points = (ngrams >> (_CODE_POINT_BITS * position)) & (
                (1 << _CODE_POINT_BITS) - 1
            )
            letters, inverse_indices = np.unique(code_points, return_inverse=True)
            letter_vectors = np.stack(
                [self.letter_vector(letter) for letter in letters.tolist()]
            )
            ngram_vectors *= np.roll(letter_vectors, position, axis=1)[inverse_indices]
        return ngram_vectors


@dataclass(frozen=True)
class LanguageModel:
    """Holds one L2-normalized profile per language, aligned with the sorted `languages`."""

    encoder: NgramEncoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def nearest(self, texts: pa.Array) -> list[tuple[str, float]]:
        predictions = [(UNDETERMINED, 0.0)] * len(texts)
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        row_indices = np.flatnonzero(
            has_letter.to_numpy(zero_copy_only=False) & bool(self.languages)
        )
        for start in range(0, len(row_indices), _TEXT_BATCH_SIZE):
            batch_indices = row_indices[start : start + _TEXT_BATCH_SIZE]
            profiles = _normalize_rows(self.encoder.profiles(texts.take(batch_indices)))
            for row_index, similarities in zip(
                batch_indices, np.round(profiles @ self.prototypes.T, 9)
            ):
                predictions[row_index] = self.languages[similarities.argmax()], max(
                    similarities.max(), 0.0
                )
        return predictions


def train_language_model(
    documents: DataFrame,
    encoder: NgramEncoder = NgramEncoder(),
    max_languages: int = 1000,
) -> LanguageModel:
    """Train one prototype per `lang` on the full `text` of all rows where both are non-null.

    Duplicate rows are counted each time. The prototypes are shipped to every task, so a
    `ValueError` is raised if there are more than `max_languages` languages.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            langs = chunk["lang"].dictionary_encode()
            lang_ids, ngrams, counts = encoder.count_grams(
                chunk["text"], langs.indices.to_numpy()
            )
            yield {
                "lang": langs.dictionary.take(lang_ids),
                "gram": ngrams,
                "count": counts,
            }

    def build_partial_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            arrays = (
                array.to_numpy()
                for array in (langs.indices, batch["gram"], batch["count"])
            )
            profiles = encoder.bundle(*arrays, len(langs.dictionary))
            yield {"lang": langs.dictionary, "profile": list(profiles.astype(np.int64))}

    labelled_df = only(documents, "lang", "text").dropna()
    counts_df = map_batches(
        labelled_df, count_ngrams, "lang string, gram long, count long"
    )
    counts_df = counts_df.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    profile_sums = (
        map_batches(
            counts_df, build_partial_profiles, "lang string, profile array<long>"
        )
        .select("lang", F.posexplode("profile").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .limit(max_languages * encoder.dimensions + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    if len(profile_sums) > max_languages * encoder.dimensions:
        raise ValueError(f"The documents name more than {max_languages} languages.")
    prototypes = (
        profile_sums["value"].to_numpy().reshape(-1, encoder.dimensions).astype(float)
    )
    return LanguageModel(
        encoder,
        tuple(profile_sums["lang"].unique().to_pylist()),
        _normalize_rows(prototypes),
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, the `lang_pred` for its full `text`, and the cosine `score`.

    A text that is null or has no letters gets `und` with a score of 0, as does every text if the
    model has no languages. Ties go to the language that sorts first. Rows are processed
    independently, so null ids and duplicate rows pass through, and empty input returns an empty
    result.
    """
    predict_udf = make_text_udf(model.nearest, "lang_pred string, score double")
    documents = only(documents, "doc_id", "text")
    return documents.withColumn("verdict", predict_udf(F.col("text"))).select(
        "doc_id", "verdict.*"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on all but the held-out documents."""
    documents = only(read_table(spark, data_dir, "documents"), "doc_id", "text", "lang")
    predictions_df = identify_languages(
        documents, train_language_model(documents.filter(~held_out()))
    )
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1.0)
