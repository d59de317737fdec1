"""Latent semantic analysis using a distributed randomised SVD of TF-IDF passage vectors.

The TF-IDF matrix has one row per passage of the corpus and of a bounded set of queries, and is
never materialised. Each task multiplies the Gram matrix of its rows by a thin random matrix, Spark
sums the products, and the top singular vectors are recovered from the sum with the Nyström method
(Halko, Martinsson and Tropp, SIAM Review 2011, section 5.4).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wingweather.llm.batches import Columns, map_batches, iter_text_chunks
from wingweather.llm.words import (
    TokenizedTexts,
    lookup_indices,
    offsets_within_runs,
    split_alphanumeric_words,
    concat_ranges,
)

# Words per stride. A passage spans two strides, so consecutive passages overlap by 50%.
STRIDE = 16

_HASH_BUCKETS = 2048
_OVERSAMPLING = 8
_ROW_BLOCK_SIZE = 64


class Passages(NamedTuple):
    """A sparse passage-term matrix, stored as fixed-width strides of term ids (column indices).

    Passage `i` consists of rows `rows[i]` and `rows[i] + 1` of `strides`, and starts at word
    `starts[i]` of text `owners[i]`. Short strides are padded with the sentinel value `columns`.
    """

    strides: np.ndarray
    rows: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    columns: int

    def frequencies(self) -> np.ndarray:
        """Return the number of passages containing each term, followed by the passage count."""
        term_ids = np.sort(
            np.hstack([self.strides[self.rows], self.strides[self.rows + 1]])
        )
        counts = np.bincount(
            term_ids[np.diff(term_ids, prepend=-1) != 0], minlength=self.columns
        )
        return np.r_[counts[: self.columns], len(self.rows)]

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the term-count matrix by `matrix`, which has one row per term."""
        stride_sums = _sum_rows_by_index(matrix, self.strides)
        return (stride_sums[:-1] + stride_sums[1:])[self.rows]

    def transposed_times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the transposed term-count matrix by `matrix`, which has one row per passage."""
        stride_sums = np.zeros((len(self.strides), matrix.shape[1]), matrix.dtype)
        stride_sums[self.rows] = matrix
        stride_sums[self.rows + 1] += matrix

        # Build an inverted index from term to strides, padding each posting list to whole rows.
        term_ids = self.strides.ravel()
        counts = np.bincount(term_ids, minlength=self.columns)[: self.columns]
        order = np.argsort(
            term_ids.astype(np.min_scalar_type(self.columns)), kind="stable"
        )
        row_counts = -(-counts // STRIDE)
        row_offsets = np.cumsum(row_counts) - row_counts
        postings = np.full((row_counts.sum(), STRIDE), len(self.strides))
        postings.ravel()[concat_ranges(row_offsets * STRIDE, counts)] = (
            order[: counts.sum()] // STRIDE
        )

        # Sum the rows of each term, batching terms that have the same row count.
        row_sums = _sum_rows_by_index(stride_sums, postings)
        product = np.zeros((self.columns, matrix.shape[1]), matrix.dtype)
        for row_count in np.unique(row_counts):
            batch_terms = np.flatnonzero(row_counts == row_count)
            product[batch_terms] = row_sums[
                row_offsets[batch_terms] + np.arange(row_count)[:, None]
            ].sum(axis=0)
        return product


@dataclass(frozen=True)
class Vocabulary:
    """Maps each query word to its own column and all other words to shared hash buckets."""

    known: np.ndarray

    @property
    def columns(self) -> int:
        return len(self.known) + _HASH_BUCKETS

    def passages(self, words: TokenizedTexts) -> Passages:
        """Split texts into passages covering every word. Up to two strides form a single passage."""
        term_ids = lookup_indices(words.hashes, self.known)
        buckets = (words.hashes & np.uint64(_HASH_BUCKETS - 1)).astype(np.int32)
        term_ids = term_ids + (term_ids == len(self.known)) * buckets

        passage_counts = np.maximum(-(-words.counts // STRIDE) - 1, words.counts > 0)
        stride_counts = passage_counts + (passage_counts > 0)
        stride_offsets = np.cumsum(stride_counts) - stride_counts
        strides = np.full((stride_counts.sum(), STRIDE), self.columns, np.int32)
        strides.ravel()[concat_ranges(stride_offsets * STRIDE, words.counts)] = term_ids
        text_ids = np.repeat(np.arange(len(passage_counts)), passage_counts)
        starts = STRIDE * offsets_within_runs(passage_counts)
        return Passages(
            strides,
            concat_ranges(stride_offsets, passage_counts),
            text_ids,
            starts,
            self.columns,
        )


@dataclass(frozen=True)
class LatentSpace:
    """An LSA model. The columns of `basis` are the TF-IDF matrix's top right singular vectors."""

    vocabulary: Vocabulary
    idf: np.ndarray
    basis: np.ndarray

    def term_vectors(self) -> np.ndarray:
        """Return each term's embedding, rescaled so that its norm equals the term's IDF.

        Without rescaling, truncation would shrink rare terms towards zero, even though they are
        the most discriminative.
        """
        return (normalize_rows(self.basis) * self.idf[:, None]).astype(np.float32)


def fit_latent_space(
    texts_df: DataFrame,
    queries: TokenizedTexts,
    rank: int = 128,
    passes: int = 1,
    seed: int = 0,
) -> LatentSpace:
    """Fit a latent space to all passages in the `text` column and in `queries`.

    The query set and the corpus are weighted equally, regardless of corpus size. The corpus is
    scanned once for document frequencies and then `passes` times; each extra pass is a power
    iteration.
    """
    if rank < 1 or passes < 1:
        raise ValueError("rank and passes must be positive.")
    vocabulary = Vocabulary(np.unique(queries.hashes))
    query_passages = vocabulary.passages(queries)
    counts = _sum_over_corpus(
        texts_df, vocabulary, lambda passages: passages.frequencies()[:, None]
    )[:, 0]
    passage_count = counts[-1]
    counts += query_passages.frequencies()
    idf = np.log((counts[-1] + 2) / (counts[:-1] + 1))[:, None]

    sketch_size = min(rank + _OVERSAMPLING, vocabulary.columns)
    sketch = np.random.default_rng(seed).standard_normal(
        (vocabulary.columns, sketch_size)
    )
    for _ in range(passes):
        test_matrix = np.linalg.qr(sketch).Q
        gram_fn = _gram_product((idf * test_matrix).astype(np.float32))
        corpus_mean = _sum_over_corpus(texts_df, vocabulary, gram_fn) / max(
            passage_count, 1
        )
        sketch = idf * (
            corpus_mean + gram_fn(query_passages) / len(query_passages.rows)
        )

    # Regularise so the projected matrix stays positive definite when there are few passages.
    sketch += 1e-5 * np.linalg.norm(sketch) * test_matrix
    eigenvalues, eigenvectors = np.linalg.eigh(test_matrix.T @ sketch)
    basis = np.linalg.svd(
        sketch @ (eigenvectors / np.sqrt(eigenvalues)), full_matrices=False
    ).U
    return LatentSpace(vocabulary, idf[:, 0], basis[:, :rank])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.maximum(norms, 1e-30)[:, None]


def _gram_product(matrix: np.ndarray) -> Callable[[Passages], np.ndarray]:
    return lambda passages: passages.transposed_times(passages.times(matrix))


def _sum_over_corpus(
    texts_df: DataFrame,
    vocabulary: Vocabulary,
    matrix_fn: Callable[[Passages], np.ndarray],
) -> np.ndarray:
    """Sum `matrix_fn` over all text chunks. Only the final sum is collected to the driver."""
    shape = matrix_fn(
        vocabulary.passages(split_alphanumeric_words(pa.array(["any"])))
    ).shape

    def serialize_nonzero_rows(matrix: np.ndarray) -> Columns:
        row_indices = np.flatnonzero(matrix.any(axis=1))
        return {
            "row": row_indices,
            "values": [values.tobytes() for values in matrix[row_indices]],
        }

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(shape)
        for batch in batches:
            for row, values in zip(
                batch["row"].to_pylist(), batch["values"].to_pylist()
            ):
                total[row] += np.frombuffer(values)
        return total

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros(shape)
        for chunk in iter_text_chunks(batches):
            total += matrix_fn(
                vocabulary.passages(split_alphanumeric_words(chunk["text"]))
            )
        yield serialize_nonzero_rows(total)

    schema = "row long, values binary"
    partial_sums_df = map_batches(
        texts_df.select("text"), aggregate_partition, schema
    ).repartition("row")
    sums_df = map_batches(
        partial_sums_df,
        lambda batches: [serialize_nonzero_rows(sum_batches(batches))],
        schema,
    )
    return sum_batches(sums_df.toArrow().to_batches())


def _sum_rows_by_index(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the `table` rows listed in each row of `indices`. Index `len(table)` is zero padding."""
    table = np.vstack([table, np.zeros((1, table.shape[1]), table.dtype)])
    sums = np.empty((len(indices), table.shape[1]), table.dtype)
    for start in range(0, len(indices), _ROW_BLOCK_SIZE):
        block = slice(start, start + _ROW_BLOCK_SIZE)
        table.take(indices[block].T, axis=0).sum(axis=0, out=sums[block])
    return sums
