"""Detect verbatim or paraphrased benchmark items in documents.

Every document passage is compared with the benchmark passages by cosine similarity in a latent
semantic space. For each candidate match, the surrounding window is checked for its longest common
subsequence (LCS) with the item and for the item's answer. Documents are scanned within their
partitions; only fixed-size aggregates are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wingweather.llm.batches import make_text_udf
from wingweather.llm.corpus import DOCUMENT_COLUMNS, only, read_table
from wingweather.llm.latent import STRIDE, LatentSpace, fit_latent_space, normalize_rows
from wingweather.llm.words import (
    TokenizedTexts,
    lookup_indices,
    split_alphanumeric_words,
)
from wingweather.operators.joins import join_aggregated
from wingweather.sources.scratch import materialize

_LEAKS_SCHEMA = "array<struct<item_id long, word long, cosine double, lcs_share double, answered boolean>>"
_QUERY_BATCH_SIZE = 512


class OverlapScore(NamedTuple):
    """Overlap between a benchmark item and a text.

    `share` is the LCS length as a fraction of the item's word count. `weight` is the IDF-weighted
    fraction of the item's distinct words in the text, so that common words in the right order are
    not enough for a match.
    """

    share: float
    weight: float

    def reaches(self, threshold: OverlapScore) -> bool:
        return self.share >= threshold.share and self.weight >= threshold.weight


@dataclass(frozen=True)
class LeakDetectionConfig:
    """Search parameters and thresholds for leak detection.

    A passage is a candidate if its cosine similarity is at least `min_cosine`. It is a leak if the
    surrounding window shares `verbatim_words` consecutive words with the item, meets the `reworded`
    threshold, or contains the answer and meets the `answered` threshold. If an item has no answer,
    its last `closing_words` words are used instead. Items shorter than `min_words` are skipped,
    because they could match by chance.

    The benchmark is processed in blocks of about `block_bytes`, each with its own latent space.
    """

    rank: int = 128
    passes: int = 1
    min_cosine: float = 0.55
    verbatim_words: int = 13
    reworded: OverlapScore = OverlapScore(share=0.7, weight=0.5)
    answered: OverlapScore = OverlapScore(share=0.5, weight=0.4)
    closing_words: int = 3
    min_words: int = 5
    block_bytes: int = 4_000_000


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    words: list[int]
    answer: list[int]
    weights: dict[int, float]


def find_leaks(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag, and the `leaks` found in its full `text`.

    `benchmark_df` has `item_id`, `text` and optionally `answer`. Each leak holds the item id, the
    approximate `word` offset, the `cosine`, the `lcs_share` and whether the answer is present
    (`answered`). If an item matches in several places, the best match is returned, with ties going
    to the first. Case and punctuation are ignored.

    Documents with null or empty text are clean, and items with null or empty text match nothing.
    Duplicate items count once, and items with a null id are still detected. Documents with null ids
    and duplicate rows are preserved. An empty benchmark leaves all documents clean, and an empty
    corpus gives an empty result.
    """
    annotated_df = _with_leaks(
        only(documents_df, "doc_id", "text"), benchmark_df, config
    )
    return annotated_df.select(
        "doc_id", (F.size("leaks") > 0).alias("contaminated"), "leaks"
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Return the documents in which `find_leaks` detects no leaks."""
    annotated_df = _with_leaks(
        only(documents_df, *DOCUMENT_COLUMNS), benchmark_df, config
    )
    return annotated_df.filter(F.size("leaks") == 0).drop("leaks")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and highest LCS share."""
    input_dfs = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(*input_dfs).selectExpr(
        "doc_id",
        "contaminated",
        "size(leaks) AS n_items",
        "array_join(sort_array(leaks.item_id), ',') AS items",
        "coalesce(array_max(leaks.lcs_share), 0D) AS lcs_share",
    )


def lcs_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the length of the longest common subsequence.

    Uses the bit-vector algorithm of Crochemore, Iliopoulos, Pinzon and Reid (2001).
    """
    position_masks: dict[int, int] = {}
    for position, word in enumerate(left):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for word in right:
        matches = unmatched & position_masks.get(word, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(left) - unmatched.bit_count()


def _with_leaks(
    documents_df: DataFrame, benchmark_df: DataFrame, config: LeakDetectionConfig
) -> DataFrame:
    """Add the `leaks` column, one benchmark block at a time, materializing earlier blocks' hits."""
    digest = F.sha2("text", 256).alias("digest")
    leaks = empty_leaks = F.array().cast(_LEAKS_SCHEMA)
    previous_hit_dfs = []
    for items in _iter_benchmark_blocks(benchmark_df, config):
        if leaks is not empty_leaks:
            hits_df = documents_df.select(digest, leaks.alias("leaks")).filter(
                F.size("leaks") > 0
            )
            previous_hit_dfs.append(materialize(hits_df.dropDuplicates(["digest"])))
        leaks = _leaks_column(documents_df, items, config)
    if not previous_hit_dfs:
        return documents_df.withColumn("leaks", leaks)
    merged_leaks = F.sort_array(F.flatten(F.collect_list("leaks"))).alias("leaks")
    hits_df = (
        reduce(DataFrame.union, previous_hit_dfs).groupBy("digest").agg(merged_leaks)
    )
    joined_df = join_aggregated(
        documents_df.select("*", digest), hits_df, "digest", "left"
    )
    return joined_df.withColumn(
        "leaks", F.concat(F.coalesce("leaks", empty_leaks), leaks)
    ).drop("digest")


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, config: LeakDetectionConfig
) -> Iterator[pa.Table]:
    columns = ["item_id", "text", *{"answer"}.intersection(benchmark_df.columns)]
    items_df = only(benchmark_df, *columns).filter("text IS NOT NULL")
    total_bytes = (
        items_df.agg(F.sum(F.octet_length(F.concat_ws(" ", *columns[1:])))).first()[0]
        or 0
    )
    block_count = -(-total_bytes // config.block_bytes)
    for block_index in range(block_count):
        block = items_df.filter(
            F.pmod(F.xxhash64(*columns), block_count) == block_index
        ).distinct()
        block = block.toArrow().sort_by([(name, "ascending") for name in columns])
        block = block.filter(
            split_alphanumeric_words(block["text"].combine_chunks()).counts
            >= config.min_words
        )
        if len(block):
            yield block


def _leaks_column(
    documents_df: DataFrame, items: pa.Table, config: LeakDetectionConfig
) -> Column:
    words = split_alphanumeric_words(items["text"].combine_chunks())
    space = fit_latent_space(documents_df, words, config.rank, config.passes)
    return make_text_udf(
        _LeakDetector(items, words, space, config).leaks, _LEAKS_SCHEMA
    )(F.col("text"))


class _LeakDetector:
    """Detects leaks for one benchmark block. Serialized and sent to every task."""

    def __init__(
        self,
        items: pa.Table,
        words: TokenizedTexts,
        space: LatentSpace,
        config: LeakDetectionConfig,
    ):
        self._rules = config
        self._vocabulary = space.vocabulary
        self._term_vectors = space.term_vectors()
        self._asked = self._vocabulary.passages(words)
        self._queries = normalize_rows(self._asked.times(self._term_vectors))

        answers = (
            items["answer"] if "answer" in items.column_names else pa.nulls(len(items))
        )
        answers = split_alphanumeric_words(
            pa.array(answers.cast(pa.string()).to_pylist(), pa.string())
        )
        idf = space.idf[lookup_indices(words.hashes, self._vocabulary.known)]
        self._items = [
            _BenchmarkItem(
                item_id,
                tokens,
                answer or tokens[-config.closing_words :],
                dict(zip(tokens, weights)),
            )
            for item_id, tokens, answer, weights in zip(
                items["item_id"].to_pylist(),
                _split_by_text(words.hashes, words),
                _split_by_text(answers.hashes, answers),
                _split_by_text(idf, words),
            )
        ]

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        words = split_alphanumeric_words(texts)
        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for text_index, item_index, start, cosine in sorted(self._candidates(words)):
            item = self._items[item_index]
            current_best = best_matches[text_index].get(item_index)
            if current_best and current_best[3:] == (1.0, True):
                continue
            margin = 2 * STRIDE + len(item.words) // 4
            tokens = words.hashes[
                words.bounds[text_index] : words.bounds[text_index + 1]
            ]
            stop = start + len(item.words) + len(item.answer) + margin
            evidence = self._evidence(
                item, tokens[max(start - margin, 0) : stop].tolist()
            )
            if evidence and (not current_best or evidence > current_best[3:]):
                best_matches[text_index][item_index] = (
                    item.item_id,
                    max(start, 0),
                    round(cosine, 3),
                    *evidence,
                )
        return [list(matches.values()) for matches in best_matches]

    def _candidates(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, item index, estimated start offset, cosine) for each similar passage."""
        passages = self._vocabulary.passages(words)
        vectors = normalize_rows(passages.times(self._term_vectors))
        for batch_start in range(0, len(self._queries), _QUERY_BATCH_SIZE):
            cosines = (
                vectors @ self._queries[batch_start : batch_start + _QUERY_BATCH_SIZE].T
            )
            match_indices = np.flatnonzero(cosines >= self._rules.min_cosine)
            passage_indices, query_indices = np.divmod(match_indices, cosines.shape[1])
            yield from zip(
                passages.owners[passage_indices].tolist(),
                self._asked.owners[batch_start + query_indices].tolist(),
                (
                    passages.starts[passage_indices]
                    - self._asked.starts[batch_start + query_indices]
                ).tolist(),
                cosines.ravel()[match_indices].tolist(),
            )

    def _evidence(
        self, item: _BenchmarkItem, window: list[int]
    ) -> tuple[float, bool] | None:
        """Return the LCS share and whether the answer is present, or None if there is no leak."""
        config = self._rules
        shared_words = item.weights.keys() & window
        weight = sum(item.weights[word] for word in shared_words) / sum(
            item.weights.values()
        )
        has_enough_words = (
            sum(word in shared_words for word in item.words) >= config.verbatim_words
        )
        if (
            weight < min(config.reworded.weight, config.answered.weight)
            and not has_enough_words
        ):
            return None
        score = OverlapScore(lcs_length(item.words, window) / len(item.words), weight)
        has_answer = _has_common_ngram(item.answer, window, len(item.answer))
        if (
            score.reaches(config.reworded)
            or (has_answer and score.reaches(config.answered))
            or _has_common_ngram(item.words, window, config.verbatim_words)
        ):
            return score.share, has_answer
        return None


def _has_common_ngram(left: list[int], right: list[int], n: int) -> bool:
    left_ngrams, right_ngrams = (
        zip(*(words[offset:] for offset in range(n))) for words in (left, right)
    )
    return not set(left_ngrams).isdisjoint(right_ngrams)


def _split_by_text(values: np.ndarray, words: TokenizedTexts) -> list[list]:
    return [part.tolist() for part in np.split(values, words.bounds[1:-1])]
