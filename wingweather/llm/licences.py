"""Licence text detection in documents.

All templates are indexed in one word-level suffix automaton. Streaming a document through it
yields, for each word, the longest run ending at that word that occurs in any template. Long runs
that appear in the same order in the document and a template are chained, so a clause still matches
when names were filled in or words were edited. Short templates require an exact match.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wingweather.llm.batches import make_text_udf
from wingweather.llm.corpus import only, read_table
from wingweather.llm.licence_texts import BASE_PHRASES, TEMPLATES, LicenceTemplate
from wingweather.llm.suffix_automaton import SuffixAutomaton
from wingweather.llm.words import PUNCTUATION_TABLE, lookup_indices, split_words

_SPAN_SCHEMA = "struct<first_word long, last_word long, template string, label string, coverage double>"

BASE_PHRASE_POSITIONS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), starts AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(list_transform(words, lambda w, i:
        CASE WHEN words[i:i + 1] = ['cc', 'by'] THEN 'cc-by'
             WHEN words[i:i + 2] = ['general', 'public', 'license'] THEN 'gpl'
             WHEN words[i:i + 2] = ['all', 'rights', 'reserved'] THEN 'reserved' END)) AS label
    FROM texts
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN (FROM starts WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id, n_words
"""


class _Match(NamedTuple):
    """The word range `[start, end)` of a document, in which `covered` words match a template."""

    start: int
    end: int
    template_end: int
    covered: int


class LicenceScanner:
    """Scans texts for `templates`, which are shipped to every task and should total a few MB at most.

    Templates of up to `max_exact_words` words must match exactly. For longer templates, runs of at
    least `min_run` words are chained across gaps of at most `max_gap` words in both the text and
    the template. A chain is reported if it covers at least `min_coverage` of the template.
    """

    def __init__(
        self,
        templates: Sequence[LicenceTemplate] = TEMPLATES,
        max_exact_words: int = 12,
        min_run: int = 4,
        max_gap: int = 20,
        min_coverage: float = 0.6,
    ):
        self._templates = tuple(templates)
        self._exact_up_to = max_exact_words
        self._min_run = min_run
        self._max_gap = max_gap
        self._min_coverage = min_coverage

        words = split_words(
            pa.array([template.text for template in templates]), PUNCTUATION_TABLE
        )
        if not templates or words.counts.min() < 2 or min_run < 2:
            raise ValueError(
                "A scan needs templates, and each template and run needs two words."
            )
        self._vocabulary, tokens = np.unique(words.hashes, return_inverse=True)
        sequences = np.split(tokens, words.bounds[1:-1])
        self._sizes = words.counts.tolist()
        self._pairs = np.unique(
            np.concatenate([self._paired(tokens) for tokens in sequences])
        )
        self._automaton = SuffixAutomaton([sequence.tolist() for sequence in sequences])

    def scan(self, texts: pa.Array) -> list[tuple[int, list[tuple]]]:
        """Return the word count and matched licence spans of each text."""
        words = split_words(texts, PUNCTUATION_TABLE)
        tokens = lookup_indices(words.hashes, self._vocabulary)

        # A match cannot contain a bigram that is absent from every template, so split at those
        # bigrams, scan each segment independently and skip single-word segments.
        is_known_bigram = np.r_[
            False,
            lookup_indices(self._paired(tokens), self._pairs) < len(self._pairs),
            False,
        ]
        is_known_bigram[words.bounds] = False
        first_words, last_words = (
            np.flatnonzero(np.diff(is_known_bigram)).reshape(-1, 2).T
        )
        text_ids = np.searchsorted(words.bounds, first_words, side="right") - 1

        matches = defaultdict(list)
        for text_id, first, last in zip(
            text_ids.tolist(), first_words.tolist(), last_words.tolist()
        ):
            offset = first - int(words.bounds[text_id])
            for template_id, match in self._matches(
                tokens[first : last + 1].tolist(), offset
            ):
                matches[text_id, template_id].append(match)

        spans: list[list[tuple]] = [[] for _ in range(len(texts))]
        for (text_id, template_id), template_matches in matches.items():
            spans[text_id] += self._spans(template_id, template_matches)
        return list(zip(words.counts.tolist(), map(sorted, spans)))

    def _paired(self, tokens: np.ndarray) -> np.ndarray:
        return tokens[:-1].astype(np.int64) * (len(self._vocabulary) + 1) + tokens[1:]

    def _matches(self, tokens: list[int], offset: int) -> Iterator[tuple[int, _Match]]:
        statistics = self._automaton.matching_statistics(tokens)
        for end, (max_length, state) in enumerate(statistics, offset + 1):
            for template_id, template_end, length in self._automaton.occurrences(
                max_length, state, 2
            ):
                template_size = self._sizes[template_id]
                if length >= (
                    template_size
                    if template_size <= self._exact_up_to
                    else self._min_run
                ):
                    yield template_id, _Match(end - length, end, template_end, length)

    def _spans(self, template_id: int, matches: list[_Match]) -> Iterator[tuple]:
        name, label, _ = self._templates[template_id]
        template_size = self._sizes[template_id]
        for span in (
            matches if template_size <= self._exact_up_to else self._chains(matches)
        ):
            if span.covered >= self._min_coverage * template_size:
                yield span.start, span.end - 1, name, label, span.covered / template_size

    def _chains(self, matches: list[_Match]) -> list[_Match]:
        """Merge one template's matches into non-overlapping chains, preferring higher coverage."""
        # A run is emitted again each time it grows by a word, so deduplicate to keep the longest.
        runs = {
            (match.start, match.template_end - match.covered): match
            for match in matches
        }
        selected: list[_Match] = []
        open_chains: list[_Match] = []
        for run in sorted(runs.values()):
            open_chains = [
                chain for chain in open_chains if chain.end + self._max_gap >= run.start
            ]
            best = run
            for chain in open_chains:
                gain = min(
                    run.covered,
                    run.end - chain.end,
                    run.template_end - chain.template_end,
                )
                template_gap = run.template_end - run.covered - chain.template_end
                if (
                    gain > 0
                    and template_gap <= self._max_gap
                    and chain.covered + gain > best.covered
                ):
                    best = run._replace(start=chain.start, covered=chain.covered + gain)
            open_chains.append(best)
            while (
                selected
                and selected[-1].end > best.start
                and selected[-1].covered < best.covered
            ):
                selected.pop()
            if not selected or selected[-1].end <= best.start:
                selected.append(best)
        return selected


def scan_licences(
    documents_df: DataFrame, scanner: LicenceScanner | None = None
) -> DataFrame:
    """Return each row's `doc_id`, total word count `n_words` and the licence `spans` in its `text`.

    Words are runs of digits, letters and non-ASCII characters, indexed from 0, and matching ignores
    ASCII case. Spans are sorted by position, then by template; spans of different templates may
    overlap. Null text is treated as empty. Rows are processed independently, so null ids and
    duplicate rows are preserved, and empty input produces an empty result.
    """
    scan_udf = make_text_udf(
        (scanner or LicenceScanner()).scan, f"n_words long, spans array<{_SPAN_SCHEMA}>"
    )
    documents_df = only(documents_df, "doc_id", "text")
    return documents_df.withColumn("scan", scan_udf(F.col("text"))).select(
        "doc_id", "scan.*"
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, base phrase positions and maximum coverage."""

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    spans = F.col("spans")
    base_names = [phrase.name for phrase in BASE_PHRASES]
    base_spans = F.filter(spans, lambda span: span["template"].isin(base_names))
    return scan_licences(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans["first_word"]).alias("first_word"),
        F.array_max(base_spans["first_word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        F.coalesce(F.array_max(spans["coverage"]), F.lit(0.0)).alias("score"),
    )
