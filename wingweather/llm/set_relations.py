"""Exact Jaccard similarity join of two bounded blocks of sets, using set relations to skip work.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join",
VLDB 2017. Two optimisations are applied:

- Index-level skipping: each token's posting list is split into runs by set size and sorted by token
  position. Once an entry fails the positional filter, the rest of its run can be skipped.
- Answer-level skipping: a probe that is close to an earlier one reuses its overlap counts, and
  adjusts them using the posting lists of the few tokens in their symmetric difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wingweather.llm.words import offsets_within_runs, concat_ranges


class TokenSets(NamedTuple):
    """Token sets in CSR layout: set `i` stores `tokens[bounds[i]:bounds[i + 1]]`, sorted ascending.

    `sizes[i]` is the full set size, including omitted tokens known to occur in no other set.
    """

    sizes: np.ndarray
    bounds: np.ndarray
    tokens: np.ndarray

    def tokens_of(self, set_id: int) -> np.ndarray:
        return self.tokens[self.bounds[set_id] : self.bounds[set_id + 1]]


def min_required_overlap(
    size: int, other_sizes: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return the minimum overlap for sets of these sizes to reach `threshold_pct` similarity."""
    return -(-threshold_pct * (size + other_sizes) // (100 + threshold_pct))


class SkipIndex:
    """An inverted index whose postings are grouped by token and set size, then sorted by position."""

    def __init__(self, sets: TokenSets):
        self._sets = sets
        counts = np.diff(sets.bounds)
        set_ids = np.repeat(np.arange(len(counts)), counts)
        suffix_lengths = counts[set_ids] - offsets_within_runs(counts)
        order = np.lexsort((-suffix_lengths, sets.sizes[set_ids], sets.tokens))
        self._tokens = sets.tokens[order]
        self._owners = set_ids[order]

        sizes = sets.sizes[self._owners]
        is_run_start = np.r_[True, (np.diff(self._tokens) != 0) | (np.diff(sizes) != 0)]
        self._run_starts = np.flatnonzero(is_run_start)
        self._run_tokens = self._tokens[is_run_start]
        self._run_sizes = sizes[is_run_start]
        self._places = (np.cumsum(is_run_start) << 32) - suffix_lengths[order]

    def candidates(
        self, tokens: np.ndarray, size: int, threshold_pct: int
    ) -> np.ndarray:
        """Return the ids of indexed sets that pass the prefix and positional filters for a probe."""
        prefix = tokens[: max(len(tokens) + (-threshold_pct * size // 100) + 1, 0)]
        runs, run_counts = _equal_ranges(self._run_tokens, prefix)
        suffix_lengths = np.repeat(len(tokens) - np.arange(len(prefix)), run_counts)
        min_overlap = min_required_overlap(size, self._run_sizes[runs], threshold_pct)
        runs = runs[suffix_lengths >= min_overlap]
        min_overlap = min_overlap[suffix_lengths >= min_overlap]

        starts = self._run_starts[runs]
        stops = np.searchsorted(
            self._places, ((runs + 1) << 32) - min_overlap, side="right"
        )
        return np.flatnonzero(
            np.bincount(self._owners[concat_ranges(starts, stops - starts)])
        )

    def occurrences(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of `tokens` each indexed set contains, using the posting lists."""
        postings, _ = _equal_ranges(self._tokens, tokens)
        return np.bincount(self._owners[postings], minlength=len(self._sets.sizes))

    def overlaps(self, tokens: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        """Count how many of `tokens` each set in `set_ids` contains, by scanning those sets."""
        starts = self._sets.bounds[set_ids]
        lengths = self._sets.bounds[set_ids + 1] - starts
        is_shared = _isin_sorted(
            self._sets.tokens[concat_ranges(starts, lengths)], tokens
        )
        return np.add.reduceat(is_shared, np.cumsum(lengths) - lengths, dtype=np.int64)


def find_similar_sets(
    probes: TokenSets, indexed: TokenSets, threshold_pct: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield `(probe id, ids of indexed sets meeting the threshold)` for each probe with candidates."""
    index = SkipIndex(indexed)
    pivot = probes.tokens_of(0)
    pivot_overlaps = np.full(len(indexed.sizes), -1)
    for probe_id in np.argsort(probes.sizes, kind="stable"):
        tokens = probes.tokens_of(probe_id)
        size = probes.sizes[probe_id]
        candidates = index.candidates(tokens, size, threshold_pct)
        if not len(candidates):
            continue

        added = tokens[~_isin_sorted(tokens, pivot)]
        removed = pivot[~_isin_sorted(pivot, tokens)]
        if 2 * (len(added) + len(removed)) > len(tokens):
            pivot, overlap_delta = tokens, 0
            pivot_overlaps.fill(-1)
        else:
            overlap_delta = (index.occurrences(added) - index.occurrences(removed))[
                candidates
            ]
        uncached = candidates[pivot_overlaps[candidates] < 0]
        pivot_overlaps[uncached] = index.overlaps(pivot, uncached)

        min_overlap = min_required_overlap(
            size, indexed.sizes[candidates], threshold_pct
        )
        yield probe_id, candidates[
            pivot_overlaps[candidates] + overlap_delta >= min_overlap
        ]


def _isin_sorted(values: np.ndarray, sorted_array: np.ndarray) -> np.ndarray:
    return (
        sorted_array.take(np.searchsorted(sorted_array, values), mode="clip") == values
    )


def _equal_ranges(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all indices of `values` in `sorted_array`, and the match count for each value."""
    starts = np.searchsorted(sorted_array, values)
    lengths = np.searchsorted(sorted_array, values, side="right") - starts
    return concat_ranges(starts, lengths), lengths
