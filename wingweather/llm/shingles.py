"""Hashed word n-gram (shingle) sets for a batch of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from wingweather.llm.words import WHITESPACE_TABLE, mixed, concat_ranges, split_words

# Shingle hashes are truncated to leave the high bits of a signed 64-bit integer free.
SHINGLE_BITS = 57


def shingle_sets(texts: pa.Array, ngram_size: int) -> pa.ListArray:
    """Return the sorted, deduplicated word n-gram hashes of each text.

    Words are split on ASCII whitespace, and ASCII case is ignored. A text with fewer than
    `ngram_size` words produces a single shingle; a null text or one with no words produces none.
    """
    words = split_words(texts, WHITESPACE_TABLE)
    starts = words.bounds[:-1] + ngram_size * np.arange(len(texts))
    padded = np.zeros(len(words.hashes) + ngram_size * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.hashes

    window_hashes = np.zeros(len(padded) - ngram_size, np.uint64)
    for offset, multiplier in enumerate(
        mixed(np.arange(1, ngram_size + 1, dtype=np.uint64)) | np.uint64(1)
    ):
        window_hashes += padded[offset : offset + len(window_hashes)] * multiplier
    counts = np.maximum(words.counts - ngram_size + 1, words.counts > 0)
    shingles = (
        window_hashes[concat_ranges(starts, counts)] >> np.uint64(64 - SHINGLE_BITS)
    ).view(np.int64)

    bounds = np.r_[0, np.cumsum(counts)]
    for start, stop in pairwise(bounds.tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = np.r_[np.diff(shingles, prepend=-1) != 0, True]
    is_first_occurrence[bounds] = True
    unique_indices = np.flatnonzero(is_first_occurrence[:-1])
    return pa.ListArray.from_arrays(
        np.searchsorted(unique_indices, bounds), shingles[unique_indices]
    )
