"""Vectorised tokenization of text batches into 64-bit word hashes, with no Python object per word."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE_BYTE = 0x20
_BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


def _make_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases A to Z and maps the separators to spaces."""
    table = bytearray(bytes(range(256)).lower())
    for byte in separators:
        table[byte] = _SPACE_BYTE
    return bytes(table)


WHITESPACE_TABLE = _make_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TABLE = _make_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


class TokenizedTexts(NamedTuple):
    """The flattened words of a batch of texts, in order. Text `i` spans `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    bounds: np.ndarray
    heads: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def stems(self, num_bytes: int) -> np.ndarray:
        """Hash each word's first `num_bytes` bytes (at most 8), salted to differ from word hashes."""
        return mixed(
            (self.heads & _BYTE_MASKS[num_bytes])
            ^ mixed(np.array([num_bytes], np.uint64))
        )


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Split on the table's ASCII separators, ignoring ASCII case. A null text has no words."""
    terminated_texts = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    offsets = np.frombuffer(
        terminated_texts.buffers()[1], np.int32, len(terminated_texts) + 1
    )
    text_bytes = terminated_texts.buffers()[2][: offsets[-1]].to_pybytes()
    padded_bytes = b" " + text_bytes.translate(translation_table) + b" " * 8

    is_word_byte = np.frombuffer(padded_bytes, np.uint8) != _SPACE_BYTE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_windows = np.ndarray(
        len(text_bytes) + 1, "<u8", padded_bytes, offset=1, strides=(1,)
    )

    prefixes = uint64_windows[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mixed(prefixes) + lengths.view(np.uint64)
    long_word_indices = np.flatnonzero(lengths > 8)
    num_extra_blocks = (lengths[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, num_extra_blocks)
    block_offsets = 8 * (offsets_within_runs(num_extra_blocks) + 1)
    masks = _BYTE_MASKS[np.minimum(lengths[word_indices] - block_offsets, 8)]
    blocks = uint64_windows[starts[word_indices] + block_offsets] & masks
    np.add.at(
        hashes, word_indices, mixed(mixed(blocks) + block_offsets.view(np.uint64))
    )
    return TokenizedTexts(mixed(hashes), np.searchsorted(starts, offsets), prefixes)


def split_alphanumeric_words(
    texts: pa.Array, translation_table: bytes = PUNCTUATION_TABLE
) -> TokenizedTexts:
    """Split texts into lowercased runs of Unicode letters and digits."""
    cleaned_texts = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return split_words(pc.utf8_lower(cleaned_texts), translation_table)


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lookup_indices(values: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return the index of each value in `vocabulary`, or `len(vocabulary)` if it is missing."""
    return (
        pc.index_in(pa.array(values), pa.array(vocabulary))
        .fill_null(len(vocabulary))
        .to_numpy()
    )


def offsets_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(length)` for each length, e.g. [2, 3] gives [0, 1, 0, 1, 2]."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )
