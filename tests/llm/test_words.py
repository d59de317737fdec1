import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wingweather.llm import batches
from wingweather.llm.shingles import shingle_sets
from wingweather.llm.words import (
    PUNCTUATION_TABLE,
    WHITESPACE_TABLE,
    split_alphanumeric_words,
    split_words,
)

TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    "\x00",
    "7",
    " ",
    "\n",
    "_",
    ".",
    " ",
    "aaaaaaaa",
    "bbbbbbbb",
]
TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
TEXTS_STRATEGY = st.lists(st.none() | TEXT, min_size=1)


def regex_tokenize(text, pattern):
    return re.findall(pattern, (text or "").encode().lower().decode())


@pytest.mark.parametrize(
    "separators, pattern",
    [(WHITESPACE_TABLE, r"[^ \t-\r]+"), (PUNCTUATION_TABLE, r"[^\x00-/:-`{-\x7f]+")],
    ids=["white space", "punctuation"],
)
@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_hashes_are_equal_iff_words_are_equal(separators, pattern, texts):
    actual = split_words(pa.array(["skipped", *texts], pa.string())[1:], separators)
    expected = [regex_tokenize(text, pattern) for text in texts]
    assert actual.counts.tolist() == [len(words) for words in expected]
    pairs = set(zip(actual.hashes.tolist(), sum(expected, [])))
    assert len(pairs) == len(dict(pairs)) == len({word for _, word in pairs})


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_hashed_shingles_preserve_set_and_intersection_sizes(texts, width):
    actual = [
        set(hashes)
        for hashes in shingle_sets(pa.array(texts, pa.string()), width).tolist()
    ]
    expected = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (regex_tokenize(text, r"[^ \t-\r]+") for text in texts)
    ]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_alphanumeric_split_ignores_unicode_case_and_punctuation():
    words = split_alphanumeric_words(pa.array(["«ÉTÉ»—Größe’s", "été größe s"]))
    assert words.hashes[:3].tolist() == words.hashes[3:].tolist()


def test_chunks_cover_all_texts_without_splitting_any(monkeypatch):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 5)
    texts = pa.array(["ab", None, "cde", "a long one", "", "f"])
    assert list(batches.chunk_slices(texts)) == [slice(0, 3), slice(3, 4), slice(4, 6)]
