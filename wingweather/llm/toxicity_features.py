"""Dense text features for the toxicity classifier."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wingweather.llm.words import (
    PUNCTUATION_TABLE,
    TokenizedTexts,
    lookup_indices,
    split_alphanumeric_words,
)

# Common insults in English, German, French and Spanish. Others are learned from labels.
INSULTS = """
    asshole bastard bitch cretin dumb dumbass fool fuck fucking idiot idiots imbecile jerk loser
    moron pathetic scum scumbag shit stupid worthless
    arschloch depp dummkopf trottel vollidiot wichser
    abruti connard connasse crétin imbécile salaud salope
    cabrón estúpido gilipollas idiota imbécil pendejo
"""

# Second-person pronouns in the same languages.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself du dich dir dein deine euch tu toi ton vous votre tú usted vosotros
"""

# Maps leetspeak digits and symbols, used to evade word filters, back to letters.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$", b"oieastas").translate(
    PUNCTUATION_TABLE
)

# Each pattern yields one feature: its match count divided by the text length in characters.
_CHARACTER_RATE_PATTERNS = {
    "capitals": r"\p{Lu}",
    "punctuation": r"\pP",
    "exclamations": r"[!?]",
    "obfuscations": r"[a-zA-Z][0-9@$*#!]+[a-zA-Z]|(?:\b[a-zA-Z][-._*]){3}",
}

# Word prefixes of these byte lengths act as stems, so the lexicon generalises to inflected forms.
STEM_BYTES = (4, 6)
_HIGH_CONFIDENCE_WEIGHT = 0.7
_PROXIMITY_WINDOW = 5

FEATURES = (
    "words",
    "insults",
    "insult_density",
    "certain_terms",
    "certain_density",
    "learned_terms",
    *(
        f"{kind}_density"
        for kind in ("learned", "word", *(f"stem{size}" for size in STEM_BYTES))
    ),
    "second_person_density",
    "addressed_density",
    "second_person_proximity",
    *_CHARACTER_RATE_PATTERNS,
)


class Lexicon(NamedTuple):
    """Word and stem hashes, each with a toxicity confidence weight from 0 to 1."""

    terms: np.ndarray
    weights: np.ndarray

    def weigh(self, terms: np.ndarray) -> np.ndarray:
        return np.r_[self.weights, 0.0][lookup_indices(terms, self.terms)]


def split_deobfuscated_words(texts: pa.Array) -> TokenizedTexts:
    return split_alphanumeric_words(texts, _LEETSPEAK_TABLE)


def term_hashes(words: TokenizedTexts) -> list[np.ndarray]:
    """Return the word hashes, followed by one array of stem hashes per stem length."""
    return [words.hashes, *(words.stems(size) for size in STEM_BYTES)]


def dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Compute one row of `FEATURES` per full text. Null or empty texts yield all zeros."""
    texts = texts.fill_null("")
    words = split_deobfuscated_words(texts)
    text_indices = words.owners

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        nonzero_indices = np.flatnonzero(values)
        return np.bincount(
            text_indices[nonzero_indices], values[nonzero_indices], minlength=len(texts)
        )

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return sum_per_text(values) / np.maximum(words.counts, 1)

    is_insult, is_second_person = (
        _in_word_list(words, word_list)
        for word_list in (INSULTS, SECOND_PERSON_PRONOUNS)
    )
    weights = [lexicon.weigh(terms) for terms in term_hashes(words)]
    max_weights = np.maximum.reduce([is_insult, *weights])
    is_high_confidence = max_weights >= _HIGH_CONFIDENCE_WEIGHT
    proximity = _proximity_scores(is_high_confidence, is_second_person, text_indices)

    char_counts = np.maximum(pc.utf8_length(texts).to_numpy(), 1)
    columns = [
        words.counts,
        sum_per_text(is_insult),
        mean_per_text(is_insult),
        sum_per_text(is_high_confidence),
        mean_per_text(is_high_confidence),
        sum_per_text(max_weights),
        *map(mean_per_text, (max_weights, *weights)),
        mean_per_text(is_second_person),
        mean_per_text(proximity >= 1 / _PROXIMITY_WINDOW),
        sum_per_text(proximity) / np.maximum(sum_per_text(is_high_confidence), 1),
        *(
            pc.count_substring_regex(texts, pattern).to_numpy() / char_counts
            for pattern in _CHARACTER_RATE_PATTERNS.values()
        ),
    ]
    return np.column_stack(columns)


def _in_word_list(words: TokenizedTexts, word_list: str) -> np.ndarray:
    vocabulary = split_deobfuscated_words(pa.array([word_list])).hashes
    return lookup_indices(words.hashes, vocabulary) < len(vocabulary)


def _proximity_scores(
    is_source: np.ndarray, is_target: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return each source word's inverse distance to the nearest target word in the same text."""
    proximity = np.zeros(len(text_indices))
    sources = np.flatnonzero(is_source)
    targets = np.flatnonzero(is_target)
    if len(targets):
        insertion_points = np.searchsorted(targets, sources)
        adjacent_targets = targets.take(
            [insertion_points - 1, insertion_points], mode="clip"
        )
        is_same_text = text_indices[adjacent_targets] == text_indices[sources]
        proximity[sources] = (
            is_same_text / np.maximum(abs(adjacent_targets - sources), 1)
        ).max(axis=0)
    return proximity
