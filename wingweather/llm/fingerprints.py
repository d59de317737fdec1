"""Document fingerprinting with closed syncmers (Edgar, PeerJ 2021), using only Spark expressions.

A k-mer is a sequence of `k` consecutive tokens. It is a closed syncmer if its s-mer (sequence of
`s` tokens) with the minimum hash is the first or the last one. Selection depends only on the k-mer,
so a passage yields the same anchors at any position, and any shared passage of `2k - s - 1` tokens
contains at least one. About `2 / (k - s + 1)` of all k-mers are selected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wingweather.llm.corpus import only

# Scripts written without spaces: Thai, Lao, kana, and CJK unified ideographs.
_UNSPACED_SCRIPT_RANGES = r"฀-໿぀-鿿"
WORD_TOKEN_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"
CHARACTER_TOKEN_PATTERN = r"(?s)."


def fingerprint_documents(
    documents: DataFrame,
    k: int = 5,
    s: int = 2,
    token_pattern: str = WORD_TOKEN_PATTERN,
) -> DataFrame:
    """Return each row's `doc_id`, the `anchors` of its full `text`, and their `digest`.

    Rows are processed independently: null ids and duplicate rows pass through, and identical texts
    get identical results. Empty input returns an empty result. See `syncmer_anchors` for how short
    texts are handled.
    """
    anchors = syncmer_anchors(F.col("text"), k, s, token_pattern).alias("anchors")
    anchors_df = only(documents, "doc_id", "text").select("doc_id", anchors)
    return anchors_df.withColumn("digest", digest(F.col("anchors")))


def syncmer_anchors(
    text: Column, k: int = 5, s: int = 2, token_pattern: str = WORD_TOKEN_PATTERN
) -> Column:
    """Return a text's closed syncmers in order, each with its `hash` and 0-based token `position`.

    On a tie for the minimum hash, a k-mer is selected if its first or last s-mer is in the tie.
    A text too short to contain a syncmer gets a single anchor covering all its tokens. A null text
    or one without tokens gets an empty array.
    """
    if not 0 < s < k:
        raise ValueError("s must lie between 0 and k.")

    def build_anchors(token_hashes: Column) -> Column:
        def hash_window(start: Column, length: int) -> Column:
            return F.xxhash64(
                *(token_hashes[start + offset] for offset in range(length))
            )

        def select_syncmers(smer_hashes: Column) -> Column:
            def is_closed_syncmer(start: Column) -> Column:
                window = [smer_hashes[start + offset] for offset in range(k - s + 1)]
                return F.least(window[0], window[-1]) == F.least(*window)

            starts = F.filter(
                _index_range(F.size(token_hashes) - k + 1), is_closed_syncmer
            )
            return F.transform(
                starts, lambda start: _anchor_struct(hash_window(start, k), start)
            )

        def apply_short_text_fallback(anchors: Column) -> Column:
            is_too_short = (F.size(anchors) == 0) & (F.size(token_hashes) > 0)
            fallback = F.array(_anchor_struct(F.xxhash64(token_hashes), F.lit(0)))
            return F.when(is_too_short, fallback).otherwise(anchors)

        smer_hashes = F.transform(
            _index_range(F.size(token_hashes) - s + 1),
            lambda start: hash_window(start, s),
        )
        return _evaluate_once(
            _evaluate_once(smer_hashes, select_syncmers), apply_short_text_fallback
        )

    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(token_pattern), 0)
    return _evaluate_once(
        F.transform(tokens, lambda token: F.xxhash64(token)), build_anchors
    )


def digest(anchors: Column) -> Column:
    """Return a 32-character hex digest of a fingerprint, including anchor positions."""
    hex_parts = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), anchors)), 16, "0") for seed in (0, 1)
    )
    return F.lower(F.concat(*hex_parts))


def likeness(anchors: Column, others: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' anchor hashes, or 1 if both are empty."""
    left, right = anchors["hash"], others["hash"]
    similarity = F.try_divide(
        F.size(F.array_intersect(left, right)), F.size(F.array_union(left, right))
    )
    return F.coalesce(similarity, F.lit(1.0))


def shared_spans(
    anchors: Column, others: Column, k: int = 5, max_gap: int = 20
) -> Column:
    """Return the spans two texts share, as `start`, `other_start` and `length` in tokens.

    Anchors are matched by hash; a repeated anchor is matched at its first occurrence in each text.
    Matches with the same offset between the texts and at most `max_gap` tokens apart are merged
    into a span, which ends `k` tokens after the start of its last anchor. Spans are sorted by
    `start`.
    """

    def make_side_tagger(side: int, sign: int) -> Callable[[Column], Column]:
        return lambda anchor: F.struct(
            anchor["hash"].alias("hash"),
            F.lit(side).alias("side"),
            (anchor["position"] * sign).alias("place"),
        )

    def match_anchors(merged: Column) -> Column:
        def is_match(i: Column) -> Column:
            current, following = merged[i], merged[i + 1]
            return (current["hash"] == following["hash"]) & (
                current["side"] < following["side"]
            )

        def build_match(i: Column) -> Column:
            start = -merged[i]["place"]
            return F.struct(
                (merged[i + 1]["place"] - start).alias("offset"), start.alias("start")
            )

        return F.sort_array(
            F.transform(
                F.filter(_index_range(F.size(merged) - 1), is_match), build_match
            )
        )

    def merge_into_spans(matches: Column) -> Column:
        def is_span_end(i: Column) -> Column:
            current = F.get(matches, i)
            following = F.get(matches, i + 1)
            same_span = (current["offset"] == following["offset"]) & (
                following["start"] - current["start"] <= max_gap
            )
            return ~F.coalesce(same_span, F.lit(False))

        def build_span(first: Column, last: Column) -> Column:
            start = matches[first]["start"]
            return F.struct(
                start.alias("start"),
                (start + matches[first]["offset"]).alias("other_start"),
                (matches[last]["start"] - start + k).alias("length"),
            )

        span_starts = F.filter(
            _index_range(F.size(matches)), lambda i: is_span_end(i - 1)
        )
        return F.sort_array(
            F.zip_with(
                span_starts,
                F.filter(_index_range(F.size(matches)), is_span_end),
                build_span,
            )
        )

    # Sort one side by descending position so a hash's first occurrences in both texts are adjacent.
    tagged_anchors = F.concat(
        F.transform(anchors, make_side_tagger(0, -1)),
        F.transform(others, make_side_tagger(1, 1)),
    )
    return _evaluate_once(
        _evaluate_once(F.sort_array(tagged_anchors), match_anchors), merge_into_spans
    )


def _anchor_struct(anchor_hash: Column, position: Column) -> Column:
    return F.struct(anchor_hash.alias("hash"), position.alias("position"))


def _index_range(count: Column) -> Column:
    """Return 0 to `count` - 1, or an empty array if `count` <= 0 (`sequence` would count down)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if array functions in `func` reuse it."""
    return F.transform(F.array(value), lambda x: func(x))[0]
