"""Greedy set cover in parallel passes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingweather.operators.joins import with_group_aggregates
from wingweather.operators.ranking import top_per_group
from wingweather.sources.scratch import discard, materialize

# In each pass, about one in this many options along a chain gets tie-breaking priority.
_SKIP_POINTER_SPACING = 64


def greedy_cover(
    pairs: DataFrame, item: str, option: str, patience: int = 4
) -> DataFrame:
    """Select one of the distinct `pairs` for each item, using few distinct options.

    Repeatedly picks the option that covers the most uncovered items, breaking ties by the smallest
    option, but picks many per pass. A chain of tied options would resolve only from its end, so
    after `patience` passes a few options, resampled by hash in every pass, win their ties. This
    splits any chain into short segments, at the cost of selecting a few percent more options in it.
    """
    selections: list[DataFrame] = []
    uncovered = materialize(pairs)
    while not uncovered.isEmpty():
        order = ["_gain DESC", option]
        if len(selections) >= patience:
            spacing = f"{_SKIP_POINTER_SPACING} * greatest(_gain - 1, 1)"
            order.insert(
                1, f"pmod(xxhash64({len(selections)}, {option}), {spacing}) != 0"
            )
        selections.append(
            materialize(_unrivalled_choices(uncovered, item, option, order))
        )
        remaining = materialize(uncovered.join(selections[-1], item, "left_anti"))
        discard(uncovered)
        uncovered = remaining
    return reduce(DataFrame.unionByName, selections, pairs.limit(0))


def _unrivalled_choices(
    pairs: DataFrame, item: str, option: str, order: list[str]
) -> DataFrame:
    """Return the pairs of the options that rank first for every item they cover.

    No higher-ranked option covers any of those items, so the sequential greedy algorithm would
    select the same options for the same items.
    """
    candidates = with_group_aggregates(pairs, [option], F.count("*").alias("_gain"))
    best_per_item = top_per_group(candidates, [item], order)
    with_vote_counts = with_group_aggregates(
        best_per_item, [option], F.count("*").alias("_votes")
    )
    return with_vote_counts.filter("_votes = _gain").select(pairs.columns)
