"""Data mixing: sample sources according to target weights.

Each source is assigned a token budget. Its documents are ordered by a seeded hash and read for as
many epochs as it takes to meet the budget exactly. Every document is therefore sampled a whole
number of times, except for the one that straddles the budget boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wingweather.llm.corpus import (
    DOCUMENT_COLUMNS,
    WORD_PATTERN,
    only,
    read_table,
    word_count,
)
from wingweather.llm.prefix_sums import PrefixSums
from wingweather.operators.ranking import add_global_row_number
from wingweather.sources.scratch import materialize


def allocate_token_budget(
    df: DataFrame,
    weights_df: DataFrame,
    total: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Allocate a budget of `total` tokens across documents according to source weights.

    `df` has `doc_id`, `source` and `size` (a token count from any tokenizer); `weights_df` has
    `source` and `weight`. `total` defaults to the sum of all sizes. Each source is capped at
    `max_epochs` epochs, and any shortfall is redistributed to the other sources by weight.

    Returns each row with its `source_size`, its source's `target`, and the number of tokens
    `taken`, including repeats. Per source, `taken` sums to the target rounded to a whole token.

    Null is treated as a separate source. Sources without a positive weight get no tokens, and
    duplicate weight entries are summed. Null or negative sizes count as 0. Rows with null or
    duplicate ids are counted individually. The result is deterministic for the same rows and
    seed; empty input produces an empty result.
    """
    df = only(df, "doc_id", "source", "size")
    df = materialize(df.withColumn("size", F.greatest("size", F.lit(0)).cast("long")))
    return _with_token_allocation(df, weights_df, total, max_epochs, seed)


def build_mixed_corpus(
    documents_df: DataFrame,
    weights_df: DataFrame,
    total: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mixed corpus, with one row per sampled document and `epoch`. Budgets are in words.

    The copy that straddles a source's budget boundary is truncated after the last word that fits.
    Documents with no words are dropped. See `allocate_token_budget` for the allocation rules.
    """
    sized_df = only(documents_df, *DOCUMENT_COLUMNS).withColumn(
        "size", word_count(F.col("text"))
    )
    exploded_df = (
        _with_token_allocation(sized_df, weights_df, total, max_epochs, seed)
        .filter("taken > 0")
        .withColumn("epoch", F.expr("explode(sequence(0, int((taken - 1) DIV size)))"))
    )
    remaining_words = F.col("taken") - F.col("epoch") * F.col("size")
    truncated_text = F.when(
        remaining_words < F.col("size"),
        _truncate_to_words(F.col("text"), remaining_words),
    )
    return exploded_df.withColumns(
        {
            "text": F.coalesce(truncated_text, "text"),
            "n_chars": F.coalesce(F.length(truncated_text), "n_chars"),
        }
    ).select(*DOCUMENT_COLUMNS, "epoch")


def cycling_weights(documents_df: DataFrame, period: int = 3) -> DataFrame:
    """Assign weights 1 to `period` round-robin to sources in code point order, nulls last."""
    sources_df = (
        only(documents_df, "source")
        .distinct()
        .withColumn("is_null", F.isnull("source"))
    )
    numbered_df = add_global_row_number(sources_df, ["is_null", "source"], "place")
    return numbered_df.select("source", (F.col("place") % period + 1).alias("weight"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words allocated to each document when the budget equals the corpus size."""
    documents_df = only(
        read_table(spark, data_dir, "documents"), "doc_id", "source", "text"
    )
    sized_df = documents_df.withColumn("size", word_count(F.col("text")))
    allocation_df = allocate_token_budget(sized_df, cycling_weights(documents_df))
    return allocation_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def _with_token_allocation(
    df: DataFrame, weights_df: DataFrame, total: int | None, max_epochs: int, seed: int
) -> DataFrame:
    if max_epochs < 1 or (total is not None and total < 0):
        raise ValueError(
            "max_epochs must be at least 1, and total must not be negative."
        )
    prefix_sums = PrefixSums(
        df, _source_join_key(), F.xxhash64(F.lit(seed), "doc_id"), F.col("size")
    )
    totals_df = materialize(prefix_sums.range_totals())
    targets_df = _targets(totals_df, weights_df, total, max_epochs)
    cumulative_df = prefix_sums.attach(
        "before", totals_df.join(targets_df, "group"), ties=df.columns
    )

    budget = "bigint(round(target))"
    epoch_size = "greatest(source_size, 1)"
    last_epoch_tokens = f"least(greatest({budget} % {epoch_size} - before, 0), size)"
    allocated_tokens = f"({budget} DIV {epoch_size}) * size + {last_epoch_tokens}"
    return cumulative_df.withColumn("taken", F.expr(allocated_tokens)).drop("before")


def _targets(
    range_totals_df: DataFrame,
    weights_df: DataFrame,
    total: int | None,
    max_epochs: int,
) -> DataFrame:
    """Compute each source's `source_size` and `target` by water-filling until `total` is met."""
    weights_df = (
        only(weights_df, "source", "weight")
        .filter("weight > 0 AND NOT isnan(weight)")
        .groupBy(_source_join_key().alias("group"))
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sizes_df = range_totals_df.groupBy("group").agg(F.sum("total").alias("source_size"))
    sources_df = materialize(
        sizes_df.join(weights_df, "group", "left").fillna({"weight": 0.0})
    )
    token_cap = F.col("source_size") * max_epochs

    tokens_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * tokens_per_weight > token_cap
        num_capped, capped_tokens, uncapped_weight, corpus_size = sources_df.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, token_cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.sum("source_size"),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        tokens_per_weight = (
            (corpus_size if total is None else total) - capped_tokens
        ) / uncapped_weight
        prev_num_capped = num_capped
    target = F.least(F.col("weight") * tokens_per_weight, token_cap.cast("double"))
    return sources_df.select("group", "source_size", target.alias("target"))


def _source_join_key() -> Column:
    """Encode `source` as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("null"))


def _truncate_to_words(text: Column, max_words: Column) -> Column:
    suffix = F.element_at(F.split(text, WORD_PATTERN, (max_words + 1).cast("int")), -1)
    return F.left(text, F.length(text) - F.length(suffix))
