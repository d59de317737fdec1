"""Helpers for skewed, highly selective or high-fan-out equi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One 64-bit Bloom filter word per 8 keys gives a false positive rate of about 3%.
_KEYS_PER_WORD = 8
# Size limit for the broadcast Bloom filter. Each word is one (index, mask) row.
_MAX_BLOOM_FILTER_WORDS = 4_000_000
MAX_SIEVE_KEYS = _MAX_BLOOM_FILTER_WORDS * _KEYS_PER_WORD
_MAX_SALTS = 64


def join_aggregated(
    rows: DataFrame,
    aggregated_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to a DataFrame that was just aggregated by the join key.

    Adaptive query execution (AQE) broadcasts a small aggregate once its size is known. For a large
    one, AQE splits skewed partitions, but only if both sides come directly from a shuffle. Without
    the rebalance hint, the aggregate would reuse its `groupBy` shuffle and prevent skew handling.
    """
    return rows.join(
        aggregated_df.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row without shuffling a group into one task, as a window would.

    Rows with a null key are dropped.
    """
    return join_aggregated(rows, rows.groupBy(*keys).agg(*aggregates), keys)


def apply_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key_count: int | None = None
) -> DataFrame:
    """Drop nearly all rows that have no match on the columns of `keys_df`, without shuffling them.

    `keys_df` is encoded as a Bloom filter, a bounded-size table of bit masks, which can be
    broadcast for far more keys than the raw key set could. The false positive rate rises beyond
    `MAX_SIEVE_KEYS`. The key columns must have the same types on both sides.
    """
    return split_by_bloom_filter(rows, keys_df, key_count)[0]


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key_count: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches (see `apply_bloom_filter`) and definite non-matches."""
    key_count = keys_df.count() if key_count is None else key_count
    num_words = min(key_count // _KEYS_PER_WORD + 1, _MAX_BLOOM_FILTER_WORDS)
    key_hash = f"xxhash64({', '.join(keys_df.columns)})"
    word_index = f"shiftrightunsigned({key_hash}, 24) % {num_words}"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))" for n in range(4)
    )
    bloom_filter = keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _mask")
    )
    might_contain = F.expr(f"{word_index} = _word AND (({bit_mask}) & ~_mask) = 0")
    candidates_df, unmatched_df = (
        rows.join(F.broadcast(bloom_filter), might_contain, how)
        for how in ("semi", "anti")
    )
    return candidates_df, unmatched_df


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out join to the larger of the core and shuffle partition counts.

    The input is small in bytes, so Spark would otherwise process it in only one or two tasks.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions), *keys
    )


def salted_join(left: DataFrame, right: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Inner join on a key that may be skewed on both sides, replicating `right` for each salt.

    AQE only splits partitions that are large in bytes and cannot detect that a few rows will
    produce many pairs, so the rows of every key are always salted by `salt_by`.
    """
    num_salts = min(left.sparkSession.sparkContext.defaultParallelism, _MAX_SALTS)
    left = left.selectExpr("*", f"int(pmod(xxhash64({salt_by}), {num_salts})) AS _salt")
    right = right.selectExpr("*", f"explode(sequence(0, {num_salts - 1})) AS _salt")
    join_keys = [key, "_salt"]
    return (
        repartition_for_fanout(left, *join_keys)
        .join(repartition_for_fanout(right, *join_keys), join_keys)
        .drop("_salt")
    )
