"""Sharding by weighted rendezvous hashing, using only native Spark expressions.

Each shard is scored by hashing the record key with the shard id, and the highest score wins. Scores
are scaled so that shards receive records in proportion to their weights (Schindelhauer and
Schomaker, SPAA 2005). A score does not depend on the other shards, so adding a shard only moves
records into that shard, and setting a shard's weight to 0 only moves that shard's records.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wingweather.llm.corpus import only, read_table, text_or_empty
from wingweather.llm.prefix_sums import PrefixSums

DEFAULT_SHARD_WEIGHTS = (1.0,) * 40
RECORD_OVERHEAD_BYTES = 16


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard id for `key`, where shard `i` has weight `weights[i]`.

    Keys are hashed as strings, so widening an integer key type does not change the assignment.
    All null keys map to the same shard.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Shard weights must be finite and not negative, and one must be positive."
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard), 12) + 0.5
        ) / 2.0**52
        return F.struct((-weight / F.log(uniform)).alias("bid"), shard.alias("shard"))

    return F.array_max(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame,
    weights: Sequence[float] = DEFAULT_SHARD_WEIGHTS,
    key_col: str = "doc_id",
    payload: Sequence[str] = (),
) -> DataFrame:
    """Return the key and `payload` columns with each row's `shard` and `slot` (index in the shard).

    Slots are contiguous from 0 and ordered by a hash of the key. Rows with the same key, including
    null, go to the same shard and get consecutive slots ordered by payload. Existing `shard` or
    `slot` payload columns are overwritten. Empty input produces an empty result.
    """
    payload = [
        name
        for name in payload
        if name.lower() not in (key_col.lower(), "shard", "slot")
    ]
    df = only(df, key_col, *payload).withColumn(
        "shard", rendezvous_shard(F.col(key_col), weights)
    )
    sort_key = F.xxhash64(F.lit("slot"), F.col(key_col).cast("string"))
    return PrefixSums(df, F.col("shard"), sort_key, F.lit(1)).attach(
        "slot", ties=[key_col, *payload]
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write `assign_shards` output to a new directory as `shard=<n>/part=<m>`, sorted by slot.

    Parts are written in parallel, so shard size is not limited by what a single task can write.
    """
    (
        sharded_df.withColumn("part", F.expr(f"slot DIV {rows_per_file}"))
        .repartition("shard", "part")
        .sortWithinPartitions("shard", "part", "slot")
        .write.partitionBy("shard", "part")
        .parquet(path, mode="errorifexists")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 40 shards, and its shard after scaling to 41."""
    documents_df = only(read_table(spark, data_dir, "documents"), "doc_id", "text")
    records_df = documents_df.select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    rebalanced_shard = rendezvous_shard(F.col("doc_id"), (*DEFAULT_SHARD_WEIGHTS, 1.0))
    return assign_shards(records_df, payload=["size", "text_crc32"]).select(
        *records_df.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        rebalanced_shard.alias("grown_shard"),
    )
