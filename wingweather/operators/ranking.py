"""Top-N selection and row numbering that avoid shuffling a whole group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wingweather.sources.scratch import materialize


def nulls_last(columns: Sequence[str]) -> list[str]:
    return [f"{name} NULLS LAST" for name in columns]


def sort_key(columns: Sequence[str]) -> Column:
    """Build a struct of the columns that sorts like `nulls_last`, so `min` selects a whole row."""
    fields_sql = ", ".join(f"{name} IS NULL AS no_{name}, {name}" for name in columns)
    return F.expr(f"struct({fields_sql})")


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the first `count` rows of each group, with a 1-based rank column if `rank` names one.

    `order` holds ORDER BY expressions. Spark applies the limit in every input partition before the
    shuffle, so even a skewed group sends only `count` rows per partition.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    rank_col = rank or "_place"
    ranked = rows.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}")
    return ranked.filter(f"{rank_col} <= {count}").drop("_place")


def add_global_row_number(
    rows: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a consecutive, 0-based row number in the given order.

    Each range partition numbers its own rows, which are then offset by the row count of the
    preceding partitions. Tied rows may span several partitions, so many ties do not cause skew.
    """
    sorted_df = materialize(
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        )
    )
    # One row per shuffle partition, so an unpartitioned window and a broadcast are both safe.
    offsets = (
        sorted_df.groupBy("_range")
        .agg(F.count("*").alias("size"), F.min("_id").alias("first_id"))
        .selectExpr(
            "_range", "sum(size) OVER (ORDER BY _range) - size - first_id AS _shift"
        )
    )
    with_offsets = sorted_df.join(F.broadcast(offsets), "_range")
    return with_offsets.selectExpr(*rows.columns, f"_id + _shift AS {output_col}")
