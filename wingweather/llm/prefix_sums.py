"""Distributed prefix sums (running totals) over arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each group is split into 2 ** RANGE_BITS hash ranges: 2.4M rows per range for a 10B-row group.
RANGE_BITS = 12


class PrefixSums:
    """Exclusive prefix sums of `value` within each `group`, ordered by a 64-bit hash `key`.

    Hashes are uniform, so their high bits range-partition a group evenly without sampling, and a
    retried task sees the same rows. Each range is sorted and summed independently, then offset by
    the totals of the preceding ranges. Only those totals are ever shuffled to a single task.
    `group` must not be null.
    """

    def __init__(self, rows: DataFrame, group: Column, key: Column, value: Column):
        self._rows = rows.select(
            F.struct("*").alias("row"),
            group.alias("group"),
            key.alias("key"),
            value.cast("long").alias("value"),
        ).withColumn("range", F.shiftright("key", 64 - RANGE_BITS))

    def range_totals(self) -> DataFrame:
        """Return the `total` of `value` for each `group` and `range`."""
        return self._rows.groupBy("group", "range").agg(F.sum("value").alias("total"))

    def attach(
        self,
        output_col: str,
        totals_df: DataFrame | None = None,
        ties: Sequence[str] = (),
    ) -> DataFrame:
        """Add the prefix sum as `output_col`, using the `ties` columns to order equal keys.

        Pass `totals_df` to reuse a precomputed `range_totals()`. Any extra columns it has are
        joined onto the output rows.
        """
        totals_df = self.range_totals() if totals_df is None else totals_df
        extra_cols = [
            column
            for column in totals_df.columns
            if column not in ("group", "range", "total")
        ]
        offsets_df = totals_df.withColumn(
            "shift", _exclusive_prefix_sum("total", ["group"], ["range"])
        )
        order_by = ["key", *(F.col("row")[column] for column in ties)]
        prefix_sum = F.col("shift") + _exclusive_prefix_sum(
            "value", ["group", "range"], order_by
        )
        summed_df = self._rows.join(offsets_df, ["group", "range"]).withColumn(
            "before", prefix_sum
        )
        return summed_df.select("row.*", *extra_cols, F.col("before").alias(output_col))


def _exclusive_prefix_sum(
    value_col: str, partition_by: Sequence[str], order_by: Sequence[str | Column]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value_col).over(window), F.lit(0))
