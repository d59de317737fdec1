"""Repartitioning that scales the task count with the input, to keep per-task memory bounded.

Spark sizes tasks by compressed bytes, and caps their number at the session's shuffle partition
count. Weather records take many times their compressed size in a sort or a hash table, and more
still when a task explodes its rows. These shuffles are therefore sized by values per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession

# Measured as rows times columns. This takes about 100 MB in a sort.
VALUES_PER_TASK = 6_000_000
# Below this size, a separate task is not worth the overhead.
_MIN_VALUES_PER_TASK = 100_000


def estimate_task_count(spark: SparkSession, values: float) -> int:
    """Return enough tasks to hold `values` values, and to use all cores unless the input is small."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, ceil(values / _MIN_VALUES_PER_TASK)
    )
    return max(ceil(values / VALUES_PER_TASK), parallelism, 1)


def repartition_by_size(
    rows: DataFrame, keys: Sequence[str], values: float
) -> DataFrame:
    """Hash-partition by `keys`, sized for steps that hold `values` values across all tasks.

    Later aggregations and windows whose keys include `keys` need no further shuffle.
    """
    return rows.repartition(estimate_task_count(rows.sparkSession, values), *keys)
