"""Sessionization, gap detection and run detection over each key's history.

A window partitioned by key alone would send a hot key to a single task. Rows are therefore first
pre-aggregated in parallel to a few per key and time slot. The window runs only over those, and
their number is bounded by the time range (8,784 a year for hourly slots), however many rows the
key has.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wingweather.functions.times import DAY, time_bucket
from wingweather.operators.joins import join_aggregated


def aggregate_time_slots(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Compute `first_at`, `last_at` and `event_count` per key and `slot`. Supports streaming input.

    The slot width equals `gap`, so a key's events in one slot always belong to the same session.
    """
    return (
        events.filter(f"{time_col} IS NOT NULL")
        .groupBy(*keys, time_bucket(time_col, gap).alias("slot"))
        .agg(
            F.min(time_col).alias("first_at"),
            F.max(time_col).alias("last_at"),
            F.count("*").alias("event_count"),
        )
    )


def merge_slots_into_sessions(
    slots: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Return `session_no` (1-based), `first_at`, `last_at` and `event_count` per key and session."""
    return (
        _assign_session_numbers(slots, keys, gap)
        .groupBy(*keys, "session_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("event_count").alias("event_count"),
        )
    )


def sessionize(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Return one row per session: a key's consecutive events that are at most `gap` apart."""
    return merge_slots_into_sessions(
        aggregate_time_slots(events, keys, time_col, gap), keys, gap
    )


def with_session_no(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Add the `session_no` from `sessionize` to each event, dropping any with a null key or time."""
    numbered_slots = _assign_session_numbers(
        aggregate_time_slots(events, keys, time_col, gap), keys, gap
    )
    bucketed_events = events.withColumn("slot", time_bucket(time_col, gap))
    join_keys = [*keys, "slot"]
    return join_aggregated(
        bucketed_events, numbered_slots.select(*join_keys, "session_no"), join_keys
    ).drop("slot")


def find_gaps(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Return `last_before` and `first_after` for each gap longer than `gap` in a key's events."""
    slots = _with_previous_slot_end(
        aggregate_time_slots(events, keys, time_col, gap), keys
    )
    gaps = slots.filter(F.col("first_at") - F.col("last_before") > F.lit(gap))
    return gaps.selectExpr(*keys, "last_before", "first_at AS first_after")


def collapse_value_runs(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Collapse each run of a key's consecutive rows with the same `value_col` into one row.

    `df` must have one row per key and time. Each run has `valid_from`, `time_count` and `valid_to`,
    which is the start of the next run, or null for the last run.
    """
    day_window = Window.partitionBy(*keys, "_day").orderBy(time_col)
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    daily_runs = (
        df.withColumn("_day", time_bucket(time_col, DAY))
        .withColumns(
            {
                "_place": F.row_number().over(day_window),
                "_end": F.count("*").over(full_day_window) + 1,
                "_same": F.lag(value_col).over(day_window).eqNullSafe(F.col(value_col)),
            }
        )
        .filter("_place = 1 OR NOT _same")
        .select(
            *keys,
            value_col,
            F.col(time_col).alias("valid_from"),
            F.lead(time_col).over(day_window).alias("valid_to"),
            (
                F.coalesce(F.lead("_place").over(day_window), "_end") - F.col("_place")
            ).alias("time_count"),
            F.expr("_place = 1 AS _opens_day"),
        )
    )
    # Only a day's first and last runs can cross a day boundary. The others are final, and each
    # gets its own window partition, which avoids skew for a key whose value changes often.
    interior_run_key = F.expr("if(_opens_day OR valid_to IS NULL, NULL, valid_from)")
    history_window = Window.partitionBy(*keys, "_alone").orderBy("valid_from")
    continues_run = F.col("_opens_day") & F.lag(value_col).over(
        history_window
    ).eqNullSafe(F.col(value_col))
    return (
        daily_runs.withColumn("_alone", interior_run_key)
        .withColumns(
            {
                "_starts": (~continues_run).cast("int"),
                "valid_to": F.coalesce(
                    "valid_to", F.lead("valid_from").over(history_window)
                ),
            }
        )
        .withColumn("_run", F.sum("_starts").over(history_window))
        .groupBy(*keys, "_alone", "_run", value_col)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("time_count").alias("time_count"),
        )
        .drop("_alone", "_run")
    )


def _with_previous_slot_end(slots: DataFrame, keys: Sequence[str]) -> DataFrame:
    slot_window = Window.partitionBy(*keys).orderBy("slot")
    return slots.withColumn("last_before", F.lag("last_at").over(slot_window))


def _assign_session_numbers(
    slots: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    continues_session = F.col("first_at") - F.col("last_before") <= F.lit(gap)
    new_session_flag = F.when(continues_session, 0).otherwise(1)
    session_no = F.sum(new_session_flag).over(Window.partitionBy(*keys).orderBy("slot"))
    return _with_previous_slot_end(slots, keys).withColumn("session_no", session_no)
