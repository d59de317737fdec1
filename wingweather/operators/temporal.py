"""Temporal joins between events and a time series of readings with the same key.

Joining on the key alone would pair each event with that key's whole history, and send a hot key
to a single task. Every operator here works on (key, time bucket) instead. Those that return one
result per event generate no pairs: they union events with readings and use window functions.
Readings that cannot match any event are pruned in the scan or filtered before the first shuffle.

The events are read several times, so materialize them first if they are expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wingweather.functions.times import (
    DAY,
    HOUR,
    add_interval_sql,
    overlapping_time_buckets,
    time_bucket_start,
    time_bucket,
)
from wingweather.operators import joins
from wingweather.operators.joins import join_aggregated, apply_bloom_filter
from wingweather.operators.ranking import nulls_last, top_per_group
from wingweather.operators.sizing import repartition_by_size
from wingweather.sources.scratch import materialize

_ZERO_DURATION = timedelta(0)
_KEY_TIME_COLUMNS = ["_key", "_time"]

_HOURS_PER_MONTH = 720
# Bucket widths in hours for the Bloom filter. The last spans all time, so it filters by key alone.
_FILTER_BUCKET_HOURS = (1, 24, _HOURS_PER_MONTH, 10**9)
_MAX_PERIODS = 16


class TimeSeries(NamedTuple):
    """A DataFrame with its key and time columns. A null key or time never matches.

    `year` optionally names a partition column that holds the year of the time column.
    """

    rows: DataFrame
    key: str
    time: str
    year: str | None = None


def prefilter_readings(
    readings: TimeSeries, windows: TimeSeries, end: str
) -> DataFrame:
    """Return a superset of the readings inside a window of their key, without shuffling them.

    Each window runs from its time to `end`. The periods that contain windows are pushed down to
    the scan. The remaining rows go through a Bloom filter on key and hour, or on coarser buckets
    if the hourly ones would exceed the filter's capacity.
    """
    keyed_windows = windows.rows.filter(f"{windows.key} IS NOT NULL")
    hours = keyed_windows.select(
        windows.key, F.explode(overlapping_time_buckets(windows.time, end, HOUR))
    )
    hours = hours.toDF(readings.key, "_hour")
    by_month = hours.groupBy(F.expr(f"_hour DIV {_HOURS_PER_MONTH}"))
    month_stats = sorted(
        by_month.agg(F.min("_hour"), F.max("_hour"), F.count("*")).collect()
    )
    periods = _merge_periods([(first, last) for _, first, last, _ in month_stats])
    pruned = readings.rows.filter(_in_any_period(periods, readings.time))
    if readings.year:
        pruned = pruned.filter(_in_any_period(periods, readings.year, F.year)).drop(
            readings.year
        )

    key_count = sum(count for *_, count in month_stats)
    for bucket_hours in _FILTER_BUCKET_HOURS:
        filter_keys = hours.select(
            readings.key, F.expr(f"_hour DIV {bucket_hours} AS _slot")
        )
        if bucket_hours > 1:
            key_count = filter_keys.distinct().count()
        if key_count <= joins.MAX_SIEVE_KEYS:
            break
    bucketed = pruned.withColumn(
        "_slot", time_bucket(readings.time, bucket_hours * HOUR)
    )
    return apply_bloom_filter(bucketed, filter_keys, key_count).drop("_slot")


def interval_join(windows: TimeSeries, end: str, readings: TimeSeries) -> DataFrame:
    """Join each window to all readings of its key between its time and `end`, inclusive."""
    left = windows.rows.withColumn(
        "_hour", F.explode(overlapping_time_buckets(windows.time, end, HOUR))
    )
    right = prefilter_readings(readings, windows, end).withColumn(
        "_slot", time_bucket(readings.time, HOUR)
    )
    bucket_condition = f"{windows.key} = {readings.key} AND _hour = _slot"
    range_condition = f"{readings.time} >= {windows.time} AND {readings.time} <= {end}"
    return left.join(right, F.expr(f"{bucket_condition} AND {range_condition}")).drop(
        "_hour", "_slot"
    )


def as_of_join(
    events: TimeSeries,
    readings: TimeSeries,
    *,
    back: timedelta = _ZERO_DURATION,
    ahead: timedelta = _ZERO_DURATION,
) -> DataFrame:
    """Add the previous and next reading to each event, as the structs `before` and `after`.

    `before` is the latest reading at or before the event, at most `back` earlier. `after` is the
    earliest at or after it, at most `ahead` later. Each is null if there is no match, and is only
    computed if selected. Ties on time go to the smallest row, comparing columns in order with
    nulls last.
    """
    event_times = _distinct_key_times(events).withColumn(
        "_day", time_bucket("_time", DAY)
    )
    candidates = _prefilter_near_events(events, readings, back, ahead)
    matchable_days = overlapping_time_buckets(
        add_interval_sql("_time", -ahead), add_interval_sql("_time", back), DAY
    )
    readings_by_day = candidates.withColumn("_day", F.explode(matchable_days))
    combined = readings_by_day.selectExpr("*", "false AS _is_event").unionByName(
        event_times.selectExpr("*", "true AS _is_event"), allowMissingColumns=True
    )
    # A task sorts its rows up to three times: once to deduplicate, and once in each direction.
    row_count = candidates.count() * (1 + (back + ahead) / DAY) + events.rows.count()
    repartitioned = repartition_by_size(
        combined, ["_key", "_day"], 3 * row_count * len(combined.columns)
    )
    timeline = _deduplicate_readings(
        repartitioned, readings, ["_key", "_day", "_time", "_is_event"]
    )
    timeline = timeline.withColumn("_reading", F.expr("if(_is_event, NULL, _reading)"))

    def last_reading_sql(direction: str) -> str:
        order = f"_time {direction}, _is_event"
        return (
            f"last(_reading, true) OVER ({_cumulative_window_sql('_key, _day', order)})"
        )

    results = (
        timeline.selectExpr(
            "*",
            f"{last_reading_sql('ASC')} AS before",
            f"{last_reading_sql('DESC')} AS after",
        )
        .filter("_is_event")
        .selectExpr(
            "_key",
            "_time",
            f"if(before.{readings.time} >= {add_interval_sql('_time', -back)}, before, NULL) AS before",
            f"if(after.{readings.time} <= {add_interval_sql('_time', ahead)}, after, NULL) AS after",
        )
    )
    return _join_results_to_events(events, results)


def last_known_join(events: TimeSeries, readings: TimeSeries) -> DataFrame:
    """Add `before`, the latest reading at or before each event, with no lookback limit.

    The matching time is found from keys and times alone, and only then is the full row fetched.
    If there is no reading within a day, the last reading of an earlier day is forward-filled. That
    uses a timeline with one row per key and day, so the date range bounds its size for any key.
    """
    event_times = _distinct_key_times(events).selectExpr("_key AS key", "_time AS time")
    event_times = event_times.withColumn("day", time_bucket("time", DAY))
    reading_times = _with_join_keys(readings).selectExpr(
        "_key AS key", "_time AS found"
    )
    recent_matches = as_of_join(
        TimeSeries(event_times, "key", "time"),
        TimeSeries(reading_times, "key", "found"),
        back=DAY,
    )

    readings_by_day = reading_times.groupBy(
        "key", time_bucket("found", DAY).alias("day")
    )
    prior_days_window = _cumulative_window_sql("key", "day, found IS NOT NULL")
    forward_filled = (
        readings_by_day.agg(F.max("found").alias("found"))
        .unionByName(
            event_times.select("key", "day").distinct(), allowMissingColumns=True
        )
        .selectExpr("*", f"max(found) OVER ({prior_days_window}) AS carried")
        .filter("found IS NULL")
    )
    matched_times = materialize(
        recent_matches.join(forward_filled, ["key", "day"]).selectExpr(
            "key AS _key", "time", "coalesce(before.found, carried) AS _time"
        )
    )
    unique_readings = _deduplicate_readings(
        apply_bloom_filter(
            _with_join_keys(readings), matched_times.select(_KEY_TIME_COLUMNS)
        ),
        readings,
    )
    results = join_aggregated(matched_times, unique_readings, _KEY_TIME_COLUMNS)
    return _join_results_to_events(
        events, results.selectExpr("_key", "time AS _time", "_reading AS before")
    )


def aggregate_trailing_window(
    events: TimeSeries,
    readings: TimeSeries,
    span: timedelta,
    aggregations: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Aggregate the readings in the `span` leading up to each event, including both endpoints.

    Adds `time_count`, the number of distinct reading times, and a column for each entry of
    `aggregations`, which maps an output name to ("min" or "max", column).

    Time is split into blocks of length `span`. Any window is then the tail of one block plus the
    head of the next, and each of the two is a running aggregate.
    """
    candidates = _prefilter_near_events(events, readings, span, _ZERO_DURATION)
    # A reading counts in the head of its own block and, shifted by `span`, as a tail in the next.
    entries = (
        candidates.withColumn("_side", F.expr("explode(array('head', 'tail'))"))
        .withColumn(
            "_time",
            F.expr(f"if(_side = 'head', _time, {add_interval_sql('_time', span)})"),
        )
        .unionByName(_distinct_key_times(events), allowMissingColumns=True)
        .withColumn("_block", time_bucket("_time", span))
    )
    group_keys = ["_key", "_block", "_time", "_side"]
    # A task holds each entry in two hash tables, and at twice the width in each of two sorts.
    value_count = (
        6
        * (2 * candidates.count() + events.rows.count())
        * (len(group_keys) + len(aggregations))
    )
    timeline = (
        repartition_by_size(entries, ["_key", "_block"], value_count)
        .groupBy(group_keys)
        .agg(
            F.expr("max(1L) AS time_count"),
            *(
                F.expr(f"{agg}({column}) AS {name}")
                for name, (agg, column) in aggregations.items()
            ),
        )
    )

    def running_aggregates_sql(agg: str, name: str, default: str = "NULL") -> list[str]:
        return [
            f"{agg}(if(_side = '{side}', {name}, {default})) "
            f"OVER ({_cumulative_window_sql('_key, _block', f'_time {direction}, _side IS NULL')})"
            for side, direction in (("head", "ASC"), ("tail", "DESC"))
        ]

    merge_functions = {"min": "least", "max": "greatest"}
    results = timeline.selectExpr(
        "_key",
        "_time",
        "_side",
        f"{' + '.join(running_aggregates_sql('sum', 'time_count', '0'))} AS time_count",
        *(
            f"{merge_functions[agg]}({', '.join(running_aggregates_sql(agg, name))}) AS {name}"
            for name, (agg, _) in aggregations.items()
        ),
    )
    enriched_events = _join_results_to_events(
        events, results.filter("_side IS NULL").drop("_side")
    )
    return enriched_events.fillna({"time_count": 0})


def _with_join_keys(series: TimeSeries) -> DataFrame:
    keyed_df = series.rows.selectExpr(
        "*", f"{series.key} AS _key", f"{series.time} AS _time"
    )
    return keyed_df.filter("_key IS NOT NULL AND _time IS NOT NULL")


def _distinct_key_times(events: TimeSeries) -> DataFrame:
    """Return the events' distinct (key, time) pairs, so duplicates are looked up only once."""
    return _with_join_keys(events).select("_key", "_time").distinct()


def _prefilter_near_events(
    events: TimeSeries, readings: TimeSeries, back: timedelta, ahead: timedelta
) -> DataFrame:
    windows = events._replace(time=add_interval_sql(events.time, -back))
    return _with_join_keys(
        readings._replace(
            rows=prefilter_readings(
                readings, windows, add_interval_sql(events.time, ahead)
            )
        )
    )


def _merge_periods(hour_ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted hour ranges, splitting only at the longest gaps that exceed a month."""
    gaps = [(previous[1], current[0]) for previous, current in pairwise(hour_ranges)]
    gaps = sorted(
        (start - end, start, end)
        for start, end in gaps
        if end - start > _HOURS_PER_MONTH
    )
    gap_bounds = sorted(
        hour for _, *bounds in gaps[: _MAX_PERIODS - 1] for hour in bounds
    )
    bounds = [hour_ranges[0][0], *gap_bounds, hour_ranges[-1][1]] if hour_ranges else []
    return list(zip(bounds[::2], bounds[1::2]))


def _in_any_period(
    periods: list[tuple[int, int]],
    column: str,
    transform_bound: Callable[[Column], Column] = lambda t: t,
) -> Column:
    predicates = (
        F.col(column).between(
            transform_bound(time_bucket_start(first, HOUR)),
            transform_bound(time_bucket_start(last + 1, HOUR)),
        )
        for first, last in periods
    )
    return reduce(or_, predicates, F.lit(False))


def _deduplicate_readings(
    keyed_df: DataFrame, readings: TimeSeries, keys: Sequence[str] = _KEY_TIME_COLUMNS
) -> DataFrame:
    """Keep the smallest row for each key and time, as the struct `_reading`."""
    columns = [name for name in readings.rows.columns if name != readings.year]
    deduplicated = top_per_group(keyed_df, keys, nulls_last(columns))
    return deduplicated.selectExpr(*keys, f"struct({', '.join(columns)}) AS _reading")


def _cumulative_window_sql(partition_by: str, order_by: str) -> str:
    return f"PARTITION BY {partition_by} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"


def _join_results_to_events(events: TimeSeries, results: DataFrame) -> DataFrame:
    join_condition = F.expr(f"{events.key} = _key AND {events.time} = _time")
    return events.rows.join(results, join_condition, "left").drop("_key", "_time")
