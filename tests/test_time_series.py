"""Test the time series operators against plain Python references at day and window boundaries."""

import random
from datetime import timedelta
from itertools import groupby, pairwise

import pytest

from tests.builders import at, row_multiset, make_df
from wingweather.operators import joins, sequences, temporal
from wingweather.operators.ranking import add_global_row_number
from wingweather.operators.temporal import TimeSeries

pytestmark = pytest.mark.usefixtures("spark")

MINUTE = timedelta(minutes=1)


def generate_series_rows(seed, num_rows):
    """Generate (key, time, value) rows with ties, duplicates, nulls and multi-year gaps."""
    rng = random.Random(seed)

    def random_time():
        start = at(
            rng.choice(["1969-12-31 10:00", "2021-03-13 10:00", "2021-12-31 10:00"])
        )
        jitter = timedelta(microseconds=rng.choice([0, 0, 0, 0, -1, 1]))
        return start + rng.randrange(100) * 15 * MINUTE + jitter

    rows = [
        (rng.choice("aaabc"), random_time(), rng.choice([1, 2, 3, None]))
        for _ in range(num_rows)
    ]
    return (
        rows
        + rows[:20]
        + [(None, random_time(), 1), ("a", None, 1), (f"only {seed}", random_time(), 1)]
    )


EVENTS = generate_series_rows(1, 300)
READINGS = generate_series_rows(2, 500)


def make_event_series():
    return TimeSeries(
        make_df("key string, time timestamp_ntz, tag int", EVENTS), "key", "time"
    )


def make_reading_series():
    return TimeSeries(
        make_df("source string, seen timestamp_ntz, value int", READINGS),
        "source",
        "seen",
    )


def readings_in_window(key, time, lookback, lookahead):
    if key is None or time is None:
        return []
    matches = [
        r
        for r in READINGS
        if r[0] == key and r[1] and time - lookback <= r[1] <= time + lookahead
    ]
    return sorted(matches, key=lambda reading: (reading[2] is None, reading[2]))


def select_by_time(selector, candidates):
    return selector(candidates, key=lambda reading: reading[1], default=None)


def times_by_key():
    key_time_pairs = sorted(row[:2] for row in READINGS if row[0] and row[1])
    return {
        key: [time for _, time in rows]
        for key, rows in groupby(key_time_pairs, lambda row: row[0])
    }


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("string(id % 1000) AS key", "id")
    filtered_df = joins.apply_bloom_filter(df, df.filter("id < 20000"))
    assert filtered_df.filter("id < 20000").count() == 20_000
    assert filtered_df.filter("id >= 20000").count() < 0.05 * 180_000


def test_readings_are_prefiltered_by_period_and_key_regardless_of_window_count(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_SIEVE_KEYS", 0)
    day_expr = "TIMESTAMP_NTZ '2000-01-01 00:00:00' + make_dt_interval(int(id DIV 10))"
    df = spark.range(30_000).selectExpr(
        "string(id % 10) AS key", f"{day_expr} AS time", "id"
    )
    windows = TimeSeries(df.filter("id IN (103, 20003)"), "key", "time")
    filtered_df = temporal.prefilter_readings(
        TimeSeries(df, "key", "time"), windows, "time"
    )
    assert row_multiset(filtered_df, "id") == row_multiset([(103,), (20_003,)])


@pytest.mark.parametrize("max_sieve_keys", [0, joins.MAX_SIEVE_KEYS])
def test_interval_join(monkeypatch, max_sieve_keys):
    monkeypatch.setattr(joins, "MAX_SIEVE_KEYS", max_sieve_keys)
    intervals_df = make_event_series().rows.selectExpr(
        "*", "time + INTERVAL 150 MINUTE AS until"
    )
    result_df = temporal.interval_join(
        TimeSeries(intervals_df, "key", "time"), "until", make_reading_series()
    ).drop("until")
    expected = [
        e + r
        for e in EVENTS
        for r in readings_in_window(*e[:2], 0 * MINUTE, 150 * MINUTE)
    ]
    assert row_multiset(result_df) == row_multiset(expected)


@pytest.mark.parametrize("max_sieve_keys", [0, joins.MAX_SIEVE_KEYS])
def test_as_of_join(monkeypatch, max_sieve_keys):
    monkeypatch.setattr(joins, "MAX_SIEVE_KEYS", max_sieve_keys)
    lookback = 45 * MINUTE
    lookahead = 180 * MINUTE
    zero_offset = 0 * MINUTE
    expected = [
        (
            *event,
            select_by_time(max, readings_in_window(*event[:2], lookback, zero_offset)),
            select_by_time(min, readings_in_window(*event[:2], zero_offset, lookahead)),
        )
        for event in EVENTS
    ]
    assert row_multiset(
        temporal.as_of_join(
            make_event_series(), make_reading_series(), back=lookback, ahead=lookahead
        )
    ) == row_multiset(expected)


def test_last_known_join():
    unbounded_lookback = timedelta(days=100_000)
    zero_offset = 0 * MINUTE
    expected = [
        (
            *e,
            select_by_time(
                max, readings_in_window(*e[:2], unbounded_lookback, zero_offset)
            ),
        )
        for e in EVENTS
    ]
    assert row_multiset(
        temporal.last_known_join(make_event_series(), make_reading_series())
    ) == row_multiset(expected)


def test_aggregate_trailing_window():
    def compute_expected_row(event):
        window_readings = readings_in_window(*event[:2], 120 * MINUTE, 0 * MINUTE)
        values = [value for _, _, value in window_readings if value]
        times = {time for _, time, _ in window_readings}
        return *event, len(times), min(values, default=None), max(values, default=None)

    aggregations = {"low": ("min", "value"), "high": ("max", "value")}
    result_df = temporal.aggregate_trailing_window(
        make_event_series(), make_reading_series(), 120 * MINUTE, aggregations
    )
    assert row_multiset(result_df) == row_multiset(map(compute_expected_row, EVENTS))


def test_sessionization_and_gap_detection():
    max_gap, expected_gaps, expected_sessions = 60 * MINUTE, [], []
    for key, times in times_by_key().items():
        gaps = [(a, b) for a, b in pairwise(times) if b - a > max_gap]
        expected_gaps += [(key, a, b) for a, b in gaps]
        session_bounds = zip(
            [times[0], *(b for _, b in gaps)], [*(a for a, _ in gaps), times[-1]]
        )
        expected_sessions += [
            (key, session_no, start, end, sum(start <= time <= end for time in times))
            for session_no, (start, end) in enumerate(session_bounds, 1)
        ]
    readings_df = make_reading_series().rows.filter("source IS NOT NULL")
    assert row_multiset(
        sequences.find_gaps(readings_df, ["source"], "seen", max_gap)
    ) == row_multiset(expected_gaps)
    assert row_multiset(
        sequences.sessionize(readings_df, ["source"], "seen", max_gap)
    ) == row_multiset(expected_sessions)
    numbered_df = sequences.with_session_no(readings_df, ["source"], "seen", max_gap)
    assert row_multiset(numbered_df, "source", "session_no") == {
        row[:2]: row[4] for row in expected_sessions
    }


def test_collapse_value_runs():
    rng, rows, expected = random.Random(3), [], []
    for key, times in times_by_key().items():
        values = rng.choices(["here", "there", None], [12, 1, 1], k=len(times))
        rows += [(key, *pair) for pair in zip(times, values)]
        runs = [
            list(run) for _, run in groupby(zip(times, values), lambda pair: pair[1])
        ]
        end_times = [*(run[0][0] for run in runs[1:]), None]
        expected += [
            (key, run[0][1], run[0][0], end, len(run))
            for run, end in zip(runs, end_times)
        ]
    df = make_df("key string, time timestamp_ntz, place string", rows)
    assert row_multiset(
        sequences.collapse_value_runs(df, ["key"], "time", "place")
    ) == row_multiset(expected)


def test_global_row_number_follows_sort_order_with_many_ties(spark):
    df = spark.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, xxhash64(id)) AS value"
    )
    numbered_table = (
        add_global_row_number(df, ["value"], "number").toArrow().sort_by("number")
    )
    assert numbered_table["number"].to_pylist() == list(range(300_000))
    assert numbered_table["value"].to_pylist() == sorted(
        df.toArrow()["value"].to_pylist()
    )
