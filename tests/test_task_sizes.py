"""Test that jobs minimise shuffles and scale by adding partitions rather than enlarging them."""

import re

import pytest

from tests.builders import (
    at,
    row_multiset,
    catalog,
    make_df,
    observation,
    observations,
    station,
)
from wingweather import schemas
from wingweather.functions.times import HOUR
from wingweather.operators import sizing, temporal
from wingweather.plans.observations import write_compacted_observations
from wingweather.plans.reconciliation import diff_weather_sources
from wingweather.plans.station_health import compare_neighbour_temperatures
from wingweather.plans.stations import get_usable_stations
from wingweather.sources import scratch, tables
from wingweather.streaming import inbox, weather
from wingweather.streaming.progress import run_available_now

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def shuffles(capsys):
    """Return a function that lists the keys and partition count of each shuffle in a plan."""

    def list_shuffles(df):
        capsys.readouterr()
        df.explain()
        exchanges = re.findall(
            r"Exchange \w+partitioning\((.*), (\d+)\), ", capsys.readouterr().out
        )
        return [
            (" ".join(re.findall(r"(\w+)#", keys)), int(num_partitions))
            for keys, num_partitions in exchanges
        ]

    return list_shuffles


def record_shuffles(monkeypatch, shuffles, module, function_name):
    """Patch a write function and return a list that collects the shuffles of each DataFrame it writes."""
    recorded_shuffles = []
    original_write = getattr(module, function_name)
    monkeypatch.setattr(
        module,
        function_name,
        lambda *args: recorded_shuffles.extend(shuffles(args[0]))
        or original_write(*args),
    )
    return recorded_shuffles


def test_compaction_uses_one_shuffle_with_bounded_partition_size(
    warehouse, shuffles, monkeypatch
):
    monkeypatch.setattr(sizing, "VALUES_PER_TASK", 10 * 19)
    recorded_shuffles = record_shuffles(monkeypatch, shuffles, tables, "_write")
    rows = [
        observation(f"12:{n:02}", tmp=text)
        for n in range(20)
        for text in ("b", None, "a")
    ]
    compacted_df = write_compacted_observations(
        observations(*rows, observation(None)), warehouse
    )
    assert recorded_shuffles == [
        ("observed_year observed_month station_bucket station observed_at", 6)
    ]
    assert row_multiset(compacted_df, "tmp", "copy_count") == {("a", 3): 20}


def test_source_diff_does_not_shuffle_by_field(shuffles, monkeypatch):
    monkeypatch.setattr(sizing, "VALUES_PER_TASK", 1000)
    # The response body is synthetic test data.
    body = '[{"DATE":"2020-06-01T12:00:00","REPORT_TYPE":"","TMP":"a"}]'
    responses_df = make_df(
        schemas.SERVICE_REPLIES, [(1, "S1", at("12:00"), at("13:00"), 200, body)]
    )

    def get_partition_count(num_rows):
        stored_df = observations(
            *(observation(f"12:{n:02}", tmp="b") for n in range(num_rows))
        )
        result_df = diff_weather_sources(responses_df, stored_df)
        counts = row_multiset(
            result_df, "shared_count", "stored_only_count", "tmp_conflicts"
        )
        assert counts == row_multiset([(1, num_rows - 1, 1)])
        assert not any("field" in keys for keys, _ in shuffles(result_df))
        return dict(shuffles(result_df))[
            "station started_at ended_at observed_at report_type"
        ]

    assert (get_partition_count(7), get_partition_count(39)) == (2, 9)


def test_neighbour_comparison_does_not_shuffle_by_hour(shuffles, monkeypatch):
    recorded_shuffles = record_shuffles(monkeypatch, shuffles, scratch, "_written")
    temp_tenths_by_time = {
        "00:10": (100, 110, 200),
        "23:50": (0, 10, 20),
        "2020-06-02 00:00": (0, 10, 9999),
    }
    rows = [
        observation(time, f"S{n}", tmp=f"+{value:04},1")
        for time, values in temp_tenths_by_time.items()
        for n, value in enumerate(values)
    ]
    stations_df = get_usable_stations(
        catalog(*(station(f"S{n}", 10 + n / 20) for n in range(4)))
    )
    result_df = compare_neighbour_temperatures(stations_df, observations(*rows, *rows))
    assert not any(
        "hour" in keys for keys, _ in recorded_shuffles + shuffles(result_df)
    )
    assert row_multiset(result_df) == row_multiset(
        [("S0", 2, 0, -1.0), ("S1", 2, 0, 1.0), ("S2", 2, 1, 6.0)]
    )


def test_streaming_hourly_summary_has_bounded_partition_size(
    warehouse, tmp_path, shuffles, monkeypatch
):
    monkeypatch.setattr(sizing, "VALUES_PER_TASK", 440)
    recorded_shuffles = record_shuffles(monkeypatch, shuffles, scratch, "_written")
    path = str(tmp_path / "inbox")
    for minutes in (range(20), range(10, 40)):
        observations(*(observation(f"12:{n:02}") for n in minutes)).write.parquet(
            path, "append"
        )
        stream_df = inbox.read_parquet_stream(
            warehouse.spark, path, schemas.OBSERVATIONS
        )
        run_available_now(weather.build_hourly_summary_writer(stream_df, warehouse))
    assert [
        num_partitions
        for keys, num_partitions in recorded_shuffles
        if "station" in keys
    ] == [2, 5]
    assert row_multiset(
        warehouse.hourly_weather.read(), "record_count"
    ) == row_multiset([(40,)])


def make_minute_series(num_rows):
    rows = [("a", at(f"12:{n:02}"), n) for n in range(num_rows)]
    return temporal.TimeSeries(
        make_df("key string, time timestamp_ntz, value int", rows), "key", "time"
    )


def test_as_of_join_uses_one_shuffle_with_bounded_partition_size(shuffles, monkeypatch):
    monkeypatch.setattr(sizing, "VALUES_PER_TASK", 100)

    def get_partition_count(num_rows):
        result_df = temporal.as_of_join(
            make_minute_series(1), make_minute_series(num_rows), ahead=HOUR
        )
        assert row_multiset(result_df, "after.value") == row_multiset([(0,)])
        return dict(shuffles(result_df))["_key _day"]

    assert (get_partition_count(5), get_partition_count(50)) == (2, 12)


def test_trailing_window_aggregation_has_bounded_partition_size(shuffles, monkeypatch):
    monkeypatch.setattr(sizing, "VALUES_PER_TASK", 450)

    def get_partition_count(num_rows):
        series = make_minute_series(num_rows)
        result_df = temporal.aggregate_trailing_window(
            series, series, HOUR, {"high": ("max", "value")}
        )
        assert row_multiset(result_df, "time_count", "high") == row_multiset(
            (n + 1, n) for n in range(num_rows)
        )
        return dict(shuffles(result_df))["_key _block"]

    assert (get_partition_count(10), get_partition_count(50)) == (2, 10)
