import csv
import io
import json
import random

import pytest

from tests.builders import at, make_df
from wingweather.functions import clock, names, parsing, times, weather
from wingweather.functions.distance import GREAT_CIRCLE_KM, LINK_DISTANCE, Position

pytestmark = pytest.mark.usefixtures("spark")


def assert_column_values(column, cases, input_col="text", data_type="string"):
    df = make_df(f"{input_col} {data_type}", [(value,) for value in cases])
    assert dict(df.select(input_col, column).collect()) == cases


def test_time_validation_is_asymmetric_and_does_not_trim():
    passing = ["00:05", "23:45", " 13:31", "21:15 ", "12:15:30", "113:31"]
    failing = [
        "13:31 ",
        " 21:15",
        "9:05",
        "24:00",
        "12:45:30",
        "",
        "13:31\n",
        "１２:30",
    ]
    cases = {
        **dict.fromkeys(passing, True),
        **dict.fromkeys(failing, False),
        None: None,
    }
    assert_column_values(clock.passes_validation("text"), cases)


def test_incident_time_parses_full_digit_sequences():
    cases = {
        "00:00": at("00:00"),
        "\t13:31": at("13:31"),
        "12:15:30": at("12:15"),
        "0013:005x": at("13:05"),
        "113:31": None,
        "21:155": None,
        "~12:30": None,
        "9" * 30 + ":30": None,
    }
    assert_column_values(
        clock.parse_incident_time("TIMESTAMP_NTZ '2020-06-01 07:07:07'", "text"), cases
    )


def test_lenient_parsing_tolerates_only_single_digit_hours_and_spaces():
    cases = {"9:05": at("09:05"), " 13:31 ": at("13:31")}
    cases |= dict.fromkeys(["24:00", "12:15:30", "13:31\n", "9:5", None])
    assert_column_values(clock.parse_time_lenient("DATE '2020-06-01'", "text"), cases)


def test_time_functions_ignore_session_timezone_dst():
    dst_gap_time = at("2021-03-14 02:29:59.5")
    for column, expected in [
        (times.floor_to_hour("time"), at("2021-03-14 02:00")),
        (times.round_to_hour("time"), at("2021-03-14 02:00")),
        (times.format_iso_timestamp("time"), "2021-03-14T02:29:59"),
        (times.seconds_between("TIMESTAMP_NTZ '2021-03-14 03:30:00'", "time"), -3600),
    ]:
        assert_column_values(
            column, {dst_gap_time: expected, None: None}, "time", "timestamp_ntz"
        )


def test_half_hour_rounds_up_across_year_boundary():
    cases = {at("2020-12-31 23:30"): at("2021-01-01 00:00")}
    assert_column_values(times.round_to_hour("time"), cases, "time", "timestamp_ntz")


def test_to_utc_uses_pre_transition_offset_for_dst_gaps_and_overlaps():
    cases = {
        at("2021-03-14 02:30"): at("2021-03-14 08:30"),
        at("2021-11-07 01:30"): at("2021-11-07 06:30"),
    }
    assert_column_values(
        times.to_utc("time", "'America/Chicago'"), cases, "time", "timestamp_ntz"
    )


def test_date_parsing_requires_valid_dates_in_exact_format():
    invalid = ["20210229", "2021011", "２０２１０１０１", " 20210101", "", None]
    assert_column_values(
        parsing.parse_compact_date("text"),
        {"20200229": at("2020-02-29"), **dict.fromkeys(invalid)},
    )
    invalid = ["2020-06-01 12:00:00", "2020-06-31T12:00:00", "2020-06-01T24:00:00"]
    invalid += ["2020-06-01T12:00"]
    assert_column_values(
        parsing.parse_iso_timestamp("text"),
        {"2020-06-01T12:00:00": at("12:00"), **dict.fromkeys(invalid)},
    )


def test_packed_values_are_validated_independently():
    # The malformed values are synthetic test data.
    invalid = [
        "+9999,9",
        "-9999,1",
        "+0207,2",
        "+0207,7,x",
        "0207,1",
        "+207,1",
        "+0207 ,1",
        "",
    ]
    valid = {"+0207,1": 20.7, "-0005": -0.5, "+0207,22": 20.7, "+0207,": 20.7}
    assert_column_values(
        weather.measure("temp_c"), {**valid, **dict.fromkeys(invalid)}, "tmp"
    )
    wind_cases = {
        "999,9,C,0036,1": 3.6,
        ",,,0036": 3.6,
        "130,1,N,0036,3": None,
        "130,1,N": None,
    }
    assert_column_values(weather.measure("wind_ms"), wind_cases, "wnd")


def test_link_and_great_circle_distances_rank_points_differently():
    df = make_df("lat double, lon double", [(60.3, 10.0), (60.0, 10.4)])
    endpoints = Position("60D", "10D"), Position("lat", "lon")
    north, east = df.select(
        LINK_DISTANCE(*endpoints), GREAT_CIRCLE_KM(*endpoints)
    ).collect()
    assert north == pytest.approx((0.3618, 33.358), abs=1e-3)
    assert east == pytest.approx((0.4823, 22.239), abs=1e-3)


def test_file_name_from_url():
    base_url = names.ARCHIVE_URL
    cases = {
        f" {base_url}2019/007.csv  ": "2019-007.csv",
        f"{base_url}2019/a/b": "2019-a",
    }
    cases |= dict.fromkeys(
        [f"{base_url}2019/", f"{base_url}/007.csv", f"{base_url}2019", "", None]
    )
    assert_column_values(names.file_name_from_url("text"), cases)
    assert_column_values(
        names.file_name_from_url("text", "s3://b/"),
        {"s3://b/2019/007.csv": "2019-007.csv"},
    )
