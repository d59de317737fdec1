"""Test jobs on small inputs against hand-computed results, which also cross-checks their reference SQL."""

import math

import pytest

from tests.builders import (
    at,
    row_multiset,
    catalog,
    observation,
    observations,
    report,
    reports,
    station,
)
from tests.builders import links as linked
from wingweather.plans import links, station_health, strike_totals, vicinity
from wingweather.plans.stations import get_usable_stations

pytestmark = pytest.mark.usefixtures("spark")

KM_PER_DEGREE = 6371 * math.pi / 180


def test_airport_one_degree_from_its_station_is_remote(spark, tmp_path):
    reports_df = reports(report(1), report(2, airport_id="FAR", latitude=11.1))
    reports_df.write.parquet(f"{tmp_path}/strike_reports.parquet")
    catalog(station(lon=20.0)).write.parquet(f"{tmp_path}/station_catalog.parquet")
    actual = links.remote_airports(spark, str(tmp_path)).collect()
    assert actual == [("FAR", "S1", pytest.approx(KM_PER_DEGREE))]


def test_catalog_mismatches_use_latest_observed_position():
    observations_df = observations(
        *(
            observation(time, station_id, latitude=latitude, longitude=20.1)
            for station_id, time, latitude in [
                ("LEFT", "10:00", 10.1),
                ("LEFT", "11:00", 10.6),
                ("BACK", "10:00", 10.6),
                ("BACK", "11:00", 10.1),
                ("UNLISTED", "10:00", 1.0),
            ]
        )
    )
    actual = station_health.find_catalog_mismatches(
        catalog(station("LEFT"), station("BACK")), observations_df
    )
    assert sorted(row_multiset(actual, "station", "finding", "distance_km")) == [
        ("LEFT", "elsewhere", pytest.approx(KM_PER_DEGREE / 2)),
        ("UNLISTED", "unlocated", None),
    ]


def test_temperatures_are_compared_with_lower_median_of_neighbours():
    temps_c = {"A": 10, "B": 11, "C": 13, "WARM": 20, "ALONE": 40}
    catalog_df = catalog(
        *(
            station(station_id, 50.0 if station_id == "ALONE" else 10.0)
            for station_id in temps_c
        )
    )
    observations_df = observations(
        *(observation("12:00", s, tmp=f"+0{c}0,1") for s, c in temps_c.items())
    )
    actual = station_health.compare_neighbour_temperatures(
        get_usable_stations(catalog_df), observations_df
    )
    assert row_multiset(actual) == row_multiset(
        [("A", 1, 0, -3), ("B", 1, 0, -2), ("C", 1, 0, 2), ("WARM", 1, 1, 9)]
    )


def test_hotspot_clustering_of_airports_20_km_apart_along_a_meridian():
    report_counts = {"A": 1, "B": 3, "C": 1, "D": 1, "E": 1}
    rows = [
        report(1, airport_id=airport_id, latitude=0.18 * index)
        for index, airport_id in enumerate(report_counts)
        for _ in range(report_counts[airport_id])
    ]
    assert sorted(
        row_multiset(vicinity.cluster_hotspots(reports(*rows), core_reports=5))
    ) == [
        ("A", 4, "border", "B"),
        ("B", 5, "core", "B"),
        ("C", 5, "core", "B"),
        ("D", 3, "border", "B"),
        ("E", 2, "outside", None),
    ]


def test_rollup_deduplicates_reports_per_group_using_max_cost():
    reports_df = reports(
        report(1, cost_repairs=10.0),
        report(1, cost_repairs=30.0, indicated_damage=1, airport_id="BBB"),
        report(2, cost_repairs=5.0),
    )
    actual = row_multiset(
        strike_totals.compute_rollup_totals(reports_df).drop(
            "report_year", "state_code"
        )
    )
    airport_totals = [("airport", "AAA", 2, 2, 0, 15), ("airport", "BBB", 1, 1, 1, 30)]
    assert actual == row_multiset(
        airport_totals
        + [(level, None, 3, 2, 1, 35) for level in ("state", "year", "total")]
    )
