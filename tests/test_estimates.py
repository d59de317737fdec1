"""Tests for jobs with no unique correct result, checked against error bounds or held-out accuracy."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    at,
    row_multiset,
    catalog,
    make_df,
    observation,
    observations,
    report,
    reports,
    station,
)
from tests.comparison import run_sql
from tests.one_by_one import greedy_set_cover
from wingweather.functions.distance import LINK_DISTANCE
from wingweather.operators.clustering import fit_centroids, nearest_centroid
from wingweather.operators.nearest import neighbour_cell_pairs
from wingweather.operators.scorecard import Scorecard
from wingweather.plans import climate, clock_offsets, links, risk, vicinity
from wingweather.plans.incidents import get_valid_incidents
from wingweather.plans.sql import load_query
from wingweather.plans.stations import get_usable_stations
from wingweather.sources.dataset import Dataset

pytestmark = pytest.mark.usefixtures("spark")


def run_reference_sql(name, data_dir):
    return run_sql(load_query(name), data_dir).to_pandas()


def roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def hourly_timestamps(count):
    return [at("2020-01-01 00:00") + timedelta(hours=hour) for hour in range(count)]


def test_covering_stations_match_greedy_set_cover(spark, data_dir):
    pairs = run_reference_sql("stations_within_radius", data_dir)
    expected = greedy_set_cover(list(zip(pairs.airport_id, pairs.meteostation_id)))
    actual = vicinity.covering_stations(spark, data_dir)
    assert row_multiset(actual, "airport_id", "meteostation_id") == row_multiset(
        expected.items()
    )


def test_cover_prefers_one_shared_station_to_two_nearer_ones():
    reports_df = reports(
        *[report(1, airport_id="WEST", longitude=179.9)] * 2,
        report(2, airport_id="EAST", longitude=-179.9),
        report(3, airport_id="FAR"),
        report(4, airport_id=None, longitude=179.9),
    )
    catalog_df = catalog(
        station("A", 10.0, 179.85),
        station("B", 10.0, -179.85),
        *[station("C", 10.0, 180.0)] * 2,
    )
    actual = vicinity.select_covering_stations(
        reports_df, get_usable_stations(catalog_df)
    )
    assert row_multiset(actual, "airport_id", "meteostation_id") == row_multiset(
        [("WEST", "C"), ("EAST", "C")]
    )


def test_approximate_links_are_within_error_bounds(spark, data_dir):
    exact = (
        run_reference_sql("link_nearest_station", data_dir)
        .set_index("airport_id")
        .distance
    )
    approx = (
        links.approx_link_nearest(spark, data_dir)
        .toPandas()
        .set_index("airport_id")
        .distance
    )
    assert sorted(approx.index) == sorted(exact.index)
    assert (approx[exact.index] <= 1.5 * exact).all()
    assert np.isclose(approx[exact.index], exact).mean() >= 0.9


def test_approximate_links_are_90_percent_exact_when_adjacent_cells_resolve_no_sites():
    rng = random.Random(1)
    coordinates = [(rng.uniform(0, 4), rng.uniform(0, 4)) for _ in range(1400)]
    stations_df = get_usable_stations(
        catalog(*(station(str(n), *coordinates[n]) for n in range(400)))
    )
    reports_df = reports(
        *(
            report(1, airport_id=str(n), latitude=lat, longitude=lon)
            for n, (lat, lon) in enumerate(coordinates[400:])
        )
    )
    actual = links.build_approximate_links(
        reports_df, stations_df, factor=1000, close_degrees=1e-6
    )
    mismatches = row_multiset(
        links.nearest_links(reports_df, stations_df), *actual.columns
    ) - row_multiset(actual)
    assert actual.count() == 1000 and 0 < mismatches.total() <= 100


def test_adjacent_cells_resolve_most_sites_with_few_candidate_pairs(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    sites = links.build_site_probes(dataset.reports)
    targets = links.build_station_targets(get_usable_stations(dataset.catalog))
    pairs = neighbour_cell_pairs(
        sites, targets, LINK_DISTANCE, links.CLOSE_DEGREES
    ).toPandas()
    min_by_airport = pairs.groupby("airport_id")[["distance", "sure_within"]].min()
    assert (min_by_airport.distance <= min_by_airport.sure_within).mean() > 0.75
    assert pairs.distance.count() < 10 * sites.rows.count()


def test_blockwise_daily_links_match_per_day_reference(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    exact = run_reference_sql("link_open_on_date", data_dir)
    actual = links.build_daily_links(
        dataset.reports, get_usable_stations(dataset.catalog), few_sites=0
    )
    expected = zip(exact.airport_id, exact.incident_day, exact.meteostation_id)
    assert row_multiset(actual.drop("distance")) == row_multiset(expected)


def test_daily_links_retain_days_without_an_open_station():
    closed_stations_df = get_usable_stations(catalog(station(end_date="20190101")))
    assert row_multiset(
        links.build_daily_links(reports(report(1)), closed_stations_df),
        "meteostation_id",
    ) == row_multiset([(None,)])


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    by_station = run_reference_sql("decode_observations", data_dir).groupby("station")
    rows = climate.approx_weather_quantiles(spark, data_dir).collect()
    assert len(rows) == by_station.ngroups
    measures = [("temp", "temp_c", (5, 50, 95)), ("wind", "wind_ms", (50, 95))]
    for row in rows:
        for name, column, percentiles in measures:
            values = sorted(by_station.get_group(row.station)[column].dropna())
            assert row[f"{name}_count"] == len(values)
            for percentile in percentiles:
                min_rank = max(1, math.floor((percentile - 1) * len(values) / 100))
                allowed = values[
                    min_rank - 1 : math.ceil((percentile + 1) * len(values) / 100)
                ]
                assert row[f"{name}_p{percentile:02}"] in (allowed or [None])


def test_quantiles_count_duplicates_and_are_null_without_values():
    observations_df = observations(
        *[observation("12:00", tmp="+0100,1")] * 8,
        *[observation("13:00", tmp="+0300,1")] * 2,
        observation(None, tmp="-0500,1"),
        observation("12:00", "S2", tmp="+9999,9"),
    )
    expected = [("S1", 10, 0, 10.0, 10.0, 30.0, None, None), ("S2", 0, 0, *[None] * 5)]
    assert row_multiset(
        climate.compute_weather_quantiles(observations_df)
    ) == row_multiset(expected)


def test_temperature_cycles_handle_constant_values_stuck_timestamps_and_short_series():
    times = [str(time) for time in hourly_timestamps(48)]
    constant_temp = [observation(time, "FLAT", tmp="+0123,1") for time in times]
    stuck_timestamp = [
        observation("12:00", "STUCK", tmp=f"+{tenths:04},1") for tenths in range(49)
    ]
    short_series = [
        observation(time, "BRIEF", tmp="+0123,1") for time in [*times[1:], None]
    ]
    fitted = sorted(
        climate.fit_temperature_cycles(
            observations(*constant_temp, *stuck_timestamp, *short_series * 2)
        ).collect()
    )
    assert fitted == [
        pytest.approx(("FLAT", 48, 12.3, 0, 0, 0, 0, 0), abs=1e-9),
        pytest.approx(("STUCK", 49, 2.4, 0, 0, 0, 0, math.sqrt(2)), abs=1e-9),
    ]


def test_expected_temperature_extrapolates_to_a_year_without_observations():
    def true_temp_c(time):
        days = (time - at("1970-01-01")) / timedelta(days=1)
        return (
            12
            - 10 * math.cos(2 * math.pi * days / 365.25)
            + 4 * math.sin(2 * math.pi * days)
        )

    training_times = hourly_timestamps(8784)[::5]
    observations_df = observations(
        *(
            observation(str(t), tmp=f"{true_temp_c(t) * 10:+05.0f},1")
            for t in training_times
        )
    )
    future_times = [at("2023-01-15 03:00"), at("2023-07-15 18:20")]
    incidents_df = make_df(
        "meteostation_id string, raw_incidented_at timestamp_ntz",
        [
            (station_id, time)
            for station_id in ("S1", "SILENT", None)
            for time in future_times
        ],
    )
    result = climate.with_expected_temperature(
        incidents_df, climate.fit_temperature_cycles(observations_df)
    )
    assert result.count() == 6
    for station_id, time, expected_c, _ in result.collect():
        assert expected_c == (
            pytest.approx(true_temp_c(time), abs=0.05) if station_id == "S1" else None
        )


def test_expected_temperatures_explain_most_observed_variance(spark, data_dir):
    result = climate.expected_incident_temperature(spark, data_dir).toPandas()
    assert len(result) == len(run_reference_sql("stage_incidents", data_dir))
    assert (result.anomaly_c**2).mean() < 0.25 * result.observed_c.var()
    assert (result.observed_c.isna() & result.expected_c.notna()).any()


def test_temperature_cycles_match_direct_least_squares_fit(spark, data_dir):
    readings = run_reference_sql("decode_observations", data_dir)[
        ["station", "observed_at", "temp_c"]
    ]
    fitted = {
        row[0]: row[1:]
        for row in row_multiset(climate.station_temperature_cycle(spark, data_dir))
    }
    expected = {}
    for station_id, points in readings.dropna().drop_duplicates().groupby("station"):
        daily_phase = (
            2
            * np.pi
            * (points.observed_at - np.datetime64(0, "D")).dt.total_seconds()
            / 86400
        )
        harmonics = [
            trig_fn(daily_phase / period)
            for period in (365.25, 1)
            for trig_fn in (np.cos, np.sin)
        ]
        design_matrix = np.column_stack([np.ones(len(points)), *harmonics])
        ridge_matrix = np.vstack([design_matrix, np.eye(5)[1:]])
        weights = np.linalg.lstsq(ridge_matrix, [*points.temp_c, 0, 0, 0, 0])[0]
        rmse = np.sqrt(np.mean((design_matrix @ weights - points.temp_c) ** 2))
        if len(points) >= 48:
            expected[station_id] = pytest.approx(
                (len(points), *weights, rmse), abs=1e-8
            )
    assert expected and fitted == expected


def test_weather_regimes_are_compact_and_independent_of_row_order(spark, data_dir):
    result = climate.weather_regimes(spark, data_dir)
    hours = result.toPandas()
    assert len(hours) == len(run_reference_sql("station_hours", data_dir).dropna())
    features = [
        hours.temp_c,
        hours.temp_c - hours.dew_c,
        hours.wind_ms,
        hours.visibility_m,
    ]
    points = np.column_stack(features) / [10, 3, 2, 5000]
    assert set(hours.regime) == set(range(6))
    centroids = np.array(
        [points[hours.regime == regime].mean(0) for regime in range(6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == hours.regime).mean() >= 0.95
    assert ((points - centroids[hours.regime]) ** 2).sum() <= 0.36 * len(
        points
    ) * points.var(0).sum()

    observations_df = Dataset(spark, data_dir).observations
    duplicated_df = observations_df.union(observations_df).repartition(5)
    assert row_multiset(climate.cluster_weather_regimes(duplicated_df)) == row_multiset(
        result
    )


@pytest.mark.parametrize("distinct, used", [(2, 2), (6, 6), (7, 6)])
def test_near_duplicate_points_get_separate_clusters(distinct, used):
    points_df = make_df(
        "x double", [(n / 5000,) for n in range(distinct)] + [(0.0,)] * 1000
    )
    clusters_df = points_df.select(
        nearest_centroid(["x"], fit_centroids(points_df, ["x"], 6))
    )
    assert clusters_df.distinct().count() == used


def test_centroids_are_means_of_original_points():
    points_df = make_df(
        "x double", [(0.01,), (0.02,), (0.02,), (0.07,), (5.11,), (5.12,)]
    )
    assert fit_centroids(points_df, ["x"], 2) == [(0.03,), (5.115,)]


def test_damage_risk_model_meets_holdout_auc_and_is_calibrated(
    spark, data_dir, warehouse
):
    scored = risk.damage_risk_model(spark, data_dir, warehouse).toPandas()
    holdout = run_reference_sql("valid_reports", data_dir).query(
        "raw_incidented_at >= '2022-01-01'"
    )
    assert sorted(scored.index_nr) == sorted(
        holdout[holdout.indicated_damage.isin([0, 1])].index_nr
    )
    assert scored.damage_probability.between(0, 1).all()
    assert roc_auc(scored.indicated_damage == 1, scored.damage_probability) >= 0.72
    assert (
        abs(scored.damage_probability.mean() - scored.indicated_damage.mean()) <= 0.05
    )
    levels = set(row_multiset(warehouse.model_weights.read(), "input", "level"))
    assert ("size", "Large") in levels and not {level for _, level in levels} & {
        "NA",
        "NULL",
        "",
    }


def test_strike_hour_model_meets_holdout_auc_and_is_deterministic(spark, data_dir):
    result = risk.strike_hour_model(spark, data_dir)
    holdout = run_reference_sql("exposure_hours", data_dir).query(
        "hour_at >= '2022-01-01'"
    )
    expected = zip(holdout.station, holdout.hour_at, holdout.strike_count > 0)
    assert row_multiset(result.drop("strike_probability")) == row_multiset(expected)
    scored = result.toPandas()
    assert roc_auc(scored.had_strike, scored.strike_probability) >= 0.58
    assert row_multiset(risk.strike_hour_model(spark, data_dir)) == row_multiset(result)


def test_strike_hour_model_meets_higher_auc_on_large_dataset(spark, large_data_dir):
    scored = risk.strike_hour_model(spark, large_data_dir).toPandas()
    assert len(scored) >= 50_000
    assert roc_auc(scored.had_strike, scored.strike_probability) >= 0.64


def test_wind_scaling_preserves_order_of_high_speeds_and_imputes_invalid_values():
    winds_df = make_df(
        "wind_ms double", zip([20.0, 30.0, 60.0, float("inf"), float("nan"), None])
    )
    scaled = [
        row[0]
        for row in winds_df.selectExpr(risk.STRIKE_HOUR_MODEL.numbers["wind"]).collect()
    ]
    assert scaled[0] < scaled[1] < scaled[2] and scaled[3:] == [0, 0, 0]


def test_rare_category_level_affects_score(spark):
    df = spark.range(10_000).selectExpr(
        "if(id = 0, 'rare', 'usual') kind", "id % 10 = 0 label"
    )
    probability = Scorecard.fit(df, "label", [], ["kind"]).probability()
    scores = dict(df.select("kind", probability).distinct().collect())
    assert scores["rare"] > 1.2 * scores["usual"]


def test_holdout_labels_do_not_leak_into_training(spark, warehouse):
    model = risk.RiskModel("toy", "time", "label", {"size": "id % 5"}, {})

    def predict_probabilities(holdout_label):
        df = spark.range(200).selectExpr(
            "id",
            "make_timestamp_ntz(int(2021 + id % 2), 1, 1, 0, 0, 0) AS time",
            f"if(id % 2 = 0, id % 5 > 2, {holdout_label}) AS label",
        )
        return row_multiset(
            risk.train_and_score(model, df, warehouse), "id", "probability"
        )

    assert predict_probabilities("true") == predict_probabilities("false")


def test_saved_scorecard_scores_missing_and_unseen_inputs(spark, tmp_path):
    schema = "x double, kind string, label int"
    special_chars = "it's \\ é"
    train_df = make_df(schema, [(0.0, special_chars, 1), (0.0, "plain", 0)] * 20)
    Scorecard.fit(train_df, "label", ["x"], ["kind"]).to_rows(spark).write.parquet(
        f"{tmp_path}/m"
    )
    probability = Scorecard.from_rows(spark.read.parquet(f"{tmp_path}/m")).probability()
    test_df = make_df(
        schema,
        [(0.0, special_chars), (None, "unseen"), (float("nan"), None), (0.0, "plain")],
    )
    high, unseen, missing, low = (
        row[0] for row in test_df.select(probability).collect()
    )
    assert high > 0.7 > unseen == missing > 0.3 > low


@pytest.mark.parametrize(
    "heights", [("00300", "03000", "22000"), ("22000", "00300", "03000")]
)
def test_time_base_classification_is_independent_of_sky_to_ceiling_mapping(heights):
    ceilings = dict(zip(("Overcast", "Some Cloud", "No Cloud"), heights))
    times = hourly_timestamps(4000)
    sky_conditions = list(
        zip(times, random.Random(1).choices(list(ceilings), k=len(times)))
    )
    observations_df = observations(
        *(observation(str(t), cig=f"{ceilings[sky]},1") for t, sky in sky_conditions)
    )
    # Fields: airport ID, latitude, station ID, winter and summer UTC offsets in hours.
    airports = [
        *((name, 10.0, "S1", 0, 0) for name in ("AAA", "BBB", "CCC", "DDD")),
        ("SILENT NEIGHBOUR", 10.0, "S2", 0, 0),
        ("LOCAL", 30.0, "S1", -6, -6),
        ("SUMMER", 30.0, "S1", -7, -6),
        ("SILENT", 50.0, "S2", 0, 0),
    ]
    report_rows = [report(0, sky="N/A"), report(0, None, sky="Overcast")] + [
        report(
            1,
            f"{reported_at:%H:%M}",
            incident_date=reported_at,
            airport_id=airport,
            sky=sky,
        )
        for airport, _, _, *offsets in airports
        for time, sky in sky_conditions[20::100]
        for reported_at in [time + timedelta(hours=offsets[time.month >= 4])]
    ]
    schema = "airport_id string, air_lat double, meteostation_id string, air_lon double"
    links_df = make_df(schema, [(*airport[:3], -100.0) for airport in airports])
    evidence_df = clock_offsets.compute_offset_evidence(
        reports(*report_rows), links_df, observations_df
    )
    assert row_multiset(
        clock_offsets.classify_time_base(evidence_df).drop("utc_probability")
    ) == row_multiset(
        [
            *((name, 40, 40, 0, False, "utc") for name in ("AAA", "BBB", "CCC", "DDD")),
            ("SILENT NEIGHBOUR", 40, 0, 0, False, "utc"),
            ("LOCAL", 40, 40, -6, False, "local"),
            ("SUMMER", 40, 40, -7, True, "local"),
            ("SILENT", 40, 0, 0, False, "undecided"),
        ]
    )


def test_recovers_clock_offsets_from_reports_shifted_to_local_time(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    links_df = spark.createDataFrame(
        run_sql(load_query("link_nearest_station"), data_dir)
    )

    def classify_airports(reports_df):
        evidence_df = clock_offsets.compute_offset_evidence(
            reports_df, links_df, dataset.observations
        )
        return (
            clock_offsets.classify_time_base(evidence_df)
            .toPandas()
            .query("time_base != 'undecided'")
        )

    baseline = classify_airports(dataset.reports)
    assert len(baseline) >= 10 and (baseline.time_base == "utc").mean() >= 0.9

    zones_df = links_df.selectExpr("airport_id", "int(round(air_lon / 15)) AS zone")
    local_time_expr = "raw_incidented_at + make_dt_interval(0, zone)"
    shifted_df = (
        get_valid_incidents(dataset.reports, "sky", "precipitation")
        .join(zones_df.where("abs(zone) >= 4"), "airport_id")
        .withColumn("incident_date", F.expr(local_time_expr))
        .withColumn("time_text", F.expr("substr(string(incident_date), 12, 5)"))
    )
    shifted_result = classify_airports(shifted_df).merge(zones_df.toPandas())
    assert (
        len(shifted_result) >= 10
        and (shifted_result.time_base == "local").mean() >= 0.9
    )
    assert (
        (shifted_result.offset_hours - shifted_result.zone).abs() <= 1
    ).mean() >= 0.7
