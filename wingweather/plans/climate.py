"""Hourly resampling, summary statistics and climatology models for station weather."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingweather.functions.times import minutes_between, round_to_hour
from wingweather.operators.clustering import fit_centroids, nearest_centroid
from wingweather.operators.joins import join_aggregated
from wingweather.operators.ranking import nulls_last, top_per_group
from wingweather.operators.regression import fit_ridge_per_group
from wingweather.plans.links import build_dataset_links
from wingweather.plans.observations import HAS_STATION_AND_TIME, decoded, station_hours
from wingweather.plans.strike_weather import enrich_incidents_with_weather
from wingweather.sources.dataset import Dataset
from wingweather.sources.scratch import materialize

DAYS_PER_YEAR = 365.25
_HARMONIC_COLUMNS = ["year_cos", "year_sin", "day_cos", "day_sin"]

# Temperature, dew point depression, wind speed and visibility, scaled to have comparable weight.
_REGIME_FEATURES = [
    "temp_c / 10",
    "(temp_c - dew_c) / 3",
    "wind_ms / 2",
    "visibility_m / 5000",
]


def resample_hourly(observations: DataFrame, carry_hours: int = 3) -> DataFrame:
    """Return the observation closest to each hour per station, adding `hour_at` and `carried`.

    Gaps are forward-filled for up to `carry_hours` hours, and filled rows are flagged as `carried`.
    Each station's window partition has at most one row per hour, so the time range bounds its size.
    """
    order_by = ["abs(observed_at - hour_at)", *nulls_last(observations.columns)]
    next_hour = "lead(hour_at) OVER (PARTITION BY station ORDER BY hour_at)"
    return (
        observations.filter(HAS_STATION_AND_TIME)
        .withColumn("hour_at", round_to_hour("observed_at"))
        .transform(top_per_group, ["station", "hour_at"], order_by)
        .selectExpr(
            "*", f"ifnull(bigint({next_hour} - hour_at) DIV 3600 - 1, 0) AS pause"
        )
        .selectExpr(
            "*", f"explode(sequence(0, int(least(pause, {carry_hours})))) AS step"
        )
        .selectExpr(
            *observations.columns,
            "hour_at + make_dt_interval(0, step) AS hour_at",
            "step > 0 AS carried",
        )
    )


def aggregate_daily_weather(observations: DataFrame) -> DataFrame:
    """Deduplicate observations and aggregate them to one row per station and day."""
    agg_exprs = [
        "count(*) AS record_count",
        "bit_count(bit_or(shiftleft(1, hour(observed_at)))) AS hour_count",
        "min(temp_c) AS min_temp_c",
        "avg(temp_c) AS mean_temp_c",
        "max(temp_c) AS max_temp_c",
        "max(wind_ms) AS max_wind_ms",
        "min(visibility_m) AS min_visibility_m",
    ]
    day = F.expr("date(observed_at) AS observed_day")
    return (
        decoded(observations)
        .distinct()
        .groupBy("station", day)
        .agg(*map(F.expr, agg_exprs))
    )


def compute_weather_quantiles(
    observations: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Compute temperature and wind quantiles per station, with relative rank error `1 / accuracy`."""
    by_station = decoded(observations).groupBy("station")
    quantiles = by_station.agg(
        F.count("temp_c").alias("temp_count"),
        F.count("wind_ms").alias("wind_count"),
        F.percentile_approx("temp_c", [0.05, 0.5, 0.95], accuracy).alias("temp"),
        F.percentile_approx("wind_ms", [0.5, 0.95], accuracy).alias("wind"),
    )
    return quantiles.selectExpr(
        "station",
        "temp_count",
        "wind_count",
        "temp[0] AS temp_p05",
        "temp[1] AS temp_p50",
        "temp[2] AS temp_p95",
        "wind[0] AS wind_p50",
        "wind[1] AS wind_p95",
    )


def with_cycle_terms(df: DataFrame, time_col: str) -> DataFrame:
    """Add cosine and sine features for the annual and daily cycles of `time_col`."""
    epoch_days = minutes_between("TIMESTAMP_NTZ '1970-01-01 00:00:00'", time_col) / (
        24 * 60
    )
    return df.withColumn("turns", 2 * math.pi * epoch_days).selectExpr(
        *df.columns,
        f"cos(turns / {DAYS_PER_YEAR}D) AS year_cos",
        f"sin(turns / {DAYS_PER_YEAR}D) AS year_sin",
        "cos(turns) AS day_cos",
        "sin(turns) AS day_sin",
    )


def fit_temperature_cycles(observations: DataFrame, min_points: int = 48) -> DataFrame:
    """Fit a harmonic regression with annual and daily terms to each station's temperatures.

    A small ridge penalty keeps the coefficients stable for stations with a short history.
    """
    readings = decoded(observations).select("station", "observed_at", "temp_c")
    features = with_cycle_terms(
        readings.filter("temp_c IS NOT NULL").distinct(), "observed_at"
    )
    models = fit_ridge_per_group(
        features, ["station"], _HARMONIC_COLUMNS, "temp_c", penalty=1.0
    )
    renamed = models.withColumnsRenamed({"intercept": "base_c", "rmse": "rmse_c"})
    return renamed.filter(F.col("point_count") >= min_points)


def with_expected_temperature(incidents: DataFrame, cycles: DataFrame) -> DataFrame:
    """Add `expected_c`, predicted by the model for the incident's station, and its `rmse_c`."""
    models = cycles.selectExpr("station AS meteostation_id", "struct(*) AS fit")
    features = with_cycle_terms(incidents, "raw_incidented_at")
    prediction_sql = " + ".join(
        ["fit.base_c", *(f"fit.{term} * {term}" for term in _HARMONIC_COLUMNS)]
    )
    return join_aggregated(features, models, "meteostation_id", "left").selectExpr(
        *incidents.columns, f"{prediction_sql} AS expected_c", "fit.rmse_c"
    )


def cluster_weather_regimes(
    observations: DataFrame, num_clusters: int = 6
) -> DataFrame:
    """Cluster the station hours that have no missing measurements, adding the label as `regime`."""
    columns = ["station", "hour_at", "temp_c", "dew_c", "wind_ms", "visibility_m"]
    hourly = materialize(station_hours(observations).select(columns).dropna())
    centroids = fit_centroids(hourly, _REGIME_FEATURES, num_clusters)
    return hourly.withColumn("regime", nearest_centroid(_REGIME_FEATURES, centroids))


def hourly_weather_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample observations to whole hours, allowing an equi-join with hour-rounded incidents."""
    grid = resample_hourly(Dataset(spark, data_dir).observations)
    return grid.select(
        "station", "hour_at", "observed_at", "wnd", "vis", "tmp", "carried"
    )


def daily_station_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily weather per station, for use with reports that have a date but no valid time."""
    return aggregate_daily_weather(Dataset(spark, data_dir).observations)


def approx_weather_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature and wind quantiles per station, as a baseline for incident weather."""
    return compute_weather_quantiles(Dataset(spark, data_dir).observations)


def station_temperature_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each station's annual and daily temperature cycle, for estimating missing observations."""
    return fit_temperature_cycles(Dataset(spark, data_dir).observations)


def expected_incident_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each incident's observed temperature with the expected value, usable as a fallback."""
    data = Dataset(spark, data_dir)
    incidents = enrich_incidents_with_weather(
        data.reports, build_dataset_links(data), data.observations
    )
    return with_expected_temperature(
        incidents, fit_temperature_cycles(data.observations)
    ).selectExpr(
        "index_nr",
        "meteostation_id",
        "raw_incidented_at",
        "temp_c AS observed_c",
        "expected_c",
        "rmse_c",
        "temp_c - expected_c AS anomaly_c",
    )


def weather_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster station hours into six weather regimes."""
    return cluster_weather_regimes(Dataset(spark, data_dir).observations)
