"""Strategies for joining incidents to their station's observations."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wingweather.functions.times import minutes_between, seconds_between
from wingweather.operators.joins import join_aggregated
from wingweather.operators.ranking import top_per_group
from wingweather.operators.temporal import (
    TimeSeries,
    as_of_join,
    interval_join,
    last_known_join,
    prefilter_readings,
    aggregate_trailing_window,
)
from wingweather.plans.incidents import in_period, get_valid_incidents
from wingweather.plans.links import build_dataset_links, nearest_links, with_station_id
from wingweather.plans.observations import to_station_series, decoded
from wingweather.plans.period import PERIOD_START
from wingweather.plans.requests import (
    HALF_WINDOW,
    filter_after_watermark,
    build_dataset_requests,
    with_window,
)
from wingweather.plans.stations import get_usable_stations
from wingweather.sources.dataset import Dataset
from wingweather.sources.scratch import materialize

_INCIDENT_COLUMNS = ["index_nr", "meteostation_id", "raw_incidented_at"]
_WEATHER_COLUMNS = ["report_type", "wnd", "vis", "tmp"]


def with_earliest_observation(
    requests: DataFrame, observations: DataFrame
) -> DataFrame:
    """Add an `observation` struct with the earliest record in the window, as used by enrichment."""
    matched = as_of_join(
        _series_by_window_start(requests),
        to_station_series(observations),
        ahead=2 * HALF_WINDOW,
    )
    return matched.selectExpr(*requests.columns, "after AS observation")


def with_nearest_observation(requests: DataFrame, observations: DataFrame) -> DataFrame:
    """Add an `observation` struct with the record in the window closest to the incident time.

    Ties resolve to the earlier record.
    """
    matched = as_of_join(
        _series_by_incident_time(requests),
        to_station_series(observations),
        back=HALF_WINDOW,
        ahead=HALF_WINDOW,
    )
    gap_after = "after.observed_at - raw_incidented_at"
    gap_before = "raw_incidented_at - before.observed_at"
    return matched.selectExpr(
        *requests.columns,
        f"if(before IS NULL OR {gap_after} < {gap_before}, after, before) AS observation",
    )


def join_window_observations(requests: DataFrame, observations: DataFrame) -> DataFrame:
    """Join each request to all of its station's observations within the request window."""
    return interval_join(
        _series_by_window_start(requests), "ended_at", to_station_series(observations)
    )


def with_fallback_observation(
    incidents: DataFrame, ranked_links: DataFrame, observations: DataFrame
) -> DataFrame:
    """Add `observation` from the top-ranked station with a match, plus its ID and rank `rn`.

    Incidents at airports with no station link are dropped.
    """
    join_keys = ["airport_id", "raw_incidented_at"]
    links = materialize(ranked_links.select("airport_id", "meteostation_id", "rn"))
    candidates = materialize(
        with_window(incidents.select(join_keys).distinct()).join(links, "airport_id")
    )
    matched = with_earliest_observation(candidates, observations).filter(
        "observation IS NOT NULL"
    )
    linked = incidents.join(links, "airport_id", "left_semi")
    return join_aggregated(
        linked, top_per_group(matched, join_keys, ["rn"]), join_keys, "left"
    )


def with_interpolated_temperature(
    requests: DataFrame,
    observations: DataFrame,
    tolerance: timedelta = timedelta(hours=3),
) -> DataFrame:
    """Add `temp_c`, linearly interpolated between the readings at `before_at` and `after_at`.

    The value is null unless both are within `tolerance` of the incident; it is never extrapolated.
    """
    readings = (
        decoded(observations)
        .filter("temp_c IS NOT NULL")
        .groupBy("station", "observed_at")
        .agg(F.expr("avg(DISTINCT temp_c) AS temp_c"))
    )
    matched = as_of_join(
        _series_by_incident_time(requests),
        to_station_series(readings),
        back=tolerance,
        ahead=tolerance,
    )
    elapsed = minutes_between("before.observed_at", "raw_incidented_at")
    fraction = F.try_divide(
        elapsed, minutes_between("before.observed_at", "after.observed_at")
    )
    return matched.withColumn("share", fraction).selectExpr(
        *requests.columns,
        "before.observed_at AS before_at",
        "after.observed_at AS after_at",
        "before.temp_c + (after.temp_c - before.temp_c) * coalesce(share, 0D) AS temp_c",
    )


def with_preceding_weather(
    requests: DataFrame,
    observations: DataFrame,
    lookback: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Add min/max weather values and `time_count` over the `lookback` ending at the incident."""
    aggregations = {
        "min_temp_c": ("min", "temp_c"),
        "max_temp_c": ("max", "temp_c"),
        "max_wind_ms": ("max", "wind_ms"),
        "min_visibility_m": ("min", "visibility_m"),
        "min_ceiling_m": ("min", "ceiling_m"),
    }
    readings = to_station_series(decoded(observations))
    return aggregate_trailing_window(
        _series_by_incident_time(requests), readings, lookback, aggregations
    )


def join_on_exact_time(
    incidents: DataFrame, links: DataFrame, observations: DataFrame
) -> DataFrame:
    """Left join incidents to their linked station's observations at exactly `incidented_at`."""
    linked = materialize(with_station_id(incidents, links, "left"))
    join_condition = F.expr("meteostation_id = station AND incidented_at = observed_at")
    incident_series = TimeSeries(linked, "meteostation_id", "incidented_at")
    candidates = prefilter_readings(
        to_station_series(observations), incident_series, "incidented_at"
    )
    return linked.join(candidates, join_condition, "left")


def _series_by_window_start(requests: DataFrame) -> TimeSeries:
    return TimeSeries(requests, "meteostation_id", "started_at")


def _series_by_incident_time(requests: DataFrame) -> TimeSeries:
    return TimeSeries(requests, "meteostation_id", "raw_incidented_at")


def _offset_seconds() -> Column:
    return seconds_between("raw_incidented_at", "observed_at").alias("offset_seconds")


def join_weather_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each report to its station's observations whose timestamp equals the incident date.

    The reported time of day is ignored, so this mostly matches midnight observations.
    """
    data = Dataset(spark, data_dir)
    incidents = data.reports.filter(in_period()).selectExpr(
        "airport_id", "incident_date AS incidented_at", "index_nr"
    )
    joined = join_on_exact_time(incidents, build_dataset_links(data), data.observations)
    return joined.selectExpr(*incidents.columns, "observed_at AS dated_at")


def join_weather_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incident to its station's observations at exactly the nearest hour."""
    data = Dataset(spark, data_dir)
    incidents = get_valid_incidents(data.reports).drop("raw_incidented_at")
    joined = join_on_exact_time(incidents, build_dataset_links(data), data.observations)
    return joined.select(
        *incidents.columns, "meteostation_id", "observed_at", "report_type", "tmp"
    )


def observations_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all observations from each incident's station within 30 minutes of the incident."""
    data = Dataset(spark, data_dir)
    joined = join_window_observations(build_dataset_requests(data), data.observations)
    return joined.select(
        *_INCIDENT_COLUMNS, "observed_at", _offset_seconds(), *_WEATHER_COLUMNS
    )


def enrich_nearest_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incident with the closest observation within 30 minutes before or after it."""
    data = Dataset(spark, data_dir)
    matched = with_nearest_observation(build_dataset_requests(data), data.observations)
    flattened = matched.select(*_INCIDENT_COLUMNS, "observation.*")
    return flattened.select(
        *_INCIDENT_COLUMNS, "observed_at", _offset_seconds(), *_WEATHER_COLUMNS
    )


def enrich_last_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incident with the latest prior observation and its age, with no age limit."""
    data = Dataset(spark, data_dir)
    matched = last_known_join(
        _series_by_incident_time(build_dataset_requests(data)),
        to_station_series(data.observations),
    )
    age = seconds_between("observed_at", "raw_incidented_at").alias("age_seconds")
    return matched.select(*_INCIDENT_COLUMNS, "before.*").select(
        *_INCIDENT_COLUMNS, "observed_at", age, *_WEATHER_COLUMNS
    )


def enrich_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incident from the first of its airport's three nearest stations with a match."""
    data = Dataset(spark, data_dir)
    incidents = filter_after_watermark(get_valid_incidents(data.reports), PERIOD_START)
    ranked_links = nearest_links(
        data.reports, get_usable_stations(data.catalog), count=3
    )
    return with_fallback_observation(
        incidents, ranked_links, data.observations
    ).selectExpr(
        "index_nr",
        "airport_id",
        "raw_incidented_at",
        "meteostation_id",
        "rn AS station_rank",
        "observation.observed_at",
        "observation.tmp",
    )


def interpolate_incident_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the temperature at each incident time from the readings before and after it."""
    data = Dataset(spark, data_dir)
    interpolated = with_interpolated_temperature(
        build_dataset_requests(data), data.observations
    )
    return interpolated.drop("started_at", "ended_at")


def weather_before_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the weather at each incident's station over the preceding six hours."""
    data = Dataset(spark, data_dir)
    aggregated = with_preceding_weather(build_dataset_requests(data), data.observations)
    return aggregated.drop("started_at", "ended_at")
