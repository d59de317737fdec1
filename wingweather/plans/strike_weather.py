"""Analytics tables that join strikes with weather observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingweather.functions.times import floor_to_hour, timestamp_ntz_lit
from wingweather.functions.weather import (
    UNLIMITED_CEILING_M,
    parse_all_measures,
    measure,
)
from wingweather.plans.incidents import get_valid_incidents
from wingweather.plans.links import build_dataset_links, with_station_id
from wingweather.plans.matching import with_earliest_observation
from wingweather.plans.observations import filter_to_linked_stations, station_hours
from wingweather.plans.period import PERIOD_START
from wingweather.plans.requests import (
    build_dataset_requests,
    build_weather_requests,
    with_window,
)
from wingweather.sources.dataset import Dataset
from wingweather.sources.scratch import materialize
from wingweather.sources.warehouse import Warehouse

REPORTED_SKY_SQL = "if(sky IN ('No Cloud', 'Some Cloud', 'Overcast'), sky, 'Unknown')"

CEILING_CLASS_SQL = f"""CASE
    WHEN ceiling_m IS NULL THEN 'not_measured'
    WHEN ceiling_m < 1000 THEN 'low'
    WHEN ceiling_m < {UNLIMITED_CEILING_M} THEN 'high'
    ELSE 'unlimited'
END"""

WIND_CLASS_SQL = """CASE
    WHEN wind_ms IS NULL THEN 'unknown'
    WHEN wind_ms < 3 THEN 'light'
    WHEN wind_ms < 6 THEN 'moderate'
    WHEN wind_ms < 9 THEN 'fresh'
    ELSE 'strong'
END"""

VISIBILITY_CLASS_SQL = """CASE
    WHEN visibility_m IS NULL THEN 'unknown'
    WHEN visibility_m < 1600 THEN 'poor'
    WHEN visibility_m < 8000 THEN 'reduced'
    ELSE 'good'
END"""


def enrich_incidents_with_weather(
    reports: DataFrame, links: DataFrame, observations: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return every valid incident, linked or not, with `extra_columns` and decoded weather."""
    is_in_period = F.col("raw_incidented_at") > timestamp_ntz_lit(PERIOD_START)
    incidents = with_station_id(
        get_valid_incidents(reports, *extra_columns), links, "left"
    ).withColumn("meteostation_id", F.when(is_in_period, F.col("meteostation_id")))
    matched = with_earliest_observation(
        materialize(with_window(incidents)), observations
    )
    weather_columns = ["observation.observed_at", *parse_all_measures("observation")]
    return matched.select(*incidents.columns, *weather_columns)


def exposure_hours(
    reports: DataFrame, links: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return each observed hour of a linked station with weather and `strike_count` (0 if none)."""
    links = materialize(links)
    strike_counts = (
        build_weather_requests(reports, links)
        .withColumnRenamed("meteostation_id", "station")
        .groupBy("station", floor_to_hour("raw_incidented_at").alias("hour_at"))
        .agg(F.count("*").alias("strike_count"))
    )
    hourly_weather = station_hours(filter_to_linked_stations(observations, links))
    return hourly_weather.join(strike_counts, ["station", "hour_at"], "left").fillna(
        {"strike_count": 0}
    )


def compute_strike_rates(exposure: DataFrame) -> DataFrame:
    """Compute strikes per 1000 `exposure_hours` for each wind and visibility class."""
    class_exprs = (
        f"{WIND_CLASS_SQL} AS wind_class",
        f"{VISIBILITY_CLASS_SQL} AS visibility_class",
    )
    return (
        exposure.groupBy(*map(F.expr, class_exprs))
        .agg(
            F.count("*").alias("station_hours"),
            F.sum("strike_count").alias("strike_count"),
        )
        .selectExpr(
            "*", "1000 * strike_count / station_hours AS strikes_per_1000_hours"
        )
    )


def crosstab_sky_and_ceiling(requests: DataFrame, observations: DataFrame) -> DataFrame:
    """Cross-tabulate each request's reported `sky` against its matched observation's ceiling."""
    observed_ceiling_sql = f"if(observation IS NULL, 'no_observation', {CEILING_CLASS_SQL}) AS observed_ceiling"
    return (
        with_earliest_observation(requests, observations)
        .withColumn("ceiling_m", measure("ceiling_m", "observation"))
        .groupBy(
            F.expr(f"{REPORTED_SKY_SQL} AS reported_sky"), F.expr(observed_ceiling_sql)
        )
        .agg(F.count("*").alias("request_count"))
        .selectExpr(
            "*",
            "request_count / sum(request_count) OVER (PARTITION BY reported_sky) AS sky_share",
        )
    )


def strike_weather_mart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish every valid report with its aircraft, animal, damage and decoded weather."""
    data = Dataset(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    detail_columns = (
        "aircraft",
        "phase_of_flight",
        "species_id",
        "indicated_damage",
        "cost_repairs",
    )
    mart = enrich_incidents_with_weather(
        data.reports, build_dataset_links(data), data.observations, *detail_columns
    )
    return warehouse.strike_weather.replace(mart)


def strike_rate_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the strike rate over observed hours, by wind and visibility class."""
    data = Dataset(spark, data_dir)
    return compute_strike_rates(
        exposure_hours(data.reports, build_dataset_links(data), data.observations)
    )


def reported_sky_vs_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the enrichment by comparing the reported sky condition with the measured ceiling."""
    data = Dataset(spark, data_dir)
    return crosstab_sky_and_ceiling(
        build_dataset_requests(data, "sky"), data.observations
    )
