"""Radius queries around airports: nearby stations, station coverage and strike hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingweather.operators.components import connected_components
from wingweather.operators.nearest import Points
from wingweather.operators.radius import (
    RadiusNeighbourhoods,
    radius_join,
    deduplicate_centres,
)
from wingweather.operators.set_cover import greedy_cover
from wingweather.plans.links import (
    SITE_POSITION,
    get_report_sites,
    build_station_targets,
)
from wingweather.plans.stations import get_usable_stations
from wingweather.sources.dataset import Dataset
from wingweather.sources.scratch import materialize

NEARBY_RADIUS_KM = 25.0


def find_nearby_stations(
    reports: DataFrame, stations: DataFrame, radius_km: float = NEARBY_RADIUS_KM
) -> DataFrame:
    """Return one row per airport-station pair within the radius, with its minimum `distance_km`."""
    airports = Points(get_report_sites(reports), "airport_id", SITE_POSITION)
    return radius_join(airports, build_station_targets(stations), radius_km)


def select_covering_stations(
    reports: DataFrame, stations: DataFrame, radius_km: float = NEARBY_RADIUS_KM
) -> DataFrame:
    """Pick one `find_nearby_stations` row per airport by greedy set cover, to use few stations."""
    airports = Points(get_report_sites(reports), "airport_id", SITE_POSITION)
    candidates = deduplicate_centres(
        build_station_targets(stations), airports, radius_km
    )
    return greedy_cover(
        radius_join(airports, candidates, radius_km), "airport_id", "meteostation_id"
    )


def cluster_hotspots(
    reports: DataFrame, radius_km: float = NEARBY_RADIUS_KM, core_reports: int = 50
) -> DataFrame:
    """Cluster airports by report density, as in DBSCAN with weighted points.

    An airport is `core` if at least `core_reports` reports lie within the radius. Neighbouring core
    airports form a hotspot, and any other airport within the radius of one is a `border` point.
    """
    busiest_site_sql = "min(struct(-report_count AS rank, air_lat, air_lon)) AS site"
    airports = materialize(
        get_report_sites(reports)
        .groupBy(F.col("airport_id").alias("id"))
        .agg(F.expr(busiest_site_sql), F.sum("report_count").alias("value"))
        .select("id", "value", "site.air_lat", "site.air_lon")
    )
    neighbourhoods = RadiusNeighbourhoods(
        Points(airports, "id", SITE_POSITION), radius_km
    )
    density = materialize(
        neighbourhoods.aggregate(airports.select("id", "value"), F.sum)
    )
    core_airports = density.filter(F.col("value") >= core_reports).select("id")
    clusters = connected_components(
        core_airports, neighbourhoods.edges(among=core_airports)
    )
    hotspot_assignments = neighbourhoods.aggregate(
        clusters.selectExpr("id", "component AS value"), F.min
    )
    site_role_sql = f"""CASE
        WHEN nearby_reports >= {core_reports} THEN 'core'
        WHEN hotspot_id IS NOT NULL THEN 'border'
        ELSE 'outside'
    END"""
    return (
        density.toDF("airport_id", "nearby_reports")
        .join(
            hotspot_assignments.toDF("airport_id", "hotspot_id"), "airport_id", "left"
        )
        .selectExpr(
            "airport_id",
            "nearby_reports",
            f"{site_role_sql} AS site_role",
            "hotspot_id",
        )
    )


def stations_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every usable station within 25 km of each airport."""
    data = Dataset(spark, data_dir)
    return find_nearby_stations(data.reports, get_usable_stations(data.catalog))


def covering_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small station set covering the airports within 25 km, to reduce weather downloads."""
    data = Dataset(spark, data_dir)
    return select_covering_stations(data.reports, get_usable_stations(data.catalog))


def strike_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster neighbouring airports in regions of high strike density into hotspots."""
    return cluster_hotspots(Dataset(spark, data_dir).reports)
