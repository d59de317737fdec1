"""Clean the station catalogue and group co-located stations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingweather import schemas
from wingweather.functions.distance import Position
from wingweather.functions.names import station_id
from wingweather.functions.parsing import parse_compact_date
from wingweather.functions.times import timestamp_ntz_lit
from wingweather.operators.components import connected_components
from wingweather.operators.nearest import Points
from wingweather.operators.radius import RadiusNeighbourhoods
from wingweather.plans.period import PERIOD_START
from wingweather.sources.dataset import Dataset

STATION_POSITION = Position("lat", "lon")

# The catalogue uses (0, 0) as a placeholder for an unknown position.
HAS_NONZERO_POSITION = "NOT (lat = 0 AND lon = 0)"


def get_stations_with_coordinates(catalog: DataFrame) -> DataFrame:
    """Return catalogue rows that have coordinates, adding the station id and service timestamps."""
    derived_columns = {
        "meteostation_id": station_id("usaf", "wban"),
        "begin_at": parse_compact_date("begin_date"),
        "end_at": parse_compact_date("end_date"),
    }
    stations = catalog.dropna(subset=["lat", "lon"])
    return stations.withColumns(derived_columns).selectExpr(schemas.STATIONS.names)


def get_usable_stations(
    catalog: DataFrame, min_end_date: datetime = PERIOD_START
) -> DataFrame:
    """Return stations with coordinates whose service ended on or after `min_end_date`."""
    return get_stations_with_coordinates(catalog).filter(
        F.col("end_at") >= timestamp_ntz_lit(min_end_date)
    )


def group_colocated_stations(catalog: DataFrame, radius_km: float = 3.0) -> DataFrame:
    """Group stations, active or closed, into connected components with edges up to `radius_km`."""
    stations = get_stations_with_coordinates(catalog).filter(
        f"meteostation_id IS NOT NULL AND {HAS_NONZERO_POSITION}"
    )
    neighbourhoods = RadiusNeighbourhoods(
        Points(stations, "meteostation_id", STATION_POSITION), radius_km
    )
    groups = connected_components(
        stations.select("meteostation_id").distinct(), neighbourhoods.edges()
    )
    return groups.toDF("meteostation_id", "group_id", "group_size")


def clean_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations that have coordinates and had not closed before `PERIOD_START`."""
    return get_usable_stations(Dataset(spark, data_dir).catalog)


def colocated_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group co-located catalogue entries, such as a site's successive station ids."""
    return group_colocated_stations(Dataset(spark, data_dir).catalog)
