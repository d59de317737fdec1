"""Station data quality checks: reporting gaps, position changes and temperature outliers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingweather.functions.distance import GREAT_CIRCLE_KM, Position
from wingweather.functions.times import seconds_between
from wingweather.operators.joins import join_aggregated, salted_join, apply_bloom_filter
from wingweather.operators.nearest import Points
from wingweather.operators.radius import RadiusNeighbourhoods
from wingweather.operators.ranking import top_per_group
from wingweather.operators.sequences import find_gaps, collapse_value_runs
from wingweather.operators.sizing import repartition_by_size
from wingweather.plans.observations import HAS_STATION_AND_TIME, decoded
from wingweather.plans.stations import (
    HAS_NONZERO_POSITION,
    STATION_POSITION,
    get_stations_with_coordinates,
    get_usable_stations,
)
from wingweather.sources.dataset import Dataset
from wingweather.sources.scratch import materialize

_OBSERVED_POSITION = Position("latitude", "longitude")
_HOURS = range(24)
# Memory footprint of one histogram bin, in values, across all of a task's sorts and hash tables.
_VALUES_PER_BIN = 20


def find_reporting_gaps(
    observations: DataFrame, gap_threshold: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Return one row per gap longer than `gap_threshold` between a station's consecutive records."""
    gaps = find_gaps(
        observations.filter(HAS_STATION_AND_TIME),
        ["station"],
        "observed_at",
        gap_threshold,
    )
    return gaps.withColumn("gap_seconds", seconds_between("last_before", "first_after"))


def build_position_history(observations: DataFrame) -> DataFrame:
    """Return one row per interval in which a station's position was unchanged.

    Returning to an earlier position starts a new interval.
    """
    positions = (
        observations.dropna(subset=["station", "observed_at", *_OBSERVED_POSITION])
        .groupBy("station", "observed_at")
        .agg(F.expr("min(struct(latitude, longitude)) AS position"))
    )
    intervals = collapse_value_runs(positions, ["station"], "observed_at", "position")
    return intervals.select(
        "station", "valid_from", "valid_to", "position.*", "time_count"
    )


def find_catalog_mismatches(
    catalog: DataFrame, observations: DataFrame, tolerance_km: float = 1.0
) -> DataFrame:
    """Find reporting stations whose catalogue position is missing or far from their latest one.

    `distance_km` is the distance from the latest observed position to the station's closest
    catalogue position, or null if the catalogue has none.
    """
    observed_positions = observations.dropna(
        subset=["station", "observed_at", *_OBSERVED_POSITION]
    )
    latest_positions = top_per_group(
        observed_positions, ["station"], ["observed_at DESC", *_OBSERVED_POSITION]
    )
    catalog_positions = get_stations_with_coordinates(catalog).selectExpr(
        "meteostation_id AS station", *STATION_POSITION
    )
    return (
        join_aggregated(catalog_positions, latest_positions, "station", "right")
        .groupBy("station", "observed_at", *_OBSERVED_POSITION)
        .agg(
            F.min(GREAT_CIRCLE_KM(_OBSERVED_POSITION, STATION_POSITION)).alias(
                "distance_km"
            )
        )
        .filter(f"distance_km IS NULL OR distance_km > {tolerance_km}D")
        .selectExpr("*", "if(distance_km IS NULL, 'unlocated', 'elsewhere') AS finding")
    )


def compare_neighbour_temperatures(
    stations: DataFrame,
    observations: DataFrame,
    radius_km: float = 25.0,
    tolerance_c: float = 5.0,
) -> DataFrame:
    """Compare each station's hourly temperature with the lower median of its neighbours'.

    An hour is compared only if at least two neighbours have a value. To avoid a pairwise join,
    each part of a neighbourhood is pre-aggregated into a temperature histogram in tenths of a
    degree. Data is shuffled as daily rows and exploded into hours only within a task.
    """
    daily_temps = materialize(_collect_daily_temperatures(observations))
    reporting_ids = daily_temps.selectExpr("id AS meteostation_id").distinct()
    positions = (
        stations.filter(f"meteostation_id IS NOT NULL AND {HAS_NONZERO_POSITION}")
        .join(reporting_ids, "meteostation_id", "left_semi")
        .groupBy("meteostation_id")
        .agg(F.expr("min(struct(lat, lon)) AS position"))
        .select("meteostation_id", "position.*")
    )
    neighbourhoods = RadiusNeighbourhoods(
        Points(positions, "meteostation_id", STATION_POSITION), radius_km
    )
    histograms = materialize(_build_neighbour_histograms(daily_temps, neighbourhoods))
    value_count = (
        histograms.agg(F.sum(F.size("bins"))).first()[0] or 0
    ) * _VALUES_PER_BIN
    histograms, daily_temps = (
        repartition_by_size(df, ["id", "day"], value_count)
        for df in (histograms, daily_temps)
    )

    # A station belongs to its own neighbourhood, so subtract its own reading from the counts.
    hour_partition = "PARTITION BY id, day, hour"
    median_differences = (
        histograms.join(daily_temps, ["id", "day"])
        .selectExpr("id", "day", "hourly", "inline(bins)")
        .selectExpr("id", "day", "hour", "tenths", "count", "hourly[hour] AS own")
        .filter("own IS NOT NULL")
        .selectExpr(
            "*",
            f"sum(count) OVER ({hour_partition} ORDER BY tenths) - int(own <= tenths) AS at_or_below",
            f"sum(count) OVER ({hour_partition}) - 1 AS neighbours",
        )
        .filter("neighbours >= 2 AND 2 * at_or_below >= neighbours")
        .groupBy("id", "day", "hour")
        .agg(F.expr("max(own - tenths) AS difference"))
    )
    return median_differences.groupBy(F.col("id").alias("station")).agg(
        F.count("*").alias("hours_compared"),
        F.count_if(F.abs("difference") > round(tolerance_c * 10)).alias("hours_off"),
        F.expr("sum(difference) / count(*) / 10 AS mean_difference_c"),
    )


def _collect_daily_temperatures(observations: DataFrame) -> DataFrame:
    """Return one row per station `id` and `day`, with an `hourly` array of maximum temperatures.

    Values are in tenths of a degree, and null for hours without a reading.
    """
    readings = decoded(observations).selectExpr(
        "station AS id",
        "date(observed_at) AS day",
        "hour(observed_at) AS hour",
        "int(rint(temp_c * 10)) AS tenths",
    )
    hourly_max_sql = ", ".join(
        f"max(if(hour = {hour}, tenths, NULL))" for hour in _HOURS
    )
    return readings.groupBy("id", "day").agg(
        F.expr(f"array({hourly_max_sql}) AS hourly")
    )


def _build_neighbour_histograms(
    daily_temps: DataFrame, neighbourhoods: RadiusNeighbourhoods
) -> DataFrame:
    """Return a histogram per `id`, `day` and neighbourhood part.

    `bins` is an array of (`hour`, `tenths`, `count`) structs.
    """
    join_keys = ["day", "part"]
    member_temps = materialize(
        daily_temps.join(neighbourhoods.members, "id").drop("id")
    )
    row_count = member_temps.count()
    value_count = row_count * len(_HOURS) * _VALUES_PER_BIN
    histograms = (
        repartition_by_size(member_temps, join_keys, value_count)
        .selectExpr(*join_keys, "posexplode(hourly) AS (hour, tenths)")
        .filter("tenths IS NOT NULL")
        .groupBy(*join_keys, "hour", "tenths")
        .count()
        .groupBy(join_keys)
        .agg(F.expr("sort_array(collect_list(struct(hour, tenths, count))) AS bins"))
    )
    lookups = salted_join(
        daily_temps.select("id", "day"), neighbourhoods.parts, "id", "day"
    )
    filtered_lookups = repartition_by_size(
        apply_bloom_filter(lookups, member_temps.select(join_keys), row_count),
        join_keys,
        value_count,
    )
    return filtered_lookups.join(histograms.hint("merge"), join_keys).drop("part")


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of more than three hours in which a station did not report."""
    return find_reporting_gaps(Dataset(spark, data_dir).observations)


def station_position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's observed position history. A station that moved may need new links."""
    return build_position_history(Dataset(spark, data_dir).observations)


def misplaced_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations whose observed position contradicts the catalogue used to build all links."""
    data = Dataset(spark, data_dir)
    return find_catalog_mismatches(data.catalog, data.observations)


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each station's temperatures deviate from those of stations within 25 km."""
    data = Dataset(spark, data_dir)
    return compare_neighbour_temperatures(
        get_usable_stations(data.catalog), data.observations
    )
