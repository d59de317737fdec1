"""Link each airport to a nearby weather station.

Airports are derived from the reports, and one airport ID may appear at several positions, called
*sites*. The distance from an airport to a station is the minimum over all pairs of their positions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingweather import schemas
from wingweather.functions.distance import (
    GREAT_CIRCLE_KM,
    LINK_DISTANCE,
    Metric,
    Position,
)
from wingweather.operators.joins import (
    join_aggregated,
    salted_join,
    with_group_aggregates,
)
from wingweather.operators.nearest import (
    RangeOverlap,
    Points,
    QueryPoints,
    ApproximationTolerance,
    nearest_join,
    neighbour_cell_pairs,
)
from wingweather.operators.ranking import add_global_row_number
from wingweather.plans.incidents import filter_entered_before, get_valid_incidents
from wingweather.plans.period import PERIOD_START
from wingweather.plans.stations import get_usable_stations
from wingweather.session import run_concurrently
from wingweather.sources.dataset import Dataset
from wingweather.sources.scratch import materialize
from wingweather.sources.warehouse import Warehouse

SITE_POSITION = Position("air_lat", "air_lon")
CANDIDATE_POSITION = Position("station_lat", "station_lon")

# Half-width of the latitude band used by `banded_links`.
BAND_RADIANS = 0.02

# Most airports have a station within this many degrees.
CLOSE_DEGREES = 0.5


def get_report_sites(reports: DataFrame) -> DataFrame:
    """Return one row per site, with its `report_count`."""
    return (
        reports.selectExpr("airport_id", "latitude AS air_lat", "longitude AS air_lon")
        .dropna()
        .groupBy("airport_id", *SITE_POSITION)
        .agg(F.expr("count(*) AS report_count"))
    )


def build_site_probes(reports: DataFrame) -> QueryPoints:
    return QueryPoints(
        get_report_sites(reports).drop("report_count"), ["airport_id"], SITE_POSITION
    )


def build_station_targets(stations: DataFrame, *extra_exprs: str) -> Points:
    """Build search targets from usable stations with a non-null ID, adding `extra_exprs` columns."""
    station_positions = stations.filter("meteostation_id IS NOT NULL").selectExpr(
        "meteostation_id", "lat AS station_lat", "lon AS station_lon", *extra_exprs
    )
    return Points(station_positions, "meteostation_id", CANDIDATE_POSITION)


def nearest_links(
    reports: DataFrame,
    stations: DataFrame,
    metric: Metric = LINK_DISTANCE,
    count: int = 1,
) -> DataFrame:
    """Return each airport's `count` nearest stations, at any distance, as `schemas.LINKS`."""
    links = nearest_join(
        build_site_probes(reports), build_station_targets(stations), metric, count=count
    )
    return links.selectExpr(schemas.LINKS.names)


def banded_links(
    reports: DataFrame,
    stations: DataFrame,
    band_radians: float = BAND_RADIANS,
    metric: Metric = LINK_DISTANCE,
) -> DataFrame:
    """Return each airport's nearest station within a latitude band, omitting airports with none.

    This is a separate matching rule, not an optimization of `nearest_links`: a distant station
    inside the band is chosen over a closer one just outside it.
    """
    sites = build_site_probes(reports)
    probes = sites._replace(
        rows=sites.rows.selectExpr("*", "radians(air_lat) AS level")
    )
    targets = build_station_targets(
        stations,
        f"radians(lat) - {band_radians}D AS south",
        f"radians(lat) + {band_radians}D AS north",
    )
    in_band = RangeOverlap("level", "level", "south", "north")
    return nearest_join(probes, targets, metric, allowed=in_band).selectExpr(
        schemas.LINKS.names
    )


def build_daily_links(
    reports: DataFrame, stations: DataFrame, few_sites: int = 16
) -> DataFrame:
    """Return the nearest station in service for each airport and incident day.

    Searching per site and day would produce a large cross product at busy airports, so airports
    with more than `few_sites` sites are searched in blocks of days. The nearest station active
    during a block resolves the days on which it is in service; the remaining days are retried with
    smaller blocks.
    """
    # No incident precedes the period, so clamp earlier or null service start dates to its start.
    opened_sql = f"greatest(date(begin_at), DATE '{PERIOD_START.date()}') AS opened"
    targets = build_station_targets(stations, opened_sql, "date(end_at) AS closed")
    in_service = RangeOverlap("first_day", "last_day", "opened", "closed")

    sites = build_site_probes(reports).rows
    block_keys = ["airport_id", "block"]
    incident_days = get_valid_incidents(reports).selectExpr(
        "airport_id", "date(raw_incidented_at) incident_day"
    )
    many_sites_flags = sites.groupBy("airport_id").agg(
        F.expr(f"count(*) > {few_sites} AS sprawls")
    )
    pending = join_aggregated(incident_days.distinct(), many_sites_flags, "airport_id")
    resolved_parts = []
    for block_days in (4096, 512, 64, 8, 1):
        block_id = F.expr(f"unix_date(incident_day) DIV if(sprawls, {block_days}, 1)")
        with_block = pending.withColumn("block", block_id)
        date_ranges = with_block.groupBy(block_keys).agg(
            F.min("incident_day").alias("first_day"),
            F.max("incident_day").alias("last_day"),
        )
        probes = QueryPoints(
            salted_join(date_ranges, sites, "airport_id", "block"),
            block_keys,
            SITE_POSITION,
        )
        nearest = nearest_join(probes, targets, LINK_DISTANCE, allowed=in_service)
        candidates = materialize(with_block.join(nearest, block_keys, "left"))
        out_of_service = F.expr("(incident_day NOT BETWEEN opened AND closed) IS TRUE")
        resolved_parts.append(candidates.filter(~out_of_service))
        pending = candidates.filter(out_of_service).select(pending.columns)
        if pending.isEmpty():
            break
    links = reduce(DataFrame.unionByName, resolved_parts)
    return links.select("airport_id", "incident_day", "meteostation_id", "distance")


def build_approximate_links(
    reports: DataFrame,
    stations: DataFrame,
    factor: float = 1.5,
    exact_percent: int = 90,
    close_degrees: float = CLOSE_DEGREES,
) -> DataFrame:
    """Link each airport to a station at most `factor` times as far away as its nearest one.

    Links are exact for at least `exact_percent` percent of airports. One join against adjacent grid
    cells resolves most airports with only a few candidate pairs each. The rest go through a single
    hierarchical grid search. There, the most remote airports, up to the allowed number of inexact
    links, accept any station that the cells' representative points prove to be within `factor` of
    the optimum.
    """
    sites = build_site_probes(reports)
    targets = build_station_targets(stations)
    best_match_sql = "min(struct(distance, meteostation_id)) FILTER (WHERE distance IS NOT NULL) AS best"
    airports = materialize(
        neighbour_cell_pairs(sites, targets, LINK_DISTANCE, close_degrees)
        .groupBy("airport_id")
        .agg(F.expr(best_match_sql), F.min("sure_within").alias("sure_within"))
        .selectExpr(
            "airport_id", "best.*", "(best.distance <= sure_within) IS TRUE AS settled"
        )
    )
    max_inexact = airports.count() * (100 - exact_percent) // 100
    unresolved = airports.filter("NOT settled").selectExpr(
        "airport_id", "-distance AS closeness"
    )
    ranked = add_global_row_number(unresolved, ["closeness", "airport_id"], "place")
    probes = sites._replace(
        rows=sites.rows.join(ranked.drop("closeness"), "airport_id")
    )
    tolerance = ApproximationTolerance(factor, condition=f"place < {max_inexact}")

    columns = ["airport_id", "meteostation_id", "distance"]
    remote_links = nearest_join(probes, targets, LINK_DISTANCE, slack=tolerance).select(
        columns
    )
    return airports.filter("settled").select(columns).unionByName(remote_links)


def build_missing_links(
    reports: DataFrame, stations: DataFrame, existing_links: DataFrame
) -> DataFrame:
    """Build links for airports missing from `existing_links`, tagged with the next `run_no`."""
    last_run = existing_links.agg(F.max("run_no")).first()[0] or 0
    sites = build_site_probes(reports)
    unlinked = sites._replace(
        rows=sites.rows.join(existing_links, "airport_id", "left_anti")
    )
    links = nearest_join(unlinked, build_station_targets(stations), LINK_DISTANCE)
    return links.selectExpr(*schemas.LINKS.names, f"{last_run + 1} AS run_no")


def append_new_links(
    reports: DataFrame, stations: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Append links for new airports and return the table. Existing links are never updated."""
    return warehouse.links.insert(
        build_missing_links(reports, stations, warehouse.links.read())
    )


def with_station_id(df: DataFrame, links: DataFrame, how: str = "inner") -> DataFrame:
    """Add the `meteostation_id` of each row's airport; `how="left"` keeps unlinked rows."""
    return join_aggregated(
        df, links.selectExpr("airport_id", "meteostation_id"), "airport_id", how
    )


def get_linked_stations(links: DataFrame) -> DataFrame:
    """Return one row per linked station, with its `airport_count`."""
    return links.groupBy("meteostation_id").agg(F.expr("count(*) AS airport_count"))


def build_dataset_links(data: Dataset) -> DataFrame:
    """Link every airport in the dataset to its nearest usable station."""
    return nearest_links(data.reports, get_usable_stations(data.catalog))


def overwrite_links(links: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the link table with `links` as run 1, and return the stored links."""
    return warehouse.links.replace(links.withColumn("run_no", F.lit(1))).drop("run_no")


def airport_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's distinct positions, with `site_count` to identify those with several."""
    sites = get_report_sites(Dataset(spark, data_dir).reports)
    return with_group_aggregates(
        sites, ["airport_id"], F.count("*").alias("site_count")
    )


def link_nearest_station(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the link table with each airport's nearest usable station."""
    return overwrite_links(
        build_dataset_links(Dataset(spark, data_dir)),
        warehouse or Warehouse.scratch(spark),
    )


def link_nearest_station_banded(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the link table with each airport's nearest station within its latitude band."""
    data = Dataset(spark, data_dir)
    links = banded_links(data.reports, get_usable_stations(data.catalog))
    return overwrite_links(links, warehouse or Warehouse.scratch(spark))


def link_new_airports(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    earlier_runs: Sequence[str] = ("2022-01-01",),
) -> DataFrame:
    """Build the link table incrementally, replaying one run per `earlier_runs` date and one today.

    Each run reads the reports entered before its date and links only new airports.
    """
    data = Dataset(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    stations = get_usable_stations(data.catalog)
    for run_date in (*earlier_runs, None):
        append_new_links(
            filter_entered_before(data.reports, run_date), stations, warehouse
        )
    return warehouse.links.read()


def linked_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations linked to an airport, the only ones whose observations are needed."""
    return get_linked_stations(build_dataset_links(Dataset(spark, data_dir)))


def rank_nearest_stations(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Rank each airport's nearest stations, to provide fallbacks when the first has no data."""
    data = Dataset(spark, data_dir)
    ranked = nearest_links(data.reports, get_usable_stations(data.catalog), count=count)
    return ranked.select("airport_id", "rn", "meteostation_id", "distance")


def link_great_circle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link airports by great-circle distance, which stays accurate near the poles and date line."""
    data = Dataset(spark, data_dir)
    links = nearest_links(
        data.reports, get_usable_stations(data.catalog), GREAT_CIRCLE_KM
    )
    return links.withColumnRenamed("distance", "distance_km").drop("rn")


def link_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the plain, banded and great-circle links for each airport, with its report count."""
    data = Dataset(spark, data_dir)
    reports = data.reports
    stations = get_usable_stations(data.catalog)
    plain, banded, great_circle = run_concurrently(
        spark,
        lambda: materialize(nearest_links(reports, stations)),
        lambda: materialize(banded_links(reports, stations)),
        lambda: materialize(nearest_links(reports, stations, GREAT_CIRCLE_KM)),
    )
    banded = banded.selectExpr("airport_id", "meteostation_id AS banded_station")
    great_circle = great_circle.selectExpr(
        "airport_id", "meteostation_id sphere_station", "distance sphere_km"
    )
    report_counts = reports.groupBy("airport_id").agg(
        F.count("*").alias("report_count")
    )
    return (
        plain.join(banded, "airport_id", "left")
        .join(great_circle, "airport_id")
        .join(report_counts, "airport_id")
        .selectExpr(
            "airport_id",
            "meteostation_id AS plain_station",
            "banded_station",
            "sphere_station",
            "meteostation_id <=> banded_station AND meteostation_id = sphere_station AS all_agree",
            f"{GREAT_CIRCLE_KM.between(SITE_POSITION, CANDIDATE_POSITION)} AS plain_km",
            "sphere_km",
            "report_count",
        )
    )


def link_open_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each airport and incident day to the nearest station in service on that day."""
    data = Dataset(spark, data_dir)
    return build_daily_links(data.reports, get_usable_stations(data.catalog))


def approx_link_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each airport to a station within 1.5x the nearest distance; at least 90% are exact."""
    data = Dataset(spark, data_dir)
    return build_approximate_links(data.reports, get_usable_stations(data.catalog))


def remote_airports(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    beyond_km: float = 50.0,
) -> DataFrame:
    """Return airports over `beyond_km` from their stored station, too far for reliable weather."""
    data = Dataset(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    append_new_links(data.reports, get_usable_stations(data.catalog), warehouse)
    distance_sql = GREAT_CIRCLE_KM.between(SITE_POSITION, CANDIDATE_POSITION)
    return warehouse.sql(
        f"SELECT airport_id, meteostation_id, {distance_sql} AS distance_km "
        f"FROM {{links}} WHERE {distance_sql} > :beyond_km",
        beyond_km=beyond_km,
    )
