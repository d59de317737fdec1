"""Update airport-station links and backfill the affected weather when stations change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingweather import schemas
from wingweather.operators.joins import join_aggregated
from wingweather.plans.enrichment import enrich_end_to_end, enriched_rows
from wingweather.plans.incidents import get_valid_incidents
from wingweather.plans.links import nearest_links, with_station_id
from wingweather.plans.period import PERIOD_START
from wingweather.plans.requests import filter_after_watermark, with_window
from wingweather.plans.stations import get_usable_stations
from wingweather.sources import archive
from wingweather.sources.csv_files import CATALOG_CSV
from wingweather.sources.dataset import Dataset
from wingweather.sources.scratch import materialize
from wingweather.sources.warehouse import Warehouse

# Required columns: a catalog file without them is rejected.
CORE_HEADERS = ("USAF", "WBAN", "LAT", "LON", "END")

_INCIDENT_COLUMNS = ["index_nr", "raw_incidented_at"]


def read_catalog_files(files: DataFrame) -> DataFrame:
    """Parse stations from (`file_name`, `body`) rows, using each file's own header."""
    headers = [CATALOG_CSV.names_of(column)[0] for column in schemas.CATALOG.names]
    return archive.read_columns(files, headers, schemas.CATALOG, CORE_HEADERS).drop(
        "file_name"
    )


def with_latest_position(stations: DataFrame, observations: DataFrame) -> DataFrame:
    """Use the latest observed position for stations whose first and last positions differ."""
    position_expr = "struct(latitude AS lat, longitude AS lon) AS place"
    latest_first_key = "TIMESTAMP_NTZ '1970-01-01 00:00:00' - observed_at"
    moved_stations = (
        observations.dropna(subset=["station", "observed_at", "latitude", "longitude"])
        .groupBy(F.col("station").alias("meteostation_id"))
        .agg(
            F.expr(f"min(struct(observed_at, {position_expr})).place AS began"),
            F.expr(f"min(struct({latest_first_key}, {position_expr})).place AS ended"),
        )
        .filter("began != ended")
    )
    coordinates = {axis: F.coalesce(f"ended.{axis}", axis) for axis in ("lat", "lon")}
    updated = join_aggregated(
        stations, moved_stations, "meteostation_id", "left"
    ).withColumns(coordinates)
    return updated.select(stations.columns)


def detect_link_changes(
    stored_links: DataFrame, reports: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return the new link, `old_station` and `change_kind` for each airport with a stale link.

    `change_kind` is `relinked` if the airport now has a different station or none, and `moved` if
    the same station has new coordinates.
    """
    old_links = stored_links.selectExpr(
        "airport_id",
        "meteostation_id old_station",
        "station_lat old_lat",
        "station_lon old_lon",
    )
    change_kind = """CASE
        WHEN NOT meteostation_id <=> old_station THEN 'relinked'
        WHEN station_lat != old_lat OR station_lon != old_lon THEN 'moved'
    END AS change_kind"""
    joined = old_links.join(nearest_links(reports, stations), "airport_id", "left")
    changes = joined.selectExpr(*schemas.LINKS.names, "old_station", change_kind)
    return changes.filter("change_kind IS NOT NULL")


def relink(
    files: DataFrame, observations: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Load a new catalog from `files` and update the affected links and enriched rows.

    Returns the changed airports and, for relinked ones, their incidents with the new weather.
    Links are written last, so a retry after an earlier failure detects the same changes.
    """
    warehouse.rejected_files.append(
        archive.rejected_files(files, CORE_HEADERS), "catalog"
    )
    stations = with_latest_position(
        get_usable_stations(read_catalog_files(files)), observations
    )
    reports = warehouse.reports.read()
    stored_links = warehouse.links.read()
    changes = detect_link_changes(
        stored_links, reports, warehouse.stations.replace(stations)
    )
    run_no = (stored_links.agg(F.max("run_no")).first()[0] or 0) + 1
    changes = materialize(changes.withColumn("run_no", F.lit(run_no)))

    def apply_link_changes(links: DataFrame) -> DataFrame:
        new_links = changes.filter("meteostation_id IS NOT NULL").select(links.columns)
        return links.join(changes, "airport_id", "left_anti").unionByName(new_links)

    incidents = filter_after_watermark(get_valid_incidents(reports), PERIOD_START)
    relinked = changes.filter("change_kind = 'relinked'")
    affected = materialize(incidents.join(relinked, "airport_id", "left_semi"))
    # Enriched rows have no airport ID, so recompute every row with an affected number and time.
    keys = affected.select(_INCIDENT_COLUMNS)
    linked = with_station_id(
        incidents.join(keys, _INCIDENT_COLUMNS, "left_semi"),
        apply_link_changes(stored_links),
    )
    recomputed = materialize(enriched_rows(with_window(linked), observations))

    enriched_table = warehouse.incident_weather
    if not affected.isEmpty():
        enriched_table.revise(
            enriched_table.batches_with(keys),
            lambda df: df.join(keys, _INCIDENT_COLUMNS, "left_anti").unionByName(
                recomputed, True
            ),
        )
    if not changes.isEmpty():
        warehouse.links.revise(apply_link_changes)

    join_keys = ["meteostation_id", "raw_incidented_at"]
    weather = recomputed.select(*join_keys, "observed_at", "tmp").distinct()
    result = join_aggregated(
        changes.join(affected, "airport_id", "left"), weather, join_keys, "left"
    )
    return result.selectExpr(
        "airport_id",
        "change_kind",
        "old_station",
        "meteostation_id AS new_station",
        "station_lat",
        "station_lon",
        *_INCIDENT_COLUMNS,
        "observed_at",
        "tmp",
    )


def relink_changed_airports(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update the links and weather invalidated by a newer catalog or a relocated station.

    If the warehouse has no enrichment run yet, an initial one is done first with the older catalog.
    """
    data = Dataset(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    if not warehouse.incident_weather.batches():
        enrich_end_to_end(spark, data_dir, warehouse)
    files = data.catalog_files.selectExpr("'catalog-' || file_id AS file_name", "body")
    return relink(files, data.observations, warehouse)
