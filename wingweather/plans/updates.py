"""Incremental updates that maintain one current weather row per report as deliveries arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingweather import schemas
from wingweather.functions.times import add_interval_sql
from wingweather.operators.temporal import TimeSeries, prefilter_readings
from wingweather.plans.deliveries import (
    parse_and_quarantine_records,
    newest_exported,
    get_latest_versions,
    with_deliveries,
)
from wingweather.plans.enrichment import enriched_rows
from wingweather.plans.links import append_new_links, nearest_links, overwrite_links
from wingweather.plans.matching import with_earliest_observation
from wingweather.plans.observations import merge_revisions, write_compacted_observations
from wingweather.plans.requests import HALF_WINDOW, build_weather_requests
from wingweather.plans.stations import get_usable_stations
from wingweather.session import run_concurrently
from wingweather.sources import archive
from wingweather.sources.dataset import Dataset
from wingweather.sources.scratch import materialize
from wingweather.sources.warehouse import Warehouse

_CHANGE_KIND_SQL = """CASE
    WHEN new IS NULL THEN 'withdrawn'
    WHEN old IS NULL THEN 'inserted'
    WHEN old.meteostation_id != new.meteostation_id
        OR old.raw_incidented_at != new.raw_incidented_at THEN 'replanned'
    WHEN old.json_data != new.json_data THEN 'revised'
END"""


def write_baseline(data: Dataset, warehouse: Warehouse) -> None:
    """Run the initial full load of stations, links, reports, observations and enriched weather."""
    stations = warehouse.stations.replace(get_usable_stations(data.catalog))
    reports, links, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.current_reports.replace_grouped(
            data.reports, newest_exported
        ),
        lambda: overwrite_links(nearest_links(data.reports, stations), warehouse),
        lambda: write_compacted_observations(data.observations, warehouse),
    )
    # The upsert is atomic, so a non-empty `current_weather` means the baseline is complete.
    enriched = materialize(
        enriched_rows(build_weather_requests(reports, links), data.observations)
    )
    warehouse.current_weather.upsert(enriched, ["index_nr"])


def update(
    exports: DataFrame, archive_files: DataFrame, warehouse: Warehouse, update_id: str
) -> DataFrame:
    """Apply delivered reports and archive files, and return the weather of all current reports.

    `change_kind` records how this update affected a row: `inserted`, `replanned` (station or time
    changed), `revised` (weather changed) or `kept` (unchanged). Each step derives its work from
    the deliveries and the rows tagged with `update_id`, so an interrupted update is safe to retry.
    """
    ids_from_reports, ids_from_observations = run_concurrently(
        warehouse.spark,
        lambda: _merge_reports(exports, warehouse, update_id),
        lambda: _merge_observations(archive_files, warehouse, update_id),
    )
    current_weather = _reenrich_reports(
        materialize(ids_from_reports.union(ids_from_observations).distinct()),
        warehouse,
        update_id,
    )
    change_kind = F.when(
        F.col("update_id") == update_id, F.col("change_kind")
    ).otherwise("kept")
    return current_weather.select(
        *schemas.ENRICHED.names, change_kind.alias("change_kind")
    )


def _merge_reports(
    exports: DataFrame, warehouse: Warehouse, update_id: str
) -> DataFrame:
    """Merge the reports, link new airports and return the potentially affected report numbers."""
    delivered = materialize(
        get_latest_versions(
            parse_and_quarantine_records(exports, warehouse, _batch(update_id))
        )
    )
    reports = warehouse.current_reports.merge(delivered, with_deliveries, ["index_nr"])
    links = append_new_links(reports, warehouse.stations.read(), warehouse)
    new_links = links.filter("run_no > 1").join(delivered, "airport_id", "left_semi")
    new_airport_reports = reports.join(new_links, "airport_id", "left_semi")
    return delivered.select("index_nr").union(new_airport_reports.select("index_nr"))


def _merge_observations(
    archive_files: DataFrame, warehouse: Warehouse, update_id: str
) -> DataFrame:
    """Merge the observations and return the report numbers whose time window has a changed one."""
    warehouse.rejected_files.append(
        archive.rejected_files(archive_files), _batch(update_id)
    )
    merge_revisions(archive.read_observations(archive_files), warehouse, update_id)
    merged_observations = warehouse.compacted_observations.read().filter(
        F.col("merge_id") == update_id
    )
    changed_keys = materialize(merged_observations.select("station", "observed_at"))

    window_start, window_end = (
        add_interval_sql("observed_at", offset)
        for offset in (-HALF_WINDOW, HALF_WINDOW)
    )
    stored_requests = warehouse.current_weather.read().select(schemas.REQUESTS.names)
    incidents = TimeSeries(stored_requests, "meteostation_id", "raw_incidented_at")
    candidates = materialize(
        prefilter_readings(
            incidents, TimeSeries(changed_keys, "station", window_start), window_end
        )
    )
    matched = with_earliest_observation(candidates, changed_keys)
    return matched.filter("observation IS NOT NULL").select("index_nr")


def _reenrich_reports(
    numbers: DataFrame, warehouse: Warehouse, update_id: str
) -> DataFrame:
    """Re-enrich the reports in `numbers`, write only the changes and return the updated table."""
    reports, old_rows = (
        table.touched_by(numbers).join(numbers, "index_nr", "left_semi")
        for table in (warehouse.current_reports, warehouse.current_weather)
    )
    requests = build_weather_requests(reports, warehouse.links.read())
    new_rows = enriched_rows(requests, warehouse.compacted_observations.partitioned())
    changes = materialize(
        old_rows.selectExpr("index_nr", "struct(*) AS old")
        .join(new_rows.selectExpr("index_nr", "struct(*) AS new"), "index_nr", "full")
        .selectExpr("index_nr", "new", f"{_CHANGE_KIND_SQL} AS change_kind")
        .filter("change_kind IS NOT NULL")
    )
    update_id_column = F.lit(update_id).alias("update_id")
    upserts = changes.filter("new IS NOT NULL").select(
        "new.*", "change_kind", update_id_column
    )
    return warehouse.current_weather.exchange(changes, upserts, ["index_nr"])


def _batch(update_id: str) -> str:
    return f"update-{update_id}"


def apply_deliveries(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    update_id: str = "deliveries",
) -> DataFrame:
    """Merge delivered reports and archive files, link new airports and re-enrich affected reports.

    If the warehouse has no baseline yet, it is first loaded from the full tables.
    """
    data = Dataset(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    if warehouse.current_weather.read().isEmpty():
        write_baseline(data, warehouse)
    return update(data.exports, data.archive_files, warehouse, update_id)
