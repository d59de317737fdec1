"""Build download manifests listing the station-year files to fetch from the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingweather.functions.names import ARCHIVE_URL, archive_file_name, archive_url
from wingweather.plans.links import build_dataset_links, get_linked_stations
from wingweather.plans.period import PERIOD_START
from wingweather.plans.requests import build_weather_requests
from wingweather.sources.dataset import Dataset
from wingweather.sources.scratch import materialize
from wingweather.sources.warehouse import Warehouse


def manifest_path(warehouse: Warehouse, year: int) -> str:
    return (warehouse.root / "manifests" / str(year)).path


def write_manifest(
    stations: DataFrame, year: int, warehouse: Warehouse, base_url: str = ARCHIVE_URL
) -> DataFrame:
    """Overwrite the year's plain-text manifest with one URL per station; return IDs and URLs."""
    url = archive_url(year, "meteostation_id", base_url).alias("url")
    stations.select(url).write.mode("overwrite").text(manifest_path(warehouse, year))
    return stations.select("meteostation_id", url)


def find_required_files(
    requests: DataFrame, archive_files: DataFrame, load_log: DataFrame
) -> DataFrame:
    """Return the files covering the requests' time windows, flagging which exist and are loaded."""
    years = F.expr("explode(sequence(year(started_at), year(ended_at))) AS file_year")
    required = (
        requests.select("meteostation_id", years)
        .groupBy("meteostation_id", "file_year")
        .agg(F.count("*").alias("request_count"))
        .withColumn("file_name", archive_file_name("file_year", "meteostation_id"))
    )
    existing = archive_files.selectExpr("file_name", "true AS exists")
    loaded = load_log.selectExpr("src AS file_name", "true AS loaded").distinct()
    return (
        required.join(existing, "file_name", "left")
        .join(loaded, "file_name", "left")
        .selectExpr(
            "meteostation_id",
            "file_year",
            "file_name",
            "request_count",
            "exists IS NOT NULL AS in_archive",
            "loaded IS NOT NULL AS already_loaded",
        )
    )


def archive_manifest(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    year: int = PERIOD_START.year,
) -> DataFrame:
    """Write the download manifest for one year, with an archive URL for every linked station."""
    stations = materialize(
        get_linked_stations(build_dataset_links(Dataset(spark, data_dir)))
    )
    return write_manifest(stations, year, warehouse or Warehouse.scratch(spark))


def needed_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station-year files the incidents require, with availability and load status."""
    data = Dataset(spark, data_dir)
    requests = build_weather_requests(data.reports, build_dataset_links(data))
    return find_required_files(requests, data.archive_files, data.load_log)
