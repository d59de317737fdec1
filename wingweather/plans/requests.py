"""Build weather requests: the station and time window to look up for each incident."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingweather import schemas
from wingweather.functions.times import add_interval_sql, timestamp_ntz_lit
from wingweather.operators.ranking import add_global_row_number
from wingweather.operators.sequences import sessionize
from wingweather.plans.incidents import get_valid_incidents
from wingweather.plans.links import build_dataset_links, with_station_id
from wingweather.plans.period import PERIOD_START
from wingweather.sources.dataset import Dataset
from wingweather.sources.scratch import materialize
from wingweather.sources.service import call_parameters

# A request window extends this far on each side of the incident time.
HALF_WINDOW = timedelta(minutes=30)
BATCH_SIZE = 64


def with_window(incidents: DataFrame) -> DataFrame:
    return incidents.selectExpr(
        "*",
        f"{add_interval_sql('raw_incidented_at', -HALF_WINDOW)} AS started_at",
        f"{add_interval_sql('raw_incidented_at', HALF_WINDOW)} AS ended_at",
    )


def filter_after_watermark(incidents: DataFrame, mark: datetime) -> DataFrame:
    return incidents.filter(F.col("raw_incidented_at") > timestamp_ntz_lit(mark))


def build_weather_requests(
    reports: DataFrame,
    links: DataFrame,
    *extra_columns: str,
    mark: datetime = PERIOD_START,
) -> DataFrame:
    """Build one request per valid, linked incident after the watermark `mark`.

    `extra_columns` lists additional report columns to include.
    """
    linked = with_station_id(
        filter_after_watermark(get_valid_incidents(reports, *extra_columns), mark),
        links,
    )
    return with_window(linked).selectExpr(*schemas.REQUESTS.names, *extra_columns)


def build_dataset_requests(data: Dataset, *extra_columns: str) -> DataFrame:
    """Build the dataset's requests, materialized because temporal joins read them several times."""
    return materialize(
        build_weather_requests(data.reports, build_dataset_links(data), *extra_columns)
    )


def compute_incident_spans(requests: DataFrame) -> DataFrame:
    """Return each station's first and last incident times, with request and year counts."""
    spans = requests.groupBy("meteostation_id").agg(
        F.min("raw_incidented_at").alias("first_at"),
        F.max("raw_incidented_at").alias("last_at"),
        F.count("*").alias("request_count"),
    )
    return spans.selectExpr("*", "year(last_at) - year(first_at) + 1 AS year_count")


def assign_batches(requests: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add zero-based `batch_no` and `batch_index` columns, assigned in incident time order."""
    numbered = add_global_row_number(
        requests, ["raw_incidented_at", "index_nr", "meteostation_id"], "number"
    )
    return numbered.selectExpr(
        f"number DIV {batch_size} AS batch_no",
        f"int(number % {batch_size}) AS batch_index",
        *requests.columns,
    )


def merge_overlapping_windows(requests: DataFrame) -> DataFrame:
    """Merge each station's overlapping or adjacent windows into one row per merged interval."""
    sessions = sessionize(
        requests, ["meteostation_id"], "raw_incidented_at", 2 * HALF_WINDOW
    )
    return sessions.selectExpr(
        "meteostation_id",
        f"{add_interval_sql('first_at', -HALF_WINDOW)} AS started_at",
        f"{add_interval_sql('last_at', HALF_WINDOW)} AS ended_at",
        "event_count AS request_count",
    )


def plan_requests(
    spark: SparkSession, data_dir: str, mark: datetime = PERIOD_START
) -> DataFrame:
    """Return the weather requests for incidents after the watermark `mark`, in time order."""
    data = Dataset(spark, data_dir)
    requests = build_weather_requests(
        data.reports, build_dataset_links(data), mark=mark
    )
    return requests.orderBy("raw_incidented_at", "index_nr")


def request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the requests into time-ordered batches of 64 and add their API call parameters."""
    data = Dataset(spark, data_dir)
    column_names = ["stations", "start_date", "end_date", "dataset", "reply_format"]
    parameters = zip(
        column_names, call_parameters("meteostation_id").values(), strict=True
    )
    return assign_batches(
        build_weather_requests(data.reports, build_dataset_links(data))
    ).select(
        "batch_no",
        "batch_index",
        "index_nr",
        "raw_incidented_at",
        *(value.alias(name) for name, value in parameters),
    )


def merge_request_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each station's overlapping windows so that fewer API calls cover all incidents."""
    data = Dataset(spark, data_dir)
    return merge_overlapping_windows(
        build_weather_requests(data.reports, build_dataset_links(data))
    )


def station_incident_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's first-to-last incident span, which bounds the weather data to load."""
    data = Dataset(spark, data_dir)
    return compute_incident_spans(
        build_weather_requests(data.reports, build_dataset_links(data))
    )
