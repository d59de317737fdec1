"""Decode, filter, deduplicate and upsert weather observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingweather import schemas
from wingweather.functions.times import floor_to_hour, add_interval_sql
from wingweather.functions.weather import parse_all_measures
from wingweather.operators.joins import apply_bloom_filter
from wingweather.operators.ranking import sort_key
from wingweather.operators.temporal import TimeSeries
from wingweather.plans.links import build_dataset_links, get_linked_stations
from wingweather.plans.requests import HALF_WINDOW, station_incident_span
from wingweather.session import run_concurrently
from wingweather.sources.archive import read_observations
from wingweather.sources.dataset import Dataset
from wingweather.sources.scratch import materialize
from wingweather.sources.warehouse import Warehouse

HAS_STATION_AND_TIME = "station IS NOT NULL AND observed_at IS NOT NULL"

_OBSERVATION_COLUMNS = schemas.OBSERVATIONS.names
_KEY_COLUMNS = ["station", "observed_at", "report_type"]
_VALUE_COLUMNS = [name for name in _OBSERVATION_COLUMNS if name not in _KEY_COLUMNS]


def to_station_series(observations: DataFrame) -> TimeSeries:
    year_column = (
        schemas.OBSERVED_YEAR if schemas.OBSERVED_YEAR in observations.columns else None
    )
    return TimeSeries(observations, "station", "observed_at", year_column)


def select_core_columns(observations: DataFrame) -> DataFrame:
    """Select the 16 observation columns, plus the partition column if present."""
    return observations.selectExpr(
        *_OBSERVATION_COLUMNS, *{schemas.OBSERVED_YEAR} & {*observations.columns}
    )


def decoded(observations: DataFrame) -> DataFrame:
    """Return the key columns and seven parsed measures for rows with a station and timestamp."""
    return observations.filter(HAS_STATION_AND_TIME).select(
        *_KEY_COLUMNS, *parse_all_measures()
    )


def station_hours(observations: DataFrame) -> DataFrame:
    """Aggregate observations to one row per station and hour that has data.

    Takes the minimum ceiling, visibility and pressure, and the maximum of the other measures.
    """
    max_exprs = [f"max({name}) AS {name}" for name in ("temp_c", "dew_c", "wind_ms")]
    min_exprs = [
        f"min({name}) AS {name}"
        for name in ("visibility_m", "ceiling_m", "pressure_hpa")
    ]
    grouped = decoded(observations).groupBy(
        "station", floor_to_hour("observed_at").alias("hour_at")
    )
    return grouped.agg(*map(F.expr, max_exprs + min_exprs))


def filter_to_linked_stations(observations: DataFrame, links: DataFrame) -> DataFrame:
    """Filter observations to stations linked to an airport.

    The stations are materialized first so that Spark knows their size and can broadcast them
    instead of shuffling the observations.
    """
    stations = materialize(
        get_linked_stations(links).selectExpr("meteostation_id AS station")
    )
    return observations.join(stations, "station", "left_semi")


def filter_to_incident_spans(observations: DataFrame, spans: DataFrame) -> DataFrame:
    """Filter observations to each station's first-to-last incident span, padded by `HALF_WINDOW`."""
    lower_bound = add_interval_sql("first_at", -HALF_WINDOW)
    upper_bound = add_interval_sql("last_at", HALF_WINDOW)
    join_condition = f"station = meteostation_id AND observed_at BETWEEN {lower_bound} AND {upper_bound}"
    return observations.join(materialize(spans), F.expr(join_condition), "left_semi")


def compacted(observations: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate on station, time and report type, adding the group size as `copy_count`.

    Keeps the row that sorts first by its value columns. `within` lists extra columns to retain,
    which must be functionally dependent on the key.
    """
    columns = (
        name if name in _KEY_COLUMNS else f"kept.{name}"
        for name in _OBSERVATION_COLUMNS
    )
    return (
        observations.filter(HAS_STATION_AND_TIME)
        .groupBy(*within, *_KEY_COLUMNS)
        .agg(
            F.min(sort_key(_VALUE_COLUMNS)).alias("kept"),
            F.count("*").alias("copy_count"),
        )
        .selectExpr(*columns, "copy_count", *within)
    )


def detect_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the new or changed rows of the compacted `incoming`, tagged with `merge_action`."""

    def null_safe_equals(columns: list[str]) -> str:
        return " AND ".join(f"old.{name} <=> new.{name}" for name in columns)

    candidates = apply_bloom_filter(existing, incoming.select(_KEY_COLUMNS))
    return (
        incoming.alias("new")
        .join(candidates.alias("old"), F.expr(null_safe_equals(_KEY_COLUMNS)), "left")
        .filter(f"old.station IS NULL OR NOT ({null_safe_equals(_VALUE_COLUMNS)})")
        .selectExpr(
            "new.*", "if(old.station IS NULL, 'inserted', 'updated') AS merge_action"
        )
    )


def write_compacted_observations(
    observations: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the compacted table and quarantine rows with a null station or timestamp."""
    valid_rows = observations.select(_OBSERVATION_COLUMNS).filter(HAS_STATION_AND_TIME)
    table, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.compacted_observations.replace_grouped(valid_rows, compacted),
        lambda: warehouse.keyless_observations.replace(
            observations.filter(f"NOT ({HAS_STATION_AND_TIME})")
        ),
    )
    return table


def merge_revisions(
    revisions: DataFrame, warehouse: Warehouse, merge_id: str
) -> DataFrame:
    """Upsert revisions into the compacted table and return it with this merge's `merge_action`.

    Changed rows are tagged with `merge_id`, so rerunning the same merge is idempotent.
    """
    table = warehouse.compacted_observations
    incoming = materialize(compacted(revisions))
    changes = materialize(detect_changes(table.touched_by(incoming), incoming))
    merged = table.upsert(changes.withColumn("merge_id", F.lit(merge_id)), _KEY_COLUMNS)
    action = F.when(F.col("merge_id") == merge_id, F.col("merge_action")).otherwise(
        "kept"
    )
    return merged.withColumn("merge_action", action).drop("merge_id", "copy_count")


def decode_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse wind, ceiling, visibility, temperature, dew point and pressure into numeric columns."""
    return decoded(Dataset(spark, data_dir).observations)


def observations_for_linked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations from stations linked to an airport."""
    data = Dataset(spark, data_dir)
    return filter_to_linked_stations(data.observations, build_dataset_links(data))


def observations_in_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations in each station's incident span, which is all enrichment needs."""
    spans = station_incident_span(spark, data_dir)
    return filter_to_incident_spans(Dataset(spark, data_dir).observations, spans)


def compact_observations(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate repeated loads and write the result partitioned by year and month.

    The output has one row per station, time and report type.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    table = write_compacted_observations(
        Dataset(spark, data_dir).observations, warehouse
    )
    return table.drop("merge_id", "merge_action")


def upsert_archive_observations(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the compacted observations, then upsert the archive files into them as revisions."""
    data = Dataset(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    write_compacted_observations(data.observations, warehouse)
    return merge_revisions(read_observations(data.archive_files), warehouse, "archive")
