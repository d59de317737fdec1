"""Streaming writers for weather: ingestion, current conditions, hourly summaries and matching."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wingweather import schemas
from wingweather.functions.times import floor_to_hour, add_interval_sql
from wingweather.operators.ranking import sort_key
from wingweather.operators.sizing import repartition_by_size
from wingweather.operators.temporal import TimeSeries, interval_join, prefilter_readings
from wingweather.plans.loading import earlier_loads, load_files
from wingweather.plans.matching import join_window_observations
from wingweather.plans.observations import (
    HAS_STATION_AND_TIME,
    decoded,
    filter_to_linked_stations,
)
from wingweather.plans.requests import HALF_WINDOW, build_weather_requests
from wingweather.sources.scratch import materialize
from wingweather.sources.warehouse import Warehouse
from wingweather.streaming.progress import batch_writer, with_watermark_column


def build_archive_ingest_writer(
    files: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Ingest each incoming archive file once, auditing both loaded and rejected files.

    File names already loaded by an earlier batch or streaming run are skipped.
    """

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        loaded_files = earlier_loads(warehouse.load_audit.read(without=batch_id))
        new_files = batch_df.join(loaded_files, "file_name", "left_anti")
        load_files(new_files, warehouse, batch_id, audit_rejected=True)

    return batch_writer(files, warehouse, "ingest", write_batch)


def build_current_conditions_writer(
    observations: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain each station's latest record and record count. State is one row per station."""
    age = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' - observed_at").alias("age")
    latest = F.min(
        F.struct(age, sort_key(schemas.OBSERVATIONS.names[1:]).alias("record"))
    )
    conditions = (
        observations.filter(HAS_STATION_AND_TIME)
        .groupBy("station")
        .agg(latest.alias("newest"), F.count("*").alias("row_count"))
        .select("station", "newest.record.*", "row_count")
    )

    def write_batch(batch_df: DataFrame, _: str) -> None:
        warehouse.current_conditions.replace(batch_df)

    return batch_writer(conditions, warehouse, "conditions", write_batch, "complete")


def build_hourly_summary_writer(
    observations: DataFrame, warehouse: Warehouse, max_delay: timedelta | None = None
) -> DataStreamWriter:
    """Maintain one summary per station and hour, deduplicating redelivered records.

    By default the stream is stateless and accepts arbitrarily late data: records are appended to
    a table partitioned by year, from which each micro-batch recomputes only the affected hours.
    If `max_delay` is set, open hours are held in state instead and finalized by that watermark.
    """
    records = decoded(observations).withColumn("hour_at", floor_to_hour("observed_at"))
    keys = ["station", "hour_at"]

    def upsert_summaries(summaries: DataFrame, _: str) -> None:
        warehouse.hourly_weather.upsert(materialize(summaries), keys)

    def append_and_summarize(batch_df: DataFrame, batch_id: str) -> None:
        new_records = warehouse.hourly_records.append(
            batch_df, batch_id, sort_by=["hour_at"]
        )
        history = TimeSeries(
            warehouse.hourly_records.read(without=batch_id),
            *keys,
            schemas.OBSERVED_YEAR,
        )
        existing_records = prefilter_readings(
            history, TimeSeries(new_records, *keys), "hour_at"
        )
        upsert_summaries(
            _recompute_affected_hours(existing_records, new_records, keys), batch_id
        )

    if max_delay is None:
        return batch_writer(records, warehouse, "hours", append_and_summarize)
    deduplicated = with_watermark_column(records, "hour_at", max_delay).dropDuplicates()
    open_hours = _aggregate_hourly(deduplicated, [*keys, "event_time"])
    return batch_writer(open_hours, warehouse, "hourly", upsert_summaries, "update")


def _recompute_affected_hours(
    existing_records: DataFrame, new_records: DataFrame, keys: list[str]
) -> DataFrame:
    """Recompute summaries for the hours in `new_records`, including their existing records."""
    columns = schemas.HOURLY_RECORDS.names
    combined = existing_records.selectExpr(*columns, "false AS is_new").union(
        new_records.selectExpr(*columns, "true")
    )
    # The factor of 4 covers two aggregations with two hash tables each.
    repartitioned = repartition_by_size(
        combined, keys, 4 * combined.count() * len(columns)
    )
    is_new = F.max("is_new").alias("is_new")
    deduplicated = repartitioned.groupBy(columns).agg(is_new)
    return _aggregate_hourly(deduplicated, keys, is_new).filter("is_new").drop("is_new")


def _aggregate_hourly(
    deduplicated: DataFrame, group_cols: list[str], *extra_aggs: Column
) -> DataFrame:
    return deduplicated.groupBy(group_cols).agg(
        F.count("*").alias("record_count"),
        F.min("temp_c").alias("min_temp_c"),
        F.max("temp_c").alias("max_temp_c"),
        F.max("wind_ms").alias("max_wind_ms"),
        F.min("visibility_m").alias("min_visibility_m"),
        *extra_aggs,
    )


def build_window_match_writer(
    reports: DataFrame, observations: DataFrame, links: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Append matches between incidents and observations in their windows, in any arrival order.

    The stream is stateless. Both sides are appended to tables partitioned by year, and each
    micro-batch joins its new rows to the other side's stored rows in only the relevant time ranges.
    Observations from unlinked stations are dropped.
    """
    projected = observations.select(schemas.READINGS.names).filter(HAS_STATION_AND_TIME)
    combined = build_weather_requests(reports, links).unionByName(
        filter_to_linked_stations(projected, links), allowMissingColumns=True
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        if batch_id in warehouse.window_matches.batches():
            return
        batch_df = materialize(batch_df)
        existing_requests = warehouse.arrived_requests.read(without=batch_id)
        new_requests = warehouse.arrived_requests.append(
            batch_df.filter("station IS NULL"), batch_id
        )
        new_readings = warehouse.arrived_readings.append(
            batch_df.filter("station IS NOT NULL"), batch_id, sort_by=["observed_at"]
        )
        window_start, window_end = (
            add_interval_sql("observed_at", offset)
            for offset in (-HALF_WINDOW, HALF_WINDOW)
        )
        incidents = TimeSeries(
            existing_requests, "meteostation_id", "raw_incidented_at", "incident_year"
        )
        matches = join_window_observations(
            new_requests, warehouse.arrived_readings.read()
        ).unionByName(
            interval_join(
                TimeSeries(new_readings, "station", window_start), window_end, incidents
            ),
            allowMissingColumns=True,
        )
        warehouse.window_matches.append(matches, batch_id)

    return batch_writer(combined, warehouse, "matches", write_batch)
