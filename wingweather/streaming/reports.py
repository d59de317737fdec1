"""Streaming writers for strike reports: validation, enrichment, merging and burst detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wingweather.functions.times import slot_start
from wingweather.operators.sequences import (
    merge_slots_into_sessions,
    aggregate_time_slots,
)
from wingweather.plans.deliveries import merge_exports
from wingweather.plans.enrichment import enriched_rows
from wingweather.plans.incidents import route_reports, get_valid_incidents, verdict
from wingweather.plans.requests import build_weather_requests
from wingweather.sources.scratch import materialize
from wingweather.sources.warehouse import Warehouse
from wingweather.streaming.progress import batch_writer, with_watermark_column

# Placeholder airport ID for reports with an unknown location.
UNKNOWN_AIRPORT = "ZZZZ"


def build_validation_writer(
    reports: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Write valid reports, quarantine invalid ones, and count both per report source."""

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        route_reports(batch_df, warehouse, batch_id)
        counts = batch_df.groupBy("report_source", verdict()).agg(
            F.count("*").alias("report_count")
        )
        warehouse.quality_counts.append(counts, batch_id)

    return batch_writer(reports, warehouse, "validate", write_batch)


def get_running_quality_counts(warehouse: Warehouse) -> DataFrame:
    """Sum the counts written by `build_validation_writer` across all batches so far."""
    counts = warehouse.quality_counts.read().groupBy("report_source", "verdict")
    return counts.agg(F.sum("report_count").alias("report_count"))


def build_enrichment_writer(
    reports: DataFrame, links: DataFrame, observations: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Enrich each incoming incident with weather data and append it, regardless of lateness.

    Every micro-batch reads `links` and `observations` as of query start; pass persisted tables.
    Each batch scans only the time ranges of its incidents, so late reports are cheap to process.
    """

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        enriched = enriched_rows(build_weather_requests(batch_df, links), observations)
        warehouse.incident_weather.append(enriched, batch_id)

    projected = reports.select("index_nr", "airport_id", "incident_date", "time_text")
    return batch_writer(projected, warehouse, "enrich", write_batch)


def build_export_merge_writer(
    exports: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Merge export files, keeping the latest version of each report regardless of arrival order."""
    return batch_writer(
        exports,
        warehouse,
        "merge",
        lambda batch_df, batch_id: merge_exports(batch_df, warehouse, batch_id),
    )


def build_burst_detection_writer(
    reports: DataFrame,
    warehouse: Warehouse,
    gap: timedelta = timedelta(minutes=60),
    min_incidents: int = 3,
    max_delay: timedelta | None = None,
) -> DataStreamWriter:
    """Maintain a table of bursts: sessions of incidents at an airport, at most `gap` apart.

    The stream counts distinct incidents per airport and time slot, which spreads a busy airport
    over many tasks to reduce skew. Each micro-batch recomputes the bursts of airports with updated
    slots and writes only the changes, so a late report can extend an existing burst or merge two.
    If `max_delay` is set, slots behind that watermark are finalized and their state is evicted.
    """
    time_col = "raw_incidented_at"
    group_cols = ["airport_id"]
    incidents = get_valid_incidents(reports).filter(
        F.col("airport_id") != UNKNOWN_AIRPORT
    )
    if max_delay is not None:
        slotted = incidents.withColumn("slot_start", slot_start(time_col, gap))
        incidents = with_watermark_column(slotted, "slot_start", max_delay)
        group_cols = [*group_cols, "event_time"]
    slots = aggregate_time_slots(
        incidents.dropDuplicates([*group_cols, "index_nr", time_col]),
        group_cols,
        time_col,
        gap,
    )

    def write_batch(updated_slots: DataFrame, _: str) -> None:
        updated_slots = materialize(updated_slots)
        warehouse.strike_slots.upsert(updated_slots, ["airport_id", "slot"])
        current_slots, existing_bursts = (
            table.read().join(updated_slots, "airport_id", "left_semi")
            for table in (warehouse.strike_slots, warehouse.strike_bursts)
        )
        sessions = merge_slots_into_sessions(current_slots, ["airport_id"], gap)
        sessions = sessions.withColumnRenamed("event_count", "incident_count").select(
            existing_bursts.columns
        )
        bursts = materialize(sessions.filter(F.col("incident_count") >= min_incidents))
        stale_bursts = materialize(existing_bursts.subtract(bursts))
        new_bursts = materialize(bursts.subtract(existing_bursts))
        warehouse.strike_bursts.exchange(
            stale_bursts, new_bursts, ["airport_id", "first_at"]
        )

    return batch_writer(slots, warehouse, "bursts", write_batch, "update")
