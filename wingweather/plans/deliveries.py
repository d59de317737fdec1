"""Upsert deliveries of new and changed reports, keeping the latest version of each report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingweather import schemas
from wingweather.operators.ranking import nulls_last, top_per_group
from wingweather.sources.dataset import Dataset
from wingweather.sources.exports import parse_export_records
from wingweather.sources.scratch import materialize
from wingweather.sources.tables import conform_to_schema
from wingweather.sources.warehouse import Warehouse

# Columns that summarize a report version. They also break `lupdate` ties in a full export.
SUMMARY_COLUMNS = "incident_date time_text airport_id indicated_damage damage_level cost_repairs".split()

_VERSION_ORDER = ["lupdate", "delivered_at", "export_id", "record_no"]


def newest_exported(reports: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate a full export by report number, keeping the most recently updated row.

    `within` lists added columns that are functionally dependent on the report number.
    """
    # Break remaining ties with a row hash so that the result is deterministic.
    row_hash = (
        f"xxhash64({', '.join(name for name in reports.columns if name not in within)})"
    )
    order_by = ["lupdate DESC", *nulls_last([*SUMMARY_COLUMNS, "remarks"]), row_hash]
    latest = top_per_group(reports, [*within, "index_nr"], order_by)
    return latest.withColumn("in_full_export", F.lit(True))


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the most recently updated version of each report, breaking ties by latest delivery."""
    return top_per_group(
        versions, ["index_nr"], [f"{name} DESC" for name in _VERSION_ORDER]
    )


def with_deliveries(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert delivered reports into the stored reports and return the result.

    Each input has one row per report number. The result does not depend on the order in which
    deliveries are applied.
    """
    combined = stored.unionByName(conform_to_schema(delivered, schemas.CURRENT_REPORTS))
    in_full_export = F.expr("any(in_full_export IS TRUE) OVER (PARTITION BY index_nr)")
    return get_latest_versions(combined.withColumn("in_full_export", in_full_export))


def parse_and_quarantine_records(
    exports: DataFrame, warehouse: Warehouse, batch: str
) -> DataFrame:
    """Parse delivered files, quarantine rejected records, and return the valid records."""
    records = materialize(parse_export_records(exports))
    warehouse.rejected_records.append(
        records.filter("reject_reason IS NOT NULL"), batch
    )
    return records.filter("reject_reason IS NULL").drop("reject_reason", "record_text")


def merge_exports(exports: DataFrame, warehouse: Warehouse, batch: str) -> DataFrame:
    """Idempotently merge delivered files into the current reports table and return it."""
    delivered = get_latest_versions(
        parse_and_quarantine_records(exports, warehouse, batch)
    )
    return warehouse.current_reports.merge(delivered, with_deliveries, ["index_nr"])


def load_strike_exports(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the valid, typed records from all delivered files and quarantine the rest."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return parse_and_quarantine_records(
        Dataset(spark, data_dir).exports, warehouse, "all-deliveries"
    )


def merge_strike_exports(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the deduplicated full export, then upsert all deliveries into it."""
    data = Dataset(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.current_reports.replace_grouped(data.reports, newest_exported)
    merge_action = """CASE
        WHEN NOT in_full_export THEN 'inserted'
        WHEN export_id IS NOT NULL THEN 'updated'
        ELSE 'kept'
    END AS merge_action"""
    merged = merge_exports(data.exports, warehouse, "all-deliveries")
    return merged.selectExpr(
        "index_nr", *SUMMARY_COLUMNS, "remarks", "lupdate", "export_id", merge_action
    )
