"""Full refresh of the two small sources: the station catalog and the report export."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation

from wingweather import schemas
from wingweather.plans.stations import get_usable_stations
from wingweather.session import run_concurrently
from wingweather.sources.csv_files import (
    CATALOG_CSV,
    REPORT_CSV,
    US_DATE_FORMATS,
    load_csv,
)
from wingweather.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


def overwrite_source_tables(
    catalog: DataFrame, reports: DataFrame, warehouse: Warehouse
) -> None:
    """Overwrite the stations table with usable stations and the reports table with all reports."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.stations.replace(get_usable_stations(catalog)),
        lambda: warehouse.reports.replace(reports),
    )


def refresh_from_csv(
    catalog_path: str,
    reports_path: str,
    warehouse: Warehouse,
    date_formats: Sequence[str] = US_DATE_FORMATS,
) -> DataFrame:
    """Reload both sources from landed CSV files and return a profile of the resulting tables.

    A missing column fails the refresh before anything is overwritten. Values that cannot be cast
    are stored as null, and their counts are logged as a warning.
    """
    spark = warehouse.spark
    cast_metrics = {"catalogue": Observation(), "reports": Observation()}
    report_csv = REPORT_CSV._replace(date_formats=date_formats)
    catalog, reports = run_concurrently(
        spark,
        lambda: load_csv(spark, catalog_path, CATALOG_CSV, cast_metrics["catalogue"]),
        lambda: load_csv(spark, reports_path, report_csv, cast_metrics["reports"]),
    )
    overwrite_source_tables(catalog, reports, warehouse)
    for source, metrics in cast_metrics.items():
        if cast_failures := {
            column: count for column, count in metrics.get.items() if count
        }:
            _log.warning(
                "Values of the %s that fit no type and are now null: %s",
                source,
                cast_failures,
            )
    stations_profile = profile_columns(warehouse.stations.read(), "stations")
    return stations_profile.unionByName(
        profile_columns(warehouse.reports.read(), "reports")
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return each column's row count, non-null count and, for strings, total length.

    Comparing two profiles shows whether a load has lost rows, values or characters.
    """
    stats_exprs = []
    for column in df.schema:
        is_string = column.dataType == schemas.TEXT
        length_expr = (
            f"coalesce(sum(length({column.name})), 0)" if is_string else "bigint(NULL)"
        )
        stats_exprs.append(
            f"struct('{column.name}' AS column_name, count(*) AS row_count, "
            f"count({column.name}) AS filled_count, {length_expr} AS text_length)"
        )
    stats = df.selectExpr(f"array({', '.join(stats_exprs)}) AS entries")
    return stats.selectExpr(f"'{table_name}' AS table_name", "inline(entries)")
