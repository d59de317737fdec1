"""Convert reports to incidents by validating dates and times, and quarantine invalid reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wingweather.functions import clock
from wingweather.functions.times import (
    round_to_hour,
    seconds_between,
    timestamp_ntz_lit,
    to_utc,
)
from wingweather.plans.period import PERIOD_START
from wingweather.session import run_concurrently
from wingweather.sources.dataset import Dataset
from wingweather.sources.warehouse import Warehouse


def reject_reason() -> Column:
    """Return the reason a report's date or time is rejected, or null if both are valid."""
    return (
        F.when(F.isnull("time_text"), "missing_time")
        .when(~clock.passes_validation("time_text"), "bad_format")
        .when(~clock.is_parseable("time_text"), "unparseable")
        .when(F.isnull("incident_date"), "missing_date")
    )


def verdict() -> Column:
    """Return the validation status: the reject reason, or `clean` for a valid report."""
    return F.coalesce(reject_reason(), F.lit("clean")).alias("verdict")


def in_period(after: datetime = PERIOD_START) -> Column:
    return F.col("incident_date") > timestamp_ntz_lit(after)


def get_valid_incidents(
    reports: DataFrame, *extra_cols: str, after: datetime = PERIOD_START
) -> DataFrame:
    """Return valid reports dated after `after`, as `schemas.INCIDENTS` plus `extra_cols`.

    `raw_incidented_at` is the reported time to the minute; `incidented_at` is rounded to the
    nearest hour.
    """
    has_valid_time = clock.passes_validation("time_text") & clock.is_parseable(
        "time_text"
    )
    return (
        reports.filter(in_period(after) & has_valid_time)
        .withColumn(
            "raw_incidented_at", clock.parse_incident_time("incident_date", "time_text")
        )
        .withColumn("incidented_at", round_to_hour("raw_incidented_at"))
        .selectExpr(
            "index_nr", "airport_id", "raw_incidented_at", "incidented_at", *extra_cols
        )
    )


def filter_entered_before(reports: DataFrame, cutoff_date: str | None) -> DataFrame:
    """Return reports last updated before `cutoff_date` (yyyy-MM-dd), or all if it is `None`."""
    return (
        reports
        if cutoff_date is None
        else reports.filter(F.col("lupdate") < cutoff_date)
    )


def route_reports(reports: DataFrame, warehouse: Warehouse, batch: str) -> DataFrame:
    """Append each full report row to the clean or quarantine table; return the quarantined rows."""
    validated = reports.withColumn("reject_reason", reject_reason())
    _, quarantined = run_concurrently(
        warehouse.spark,
        lambda: warehouse.clean_reports.append(
            validated.filter("reject_reason IS NULL"), batch
        ),
        lambda: warehouse.quarantine.append(
            validated.filter("reject_reason IS NOT NULL"), batch
        ),
    )
    return quarantined


def with_utc_time(incidents: DataFrame, state_zones: DataFrame) -> DataFrame:
    """Interpret incident times as local to their `state_code`, and add `zone_id` and `utc_at`.

    States whose time zone is missing or not in the IANA database default to UTC.
    """
    supported_zone_ids = F.split(
        F.lit(" ".join(_get_supported_zone_ids(incidents.sparkSession))), " "
    )
    valid_zones = state_zones.filter(
        F.array_contains(supported_zone_ids, F.col("zone_id"))
    )
    with_zone = incidents.join(valid_zones, "state_code", "left").fillna(
        {"zone_id": "UTC"}
    )
    return with_zone.withColumn("utc_at", to_utc("raw_incidented_at", "zone_id"))


def _get_supported_zone_ids(spark: SparkSession) -> list[str]:
    """Return the IANA time zone IDs that Spark supports; an unknown ID would fail the job."""
    java = spark._jvm.java
    java_zone_ids = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    # Java includes non-IANA SystemV zones, and supports three IANA zones only as short IDs.
    return [name for name in java_zone_ids if not name.startswith("SystemV/")] + [
        "EST",
        "HST",
        "MST",
    ]


def stage_incidents(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the staging table with valid incidents, including exact and hour-rounded times."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.incidents.replace(
        get_valid_incidents(Dataset(spark, data_dir).reports)
    )


def quarantine_incidents(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store valid reports, quarantine the rest with a reason, and return the quarantined rows."""
    warehouse = warehouse or Warehouse.scratch(spark)
    quarantined = route_reports(
        Dataset(spark, data_dir).reports, warehouse, "full-export"
    )
    return quarantined.select("index_nr", "incident_date", "time_text", "reject_reason")


def invalid_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports whose time fails validation, excluding those with a null time."""
    invalid_reports = Dataset(spark, data_dir).reports.filter(
        ~clock.passes_validation("time_text")
    )
    return invalid_reports.select("index_nr", "incident_date", "time_text")


def time_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports by year and validation status, with each status's share of the year."""
    return (
        Dataset(spark, data_dir)
        .reports.groupBy(F.year("incident_date").alias("report_year"), verdict())
        .agg(F.count("*").alias("report_count"))
        .selectExpr(
            "*",
            "report_count / sum(report_count) OVER (PARTITION BY report_year) AS year_share",
        )
    )


def lenient_incident_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split and parse every report's time without validation, which recovers times like 9:05."""
    return Dataset(spark, data_dir).reports.select(
        "index_nr",
        "time_text",
        clock.split_time_part("time_text", 0).alias("hour_text"),
        clock.split_time_part("time_text", 1).alias("minute_text"),
        clock.parse_time_lenient("incident_date", "time_text").alias("struck_at"),
    )


def incident_times_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert incident times from their state's local time to UTC, to match the observations."""
    data = Dataset(spark, data_dir)
    offset_minutes = (seconds_between("utc_at", "raw_incidented_at") / 60).cast("int")
    return with_utc_time(
        get_valid_incidents(data.reports, "state_code"), data.state_zones
    ).select(
        "index_nr",
        F.col("raw_incidented_at").alias("local_at"),
        "zone_id",
        "utc_at",
        offset_minutes.alias("offset_minutes"),
    )
