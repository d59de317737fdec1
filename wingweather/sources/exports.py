"""Parse incremental report exports: CSV files with the 100 report columns in schema order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingweather import schemas
from wingweather.functions import csv_text
from wingweather.sources.csv_files import REPORT_CSV, US_DATE_FORMATS


def parse_export_records(
    exports_df: DataFrame, date_formats: Sequence[str] = US_DATE_FORMATS
) -> DataFrame:
    """Return one row per non-header record, with a 1-based `record_no` and typed report columns.

    `reject_reason` is null for valid records. A record is rejected if it has the wrong field
    count, since its values may have shifted into other columns, or if it has no report number.
    Rejected records keep their `record_text`. Any other value that fails to parse becomes null.
    """
    export_cols = ["export_id", "delivered_at"]
    expected_field_count = len(schemas.REPORTS)
    records_df = (
        exports_df.select(
            *export_cols,
            F.posexplode(csv_text.records("body")).alias("record_no", "text"),
        )
        .filter("record_no > 0")
        .hint("rebalance", "export_id", "record_no")
        .withColumn("fields", csv_text.fields("text"))
    )
    layout = REPORT_CSV._replace(date_formats=date_formats)
    report_cols = [
        layout.value(f"get(fields, {i})", field)
        for i, field in enumerate(layout.schema)
    ]
    reject_reason = f"""CASE
        WHEN size(fields) != {expected_field_count} THEN 'wrong_field_count'
        WHEN index_nr IS NULL THEN 'missing_report_number'
    END"""
    return (
        records_df.select("*", *report_cols)
        .withColumn("reject_reason", F.expr(reject_reason))
        .withColumn("record_text", F.expr("if(reject_reason IS NULL, NULL, text)"))
        .drop("text", "fields")
    )
