"""Schema inference for the raw archive files, and reformatting them for other loaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wingweather import schemas
from wingweather.functions import csv_text
from wingweather.functions.parsing import (
    has_value,
    matches_pattern,
    parse_iso_timestamp,
)
from wingweather.sources import archive
from wingweather.sources.dataset import Dataset
from wingweather.sources.scratch import materialize
from wingweather.sources.tables import Table
from wingweather.sources.warehouse import Warehouse

_SPARK_TYPES_BY_NAME = {
    "bigint": schemas.LONG,
    "double": schemas.DOUBLE,
    "timestamp_ntz": schemas.TIME,
    "string": schemas.TEXT,
}


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in the accepted files.

    STATION is always a string, because a numeric type would drop its leading zeros.
    """
    # If a header has duplicate column names, only the first occurrence is used.
    names_sql = "transform(header, (name, i) -> if(array_position(header, name) > i, name, NULL))"
    files_with_names = archive.accepted_files(files).selectExpr(
        "file_name", "body", f"{names_sql} AS names"
    )
    cells = (
        archive.file_lines(files_with_names)
        .selectExpr(
            "line_no", "inline(arrays_zip(names, fields)) AS (column_name, text)"
        )
        .filter("column_name IS NOT NULL")
        .withColumn(
            "value", F.when(F.expr("line_no > 1") & has_value("text"), F.col("text"))
        )
    )
    column_stats = cells.groupBy("column_name").agg(
        F.expr("count_if(line_no = 1) AS file_count"),
        F.count("value").alias("filled_count"),
        F.every(matches_pattern("value", "[+-]?[0-9]{1,18}")).alias("whole"),
        F.every(matches_pattern("value", r"[+-]?[0-9]+(?:\.[0-9]+)?")).alias("numeric"),
        F.count(parse_iso_timestamp("value")).alias("time_count"),
    )
    inferred_type = """CASE
        WHEN column_name = 'STATION' OR filled_count = 0 THEN 'string'
        WHEN whole THEN 'bigint'
        WHEN numeric THEN 'double'
        WHEN time_count = filled_count THEN 'timestamp_ntz'
        ELSE 'string'
    END AS inferred_type"""
    return column_stats.selectExpr(
        "column_name", "file_count", "filled_count", inferred_type
    )


def create_table_from_types(column_types: DataFrame, warehouse: Warehouse) -> Table:
    """Create an empty table with the schema from `infer_column_types`, if it does not exist.

    Spark cannot store an empty column name, or two that differ only in case, so underscores are
    appended to those names.
    """
    schema, used_names = StructType(), {""}
    for name, type_name in sorted(
        column_types.select("column_name", "inferred_type").collect()
    ):
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        schema.add(name, _SPARK_TYPES_BY_NAME[type_name])
    table = Table(warehouse.root / "raw" / "wide_observations", schema)
    if schema.fields:
        table.create()
    return table


def redelimit_lines(
    files: DataFrame, field_count: int = 16, separator: str = ";"
) -> DataFrame:
    """Truncate or pad every line, including the header, to `field_count` fields joined by `separator`.

    There is no shuffle, so each file's lines stay together and in order.
    """
    resized_fields = F.expr(
        f"slice(concat(fields, array_repeat('', {field_count})), 1, {field_count})"
    )
    line_text = csv_text.joined(resized_fields, separator).alias("line_text")
    return archive.file_lines(files, split_long=False).select(
        "file_name", "line_no", line_text
    )


def infer_archive_schema(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Infer the archive's columns and types, and create an empty table with that schema."""
    warehouse = warehouse or Warehouse.scratch(spark)
    column_types = materialize(
        infer_column_types(Dataset(spark, data_dir).archive_files)
    )
    create_table_from_types(column_types, warehouse)
    return column_types


def redelimit_archive_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Truncate the archive files to their first 16 fields and rewrite them semicolon-delimited."""
    warehouse = warehouse or Warehouse.scratch(spark)
    lines = redelimit_lines(Dataset(spark, data_dir).archive_files)
    lines.select("line_text").write.mode("overwrite").text(
        (warehouse.root / "redelimited").path
    )
    return lines
