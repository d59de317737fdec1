"""Streaming file sources for landing folders. `max_files` limits the files per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wingweather.sources import csv_files


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream rows from Parquet files using the declared schema."""
    return _build_stream_reader(spark, max_files).schema(schema).parquet(path)


def read_csv_stream(
    spark: SparkSession,
    path: str,
    layout: csv_files.CsvLayout,
    max_files: int | None = None,
) -> DataFrame:
    """Stream rows from CSV files, parsing each file according to its own header."""
    return csv_files.parse_csv_files(
        read_whole_file_stream(spark, path, max_files), layout
    )


def read_whole_file_stream(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream whole text files as `file_name` and `body`. Zero-length files are never emitted."""
    return csv_files.load_non_empty_files(_build_stream_reader(spark, max_files), path)


def _build_stream_reader(
    spark: SparkSession, max_files: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader
