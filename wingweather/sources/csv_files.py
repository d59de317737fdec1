"""Landing zone file I/O: report exports, the station catalogue, manifests and whole text files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from wingweather import schemas
from wingweather.functions import csv_text
from wingweather.functions.parsing import (
    DATE_OR_TIMESTAMP_PATTERN,
    NULL_TOKENS,
    parse_timestamp,
    cast_field,
)

# Quotes are escaped by doubling, backslashes are literal and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Date formats used by US database exports.
US_DATE_FORMATS = ("M/d/yy[ H:mm[:ss]]", "M/d/yyyy[ H:mm[:ss]]")


class CsvLayout(NamedTuple):
    """Describes how to parse one type of CSV file into `schema`.

    Columns are matched case-insensitively by name or by their alias in `headers`. Timestamps are in
    ISO format or one of the `date_formats`, which are Spark patterns. Integers may end in `.0`.
    """

    schema: StructType
    headers: Mapping[str, str]
    date_formats: Sequence[str] = US_DATE_FORMATS
    null_tokens: Sequence[str] = NULL_TOKENS

    def names_of(self, column: str) -> tuple[str, str]:
        return self.headers.get(column, column).upper(), column.upper()

    def value(self, raw_sql: str, field: StructField) -> Column:
        """Cast `raw_sql` to the type of `field`. Null tokens and malformed values become null."""
        if field.dataType == schemas.TIME:
            fallbacks = (
                parse_timestamp(raw_sql, time_format)
                for time_format in self.date_formats
            )
            return F.coalesce(
                cast_field(raw_sql, field, DATE_OR_TIMESTAMP_PATTERN), *fallbacks
            ).alias(field.name)
        if field.dataType == schemas.LONG:
            raw_sql = f"if(endswith({raw_sql}, '.0'), left({raw_sql}, length({raw_sql}) - 2), {raw_sql})"
        return cast_field(raw_sql, field, null_tokens=self.null_tokens)


# Header aliases for columns that have a different name in the published files.
REPORT_CSV = CsvLayout(
    schemas.REPORTS,
    {
        "time_text": "TIME",
        "state_code": "STATE",
        "location_text": "LOCATION",
        "operator_name": "OPERATOR",
        "animal_size": "SIZE",
        "report_source": "SOURCE",
    },
)
CATALOG_CSV = CsvLayout(
    schemas.CATALOG,
    {
        "station_name": "STATION NAME",
        "state_code": "STATE",
        "elev_m": "ELEV(M)",
        "begin_date": "BEGIN",
        "end_date": "END",
    },
)


def load_csv(
    spark: SparkSession,
    path: str,
    layout: CsvLayout,
    cast_failures: Observation | None = None,
) -> DataFrame:
    """Read the part files of one export, which share a header, resolving columns by name.

    Extra columns are ignored. A missing column or a part file with a different header is an error.
    After an action has run, `cast_failures` holds the number of malformed values per column.

    Quoted fields may span lines, so files are not splittable: land large exports as many files.
    Text is preserved exactly, except that Spark reads CRLF as LF in files with CRLF line endings.
    """
    raw_df = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False
    ).csv(path)
    quoted_headers = {name.upper(): f"`{name}`" for name in raw_df.columns}
    source_columns = {
        column: next(
            (
                quoted_headers[name]
                for name in layout.names_of(column)
                if name in quoted_headers
            ),
            None,
        )
        for column in layout.schema.names
    }
    if missing := [
        layout.names_of(column)[0]
        for column, source in source_columns.items()
        if not source
    ]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}.")

    typed_columns = [
        layout.value(source_columns[field.name], field) for field in layout.schema
    ]
    if cast_failures is None:
        return raw_df.select(typed_columns)
    non_string_names = [
        field.name for field in layout.schema if field.dataType != schemas.TEXT
    ]
    raw_columns = [
        layout.value(source_columns[name], StructField(f"_{name}", schemas.TEXT))
        for name in non_string_names
    ]
    failure_counts = (
        F.expr(f"count(_{name}) - count({name}) AS {name}") for name in non_string_names
    )
    return (
        raw_df.select(*typed_columns, *raw_columns)
        .observe(cast_failures, *failure_counts)
        .selectExpr(layout.schema.names)
    )


def parse_csv_files(files: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse CSV files given as `file_name` and `body` rows, using each file's own header.

    Streaming DataFrames are supported too. A file that lacks a column is an error.
    """

    def build_index_sql(column: str) -> str:
        position_exprs = (
            f"nullif(array_position(header, {name!r}), 0)"
            for name in layout.names_of(column)
        )
        error_sql = f"raise_error(file_name || ' lacks the column {layout.names_of(column)[0]}')"
        return f"int(coalesce({', '.join(position_exprs)}, {error_sql}) - 1)"

    records = (
        files.withColumn("records", csv_text.records("body"))
        .withColumn("header", csv_text.fields("upper(get(records, 0))"))
        .filter("header IS NOT NULL")
        .selectExpr(
            "records",
            f"array({', '.join(map(build_index_sql, layout.schema.names))}) AS places",
        )
        .selectExpr("places", "explode(slice(records, 2, size(records))) AS record")
        .withColumn("fields", csv_text.fields("record"))
    )
    indexed_fields = enumerate(layout.schema)
    return records.select(
        *(
            layout.value(f"get(fields, places[{i}])", field)
            for i, field in indexed_fields
        )
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files that `load_csv` can read back."""
    timestamp_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    df.write.options(
        **_CSV_OPTIONS, quoteAll=True, timestampNTZFormat=timestamp_format
    ).csv(path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a download manifest with one `url` per line."""
    return spark.read.text(path).toDF("url")


def load_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all text files in a directory as `file_name` and `body`, including zero-byte files.

    A failed download leaves a zero-byte file. Spark lists it, but no reader returns a row for it.
    """
    non_empty_files = spark.read.format("binaryFile").load(path)
    file_urls = spark.createDataFrame(
        pa.table({"url": pa.array(non_empty_files.inputFiles(), pa.string())})
    )
    file_names = file_urls.select(_decode_file_name("substring_index(url, '/', -1)"))
    empty_files = file_names.subtract(
        non_empty_files.select(_decode_file_name("_metadata.file_name"))
    )
    return load_non_empty_files(spark.read, path).unionByName(
        empty_files.withColumn("body", F.lit(""))
    )


def load_non_empty_files(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read the non-empty text files in a directory as `file_name` and `body`."""
    files = reader.text(path, wholetext=True)
    return files.select(
        _decode_file_name("_metadata.file_name"), F.col("value").alias("body")
    )


def _decode_file_name(name_sql: str) -> Column:
    """URL-decode a file name. Spark percent-encodes names but leaves plus signs unescaped."""
    return F.expr(f"url_decode(replace({name_sql}, '+', '%2B')) AS file_name")
