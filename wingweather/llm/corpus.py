"""Table readers and column helpers for a text corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Matches one word, treating only ASCII whitespace as a delimiter.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark` or `pages` from `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def only(df: DataFrame, *columns: str) -> DataFrame:
    """Select the first column matching each name exactly.

    All other columns are dropped so that they cannot collide with intermediate column names.
    """
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise ValueError(f"The table lacks the columns {missing_columns}.")
    positional_df = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    return positional_df.select(
        *(F.col(f"c{df.columns.index(name)}").alias(name) for name in columns)
    )


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in the text. Returns 0 for null input."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def held_out() -> Column:
    """Flag the holdout set: the third of documents excluded from training for use in evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
