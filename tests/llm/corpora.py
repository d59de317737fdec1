"""Small test corpora. All text is synthetic, including the toxic examples."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "TEXT key value row group range size score raw features prediction probability label fold "
    "shard slot taken target leaks count anchors scan verdict key_high set_id n_tokens held_out"
).split()


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate random words that rarely recur across seeds, mixed with a few stop words."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.25
            else "".join(rng.choices(alphabet, k=rng.randint(3, 11)))
        )
        for _ in range(num_words)
    )


LONG_TEXT = random_text(99, 200_000)
EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, None),
    (3, " \t\n", "en", "a"),
    (4, "one", "en", None),
    (5, random_text(5, 40), "en", "b"),
    (5, random_text(5, 40), "en", "b"),
    (None, random_text(6, 30), None, "b"),
    (7, LONG_TEXT, "en", "a"),
    (-8, "\x00 Ünï cödé 😀 漢字かな İ \x00\x00", "de", ""),
]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def documents(spark: SparkSession, rows: Iterable[tuple | str | None]) -> DataFrame:
    """Build documents from texts (given sequential IDs) or (doc_id, text, lang, source) tuples."""
    doc_rows = [
        row if isinstance(row, tuple) else (i, row, "en", "a")
        for i, row in enumerate(rows)
    ]
    return table(
        spark, [(*row, len(row[1] or "")) for row in doc_rows], DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    extra_cols = (
        F.lit("clash").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in rows.columns
    )
    return rows.select(*extra_cols, "*")


def edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def write_tables(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def row_multiset(rows: DataFrame) -> Counter:
    return Counter(map(tuple, rows.collect()))


def uses_python_udf(rows: DataFrame) -> bool:
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "InArrow", "InPandas"))
