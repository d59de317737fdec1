"""Run vectorized functions over text in chunks of about 1 MB to limit Python worker memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 1 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Maps each output column name to an Arrow array, a NumPy array or a list.
Columns = Mapping[str, Any]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to four chunks, unless the session already sets a batch size.

    Spark's default is 64 MB, which the executor and the Python worker each hold off-heap.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, 4 * CHUNK_BYTES)


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of about `CHUNK_BYTES` each, without splitting any text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + CHUNK_BYTES, side="right")),
        )
        yield slice(start, stop)
        start = stop


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the byte size of their `text` column."""
    for batch in batches:
        for chunk_slice in chunk_slices(batch["text"]):
            yield batch[chunk_slice]


def make_text_udf(
    func: Callable[[pa.Array], Any], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from `func`, which takes a chunk and returns one value per text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(texts):
        results = [
            pa.array(func(texts[chunk_slice]), arrow_type)
            for chunk_slice in chunk_slices(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(apply_in_chunks, spark_type)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields mappings of column name to values."""
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)

    return rows.mapInArrow(process_batches, spark_schema)
