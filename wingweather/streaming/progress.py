"""Streaming helpers for checkpointing, triggers, compaction and watermarks."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wingweather.sources.scratch import short_lived_results
from wingweather.sources.tables import BatchTable
from wingweather.sources.warehouse import Warehouse


def batch_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    write_fn: Callable[[DataFrame, str], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls `write_fn(batch_df, batch_name)`. Replays reuse the batch name."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_results():
            write_fn(batch_df, f"{job_name}-{batch_id}")

    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", (warehouse.root / "progress" / job_name).path)
        .foreachBatch(process_batch)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data available since the last checkpoint, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def compact_stream_batches(warehouse: Warehouse) -> None:
    """Compact each stream's small batches into one. The streams must be stopped first.

    Each stream's latest batch is skipped because it may still be replayed.
    """
    tables = [
        table for table in warehouse.tables().values() if isinstance(table, BatchTable)
    ]
    for job_name in (warehouse.root / "progress").subfolders_with("metadata"):
        for table in tables:
            job_batches = [
                name for name in table.batches() if name.startswith(f"{job_name}-")
            ]
            table.compact(
                sorted(job_batches, key=lambda name: int(name.rpartition("-")[2]))[:-1]
            )


def with_watermark_column(
    stream_df: DataFrame,
    time_col: str,
    max_delay: timedelta,
    output_col: str = "event_time",
) -> DataFrame:
    """Add a watermarked copy of `time_col`, read as UTC since watermarks need a zoned timestamp."""
    epoch_seconds = f"bigint({time_col} - TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    event_time_df = stream_df.withColumn(
        output_col, F.expr(f"timestamp_seconds({epoch_seconds})")
    )
    return event_time_df.withWatermark(
        output_col, f"{max_delay // timedelta(seconds=1)} seconds"
    )
