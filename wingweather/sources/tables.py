"""Parquet tables with declared schemas and write operations that are safe to retry after a crash.

Every table is a plain folder that `spark.read.parquet` can read. Each assumes a single writer
at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import cached_property
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wingweather.operators.joins import split_by_bloom_filter
from wingweather.operators.sizing import repartition_by_size, estimate_task_count
from wingweather.session import new_session_with_settings
from wingweather.sources.folders import Folder

# Maps each partition column, outermost first, to the integer SQL expression that derives it.
# Partition cardinality must be bounded, e.g. by calendar period or a fixed bucket count.
Partitioning = Mapping[str, str]

# A merge compacts files below this size along with its changes, so small files do not accumulate.
SMALL_FILE_BYTES = 256 * 1024

# Keep input splits small: each task sorts the rows it copies, which take up to 30x their file size.
_SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.files.openCostInBytes": "128k",
}

_COMPLETE = "_COMPLETE"
_PUBLISHED = "_PUBLISHED"
_REPLACES_MARKER_PREFIX = "_REPLACES-"
_RETIRED = "_RETIRED"
_PATH_SCHEMA = StructType().add("path", "string")


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of `schema` by name, filling missing columns with null."""
    input_cols = set(rows.columns)

    def build_cast_expr(name: str, data_type: str) -> str:
        quoted = "`{}`".format(name.replace("`", "``"))
        return f"CAST({quoted if name in input_cols else 'NULL'} AS {data_type}) AS {quoted}"

    return rows.selectExpr(
        [build_cast_expr(field.name, field.dataType.simpleString()) for field in schema]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return conform_to_schema(spark.range(0).select().limit(0), schema)


class Table:
    """A table that supports full overwrites and appends."""

    def __init__(self, folder: Folder, schema: StructType):
        self.spark = folder.spark
        self.folder = folder
        self.schema = schema
        self._pending = folder.hidden_sibling()

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        create_empty_df(self.spark, self.schema).write.mode("ignore").parquet(
            self.folder.path
        )

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        source = self._pending if _is_swap_pending(self._pending) else self.folder
        if not source.exists():
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(source.path)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and return the updated table."""
        return self._store(rows, "overwrite")

    def append(self, rows: DataFrame) -> DataFrame:
        """Append `rows` without deduplicating and return the updated table."""
        return self._store(rows, "append")

    def insert(self, rows: DataFrame) -> DataFrame:
        """Like `append`, but match columns by position, as INSERT ... SELECT does."""
        return self.append(rows.toDF(*self.schema.names[: len(rows.columns)]))

    def revise(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Atomically rewrite the table as `transform(rows)`, using a hidden staging folder."""
        self._finish_swap()
        _write(conform_to_schema(transform(self.read()), self.schema), self._pending)
        self._pending.mark(_COMPLETE)
        self._finish_swap()
        return self.read()

    def _store(self, rows: DataFrame, mode: str) -> DataFrame:
        self._finish_swap()
        conform_to_schema(rows, self.schema).write.mode(mode).parquet(self.folder.path)
        return self.read()

    def _finish_swap(self) -> None:
        if _is_swap_pending(self._pending):
            _write(self.read(), self.folder)
            self._pending.mark(_PUBLISHED)


class BatchTable:
    """A table written in named batches, each of which may be partitioned further.

    A batch is visible only once committed, and writing the same name again overwrites it. Writes
    are therefore idempotent: an interrupted run or a stream replay never loses or duplicates rows.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        partitioning: Partitioning | None = None,
    ):
        self.spark = folder.spark
        self.folder = folder
        self.schema = schema
        self.partitioning = partitioning or {}

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.folder.exists():
            self._write(create_empty_df(self.spark, self.schema), "columns")

    def batches(self) -> list[str]:
        return sorted(self._marked(_COMPLETE) - self._replaced())

    def next_run_no(self) -> int:
        """Return the run number after the last committed batch named by `format_run_batch_name`."""
        return self._next_number("run-")

    def read(self, without: str | None = None) -> DataFrame:
        """Read all committed batches except `without`, including the partition columns."""
        return self.read_batch(*(name for name in self.batches() if name != without))

    def read_batch(self, *batches: str) -> DataFrame:
        return self._load(batches).drop("batch")

    def append(
        self, rows: DataFrame, batch: str, sort_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `rows` as the named batch and return the written batch.

        The write is skipped if `revise` has superseded the batch, as its rows are already stored.
        """
        if self._batch(batch).exists() and batch in self._replaced() | self._marked(
            _RETIRED
        ):
            return _conform_with_partitions(rows, self.schema, self.partitioning)
        self._write(rows, batch, sort_by).mark(_COMPLETE)
        return self.read_batch(batch)

    def batches_with(self, keys_df: DataFrame) -> list[str]:
        """Return the names of the batches with a row that matches `keys_df` on its columns."""
        matched_df = self._load(self.batches()).join(
            keys_df, keys_df.columns, "left_semi"
        )
        return sorted(
            name for (name,) in matched_df.select("batch").distinct().collect()
        )

    def revise(
        self, batches: Collection[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Atomically replace `batches` with one new batch, applying `transform` to their rows."""
        self._retire_replaced()
        name = f"revision-{self._next_number('revision-')}"
        revision_folder = self._write(transform(self.read_batch(*batches)), name)
        for batch in batches:
            revision_folder.mark(_REPLACES_MARKER_PREFIX + batch)
        revision_folder.mark(_COMPLETE)
        self._retire_replaced()

    def compact(self, batches: Collection[str]) -> None:
        """Compact small batches into a single batch with fewer, larger files."""
        if len(batches) > 1:
            self.revise(
                batches, lambda rows: rows.hint("rebalance", *self.partitioning)
            )

    def _retire_replaced(self) -> None:
        for name in self._replaced() - self._marked(_RETIRED):
            self._write(create_empty_df(self.spark, self.schema), name).mark(_RETIRED)

    def _replaced(self) -> set[str]:
        markers = self.folder.marks(f"{_REPLACES_MARKER_PREFIX}*")
        committed = {
            name for name in dict(markers) if (self.folder / name).has(_COMPLETE)
        }
        return {
            marker.removeprefix(_REPLACES_MARKER_PREFIX)
            for name, marker in markers
            if name in committed
        }

    def _marked(self, mark: str) -> set[str]:
        return {
            name.removeprefix("batch=") for name in self.folder.subfolders_with(mark)
        }

    def _next_number(self, prefix: str) -> int:
        names = self._marked(_COMPLETE) | self._marked(_RETIRED) | self._replaced()
        numbers = (
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )
        return max(numbers, default=0) + 1

    def _load(self, batches: Collection[str]) -> DataFrame:
        schema = _with_partition_columns(self.schema, self.partitioning).add(
            "batch", "string"
        )
        if not batches:
            return create_empty_df(self.spark, schema)
        paths = (self._batch(name).path for name in batches)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def _write(
        self, rows: DataFrame, batch: str, sort_by: Sequence[str] = ()
    ) -> Folder:
        output_df = _conform_with_partitions(rows, self.schema, self.partitioning)
        _write(output_df, self._batch(batch), list(self.partitioning), sort_by)
        return self._batch(batch)

    def _batch(self, name: str) -> Folder:
        return self.folder / f"batch={name}"


def format_run_batch_name(run_no: int) -> str:
    """Return the batch name for a run number."""
    return f"run-{run_no}"


class MergeTable:
    """A partitioned table that merges changes by rewriting only the affected partitions.

    Swapping partitions is not atomic, so merged partitions are first written to a hidden staging
    subfolder, where they remain until the next merge. While a swap is pending, reads use the staged
    partitions, and the next merge completes the swap first.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        partitioning: Partitioning,
        sort_by: Sequence[str],
    ):
        self.spark = folder.spark
        self.folder = folder
        self.schema = schema
        self.partitioning = partitioning
        self.sort_by = sort_by
        self._pending = folder / "_pending" / "partitions"
        self._emptied = Table(self._pending / "_emptied" / "paths", _PATH_SCHEMA)
        self._layout = f"_LAYOUT-{crc32(repr(dict(partitioning)).encode()):08x}"

    def create(self) -> None:
        """Create the table folder if missing. The schema is stored with the first partitions."""
        if not self.folder.exists():
            self.folder.mark(self._layout)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return self.partitioned().drop(*self.partitioning)

    def partitioned(self) -> DataFrame:
        """Read the table with its partition columns, to allow partition pruning."""
        if not self.folder.exists():
            return create_empty_df(
                self.spark, _with_partition_columns(self.schema, self.partitioning)
            )
        df = self._load(self.folder)
        if _is_swap_pending(self._pending):
            staged_df = self._load(self._pending)
            pending_paths = self._paths_of(staged_df) | self._emptied_paths()
            df = df.filter(~self._path().isin(*pending_paths)).unionByName(staged_df)
        return df

    def touched_by(self, rows: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions that `rows` map to."""
        return self._rows_at(self._paths_of(rows))

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the whole table with `rows` and return the updated table."""
        self._write(self._gathered(rows), self.folder)
        self.folder.mark(self._layout)
        return self.read()

    def replace_grouped(
        self,
        rows: DataFrame,
        aggregate_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
    ) -> DataFrame:
        """Overwrite the table with `aggregate_fn(rows, partition_cols)`, using a single shuffle.

        The input is range-partitioned in the table's sort order into tasks of bounded size.
        `aggregate_fn` must keep the partition columns, and should group by them, then by `sort_by`.
        """
        df = rows.selectExpr("*", *_partition_exprs(self.partitioning))
        partition_cols = [*self.partitioning]
        num_tasks = estimate_task_count(self.spark, rows.count() * len(df.columns))
        agg_df = aggregate_fn(
            df.repartitionByRange(num_tasks, *partition_cols, *self.sort_by),
            partition_cols,
        )
        schema = _with_partition_columns(self.schema, self.partitioning)
        self._write(conform_to_schema(agg_df, schema), self.folder)
        self.folder.mark(self._layout)
        return self.read()

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        keys: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the affected partitions with `merge_fn(existing_df, changes_df)`.

        Pass `keys` if `merge_fn` leaves rows unchanged when their key is not in `changes_df`.
        Most of those rows are then copied directly, bypassing both `merge_fn` and the shuffle.
        """
        self.create()
        if not self.folder.has(self._layout):
            raise ValueError(
                f"{self.folder.path} is half written or partitioned in another way."
            )
        self._finish_swap()
        affected_paths = self._paths_of(changes_df)
        if affected_paths:
            existing_df, passthrough_df = self._split(affected_paths, changes_df, keys)
            merged_df = self._gathered(merge_fn(existing_df, changes_df))
            self._write(merged_df.unionByName(passthrough_df), self._pending)
            emptied_paths = [
                path for path in affected_paths if not self._pending.has(path)
            ]
            if emptied_paths:
                path_col = F.explode(F.lit(emptied_paths)).alias("path")
                self._emptied.replace(self.spark.range(1).select(path_col))
            self._pending.mark(_COMPLETE)
            self._finish_swap()
        return self.read()

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert `rows`, replacing all existing rows with matching `keys`, and return the table."""
        return self.exchange(rows, rows, keys)

    def exchange(
        self, to_delete: DataFrame, to_insert: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Delete rows matching `to_delete` on `keys`, insert `to_insert`, and return the table."""
        deletes_df = conform_to_schema(to_delete, self.schema)
        inserts_df = conform_to_schema(to_insert, self.schema)
        tombstones_df = deletes_df.selectExpr(*keys, "true AS _gone")
        is_deleted = F.expr(f"any(_gone) OVER (PARTITION BY {', '.join(keys)})")

        def apply_changes(existing_df: DataFrame, _: DataFrame) -> DataFrame:
            existing_count = existing_df.count()
            if not existing_count:
                return inserts_df
            union_df = existing_df.unionByName(tombstones_df, allowMissingColumns=True)
            cell_count = (existing_count + tombstones_df.count()) * len(
                union_df.columns
            )
            flagged_df = repartition_by_size(union_df, keys, cell_count).withColumn(
                "_gone", is_deleted
            )
            return (
                flagged_df.filter("_gone IS NULL").drop("_gone").unionByName(inserts_df)
            )

        return self.merge(
            (
                inserts_df
                if to_delete is to_insert
                else deletes_df.unionByName(inserts_df)
            ),
            apply_changes,
            keys,
        )

    @cached_property
    def _copier(self) -> SparkSession:
        """A session with small input splits, for reading rows rewritten without a shuffle."""
        return new_session_with_settings(self.spark, _SMALL_SPLIT_SETTINGS)

    def _split(
        self, paths: Collection[str], changes_df: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split the rows at `paths` into rows to merge and rows to copy unchanged.

        Only the rows to copy keep their partition columns.
        """
        is_affected = self._path().isin(*paths)
        is_large_file = F.col("_metadata.file_size") >= SMALL_FILE_BYTES
        large_files_df = self._load(self.folder, self._copier).filter(
            is_affected & is_large_file
        )
        if not keys or large_files_df.isEmpty():
            return self._rows_at(paths), large_files_df.limit(0)
        small_files_df = self._load(self.folder).filter(is_affected & ~is_large_file)
        candidates_df, passthrough_df = split_by_bloom_filter(
            large_files_df, conform_to_schema(changes_df, self.schema).select(*keys)
        )
        return (
            small_files_df.unionByName(candidates_df).drop(*self.partitioning),
            passthrough_df,
        )

    def _finish_swap(self) -> None:
        if _is_swap_pending(self._pending):
            staged_df = self._load(self._pending, self._copier)
            _write(
                staged_df, self.folder, list(self.partitioning), self.sort_by, "dynamic"
            )
            for path in self._emptied_paths():
                _write(create_empty_df(self.spark, self.schema), self.folder / path)
            self._pending.mark(_PUBLISHED)

    def _emptied_paths(self) -> set[str]:
        return {path for (path,) in self._emptied.read().collect()}

    def _rows_at(self, paths: Collection[str]) -> DataFrame:
        return (
            self.partitioned()
            .filter(self._path().isin(*paths))
            .drop(*self.partitioning)
        )

    def _paths_of(self, rows: DataFrame) -> set[str]:
        paths_df = _conform_with_partitions(
            rows, self.schema, self.partitioning
        ).select(self._path())
        return {path for (path,) in paths_df.distinct().collect()}

    def _path(self) -> Column:
        return F.concat_ws(
            "/", *(F.concat(F.lit(f"{name}="), name) for name in self.partitioning)
        )

    def _load(self, folder: Folder, session: SparkSession | None = None) -> DataFrame:
        schema = _with_partition_columns(self.schema, self.partitioning)
        return (session or self.spark).read.schema(schema).parquet(folder.path)

    def _gathered(self, rows: DataFrame) -> DataFrame:
        return _conform_with_partitions(rows, self.schema, self.partitioning).hint(
            "rebalance", *self.partitioning
        )

    def _write(self, output_df: DataFrame, folder: Folder) -> None:
        _write(output_df, folder, list(self.partitioning), self.sort_by)


def _is_swap_pending(staging_folder: Folder) -> bool:
    return staging_folder.has(_COMPLETE) and not staging_folder.has(_PUBLISHED)


def _with_partition_columns(
    schema: StructType, partitioning: Partitioning
) -> StructType:
    return StructType(
        [*schema, *(StructField(name, LongType()) for name in partitioning)]
    )


def _partition_exprs(partitioning: Partitioning) -> list[str]:
    return [f"bigint({expr}) AS {name}" for name, expr in partitioning.items()]


def _conform_with_partitions(
    rows: DataFrame, schema: StructType, partitioning: Partitioning
) -> DataFrame:
    exprs = _partition_exprs(partitioning)
    return (
        conform_to_schema(rows, schema).selectExpr("*", *exprs)
        if exprs
        else conform_to_schema(rows, schema)
    )


def _write(
    rows: DataFrame,
    folder: Folder,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    overwrite_mode: str = "static",
) -> None:
    sorted_df = rows.sortWithinPartitions(*partition_by, *sort_by) if sort_by else rows
    writer = sorted_df.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.mode("overwrite").parquet(folder.path)
