"""Materialize intermediate results in the cluster's shared checkpoint directory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from wingweather.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "made_in_block", default=None
)
_folder_by_df: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()
_local_default: Callable[[], str] | None = None


def set_local_folder_factory(factory: Callable[[], str]) -> None:
    """Register a factory for the checkpoint directory of local sessions that configure none."""
    global _local_default
    _local_default = factory


def new_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Return a unique path that is accessible to every executor."""
    return (
        Folder(spark, _get_checkpoint_root(spark))
        / f"wingweather-{label}-{uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a new folder in shared storage and return the materialized DataFrame.

    The result survives executor loss and has no lineage. Spark also knows its actual size, so a
    join broadcasts it exactly when it is below the broadcast threshold. The folder is deleted by
    `discard`, at the end of a `short_lived_results` block, or otherwise on application exit.
    """
    return _write_and_read_back(rows, _written(rows))


def materialize_with_cleanup(
    build_fn: Callable[..., DataFrame], *args: object
) -> DataFrame:
    """Materialize `build_fn(*args)` and delete any intermediate results it materialized."""
    with short_lived_results():
        df = build_fn(*args)
        folder = _written(df)
    return _write_and_read_back(df, folder)


def discard(*dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames. They must not be read again."""
    for df in dfs:
        _delete_folder(_folder_by_df.pop(df))


@contextmanager
def short_lived_results() -> Iterator[None]:
    """Delete results materialized in this block on exit, so streams do not accumulate files."""
    folders: list[Folder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            _delete_folder(folder)


def _written(rows: DataFrame) -> Folder:
    folder = new_scratch_folder(rows.sparkSession, "step")
    rows.write.mode("errorifexists").parquet(folder.path)
    return folder


def _write_and_read_back(rows: DataFrame, folder: Folder) -> DataFrame:
    scoped_folders = _scoped_folders.get()
    if scoped_folders is None:
        file_system, path = folder.resolve()
        file_system.deleteOnExit(path)
    else:
        scoped_folders.append(folder)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    _folder_by_df[materialized_df] = folder
    return materialized_df


def _delete_folder(folder: Folder) -> None:
    file_system, path = folder.resolve()
    file_system.delete(path, True)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if _local_default is None or sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(_local_default())
    return sc.getCheckpointDir()
