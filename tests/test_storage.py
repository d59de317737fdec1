"""Tests for tables, scratch storage and the database, focusing on recovery from failed writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import (
    at,
    row_multiset,
    make_df,
    observation,
    observations,
    report,
    reports,
)
from wingweather.plans.observations import merge_revisions, write_compacted_observations
from wingweather.session import new_session_with_settings
from wingweather.sources import scratch
from wingweather.sources.database import Database
from wingweather.sources.folders import Folder
from wingweather.sources.tables import BatchTable, MergeTable, Table
from wingweather.sources.warehouse import Warehouse

pytestmark = pytest.mark.usefixtures("spark")


class SimulatedCrash(Exception):
    pass


def rows(*values):
    return make_df("id long, text string", values)


def inject_crash_before_mark(patch, crash_marker):
    original_mark = Folder.mark

    def mark_or_crash(folder, marker):
        if marker == crash_marker:
            raise SimulatedCrash
        original_mark(folder, marker)

    patch.setattr(Folder, "mark", mark_or_crash)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path / "table")


@pytest.fixture
def by_tens(folder):
    table = MergeTable(folder, rows().schema, {"ten": "id DIV 10"}, ["id"])
    table.replace(rows((1, "old"), (2, "old"), (11, "old")))
    return table


def test_table_is_empty_until_written_and_create_preserves_existing_rows(folder):
    table = Table(folder, rows().schema)
    assert table.read().dtypes == rows().dtypes and table.read().isEmpty()
    table.append(make_df("id int", [(1,)]))
    table.create()
    table.insert(make_df("x long, y string", [(1, "by position")]))
    assert row_multiset(table.read()) == row_multiset([(1, None), (1, "by position")])
    assert row_multiset(table.replace(rows((2, "new")))) == row_multiset([(2, "new")])


def test_uncommitted_batch_is_invisible_and_its_run_number_is_reused(
    spark, folder, monkeypatch
):
    table = BatchTable(folder, rows().schema)
    table.append(rows((1, "a")), "run-1")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_before_mark(patch, "_COMPLETE")
        table.append(rows((2, "half")), "run-2")
    assert row_multiset(table.read()) == row_multiset([(1, "a")])
    assert table.next_run_no() == 2
    table.append(rows((2, "b")), "run-2")
    assert row_multiset(table.read()) == row_multiset([(1, "a"), (2, "b")])
    assert row_multiset(spark.read.parquet(folder.path), "id", "text") == row_multiset(
        table.read()
    )


def test_merge_rewrites_only_affected_partitions(by_tens, folder):
    unaffected_files = sorted(Path(folder.path, "ten=1").iterdir())
    merged_df = by_tens.upsert(rows((2, "new"), (25, "new")), ["id"])
    assert row_multiset(merged_df) == row_multiset(
        [(1, "old"), (2, "new"), (11, "old"), (25, "new")]
    )
    assert sorted(Path(folder.path, "ten=1").iterdir()) == unaffected_files


def test_merge_skips_shuffle_for_unchanged_rows_in_large_files(spark, folder):
    table = MergeTable(folder, rows().schema, {"half": "coalesce(id % 2, 0)"}, ["id"])
    initial_df = spark.range(30_000).selectExpr(
        "nullif(id, 0) AS id", "sha2(string(id), 256) AS text"
    )
    initial_rows = row_multiset(table.replace(initial_df))
    combined_ids = []

    def keep_existing(existing_df, _):
        combined_ids.extend(row_multiset(existing_df, "id"))
        return existing_df

    changes = [(None, "new"), (1, "new"), (-2, "new")]
    assert (
        row_multiset(table.merge(rows(*changes), keep_existing, ["id"])) == initial_rows
    )
    assert {(None,), (1,)} <= set(combined_ids) and len(combined_ids) < 1500

    unchanged_rows = [row for row in initial_rows if row[0] not in (None, 1)]
    assert row_multiset(table.upsert(rows(*changes), ["id"])) == row_multiset(
        unchanged_rows + changes
    )
    rerun_df = table.upsert(rows(*changes), ["id"])
    assert (
        row_multiset(rerun_df) == row_multiset(unchanged_rows + changes)
        and len(rerun_df.inputFiles()) <= 4
    )


def test_new_session_inherits_all_but_static_settings(spark):
    conf = SimpleNamespace(
        getAll={scratch.CHECKPOINT_SETTING: "elsewhere", "a": "1", "b": "1"}
    )
    session = new_session_with_settings(
        SimpleNamespace(conf=conf, newSession=spark.newSession), {"b": "2"}
    )
    assert (
        session.conf.get("a"),
        session.conf.get("b"),
        spark.conf.get("b", None),
    ) == ("1", "2", None)


def test_merge_recovers_partition_lost_during_publish(by_tens, folder, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_before_mark(patch, "_PUBLISHED")
        by_tens.upsert(rows((2, "new")), ["id"])
    Table(folder / "ten=0", rows().schema).replace(rows())
    assert row_multiset(by_tens.read()) == row_multiset(
        [(1, "old"), (2, "new"), (11, "old")]
    )
    by_tens.upsert(rows((11, "new")), ["id"])
    on_disk_df = folder.spark.read.parquet(folder.path)
    assert row_multiset(on_disk_df, "id", "text") == row_multiset(
        [(1, "old"), (2, "new"), (11, "new")]
    )


def test_merge_interrupted_before_commit_leaves_table_unchanged(by_tens, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_before_mark(patch, "_COMPLETE")
        by_tens.upsert(rows((2, "new")), ["id"])
    assert row_multiset(by_tens.read()) == row_multiset(
        [(1, "old"), (2, "old"), (11, "old")]
    )


def test_merge_can_empty_partition_despite_crash_during_publish(
    by_tens, folder, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_before_mark(patch, "_PUBLISHED")
        by_tens.exchange(rows((11, "old")), rows((3, "new")), ["id"])
    assert row_multiset(by_tens.read(), "id") == row_multiset([(1,), (2,), (3,)])
    by_tens.upsert(rows(), ["id"])
    assert row_multiset(folder.spark.read.parquet(folder.path), "id") == row_multiset(
        [(1,), (2,), (3,)]
    )


def test_merge_rejects_mismatched_partitioning(by_tens, folder):
    with pytest.raises(ValueError, match="partitioned"):
        MergeTable(folder, rows().schema, {"ten": "id DIV 20"}, ["id"]).upsert(
            rows(), ["id"]
        )


def test_one_revised_observation_rewrites_one_bucket_of_one_month(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), buckets=4)
    initial_rows = [
        observation(f"2020-{m:02}-01", f"S{n}") for m in (1, 2, 3) for n in range(12)
    ]
    files_before = set(
        write_compacted_observations(
            observations(*initial_rows), warehouse
        ).inputFiles()
    )
    revision_df = observations(observation("2020-02-01", tmp="new"))
    files_after = set(merge_revisions(revision_df, warehouse, "one").inputFiles())
    assert (
        len(files_before) >= 9
        and len(files_before - files_after) == len(files_after - files_before) == 1
    )
    assert all("/observed_year=2020/" in file for file in files_after)


def test_partition_count_is_bounded_for_sparse_report_numbers(warehouse):
    sparse_df = reports(*(report(n * 1024 * 10**6) for n in range(-50, 50)))
    assert len(warehouse.current_reports.replace(sparse_df).inputFiles()) == 1


def test_batch_revision_is_atomic_and_replayed_batches_are_skipped(
    spark, folder, monkeypatch
):
    table = BatchTable(folder, rows().schema, {"ten": "id DIV 10"})
    for run_no in (1, 2, 3):
        table.append(rows((run_no * 7, "a")), f"run-{run_no}")

    def revise_batches():
        table.revise(["run-2", "run-3"], lambda df: df.filter("id != 14"))

    for marker, expected_ids in (("_COMPLETE", [7, 14, 21]), ("_RETIRED", [7, 21])):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            inject_crash_before_mark(patch, marker)
            revise_batches()
        assert row_multiset(table.read(), "id") == row_multiset(zip(expected_ids))
    table.compact(table.batches())
    table.append(rows((21, "a")), "run-3")
    assert len(table.batches()) == 1 and table.next_run_no() == 4
    on_disk_df = spark.read.parquet(folder.path)
    assert (
        row_multiset(table.read(), "id")
        == row_multiset(on_disk_df, "id")
        == row_multiset([(7,), (21,)])
    )


def test_revised_table_recovers_folder_lost_during_publish(folder, monkeypatch):
    table = Table(folder, rows().schema)
    table.replace(rows((1, "a"), (2, "b")))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_before_mark(patch, "_PUBLISHED")
        table.revise(lambda df: df.filter("id = 2"))
    rows().write.parquet(folder.path, mode="overwrite")
    assert row_multiset(table.read()) == row_multiset([(2, "b")])
    assert row_multiset(table.append(rows((3, "c")))) == row_multiset(
        [(2, "b"), (3, "c")]
    )


def test_warehouse_creates_typed_tables_and_binds_parameters(spark, warehouse):
    warehouse.create()
    assert all(table.folder.exists() for table in warehouse.tables().values())
    assert (
        spark.read.parquet(warehouse.links.folder.path).schema == warehouse.links.schema
    )
    warehouse.links.append(make_df("airport_id string", [("AAA",), ("it's",)]))
    result_df = warehouse.sql(
        "SELECT airport_id FROM {links} WHERE airport_id = :id", id="it's"
    )
    assert row_multiset(result_df) == row_multiset([("it's",)])


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (file,) = scratch.materialize(rows((1, "a")).coalesce(1)).inputFiles()
    configured_dir = spark.conf.get(scratch.CHECKPOINT_SETTING, None)
    assert (configured_dir or spark.sparkContext.getCheckpointDir()).removeprefix(
        "file:"
    ) in file


def test_short_lived_results_deletes_only_results_created_in_scope(spark):
    outer_df = scratch.materialize(rows((1, "a")))
    with scratch.short_lived_results():
        temp_file = scratch.materialize(outer_df).inputFiles()[0]
    assert not Folder(spark, temp_file).exists()
    assert row_multiset(outer_df) == row_multiset([(1, "a")])


def test_cleanup_deletes_intermediates_and_discard_deletes_result(spark):
    intermediate_files = []

    def build():
        intermediate_df = scratch.materialize(rows((1, "a")))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    result_df = scratch.materialize_with_cleanup(build)
    assert (
        row_multiset(result_df) == row_multiset([(1, "a")])
        and not Folder(spark, intermediate_files[0]).exists()
    )
    scratch.discard(result_df)
    assert not Folder(spark, result_df.inputFiles()[0]).exists()
    with pytest.raises(KeyError):
        scratch.discard(rows())


def test_database_requires_jdbc_url_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="jdbc.url"):
        Database.configured(spark)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_SETTING):
        scratch.new_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "step"
        )


def test_database_write_is_retried_when_task_writes_duplicates(spark, monkeypatch):
    database = Database.configured(spark)
    original_save = DataFrameWriter.save
    pending_duplicates = [True]

    def save_with_duplicate_once(writer):
        original_save(writer)
        if pending_duplicates and pending_duplicates.pop():
            original_save(rows((1, "a")).write, format="jdbc", mode="append", **options)

    database.create("kept", rows().schema)
    options = {**database.options, "dbtable": database.qualified("kept_incoming")}
    monkeypatch.setattr(DataFrameWriter, "save", save_with_duplicate_once)
    database.replace("kept", rows((1, "a"), (2, "b")))
    assert not pending_duplicates
    assert row_multiset(database.read("kept", split_by="id")) == row_multiset(
        [(1, "a"), (2, "b")]
    )


def test_failed_database_writes_leave_tables_unchanged(spark):
    database = Database.configured(spark, schema="analytics")
    database.replace("kept", rows((1, "a")))
    failing_df = rows((0, "b")).selectExpr("1 DIV id AS id", "text")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        database.replace("kept", failing_df)
    with pytest.raises(Exception, match="ABSENT"):
        database.append_together({"kept": rows((2, "b")), "absent": rows((3, "c"))})
    assert row_multiset(database.query("SELECT * FROM analytics.kept")) == row_multiset(
        [(1, "a")]
    )


def test_database_round_trip(spark):
    database = Database.configured(spark)
    schema = "id long, time timestamp_ntz, x double, t string"
    database.replace("kept", make_df(schema, [(9, None, 0.0, "gone")]))
    time = at("2021-03-14 02:30")
    long_text = "é" * 40_000
    database.replace("kept", make_df(schema, [(1, time, float("nan"), long_text)]))
    database.append("kept", make_df(schema, [(None, None, 1.5, None)]))
    expected = [(1, time, None, long_text), (None, None, 1.5, None)]
    assert row_multiset(database.read("kept", split_by="id")) == row_multiset(expected)
