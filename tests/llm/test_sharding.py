import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    edge_case_documents,
    uses_python_udf,
    write_tables,
)
from wingweather.llm.sharding import (
    assign_shards,
    document_shards,
    rendezvous_shard,
    write_shards,
)


def collect_shard_ids(spark, weights, num_rows=20_000):
    df = spark.range(num_rows).select(rendezvous_shard(F.col("id"), weights))
    return [shard for (shard,) in df.collect()]


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = Counter(collect_shard_ids(spark, [1, 0, 3, 6]))
    assert [counts[shard] for shard in range(4)] == pytest.approx(
        [2000, 0, 6000, 12_000], rel=0.06
    )


def test_adding_or_draining_a_shard_reassigns_minimal_rows(spark):
    before = collect_shard_ids(spark, [1] * 9)
    reassigned = [
        new
        for old, new in zip(before, collect_shard_ids(spark, [1] * 10))
        if old != new
    ]
    assert set(reassigned) == {9} and len(reassigned) == pytest.approx(2000, rel=0.1)
    drained = collect_shard_ids(spark, [1, 1, 0, 1, 1, 1, 1, 1, 1])
    assert {old for old, new in zip(before, drained) if old != new} == {2}


def test_slots_are_contiguous_and_written_in_order(spark, tmp_path):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, 0, id) AS doc_id", "id AS n")
    sharded_df = assign_shards(df, [1, 2], payload=["n"])
    assert row_multiset(sharded_df) == row_multiset(
        assign_shards(df.repartition(7), [1, 2], payload=["n"])
    )
    write_shards(sharded_df, str(tmp_path / "out"), rows_per_file=700)
    slots_by_shard = [
        [
            slot
            for part_dir in sorted(shard_dir.glob("part=*"))
            for (slot,) in read_slots(spark, part_dir)
        ]
        for shard_dir in (tmp_path / "out").glob("shard=*")
    ]
    assert sum(map(len, slots_by_shard)) == 3000
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


def read_slots(spark, path):
    return spark.read.parquet(str(path)).select("slot").collect()


def test_job_computes_record_metadata_without_python_udfs(spark, tmp_path):
    result = document_shards(
        spark, write_tables(tmp_path, documents=documents(spark, EDGE_CASE_ROWS))
    )
    encoded = [(row[0], (row[1] or "").encode()) for row in EDGE_CASE_ROWS]
    expected = Counter(
        (doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded
    )
    assert row_multiset(result.select("doc_id", "size", "text_crc32")) == expected
    assert all(row.grown_shard in (row.shard, 40) for row in result.collect())
    assert not uses_python_udf(result)


def test_handles_edge_cases_and_empty_input(spark):
    rows = assign_shards(
        edge_case_documents(spark), payload=["text", "key", "row", "slot"]
    ).collect()
    assert len({(row.shard, row.slot) for row in rows}) == len(EDGE_CASE_ROWS)
    assert len({row.shard for row in rows if row.doc_id == 5}) == 1
    assert {(row.key, row.row) for row in rows} == {("clash", "clash")}
    assert assign_shards(documents(spark, [])).collect() == []


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        rendezvous_shard(F.lit(1), weights)
