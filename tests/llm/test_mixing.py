from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    row_multiset,
    documents,
    edge_case_documents,
    random_text,
    write_tables,
    table,
)
from tests.llm.corpora import with_conflicting_columns as clashing
from wingweather.llm.mixing import (
    cycling_weights,
    allocate_token_budget,
    build_mixed_corpus,
    source_mix,
)

DOC_SIZES_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def test_allocation_matches_sequential_scan_in_hash_order(spark):
    sizes_df = table(
        spark, [(n, "aab"[n % 3], n % 17) for n in range(6000)], DOC_SIZES_SCHEMA
    )
    weights_df = table(spark, [("a", 1.0), ("b", 4.0)], WEIGHTS_SCHEMA)
    actual = {
        row.doc_id: row.taken
        for row in allocate_token_budget(sizes_df, weights_df, total=50_000).collect()
    }

    expected = Counter()
    sorted_rows = sizes_df.orderBy(F.xxhash64(F.lit(0), "doc_id")).collect()
    for source, budget in (("a", 10_000), ("b", 40_000)):
        for row in [row for row in sorted_rows if row.source == source] * 3:
            expected[row.doc_id] += min(row.size, budget)
            budget -= min(row.size, budget)
    assert actual == dict(expected)


def test_redistributes_excess_budget_to_cap_sources_at_three_epochs(spark, tmp_path):
    source_sizes = {"Z": 900, "a": 60, "é": 10, None: 30}
    rows = [
        (1000 * source_idx + n, random_text(n, 10), "en", source)
        for source_idx, (source, size) in enumerate(source_sizes.items())
        for n in range(size // 10)
    ]
    mix_df = source_mix(spark, write_tables(tmp_path, documents=documents(spark, rows)))
    totals_df = mix_df.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    assert set(row_multiset(totals_df)) == {
        ("Z", 900, 700.0, 700),
        ("a", 60, 180.0, 180),
        ("é", 10, 30.0, 30),
        (None, 30, 90.0, 90),
    }


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources_df = table(
        spark, [(name,) for name in ("b", None, "é", "B", "", "b")], "source string"
    )
    assert dict(cycling_weights(sources_df).collect()) == {
        "": 1,
        "B": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


def test_handles_edge_case_sizes_and_weights_regardless_of_partitioning(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", 5),
        (2, "a", None),
        (3, "a", -4),
        (4, "x", 9),
    ]
    sizes_df = clashing(table(spark, rows, DOC_SIZES_SCHEMA))
    weights_df = table(
        spark, [("a", 1.0), ("x", None), ("absent", 5.0)], WEIGHTS_SCHEMA
    )
    allocation_df = allocate_token_budget(sizes_df, weights_df)
    assert dict(allocation_df.groupBy("source").sum("taken").collect()) == {
        "a": 24,
        "x": 0,
    }
    assert row_multiset(allocation_df) == row_multiset(
        allocate_token_budget(sizes_df.repartition(5), weights_df)
    )
    assert (
        sum(
            row.taken
            for row in allocate_token_budget(sizes_df, weights_df, total=999).collect()
        )
        == 45
    )


def test_mixed_corpus_preserves_word_count_and_only_truncates_texts(spark):
    docs = edge_case_documents(spark)
    text_by_id = {row["doc_id"]: row["text"] or "" for row in docs.collect()}
    mixed_rows = build_mixed_corpus(docs, cycling_weights(docs)).collect()
    total_words = sum(
        len((row["text"] or "").encode().split()) for row in docs.collect()
    )
    assert sum(len(row.text.encode().split()) for row in mixed_rows) == total_words
    assert all(text_by_id[row.doc_id].startswith(row.text) for row in mixed_rows)
    assert all(row.n_chars == len(row.text) for row in mixed_rows)
    assert Counter(row.doc_id for row in mixed_rows) == {
        4: 3,
        5: 6,
        None: 3,
        7: 1,
        -8: 3,
    }


def test_handles_empty_input_and_rejects_invalid_max_epochs(spark):
    empty_df = documents(spark, [])
    assert build_mixed_corpus(empty_df, cycling_weights(empty_df)).collect() == []
    with pytest.raises(ValueError):
        build_mixed_corpus(empty_df, table(spark, [], WEIGHTS_SCHEMA), max_epochs=0)
