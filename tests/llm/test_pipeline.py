from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    random_text,
    write_tables,
    table,
)
from wingweather.llm.corpus import DOCUMENT_COLUMNS

BENCHMARK_TEXT = random_text(777, 30)


def write_corpus(spark, output_dir, rows, label_rows=()):
    return write_tables(
        output_dir,
        documents=documents(spark, rows),
        labels=table(spark, label_rows, "doc_id long, toxic int"),
        benchmark=table(spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"),
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The insults are synthetic test data.
    texts = {n: random_text(1000 + n, 60) for n in range(90)}
    texts |= {
        n: f"{random_text(1000 + n, 57)} you stupid idiot" for n in range(100, 140)
    }
    texts |= {
        200: texts[0],
        201: f"{texts[1]} more",
        202: f"{random_text(202, 40)} {BENCHMARK_TEXT}",
    }
    rows = [(n, text, "en", "abc"[n % 3]) for n, text in texts.items()]
    corpus_dir = write_corpus(
        spark, tmp_path, rows, [(n, int(n >= 100)) for n in texts if n < 130]
    )

    result = corpus_pipeline.run(spark, corpus_dir).collect()
    assert {row.doc_id for row in result if row.source != "a"} == {
        n for n in range(90) if n % 3
    }
    assert max(row.doc_id for row in result) < 90
    word_counts = Counter(row.source for row in result for _ in row.text.split())
    assert word_counts == {"a": 900, "b": 1800, "c": 2700}
    shard_sizes = Counter(row.shard for row in result)
    slots = sorted((row.shard, row.slot) for row in result)
    assert slots == sorted(
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    )


@pytest.mark.parametrize(
    "name, count", list(zip(dict(corpus_pipeline.STAGES), [9, 8, 9, 16, 9]))
)
def test_stage_handles_edge_cases_and_empty_input(spark, tmp_path, name, count):
    stage = dict(corpus_pipeline.STAGES)[name]
    corpus_dir = write_corpus(spark, tmp_path, [])
    result = stage(spark, edge_case_documents(spark), corpus_dir)
    assert len(result.collect()) == count
    assert tuple(result.columns) == DOCUMENT_COLUMNS + ("shard", "slot") * (
        name == "sharding"
    )
    assert stage(spark, documents(spark, []), corpus_dir).collect() == []
