import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    edge_case_documents,
    random_text,
    uses_python_udf,
    table,
)
from wingweather.llm.fingerprints import (
    CHARACTER_TOKEN_PATTERN,
    fingerprint_documents,
    likeness,
    shared_spans,
    syncmer_anchors,
)


def compute_pair_metric(spark, pairs, metric_fn):
    anchor_cols = (syncmer_anchors(F.col(name)).alias(name) for name in "ab")
    anchors_df = table(spark, pairs, "a string, b string").select(*anchor_cols)
    return [
        value
        for (value,) in anchors_df.select(metric_fn(F.col("a"), F.col("b"))).collect()
    ]


@pytest.mark.parametrize("k, s", [(5, 2), (9, 4), (3, 1)])
def test_anchors_are_kmers_with_minimum_smer_at_either_end(spark, k, s):
    text = random_text(1, 60, "ab") + "a" * 20
    letters_df = table(spark, enumerate(text), "at int, letter string")
    smer_cols = (
        F.xxhash64(F.lead("letter", offset).over(Window.orderBy("at")))
        for offset in range(s)
    )
    hashes = [value for (value,) in letters_df.select(F.xxhash64(*smer_cols)).collect()]
    expected = [
        i
        for i in range(len(text) - k + 1)
        if min(hashes[i : i + k - s + 1]) in (hashes[i], hashes[i + k - s])
    ]
    _, anchors, _ = fingerprint_documents(
        documents(spark, [text]), k, s, CHARACTER_TOKEN_PATTERN
    ).first()
    assert [anchor.position for anchor in anchors] == expected
    assert max(next_pos - pos for pos, next_pos in zip(expected, expected[1:])) <= k - s
    assert len({anchor.hash for anchor in anchors}) == len(
        {text[i : i + k] for i in expected}
    )


def test_similarity_reflects_text_overlap(spark):
    a, b, c = (random_text(seed, 600) for seed in range(3))
    pairs = [
        (a, a),
        (f"{a} {b}", f"{c} {a}"),
        (a, b),
        (None, ""),
        ("x", None),
        ("x y", "x y"),
    ]
    assert compute_pair_metric(spark, pairs, likeness) == pytest.approx(
        [1, 1 / 3, 0, 1, 0, 1], abs=0.03
    )


def test_shared_spans_locates_reordered_passages_in_both_texts(spark):
    a = random_text(1, 100)
    b = random_text(2, 60)
    c = random_text(3, 30)
    spans, null_text_spans = compute_pair_metric(
        spark, [(f"{a} {b}", f"{b} {c} {a}"), (a, None)], shared_spans
    )
    assert [span.other_start - span.start for span in spans] == [90, -100]
    assert [span.start for span in spans] == pytest.approx([0, 100], abs=2)
    assert [span.length for span in spans] == pytest.approx([100, 60], abs=4)
    assert null_text_spans == []


def test_handles_edge_cases_and_empty_input_without_python_udfs(spark):
    result_df = fingerprint_documents(edge_case_documents(spark))
    rows = result_df.select(
        "doc_id", F.size("anchors").alias("size"), "digest"
    ).collect()
    anchor_counts = {row.doc_id: row.size for row in rows}
    assert [anchor_counts[doc_id] for doc_id in (1, 2, 3, 4)] == [0, 0, 0, 1]
    assert anchor_counts[7] == pytest.approx(100_000, rel=0.03)
    assert len(rows) == 9 and len({row.digest for row in rows}) == 6
    assert not uses_python_udf(result_df)
    assert fingerprint_documents(documents(spark, [])).collect() == []
