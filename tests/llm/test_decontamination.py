import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    edge_case_documents,
    random_text,
    table,
)
from tests.llm.corpora import with_conflicting_columns as clashing
from wingweather.llm.corpus import read_table
from wingweather.llm.decontamination import (
    LeakDetectionConfig,
    benchmark_leaks,
    lcs_length,
    drop_contaminated,
    find_leaks,
)
from wingweather.llm.latent import fit_latent_space
from wingweather.llm.words import split_alphanumeric_words

BENCHMARK_SCHEMA = "item_id long, text string"


def leaked_item_ids(leaks_df):
    rows = sorted(leaks_df.collect(), key=lambda row: row.doc_id)
    return [sorted(leak.item_id for leak in row.leaks) for row in rows]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3), max_size=80), st.lists(st.integers(0, 3)))
def test_lcs_length_matches_dynamic_programming_reference(first, second):
    row = [0] * (len(second) + 1)
    for a in first:
        prev_row = row.copy()
        for j, b in enumerate(second):
            row[j + 1] = prev_row[j] + 1 if a == b else max(prev_row[j + 1], row[j])
    assert lcs_length(first, second) == row[-1]


def test_randomized_svd_matches_exact_singular_values(spark):
    topics = ["ab", "cd", "ef", "gh"]
    texts = [random_text(seed % 8, 10 + seed, topics[seed % 4]) for seed in range(60)]
    queries = split_alphanumeric_words(pa.array(texts[:4]))
    space = fit_latent_space(documents(spark, texts), queries, rank=6, passes=3)

    def compute_tfidf(words):
        counts = space.vocabulary.passages(words).times(
            np.eye(space.vocabulary.columns)
        )
        return counts * space.idf / np.sqrt(len(counts))

    matrix = np.vstack(
        [
            compute_tfidf(split_alphanumeric_words(pa.array(texts))),
            compute_tfidf(queries),
        ]
    )
    singular_values = np.linalg.svd(matrix, compute_uv=False)[:6]
    assert np.linalg.norm(matrix @ space.basis, axis=0) == pytest.approx(
        singular_values, rel=0.01
    )


def test_sample_corpus_leaks_match_substring_search(spark, data_dir):
    items = read_table(spark, data_dir, "benchmark").orderBy("item_id").collect()
    docs = read_table(spark, data_dir, "documents")
    rows = benchmark_leaks(spark, data_dir).join(docs, "doc_id").collect()
    for row in rows:
        assert row["items"] == ",".join(
            str(item_id) for item_id, text in items if text in row.text
        )
    assert sum(row.contaminated for row in rows) > 10


@pytest.mark.parametrize(
    "rules",
    [LeakDetectionConfig(), LeakDetectionConfig(block_bytes=40_000)],
    ids=["one", "two"],
)
def test_detects_paraphrased_items_with_one_or_two_blocks(spark, rules):
    items = [random_text(seed, 12 + seed % 60).split() for seed in range(260)]
    texts = []
    for item_id, words in enumerate(items):
        paraphrase = [
            "other" if i % 5 == 2 else word.upper() for i, word in enumerate(words)
        ]
        texts.append(
            f"{random_text(1000 + item_id, item_id)} {', '.join(paraphrase)} {random_text(2000, 50)}"
        )
    texts += [
        f"{random_text(3000, 40)} {' '.join(words[::-1])}" for words in items[20:40]
    ]
    benchmark = table(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    leaked_ids = leaked_item_ids(find_leaks(documents(spark, texts), benchmark, rules))
    assert np.mean([leaked_ids[item_id] == [item_id] for item_id in range(260)]) >= 0.98
    assert leaked_ids[260:] == [[]] * 20


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    words = random_text(1, 30).split()
    paraphrase = " ".join(
        "other" if i % 5 in (1, 3) else word for i, word in enumerate(words)
    )
    benchmark = table(
        spark, [(7, " ".join(words), "Forty two")], f"{BENCHMARK_SCHEMA}, answer string"
    )
    texts = [
        f"{paraphrase}? It is forty-two.",
        f"{paraphrase}? Nobody knows.",
        "forty two",
    ]
    texts.append(random_text(2, 5000))
    assert leaked_item_ids(find_leaks(documents(spark, texts), benchmark)) == [
        [7],
        [],
        [],
        [],
    ]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    suffix = " ".join(LONG_TEXT.split()[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (4, suffix),
        (4, suffix),
        (None, random_text(5, 40)),
    ]
    benchmark = clashing(table(spark, items, BENCHMARK_SCHEMA))
    rows = find_leaks(edge_case_documents(spark), benchmark).collect()
    leaks = [
        (row.doc_id, leak.item_id, leak.lcs_share) for row in rows for leak in row.leaks
    ]
    assert len(rows) == 9 and leaks == [(5, None, 1.0), (5, None, 1.0), (7, 4, 1.0)]
    clean_rows = drop_contaminated(edge_case_documents(spark), benchmark).collect()
    assert [row.doc_id for row in clean_rows] == [1, 2, 3, 4, None, -8]


def test_handles_empty_inputs_and_corpus_without_words(spark):
    benchmark = table(spark, [(1, random_text(1, 20))], BENCHMARK_SCHEMA)
    assert find_leaks(documents(spark, []), benchmark).collect() == []
    assert leaked_item_ids(find_leaks(documents(spark, [None, "?"]), benchmark)) == [
        [],
        [],
    ]
    assert leaked_item_ids(
        find_leaks(documents(spark, ["text"]), benchmark.limit(0))
    ) == [[]]
