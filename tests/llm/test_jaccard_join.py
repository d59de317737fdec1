import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    random_text,
)
from tests.llm.corpora import with_conflicting_columns as clashing
from wingweather.llm import jaccard_join
from wingweather.llm.corpus import DOCUMENT_COLUMNS, read_table
from wingweather.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_groups,
    near_duplicate_groups,
)
from wingweather.llm.set_relations import TokenSets, SkipIndex, find_similar_sets


def brute_force_jaccard_groups(texts, shingle_size=5, threshold_pct=75):
    """Compute the expected `jaccard_groups` rows by comparing all pairs, with IDs starting at 0."""
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in ((text or "").encode().lower().split() for text in texts)
    ]
    roots, degrees = list(range(len(shingle_sets))), Counter()
    for i, a in enumerate(shingle_sets):
        for j, b in enumerate(shingle_sets[:i]):
            overlap = len(a & b)
            if overlap and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap):
                degrees.update((i, j))
                min_root, max_root = sorted((roots[i], roots[j]))
                roots = [min_root if root == max_root else root for root in roots]
    return Counter(
        (i, len(shingle_sets[i]), roots[i], degrees[i])
        for i in range(len(shingle_sets))
    )


def pack_sets(sets):
    sizes = np.array([len(tokens) for tokens in sets])
    return TokenSets(
        sizes, np.r_[0, sizes.cumsum()], np.concatenate([sorted(s) for s in sets])
    )


SETS_STRATEGY = st.lists(
    st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=25
)


@settings(deadline=None, database=None)
@given(SETS_STRATEGY, SETS_STRATEGY, st.integers(1, 100), st.integers(0, 20))
def test_skip_index_finds_all_similar_pairs(probes, indexed, threshold_pct, num_common):
    common_tokens = set(range(12, 12 + num_common))
    probes, indexed = (
        [tokens | common_tokens for tokens in sets] for sets in (probes, indexed)
    )
    results = find_similar_sets(pack_sets(probes), pack_sets(indexed), threshold_pct)
    assert {(i, j) for i, matches in results for j in matches} == {
        (i, j)
        for i, a in enumerate(probes)
        for j, b in enumerate(indexed)
        if 100 * len(a & b) >= threshold_pct * len(a | b)
    }


def test_near_duplicates_reuse_overlaps_computed_for_one_pivot(monkeypatch):
    verified_candidates = []
    original_overlaps = SkipIndex.overlaps
    monkeypatch.setattr(
        SkipIndex,
        "overlaps",
        lambda *args: verified_candidates.extend(args[2]) or original_overlaps(*args),
    )
    sets = pack_sets([set(range(100)) - {n} for n in range(50)])
    assert sum(len(matches) for _, matches in find_similar_sets(sets, sets, 75)) == 2500
    assert len(verified_candidates) == 50


@pytest.mark.parametrize(
    "width, percent, block_weight", [(5, 75, 8000), (2, 50, 250_000)]
)
def test_chained_edits_and_shared_passages_match_brute_force(
    spark, width, percent, block_weight
):
    rng = random.Random(percent)
    texts = [random_text(seed, rng.choice([3, 8, 30, 120])) for seed in range(25)]
    texts += [
        f"{random_text(100, 40)} {random_text(seed, rng.randint(1, 25))}"
        for seed in range(200, 260)
    ]
    for _ in range(400):
        words = rng.choice(texts).split() or ["again"]
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choice(
            [[], ["new"], [words[pos].upper()]]
        )
        texts.append(rng.choice([" ", "\n\t"]).join(words))
    rng.shuffle(texts)
    result_df = jaccard_groups(documents(spark, texts), width, percent, block_weight)
    assert row_multiset(result_df) == brute_force_jaccard_groups(texts, width, percent)


def make_near_duplicates(seed, count, max_edits):
    """Yield edited copies of a 100-word text, using few replacement words so edits can coincide."""
    rng = random.Random(seed)
    original = random_text(seed, 100).split()
    for _ in range(count):
        edits = {
            rng.randrange(100): rng.choice("xyz")
            for _ in range(rng.randint(0, max_edits))
        }
        yield " ".join(edits.get(i, word) for i, word in enumerate(original))


def test_duplicate_clusters_and_borderline_texts_match_brute_force(spark):
    texts = [*make_near_duplicates(1, 250, 6), *make_near_duplicates(2, 80, 1)]
    texts += [
        f"{text} {random_text(3, 28)}" for text in make_near_duplicates(2, 120, 1)
    ]
    random.Random(0).shuffle(texts)
    docs = documents(spark, texts)
    expected = brute_force_jaccard_groups(texts)
    assert row_multiset(jaccard_groups(docs, block_weight=6000)) == expected
    deduplicated_df = drop_near_duplicates(docs, block_weight=6000)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        {row[2] for row in expected}
    )


def test_multi_block_cluster_is_linked_without_pairwise_block_join(spark, monkeypatch):
    input_counts = []
    original_links = jaccard_join._links
    monkeypatch.setattr(
        jaccard_join,
        "_links",
        lambda *args: input_counts.append(args[0].count()) or original_links(*args),
    )
    groups_df = jaccard_groups(
        documents(spark, make_near_duplicates(4, 900, 1)), block_weight=6000
    )
    assert row_multiset(groups_df.select("component_id", "n_links")) == {(0, 899): 900}
    assert input_counts == [0]


def test_sample_corpus_matches_brute_force(spark, data_dir):
    rows = read_table(spark, data_dir, "documents").orderBy("doc_id").collect()
    assert row_multiset(
        near_duplicate_groups(spark, data_dir)
    ) == brute_force_jaccard_groups([row.text for row in rows])


EDGE_CASE_AND_TIE_ROWS = [
    *EDGE_CASE_ROWS,
    (6, f"{LONG_TEXT} more", "en", "a"),
    (10, "a b c d e f g", "en", "a"),
    (11, "a b c d e f g h", "en", "a"),
    (12, random_text(6, 30), "en", "a"),
    (13, None, None, None),
]


def test_handles_edge_cases_and_similarity_at_threshold(spark):
    result_df = jaccard_groups(clashing(documents(spark, EDGE_CASE_AND_TIE_ROWS)))
    singletons = [
        (1, 0, 1, 0),
        (2, 0, 2, 0),
        (3, 0, 3, 0),
        (13, 0, 13, 0),
        (4, 1, 4, 0),
        (-8, 2, -8, 0),
    ]
    duplicates = [(5, 36, 5, 1), (5, 36, 5, 1), (None, 26, 12, 1), (12, 26, 12, 1)]
    at_threshold = [(10, 3, 10, 1), (11, 4, 10, 1)]
    assert row_multiset(result_df.filter("n_shingles < 99")) == Counter(
        singletons + duplicates + at_threshold
    )
    assert row_multiset(result_df.filter("n_shingles > 99").select("component_id")) == {
        (6,): 2
    }


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    deduplicated_df = drop_near_duplicates(
        clashing(documents(spark, EDGE_CASE_AND_TIE_ROWS))
    )
    assert tuple(deduplicated_df.columns) == DOCUMENT_COLUMNS
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -8,
        1,
        2,
        3,
        4,
        5,
        6,
        10,
        12,
        13,
    ]


def test_handles_empty_input(spark):
    assert jaccard_groups(documents(spark, [])).collect() == []
