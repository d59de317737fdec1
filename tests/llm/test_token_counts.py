import base64
import os
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    edge_case_documents,
    random_text,
)
from wingweather.llm.corpus import word_count
from wingweather.llm.token_counts import (
    TokenRollup,
    load_bpe_tokenizer,
    count_tokens,
    delete_deltas,
    insert_deltas,
    update_deltas,
    load_default_tokenizers,
)

WORD_TOKENIZERS = {"words": word_count}


@pytest.fixture
def rollup(spark, tmp_path):
    return TokenRollup(spark, str(tmp_path / "totals"))


def make_token_counts(spark, rows):
    return count_tokens(documents(spark, rows), WORD_TOKENIZERS)


def expected_totals(rows):
    doc_counts, word_counts = Counter(), Counter()
    for _, text, lang, source in rows:
        doc_counts[source, lang] += 1
        word_counts[source, lang] += len((text or "").encode().split())
    return Counter(
        (*key, "words", doc_counts[key], word_counts[key]) for key in doc_counts
    )


def test_totals_reflect_inserts_deletes_and_updates(spark, rollup):
    assert rollup.totals().collect() == []
    rollup.commit(
        insert_deltas(count_tokens(edge_case_documents(spark), WORD_TOKENIZERS)), 0
    )
    assert row_multiset(rollup.totals()) == expected_totals(EDGE_CASE_ROWS)
    rollup.commit(
        delete_deltas(make_token_counts(spark, EDGE_CASE_ROWS[:5])), "second/batch"
    )
    assert row_multiset(rollup.totals()) == expected_totals(EDGE_CASE_ROWS[5:])
    updated_rows = [(5, "now three words", "fr", "c")]
    rollup.commit(
        update_deltas(
            make_token_counts(spark, EDGE_CASE_ROWS[5:6]),
            make_token_counts(spark, updated_rows),
        ),
        2,
    )
    assert row_multiset(rollup.totals()) == expected_totals(
        updated_rows + EDGE_CASE_ROWS[6:]
    )


def test_commit_handles_replayed_failed_out_of_order_and_empty_batches(spark, rollup):
    first = [(1, "a b", "en", "a")]
    second = [(2, "c", "en", "a")]
    assert rollup.commit(delete_deltas(make_token_counts(spark, first)), "early delete")
    failing_df = insert_deltas(make_token_counts(spark, second)).withColumn(
        "n_docs", F.expr("1 DIV (n_tokens - 1)")
    )
    with pytest.raises(PySparkException):
        rollup.commit(failing_df, "insert")
    assert rollup.commit(
        insert_deltas(make_token_counts(spark, first + second)), "insert"
    )
    assert rollup.commit(insert_deltas(make_token_counts(spark, [])), "empty")
    assert not rollup.commit(
        insert_deltas(make_token_counts(spark, first + second)), "insert"
    )
    assert row_multiset(rollup.totals()) == expected_totals(second)


def test_subtotals_distinguish_null_source_from_all_sources(spark, rollup):
    rollup.commit(
        insert_deltas(
            make_token_counts(spark, [(1, "a b", "en", None), (2, "c", "de", "x")])
        ),
        0,
    )
    subtotals_df = (
        rollup.subtotals()
        .filter("all_langs")
        .select("source", "all_sources", "n_tokens")
    )
    assert set(row_multiset(subtotals_df)) == {
        (None, False, 2),
        ("x", False, 1),
        (None, True, 3),
    }


def test_single_byte_vocabulary_yields_one_token_per_byte(spark, tmp_path):
    ranks_path = tmp_path / "bytes.tiktoken"
    ranks_path.write_bytes(
        b"".join(b"%s %d\n" % (base64.b64encode(bytes([n])), n) for n in range(256))
    )
    rows = [*EDGE_CASE_ROWS, (9, " " * 1_500_000 + "x", "en", "a")]
    counts_df = count_tokens(
        documents(spark, rows), load_bpe_tokenizer(str(ranks_path))
    )
    expected = Counter((row[0], len((row[1] or "").encode())) for row in rows)
    assert row_multiset(counts_df.select("doc_id", "n_tokens")) == expected


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs the public vocabularies"
)
def test_bpe_counts_match_huggingface_tokenizers(spark):
    texts = [random_text(1, 300), "It's  two\n\n lines <|endoftext|> 😀 größer", ""]
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    reference_tokenizer.encode_special_tokens = True
    counts_df = count_tokens(documents(spark, texts), load_default_tokenizers())
    actual = dict(
        counts_df.filter("tokenizer != 'words'").select("doc_id", "n_tokens").collect()
    )
    assert actual == {
        doc_id: len(reference_tokenizer.encode(text).ids)
        for doc_id, text in enumerate(texts)
    }
