import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    row_multiset,
    documents,
    edge_case_documents,
    random_text,
    write_tables,
)
from wingweather.llm.corpus import held_out, read_table
from wingweather.llm.language import (
    NgramEncoder,
    document_languages,
    identify_languages,
    train_language_model,
)


@pytest.mark.parametrize("length", [1, 2, 3])
def test_profiles_match_reference_ngram_hypervector_encoding(length):
    encoder = NgramEncoder(dimensions=64, gram_length=length)
    texts = ["", "Abc, ABC abc!", None, "é", "12", "漢字 größe", random_text(1, 900)]
    for text, profile in zip(texts, encoder.profiles(pa.array(texts))):
        normalized = re.sub(r"[\W\d]+", " ", f" {text or ''} ".lower())
        expected = np.zeros(64)
        for ngram, count in Counter(
            zip(*(normalized[i:] for i in range(length)))
        ).items():
            vectors = [
                np.roll(encoder.letter_vector(ord(c)), shift)
                for shift, c in enumerate(ngram[::-1])
            ]
            expected += round(4 * count**0.5) * np.prod(vectors, axis=0)
        assert profile.tolist() == expected.tolist()


def test_held_out_accuracy_is_high_without_label_leakage(spark, data_dir, tmp_path):
    docs = read_table(spark, data_dir, "documents")
    result_df = document_languages(spark, data_dir)
    accuracy = F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    assert (
        result_df.filter("held_out").join(docs, "doc_id").agg(accuracy).first()[0]
        > 0.98
    )

    relabelled_df = docs.withColumn(
        "lang", F.when(held_out(), "xx").otherwise(F.col("lang"))
    )
    relabelled_dir = write_tables(tmp_path, documents=relabelled_df.repartition(3))
    assert row_multiset(document_languages(spark, relabelled_dir)) == row_multiset(
        result_df
    )


def test_handles_edge_cases(spark):
    docs = edge_case_documents(spark)
    rows = identify_languages(docs, train_language_model(docs)).collect()
    predictions = {row.doc_id: (row.lang_pred, row.score) for row in rows}
    assert [predictions[doc_id] for doc_id in (1, 2, 3)] == [("und", 0.0)] * 3
    assert (
        predictions[-8] == ("de", 1.0)
        and predictions[7][0] == predictions[None][0] == "en"
    )
    assert len(rows) == 9 and all(0 <= row.score <= 1 for row in rows)


def test_handles_ties_empty_training_set_and_too_many_languages(spark):
    same_text_df = documents(spark, [(1, "same", "b", "s"), (2, "same", "a", "s")])
    empty_df = documents(spark, [])
    assert (
        identify_languages(same_text_df, train_language_model(same_text_df))
        .first()
        .lang_pred
        == "a"
    )
    assert (
        identify_languages(same_text_df, train_language_model(empty_df))
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(empty_df, train_language_model(empty_df)).collect() == []
    with pytest.raises(ValueError):
        train_language_model(same_text_df, max_languages=1)
