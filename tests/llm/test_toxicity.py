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
    table,
)
from tests.llm.corpora import with_conflicting_columns as clashing
from wingweather.llm.corpus import held_out, read_table
from wingweather.llm.toxicity import (
    ToxicityModel,
    document_toxicity,
    drop_toxic,
    train_toxicity_model,
    score_toxicity,
)
from wingweather.llm.toxicity_features import FEATURES, Lexicon, dense_features

LABELS_SCHEMA = "doc_id long, toxic int"


def test_dense_features_match_expected_values():
    # The insults are synthetic test data.
    texts = ["YOU 1d10t!", "a moron", "you went by", None, "s.c.u.m"]
    rows = dense_features(
        pa.array(texts), Lexicon(np.array([], np.uint64), np.array([]))
    )
    uppercase, plain, harmless, missing, obfuscated = (
        dict(zip(FEATURES, row)) for row in rows
    )
    assert (uppercase["insult_density"], uppercase["second_person_proximity"]) == (
        0.5,
        1,
    )
    assert (
        uppercase["capitals"] == 0.3
        and uppercase["exclamations"] == uppercase["obfuscations"] == 0.1
    )
    assert (plain["insults"], plain["second_person_proximity"]) == (1, 0)
    assert (harmless["insults"], harmless["second_person_density"]) == (0, 1 / 3)
    assert not any(missing.values()) and obfuscated["obfuscations"] > 0


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_dir, tmp_path
):
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    result = document_toxicity(spark, data_dir)
    holdout = result.where("held_out").join(labels_df, "doc_id").toPandas()
    assert holdout.predicted[holdout.toxic == 1].mean() > 0.8
    assert holdout.predicted[holdout.toxic == 0].mean() < 0.02
    assert ((holdout.score - holdout.toxic) ** 2).mean() < 0.04

    flipped_label = F.when(held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    tables = {
        "documents": docs_df.repartition(3),
        "labels": labels_df.withColumn("toxic", flipped_label),
    }
    assert row_multiset(
        document_toxicity(spark, write_tables(tmp_path, **tables))
    ) == row_multiset(result)


def test_model_learns_unknown_insults_and_scores_edge_cases(spark):
    def make_text(seed, is_toxic):
        return f"{random_text(seed, 30)} {'zzyzx qwxjv zzyzx' * is_toxic} {random_text(-seed - 999, seed % 50)}"

    docs_df = clashing(
        documents(spark, [make_text(n, n % 4 == 0) for n in range(120)] + [None])
    )
    label_rows = [(n, int(n % 4 == 0)) for n in range(120)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (120, 0),
    ]
    model = train_toxicity_model(
        docs_df, clashing(table(spark, label_rows, LABELS_SCHEMA)), trees=3
    )
    unseen_df = documents(
        spark,
        [make_text(500, True), make_text(501, False), make_text(502, True).upper()],
    )
    assert [row.predicted for row in score_toxicity(unseen_df, model).collect()] == [
        1,
        0,
        1,
    ]
    assert [row.doc_id for row in drop_toxic(unseen_df, model).collect()] == [1]

    scores = [
        row.score for row in score_toxicity(edge_case_documents(spark), model).collect()
    ]
    assert (
        len(scores) == 9
        and scores[0] == scores[1]
        and all(0 <= s < 0.7 for s in scores)
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "marks, score", [([], 0.0), ([(0, 0)], 0.0), ([(0, 1), (1, 1)], 1.0)]
)
def test_single_class_or_empty_labels_yield_constant_score(spark, marks, score):
    docs_df = documents(spark, ["first", "second"])
    model = train_toxicity_model(docs_df, table(spark, marks, LABELS_SCHEMA))
    assert [row.score for row in score_toxicity(docs_df, model).collect()] == [
        score,
        score,
    ]


def test_trains_on_two_labels_and_threshold_is_inclusive(spark):
    docs_df = documents(spark, ["first", "second"])
    model = train_toxicity_model(
        docs_df, table(spark, [(0, 0), (1, 1)], LABELS_SCHEMA), trees=2
    )
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs_df, model).collect())
    assert score_toxicity(docs_df, ToxicityModel(constant=0.7)).first().predicted == 1
