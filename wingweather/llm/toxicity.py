"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The features depend on a lexicon that is itself learned from the labels. To avoid target leakage,
each training text is featurized with a lexicon built from the other folds. Likewise, one GBT model
is fitted per held-out fold, and the out-of-fold predictions are used to calibrate the ensemble's
mean score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingweather.llm.batches import (
    Columns,
    map_batches,
    make_text_udf,
    iter_text_chunks,
)
from wingweather.llm.corpus import (
    DOCUMENT_COLUMNS,
    held_out,
    only,
    read_table,
    text_or_empty,
)
from wingweather.llm.toxicity_features import (
    Lexicon,
    dense_features,
    term_hashes,
    split_deobfuscated_words,
)
from wingweather.operators.ranking import top_per_group
from wingweather.session import run_concurrently
from wingweather.sources.scratch import discard, materialize

THRESHOLD = 0.7

_NUM_FOLDS = 4
# Cap the term frequency per text so that one long text cannot dominate a term's weight.
_MAX_VOTES = 3
_MIN_TOXIC_TEXTS = 2
_MIN_WEIGHT = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. With single-class labels, `trees` is empty and all scores are `constant`."""

    lexicon: Lexicon | None = None
    trees: Sequence[GBTClassificationModel] = ()
    calibration: IsotonicRegressionModel | None = None
    constant: float = 0.0

    def with_score(self, df: DataFrame) -> DataFrame:
        if not self.trees:
            return df.withColumn("score", F.lit(self.constant))
        lexicon = self.lexicon
        features_udf = make_text_udf(
            lambda texts: list(dense_features(texts, lexicon)), "array<double>"
        )
        features_df = df.withColumn(
            "features", array_to_vector(features_udf(F.col("text")))
        )
        scored_df = self.calibration.transform(_with_raw_score(features_df, self.trees))
        return scored_df.select(*df.columns, "score")


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 50_000,
    trees: int = 12,
    max_depth: int = 3,
) -> ToxicityModel:
    """Fit a model on the full `text` of documents that have a `toxic` value of 0 or 1 in `labels`.

    At most `max_examples` labels are sampled by a hash of `doc_id`, and the lexicon keeps its
    `max_terms` highest-weighted terms. Labels with a null id or value are ignored. Identical texts
    are deduplicated and labelled toxic if any copy is. With single-class labels the model always
    predicts that class, and with no labels it predicts 0.
    """
    sampled_labels = (
        only(labels, "doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean").cast("double")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = materialize(
        only(documents, "doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(text_or_empty().alias("text"))
        .agg(F.max("label").alias("label"))
        .withColumn("fold", F.pmod(F.xxhash64("text"), _NUM_FOLDS))
    )
    num_examples, toxic_rate = examples.selectExpr(
        "count(*)", "coalesce(avg(label), 0D)"
    ).first()
    if 0 < toxic_rate < 1:
        # A minimum leaf size keeps the trees from overfitting to individual mislabelled examples.
        min_leaf_size = 1 + int(
            np.sqrt(num_examples * min(toxic_rate, 1 - toxic_rate)) / 2
        )
        classifier = GBTClassifier(
            maxIter=trees,
            maxDepth=max_depth,
            minInstancesPerNode=min_leaf_size,
            stepSize=0.3,
            maxBins=128,
            checkpointInterval=-1,
            seed=0,
        )
        lexicons = _build_fold_lexicons(examples, toxic_rate, max_terms)
        features_df = materialize(_featurize(examples, lexicons))
        model = ToxicityModel(
            lexicons[_NUM_FOLDS], *_fit_calibrated_ensemble(features_df, classifier)
        )
        discard(features_df)
    else:
        model = ToxicityModel(constant=toxic_rate)
    discard(examples)
    return model


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's `doc_id`, the `score` of its full `text`, and the `predicted` label.

    The score estimates the probability that the text is toxic; a score equal to `threshold` counts
    as toxic. Null text is scored as empty. Rows are scored independently, so null ids and
    duplicates are preserved, and empty input gives an empty result.
    """
    scored_df = model.with_score(only(documents, "doc_id", "text")).drop("text")
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the documents that `score_toxicity` predicts to be toxic."""
    scored_df = model.with_score(only(documents, *DOCUMENT_COLUMNS))
    return scored_df.filter(F.col("score") < threshold).drop("score")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity labels, excluding the holdout set."""
    return only(read_table(spark, data_dir, "labels"), "doc_id", "toxic").filter(
        ~held_out()
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on the labels outside the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        documents, train_toxicity_model(documents, training_labels(spark, data_dir))
    )
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def _build_fold_lexicons(
    examples: DataFrame, toxic_rate: float, max_terms: int
) -> list[Lexicon]:
    """Return an out-of-fold lexicon for each fold, followed by one built from all examples."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            words = split_deobfuscated_words(chunk["text"])
            terms = term_hashes(words)
            occurrences = pa.table(
                {"term": np.hstack(terms), "row": np.tile(words.owners, len(terms))}
            )
            occurrences = occurrences.group_by(
                ["term", "row"], use_threads=False
            ).aggregate([([], "count_all")])
            term, row, count = (
                occurrences[name].to_numpy() for name in ("term", "row", "count_all")
            )
            yield {
                "term": term.view(np.int64),
                "fold": chunk["fold"].take(row),
                "label": chunk["label"].take(row),
                "votes": np.minimum(count, _MAX_VOTES),
            }

    def build_term_stats_sql(held_out_fold: int) -> str:
        sum_exprs = {"texts": "label", "toxic": "label * votes", "votes": "votes"}
        fields = (
            f"sum(if(fold = {held_out_fold}, 0, {sum_exprs[name]})) AS {name}"
            for name in sum_exprs
        )
        return f"struct({held_out_fold} AS left_out, {', '.join(fields)})"

    # Wilson score lower bound (z = 2) on the fraction of a term's capped occurrences in toxic texts.
    wilson_lower_bound = (
        "(toxic + 2 - 2 * sqrt(toxic * (votes - toxic) / votes + 1)) / (votes + 4)"
    )
    weights_df = (
        map_batches(
            examples, count_terms, "term long, fold long, label double, votes long"
        )
        .groupBy("term")
        .agg(
            F.array(
                *(F.expr(build_term_stats_sql(fold)) for fold in range(_NUM_FOLDS + 1))
            ).alias("tallies")
        )
        .selectExpr(
            "term",
            f"inline(filter(tallies, tally -> tally.texts >= {_MIN_TOXIC_TEXTS}))",
        )
        .withColumn(
            "weight", (F.expr(wilson_lower_bound) - toxic_rate) / (1 - toxic_rate)
        )
        .filter(F.col("weight") >= _MIN_WEIGHT)
        .select("left_out", "term", "weight")
    )
    top_terms = top_per_group(
        weights_df, ["left_out"], ["weight DESC", "term"], max_terms
    ).toArrow()
    held_out_folds, terms, weights = (column.to_numpy() for column in top_terms.columns)
    return [
        Lexicon(
            terms[held_out_folds == fold].view(np.uint64),
            weights[held_out_folds == fold],
        )
        for fold in range(_NUM_FOLDS + 1)
    ]


def _featurize(examples: DataFrame, lexicons: list[Lexicon]) -> DataFrame:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            folds = chunk["fold"].to_numpy()
            for fold in np.unique(folds):
                fold_rows = chunk.filter(folds == fold)
                features = list(dense_features(fold_rows["text"], lexicons[fold]))
                yield {
                    "fold": fold_rows["fold"],
                    "label": fold_rows["label"],
                    "features": features,
                }

    return map_batches(
        examples, extract_features, "fold long, label double, features array<double>"
    )


def _fit_calibrated_ensemble(
    features_df: DataFrame, classifier: GBTClassifier
) -> tuple[list[GBTClassificationModel], IsotonicRegressionModel]:
    spark = features_df.sparkSession
    # The training set is small and narrow. A single sorted partition makes the fit deterministic.
    train_df = features_df.coalesce(1).sortWithinPartitions("features", "label", "fold")
    train_df = train_df.withColumn("features", array_to_vector(F.col("features")))

    # Hold out a fold only if the others contain both classes. If none qualifies, train on all data.
    fold_labels = features_df.select("fold", "label").distinct().collect()
    folds = [
        held_out_fold
        for held_out_fold in range(_NUM_FOLDS)
        if len({label for fold, label in fold_labels if fold != held_out_fold}) == 2
    ] or [_NUM_FOLDS]
    fit_tasks = (
        partial(classifier.copy().fit, train_df.filter(F.col("fold") != fold))
        for fold in folds
    )
    trees = run_concurrently(spark, *fit_tasks)

    # Anchor points at (0, 0) and (1, 1) keep the calibration defined even with very few examples.
    anchors_df = spark.range(2).selectExpr("double(id) AS label", "double(id) AS raw")
    out_of_fold_scores = (
        _with_raw_score(train_df.filter(F.col("fold") == fold), [model]).select(
            "label", "raw"
        )
        for fold, model in zip(folds, trees)
    )
    isotonic = IsotonicRegression(featuresCol="raw", predictionCol="score")
    return trees, isotonic.fit(
        reduce(DataFrame.union, out_of_fold_scores, anchors_df).coalesce(1)
    )


def _with_raw_score(
    df: DataFrame, trees: Sequence[GBTClassificationModel]
) -> DataFrame:
    scored_df = df.withColumn("raw", F.lit(0.0))
    for model in trees:
        raw_score = F.col("raw") + vector_to_array(F.col("probability"))[1] / len(trees)
        scored_df = model.transform(scored_df).select(
            *df.columns, raw_score.alias("raw")
        )
    return scored_df
