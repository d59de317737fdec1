"""Logistic regression fitted with MLlib and stored as a small, readable table of weights.

Scoring is a single column expression, so it works in both batch and streaming jobs.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The model is sent to every task. A higher cardinality means that a feature is not categorical.
MAX_LEVELS = 100_000
# Partial sums merge in any order, which changes the last digits; rounding makes fits reproducible.
_WEIGHT_DIGITS = 4

_WEIGHTS_SCHEMA = pa.schema(
    {"input": pa.utf8(), "level": pa.utf8(), "weight": pa.float64()}
)


class Term(NamedTuple):
    """A numeric feature, one `level` of a categorical feature, or the intercept (no `input`)."""

    input: str | None = None
    level: str | None = None


@dataclass(frozen=True)
class Scorecard:
    """Model weights in log-odds. Missing values and unseen levels contribute zero."""

    weights: dict[Term, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label_col: str,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        penalty: float = 2.0,
    ) -> Scorecard:
        """Fit a model to a 0/1 label. Numeric features should be centred and roughly unit scale.

        Every level of a categorical feature gets a weight. The L2 penalty does not grow with the
        row count, so it shrinks the weights of rare levels and has little effect on common ones.
        """
        row_count, positive_count = df.agg(
            F.count("*"), F.expr(f"count_if(int({label_col}) = 1)")
        ).first()
        if positive_count in (0, row_count):
            return cls(
                {
                    Term(): math.log(
                        (positive_count + 1) / (row_count - positive_count + 1)
                    )
                }
            )

        levels = _levels(df, categorical_cols)
        terms = [*map(Term, numeric_cols), *levels]
        training_df = _with_features(df, numeric_cols, categorical_cols, levels)
        training_df = training_df.select(
            "features", F.expr(f"double({label_col}) AS label")
        )
        estimator = LogisticRegression(
            regParam=penalty / row_count, standardization=False, tol=1e-5
        )
        model = estimator.fit(training_df)
        term_weights = zip(
            [Term(), *terms], [model.intercept, *model.coefficients.toArray()]
        )
        return cls(
            {
                term: round(float(weight), _WEIGHT_DIGITS)
                for term, weight in term_weights
            }
        )

    @classmethod
    def from_rows(cls, df: DataFrame) -> Scorecard:
        weights = {Term(row.input, row.level): row.weight for row in df.collect()}
        return cls({term: weights[term] for term in sorted(weights, key=repr)})

    def to_rows(self, spark: SparkSession) -> DataFrame:
        """Return the weights as a DataFrame of `input`, `level` and `weight`, for storage."""
        rows = [
            {**term._asdict(), "weight": weight}
            for term, weight in self.weights.items()
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(rows, _WEIGHTS_SCHEMA)
        ).coalesce(1)

    def probability(self) -> Column:
        log_odds = F.lit(0.0)
        categorical_weights: dict[str, dict[str, float]] = {}
        for (name, level), weight in self.weights.items():
            if level is None:
                log_odds += weight if name is None else weight * _numeric_feature(name)
            else:
                categorical_weights.setdefault(name, {})[level] = weight
        for name, level_weights in categorical_weights.items():
            lookup = F.from_json(
                F.lit(json.dumps(level_weights)), "map<string, double>"
            )
            log_odds += F.coalesce(
                F.try_element_at(lookup, F.col(name).cast("string")), F.lit(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))


def _numeric_feature(name: str) -> Column:
    return F.expr(f"ifnull(nanvl(double({name}), 0D), 0D)")


def _categorical_levels(categorical_cols: Sequence[str]) -> Column:
    tokens = (F.expr(f"'{name}=' || string({name})") for name in categorical_cols)
    return F.array_compact(F.array(*tokens).cast("array<string>"))


def _levels(df: DataFrame, categorical_cols: Sequence[str]) -> list[Term]:
    if not categorical_cols:
        return []
    distinct_levels = (
        df.select(F.explode(_categorical_levels(categorical_cols)))
        .distinct()
        .take(MAX_LEVELS + 1)
    )
    if len(distinct_levels) > MAX_LEVELS:
        raise ValueError(
            f"{', '.join(categorical_cols)} have more than {MAX_LEVELS} levels."
        )
    return sorted(Term(*level.split("=", 1)) for (level,) in distinct_levels)


def _with_features(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    levels: Sequence[Term],
) -> DataFrame:
    """Add a `features` vector: the numeric features, then a sparse one-hot encoding of the levels."""
    dense = F.array(*map(_numeric_feature, numeric_cols)).cast("array<double>")
    if not levels:
        return df.withColumn("features", array_to_vector(dense))
    vocabulary = [f"{name}={level}" for name, level in levels]
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "_levels", "_sparse")
    input_exprs = {
        "_dense": array_to_vector(dense),
        "_levels": _categorical_levels(categorical_cols),
    }
    assembler = VectorAssembler(inputCols=["_dense", "_sparse"], outputCol="features")
    return assembler.transform(vectorizer.transform(df.withColumns(input_exprs)))
