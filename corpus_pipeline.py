"""Pipeline that turns raw documents into sharded training data.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus table directory, and
processes the full output of the previous stage. Stages read the five `documents` columns and drop
any others. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wingweather.llm.batches import configure_arrow_batch_size
from wingweather.llm.corpus import DOCUMENT_COLUMNS, read_table
from wingweather.llm.decontamination import drop_contaminated
from wingweather.llm.jaccard_join import drop_near_duplicates
from wingweather.llm.mixing import cycling_weights, build_mixed_corpus
from wingweather.llm.sharding import assign_shards
from wingweather.llm.toxicity import drop_toxic, train_toxicity_model, training_labels
from wingweather.sources.scratch import discard, materialize_with_cleanup


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of at least 0.7. Null text is scored as empty text."""
    configure_arrow_batch_size(spark)
    return drop_toxic(docs, train_toxicity_model(docs, training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group. Texts with no words never match."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a `benchmark` item. Null and empty texts are retained."""
    configure_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources using weights that cycle through 1, 2 and 3, preserving total word count.

    A document appears up to three times with its original ID, and one copy per source may be
    truncated. Documents with no words are dropped, and null is treated as a distinct source.
    """
    return build_mixed_corpus(docs, cycling_weights(docs)).select(*DOCUMENT_COLUMNS)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` (one of 40) and a `slot` in it. Rows with equal IDs share a shard."""
    return assign_shards(docs, payload=DOCUMENT_COLUMNS[1:])


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet for the next stage."""
    docs = source_df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_df = materialize_with_cleanup(stage, spark, docs, sf_dir)
        if docs is not source_df:
            discard(docs)
        docs = output_df
    return docs
