"""Incrementally maintained token totals by source, language and tokenizer version.

Counts are additive, so each change is a signed delta: an insert adds a document's count, a delete
subtracts it, and an update does both. Committing a batch tokenizes only the documents in that
batch, and adds the aggregated deltas to the previous totals.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator, Mapping
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from wingweather.llm.batches import make_text_udf
from wingweather.llm.corpus import only, word_count
from wingweather.sources.folders import Folder
from wingweather.sources.tables import BatchTable, create_empty_df

# Maps each tokenizer version to a function that returns the token count of a text column.
Tokenizers = Mapping[str, Callable[[Column], Column]]

ROLLUP_KEYS = ("source", "lang", "tokenizer")
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs long, n_tokens long"
)

# Pre-tokenization regex that byte-level BPE applies before merging bytes.
BPE_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_MAX_WHITESPACE_RUN = 100_000


def load_bpe_tokenizer(
    rank_file: str, split_pattern: str = BPE_SPLIT_PATTERN
) -> Tokenizers:
    """Load a tiktoken vocabulary, versioned by its file name and content hash.

    Special tokens are treated as ordinary text. The tokenizer cannot handle arbitrarily long
    whitespace runs, so they are counted in chunks of 100,000 characters.
    """
    content = Path(rank_file).read_bytes()
    version = f"{Path(rank_file).stem}@{sha256(content + split_pattern.encode()).hexdigest()[:8]}"
    encoding_cache: list[tiktoken.Encoding] = []

    def count_bpe_tokens(texts: pa.Array) -> list[int]:
        if not encoding_cache:
            lines = map(bytes.split, content.splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
            encoding_cache.append(
                tiktoken.Encoding(
                    version,
                    pat_str=split_pattern,
                    mergeable_ranks=ranks,
                    special_tokens={},
                )
            )
        return [
            sum(
                len(encoding_cache[0].encode_ordinary(chunk))
                for chunk in _split_long_whitespace(text or "")
            )
            for text in texts.to_pylist()
        ]

    return {version: make_text_udf(count_bpe_tokens, "long")}


def load_default_tokenizers(tokenizer_dir: str | None = None) -> Tokenizers:
    """Load the word counter and the 50k BPE vocabulary from `tokenizer_dir` or `$TOKENIZER_DIR`."""
    rank_file = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"
    )
    return {"words": word_count, **load_bpe_tokenizer(str(rank_file))}


def count_tokens(documents: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Return `doc_id`, `source`, `lang`, `tokenizer` and `n_tokens` for each row and tokenizer.

    Texts are not truncated, and a null or empty text has 0 tokens. Duplicate rows are preserved.
    """
    count_structs = [
        F.struct(
            F.lit(version).alias("tokenizer"), count_fn(F.col("text")).alias("n_tokens")
        )
        for version, count_fn in tokenizers.items()
    ]
    documents = only(documents, "doc_id", "source", "lang", "text")
    counts_df = documents.select(
        "doc_id", "source", "lang", F.array(*count_structs).alias("counts")
    )
    return counts_df.select("doc_id", "source", "lang", F.inline_outer("counts"))


def insert_deltas(counts_df: DataFrame) -> DataFrame:
    """Return positive deltas for inserted documents, given their `count_tokens` output."""
    return _signed_deltas(counts_df, 1)


def delete_deltas(counts_df: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents, given their most recent counts."""
    return _signed_deltas(counts_df, -1)


def update_deltas(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return deltas for documents whose token count, source or language has changed."""
    return delete_deltas(before_df).unionByName(insert_deltas(after_df))


class TokenRollup:
    """Persisted totals of `n_docs` and `n_tokens` by `source`, `lang` and `tokenizer`.

    Each commit writes a new version of the totals, named by sequence number and batch id, which
    becomes visible only once it is complete. The totals and the record of applied batches thus
    change atomically: an interrupted commit has no effect, and retries are idempotent. Concurrent
    writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._versions = BatchTable(
            Folder(spark, path), DataType.fromDDL(_TOTALS_SCHEMA)
        )

    def totals(self) -> DataFrame:
        """Return the current totals, or an empty DataFrame before the first commit."""
        version_names = self._versions.batches()
        if not version_names:
            return create_empty_df(self._versions.spark, self._versions.schema)
        return self._versions.read_batch(max(version_names))

    def subtotals(self) -> DataFrame:
        """Return the totals plus per-tokenizer subtotals over `all_sources`, `all_langs` or both."""
        grouping_sets = [
            ROLLUP_KEYS,
            ("source", "tokenizer"),
            ("lang", "tokenizer"),
            ("tokenizer",),
        ]
        grouping_flags = (
            F.grouping(key).cast("boolean").alias(f"all_{key}s")
            for key in ROLLUP_KEYS[:2]
        )
        return (
            self.totals()
            .groupingSets(grouping_sets, *ROLLUP_KEYS)
            .agg(*grouping_flags, *_sum_aggregates())
        )

    def commit(self, deltas_df: DataFrame, batch_id: object) -> bool:
        """Apply `deltas_df` and return True, or return False if `batch_id` was already committed.

        The signature is compatible with `foreachBatch`. A null source or language forms its own
        group. Groups whose totals reach 0 are dropped. Batches are commutative, so a delete may
        arrive before its insert, leaving the group temporarily negative. An empty batch still
        marks its id as committed.
        """
        batch_hash = sha256(str(batch_id).encode()).hexdigest()[:32]
        version_names = self._versions.batches()
        if any(name.endswith(batch_hash) for name in version_names):
            return False
        combined_df = self.totals().unionByName(
            only(deltas_df, *self._versions.schema.names)
        )
        totals_df = (
            combined_df.groupBy(*ROLLUP_KEYS)
            .agg(*_sum_aggregates())
            .filter("n_docs != 0 OR n_tokens != 0")
        )
        self._versions.append(totals_df, f"{len(version_names):012}-{batch_hash}")
        return True


def _signed_deltas(counts_df: DataFrame, sign: int) -> DataFrame:
    token_delta = F.coalesce("n_tokens", F.lit(0)) * sign
    delta_cols = {
        "n_docs": F.lit(sign).cast("long"),
        "n_tokens": token_delta.cast("long"),
    }
    return only(counts_df, *ROLLUP_KEYS, "n_tokens").withColumns(delta_cols)


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_docs", "n_tokens")]


def _split_long_whitespace(text: str) -> Iterator[str]:
    split_offsets = [0]
    if len(text) > _MAX_WHITESPACE_RUN:
        for match in re.finditer(r"\s{100,}", text):
            split_offsets += range(
                match.start() + _MAX_WHITESPACE_RUN, match.end(), _MAX_WHITESPACE_RUN
            )
    return (text[start:stop] for start, stop in pairwise([*split_offsets, len(text)]))
