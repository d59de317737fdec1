"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical texts into a single shingle set.
2. Prune sets with too many unique shingles to match any other set. Counting the shingles in a
   fixed range of the hash space is enough to rule out most sets.
3. Sort the shingles of the remaining sets in a global order, rarest first, for prefix filtering:
   similar sets must share a shingle in their prefixes.
4. In a large group of near-duplicates (a family), compare each set with the group's core. This
   establishes the links within the family without pairwise comparisons (see `families`).
5. Pack related sets into size-bounded blocks. Join each block with itself and with the blocks that
   share a prefix shingle (see `set_relations`), skipping comparisons within a family.
6. Emit only each set's link count and connectivity from a task, never the individual pairs.

Steps 2, 4 and 5 affect only performance. The links are exact, except for collisions of the 57-bit
shingle hashes. A family is processed in time linear in its size. A set too far from the core to
belong to the family is still compared with every member, across as many tasks as needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingweather.llm.batches import (
    Columns,
    map_batches,
    make_text_udf,
    iter_text_chunks,
)
from wingweather.llm.corpus import DOCUMENT_COLUMNS, only, read_table
from wingweather.llm.families import cliques, family_links, assign_families, stars
from wingweather.llm.set_relations import TokenSets, find_similar_sets
from wingweather.llm.shingles import SHINGLE_BITS, shingle_sets
from wingweather.operators.components import component_labels
from wingweather.operators.joins import (
    join_aggregated,
    apply_bloom_filter,
    repartition_for_fanout,
    with_group_aggregates,
)
from wingweather.session import temporary_settings
from wingweather.sources.scratch import discard, materialize

# Target block size in shingles, counting a fixed overhead of `_SET_WEIGHT` per set.
BLOCK_WEIGHT = 250_000
_SET_WEIGHT = 500

_TEXT_KEY_COLUMNS = ["key_high", "key_low"]
# Each step is materialized, so its shuffle files can be deleted without waiting for GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def jaccard_groups(
    documents: DataFrame,
    width: int = 5,
    percent: int = 75,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Link documents whose sets of `width`-word shingles are at least `percent` similar.

    Returns each row's `doc_id`, `n_shingles`, `component_id` (the minimum id in its connected
    component) and `n_links` (the number of other rows it is linked to). The threshold is inclusive.
    A null text or one without words has no links. Duplicate rows are treated as copies of each
    other. A row with a null id is linked normally, but its id never labels a component.
    Empty input returns an empty result.
    """
    hashed_df = _with_text_hash(only(documents, "doc_id", "text"))
    groups_df = _assign_groups(hashed_df, width, percent, block_weight, cliques)
    return groups_df.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    percent: int = 75,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Keep the document with the minimum id from each `jaccard_groups` group.

    Ties between different texts with that id are broken by hash. Rows with the same id and text
    are deduplicated even if they contain no words.
    """
    hashed_df = _with_text_hash(only(documents, *DOCUMENT_COLUMNS))
    groups_df = _assign_groups(hashed_df, width, percent, block_weight, stars)
    row_key = F.xxhash64("key_high", "doc_id")
    join_keys = ["key_low", "row_key"]
    first_document = F.min(F.struct(*DOCUMENT_COLUMNS)).alias("document")
    distinct_df = (
        hashed_df.withColumn("row_key", row_key).groupBy(*join_keys).agg(first_document)
    )
    representatives_df = groups_df.filter("is_first").withColumn("row_key", row_key)
    return distinct_df.join(representatives_df, join_keys, "left_semi").select(
        "document.*"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group using five-word shingles and a Jaccard threshold of 0.75."""
    return jaccard_groups(read_table(spark, data_dir, "documents"))


def _with_text_hash(documents: DataFrame) -> DataFrame:
    return documents.withColumns(
        {name: F.xxhash64(F.lit(name), "text") for name in _TEXT_KEY_COLUMNS}
    )


def _assign_groups(
    hashed_df: DataFrame,
    width: int,
    percent: int,
    block_weight: int,
    select_families: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Assign each row to a group. `stars` suffices for grouping; exact `n_links` needs `cliques`."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100.")
    doc_keys_df = materialize(hashed_df.select("doc_id", *_TEXT_KEY_COLUMNS))
    keyed_texts_df = hashed_df.select(*_TEXT_KEY_COLUMNS, "text")
    with temporary_settings(hashed_df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        distinct_texts_df = materialize(
            doc_keys_df.groupBy(*_TEXT_KEY_COLUMNS)
            .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
            .join(
                _find_isolated_texts(keyed_texts_df, width, percent),
                _TEXT_KEY_COLUMNS,
                "left",
            )
            .withColumn("set_id", F.monotonically_increasing_id())
        )
        sets_df = materialize(
            _sets(keyed_texts_df, distinct_texts_df.filter("loner_size IS NULL"), width)
        )
        token_sets_df = materialize(
            _with_blocking_key(_sort_tokens_by_frequency(sets_df, percent))
        )
        family_candidates_df = materialize(
            assign_families(token_sets_df, percent, block_weight)
        )
        families_df = materialize(select_families(family_candidates_df))
        blocks_df = materialize(_build_blocks(token_sets_df, families_df, block_weight))
        block_links_df = _links(_build_block_pairs(blocks_df, percent), percent)
        links_df = materialize(block_links_df.unionByName(family_links(families_df)))
    discard(token_sets_df, family_candidates_df, families_df, blocks_df)

    text_groups_df = (
        distinct_texts_df.join(sets_df.select("set_id", "size"), "set_id", "left")
        .join(_resolve_components(links_df, distinct_texts_df), "set_id", "left")
        .selectExpr(
            *_TEXT_KEY_COLUMNS,
            "coalesce(loner_size, size) AS n_shingles",
            "coalesce(first.first_id, first_id) AS component_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(first.set_id = set_id, true) AS is_first",
        )
    )
    return join_aggregated(doc_keys_df, text_groups_df, _TEXT_KEY_COLUMNS).selectExpr(
        "doc_id",
        *_TEXT_KEY_COLUMNS,
        "n_shingles",
        "if(n_shingles = 0, doc_id, component_id) AS component_id",
        "if(n_shingles = 0, 0L, n_links) AS n_links",
        "n_shingles = 0 OR (is_first AND doc_id <=> component_id) AS is_first",
    )


def _find_isolated_texts(
    keyed_texts_df: DataFrame, width: int, percent: int
) -> DataFrame:
    """Find texts that provably share under `percent` of their shingles with all others combined."""
    hash_cutoff = int(min(1.4 * (100 - percent) + 1, 100) / 100 * 2**SHINGLE_BITS)

    def sample_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            sets = shingle_sets(chunk["text"], width)
            sampled_indices = np.flatnonzero(sets.values.to_numpy() < hash_cutoff)
            row_indices = pc.list_parent_indices(sets).take(sampled_indices)
            yield {
                "shingle": sets.values.take(sampled_indices),
                "size": sets.value_lengths().take(row_indices),
                **{name: chunk[name].take(row_indices) for name in _TEXT_KEY_COLUMNS},
            }

    schema = "shingle long, size long, key_high long, key_low long"
    min_aggs = (F.min(name).alias(name) for name in ("size", *_TEXT_KEY_COLUMNS))
    return (
        map_batches(keyed_texts_df, sample_shingles, schema)
        .groupBy("shingle")
        .agg(*min_aggs, F.max("key_high").alias("last_key"))
        .filter("key_high = last_key")
        .groupBy("size", *_TEXT_KEY_COLUMNS)
        .count()
        .filter(f"100 * (size - count) < {percent} * size")
        .selectExpr(*_TEXT_KEY_COLUMNS, "size AS loner_size")
    )


def _sets(keyed_texts_df: DataFrame, candidates_df: DataFrame, width: int) -> DataFrame:
    prefiltered_df = apply_bloom_filter(
        keyed_texts_df, candidates_df.select(*_TEXT_KEY_COLUMNS)
    )
    candidate_texts_df = prefiltered_df.dropDuplicates(_TEXT_KEY_COLUMNS).join(
        candidates_df, _TEXT_KEY_COLUMNS
    )
    shingle_udf = make_text_udf(lambda texts: shingle_sets(texts, width), "array<long>")
    sets_df = candidate_texts_df.select(
        "set_id", "copies", shingle_udf(F.col("text")).alias("shingles")
    )
    return sets_df.withColumn("size", F.size("shingles").cast("long"))


def _sort_tokens_by_frequency(sets_df: DataFrame, percent: int) -> DataFrame:
    """Return the sets with enough shared shingles, encoding those shingles as ascending `tokens`.

    A token is a shingle hash with the log of its frequency in the high bits. Any two similar sets
    have a token in common among their first `prefix` tokens.
    """
    postings_df = sets_df.select("set_id", F.explode("shingles").alias("shingle"))
    shared_shingles_df = postings_df.groupBy("shingle").count().filter("count > 1")
    token = F.expr(f"shiftleft(bigint(log2(count)), {SHINGLE_BITS}) | shingle")
    return (
        join_aggregated(postings_df, shared_shingles_df, "shingle")
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_list(token)).alias("tokens"))
        .join(sets_df.drop("shingles"), "set_id")
        .withColumn(
            "prefix", F.expr(f"int(size(tokens) - ({percent} * size + 99) DIV 100 + 1)")
        )
        .filter("prefix > 0")
    )


def _with_blocking_key(token_sets_df: DataFrame) -> DataFrame:
    """Add each set's block `weight` and `home`, the blocking key that co-locates similar sets.

    Near-duplicates differ in their rarest tokens, but usually share the first token in the same
    frequency bucket as the last token of their prefix.
    """
    bucket_start_expr = (
        f"shiftleft(shiftright(tokens[prefix - 1], {SHINGLE_BITS}), {SHINGLE_BITS})"
    )
    blocking_key_expr = f"filter(slice(tokens, 1, prefix), token -> token >= {bucket_start_expr})[0] AS home"
    return token_sets_df.selectExpr(
        "*", blocking_key_expr, f"size(tokens) + {_SET_WEIGHT} AS weight"
    )


def _build_blocks(
    token_sets_df: DataFrame, families_df: DataFrame, block_weight: int
) -> DataFrame:
    """Collect the `sets` of each `block`, grouped by `family` or, without one, by blocking key."""
    block_count = F.ceil(F.sum("weight") / block_weight).alias("parts")
    block_id = F.xxhash64("kin", F.pmod(F.xxhash64("set_id"), "parts")).alias("block")
    set_metadata_df = (
        token_sets_df.select("set_id", "home", "weight")
        .join(families_df.select("set_id", "family"), "set_id", "left")
        .withColumn("kin", F.xxhash64(F.isnull("family"), F.coalesce("family", "home")))
    )
    assignments_df = with_group_aggregates(
        set_metadata_df, ["kin"], block_count
    ).select("set_id", "family", block_id)
    return (
        token_sets_df.join(assignments_df, "set_id")
        .groupBy("block", "family")
        .agg(
            F.collect_list(
                F.struct("set_id", "copies", "size", "prefix", "tokens")
            ).alias("sets")
        )
    )


def _build_block_pairs(blocks_df: DataFrame, percent: int) -> DataFrame:
    """Return the block pairs to compare as `sets` and `others`; `others` is null for a self-join."""
    cross_pairs_df = (
        _find_candidate_blocks(blocks_df, percent)
        .join(blocks_df, "block")
        .join(blocks_df.selectExpr("block AS other", "sets AS others"), "other")
    )
    self_pairs_df = blocks_df.filter("family IS NULL AND size(sets) > 1")
    pairs_df = repartition_for_fanout(cross_pairs_df, "block", "other").unionByName(
        self_pairs_df, allowMissingColumns=True
    )
    return pairs_df.select("sets", "others")


def _find_candidate_blocks(blocks_df: DataFrame, percent: int) -> DataFrame:
    """Find `block`, `other` pairs passing the prefix and positional filters, outside one family."""
    # Positional filter: a token's position limits the size of a matching set to at most `reach`.
    max_match_size_expr = (
        f"bigint(size(tokens) - position) * {100 + percent} DIV {percent} - size"
    )
    block_index_df = (
        blocks_df.selectExpr(
            "block", "family", "coalesce(family, block) AS side", "inline(sets)"
        )
        .selectExpr("*", "posexplode(slice(tokens, 1, prefix)) AS (position, token)")
        .groupBy("token", "side", "family", "block")
        .agg(
            F.min("size").alias("smallest"),
            F.max(F.expr(max_match_size_expr)).alias("reach"),
        )
    )
    # Join against each family as a single side, then expand to its blocks that contain the token.
    side_index_df = block_index_df.groupBy("token", "side", "family").agg(
        F.min("smallest").alias("smallest"), F.max("reach").alias("reach")
    )
    family_blocks_df = block_index_df.filter("family IS NOT NULL").selectExpr(
        "token", "side", "block AS member"
    )
    candidate_condition = (
        "a.side < b.side AND a.smallest <= b.reach AND b.smallest <= a.reach"
    )
    return (
        block_index_df.alias("a")
        .join(
            side_index_df.alias("b"),
            F.expr(f"a.token = b.token AND {candidate_condition}"),
        )
        .selectExpr("a.block", "b.side", "if(b.family IS NULL, NULL, b.token) AS token")
        .distinct()
        .join(family_blocks_df, ["token", "side"], "left")
        .selectExpr("block", "coalesce(member, side) AS other")
        .distinct()
    )


def _links(block_pairs: DataFrame, percent: int) -> DataFrame:
    """Return each linked set's `links` count and local component `root`, per block pair."""

    def compute_links(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            pair_results = [
                _link_blocks(sets.values, others.values, percent)
                for sets, others in zip(batch["sets"], batch["others"])
            ]
            yield dict(zip(("set_id", "root", "links"), np.hstack(pair_results)))

    return map_batches(block_pairs, compute_links, "set_id long, root long, links long")


def _link_blocks(
    block: pa.StructArray, other_block: pa.StructArray | None, percent: int
) -> np.ndarray:
    all_sets = block if other_block is None else pa.concat_arrays([block, other_block])
    set_ids, copy_counts = (
        all_sets.field(name).to_numpy() for name in ("set_id", "copies")
    )
    roots = set_ids.copy()
    link_counts = np.zeros_like(set_ids)
    probes = _unpack_block(block)
    for probe_index, matches in find_similar_sets(
        probes, _unpack_block(other_block) if other_block else probes, percent
    ):
        match_indices = (
            matches[matches > probe_index]
            if other_block is None
            else matches + len(block)
        )
        link_counts[probe_index] += copy_counts[match_indices].sum()
        link_counts[match_indices] += copy_counts[probe_index]
        roots_to_merge = np.r_[roots[probe_index], roots[match_indices]]
        if roots_to_merge.min() != roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return np.stack([set_ids, roots, link_counts])[:, link_counts > 0]


def _unpack_block(block: pa.StructArray) -> TokenSets:
    tokens = block.field("tokens")
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    return TokenSets(
        block.field("size").to_numpy(),
        offsets - offsets[0],
        tokens.flatten().to_numpy(),
    )


def _resolve_components(links_df: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each linked set's total `links` and its component's representative text as `first`."""
    link_counts_df = links_df.groupBy("set_id").agg(F.sum("links").alias("links"))
    labels_df = component_labels(
        link_counts_df.select("set_id"), links_df.select("set_id", "root")
    )
    labels_df = labels_df.toDF("set_id", "label")
    representative = F.min(
        F.struct(F.isnull("first_id"), "first_id", *_TEXT_KEY_COLUMNS, "set_id")
    ).alias("first")
    representatives_df = (
        labels_df.join(texts, "set_id").groupBy("label").agg(representative)
    )
    return join_aggregated(labels_df, representatives_df, "label").join(
        link_counts_df, "set_id"
    )
