"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every vertex into the neighbour with the smallest hash. The graph shrinks by
a constant factor each time, so even a long chain converges in O(log n) iterations. An iteration is
one `min` aggregation and two equi-joins, which tolerate skew from high-degree vertices. The first
iteration compares raw ids, which immediately resolves every component whose vertices are all
adjacent to its minimum id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingweather.operators.joins import with_group_aggregates
from wingweather.sources.scratch import discard, materialize


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each vertex's `id`, `component` (the component's minimum id) and `component_size`.

    `vertices` has one column of distinct ids, and `edges` has two columns of vertex ids.
    """
    aggregates = F.min("id").alias("component"), F.count("*").alias("component_size")
    return with_group_aggregates(
        component_labels(vertices, edges), ["label"], *aggregates
    ).drop("label")


def component_labels(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each vertex's `id` and a `label` that uniquely identifies its component."""
    merge_mappings: list[DataFrame] = []
    remaining_edges = _deduplicate_edges(edges)
    while not remaining_edges.isEmpty():
        merge_mapping = materialize(
            _merge_targets(remaining_edges, seed=len(merge_mappings))
        )
        merge_mappings.append(merge_mapping)
        contracted_edges = _deduplicate_edges(
            remaining_edges.join(merge_mapping.toDF("a", "new_a"), "a")
            .join(merge_mapping.toDF("b", "new_b"), "b")
            .select("new_a", "new_b")
        )
        discard(remaining_edges)
        remaining_edges = contracted_edges

    # Compose the mappings in reverse, from the last (and smallest) back to the original vertices.
    mappings = [vertices.toDF("id").selectExpr("id", "id AS label"), *merge_mappings]
    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined_df = mapping.join(labels.toDF("label", "final"), "label", "left")
        labels = joined_df.selectExpr("id", "coalesce(final, label) AS label")
    labels = materialize(labels)
    discard(remaining_edges, *merge_mappings)
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = (
        edges.toDF("u", "v")
        .filter("u != v")
        .selectExpr("least(u, v) a", "greatest(u, v) b")
    )
    return materialize(canonical_edges.distinct())


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key_sql(vertex_col: str) -> str:
        return f"struct({f'xxhash64({seed}, {vertex_col})' if seed else '0'}, {vertex_col} AS id)"

    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (id, other)")
    label_sql = f"min(least({sort_key_sql('id')}, {sort_key_sql('other')})).id AS label"
    return symmetric_edges.groupBy("id").agg(F.expr(label_sql))
