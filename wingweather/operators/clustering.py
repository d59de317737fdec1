"""k-means for large, low-dimensional datasets.

A single aggregation deduplicates the points and weights each by its count. This leaves the
centroids unchanged, and limited-precision measurements contain many duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wingweather.sources.scratch import materialize

Centroid = tuple[float, ...]

_POINTS_PER_TASK = 100_000


def fit_centroids(
    points_df: DataFrame, feature_cols: Sequence[str], k: int, seed: int = 0
) -> list[Centroid]:
    """Return `k` centroids in ascending order, or fewer if there are fewer distinct points.

    Features should be scaled so that one unit is a meaningful difference. The result does not
    depend on input ordering or partitioning.
    """
    point_col = F.expr(
        f"CAST(array({', '.join(feature_cols)}) AS ARRAY<DOUBLE>) AS point"
    )
    distinct_df = materialize(points_df.groupBy(point_col).count())
    num_distinct = distinct_df.count()
    if num_distinct <= k:
        return sorted(tuple(row.point) for row in distinct_df.collect())

    # k-means initialisation samples by partition and row order, so make both deterministic.
    num_partitions = num_distinct // _POINTS_PER_TASK + 1
    sorted_df = distinct_df.repartition(num_partitions, "point").sortWithinPartitions(
        "point"
    )
    weighted_df = sorted_df.select(array_to_vector("point").alias("features"), "count")
    model = KMeans(k=k, seed=seed, weightCol="count", maxIter=100, tol=0.005).fit(
        weighted_df
    )
    return sorted(
        tuple(round(float(x), 6) for x in centroid)
        for centroid in model.clusterCenters()
    )


def nearest_centroid(
    feature_cols: Sequence[str], centroids: Sequence[Centroid]
) -> Column:
    """Return the zero-based index of the centroid nearest to each row."""
    squared_distances = [
        " + ".join(
            f"pow({feature} - {value}D, 2)"
            for feature, value in zip(feature_cols, centroid)
        )
        for centroid in centroids
    ]
    distances_sql = f"CAST(array({', '.join(squared_distances)}) AS ARRAY<DOUBLE>)"
    return F.expr(
        f"int(array_position({distances_sql}, array_min({distances_sql})) - 1)"
    )
