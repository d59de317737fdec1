"""Link large groups of near-duplicates (families) without pairwise comparison.

The core of a bucket of token sets is the tokens that occur in most of them. Two sets containing `a`
and `b` of a core's `c` tokens share at least `a + b - c` tokens. The margin between this lower
bound and the overlap required by the Jaccard threshold splits into one term per set, its slack.
Two sets whose slacks sum to 0 or more are therefore guaranteed to be linked, so one comparison with
the core establishes a set's links to its whole family.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingweather.operators.joins import join_aggregated, with_group_aggregates


def assign_families(
    sets_df: DataFrame, jaccard_percent: int, hot_bucket_threshold: int
) -> DataFrame:
    """Return `set_id`, `copies`, `family` and `slack` for sets whose `home` token is in a core.

    Sets are bucketed by `home`, and a bucket is hot if its total `weight` exceeds
    `hot_bucket_threshold`. Each set is compared with the core of the largest hot bucket whose core
    contains its `home` token, so near-duplicates that lost a token to an edit still join the family.
    """
    hot_buckets_df = (
        sets_df.groupBy("home")
        .agg(F.count("*").alias("members"), F.sum("weight").alias("total"))
        .filter(F.col("total") > hot_bucket_threshold)
    )
    # Group by a hash of `home` to avoid skew. Grouping by `home` itself would reuse the join's
    # partitioning and put an entire hot bucket in one task.
    core_tokens_df = (
        join_aggregated(sets_df, hot_buckets_df, "home")
        .selectExpr("xxhash64(home) AS family", "members", "explode(tokens) AS token")
        .groupBy("family", "members", "token")
        .count()
        .filter("2 * count > members")
    )
    # The collected list is bounded: a core is at most twice the mean set size in its bucket.
    cores_df = core_tokens_df.groupBy("family").agg(
        F.collect_list("token").alias("core")
    )
    largest_family = F.max(F.struct("members", "family"))["family"].alias("family")
    family_by_home_df = core_tokens_df.groupBy(F.col("token").alias("home")).agg(
        largest_family
    )
    sets_with_core_df = join_aggregated(
        join_aggregated(sets_df, family_by_home_df, "home"), cores_df, "family"
    )
    overlap_bound_term = "2L * size(array_intersect(tokens, core)) - size(core)"
    slack_expr = f"{100 + jaccard_percent} * ({overlap_bound_term}) - {2 * jaccard_percent} * size AS slack"
    return sets_with_core_df.selectExpr("set_id", "copies", "family", slack_expr)


def cliques(compared: DataFrame) -> DataFrame:
    """Filter `assign_families` output to sets that are all pairwise linked within their family."""
    return compared.filter("slack >= 0")


def stars(compared: DataFrame) -> DataFrame:
    """Filter `assign_families` output to sets linked to their family's highest-slack set.

    This gives larger families than `cliques`.
    """
    with_max_slack_df = with_group_aggregates(
        compared, ["family"], F.max("slack").alias("best")
    )
    return with_max_slack_df.filter("slack + best >= 0").drop("best")


def family_links(families_df: DataFrame) -> DataFrame:
    """Return each `set_id` with its family's `root` and the count of other copies as `links`."""
    aggregates = F.min("set_id").alias("root"), F.sum("copies").alias("total")
    with_totals_df = with_group_aggregates(families_df, ["family"], *aggregates)
    return with_totals_df.selectExpr("set_id", "root", "total - copies AS links")
