"""Per-group ridge regression from a single aggregation, without collecting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_ridge_per_group(
    df: DataFrame,
    keys: Sequence[str],
    feature_cols: Sequence[str],
    target_col: str,
    penalty: float,
) -> DataFrame:
    """Regress `target_col` on `feature_cols` in each group, with a positive L2 `penalty`.

    Returns the keys, `point_count`, `intercept` (which is not penalised), one weight column named
    after each feature, and `rmse`, the root mean squared error excluding the penalty.
    """
    variables = [*feature_cols, target_col]
    target_index = len(feature_cols)
    upper_triangle = [
        (row, column)
        for row in range(target_index + 1)
        for column in range(row, target_index + 1)
    ]

    def entry_name(row: int, column: int) -> str:
        return f"_m{min(row, column)}_{max(row, column)}"

    def co_moment_sql(row: int, column: int) -> str:
        ridge_term = penalty if row == column != target_index else 0.0
        return f"count(*) * covar_pop({variables[row]}, {variables[column]}) + {ridge_term}D"

    def sweep_sql(row: int, column: int, pivot: int) -> str:
        entry = entry_name(row, column)
        pivot_entry = entry_name(pivot, pivot)
        if row == column == pivot:
            return f"-1 / {pivot_entry}"
        if pivot in (row, column):
            return f"{entry} / {pivot_entry}"
        return f"{entry} - {entry_name(row, pivot)} * {entry_name(pivot, column)} / {pivot_entry}"

    mean_cols = [f"_mean{index}" for index in range(target_index + 1)]
    matrix = df.groupBy(*keys).agg(
        F.count("*").alias("point_count"),
        *(F.expr(f"avg({name}) AS {mean}") for name, mean in zip(variables, mean_cols)),
        *(
            F.expr(f"{co_moment_sql(*indices)} AS {entry_name(*indices)}")
            for indices in upper_triangle
        ),
    )
    # Applying the sweep operator (Goodnight, 1979) to every feature leaves the weights in the
    # matrix's last column and the penalised sum of squared errors in its bottom-right entry.
    for pivot in range(target_index):
        updates = (
            f"{sweep_sql(*indices, pivot)} AS {entry_name(*indices)}"
            for indices in upper_triangle
        )
        matrix = matrix.selectExpr(*keys, "point_count", *mean_cols, *updates)

    weight_cols = [entry_name(index, target_index) for index in range(target_index)]
    weighted_mean_sum = " + ".join(
        f"{weight} * {mean}" for weight, mean in zip(weight_cols, mean_cols)
    )
    squared_norm = " + ".join(f"pow({weight}, 2)" for weight in weight_cols)
    squared_error = f"greatest(0D, {entry_name(target_index, target_index)} - {penalty}D * ({squared_norm}))"
    return matrix.selectExpr(
        *keys,
        "point_count",
        f"{mean_cols[target_index]} - ({weighted_mean_sum}) AS intercept",
        *(f"{weight} AS {name}" for weight, name in zip(weight_cols, feature_cols)),
        f"sqrt({squared_error} / point_count) AS rmse",
    )
