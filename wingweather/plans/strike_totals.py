"""Strike, damage and cost aggregates that depend only on the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingweather import schemas
from wingweather.operators.ranking import top_per_group
from wingweather.sources.dataset import Dataset

COMPONENTS = [
    name.removeprefix("str_")
    for name in schemas.REPORTS.names
    if name.startswith("str_")
]

_ROLLUP_COLUMNS = ["report_year", "state_code", "airport_id"]


def compute_rollup_totals(reports: DataFrame) -> DataFrame:
    """Roll up rows, distinct reports, damaged reports and repair cost at four `grain` levels.

    Reports are deduplicated by report number within each group, using their maximum cost there.
    """
    per_report = (
        reports.withColumn("report_year", F.year("incident_date"))
        .groupingSets(
            [["index_nr", *_ROLLUP_COLUMNS[:depth]] for depth in range(4)],
            "index_nr",
            *_ROLLUP_COLUMNS,
        )
        .agg(
            F.expr(
                "elt(bit_count(grouping_id()) + 1, 'airport', 'state', 'year', 'total') grain"
            ),
            F.count("*").alias("rows"),
            F.expr("any(indicated_damage = 1) AS damaged"),
            F.expr("max(nanvl(cost_repairs, NULL)) AS cost"),
        )
    )
    # Emit the grand total row even if the input is empty.
    empty_total = reports.sparkSession.range(1).selectExpr(
        "'total' AS grain", "0L AS rows"
    )
    return (
        per_report.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("grain", *_ROLLUP_COLUMNS)
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("index_nr").alias("report_count"),
            F.count_if("damaged").alias("damaged_count"),
            F.expr("ifnull(sum(cost), 0D) AS repair_cost"),
        )
    )


def aggregate_component_damage(reports: DataFrame) -> DataFrame:
    """Count how often each aircraft component was struck, damaged, and both, by animal size."""
    size_class_sql = (
        "if(animal_size IN ('Small', 'Medium', 'Large'), animal_size, 'Unknown')"
    )
    counts_sql = ", ".join(
        f"struct('{component}' AS component, count_if(str_{component} = 1) AS struck_count, "
        f"count_if(dam_{component} = 1) AS damaged_count, "
        f"count_if(str_{component} = 1 AND dam_{component} = 1) AS both_count)"
        for component in COMPONENTS
    )
    return (
        reports.groupBy(F.expr(f"{size_class_sql} AS size_class"))
        .agg(F.expr(f"array({counts_sql}) AS counts"))
        .selectExpr("size_class", "inline(counts)")
        .selectExpr(
            "component",
            "size_class",
            "struck_count",
            "damaged_count",
            "both_count",
            "try_divide(both_count, struck_count) AS damage_rate",
        )
    )


def get_top_species(reports: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each airport's `top_n` species by distinct report count, with their peak month."""
    group_keys = ["airport_id", "species_id"]
    # Rows of the same report may have different months, so `months` is a bitmask of them.
    monthly_counts_sql = ", ".join(
        f"sum(bit_get(months, {month}))" for month in range(1, 13)
    )
    species_counts = (
        reports.dropna(subset=group_keys)
        .groupBy(*group_keys, "index_nr")
        .agg(F.expr("bit_or(shiftleft(1, month(incident_date))) AS months"))
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("report_count"),
            F.expr(f"array({monthly_counts_sql}) AS monthly"),
        )
    )
    order_by = ["report_count DESC", "species_id"]
    ranked = top_per_group(species_counts, ["airport_id"], order_by, top_n, rank="rn")
    peak_month_sql = "int(array_position(monthly, array_max(monthly))) AS peak_month"
    return ranked.selectExpr(
        "airport_id", "rn", "species_id", "report_count", peak_month_sql
    )


def strike_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate strikes, damage and repair cost by year, state and airport, with subtotals."""
    return compute_rollup_totals(Dataset(spark, data_dir).reports)


def damage_by_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each aircraft component is struck and damaged, by animal size."""
    return aggregate_component_damage(Dataset(spark, data_dir).reports)


def top_species_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequently struck species at each airport, with their peak month."""
    return get_top_species(Dataset(spark, data_dir).reports)
