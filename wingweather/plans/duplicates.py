"""Detect duplicate reports of the same strike filed under different report numbers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingweather.operators.components import connected_components
from wingweather.operators.joins import with_group_aggregates
from wingweather.operators.sequences import with_session_no
from wingweather.plans.incidents import get_valid_incidents
from wingweather.sources.dataset import Dataset
from wingweather.sources.scratch import materialize

# Placeholder values that reporters enter for an unknown aircraft or flight.
_UNKNOWN_VALUES_SQL = "'', 'NA', 'N/A', 'NULL', 'UNK'"

# Aircraft and flight match keys share one schema. They cannot collide: no valid operator is empty.
_AIRCRAFT_KEY_SQL = (
    f"if(reg NOT IN ({_UNKNOWN_VALUES_SQL}), struct('' AS operator, reg AS code), NULL)"
)
_FLIGHT_IS_KNOWN_SQL = (
    f"opid NOT IN ({_UNKNOWN_VALUES_SQL}) AND flt NOT IN ({_UNKNOWN_VALUES_SQL})"
)
_FLIGHT_KEY_SQL = (
    f"if({_FLIGHT_IS_KNOWN_SQL}, struct(opid AS operator, flt AS code), NULL)"
)


def find_duplicate_groups(
    reports: DataFrame, tolerance: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Group report numbers into connected components of matching reports.

    Two reports match if they are at the same airport within `tolerance` and have the same aircraft,
    or the same operator and flight. Reports with the same match key are connected if and only if
    they fall in the same session. Each therefore needs just one edge, to the minimum report number
    in its session, which avoids pairwise comparisons.
    """
    incidents = get_valid_incidents(reports, "reg", "opid", "flt")
    keyed_incidents = (
        incidents.filter("airport_id IS NOT NULL")
        .withColumn(
            "identity",
            F.expr(
                f"explode(array_compact(array({_AIRCRAFT_KEY_SQL}, {_FLIGHT_KEY_SQL})))"
            ),
        )
        .select("index_nr", "airport_id", "identity.*", "raw_incidented_at")
    )
    match_keys = ["airport_id", "operator", "code"]
    sessionized = materialize(
        with_session_no(keyed_incidents, match_keys, "raw_incidented_at", tolerance)
    )
    edges = with_group_aggregates(
        sessionized, [*match_keys, "session_no"], F.min("index_nr").alias("leader")
    )
    vertices = incidents.select("index_nr").distinct()
    groups = connected_components(vertices, edges.select("index_nr", "leader"))
    return groups.toDF("index_nr", "group_nr", "group_size")


def duplicate_report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid report number to the group of reports that describe the same strike."""
    return find_duplicate_groups(Dataset(spark, data_dir).reports)
