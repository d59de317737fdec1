"""Reconcile weather service responses with the stored observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingweather.functions.parsing import parse_iso_timestamp
from wingweather.operators.sizing import repartition_by_size
from wingweather.operators.temporal import TimeSeries, interval_join
from wingweather.plans.lookups import recorded_outcomes, with_records
from wingweather.plans.observations import to_station_series
from wingweather.sources.dataset import Dataset
from wingweather.sources.scratch import materialize
from wingweather.sources.service import WINDOW

_COMPARED_FIELDS = ("wnd", "cig", "vis", "tmp", "dew", "slp")
_COMPARISON_KEY = [*WINDOW, "observed_at", "report_type"]
# Bit flags indicating which sources contain a value.
_SERVICE, _STORED, _BOTH = 1, 2, 3
# Each record unpivots to seven rows of eight columns, which pass through four hash tables.
_VALUES_PER_RECORD = 7 * 8 * 4


def diff_weather_sources(responses: DataFrame, observations: DataFrame) -> DataFrame:
    """Count shared records, single-source records and field conflicts per non-failed window.

    A `slot` is a (timestamp, report type) pair within the window; a missing type forms its own
    group. A field conflicts if both sources populate it for a slot but have no value in common.
    Duplicates and row order are ignored. Values are aggregated rather than collected into arrays,
    so there is no limit on their number per slot.
    """
    windows = materialize(
        recorded_outcomes(responses)
        .filter("status != 'failed'")
        .select(*WINDOW, "reply_id")
    )
    combined = _get_service_records(windows, responses).unionByName(
        _get_stored_records(windows, observations)
    )
    records = materialize(combined.fillna({"report_type": ""}))

    stack_args = ", ".join(
        ["'slot', 'slot'", *(f"'{field}', {field}" for field in _COMPARED_FIELDS)]
    )
    per_field = (
        repartition_by_size(
            records, _COMPARISON_KEY, records.count() * _VALUES_PER_RECORD
        )
        .selectExpr(
            *_COMPARISON_KEY,
            "side",
            f"stack({len(_COMPARED_FIELDS) + 1}, {stack_args}) AS (field, text)",
        )
        .filter("text != ''")
        .groupBy(*_COMPARISON_KEY, "field", "text")
        .agg(F.bit_or("side").alias("sides"))
        .groupBy(*_COMPARISON_KEY, "field")
        .agg(
            F.bit_or("sides").alias("sides"), F.expr(f"any(sides = {_BOTH}) AS agrees")
        )
    )
    conditions = {
        "shared_count": f"field = 'slot' AND sides = {_BOTH}",
        "service_only_count": f"field = 'slot' AND sides = {_SERVICE}",
        "stored_only_count": f"field = 'slot' AND sides = {_STORED}",
        **{
            f"{f}_conflicts": f"field = '{f}' AND sides = {_BOTH} AND NOT agrees"
            for f in _COMPARED_FIELDS
        },
    }
    counts = (
        F.count_if(F.expr(condition)).alias(name)
        for name, condition in conditions.items()
    )
    per_window = per_field.groupBy(WINDOW).agg(*counts)
    return windows.select(WINDOW).join(per_window, WINDOW, "left").fillna(0)


def _get_service_records(windows: DataFrame, responses: DataFrame) -> DataFrame:
    field_exprs = (
        f"record['{name.upper()}'] AS {name}"
        for name in ("report_type", *_COMPARED_FIELDS)
    )
    return (
        with_records(responses.join(windows, "reply_id", "left_semi"))
        .select(*WINDOW, F.explode("records").alias("record"))
        .withColumn("observed_at", parse_iso_timestamp("record['DATE']"))
        .filter("observed_at BETWEEN started_at AND ended_at")
        .selectExpr(*WINDOW, "observed_at", *field_exprs, f"{_SERVICE} AS side")
    )


def _get_stored_records(windows: DataFrame, observations: DataFrame) -> DataFrame:
    window_series = TimeSeries(
        windows.withColumnRenamed("station", "asked"), "asked", "started_at"
    )
    joined = interval_join(window_series, "ended_at", to_station_series(observations))
    return joined.selectExpr(*_COMPARISON_KEY, *_COMPARED_FIELDS, f"{_STORED} AS side")


def reconcile_weather_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare service responses with the stored observations for each request window."""
    data = Dataset(spark, data_dir)
    return diff_weather_sources(data.service_replies, data.observations)
